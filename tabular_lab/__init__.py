"""Spark-native analytics for labelled case tables and the knowledge graphs that describe them.

Sub-packages:

- ``sources``: readers and writers (Parquet tables, delimited deliveries, OWL/XML documents).
- ``functions``: column expressions (label codes, IRI expansion, hash order).
- ``operators``: DataFrame-to-DataFrame building blocks (cleaning, statistics, splits,
  metrics, neighbours, clustering, graph lookups).
- ``plans``: named jobs that read a folder of tables and return one result DataFrame.
- ``streaming``: Structured Streaming versions of the ingest and metric jobs.
"""

__version__ = "0.1.0"
