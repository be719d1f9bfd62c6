"""Jobs over raw CSV deliveries (``case_files``): headers, scanning, typed ingest and upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_lab.operators.upsert import upsert_cases
from tabular_lab.session import output_path
from tabular_lab.sources.delimited import header_entries, parse_deliveries, scan_first_delivery
from tabular_lab.sources.tables import MEASUREMENTS, read_table

RECORD_COLUMNS = ["file_name", "line_no", "id", "diagnosis", *MEASUREMENTS]
ABSENT_CANDIDATE = "incoming/absent.csv"


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "case_files")


def trim_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every header name of every delivered file, as written and trimmed of spaces and tabs."""
    return header_entries(deliveries(spark, folder)).select("file_name", "position", "raw_name", "name")


# Header names are plain (unquoted) in the deliveries, so a plain comma split states them.
TRIM_COLUMN_NAMES_SQL = """SELECT file_name, position::INTEGER AS position, raw_name, trim(raw_name, ' \t') AS name
FROM (SELECT file_name, unnest(string_split(line, ',')) AS raw_name,
             generate_subscripts(string_split(line, ','), 1) AS position
      FROM case_files WHERE line_no = 1)"""


def drop_unnamed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and header position: the trimmed name and whether the column is kept."""
    return header_entries(deliveries(spark, folder)).select("file_name", "position", "name", "kept")


DROP_UNNAMED_COLUMNS_SQL = """SELECT file_name, position::INTEGER AS position, trim(raw_name, ' \t') AS name,
       trim(raw_name, ' \t') <> '' AND lower(trim(raw_name, ' \t')) NOT LIKE '%unnamed%' AS kept
FROM (SELECT file_name, unnest(string_split(line, ',')) AS raw_name,
             generate_subscripts(string_split(line, ','), 1) AS position
      FROM case_files WHERE line_no = 1)"""


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Raw fields of the first present candidate file: a missing path, then the first file by name."""
    files = deliveries(spark, folder)
    first = files.agg(F.min("file_name")).first()[0]
    return scan_first_delivery(files, [ABSENT_CANDIDATE, first])


def parsed_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return parse_deliveries(deliveries(spark, folder), keep=("file_name", "line_no", "received_at"))


def case_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed case records of every delivered file; invalid records are written to a quarantine table.

    Both tables are written to new folders under the session's work dir; the typed records are
    returned as read back from their table.
    """
    parsed = parsed_deliveries(spark, folder)
    out = output_path(spark, "case_records")
    quarantine = output_path(spark, "case_records_quarantine")
    parsed.write.parquet(out + "__all")
    staged = spark.read.parquet(out + "__all")
    staged.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason").write.parquet(quarantine)
    staged.filter(F.col("reason").isNull()).select(*RECORD_COLUMNS).write.parquet(out)
    return spark.read.parquet(out)


def case_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The case table merged with valid deliveries: one current row per id, newest delivery winning.

    The merged table is written as a new version under the work dir, with a table of the
    quarantined ids (conflicting base rows and no newer delivery); the version is returned.
    """
    # Exact copies need no step of their own: they don't change the merge's least and greatest rows.
    base = read_table(spark, folder, "tumour_cases").drop("unnamed_32")
    parsed = parsed_deliveries(spark, folder).filter(F.col("reason").isNull())
    current, quarantined = upsert_cases(base, parsed)
    out = output_path(spark, "tumour_cases_current")
    current.write.parquet(out)
    quarantined.write.parquet(output_path(spark, "tumour_cases_quarantine"))
    return spark.read.parquet(out)
