"""OWL/XML documents (a table of ``path, xml``) parsed into one row per top-level axiom.

Spark has no OWL reader, so each document is parsed by the standard library's XML parser inside
``mapInPandas``: documents are spread over tasks by Spark, and one task holds one document at a
time (documents are files, each bounded in size). The parser emits, per document, either its
axioms or a single quarantine row when the document is not well-formed; an axiom whose class
position holds a nested class expression is quarantined on its own, with its kind.

Output columns: ``kind, subject, predicate, object, datatype, source, reason`` where ``reason``
is null for a kept axiom.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tabular_lab.session import ship_package

# Entity element names of OWL 2 XML that name a single IRI.
ENTITY_KINDS = ("Class", "Datatype", "ObjectProperty", "DataProperty", "AnnotationProperty", "NamedIndividual")
XML_BASE = "{http://www.w3.org/XML/1998/namespace}base"

AXIOM_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("kind", "subject", "predicate", "object", "datatype", "source", "reason")]
)


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _iri(el: ET.Element) -> str | None:
    v = el.get("IRI")
    return v if v is not None else el.get("abbreviatedIRI")


def _is_entity(el: ET.Element, kinds: tuple[str, ...] = ENTITY_KINDS) -> bool:
    return _local(el.tag) in kinds and len(el) == 0


def axiom_row(el: ET.Element, source: str) -> dict:
    """One axiom element as a row; ``reason`` says why it is quarantined, else None."""
    kind = _local(el.tag)
    kids = list(el)
    row = {"kind": kind, "subject": None, "predicate": None, "object": None, "datatype": None,
           "source": source, "reason": None}
    if kind == "Prefix":
        row["subject"], row["object"] = el.get("name"), el.get("IRI")
        return row
    if kind == "Declaration":
        if len(kids) != 1 or not _is_entity(kids[0]):
            row["reason"] = "unexpected declaration"
            return row
        row["subject"], row["predicate"] = _iri(kids[0]), _local(kids[0].tag)
        return row
    if kind == "ClassAssertion":
        # Class expression first, then the individual.
        if len(kids) != 2 or not _is_entity(kids[0], ("Class",)):
            row["reason"] = "nested class expression"
            return row
        row["subject"], row["object"] = _iri(kids[1]), _iri(kids[0])
        return row
    if kind == "ObjectPropertyAssertion":
        if len(kids) != 3:
            row["reason"] = "unexpected assertion"
            return row
        row["predicate"], row["subject"], row["object"] = (_iri(k) for k in kids)
        return row
    if kind == "DataPropertyAssertion":
        if len(kids) != 3 or _local(kids[2].tag) != "Literal":
            row["reason"] = "unexpected assertion"
            return row
        row["predicate"], row["subject"] = _iri(kids[0]), _iri(kids[1])
        row["object"] = kids[2].text or ""
        row["datatype"] = kids[2].get("datatypeIRI")
        return row
    # Subclass, sub-property, domain and range axioms: two entities, subject then object.
    if len(kids) != 2 or not all(_is_entity(k) for k in kids):
        row["reason"] = "nested class expression"
        return row
    row["subject"], row["object"] = _iri(kids[0]), _iri(kids[1])
    return row


def parse_document(path: str, xml: str | None) -> list[dict]:
    """Rows of one document: the Ontology row and one per top-level axiom, or one quarantine row."""
    try:
        root = ET.fromstring(xml or "")
    except (ET.ParseError, ValueError) as err:
        return [{"kind": None, "subject": None, "predicate": None, "object": None, "datatype": None,
                 "source": path, "reason": f"malformed document: {err}"}]
    rows = [{"kind": _local(root.tag), "subject": root.get("ontologyIRI"), "predicate": None,
             "object": root.get(XML_BASE), "datatype": None, "source": path, "reason": None}]
    rows.extend(axiom_row(el, path) for el in root)
    return rows


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [f.name for f in AXIOM_SCHEMA.fields]
    for batch in batches:
        for path, xml in zip(batch["path"], batch["xml"]):
            rows = parse_document(path, xml)
            yield pd.DataFrame(rows, columns=names)


def scan_axioms(files: DataFrame) -> DataFrame:
    """Parse every document of ``files`` (``path``, ``xml``) into axiom rows with a ``reason``.

    Spark bounds the bytes of an Arrow batch, so large documents come a few at a time.
    """
    ship_package(files.sparkSession)
    return files.select("path", "xml").mapInPandas(_parse_batches, AXIOM_SCHEMA)
