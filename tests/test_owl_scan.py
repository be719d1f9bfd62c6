"""OWL/XML parsing: kept axioms, malformed documents and nested class expressions.

The documents below are made up for the test.
"""

from __future__ import annotations

from tabular_lab.sources.owl import parse_document, scan_axioms

GOOD = """<?xml version="1.0"?>
<Ontology xmlns="http://www.w3.org/2002/07/owl#" xml:base="http://ex.org/v" ontologyIRI="http://ex.org/v">
  <Prefix name="" IRI="http://ex.org/v/"/>
  <Declaration><Class IRI="#A"/></Declaration>
  <Declaration><NamedIndividual abbreviatedIRI="ex:i1"/></Declaration>
  <SubClassOf><Class IRI="#A"/><Class IRI="#B"/></SubClassOf>
  <SubClassOf><Class IRI="#A"/><ObjectSomeValuesFrom><ObjectProperty IRI="#p"/><Class IRI="#B"/></ObjectSomeValuesFrom></SubClassOf>
  <ClassAssertion><Class IRI="#A"/><NamedIndividual IRI="#i1"/></ClassAssertion>
  <ObjectPropertyAssertion><ObjectProperty IRI="#p"/><NamedIndividual IRI="#i1"/><NamedIndividual IRI="#i2"/></ObjectPropertyAssertion>
  <DataPropertyAssertion><DataProperty IRI="#d"/><NamedIndividual IRI="#i1"/><Literal datatypeIRI="xsd:string">a &amp; b</Literal></DataPropertyAssertion>
  <DataPropertyAssertion><DataProperty IRI="#d"/><NamedIndividual IRI="#i1"/><Literal>plain</Literal></DataPropertyAssertion>
  <DataPropertyRange><DataProperty IRI="#d"/><Datatype abbreviatedIRI="xsd:string"/></DataPropertyRange>
  <ClassAssertion><Class IRI="#A"/><NamedIndividual IRI="#i1"/></ClassAssertion>
</Ontology>"""

CUT = GOOD[: len(GOOD) // 2]


def _kept(rows):
    return [(r["kind"], r["subject"], r["predicate"], r["object"], r["datatype"]) for r in rows if r["reason"] is None]


def test_parse_good_document():
    rows = parse_document("a.owl", GOOD)
    kept = _kept(rows)
    assert kept == [
        ("Ontology", "http://ex.org/v", None, "http://ex.org/v", None),
        ("Prefix", "", None, "http://ex.org/v/", None),
        ("Declaration", "#A", "Class", None, None),
        ("Declaration", "ex:i1", "NamedIndividual", None, None),
        ("SubClassOf", "#A", None, "#B", None),
        ("ClassAssertion", "#i1", None, "#A", None),
        ("ObjectPropertyAssertion", "#i1", "#p", "#i2", None),
        ("DataPropertyAssertion", "#i1", "#d", "a & b", "xsd:string"),
        ("DataPropertyAssertion", "#i1", "#d", "plain", None),
        ("DataPropertyRange", "#d", None, "xsd:string", None),
        ("ClassAssertion", "#i1", None, "#A", None),
    ]
    quarantined = [(r["kind"], r["reason"]) for r in rows if r["reason"] is not None]
    assert quarantined == [("SubClassOf", "nested class expression")]
    assert all(r["source"] == "a.owl" for r in rows)


def test_cut_document_is_quarantined_whole():
    rows = parse_document("b.owl", CUT)
    assert len(rows) == 1 and rows[0]["reason"].startswith("malformed document")


def test_scan_on_spark(spark):
    files = spark.createDataFrame([("a.owl", GOOD), ("b.owl", CUT), ("c.owl", None)], "path string, xml string")
    out = scan_axioms(files)
    kept = out.filter("reason IS NULL")
    assert kept.count() == 11
    assert {r.source for r in out.filter("reason LIKE 'malformed%'").collect()} == {"b.owl", "c.owl"}
    assert out.filter("reason = 'nested class expression'").count() == 1
