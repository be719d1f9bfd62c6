"""The whole pipeline over the small tables."""

import corpus_pipeline
from tabular_lab.llm.pii import by_rule


def test_pipeline_keeps_clean_documents_alone(spark, small):
    documents = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    items = [" ".join(r.text.split()) for r in spark.read.parquet(f"{small}/benchmark.parquet").collect()]
    rows = corpus_pipeline.run(spark, small).collect()
    kept = {r.doc_id for r in rows}
    assert len(kept) == len(rows) > len(documents) / 2 and kept <= documents.keys()
    assert all(r.round_trip and 4 * r.n_tokens == len(r.ids) for r in rows)
    plain = {key: " ".join((text or "").split()) for key, text in documents.items()}
    assert not any(item in plain[key] for key in kept for item in items)
    # Exact copies leave one document.
    assert len({plain[key] for key in kept}) == len(kept)


def test_personal_data_is_gone_after_its_stage(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    redacted = corpus_pipeline.redact_personal_data(spark, docs, small)
    assert redacted.columns == docs.columns and redacted.count() == docs.count()
    rows = redacted.collect()
    assert all(r.n_chars == len(r.text) for r in rows if r.text is not None)
    assert not any(by_rule(r.text) for r in rows if r.text) and any("[EMAIL]" in (r.text or "") for r in rows)
