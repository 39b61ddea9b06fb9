"""The stages of the corpus pipeline on documents made up for the test."""

from __future__ import annotations

import os
import random
import tempfile

import corpus_pipeline

WORDS = {
    "en": "the of and house river walks under green light with some people who sing".split(),
    "de": "der die und haus fluss geht unter licht mit einigen leuten welche singen".split(),
}


def test_pipeline_drops_repeats_and_leaks_and_keeps_further_columns(spark):
    rng = random.Random(6)

    def text(lang: str, n: int) -> str:
        return " ".join(rng.choice(WORDS[lang]) + str(rng.randrange(99)) for _ in range(n))

    texts = [(text(lang, 60), lang) for lang in ("en", "de") for _ in range(40)]
    leak = text("en", 30)
    extra = [(texts[0][0], "en"), ("12 34 56", "en"), (None, "en"), (text("en", 20) + " " + leak, "en")]
    rows = [
        (i, t, lang, "web", len(t or ""), 7, "rate", i, "own") for i, (t, lang) in enumerate(texts + extra)
    ]
    schema = (
        "doc_id long, text string, lang string, source string, n_chars long, "
        "n_removed long, mixed_source string, n_lines int, rate string"
    )
    folder = tempfile.mkdtemp(prefix="pipeline-", dir="/tmp")
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([("q1", leak)], "item_id string, text string").write.parquet(
        os.path.join(folder, "benchmark.parquet")
    )
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == set(range(80))
    out = corpus_pipeline.run(spark, folder)
    assert [f.name for f in out.schema] == [c.split()[0] for c in schema.split(", ")]
    found = out.collect()
    assert found and all(tuple(r) == rows[r.doc_id] for r in found)
