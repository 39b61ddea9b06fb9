"""Periodic runs against a brute-force search over all starts and periods."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rateweave.llm import periodic_runs

SCHEMA = "doc_id long, text string, runs string, found string"


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every longest stretch of at least four smallest periods and six words."""
    found = {}
    n = len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)  # the smallest comes first
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def plain_rest(words: list[str], runs) -> str:
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    out = [None, "", " \n", "a", "a a a a a", "a a a a a a", " a b a b a b a b ", "é é é é é é é é é"]
    for letters in ("ab", "abc", "abcdefgh"):
        out += [" ".join(rng.choice(letters) for _ in range(rng.randrange(5, 120))) for _ in range(60)]
    for _ in range(60):
        words = [str(rng.randrange(50)) for _ in range(rng.randrange(1, 40))]
        loop = words[: rng.randrange(1, len(words) + 1)]
        tail = (loop * 9)[: rng.randrange(3 * len(loop), 8 * len(loop))]
        out.append("\t".join(words + tail + words[::-1] + tail[1:]))
    return out + ["x " * 30000, "p q r " * 5000 + "z " + "q r p " * 5000]


def test_runs_equal_brute_force(spark, texts):
    rows = [(i, t, "r", "f") for i, t in enumerate(texts)] + [(5, texts[5], None, None), (None, texts[6], "", "")]
    got = periodic_runs.find_periodic_runs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    want = Counter()
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        if len(words) < 1000:
            runs = plain_runs(words)
        else:
            runs = [(0, 30000, 1)] if words[0] == "x" else [(0, 15000, 3), (15001, 15000, 3)]
        want[doc_id, tuple(runs), plain_rest(words, runs)] += 1
    assert Counter((r.doc_id, tuple(tuple(x) for x in r.runs), r.text) for r in got) == want


def test_texts_are_handled_alike_in_small_batches(texts, monkeypatch):
    import pyarrow as pa

    whole = periodic_runs.runs_and_rest.func(pa.array(texts))
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", 50)
    assert periodic_runs.runs_and_rest.func(pa.array(texts)).equals(whole)


def test_strongest_run(spark):
    runs = [[(0, 8, 2), (3, 6, 1), (9, 12, 2), (30, 60, 10)], [], [(0, 9, 2), (20, 13, 3), (40, 9, 2)]]
    df = spark.createDataFrame([(r,) for r in runs], "runs array<struct<start:long,length:long,period:long>>")
    best = [r.best for r in df.select(periodic_runs.strongest_run(F.col("runs")).alias("best")).collect()]
    assert [b and tuple(b) for b in best] == [(3, 6, 1), None, (0, 9, 2)]


def test_empty_table(spark):
    assert periodic_runs.find_periodic_runs(spark.createDataFrame([], SCHEMA)).collect() == []
