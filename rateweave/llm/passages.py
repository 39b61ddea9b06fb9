"""Removing passages that occur more than once in a corpus, byte for byte.

Every byte is removed that lies in a string of ``min_bytes`` bytes which also
starts anywhere else.  Such strings are found on a Burrows-Wheeler transform
(see ``bwt``).  One transform of the whole corpus would not fit a machine, so
strings that can be equal are first brought together.  Of all short grams in
a string the one with the smallest hash is its anchor, and equal strings have
equal anchors.  Neighboring strings mostly share theirs and travel as one
stretch of text.  Stretches that are equal as a whole are repeats and stay
behind; only different stretches with a common anchor are transformed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rateweave.llm.bwt import repeated_starts
from rateweave.llm.common import document_key, materialize, write_and_read

GRAM_BYTES = 64

# Text that is hashed at once, and text that is gathered for one transform.
HASHED_BYTES = 1 << 20
BLOCK_BYTES = 1 << 20

# The stretches of one anchor stay together up to this size; a transform takes
# some 80 bytes of memory for each of text.  Larger groups are dealt to several
# transforms, whose different strings are then compared by hash.
GROUP_BYTES = 1 << 22

_CODES = np.random.default_rng(64).integers(0, 1 << 63, 256, np.uint64)


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """Hashes of all runs of GRAM_BYTES bytes."""
    hashes, width = _CODES[text], 1
    while width < GRAM_BYTES:
        left = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15)
        hashes = (left ^ (left >> np.uint64(32))) + hashes[width:]
        width *= 2
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighboring values."""
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    grid = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


STRETCH = ("start", "strings", "anchor", "content", "loops")


def _stretches(text: np.ndarray, ends: np.ndarray, min_bytes: int) -> Iterator[tuple]:
    """Stretches of texts laid end to end, as columns.

    A stretch holds the strings that start in a row and share an anchor.
    The columns are text number, start, strings, anchor, content and loops.
    A stretch with its anchor in several places loops: it can repeat itself.
    """
    begins = np.concatenate(([0], ends[:-1]))
    for at in range(0, len(text) - min_bytes + 1, HASHED_BYTES):
        part = text[at : at + HASHED_BYTES + min_bytes - 1]
        grams, width = gram_hashes(part), min_bytes - GRAM_BYTES + 1
        anchors = sliding_minimum(grams, width)
        starts = np.arange(at, at + len(anchors))
        owner = np.searchsorted(ends, starts, side="right")
        inside = starts + min_bytes <= ends[owner]
        fresh = np.ones(len(anchors), bool)
        fresh[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(fresh)
        count = np.diff(np.append(first, len(anchors)))
        first, count = first[inside[first]], count[inside[first]]
        view, spans = memoryview(part), list(zip(first.tolist(), count.tolist()))
        content = np.array(
            [xxhash.xxh3_64_intdigest(view[s : s + n + min_bytes - 1]) for s, n in spans], np.uint64
        )
        who, anchor = owner[first], anchors[first]
        places = [
            np.count_nonzero(grams[s : s + n + width - 1] == a) for (s, n), a in zip(spans, anchor)
        ]
        loops = (np.array(places, np.int64) > 1).astype(np.int64)
        yield who, starts[first] - begins[who], count, anchor.view(np.int64), content.view(np.int64), loops


def find_stretches(docs: DataFrame, min_bytes: int) -> DataFrame:
    """All stretches of ``docs`` (key, text: binary), with their key."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", *STRETCH]
        for batch in batches:
            texts = batch["text"]
            sizes = np.array([0 if t is None else len(t) for t in texts.to_pylist()], np.int64)
            if sizes.sum() < min_bytes:
                continue
            joined = np.frombuffer(b"".join(t for t in texts.to_pylist() if t), np.uint8)
            for who, *columns in _stretches(joined, np.cumsum(sizes), min_bytes):
                keys = batch["key"].take(pa.array(who))
                yield pa.record_batch([keys, *[pa.array(c, pa.int64()) for c in columns]], names)

    schema = T.StructType([docs.schema["key"]])
    for name in STRETCH:
        schema.add(name, T.LongType())
    return docs.mapInArrow(scan, schema)


RUNS = "anchor long, content long, at long, strings long, string long"


def _transform(min_bytes: int):
    """Repeated strings among the stretches of a partition, anchor by anchor.

    Yields runs of repeated starts.  Where an anchor's stretches are dealt to
    several transforms, it also yields the hash of each different string, to
    be compared across them.
    """

    def runs_of(rows: list[tuple[int, int, bool, bytes]]) -> Iterator[pa.RecordBatch]:
        repeated, leading = repeated_starts([r[3] for r in rows], min_bytes)
        found: list[tuple] = []
        for (anchor, content, dealt, text), again, first in zip(rows, repeated, leading):
            edges = np.flatnonzero(np.diff(np.concatenate(([0], again.view(np.int8), [0]))))
            found += [(anchor, content, a, b - a, None) for a, b in edges.reshape(-1, 2).tolist()]
            if dealt:
                found += [
                    (anchor, content, a, 1, xxhash.xxh3_64_intdigest(text[a : a + min_bytes]) - (1 << 63))
                    for a in np.flatnonzero(first).tolist()
                ]
        if found:
            columns = [pa.array(c, pa.int64()) for c in zip(*found)]
            yield pa.record_batch(columns, ["anchor", "content", "at", "strings", "string"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[tuple[int, int, bool, bytes]] = []
        size, group = 0, None
        for batch in batches:
            names = ("anchor", "content", "dealt", "text", "deal")
            for *row, deal in zip(*[batch[n].to_pylist() for n in names]):
                if (row[0], deal) != group and size >= BLOCK_BYTES:
                    yield from runs_of(block)
                    block, size = [], 0
                group = (row[0], deal)
                block.append(tuple(row))
                size += len(row[3])
        if block:
            yield from runs_of(block)

    return work


def repeated_runs(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Runs of starts of repeated strings in ``docs`` (key, text: binary): key, start, strings."""
    stretches = write_and_read(find_stretches(docs, min_bytes), "stretches")
    place = F.struct("key", "start", "strings")
    contents = stretches.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(place).alias("place"), F.max("loops").alias("loops")
    )
    extent = F.col("place.strings") + (min_bytes - 1)
    anchors = (
        contents.groupBy("anchor")
        .agg(
            F.count("*").alias("different"),
            F.sum("n").alias("n"),
            F.max("loops").alias("loop"),
            F.sum(extent).alias("size"),
        )
        .where("n > 1 or loop > 0")
    )
    shared = write_and_read(contents.withColumnRenamed("n", "copies").join(anchors, "anchor"), "shared")

    deals = F.ceil(F.col("size") / GROUP_BYTES)
    chosen = shared.where("different > 1 or loops > 0").select(
        "anchor",
        "content",
        (deals > 1).alias("dealt"),
        F.pmod("content", deals).alias("deal"),
        F.col("place.key").alias("key"),
        F.col("place.start").alias("start"),
        extent.alias("size"),
    )
    wanted = chosen.groupBy("key").agg(
        F.collect_list(F.struct("anchor", "content", "dealt", "deal", "start", "size")).alias("wanted")
    )

    def cut(w: Column) -> Column:
        text = F.substring("text", (w["start"] + 1).cast("int"), w["size"].cast("int"))
        return F.struct(w["anchor"], w["content"], w["dealt"], w["deal"], text.alias("text"))

    # Rows that agree in id and text share a key; one of them stands for all.
    texts = docs.join(wanted, "key").select(F.explode(F.transform("wanted", cut)).alias("w")).select("w.*")
    runs = write_and_read(
        texts.repartition("anchor", "deal")
        .sortWithinPartitions("anchor", "deal")
        .mapInArrow(_transform(min_bytes), RUNS),
        "runs",
    )
    across = runs.where("string is not null")
    again = across.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    whole = shared.where("copies > 1").select(
        "anchor", "content", F.lit(0).cast("long").alias("at"), F.col("place.strings").alias("strings")
    )
    found = (
        runs.where("string is null")
        .drop("string")
        .unionByName(across.join(again, "string").drop("string"))
        .unionByName(whole)
        .withColumnRenamed("strings", "run")
    )
    return stretches.join(found, ["anchor", "content"]).select(
        "key", (F.col("start") + F.col("at")).alias("start"), F.col("run").alias("strings")
    )


CUT = T.StructType().add("kept", T.BinaryType()).add("n_removed", T.LongType()).add("n_spans", T.LongType())


def cut_runs(text: bytes, runs: np.ndarray, min_bytes: int) -> tuple[bytes, int, int]:
    """``text`` without the strings that start in the runs, bytes and spans removed."""
    marks = np.zeros(len(text) + 1, np.int64)
    np.add.at(marks, runs[:, 0], 1)
    np.add.at(marks, runs[:, 0] + runs[:, 1] + (min_bytes - 1), -1)
    removed = np.cumsum(marks[:-1]) > 0
    spans = int(removed[0]) + int(np.count_nonzero(removed[1:] & ~removed[:-1]))
    kept = np.frombuffer(text, np.uint8)[~removed].tobytes()
    return kept, int(removed.sum()), spans


def remove_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_bytes: int = 400
) -> DataFrame:
    """Every document without its repeated passages, one row per input row.

    A passage is removed wherever it occurs, the first place included.
    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept, the
    remaining bytes; they are binary because a passage may end inside a
    character.  Null texts count as empty; texts under ``min_bytes`` stay
    whole.  Repeated rows repeat each other's text.  Other columns are not read.
    """
    texts = docs.select(
        document_key(doc_id, text).alias("key"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
    )
    runs = repeated_runs(texts, min_bytes)

    @F.arrow_udf(CUT)
    def cut(bodies: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for body, own in zip(bodies, found):
            starts = np.array([[r["start"], r["strings"]] for r in own.as_py()], np.int64)
            rows.append(dict(zip(CUT.names, cut_runs(body.as_py(), starts, min_bytes))))
        kind = pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])
        return pa.array(rows, kind)

    per_text = runs.groupBy("key").agg(F.collect_set(F.struct("start", "strings")).alias("runs"))
    joined = texts.join(per_text, "key", "left")
    size = F.octet_length("text").cast("long").alias("n_bytes")
    none = F.lit(0).cast("long")
    whole = joined.where("runs is null").select(
        F.col("key.id").alias("doc_id"), size, none.alias("n_removed"), none.alias("n_spans"), F.col("text").alias("kept")
    )
    changed = joined.where("runs is not null").select("key", size, cut("text", "runs").alias("cut"))
    return whole.unionByName(
        changed.select(F.col("key.id").alias("doc_id"), "n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept")
    )
