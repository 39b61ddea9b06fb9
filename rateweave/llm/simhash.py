"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint's 64 bits are 32 segments of two bits.  Its embedding is the
vector of the segments' bit counts, 0 to 2 each.  The Manhattan distance of
two embeddings never exceeds the fingerprints' Hamming distance, so every
pair within the bit limit is also that close in the embedding.  The segments
form blocks, and the blocks a grid: a pair within the limit agrees exactly in
all blocks but as many as the limit.  Fingerprints therefore meet in one cell
per choice of agreeing blocks, are filtered by Manhattan distance there, and
verified on the fingerprints themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateweave.llm.common import document_key, materialize, split_by_key
from rateweave.llm.components import connected_components

# Blocks that must agree in a cell.  More of them make cells smaller and
# fingerprints appear in more cells.
AGREEING_BLOCKS = 3

# Groups up to this size are compared pair by pair; larger ones by search
# from each member through the members not yet reached.
SMALL_CELL = 16


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The SimHash fingerprint of a UTF-8 text, as a signed 64-bit number.

    Words are ASCII-lower-cased and split at white space; each run of
    ``shingle_words`` words, repeats included, is hashed, and a bit is set
    when more than half of the hashes have it.  Shorter texts hash as one
    run; a text without words, or null, has fingerprint zero.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in spans], ">u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at : at + (1 << 14)].view(np.uint8)
        counts += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The SimHash fingerprint of a text column as a long."""

    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), shingle_words) for t in texts], pa.int64())

    return of_batch(text.cast("binary"))


def _counts(bits: Column) -> Column:
    """The segments' bit counts, each written in unary in its two bits.

    In this form the Manhattan distance of two count vectors is the number
    of differing bits.
    """
    even = F.lit(0x5555555555555555)
    low, high = bits.bitwiseAND(even), F.shiftrightunsigned(bits, 1).bitwiseAND(even)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _cells(counts: Column, max_bits: int) -> Column:
    """One cell key for each choice of blocks that a close pair can agree in."""
    segments = np.array_split(np.arange(32), max_bits + AGREEING_BLOCKS)
    blocks = [sum(3 << (2 * int(s)) for s in block) for block in segments]
    keys = []
    for i, chosen in enumerate(combinations(blocks, AGREEING_BLOCKS)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(signed))))
    return F.array(*keys)


def _close(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which fingerprints of ``a`` are within the limit of their partner in ``b``."""
    near = np.bitwise_count(_counts_of(a) ^ _counts_of(b)) <= max_bits
    near[near] = np.bitwise_count((a ^ b)[near]) <= max_bits
    return near


def _counts_of(bits: np.ndarray) -> np.ndarray:
    even = np.uint64(0x5555555555555555)
    low, high = bits & even, (bits >> np.uint64(1)) & even
    return low | high | ((low & high) << np.uint64(1))


def _search(members: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect a large cell's members as all close pairs would.

    Every member is compared with those not yet reached, and each member is
    reached once.  There are fewer links than members, however dense the cell.
    """
    rest = members
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = _close(rest, np.full(1, at), max_bits)
            if near.any():
                found, rest = rest[near], rest[~near]
                queue.extend(found)
                yield np.full(len(found), at), found


def _links_of_cells(
    cells: np.ndarray, members: np.ndarray, max_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within each run of equal ``cells``."""
    starts = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))
    sizes = np.diff(np.append(starts, len(cells)))
    for start, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
        yield from _search(members[start : start + size], max_bits)
    small = np.repeat(sizes <= SMALL_CELL, sizes)
    cells, members = cells[small], members[small]
    for step in range(1, SMALL_CELL):
        left = np.flatnonzero(cells[:-step] == cells[step:])
        if not len(left):
            return
        a, b = members[left], members[left + step]
        near = _close(a, b, max_bits)
        yield a[near], b[near]


def similar_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join distinct fingerprints as all close pairs would.

    ``fingerprints`` has one distinct long ``fingerprint`` per row.  A task
    holds the fingerprints of one cell at a time, 16 bytes each.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found):
            for a, b in found:
                if len(a):
                    yield pa.record_batch([pa.array(x.view(np.int64)) for x in (a, b)], ["a", "b"])

        kept: list[tuple[np.ndarray, np.ndarray]] = []  # the cell that may go on
        for batch in batches:
            if not batch.num_rows:
                continue
            cell = batch["cell"].to_numpy()
            member = batch["fingerprint"].to_numpy().view(np.uint64)
            last = np.searchsorted(cell, cell[-1])
            if kept and (last or kept[0][0][0] != cell[-1]):
                kept.append((cell[:last], member[:last]))
                yield from rows(_links_of_cells(*map(np.concatenate, zip(*kept)), max_bits))
                kept = []
            elif last:
                yield from rows(_links_of_cells(cell[:last], member[:last], max_bits))
            kept.append((cell[last:], member[last:]))
        if kept:
            yield from rows(_links_of_cells(*map(np.concatenate, zip(*kept)), max_bits))

    return (
        fingerprints.select(
            F.explode(_cells(_counts(F.col("fingerprint")), max_bits)).alias("cell"), "fingerprint"
        )
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(link, "a long, b long")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str | Column = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """The near-duplicate group of every document.

    Documents belong together when a chain of fingerprints, each within
    ``max_bits`` differing bits of the next, leads from one to the other.
    Returns one row per input row: doc_id, fingerprint (long) and
    component_id, the group's smallest id.  Null and empty texts have
    fingerprint zero and are linked like any other.  Null ids are ignored in
    the minimum: a group of null ids only has a null component_id.  Other
    columns of ``docs`` are not read.
    """
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    prints = materialize(
        docs.select(key.alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("fingerprint"))
    )
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    labels = connected_components(similar_fingerprints(distinct.select("fingerprint"), max_bits))
    labelled = distinct.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept.

    The document with the smallest id stays (a null id counts as smallest).
    Of rows that agree in id and text only one stays.
    """
    key = "__document_key"
    groups = near_duplicate_groups(docs, document_key(doc_id, text), text, shingle_words, max_bits)
    counted = groups.groupBy("doc_id", "component_id").agg(F.count("*").alias("n"))
    dropped = F.col("doc_id") != F.col("component_id")
    affected = materialize(
        counted.where(dropped | (F.col("n") > 1)).select(F.col("doc_id").alias(key), dropped.alias("dropped"))
    )
    maybe, unique = split_by_key(docs.withColumn(key, document_key(doc_id, text)), affected, key)
    kept = maybe.join(affected.where("dropped"), key, "left_anti").dropDuplicates([key])
    return unique.unionByName(kept).drop(key)
