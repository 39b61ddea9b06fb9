"""Stretches of text that repeat with a short period, such as looping output.

A run is a longest possible stretch of words in which words one period apart
are identical, at least four periods and six words long.  Runs are found with a
dictionary of basic factors: for every power of two, each stretch of that many
words gets a name, so that equal stretches have equal names, and the names of
one length are made from pairs of names of half the length.

Where a stretch is named like its next occurrence, the distance between them
proposes a period.  Within a run these distances are equal from word to word,
an arithmetic progression, so each run shows as one series of them.  Only
stretches that occur again can be part of longer ones that do, so ordinary text
is done after a few lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rateweave.llm.common import WHITE_SPACE

MIN_WORDS = 6
MIN_REPEATS = 4

RUN_TYPE = T.StructType().add("start", T.LongType()).add("length", T.LongType()).add("period", T.LongType())
RESULT_TYPE = T.StructType().add("runs", T.ArrayType(RUN_TYPE)).add("text", T.StringType())

# Texts are handled together up to this many words, or one by one if longer.
WORDS_AT_ONCE = 1 << 20


def _names(keys: np.ndarray) -> np.ndarray:
    """A small number for each key, the same for equal keys."""
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def find_runs(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs in texts laid end to end, as rows of start, length and period.

    ``names`` has a number for each word, and ``first`` the place where each
    word's text starts.  Starts count from the beginning of ``names``.
    """
    found = [np.empty((0, 3), np.int64)]
    # Equal words of different texts get different names, so no run spans two texts.
    names = _names(names + first * (int(names.max(initial=0)) + 1))
    places, size = np.arange(len(names)), 1
    while len(places):
        # Places by name: neighbours in this order are successive occurrences.
        order = np.argsort(names, kind="stable")
        same = names[order[1:]] == names[order[:-1]]
        distance = np.zeros(len(places), np.int64)
        distance[order[:-1][same]] = (places[order[1:]] - places[order[:-1]])[same]
        # A stretch at least as long as the period recurs after exactly one period.
        # Each period belongs to the shortest such length, so no run is found twice.
        proposes = np.flatnonzero((distance > size // 2) & (distance <= size))
        at, period = places[proposes], distance[proposes]
        starts = np.flatnonzero(np.diff(at, prepend=-2) != 1) if len(at) else at
        starts = np.union1d(starts, np.flatnonzero(np.diff(period, prepend=period[:1]) != 0))
        ends = np.append(starts[1:], len(at)) - 1
        if len(at):
            length = at[ends] - at[starts] + size + period[starts]
            runs = np.stack([at[starts], length, period[starts]], axis=1)
            found.append(runs[length >= np.maximum(MIN_WORDS, MIN_REPEATS * period[starts])])
        # Only stretches that occur again, before or after, can grow.
        again = np.zeros(len(places), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        places, names = places[again], names[again]
        right = np.searchsorted(places, places + size)
        grows = right < len(places)
        grows[grows] = places[right[grows]] == places[grows] + size
        names = _names(names[grows] * (int(names.max(initial=0)) + 1) + names[right[grows]])
        places, size = places[grows], 2 * size
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _kept(n: int, runs: np.ndarray) -> np.ndarray:
    """Which of n words stay when each run is cut to its first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def _batches(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts with some ``WORDS_AT_ONCE`` words."""
    start = 0
    reached = np.cumsum(sizes)
    while start < len(sizes):
        before = reached[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(reached, before + WORDS_AT_ONCE, side="right")))
        yield start, stop
        start = stop


@F.arrow_udf(RESULT_TYPE)
def runs_and_rest(texts: pa.Array) -> pa.Array:
    """The runs of each text, and the text with every run cut to one period."""
    split = pc.split_pattern_regex(pc.fill_null(texts, ""), WHITE_SPACE)
    parts = [_runs_of(split.slice(a, b - a)) for a, b in _batches(pc.list_value_length(split).to_numpy())]
    empty = pa.array([], pa.struct([("runs", RUNS), ("text", pa.string())]))
    return pa.concat_arrays([empty, *parts])


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _runs_of(split: pa.Array) -> pa.Array:
    """Runs and remaining text for texts given as lists of words."""
    # White space at either end of a text leaves an empty word there.
    words, text = split.flatten(), pc.list_parent_indices(split)
    real = pc.not_equal(words, "")
    words, text = words.filter(real), text.filter(real).to_numpy().astype(np.int64)
    bounds = np.searchsorted(text, np.arange(len(split) + 1))
    names = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    runs = find_runs(names, bounds[text])
    kept = _kept(len(words), runs)
    of = text[runs[:, 0]]
    columns = [runs[:, 0] - bounds[of], runs[:, 1], runs[:, 2]]
    structs = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(RUNS.value_type))
    offsets = np.searchsorted(of, np.arange(len(split) + 1))
    left = pa.LargeListArray.from_arrays(
        np.searchsorted(text[kept], np.arange(len(split) + 1)), words.filter(pa.array(kept))
    )
    return pa.StructArray.from_arrays(
        [
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs),
            pc.binary_join(left, " ").cast(pa.string()),
        ],
        names=["runs", "text"],
    )


def strongest_run(runs: Column) -> Column:
    """The run with the most repeats, the first of equals; null without runs."""
    none = F.lit(None).cast(RUN_TYPE)
    return F.aggregate(
        runs,
        none,
        lambda best, run: F.when(
            best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run
        ).otherwise(best),
    )


def find_periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Runs of every document: doc_id, runs and text, one row per input row.

    ``runs`` has start (a word number), length and period in words, by start
    and period.  ``text`` has every run cut to its first period, with single
    spaces between words.  Null and empty texts have no runs and an empty
    text.  Other columns are not read.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), runs_and_rest(F.col(text)).alias("found"))
    return found.select("doc_id", "found.runs", "found.text")
