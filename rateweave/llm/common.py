"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateweave.session import brief_shuffles, checkpointed, scratch_path

# White space that separates words: space, tab, line feed, vertical tab,
# form feed and carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder.

    Later steps read the files, so a lost executor costs no recomputation
    of what came before.
    """
    return checkpointed(df)


def write_and_read(df: DataFrame, name: str) -> DataFrame:
    """Like ``materialize``, as a compressed table for results with many rows."""
    path = scratch_path(df.sparkSession, name)
    with brief_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_key(doc_id: str, text: str) -> Column:
    """A key that tells rows apart even where ids are null or repeated.

    Rows that agree in both id and text share one key.
    """
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside array lambdas an outer expression would be evaluated again for
    every element; binding it as a lambda variable avoids that.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text, split at ASCII white space; no words for null."""
    words = F.split(F.coalesce(text, F.lit("")), WHITE_SPACE)
    return F.array_remove(words, "")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters as they are."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _slot(value: Column, longs: int) -> Column:
    return F.shiftrightunsigned(value, 6).bitwiseAND(F.lit(longs - 1)).cast("int")


def bit_of(value: Column) -> Column:
    """A long with the one bit that the last six bits of ``value`` name."""
    place = value.bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def bit_table(hashes: DataFrame, longs: int) -> DataFrame:
    """One row with ``table``: an array of ``longs`` numbers with a bit for each ``hash``.

    The table has a fixed size (a power of two).  With more hashes than bits
    it only lets more values pass, it never misses one.
    """
    slots = hashes.groupBy(_slot(F.col("hash"), longs).alias("slot")).agg(
        F.bit_or(bit_of(F.col("hash"))).alias("bits")
    )
    every = hashes.sparkSession.range(longs).select(F.col("id").cast("int").alias("slot"))
    row = F.struct("slot", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))
    return every.join(slots, "slot", "left").agg(
        F.transform(F.sort_array(F.collect_list(row)), lambda r: r["bits"]).alias("table")
    )


def has_bit(table: Column, longs: int, value: Column) -> Column:
    """Whether the table may hold ``value``."""
    return F.get(table, _slot(value, longs)).bitwiseAND(bit_of(value)) != 0


# Two megabytes, which tell some ten million keys apart.
KEY_TABLE_LONGS = 1 << 18


def split_by_key(docs: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``docs`` that may have their ``key`` in ``keys``, and the others.

    When few documents have a partner, only the first part needs to be
    shuffled for a join; the texts of the second stay where they are.
    """
    table = bit_table(keys.select(F.xxhash64(key).alias("hash")), KEY_TABLE_LONGS)
    maybe = has_bit(table.scalar(), KEY_TABLE_LONGS, F.xxhash64(key))
    return docs.where(maybe), docs.where(~maybe)
