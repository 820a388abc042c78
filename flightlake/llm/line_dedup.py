"""Drop lines that another document already holds.

Lines travel as hashes only. They are dealt out by ranges of their hash and read in the order of document
and position, so that the first document of each repeated line comes first; every
other document gets back a bitmap of the lines to drop, of which only
the 64-line words with a dropped line are stored. Texts never leave
their rows, except to meet their bitmap. Everything is built from column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SPACE = " \t\n\v\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without white space at its ends, with A-Z in lower case."""
    bare = F.btrim(line, F.lit(_SPACE))
    # lower() is much faster and the same where all characters are ASCII.
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def lines_of(text: Column) -> Column:
    """A null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _first_id(*keys: str) -> Column:
    """The first document of each key, read in the order of document and position."""
    return F.first("id").over(Window.partitionBy(*keys).orderBy("id", "place"))


def repeated_line_bitmaps(
    documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_length: int = 10, shares: int = 64
) -> DataFrame:
    """For each document that loses lines, which ones.

    A line goes if its key has at least ``min_length`` code points and a document with a smaller
    id has the same key. Returns ``id``, ``text_hash`` and ``dropped``, the 64-bit words that have a dropped line, each with
    its number: line ``i`` goes if bit ``i % 64`` of word ``i / 64`` is set.

    Rows without an id take no part. Rows with the same id count as one document, so they take
    nothing from each other; ``text_hash`` tells them apart.
    """
    text = F.col(text_col)
    lines = (
        documents.where(F.col(id_col).isNotNull())
        # Hashed and split before the lines are dealt out, or each line would carry and hash the whole text.
        .select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), lines_of(text).alias("lines"))
        .select("id", "text_hash", F.posexplode("lines"))
        .select("id", "text_hash", F.col("pos").alias("place"), line_key(F.col("col")).alias("key"))
        .where(F.length("key") >= min_length)
        .select("id", "text_hash", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    # A line may be in most documents: the first pass reads each range in shares by document, so that such a
    # line is spread over ranges, and only the first document of each share goes on to the second pass.
    spread = lines.withColumn("share", F.pmod(F.xxhash64("id"), F.lit(shares)))
    ranges = spread.repartitionByRange("h1", "h2", "share").withColumn("first", _first_id("h1", "h2", "share"))
    finals = ranges.where("id = first").withColumn("first", _first_id("h1", "h2"))
    later = ranges.where("id > first").select("id", "text_hash", "place")
    words = (
        later.union(finals.where("id > first").select("id", "text_hash", "place"))
        .groupBy("id", "text_hash", F.expr("place div 64").cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, place % 64)")).alias("bits"))
    )
    return words.groupBy("id", "text_hash").agg(F.collect_list(F.struct("word", "bits")).alias("dropped"))


def _dropped_places(words: Column) -> Column:
    """The numbers of the lines that the bitmap words mark."""
    bits = F.sequence(F.lit(0), F.lit(63))
    marked = F.transform(words, lambda w: F.transform(F.filter(bits, lambda b: F.getbit(w["bits"], b) == 1), lambda b: w["word"] * 64 + b))
    return F.flatten(marked)


def drop_repeated_lines(
    documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_length: int = 10
) -> DataFrame:
    """Every document with its text less the lines that a document with a smaller id holds.

    Adds ``n_lines`` (before) and ``n_dropped``, in place of columns so named. The lines that stay
    are joined by line feeds; a document can end up with an empty text, but no row is dropped.
    A null text stays null. See ``repeated_line_bitmaps`` for null and repeated ids.
    """
    bitmaps = repeated_line_bitmaps(documents, id_col=id_col, text_col=text_col, min_length=min_length)
    bitmaps = bitmaps.select(F.struct("id", "text_hash").alias("_row"), F.col("dropped").alias("_dropped"))
    text = F.col(text_col)
    marked = documents.drop("n_lines", "n_dropped").withColumn(
        "_row", F.when(F.col(id_col).isNotNull(), F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash")))
    )
    met = marked.join(bitmaps.hint("shuffle_hash"), "_row", "left")
    met = met.withColumns({"_lines": lines_of(text), "_gone": _dropped_places(F.col("_dropped"))})
    places = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_gone")
    kept = F.transform(places, lambda i: F.get("_lines", i))
    n_lines = F.size("_lines").cast("long")
    n_dropped = F.coalesce(F.size("_gone"), F.lit(0))
    new_text = F.when(F.col("_dropped").isNull(), text).otherwise(F.array_join(kept, "\n"))
    columns = [new_text.alias(c) if c == text_col else F.col(c) for c in documents.drop("n_lines", "n_dropped").columns]
    return met.select(*columns, n_lines.alias("n_lines"), n_dropped.cast("long").alias("n_dropped"))
