"""Audit how the wording of each source differs from its language and from other sources.

The vocabulary of a language is found by refining byte prefixes, as iceberg queries do: prefixes of four bytes
are counted by the documents that hold them, those in too few documents are discarded, and only what
survives is extended to eight bytes, then sixteen, until no longer term is left open. A term whose prefix
was discarded is never counted itself.

Every task first adds up its own documents, so that what is shuffled grows with the vocabulary and not with the text.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.workspace import new_work_dir

FIRST_LENGTH = 4
# Letters of ASCII in lower case and all bytes of other characters; anything else parts terms.
_TERM_BYTES = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
_COUNTED = "lang string, source string, length int, prefix binary, complete boolean, count long"
_DISTANCES = "lang string, source string, item string, value long"


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, in lower case, and of characters beyond ASCII, as UTF-8."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _level(size: int) -> int:
    """The prefix length at which a term of ``size`` bytes is complete."""
    length = FIRST_LENGTH
    while length < size:
        length *= 2
    return length


def _count_batches(max_entries: int):
    """Occurrences by source (rows with a source), and documents by language of terms and of prefixes of longer terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences: defaultdict = defaultdict(Counter)
        documents: defaultdict = defaultdict(Counter)
        prefixes: defaultdict = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in occurrences.items():
                yield _as_batch(lang, source, [None] * len(found), True, found)
            for lang, found in documents.items():
                yield _as_batch(lang, None, [_level(len(t)) for t in found], True, found)
            for (lang, length), found in prefixes.items():
                yield _as_batch(lang, None, [length] * len(found), False, found)
            for counters in (occurrences, documents, prefixes):
                counters.clear()

        seen = 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                terms = terms_of(text)
                occurrences[lang, source].update(terms)
                distinct = set(terms)
                documents[lang].update(distinct)
                length, longer = FIRST_LENGTH, [t for t in distinct if len(t) > FIRST_LENGTH]
                while longer:
                    prefixes[lang, length].update({t[:length] for t in longer})
                    length *= 2
                    longer = [t for t in longer if len(t) > length]
                seen += len(distinct)
                if seen > max_entries:
                    seen = sum(map(len, occurrences.values())) + sum(map(len, documents.values()))
                    if seen > max_entries // 2:
                        yield from flush()
                        seen = 0
        yield from flush()

    return run


def _as_batch(lang: str, source: str | None, lengths: list, complete: bool, found: Counter) -> pa.RecordBatch:
    n = len(found)
    columns = [
        pa.repeat(pa.scalar(lang, pa.string()), n),
        pa.repeat(pa.scalar(source, pa.string()), n),
        pa.array(lengths, pa.int32()),
        pa.array(found.keys(), pa.binary(), size=n),
        pa.repeat(pa.scalar(complete), n),
        pa.array(found.values(), pa.int64(), size=n),
    ]
    return pa.RecordBatch.from_arrays(columns, ["lang", "source", "length", "prefix", "complete", "count"])


def _frequent_terms(counted: DataFrame, folder: str, min_documents: int) -> DataFrame:
    """``lang`` and ``term`` of all terms in enough documents, refined from their prefixes."""
    spark = counted.sparkSession
    length, survivors = FIRST_LENGTH, None
    while True:
        rows = counted.where(F.col("length") == length)
        if survivors is not None:
            rows = rows.withColumn("parent", F.substring("prefix", 1, length // 2))
            rows = rows.join(survivors, ["lang", "parent"], "left_semi")
        level = rows.groupBy("lang", "prefix", "complete").agg(F.sum("count").alias("documents"))
        level.where(F.col("documents") >= min_documents).write.parquet(f"{folder}/frequent/length={length}")
        frequent = spark.read.parquet(f"{folder}/frequent/length={length}")
        survivors = frequent.where("not complete").select("lang", F.col("prefix").alias("parent"))
        if survivors.isEmpty():
            break
        length *= 2
    frequent = spark.read.schema("lang string, prefix binary, complete boolean, length int").parquet(f"{folder}/frequent")
    # Stored alone, the terms are small enough in most corpora for Spark to send them to the counts instead of shuffling those.
    frequent.where("complete").select("lang", F.col("prefix").alias("term")).write.parquet(f"{folder}/kept")
    return spark.read.schema("lang string, term binary").parquet(f"{folder}/kept")


def _share(count: str, smoothing: int) -> Column:
    """The smoothed share of a term in billionths, rounded down, plus one; exact for any counts."""
    parts = f"1000000000BD * cast({count} + {smoothing} as decimal(20,0))"
    return F.expr(f"1 + ({parts}) div cast(greatest(1, total + {smoothing} * terms) as decimal(20,0))")


def _pair_distances(shares: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """For each source of this side, the summed differences to every other one over this part of the terms."""
    sources = sources.sort_values("source", ignore_index=True)
    terms, place = np.unique(shares["term"].to_numpy(), return_inverse=True) if len(shares) else ((), ())
    matrix = np.repeat(sources["unseen"].to_numpy(np.int64)[:, None], len(terms), axis=1)
    if len(shares):
        matrix[np.searchsorted(sources["source"].to_numpy(), shares["source"].to_numpy()), place] = shares["share"]
    made = [pd.DataFrame({"lang": [], "source": [], "item": [], "value": []})]
    names = sources["source"].to_numpy()
    for i in np.flatnonzero(sources["own"]):
        distance = np.abs(matrix - matrix[i]).sum(axis=1)
        frame = pd.DataFrame({"lang": sources["lang"][0], "source": names[i], "item": names, "value": distance})
        made.append(frame.drop(index=i))
    return pd.concat(made)


def source_divergence(
    documents: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    max_entries: int = 1_500_000,
    max_cells: int = 50_000,
    max_sources: int = 1000,
) -> DataFrame:
    """How far each source of a language is from the others, and which terms it favours.

    The terms of a language are those in at least ``min_documents`` of its documents. Each term has a share in
    each source and in the language, ``1 + floor(10**9 * (count + smoothing) / (N + smoothing * V))`` for
    ``N`` occurrences of all ``V`` terms. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * ``pair``: each other source of the language, with the summed difference of the shares of all terms;
    * ``term``: the ``top_terms`` terms that occur in the source and whose share there exceeds the language's most.

    Ranks start at 1, greatest value first, ties by item. A null text, language or source counts as an empty one; sources
    without any term still have their pairs; repeated rows are documents of their own; other
    columns are ignored; an empty table gives no rows. ``max_entries`` bounds what a task gathers before it
    hands on its counts, ``max_cells`` the table of sources and terms that one task compares, and ``max_sources`` for
    how many of the sources it does so.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "divergence")
    rows = documents.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        F.col(text_col).alias("text"),
    )
    rows.mapInArrow(_count_batches(max_entries), _COUNTED).write.parquet(f"{folder}/counted")
    counted = spark.read.schema(_COUNTED).parquet(f"{folder}/counted")
    kept = _frequent_terms(counted, folder, min_documents)

    complete = counted.where("source is not null").select("lang", "source", F.col("prefix").alias("term"), "count")
    counts = complete.join(kept, ["lang", "term"], "left_semi").groupBy("lang", "source", "term")
    counts.agg(F.sum("count").alias("count")).write.parquet(f"{folder}/counts")
    counts = spark.read.schema("lang string, source string, term binary, count long").parquet(f"{folder}/counts")

    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").na.fill(0, ["total"])
    languages = (
        groups.groupBy("lang")
        .agg(F.count(F.lit(1)).alias("sources"), F.sum("total").alias("lang_total"))
        .join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left")
        .na.fill(0, ["terms"])
    )
    groups.join(languages, "lang").write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share("count", smoothing))

    # Terms and sources are dealt over as many parts as it takes to bound the table that one task compares.
    parts = F.ceil(F.col("terms") * F.col("sources") / max_cells).cast("int")
    n_sides = F.ceil(F.col("sources") / max_sources).cast("int")
    sides = F.explode(F.sequence(F.lit(0), n_sides - 1)).alias("side")
    part = F.pmod(F.xxhash64("term"), parts).cast("int").alias("part")
    dealt = shares.select("lang", "source", "term", "share", part, sides)
    listed = (
        groups.select("*", sides)
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.greatest(parts, F.lit(1)) - 1)))
        .withColumn("own", F.pmod(F.xxhash64("source"), n_sides) == F.col("side"))
        .select("lang", "part", "side", "source", "own", _share("0", smoothing).alias("unseen"))
    )
    by = ("lang", "part", "side")
    distances = dealt.groupBy(*by).cogroup(listed.groupBy(*by)).applyInPandas(_pair_distances, _DISTANCES)
    pairs = distances.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    spoken = counts.groupBy("lang", "term").agg(F.sum("count").alias("count"))
    spoken = spoken.join(languages.withColumnRenamed("lang_total", "total"), "lang")
    usual = spoken.select("lang", "term", _share("count", smoothing).alias("usual"))
    favoured = shares.join(usual, ["lang", "term"]).where("share > usual")
    favoured = favoured.select("lang", "source", F.col("term").cast("string").alias("item"), F.expr("share - usual").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = pairs.select("*", F.lit("pair").alias("part"), F.row_number().over(order).alias("rank"))
    favoured = favoured.select("*", F.lit("term").alias("part"), F.row_number().over(order).alias("rank"))
    return pairs.select(columns).union(favoured.where(F.col("rank") <= top_terms).select(columns))
