"""Group near-duplicate documents by MinHash sketches and exact verification.

A document is the set of its word shingles. Its sketch is filled in rounds: each
round throws every shingle into one of the sketch's bins, a bin keeps the smallest hash of the
earliest round that reached it, and after as many rounds as there are bins, every shingle is
thrown at one bin a round, so that every bin fills. The share of equal bins is close to
the similarity, with concentration bounds, after two or three rounds for most texts.

Documents that agree on a whole band of bins are candidates. Candidates are
tied together through the smallest document of each band value, and inside
each resulting cluster the similarities are computed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.operators.graph import connected_components
from flightlake.workspace import checkpoint_root

BANDS, BAND_BINS = 42, 6

_SIGNS = bytes(32 if b in b"\t\n\v\f\r " else b + 32 if 65 <= b <= 90 else b for b in range(256))
_RANDOM = np.random.default_rng(20)
_BYTES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTES[32] = 0
_ROUNDS = _RANDOM.integers(1, 2**63, 2 * BANDS * BAND_BINS, dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word: runs of anything but ASCII white space, with A-Z lower-cased."""
    text = text.translate(_SIGNS)
    if len(text) > 1 << 21 and (cut := text.find(b" ", 1 << 20)) >= 0:
        parts = []
        while cut >= 0:
            parts.append(_short_word_hashes(text[:cut]))
            text = text[cut + 1 :]
            cut = text.find(b" ", 1 << 20)
        return np.concatenate([*parts, _short_word_hashes(text)])
    return _short_word_hashes(text)


def _short_word_hashes(text: bytes) -> np.ndarray:
    data = np.frombuffer(b" " + text, np.uint8)
    inside = data != 32
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    powers = np.cumprod(np.full(int(place.max()) + 1, _ODD))
    return _mix(np.add.reduceat(_BYTES[data[starts[0] :]] * powers[place], starts - starts[0]))


def shingles(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct hashes of the text's runs of ``size`` words; of all its words, if fewer."""
    words = word_hashes((text or "").encode())
    if not len(words):
        return words
    runs = max(1, len(words) - size + 1)
    total = np.zeros(runs, np.uint64)
    for i in range(min(size, len(words))):
        total = _mix(total * _ODD + words[i : i + runs])
    return np.unique(total)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """The sketch of each set, one row each; no set may be empty."""
    bins = BANDS * BAND_BINS
    out = np.full(len(sets) * bins, np.iinfo(np.uint64).max)
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for number, seed in enumerate(_ROUNDS):
        thrown = _mix(values ^ seed)
        place = (thrown >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)
        if number >= bins:
            place = np.full(len(values), number - bins, np.uint64)
        kept = np.uint64(number << 32) | (thrown & np.uint64(0xFFFFFFFF))
        np.minimum.at(out, owner * bins + place.astype(np.int64), kept)
        open_sets = (out.reshape(-1, bins) == np.iinfo(np.uint64).max).any(axis=1)
        if not open_sets.any():
            break
        stay = open_sets[owner]
        values, owner = values[stay], owner[stay]
    return out.reshape(-1, bins)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each sketch."""
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None], len(sketch), axis=0)
    for i in range(BAND_BINS):
        keys = _mix(keys * _ODD + sketch[:, i::BAND_BINS])
    return keys.view(np.int64)


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it is tied to through sets of at least that similarity.

    One set after another is compared with all others at once, members of small groups first, until all
    sets that have not had their turn lie in one group; no later comparison could join anything.
    """
    sizes = np.array([len(s) for s in sets])
    _, names = np.unique(np.concatenate(sets), return_inverse=True)
    begins = np.cumsum(sizes) - sizes
    group, waiting = np.arange(len(sets)), np.ones(len(sets), bool)
    marked = np.zeros(int(names.max()) + 1, bool)
    while len(left := np.unique(group[waiting])) > 1:
        counts = np.bincount(group[waiting], minlength=len(sets))
        pivot = np.flatnonzero(waiting & (group == left[counts[left].argmin()]))[0]
        waiting[pivot] = False
        own = names[begins[pivot] : begins[pivot] + sizes[pivot]]
        marked[own] = True
        shared = np.add.reduceat(marked[names].astype(np.int64), begins)
        marked[own] = False
        close = 100 * shared >= percent * (sizes + sizes[pivot] - shared)
        joined = np.unique(group[close])
        group[np.isin(group, joined)] = joined[0]
    return group


def near_duplicates(
    documents: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    block_shingles: int = 2_000_000,
) -> DataFrame:
    """One row for each document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if at least ``percent`` per cent of their joint shingles are in both
    (five words each, unless stated). ``component_id`` is the smallest id that links lead
    to, and ``kept`` marks the document that has it, one of each group. Candidates miss a pair of similarity
    0.8 with a chance of 3 in a million; links themselves are exact.

    Ids are whole numbers. A text that is null or has no word has no shingles and is linked with
    nothing. Rows with the same id count as one document. A row without an id is linked with nothing, has a null component
    and is kept. Equal sets of shingles are compared once, for any number of copies. A cluster with more than
    ``block_shingles`` shingles is compared in blocks, each pair of blocks in a task of its own.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                sets = [shingles(text, shingle_words) for text in part.column(1).to_pylist()]
                full = [s for s in sets if len(s)]
                keys = iter(band_keys(sketches(full)) if full else ())
                sums = [_mix(s * _ODD) for s in sets]
                columns = [
                    part.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(s.sum().view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                    pa.array([int(_mix(s).sum().view(np.int64)) if len(s) else 0 for s in sums], pa.int64()),
                    pa.array([next(keys) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_a", "set_b", "bands"])

    profiles = texts.mapInArrow(profile, "id long, n_shingles long, set_a long, set_b long, bands array<long>").checkpoint()
    same_set = ["n_shingles", "set_a", "set_b"]
    sets = (
        profiles.where("id is not null and n_shingles > 0")
        .groupBy(*same_set)
        .agg(F.min("id").alias("node"), F.min_by("bands", "id").alias("bands"))
    )
    banded = sets.select("node", F.explode("bands").alias("band"))
    firsts = banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    candidates = banded.join(firsts, "band").where("node > first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    clusters = connected_components(candidates)

    members = (
        texts.join(clusters.hint("shuffle_hash"), texts["id"] == clusters["node"])
        .select("component", "node", "text")
        .mapInArrow(_with_shingles(shingle_words), "component long, node long, shingles binary")
    )
    sizes = (
        clusters.join(sets.select("node", "n_shingles"), "node")
        .groupBy("component")
        .agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    blocks = (
        members.join(sizes, "component")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "shingles")
    )

    def verify(cluster: pd.DataFrame) -> pd.DataFrame:
        cluster = cluster.sort_values("node", ignore_index=True)
        group = linked_groups([np.frombuffer(s, np.uint64) for s in cluster["shingles"]], percent)
        nodes = cluster["node"].to_numpy()
        return pd.DataFrame({"a": nodes, "b": nodes[group]})

    links = blocks.groupBy("component", "i", "j").applyInPandas(verify, "a long, b long").where("a <> b")
    components = connected_components(links).select("node", "component")
    labels = sets.select(*same_set, "node").join(components, "node", "left")
    labels = labels.select(*same_set, F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return profiles.drop("bands").join(labels, same_set, "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def _with_shingles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                sets = [shingles(text, size).tobytes() for text in part.column(2).to_pylist()]
                columns = [part.column(0), part.column(1), pa.array(sets, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["component", "node", "shingles"])

    return run
