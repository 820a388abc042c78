"""Remove passages that an earlier document holds, by distributed sorting of suffixes.

Only the first ``length`` bytes of a suffix matter here, so the difference-cover construction of
suffix arrays needs a single level. The cover is a set of residues such that any two positions have a
shift, smaller than its period, that moves both onto covered residues. Hence:

0. *Set copies aside.* A text that equals one of a smaller id is removed whole.
1. *Sort the sample.* Covered positions are named by the bytes that any repeated passage around
   them must share, and the names are sorted by range. Two equal passages always share a name.
2. *Merge the rest.* Only suffixes close before a repeated name can begin a repeated
   passage. Whatever their residue, these are sorted by their whole first ``length`` bytes.
3. *Compare neighbours.* Of equal prefixes, the one in the smallest document stays; all others are removed.

Texts are grouped into blocks of a few megabytes. A block sends each range one sorted,
compressed list of keys and gets back one bit for each key, so no position ever becomes a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, cached_property
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIOD, COVER = 13, (0, 1, 3, 9)

_LAST = np.iinfo(np.int64).max
_STRETCH = 1 << 19
_RANDOM = np.random.default_rng(50)
_BYTES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x5851F42D4C957F2D
_REQUEST = "step int, slot int, block long, keys binary, ids binary"
_REPLY = "block long, step int, slot int, bits binary"


@cache
def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(_STRETCH + 4096, base % 2**64, np.uint64))


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each position on, as far as they fit."""
    count = max(0, len(data) - size + 1)
    out = np.empty(count, np.uint64)
    up, down = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))
    for at in range(0, count, _STRETCH):
        here = min(_STRETCH, count - at)
        sums = np.zeros(here + size, np.uint64)
        np.cumsum(_BYTES[data[at : at + here + size - 1]] * up[: here + size - 1], out=sums[1:])
        mixed = (sums[size:] - sums[:here]) * down[:here]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        out[at : at + here] = mixed ^ (mixed >> np.uint64(32))
    return out


def _squeeze(numbers: np.ndarray) -> bytes:
    """Bytes of equal weight stand together, which lets the upper ones shrink."""
    import zstandard

    return zstandard.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _widen(data: bytes, kind: type) -> np.ndarray:
    import zstandard

    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(kind).ravel()


@cache
def _pattern(bits: int) -> np.ndarray:
    """Which of the first ``2 ** bits`` positions of a text are covered."""
    return np.resize(np.isin(np.arange(PERIOD), COVER), 1 << bits)


class Block:
    """Some documents, by id, with their bytes one after another.

    Step 0 asks for each text whether another document has it too, step 1 for each name of
    the sample, step 2 for each prefix. Every step uses the replies to the steps before it.
    """

    def __init__(self, row: pd.Series, replies: pd.DataFrame | None, length: int, width: int, slots: int):
        import zstandard

        self.number, self.length, self.width, self.slots, self.replies = row["block"], length, width, slots, replies
        self.all_ids, self.all_sizes = np.asarray(row["ids"]), np.asarray(row["sizes"])
        self.all_data = zstandard.decompress(row["data"])

    @cached_property
    def texts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A hash of every text of at least ``length`` bytes, its document's id and its place in the block."""
        ends = np.cumsum(self.all_sizes)
        long = np.flatnonzero(self.all_sizes >= self.length)
        view = memoryview(self.all_data)
        hashes = [
            int.from_bytes(blake2b(view[ends[i] - self.all_sizes[i] : ends[i]], digest_size=8).digest()) for i in long
        ]
        return np.array(hashes, np.uint64), self.all_ids[long], long

    @cached_property
    def copies(self) -> np.ndarray:
        """Whether each document has the text of one with a smaller id."""
        keys, ids, places = self.texts
        out = np.zeros(len(self.all_ids), bool)
        out[places[self._is_later(0, keys, ids)]] = True
        return out

    @cached_property
    def kept(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids, first positions and sizes of the documents that are no copies, and their joined bytes."""
        sizes = self.all_sizes[~self.copies]
        data = np.frombuffer(self.all_data, np.uint8)[np.repeat(~self.copies, self.all_sizes)]
        return self.all_ids[~self.copies], np.cumsum(sizes) - sizes, sizes, data

    def _starts(self, size: int, covered: bool) -> np.ndarray:
        """Positions of strings of ``size`` bytes that end in the same document; only covered ones, if so asked."""
        _, begins, sizes, data = self.kept
        fits = np.zeros(len(data), bool)
        pattern = _pattern(int(sizes.max(initial=1)).bit_length()) if covered else None
        for begin, count in zip(begins.tolist(), (sizes - size + 1).tolist(), strict=True):
            if count > 0:
                fits[begin : begin + count] = pattern[:count] if covered else True
        return fits

    @cached_property
    def sample(self) -> tuple[np.ndarray, np.ndarray]:
        """Covered positions and their names of ``width`` bits."""
        size = self.length - PERIOD + 1
        places = np.flatnonzero(self._starts(size, covered=True))
        return places, window_hashes(self.kept[3], size)[places] >> np.uint64(64 - self.width)

    @cached_property
    def names(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct names in order, and whether the block itself has them more than once."""
        names = np.sort(self.sample[1])
        begins = np.flatnonzero(np.diff(names, prepend=~names[:1]))
        return names[begins], np.diff(begins, append=len(names)) > 1

    @cached_property
    def prefixes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions less than a period before a repeated name, the hash of their prefix and their document."""
        ids, begins, _, data = self.kept
        places, found = self.sample
        names, twice = self.names
        found = places[_within(names[self._answers(1, names, self.width) | twice], found)]
        near = np.zeros(len(data) + 1, np.int8)
        np.add.at(near, np.maximum(found - PERIOD + 1, 0), 1)
        np.subtract.at(near, found + 1, 1)
        starts = np.flatnonzero((np.cumsum(near[:-1], dtype=np.int32) > 0) & self._starts(self.length, covered=False))
        keys = window_hashes(data, self.length)[starts] if len(starts) else np.zeros(0, np.uint64)
        return starts, keys, ids[np.searchsorted(begins, starts, side="right") - 1]

    def _edges(self, keys: np.ndarray, width: int) -> list[int]:
        """Where the sorted keys pass from one range to the next; ranges are equally wide."""
        bounds = np.arange(1, self.slots, dtype=np.uint64) << np.uint64(width - (self.slots.bit_length() - 1))
        return [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]

    def ask(self, step: int) -> list[tuple]:
        """The distinct keys of a step, each with the smallest document that has it, dealt out to ranges."""
        if step == 1:
            keys, width = self.names[0], self.width
            ids = np.zeros(len(keys), np.int64)
        else:
            width = 64
            keys, ids = _first_owners(*(self.prefixes[1:] if step else self.texts[:2]))
        edges = self._edges(keys, width)
        return [
            (step, slot, self.number, _squeeze(np.diff(keys[a:b], prepend=np.uint64(0))), _squeeze(ids[a:b]))
            for slot, (a, b) in enumerate(zip(edges, edges[1:], strict=False))
            if b > a
        ]

    def _answers(self, step: int, keys: np.ndarray, width: int) -> np.ndarray:
        """The bits that came back for the sorted keys of a step."""
        edges, out = self._edges(keys, width), np.zeros(len(keys), bool)
        replies = self.replies[self.replies["step"] == step]
        for slot, bits in zip(replies["slot"], replies["bits"], strict=True):
            a, b = edges[slot], edges[slot + 1]
            out[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
        return out

    def _is_later(self, step: int, keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """For each key, whether a document smaller than its own has it."""
        known, first = _first_owners(keys, ids)
        if not len(known):
            return np.zeros(0, bool)
        at = np.searchsorted(known, keys)
        return self._answers(step, known, 64)[at] | (first[at] < ids)

    def results(self) -> Iterator[tuple]:
        """For each document its id, its size, the removed spans and the other bytes."""
        starts, keys, owners = self.prefixes
        starts = starts[self._is_later(2, keys, owners)]
        _, begins, sizes, data = self.kept
        change = np.zeros(len(data) + 1, np.int32)
        np.add.at(change, starts, 1)
        np.subtract.at(change, starts + self.length, 1)
        gone = np.cumsum(change[:-1]) > 0
        left = iter(zip(begins.tolist(), sizes.tolist(), strict=True))
        for doc, size, copy in zip(self.all_ids, self.all_sizes.tolist(), self.copies, strict=True):
            if copy:
                yield doc, size, [{"start": 0, "end": size}], b""
                continue
            begin, _ = next(left)
            here = gone[begin : begin + size]
            edges = np.flatnonzero(np.diff(here.astype(np.int8), prepend=0, append=0)).tolist()
            spans = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]
            yield doc, size, spans, data[begin : begin + size][~here].tobytes()


def _within(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _first_owners(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, with the smallest owner of each."""
    order = np.argsort(keys)
    keys = keys[order]
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[begins], np.minimum.reduceat(owners[order], begins) if len(keys) else owners


def _compare(requests: pd.DataFrame) -> pd.DataFrame:
    """Sort the keys of one range. A key's bit is set if another block has it: in a smaller document, or (step 1) at all."""
    lists = [np.cumsum(_widen(keys, np.uint64)) for keys in requests["keys"]]
    ordered = np.sort(np.concatenate(lists))
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    del ordered
    least = np.full(len(shared), _LAST)
    met = []
    for keys, ids in zip(lists, requests["ids"], strict=True):
        here = np.flatnonzero(_within(shared, keys))
        at, own = np.searchsorted(shared, keys[here]), _widen(ids, np.int64)[here]
        least[at] = np.minimum(least[at], own)
        met.append((here, at, own))
    bits = []
    for keys, (here, at, own), step in zip(lists, met, requests["step"], strict=True):
        set_bits = np.zeros(len(keys), bool)
        set_bits[here] = True if step == 1 else least[at] < own
        bits.append(np.packbits(set_bits).tobytes())
    return pd.DataFrame({"block": requests["block"], "step": requests["step"], "slot": requests["slot"], "bits": bits})


def remove_repeated_passages(
    documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 50, block_bytes: int = 2 << 20
) -> DataFrame:
    """Each document less every byte under a ``length``-byte string that also starts in a document with a smaller id.

    Returns the id column, ``n_bytes`` (of the text in UTF-8), ``removed`` (spans in bytes, in order) and
    ``kept`` (the other bytes). All strings are taken from the texts as given, not from what is left of them.

    Ids are whole numbers. A null text is an empty one. Rows with the same id take
    nothing from each other; rows without an id come after all others. Every row is returned; an empty table gives no rows.
    """
    if length < PERIOD + 8:
        raise ValueError(f"passages must have at least {PERIOD + 8} bytes")
    texts = documents.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(int(_LAST))).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    total = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 1
    width = min(64, total.bit_length() + 10)
    slots = 1 << max(0, (total // 4_000_000).bit_length())

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        number = TaskContext.get().partitionId() << 32
        names = ["block", "ids", "sizes", "data"]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        held: list[tuple[int, bytes]] = []

        def close() -> pa.RecordBatch:
            nonlocal number
            held.sort(key=lambda pair: pair[0])
            row = [number, [i for i, _ in held], [len(t) for _, t in held], zstandard.compress(b"".join(t for _, t in held))]
            number += 1
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds, strict=True)], names)

        size = 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                held.append((doc, text.as_py().encode()))
                size += len(held[-1][1])
                if size >= block_bytes:
                    yield close()
                    size = 0
        if held:
            yield close()

    blocks = texts.mapInArrow(gather, "block long, ids array<long>, sizes array<long>, data binary")

    def opened(row: pd.Series, replies: pd.DataFrame | None = None) -> Block:
        return Block(row, replies, length, width, slots)

    def ask_texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, row in frame.iterrows():
                yield pd.DataFrame(opened(row).ask(0), columns=_columns(_REQUEST))

    def ask(step: int):
        def run(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
            made = [request for _, row in rows.iterrows() for request in opened(row, replies).ask(step)]
            return pd.DataFrame(made, columns=_columns(_REQUEST))

        return run

    def remove(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        made = [result for _, row in rows.iterrows() for result in opened(row, replies).results()]
        return pd.DataFrame(made, columns=["id", "n_bytes", "removed", "kept"])

    # Each step groups the same blocks in the same way, so that one shuffle of them serves all steps.
    replies = blocks.mapInPandas(ask_texts, _REQUEST).groupBy("slot").applyInPandas(_compare, _REPLY)
    for step in (1, 2):
        asked = blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInPandas(ask(step), _REQUEST)
        replies = replies.union(asked.groupBy("slot").applyInPandas(_compare, _REPLY))
    found = blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInPandas(
        remove, "id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary"
    )
    return found.select(F.nullif("id", F.lit(int(_LAST))).alias(id_col), "n_bytes", "removed", "kept")


def _columns(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]
