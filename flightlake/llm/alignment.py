"""Align the tokens that two tokenizers make of the same texts, by the bytes they cover.

Tokens of both sides are put on one line of byte offsets, a batch of documents at a time. An as-of merge, keyed by
document, finds for each token's start the token of the other side that covers it. Both directions
together give every overlapping pair once. Where the two tokens of a pair end at the same byte, a group of tokens
closes: inside a group each token of one side is linked with each of the other.

How often the corpus links two token ids is counted by blocks of documents, so that only the distinct links of a
block are shuffled and its documents meet their counts again in one small group.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from flightlake.llm.batches import byte_signs
from flightlake.workspace import new_work_dir

# How byte-level vocabularies split texts before they merge bytes.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PIECE_SPACE = "▁"


class Side:
    """One tokenizer: ``encode`` gives the ids of each text, ``pieces`` the bytes of each id."""

    def __init__(self, encode: Callable[[list[str]], list], pieces: list[bytes]):
        self.encode, self.pieces = encode, pieces
        self.lengths = np.array([len(piece) for piece in pieces], np.int64)
        # The ids in decimal with each sign that may follow them in a written group.
        self.written = [f"{i}{sign}" for i in range(len(pieces)) for sign in ",|;"]


@cache
def byte_level_side(path: str) -> Side:
    """A byte-level BPE file of the tokenizers library; a space is put before each text.

    If ids are in the order of the merges, as usual, tiktoken encodes with the same vocabulary several times faster.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    signs, vocabulary = byte_signs(), stored["model"]["vocab"]
    special = {token["content"]: token["id"] for token in stored["added_tokens"]}
    known = {bytes(map(signs.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
    pieces = [b""] * (max([*vocabulary.values(), *special.values()]) + 1)
    for piece, i in known.items():
        pieces[i] = piece
    merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
    made = [vocabulary["".join(m)] for m in merges]
    splits = {**(stored["pre_tokenizer"] or {}), "trim_offsets": None}
    plain = splits == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": None, "use_regex": True}
    if plain and not stored["normalizer"] and made == sorted(made) and min(made) >= 256:
        fast = tiktoken.Encoding("byte-level", pat_str=_WORDS, mergeable_ranks=known, special_tokens={})
        return Side(lambda texts: [fast.encode_ordinary(" " + text) for text in texts], pieces)
    slow = Tokenizer.from_file(path)
    slow.encode_special_tokens = True
    return Side(lambda texts: [slow.encode(" " + text, add_special_tokens=False).ids for text in texts], pieces)


@cache
def piece_side(path: str) -> Side:
    """A sentencepiece model, which puts a space before each text itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)

    def piece(i: int) -> bytes:
        if model.is_byte(i):
            return bytes([int(model.id_to_piece(i)[1:-1], 16)])
        return model.id_to_piece(i).replace(_PIECE_SPACE, " ").encode()

    return Side(lambda texts: model.encode(texts, num_threads=1), [piece(i) for i in range(model.get_piece_size())])


def _tokens(ids: list, side: Side) -> pd.DataFrame:
    """All tokens of a batch in order: document, id, start and end, in bytes from the start of the batch."""
    token = np.array(list(chain.from_iterable(ids)), np.int64)
    length = side.lengths[token]
    end = np.cumsum(length)
    document = np.repeat(np.arange(len(ids)), [len(row) for row in ids])
    return pd.DataFrame({"document": document, "token": token, "start": end - length, "end": end, "place": np.arange(len(token))})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The places of all overlapping pairs of tokens, in the order of their bytes."""
    on = {"on": "start", "by": "document"}
    key = ["start", "document"]
    for_a = pd.merge_asof(a[key], b[[*key, "place"]], **on)["place"].to_numpy()
    for_b = pd.merge_asof(b[key], a[[*key, "place"]], **on)["place"].to_numpy()
    # A pair whose tokens start together is found from both sides.
    alone = a["start"].to_numpy()[for_b] != b["start"].to_numpy()
    left = np.concatenate([a["place"].to_numpy(), for_b[alone]])
    right = np.concatenate([for_a, b["place"].to_numpy()[alone]])
    order = np.argsort(left + right, kind="stable")
    return left[order], right[order]


def _groups(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of both sides, numbered from 0."""
    left, right = overlaps(a, b)
    closes = a["end"].to_numpy()[left] == b["end"].to_numpy()[right]
    number = np.cumsum(closes) - closes
    of_a, of_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    of_a[left], of_b[right] = number, number
    return of_a, of_b


def _counted(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, each with the sum of its weights."""
    if not len(keys):
        return keys, weights
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(weights[order], first)


def _links(a: pd.DataFrame, b: pd.DataFrame, of_a: np.ndarray, of_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each document's distinct pairs of linked ids: document, ids of both sides and how many links."""
    n = int(of_a[-1]) + 1 if len(of_a) else 0
    single = (np.bincount(of_a, minlength=n) == 1) & (np.bincount(of_b, minlength=n) == 1)
    token_a, token_b = a["token"].to_numpy(), b["token"].to_numpy()
    one_a, one_b = single[of_a], single[of_b]
    document = a["document"].to_numpy()[one_a]
    # In larger groups equal ids are taken together first, so that a long group stays small.
    ids_a, times_a = _counted(of_a[~one_a] << 20 | token_a[~one_a], np.ones((~one_a).sum(), np.int64))
    ids_b, times_b = _counted(of_b[~one_b] << 20 | token_b[~one_b], np.ones((~one_b).sum(), np.int64))
    begin = np.searchsorted(ids_b >> 20, ids_a >> 20)
    partners = np.searchsorted(ids_b >> 20, ids_a >> 20, side="right") - begin
    at_a = np.repeat(np.arange(len(ids_a)), partners)
    at_b = np.arange(len(at_a)) + np.repeat(begin - np.cumsum(partners) + partners, partners)
    owner = np.zeros(n, np.int64)
    owner[of_a] = a["document"].to_numpy()
    mask = (1 << 20) - 1
    document = np.concatenate([document, owner[ids_a[at_a] >> 20]])
    left = np.concatenate([token_a[one_a], ids_a[at_a] & mask])
    right = np.concatenate([token_b[one_b], ids_b[at_b] & mask])
    times = np.concatenate([np.ones(int(one_a.sum()), np.int64), times_a[at_a] * times_b[at_b]])
    keys, times = _counted(document << 40 | left << 20 | right, times)
    return keys >> 40, keys >> 20 & mask, keys & mask, times


def _written_groups(a: pd.DataFrame, b: pd.DataFrame, of_a: np.ndarray, of_b: np.ndarray, sides: tuple[Side, Side], n: int) -> list[str]:
    """The groups of each of ``n`` documents as text, such as ``11,12|7;13|8,9``."""
    count_a, count_b = np.bincount(of_a), np.bincount(of_b)
    before_a, before_b = np.cumsum(count_a) - count_a, np.cumsum(count_b) - count_b
    last_a = np.append(of_a[1:] != of_a[:-1], True)[: len(a)]
    last_b = np.append(of_b[1:] != of_b[:-1], True)[: len(b)]
    codes = np.empty(len(a) + len(b), np.int64)
    codes[a["place"].to_numpy() + before_b[of_a]] = 3 * a["token"].to_numpy() + last_a
    codes[b["place"].to_numpy() + (before_a + count_a)[of_b]] = 3 * b["token"].to_numpy() + 2 * last_b + len(sides[0].written)
    sizes = np.bincount(a["document"], minlength=n) + np.bincount(b["document"], minlength=n)
    parts = map((sides[0].written + sides[1].written).__getitem__, codes.tolist())
    return ["".join(islice(parts, size))[:-1] for size in sizes.tolist()]


def _align(texts: list[str | None], sides: tuple[Side, Side]) -> list[pa.Array]:
    """The columns of ``_ALIGNED`` for a batch of texts."""
    n = len(texts)
    full = [text or "" for text in texts]
    ids = [side.encode(full) for side in sides]
    for i, text in enumerate(full):
        wanted = b" " + text.encode()
        if not text or any(b"".join(map(side.pieces.__getitem__, row[i])) != wanted for side, row in zip(sides, ids, strict=True)):
            ids[0][i] = ids[1][i] = []
    a, b = (_tokens(rows, side) for rows, side in zip(ids, sides, strict=True))
    of_a, of_b = _groups(a, b)
    document, left, right, times = _links(a, b, of_a, of_b)
    starts_group = np.append(True, of_a[1:] != of_a[:-1])[: len(a)]
    counts = [
        np.bincount(a["document"], minlength=n),
        np.bincount(b["document"], minlength=n),
        np.bincount(a["document"][starts_group], minlength=n),
        np.array([int(part.sum()) for part in np.split(times, np.searchsorted(document, np.arange(1, n)))]) if n else np.zeros(0),
    ]
    offsets = pa.array(np.searchsorted(document, np.arange(n + 1)), pa.int32())
    return [
        *(pa.array(c.astype(np.int64)) for c in counts),
        pa.array(_written_groups(a, b, of_a, of_b, sides, n), pa.string()),
        pa.ListArray.from_arrays(offsets, pa.array(left << 32 | right)),
        pa.ListArray.from_arrays(offsets, pa.array(times)),
    ]


_ALIGNED = ["n_a", "n_b", "n_groups", "n_links", "groups", "links", "times", "block"]


def align_tokens(
    documents: DataFrame,
    byte_level_path: str,
    piece_path: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    batch_chars: int = 2_000_000,
) -> DataFrame:
    """Align two tokenizations of every text: A by a byte-level BPE file, B by a sentencepiece model.

    Both encode a space and the text; special tokens are neither added nor read from texts. Returns the id column and

    * ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens, groups and linked pairs of tokens;
    * ``groups``: the ids of each group in order, such as ``11,12|7;13|8,9``;
    * ``links``, ``times``: each distinct pair of linked ids, as ``a * 2**32 + b``, and how often it is linked;
    * ``block``: a number shared by the documents aligned together, about ``batch_chars`` characters.

    A text that is null or empty, or that a tokenizer doesn't keep byte for byte, has no tokens: its counts are 0 and its
    lists empty. Each row is aligned for itself, whatever its id; other columns are ignored; an empty
    table gives no rows. Both files must be readable on every executor.
    """
    kinds = [LongType()] * 4 + [StringType()] + [ArrayType(LongType())] * 2 + [LongType()]
    schema = StructType([StructField("id", documents.schema[id_col].dataType), *map(StructField, _ALIGNED, kinds)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = byte_level_side(byte_level_path), piece_side(piece_path)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            edges = np.flatnonzero(np.diff(sizes // batch_chars, prepend=0)).tolist()
            for begin, end in pairwise([0, *edges, len(batch)]):
                if begin < end:
                    part = batch.slice(begin, end - begin)
                    columns = _align(part.column(1).to_pylist(), sides)
                    blocks = pa.repeat(pa.scalar(block), len(part))
                    yield pa.RecordBatch.from_arrays([part.column(0), *columns, blocks], schema.names)
                    block += 1

    found = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)
    return found.withColumnRenamed("id", id_col)


def count_links(aligned: DataFrame) -> DataFrame:
    """Every row of ``align_tokens`` with what the whole corpus says about its links.

    The count of a pair of ids is the number of rows that hold it linked. ``count_sum`` adds it up over all links of
    the row, and ``n_best`` counts the links whose count is the highest of their A id, ties included. Other columns stay;
    ``links``, ``times`` and ``block`` are used up.
    """
    spark = aligned.sparkSession
    folder = new_work_dir(spark, "token-links")
    aligned.write.parquet(f"{folder}/aligned")
    aligned = spark.read.parquet(f"{folder}/aligned")
    held = aligned.select("block", F.explode("links").alias("link")).groupBy("block", "link").agg(F.count(F.lit(1)).alias("rows"))
    held.write.parquet(f"{folder}/held")
    held = spark.read.parquet(f"{folder}/held")

    counts = held.groupBy("link").agg(F.sum("rows").alias("count")).withColumn("a", F.shiftright("link", 32))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    rated = counts.join(highest, "a").select("link", "count", (F.col("count") == F.col("highest")).alias("best"))
    rated = held.select("block", "link").join(rated, "link")

    kept = [f for f in aligned.schema.fields if f.name not in ("links", "times", "block")]
    schema = StructType([*kept, StructField("n_best", LongType()), StructField("count_sum", LongType())])

    def meet(rows: pa.Table, rated: pa.Table) -> pa.Table:
        rated = rated.sort_by("link")
        flat = pc.list_flatten(rows["links"]).to_numpy()
        at = np.searchsorted(rated["link"].to_numpy(), flat)
        times = pc.list_flatten(rows["times"]).to_numpy()
        ends = np.cumsum(pc.list_value_length(rows["links"]).to_numpy())
        made = []
        for values in (rated["best"].to_numpy(), rated["count"].to_numpy()):
            total = np.concatenate([[0], np.cumsum(times * values[at])])
            made.append(pa.array(np.diff(total[ends], prepend=0), pa.int64()))
        return pa.table([*(rows[f.name] for f in kept), *made], schema.names)

    return aligned.groupBy("block").cogroup(rated.groupBy("block")).applyInArrow(meet, schema)
