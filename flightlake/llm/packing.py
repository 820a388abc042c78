"""Pack tokenized examples into training sequences by vector bin packing.

A sequence has three limits at once: tokens, segments (pieces of examples) and
tokens that bear loss. Each example is a vector of those three demands. A bin
takes, of the examples that still fit, the one whose demand has the largest dot
product with the room that is left, so that an example that is heavy where the
bin is still empty goes first. When nothing fits whole, an example is cut to
the room that is left. What cannot fill a sequence is stored in sequences whose
lengths are powers of two, which need no padding either.

Every task packs its own examples: nothing is shuffled, and a repeated task
makes the same sequences again from the same input split.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from flightlake.llm.batches import byte_signs

# Words of Latin letters with marks of ASCII behind them: marks other than apostrophes never join the word's tokens.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class WordEncoder:
    """Encodes many lower-case words of letters at once, with the vocabulary of a BPE file that marks the ends of words.

    A space stands for the mark, so that tiktoken can merge the same pieces in the same order; a token that
    ends with it ends a word.
    """

    MARK = "</w>"

    def __init__(self, vocabulary: dict[str, int]):
        import tiktoken

        signs, mark = byte_signs(), self.MARK
        pieces = {t: bytes(map(signs.__getitem__, t.removesuffix(mark))) + b" " * t.endswith(mark) for t in vocabulary}
        ranks = {piece: vocabulary[token] for token, piece in pieces.items()}
        self._encoding = tiktoken.Encoding("words", pat_str=r"\p{L}+ ", mergeable_ranks=ranks, special_tokens={})
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends[[vocabulary[token] for token in vocabulary if token.endswith(mark)]] = True

    def encode(self, words: list[str]) -> list[bytes]:
        ids = np.array(self._encoding.encode_ordinary("".join(f"{word} " for word in words)), "<u4")
        edges = (4 * np.flatnonzero(self._ends[ids]) + 4).tolist()
        held = ids.tobytes()
        return [held[a:b] for a, b in pairwise([0, *edges])]


def _word_encoder(path: str) -> WordEncoder | None:
    """One for files that lower-case texts, part letters from other signs and mark the ends of words; else None."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    model = stored["model"]
    steps = [step["type"] for step in (stored["normalizer"] or {}).get("normalizers", [])]
    splits = [step.get("pattern", {}).get("Regex", "") for step in (stored["pre_tokenizer"] or {}).get("pretokenizers", [])]
    if "Lowercase" not in steps or model.get("end_of_word_suffix") != WordEncoder.MARK or not any(r"|[\p{L}]+|" in s for s in splits):
        return None
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    special = {token["content"] for token in stored["added_tokens"]}
    ordered = merged == sorted(merged) and merged[0] >= 512
    return WordEncoder({t: i for t, i in model["vocab"].items() if t not in special}) if ordered else None


class CachedTokenizer:
    """Token ids of whole texts, put together from those of their parts between spaces.

    For a tokenizer whose tokens never cross a space. Each distinct part is
    encoded once; ``max_parts`` bounds how many are remembered.
    """

    def __init__(self, path: str, max_parts: int = 700_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._words = _word_encoder(path)
        self._max_parts = max_parts
        self._ids: dict[str, bytes] = {}

    def _encode(self, parts: list[str]) -> None:
        """Encode the parts as one text and deal its ids out by where they start; one call a part is slow."""
        for at in range(0, len(parts), 5000):
            some = parts[at : at + 5000]
            made = self._tokenizer.encode(" ".join(some), add_special_tokens=False)
            ids = np.array(made.ids, "<u4").tobytes()
            begins = np.cumsum([0, *(len(part) + 1 for part in some)])
            starts = np.array(made.offsets, np.int64).reshape(-1, 2)[:, 0]
            edges = (4 * np.searchsorted(starts, begins)).tolist()
            self._ids.update((part, ids[a:b]) for part, a, b in zip(some, edges, edges[1:], strict=False))

    def _learn(self, parts: set[str]) -> None:
        if not self._words:
            self._encode(list(parts))
            return
        plain = {part: found.groups() for part in parts if (found := _PLAIN.fullmatch(part))}
        words = [word for word in {word.lower() for word, _ in plain.values()} if word not in self._ids]
        self._ids.update(zip(words, self._words.encode(words), strict=True))
        others = parts - plain.keys() | {mark for _, mark in plain.values()}
        self._encode([part for part in others if part not in self._ids])
        for part, (word, mark) in plain.items():
            self._ids[part] = self._ids[word.lower()] + self._ids[mark]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self._ids) > self._max_parts:
            self._ids.clear()
        split = [text.replace("\n", " ").split(" ") for text in texts]
        found = [list(map(self._ids.get, parts)) for parts in split]
        gaps = [[i for i, ids in enumerate(row) if ids is None] if None in row else [] for row in found]
        self._learn({parts[i] for parts, places in zip(split, gaps, strict=True) for i in places})
        for parts, row, places in zip(split, found, gaps, strict=True):
            for i in places:
                row[i] = self._ids[parts[i]]
        return [b"".join(row) for row in found]


@cache
def tokenizer_at(path: str) -> CachedTokenizer:
    """One for each process, so that later tasks know the parts of earlier ones."""
    return CachedTokenizer(path)


@dataclass(slots=True)
class Piece:
    """``length`` tokens of an example from ``start`` on; the example bears loss from ``loss_from`` on."""

    example: object
    ids: bytes
    start: int
    length: int
    loss_from: int

    def loss(self) -> int:
        return max(0, self.start + self.length - max(self.start, self.loss_from))

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.example, self.ids, self.start, length, self.loss_from),
            Piece(self.example, self.ids, self.start + length, self.length - length, self.loss_from),
        )


class Packer:
    """Holds at most ``pool`` waiting pieces and fills one sequence after another from them."""

    def __init__(self, tokens: int, segments: int, loss: int, pool: int):
        if min(tokens, segments, loss, pool) < 1:
            raise ValueError("every limit must be at least 1")
        self.limits = np.array([tokens, segments, loss], float)
        self.pool = pool
        self.pieces: list[Piece] = []
        self.needs = np.zeros((pool + 1, 3))

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Take a piece; gives the sequences that became full."""
        tokens, _, loss = self.limits
        while piece.length > tokens and loss >= tokens:
            full, piece = piece.cut(int(tokens))
            yield [full]
        self._put(len(self.pieces), piece)
        while len(self.pieces) > self.pool:
            yield from self._close(self._fill())

    def rest(self) -> Iterator[list[Piece]]:
        while self.pieces:
            yield from self._close(self._fill())

    def _put(self, at: int, piece: Piece) -> None:
        self.pieces[at:] = [piece, *self.pieces[at + 1 :]]
        self.needs[at] = piece.length, 1, piece.loss()

    def _take(self, at: int) -> Piece:
        taken, last = self.pieces[at], self.pieces.pop()
        if at < len(self.pieces):
            self.pieces[at] = last
            self.needs[at] = self.needs[len(self.pieces)]
        return taken

    def _fill(self) -> list[Piece]:
        room, chosen = self.limits.copy(), []
        while self.pieces and room[0] and room[1]:
            needs = self.needs[: len(self.pieces)]
            match = needs @ (room / self.limits**2)
            whole = (needs <= room).all(axis=1)
            if whole.any():
                piece = self._take(int(np.where(whole, match, -1).argmax()))
            else:
                at = int(match.argmax())
                piece = self.pieces[at]
                length = int(min(room[0], max(0, piece.loss_from - piece.start) + room[2]))
                if not length:
                    break
                piece, left = piece.cut(length)
                self.pieces[at] = left
                self.needs[at] = left.length, 1, left.loss()
            chosen.append(piece)
            room -= piece.length, 1, piece.loss()
        return chosen

    def _close(self, pieces: list[Piece]) -> Iterator[list[Piece]]:
        """The pieces as one full sequence, else as sequences whose lengths are powers of two."""
        left = sum(piece.length for piece in pieces)
        if left == self.limits[0]:
            yield pieces
            return
        while left:
            size = 1 << (left.bit_length() - 1)
            left -= size
            sequence = []
            while size:
                piece = pieces.pop(0)
                if piece.length > size:
                    piece, rest = piece.cut(size)
                    pieces.insert(0, rest)
                sequence.append(piece)
                size -= piece.length
            yield sequence


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    end_id: int = 2,
    max_tokens: int = 4096,
    max_segments: int = 256,
    max_loss_tokens: int = 4096,
    pool: int = 512,
) -> DataFrame:
    """Pack every row into sequences; one row for each piece.

    An example is the tokens of its prompt (if ``prompt_col`` is given), those
    of its text and ``end_id``; the prompt bears no loss. Returns the id column,
    ``start`` and ``length`` of the piece in its example, ``token_ids`` (little-endian
    unsigned 32-bit integers), ``loss_tokens``, ``example_tokens``, ``sequence_id``
    and ``offset`` in the sequence. Each token lies in exactly one piece.

    A null text is an empty one, which leaves only ``end_id``; rows with equal or null
    ids are packed each for itself; other columns are ignored; an empty table gives no rows.
    The tokenizer file must be readable on every executor.
    """
    prompt = prompt_col or text_col
    key = examples.schema[id_col]
    fields = ["start", "length", "loss_tokens", "example_tokens", "sequence_id", "offset"]
    schema = StructType(
        [StructField("example_id", key.dataType), StructField("token_ids", BinaryType())]
        + [StructField(name, LongType()) for name in fields]
    )
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_at(tokenizer_path)
        packer = Packer(max_tokens, max_segments, max_loss_tokens, pool)
        sequence_id = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def store(sequence: list[Piece]) -> None:
            nonlocal sequence_id
            offset = 0
            for p in sequence:
                ids = p.ids[4 * p.start : 4 * (p.start + p.length)]
                rows.append((p.example, ids, p.start, p.length, p.loss(), len(p.ids) // 4, sequence_id, offset))
                offset += p.length
            sequence_id += 1

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * 8
            rows.clear()
            kinds = [kind, pa.binary(), *[pa.int64()] * 6]
            arrays = [pa.array(column, k) for column, k in zip(columns, kinds, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, schema.names)

        kind = None
        for batch in batches:
            kind = batch.column(0).type
            for at in range(0, len(batch), 250):
                part = batch.slice(at, 250)
                texts = tokenizer.encode([text or "" for text in part.column(1).to_pylist()])
                prompts = [b""] * len(texts)
                if prompt_col:
                    prompts = tokenizer.encode([text or "" for text in part.column(2).to_pylist()])
                for example, before, text in zip(part.column(0).to_pylist(), prompts, texts, strict=True):
                    ids = before + text + end
                    for sequence in packer.add(Piece(example, ids, 0, len(ids) // 4, len(before) // 4)):
                        store(sequence)
                if rows:
                    yield flush()
        for sequence in packer.rest():
            store(sequence)
        if rows:
            yield flush()

    wanted = examples.select(
        examples[id_col].alias("example_id"), examples[text_col].alias("text"), examples[prompt].alias("prompt")
    )
    packed = (wanted if prompt_col else wanted.drop("prompt")).mapInArrow(run, schema)
    return packed.withColumnRenamed("example_id", id_col)
