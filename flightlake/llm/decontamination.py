"""Find passages of evaluation benchmarks inside documents.

Benchmark texts and documents are both reduced to their words: runs of digits,
letters and characters beyond ASCII, with A-Z lower-cased. Every run of ``window``
benchmark words is a pattern of one Aho-Corasick automaton over words, so a document is read once,
whatever the number of benchmark items, and each match gives the words that it covers.
"""

from __future__ import annotations

import math
import re
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from flightlake.llm.batches import add_columns

# The bytes that are no part of a word are ASCII ones, so words can be cut out of UTF-8 as it is.
_WORD_BYTES = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

_RANGE = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])
FOUND = StructType(
    [
        StructField("n_words", LongType()),
        StructField("hit_words", ArrayType(_RANGE)),
        StructField("hit_spans", ArrayType(_RANGE)),
        StructField("item_ids", ArrayType(StringType())),
    ]
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching ranges made one, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


class Windows:
    """The word windows of some benchmark items; each process builds the automaton once."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.items, self.window = items, window

    def __getstate__(self) -> dict:
        return {"items": self.items, "window": self.window}

    @cached_property
    def _built(self):
        import ahocorasick

        numbers: dict[bytes, int] = {}
        holders: dict[tuple[int, ...], set[str]] = {}
        for item, text in self.items:
            words = tuple(numbers.setdefault(word, len(numbers) + 1) for word in words_of(text))
            for at in range(max(1, len(words) - self.window + 1) if words else 0):
                holders.setdefault(words[at : at + self.window], set()).add(item)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, items in holders.items():
            automaton.add_word(window, (len(window), items))
        if holders:
            automaton.make_automaton()
        return numbers, automaton if holders else None

    def search(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """The text's number of words, the word ranges that windows cover, and the items found."""
        numbers, automaton = self._built
        words = words_of(text)
        if automaton is None or not words:
            return len(words), [], set()
        ranges, found = [], set()
        known = numbers.get
        for last, (length, items) in automaton.iter(tuple([known(word, 0) for word in words])):
            ranges.append((last + 1 - length, last + 1))
            found |= items
        return len(words), merged(ranges), found


def spans(text: str, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Where ranges of words lie in the text as it was, in code points."""
    if not ranges:
        return []
    places = [found.span() for found in _WORD.finditer(text.translate(_UPPER))]
    return [(places[start][0], places[end - 1][1]) for start, end in ranges]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    max_item_chars: int = 400_000,
) -> DataFrame:
    """Every document with the benchmark passages that it holds.

    Adds ``n_words``; ``hit_words``, the ranges of words that benchmark windows cover;
    ``hit_spans``, the same ranges as code points of the original text; and
    ``item_ids``, the sorted items of which a window occurs. An item with
    fewer than ``window`` words is one window. All four replace columns of the same name.

    The benchmark is sent to the executors. One automaton takes items of
    ``max_item_chars`` characters together; a larger benchmark is searched in as many passes
    as it needs, with the same result. Null or empty texts have no words;
    items without an id or without words are never found; an item that is there twice counts once.
    """
    items = benchmark.select(
        F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")
    ).where("item is not null and text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, math.ceil(total / max_item_chars))
    sent = documents.sparkSession.sparkContext.broadcast
    block = F.pmod(F.xxhash64("item", "text"), F.lit(passes))

    first = sent(Windows([tuple(row) for row in items.where(block == 0).collect()], window))

    def search(texts: list[str | None]) -> list[list]:
        rows = []
        for text in texts:
            n_words, ranges, found = first.value.search(text)
            rows.append((n_words, ranges, spans(text or "", ranges), sorted(found)))
        return [[_pairs(row[i]) if i in (1, 2) else row[i] for row in rows] for i in range(4)]

    found = add_columns(documents, [text_col], search, FOUND)
    for number in range(1, passes):
        more = sent(Windows([tuple(row) for row in items.where(block == number).collect()], window))
        found = _search_again(found, text_col, more)
    return found


def _search_again(found: DataFrame, text_col: str, windows) -> DataFrame:
    def search(texts: list, n_words: list, earlier: list, items: list) -> list[list]:
        ranges, spans_of, names = [], [], []
        for text, before, known in zip(texts, earlier, items, strict=True):
            _, more, held = windows.value.search(text)
            both = merged([(r["start"], r["end"]) for r in before] + more)
            ranges.append(_pairs(both))
            spans_of.append(_pairs(spans(text or "", both)))
            names.append(sorted(held.union(known)))
        return [n_words, ranges, spans_of, names]

    return add_columns(found, [text_col, "n_words", "hit_words", "item_ids"], search, FOUND)


def _pairs(ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    return [{"start": start, "end": end} for start, end in ranges]
