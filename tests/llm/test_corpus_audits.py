"""Token alignment, source divergence and the index of exact copies, against their plainest versions.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flightlake.llm import alignment, divergence, exact_dedup, jobs
from flightlake.workspace import new_work_dir

TEXTS = [
    "The quick brown fox, it's 12345 jumps  over\n\nthe lazy dog.",
    "Überraschung! Der Fuchs läuft über die Straße; \t naïve café 日本語 😀",
    "<s> </s> <|endoftext|> <0x0A> are ordinary text here",
    "a▁b is not kept byte for byte",
    "é" * 700 + "x" * 900 + " " * 80,
    "",
    None,
    " ",
]


def odd_documents(spark, rows, schema="doc_id long, text string"):
    """The extra columns have names that the operators also use."""
    frame = spark.createDataFrame(rows, schema)
    return frame.withColumns({"digest": F.lit("x"), "share": F.lit(1), "links": F.lit(2), "term": F.lit("y"), "id": F.lit(0)})


def plain_alignment(texts):
    """Groups and links by walking along both lists of tokens."""
    sides = [
        alignment.byte_level_side(jobs.tokenizer_file("byte_bpe_50k.json")),
        alignment.piece_side(jobs.tokenizer_file("piece_bpe_32k.model")),
    ]
    documents, held = [], Counter()
    for text in texts:
        groups, ids = [], [side.encode([text or ""])[0] for side in sides]
        pieces = [[side.pieces[i] for i in row] for side, row in zip(sides, ids)]
        if text and all(b"".join(p) == b" " + text.encode() for p in pieces):
            ends = [[sum(map(len, p[: i + 1])) for i in range(len(p))] for p in pieces]
            start = 0
            for end in sorted(set(ends[0]) & set(ends[1])):
                groups.append([[i for i, e in zip(row, es) if start < e <= end] for row, es in zip(ids, ends)])
                start = end
        links = Counter((a, b) for left, right in groups for a in left for b in right)
        held.update(set(links))
        documents.append((groups, links))
    highest = defaultdict(int)
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    return [
        (
            sum(len(left) for left, _ in groups),
            sum(len(right) for _, right in groups),
            len(groups),
            sum(links.values()),
            sum(n for link, n in links.items() if held[link] == highest[link[0]]),
            sum(n * held[link] for link, n in links.items()),
            ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups),
        )
        for groups, links in documents
    ]


@pytest.mark.parametrize("batch_chars", [40, 2_000_000])
def test_alignment_equals_a_walk_along_the_tokens(spark, batch_chars):
    texts = [*TEXTS, *TEXTS[:3]]
    docs = odd_documents(spark, list(enumerate(texts))).coalesce(2)
    files = jobs.tokenizer_file("byte_bpe_50k.json"), jobs.tokenizer_file("piece_bpe_32k.model")
    found = alignment.count_links(alignment.align_tokens(docs, *files, batch_chars=batch_chars))
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert [tuple(r) for r in found.orderBy("doc_id").select(columns).collect()] == plain_alignment(texts)


def test_both_encoders_of_a_byte_level_file_agree():
    from tokenizers import Tokenizer

    path = jobs.tokenizer_file("byte_bpe_50k.json")
    slow = Tokenizer.from_file(path)
    slow.encode_special_tokens = True
    texts = [text or "" for text in TEXTS]
    wanted = [slow.encode(" " + text, add_special_tokens=False).ids for text in texts]
    assert alignment.byte_level_side(path).encode(texts) == wanted


def plain_divergence(rows, least, top):
    found = [(lang or "", source or "", divergence.terms_of(text)) for lang, source, text in rows]
    out = []
    for lang in {r[0] for r in found}:
        held = Counter(t for la, _, terms in found if la == lang for t in set(terms))
        kept = {t for t, n in held.items() if n >= least}

        def shares(source=None):
            counts = Counter(t for la, s, terms in found if la == lang and source in (None, s) for t in terms if t in kept)
            total = sum(counts.values()) + 5 * len(kept)
            return counts, {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        _, usual = shares()
        by_source = {source: shares(source) for source in {s for la, s, _ in found if la == lang}}
        for source, (counts, share) in by_source.items():
            pairs = [(-sum(abs(share[t] - other[t]) for t in kept), o.encode()) for o, (_, other) in by_source.items() if o != source]
            terms = [(usual[t] - share[t], t) for t in kept if counts[t] and share[t] > usual[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)]
    return sorted(out)


@pytest.mark.parametrize("limits", [{}, {"max_entries": 20, "max_cells": 7, "max_sources": 2}])
def test_divergence_equals_plain_counts(spark, limits):
    draw = random.Random(3)
    words = ["a", "Über", "überall", "überallhin", "extraordinary", "extraordinarily", "extra", "日本語の文章", "x" * 70, "ü" * 9]
    rows = [
        (draw.choice(["en", "de", None]), draw.choice(["web", "news", "Zoo", None]), " 1".join(draw.choices(words, range(1, 11), k=draw.randrange(9))))
        for _ in range(150)
    ]
    rows += [("fr", "web", None), ("fr", "news", "rare words only"), (None, None, None)]
    docs = odd_documents(spark, rows, "lang string, source string, text string")
    found = divergence.source_divergence(docs, min_documents=12, top_terms=3, **limits)
    assert sorted(map(tuple, found.collect())) == plain_divergence(rows, 12, 3)
    assert divergence.source_divergence(docs.where("false")).count() == 0


def plain_copies(rows):
    groups = defaultdict(list)
    digests = [hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest() for _, text in rows]
    for (doc_id, _), digest in zip(rows, digests):
        groups[digest].append(doc_id)
    first = {digest: min((i for i in ids if i is not None), default=None) for digest, ids in groups.items()}
    return [(i, first[d], len(groups[d]), i == first[d], d) for (i, _), d in zip(rows, digests)]


def as_sorted(rows):
    return sorted(map(tuple, rows), key=str)


def test_exact_copies_equal_plain_groups(spark):
    rows = [(i, f"text {i % 40}" + " \n" * (i % 3) + "end") for i in range(300)] + [(1000 - i, "in very many  rows") for i in range(400)]
    rows += [(-5, None), (7000, ""), (7001, " "), (7002, "\t\n"), (7003, " "), (None, "text 1 end"), (None, "no id"), (None, "no id"), (7, "text 7 \nend")]
    docs = odd_documents(spark, rows)
    assert as_sorted(exact_dedup.add_documents(docs, shard_digests=2).collect()) == as_sorted(plain_copies(rows))
    assert exact_dedup.add_documents(docs.where("false")).count() == 0


def test_the_index_takes_insertions_and_deletions(spark):
    folder = f"{new_work_dir(spark, 'index')}/texts"

    def add(rows, **options):
        found = exact_dedup.add_documents(odd_documents(spark, rows), folder, **options).collect()
        return {r.doc_id: (r.keep_id, r.group_size) for r in found}

    assert add([(5, "a"), (6, "b"), (7, "b")]) == {5: (5, 1), 6: (6, 2), 7: (6, 2)}
    # A text that is live keeps its document; the index is dealt over more shards on the way.
    assert add([(1, "b"), (2, "c")], shard_digests=0.01) == {1: (6, 3), 2: (2, 1)}
    exact_dedup.remove_documents(odd_documents(spark, [(0, "b"), (0, "unknown")]), folder)
    assert add([(9, "b"), (8, "a"), (3, "c")]) == {9: (9, 1), 8: (5, 2), 3: (2, 2)}


def test_the_filter_grows_and_forgets():
    digests = [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(5000)]
    # Some share fingerprint and buckets: only the stored digests tell them apart.
    alike = [digests[0][:10] + bytes([i]) * 22 for i in range(3)]
    shard = exact_dedup.Shard()
    for i, digest in enumerate(digests + alike):
        shard.add(digest, i, 1)
    assert all(digest in shard.filter for digest in digests + alike) and len(shard.content) == 5003
    for digest in digests[1:]:
        shard.remove(digest)
    assert all(digest in shard.filter for digest in alike) and len(shard.content) == 4
    assert sum(digest in shard.filter for digest in digests[1:]) < 10
