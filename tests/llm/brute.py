"""The operators' results by the plainest way there is, for small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

SPACES = " \t\n\v\f\r"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def contamination(docs: dict, items: dict, window: int = 10) -> dict:
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items.items():
        words = word.findall((text or "").translate(LOWER))
        for i in range(max(1, len(words) - window + 1) if words else 0):
            windows[tuple(words[i : i + window])].add(str(item))
    lengths = {len(w) for w in windows}
    out = {}
    for doc, text in docs.items():
        words = word.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for size in lengths:
            for i in range(len(words) - size + 1):
                if names := windows.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= names
        out[doc] = (len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))
    return out


def passages(docs: dict, size: int = 50) -> dict:
    first: dict[bytes, int] = {}
    data = {doc: (docs[doc] or "").encode() for doc in sorted(docs)}
    for doc, text in data.items():
        for i in range(len(text) - size + 1):
            first.setdefault(text[i : i + size], doc)
    out = {}
    for doc, text in data.items():
        gone = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if first[text[i : i + size]] < doc:
                gone[i : i + size] = b"\1" * size
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        out[doc] = (len(text), sum(gone), runs, sha(kept))
    return out


def lines(docs: dict, least: int = 10) -> dict:
    def key(line):
        return line.strip(SPACES).translate(LOWER)

    first = {}
    for doc in sorted(docs):
        for line in (docs[doc] or "").split("\n"):
            if len(key(line)) >= least:
                first.setdefault(key(line), doc)
    out = {}
    for doc, text in docs.items():
        split = (text or "").split("\n")
        kept = [line for line in split if first.get(key(line), doc) == doc]
        out[doc] = (len(split), len(split) - len(kept), sha("\n".join(kept)))
    return out


def near(docs: dict, size: int = 4, percent: int = 80) -> dict:
    sets = {}
    for doc, text in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    parent = {doc: doc for doc in docs}

    def root(doc):
        while parent[doc] != doc:
            doc = parent[doc]
        return doc

    holders = defaultdict(list)
    for doc in sorted(docs):
        shared = Counter(other for shingle in sets[doc] for other in holders[shingle])
        for other, both in shared.items():
            if 100 * both >= percent * (len(sets[doc]) + len(sets[other]) - both):
                low, high = sorted((root(doc), root(other)))
                parent[high] = low
        for shingle in sets[doc]:
            holders[shingle].append(doc)
    return {doc: (len(sets[doc]), root(doc), root(doc) == doc) for doc in docs}
