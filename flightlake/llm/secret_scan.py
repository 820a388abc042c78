"""Find credentials in text, also inside nested encodings.

A worklist starts with the text itself. Each layer is searched for secrets, then every
encoded stretch in it (percent-encoding, Unicode escapes, base64, hexadecimal, and
data compressed inside those two) is decoded to a new layer, until no new layer
appears. Layers seen before are not read again, which ends cycles. Decoded bytes need not be
text throughout: whatever is readable in them is searched. A secret in a deeper
layer is reported at the encoded stretch of the original text that holds it.
"""

from __future__ import annotations

import binascii
import bz2
import re
import zlib
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain, repeat
from urllib.parse import unquote_to_bytes

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from flightlake.llm.batches import add_columns

KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Encoded stretches take in the plain signs around them. They start only where such signs start, so long runs are read once.
_PLAIN = "[A-Za-z0-9+/_.=:~-]"
_PERCENT = re.compile(rf"(?<!{_PLAIN})(?:{_PLAIN}*+%[0-9A-Fa-f]{{2}})+{_PLAIN}*+")
_ESCAPED = re.compile(rf"(?<!{_PLAIN})(?:{_PLAIN}*+\\(?:u[0-9A-Fa-f]{{4}}|x[0-9A-Fa-f]{{2}}))+{_PLAIN}*+")
_ESCAPE = re.compile(r"\\(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))")
_SIGN = "[A-Za-z0-9+/_-]"
_BREAK = r"(?:[ \t]*+\r?\n[ \t]*+|(?:\\r)?\\n)"
_LINE_BREAK = re.compile(_BREAK)
# Base64, with the lines that follow if nothing else stands in them.
_BASE64 = re.compile(rf"{_SIGN}{{12,}}+(?:{_BREAK}{_SIGN}++(?![ \t]*[^\s=\"'<)\\]))*+={{0,2}}")
_STANDARD = bytes.maketrans(b"-_", b"+/")
_HEX_BYTES = re.compile(r"[0-9A-Fa-f]{24,}")

# The shortest secret has 12 signs, and so has the shortest stretch that encodes one.
_TEXT = re.compile(rb"[ -~]{12}")
_WIDE_TEXT = re.compile(rb"(?:[\t-~]\x00){11,}[\t-~]")
_PACKED = re.compile(rb"\x1f\x8b\x08|BZh[1-9]1AY&SY|x[\x01\x5e\x9c\xda]")
_READABLE = re.compile(b"|".join(p.pattern for p in (_TEXT, _WIDE_TEXT, _PACKED)))
_PIECE = 1 << 16

SPAN = StructType(
    [
        StructField("kind", StringType()),
        StructField("start", IntegerType()),
        StructField("end", IntegerType()),
        StructField("depth", IntegerType()),
    ]
)


def find_plain(text: str) -> Iterator[tuple[str, int, int]]:
    """Secrets that lie open in the text, as (kind, start, end)."""
    for found in _ASSIGN.finditer(text):
        if found.end(2) - found.start(2) >= 6:
            yield "assign", found.start(), found.end()
    if "AKIA" in text:
        for found in _ACCESS.finditer(text):
            yield "access", found.start(), found.end()
    for found in _HEX.finditer(text):
        yield "hex", found.start(), found.end()


def _unpacked(source: Iterator[bytes], left: list[int]) -> Iterator[bytes]:
    """The content of gzip, zlib or bzip2 data, of all members one after another, in small pieces.

    Broken data gives what comes before the break. ``left`` gets the number of bytes of the last
    piece of ``source`` that were not used.
    """
    opened, data = None, b""
    for more in source:
        data += more
        while data or (opened and not getattr(opened, "needs_input", True)):
            if opened is None:
                data = data.lstrip(b"\0")
                if len(data) < 10:
                    break
                if not _PACKED.match(data):
                    left[0] = len(data)
                    return
                opened = bz2.BZ2Decompressor() if data[:1] == b"B" else zlib.decompressobj(47)
            try:
                yield opened.decompress(data, _PIECE)
            except (OSError, EOFError, ValueError, zlib.error):
                left[0] = len(data)
                return
            data = opened.unused_data if opened.eof else getattr(opened, "unconsumed_tail", b"")
            if opened.eof:
                opened = None
    if hasattr(opened, "flush"):
        yield opened.flush()


def _taken(stream: Iterator[bytes], size: int) -> bytes:
    """The next pieces of the stream, ``size`` bytes or more unless it ends."""
    taken, length = [], 0
    while length < size and (piece := next(stream, None)) is not None:
        taken.append(piece)
        length += len(piece)
    return b"".join(taken)


def _contents(stream: Iterator[bytes], size: int) -> Iterator[bytes]:
    """The stream in windows of about ``size`` bytes, each of which repeats half of the one before."""
    begun = set()
    window = _taken(stream, size)
    while len(window) >= size and _PACKED.match(window) and (mark := _mark(window)) not in begun:
        begun.add(mark)
        stream = _unpacked(chain([window], stream), [0])
        window = _taken(stream, size)
    while window:
        yield window
        more = _taken(stream, size // 2) if len(window) >= size // 2 else b""
        window = window[-(size // 2) :] + more if more else b""


def _readable(data: bytes, size: int) -> Iterator[str | bytes]:
    """What can be read in the bytes: their text, text in two-byte signs, and the content of compressed data."""
    if not _READABLE.search(data):
        return
    if _TEXT.search(data):
        yield data.decode(errors="replace")
    for found in _WIDE_TEXT.finditer(data):
        yield found[0].replace(b"\0", b"").decode()
    at = 0
    while found := _PACKED.search(data, at):
        at, left = found.start(), [0]
        ends = range(at + _PIECE, len(data) + _PIECE, _PIECE)
        read = [at]

        def source(read=read, ends=ends) -> Iterator[bytes]:
            for end in ends:
                begin, read[0] = read[0], min(end, len(data))
                yield data[begin:end]

        yield from _contents(_unpacked(source(), left), size)
        at = max(at + 2, read[0] - left[0])


def _base64(signs: str) -> Iterator[bytes]:
    """The bytes of a run of base64 that may begin at any of its first four signs."""
    body = signs.rstrip("=").encode().translate(_STANDARD)
    if len(body) < 16:
        return
    for at in range(4):
        part = body[at : len(body) - ((len(body) - at) % 4 == 1)]
        yield binascii.a2b_base64(part + b"=" * (-len(part) % 4))


def _joined(found: re.Match) -> Iterator[tuple[int, int, str]]:
    """The runs of base64 in a match, as (start, end, signs); lines that one run was wrapped over are joined.

    Wrapped lines are as long as the second one; a shorter one is the last.
    """
    breaks = [m.span() for m in _LINE_BREAK.finditer(found.string, *found.span())]
    starts = [found.start(), *(end for _, end in breaks)]
    ends = [*(start for start, _ in breaks), found.end()]
    lines = [found.string[start:end] for start, end in zip(starts, ends, strict=True)]
    at = 0
    while at < len(lines):
        last = at + 1
        while last + 1 < len(lines) and len(lines[last + 1]) == len(lines[at + 1]):
            last += 1
        if last + 1 < len(lines) and last > at + 1 and len(lines[last + 1]) < len(lines[last]):
            last += 1
        elif last + 1 < len(lines) and last == at + 1 and len(lines[last]) > len(lines[last + 1]) and len(lines[last]) >= 12:
            last += 1
        signs = "".join(lines[at : last + 1])
        if last < len(lines) and len(lines[at]) >= 12 and (len(signs) % 4 == 0 or last - at >= 3):
            yield starts[at], ends[last], signs
            at = last + 1
        else:
            yield starts[at], ends[at], lines[at]
            at += 1


def _escaped(found: str) -> str | None:
    signs = _ESCAPE.sub(lambda m: chr(int(m[1] or m[2], 16)), found)
    try:
        return signs.encode("utf-16", "surrogatepass").decode("utf-16")
    except UnicodeDecodeError:
        return None


def decoded(text: str) -> Iterator[tuple[int, int, str | bytes]]:
    """Every encoded stretch of the text with what it says."""
    if "%" in text:
        for found in _PERCENT.finditer(text):
            yield found.start(), found.end(), unquote_to_bytes(found[0])
    if "\\" in text:
        for found in _ESCAPED.finditer(text):
            if (inner := _escaped(found[0])) is not None:
                yield found.start(), found.end(), inner
    for found in _BASE64.finditer(text):
        for start, end, signs in _joined(found) if "\n" in found[0] or "\\" in found[0] else [(*found.span(), found[0])]:
            for data in _base64(signs):
                yield start, end, data
            if end - start > len(signs) and _HEX_BYTES.fullmatch(signs):
                yield start, end, bytes.fromhex(signs[: len(signs) // 2 * 2])
    for found in _HEX_BYTES.finditer(text):
        for start in (found.start(), found.start() + 1):
            end = found.end() - (found.end() - start) % 2
            yield start, end, bytes.fromhex(text[start:end])


def _mark(layer: str | bytes) -> bytes:
    data = layer if isinstance(layer, bytes) else b"t" + layer.encode(errors="surrogatepass")
    return blake2b(data, digest_size=16).digest()


def find_secrets(text: str | None, window_bytes: int = 1 << 24) -> list[tuple[str, int, int, int]]:
    """All secrets as (kind, start, end, depth), by start, then kind, then depth; depth 0 lies open.

    One stretch of text with several secrets of a kind inside gives one entry, at
    the least depth. Compressed data is read to its end, however much it unfolds to, in overlapping windows of
    ``window_bytes``, so that no crafted data fills the memory. Only an encoded stretch inside it that is
    longer than half a window is read in parts.
    """
    text = text or ""
    found = {(kind, start, end): 0 for kind, start, end in find_plain(text)}
    seen: dict[tuple[int, int, bytes], int] = {}
    # The layers still to come, each list entry those inside one layer; they are made when their turn comes.
    work = [((start, end, inner, 1) for start, end, inner in decoded(text))]
    while work:
        if (item := next(work[-1], None)) is None:
            work.pop()
            continue
        start, end, layer, depth = item
        if isinstance(layer, bytes) and len(layer) < 1000 and not _READABLE.search(layer):
            continue
        place = start, end, _mark(layer)
        if seen.get(place, depth + 1) <= depth:
            continue
        seen[place] = depth
        if isinstance(layer, bytes):
            work.append(zip(repeat(start), repeat(end), _readable(layer, window_bytes), repeat(depth)))
            continue
        for kind in {kind for kind, _, _ in find_plain(layer)}:
            found[kind, start, end] = min(depth, found.get((kind, start, end), depth))
        work.append(zip(repeat(start), repeat(end), (inner for _, _, inner in decoded(layer)), repeat(depth + 1)))
    order = sorted(found.items(), key=lambda x: (x[0][1], KINDS.index(x[0][0]), x[1], x[0][2]))
    return [(*span, depth) for span, depth in order]


def scan_secrets(documents: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Every document with ``secrets``: kind, start and end (code points, end exclusive) and depth.

    A null text is an empty one and has none. A column named ``secrets`` is
    replaced. No row is dropped, and rows are read one by one, so repeated rows get equal results.
    """

    def search(texts: list[str | None]) -> list[list]:
        return [[[dict(zip(SPAN.names, s, strict=True)) for s in find_secrets(text)] for text in texts]]

    return add_columns(documents, [text_col], search, StructType([StructField("secrets", ArrayType(SPAN))]))
