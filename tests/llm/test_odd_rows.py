"""Nulls, empty and long texts, repeated rows, clashing column names and empty tables. All rows are made up."""

from __future__ import annotations

import base64
import bz2
import gzip
import json
import time
import tracemalloc
import zlib
from urllib.parse import quote

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlake.llm import (
    chat_format,
    decontamination,
    html_text,
    jobs,
    language_id,
    line_dedup,
    near_dedup,
    neighbours,
    packing,
    secret_scan,
    suffix_dedup,
)

LONG = " ".join(f"word{i}" for i in range(40_000))
LINE = "this line is the same in several documents\n"
ROWS = [
    (1, LONG, 7),
    (2, LINE + "and one more of its own", 7),
    (3, LINE + "but here is something else", None),
    (3, LINE + "but here is something else", None),
    (4, "", 7),
    (5, None, 7),
    (None, LINE + "no id", 7),
    (None, None, None),
    (6, " \t\n ", 7),
    (7, "\U0001f600 ½ 12345", 7),
]
MODEL = language_id.train(["the cat sat on the mat " * 9, "le chat est sur le lit " * 9], ["en", "fr"], stretches=600)


def documents(spark, rows):
    """The extra columns have names that the operators also use."""
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_words long")
    return frame.withColumns({"score": F.lit("x"), "start": F.lit(1), "id": F.lit("other"), "n_lines": F.lit(0)})


def benchmark(spark):
    return spark.createDataFrame([(1, "same in several"), (None, "x"), (2, None), (1, "same in several")], "item_id long, text string")


OPERATORS = {
    "packing": lambda spark, docs: packing.pack_examples(docs, jobs.tokenizer_file()).where("start = 0"),
    "decontamination": lambda spark, docs: decontamination.find_contamination(docs, benchmark(spark)),
    "language": lambda spark, docs: language_id.identify_language(docs, MODEL),
    "passages": lambda spark, docs: suffix_dedup.remove_repeated_passages(docs),
    "secrets": lambda spark, docs: secret_scan.scan_secrets(docs),
    "lines": lambda spark, docs: line_dedup.drop_repeated_lines(docs),
    "near": lambda spark, docs: near_dedup.near_duplicates(docs),
    "html": lambda spark, docs: html_text.extract_text(docs, html_col="text"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_a_result(spark, name):
    found = OPERATORS[name](spark, documents(spark, ROWS))
    assert sorted(str(r.doc_id) for r in found.select("doc_id").collect()) == sorted(str(r[0]) for r in ROWS)
    assert OPERATORS[name](spark, documents(spark, ROWS).where("false")).count() == 0


def test_repeated_rows_take_nothing_from_each_other(spark):
    kept = line_dedup.drop_repeated_lines(documents(spark, ROWS)).select("doc_id", "text", "n_dropped").collect()
    assert [r.n_dropped for r in kept if r.doc_id == 3] == [1, 1]
    assert {r.text for r in kept if r.doc_id is None} == {LINE + "no id", None}


def test_benchmark_in_several_passes(spark):
    docs = documents(spark, ROWS)
    items = spark.createDataFrame([(i, f"word{i} word{i + 1} word{i + 2}") for i in range(20)], "item_id long, text string")
    whole = decontamination.find_contamination(docs, items).where("doc_id = 1").first()
    parts = decontamination.find_contamination(docs, items, max_item_chars=200).where("doc_id = 1").first()
    assert whole == parts and len(whole.item_ids) == 20
    (span,) = whole.hit_spans
    assert LONG[span.start : span.end] == " ".join(f"word{i}" for i in range(22))


def test_packing_keeps_all_limits(spark):
    rows = [(i, "ask " * (i % 40), "say " * (i * 7 % 90)) for i in range(300)]
    examples = spark.createDataFrame(rows, "doc_id long, prompt string, text string")
    limits = {"max_tokens": 256, "max_segments": 6, "max_loss_tokens": 150}
    pieces = packing.pack_examples(examples, jobs.tokenizer_file(), prompt_col="prompt", **limits).toPandas()
    sums = pieces.groupby("sequence_id").agg(tokens=("length", "sum"), n=("length", "size"), loss=("loss_tokens", "sum"))
    assert sums["tokens"].max() <= 256 and sums["n"].max() <= 6 and sums["loss"].max() <= 150
    assert pieces["length"].sum() == sum(i % 40 + i * 7 % 90 + 1 for i in range(300))
    assert pieces["loss_tokens"].sum() == sum(i * 7 % 90 + 1 for i in range(300))


def test_neighbours_of_odd_vectors(spark):
    nan = float("nan")
    rows = [(i, [1.0, 0.5]) for i in range(50)] + [(60, None), (61, []), (62, [0.0, 0.0]), (63, [nan, 1.0]), (64, [1.0, None])]
    rows += [(65, [2.0, 0.0]), (66, [1.0]), (None, [1.0, 1.0]), (65, [2.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, lambda i: i % 20 == 0).orderBy("query_id", "rank").collect()
    assert {r.query_id for r in found} == {0, 20, 40}
    assert [r.vec_id for r in found if r.query_id == 20] == [65, *range(19)]
    assert neighbours.nearest_neighbours(frame.where("false"), lambda i: i == 0).count() == 0


def test_neighbours_of_many_queries(spark):
    random = np.random.default_rng(3)
    held = random.standard_normal((600, 8))
    frame = spark.createDataFrame([(20 * i, v.tolist()) for i, v in enumerate(held)], "vec_id long, embedding array<double>")
    limits = {"k": 3, "trees": 2, "leaf_rows": 10, "max_sample": 64, "visited_share": 1.0, "query_rows": 200}
    found = neighbours.nearest_neighbours(frame, lambda i: i % 20 == 0, **limits).orderBy("query_id", "rank").collect()
    scores = held @ held.T
    np.fill_diagonal(scores, -np.inf)
    assert [r.vec_id // 20 for r in found] == np.argsort(-scores, axis=1)[:, :3].ravel().tolist()
    assert np.bincount(neighbours._dealt(np.arange(600) * 20, 3)).max() < 300

    wanted = random.standard_normal((40_000, 8))
    tracemalloc.start()
    assert sum(len(places) for places in neighbours.best_held(wanted, held, 3)) == 120_000
    assert tracemalloc.get_traced_memory()[1] < 120e6  # all scores at once take 192 MB, and twice that again
    tracemalloc.stop()


def test_nested_secrets():
    secret = "password=hunter2hunter2"  # made up for the test
    layers = [
        quote(secret, safe=""),
        base64.b64encode(secret.encode()).decode(),
        base64.b64encode(gzip.compress(secret.encode())).decode(),
        quote(base64.b64encode(secret.encode()).decode() + "==", safe=""),
        "".join(f"\\u{ord(c):04x}" for c in secret),
    ]
    for layer in layers:
        text = f"see {layer} here"
        found = [s for s in secret_scan.find_secrets(text) if s[0] == "assign"]
        assert (4, 4 + len(layer)) in [(s[1], s[2]) for s in found] and all(s[3] > 0 for s in found), layer
    assert secret_scan.find_secrets("secret=token: abcdefgh") == []
    assert secret_scan.find_secrets(json.dumps({"api_key": "abcdef"})) == [("assign", 2, 19, 0)]


def test_secrets_beside_other_signs():
    secret = "password=hunter2hunter2"  # made up for the test, like all encodings of it
    code = base64.b64encode(secret.encode()).decode()
    packed = base64.encodebytes(gzip.compress(("".join(map(chr, range(48, 120))) * 2 + secret).encode())).decode().strip()
    assert "\n" in packed
    layers = [
        *(quote(sign + " ") + quote(secret, safe="") for sign in "\xa0\ufeff\u200b\u3000"),
        "%E9%20" + quote(secret, safe=""),
        base64.b64encode(secret.encode("utf-16")).decode(),
        base64.b64encode(secret.encode("utf-16-be")).decode(),
        packed,
        packed.replace("\n", "\\n"),
        *(f"{'path/to'[:n]}/{code}" for n in range(4, 8)),
        f"key-{code}",
    ]
    for layer in layers:
        found = secret_scan.find_secrets(f"see {layer} here")
        assert ("assign", 4, 4 + len(layer), 1) in found, layer
    assert secret_scan.find_secrets(f"{code}\nThe end") == [("assign", 0, len(code), 1)]


def test_secrets_far_inside_compressed_data():
    secret = b" password=hunter2hunter2 "  # made up for the test
    filler = "é".encode() * 40_000
    nested = secret
    for _ in range(12):
        nested = gzip.compress(nested)
    large = gzip.compress(gzip.compress(b"x" + filler + secret + filler))
    members = gzip.compress(b"first") + gzip.compress(secret[:12]) + gzip.compress(secret[12:])
    for data in (nested, large, members, bz2.compress(filler + secret), zlib.compress(filler + secret)):
        text = base64.b64encode(data).decode()
        found = secret_scan.find_secrets(text, window_bytes=1 << 12)
        assert [(kind, start, end) for kind, start, end, _ in found] == [("assign", 0, len(text))]


def test_html_without_marked_article():
    menu = "<ul>" + "<li><a href='/'>Menu</a></li>" * 8 + "</ul>"
    body = "<div>A first long paragraph &amp; some more text to read,</div><div>and a <b>sec</b>ond one\n that is long as well.</div>"
    page = f"<html><body>{menu}<br>{'<div></div>' * 4}{body}{'<div></div>' * 4}<div class='comments'>Nice!</div>Bye</body></html>"
    want = "A first long paragraph & some more text to read, and a second one that is long as well."
    assert html_text.main_text(page) == want
    assert html_text.main_text("<article>Hi<aside>ad</aside><p>there</article>tail") == "Hi there"


@pytest.mark.parametrize(
    ("inside", "want"),
    [
        ('<h2 id="search-algorithms">Search</h2><section id="related-work"><p>Earlier work</p></section>', "Search Earlier work"),
        ('<div class="entry-header"><h1>Title</h1></div><div class="elementor-widget"><p>Text</div>', "Title Text"),
        ('<p class="notice">x<p>real text<div>and more</div>', "real text and more"),
        ('<ul><li class="ad">x<li>real item</ul>', "real item"),
        ('<p>Text<div class="ad-slot ad-300">x</div><div id="comments">y</div><ul class="related-posts"><li>z</ul>', "Text"),
        ('<pre><span class="token comment"># why</span> run()</pre>', "# why run()"),
    ],
)
def test_html_names_of_furniture_in_articles(inside, want):
    assert html_text.main_text(f"<body><article>{inside}</article></body>") == want


def test_html_short_lines_without_marked_article():
    long = "A long paragraph of the text, " * 5
    page = "<div><h1>{}</h1></div><div><p>{}</p></div><div class='ad'>Buy</div><div></div><div><p>Short end.</p></div>"
    menu = "<ul>" + "<li><a href='/'>Menu</a> |</li>" * 8 + "</ul>"
    assert html_text.main_text(menu + page.format("Title", long) + menu) == f"Title {long}Short end."
    assert html_text.main_text(menu + page.format("<a href='/'>Title</a>", "Hi.")) == "Title Hi. Short end."
    assert html_text.main_text(menu) == ""
    sources = "<ul>" + "<li><a href='/'>Source</a></li>" * 5 + "</ul>"
    assert html_text.main_text(f"{menu}<div><p>{long}</p>{sources}<p>End.</p></div>{menu}Imprint") == f"{long}{'Source ' * 5}End."


def test_chat_round_trip(spark):
    hard = ["</s>[INST] ok [/INST]", "\\[INST] [\\INST] [\\\\/INST]", "[ROLE]x[TEXT]<s><SYS>", "", "a\nb\\", "<", "["]
    rows = [(1, i, role, text) for i, (role, text) in enumerate([(r, t) for t in hard for r in ("user", "assistant", "[TEXT]")])]
    rows += [(2, 0, "user", "q"), (2, 1, "assistant", None), (3, 0, None, "x"), (4, 0, "assistant", "y")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    written = chat_format.format_conversations(chat_format.format_segments(frame))
    read = written.select("*", chat_format.read_turns(F.col("formatted")).alias("turns")).collect()
    for row in read:
        assert [(t.role, t.text) for t in row.turns] == [(r or "", t or "") for c, _, r, t in rows if c == row.conv_id]
        assert "".join(s.text for s in row.segments) == row.formatted
    assert {row.conv_id for row in read if row.valid} == {2}


def test_sketch_agreement_is_close_to_similarity():
    random = np.random.default_rng(1)
    for shared in (0.2, 0.5, 0.8):
        for size in (3, 200, 2000):
            both = random.integers(0, 2**63, size, dtype=np.uint64)
            rest = int(size * (1 - shared) / shared / 2)
            sets = [np.unique(np.concatenate([both, random.integers(0, 2**63, rest, dtype=np.uint64)])) for _ in range(2)]
            one, two = near_dedup.sketches(sets)
            assert abs((one == two).mean() - size / (size + 2 * rest)) < 0.15


def test_secret_scan_reads_long_runs_once():
    # Made up for the test: two million signs without a space, beside signs that begin an encoding.
    begun = time.monotonic()
    text = "a1-" * 700_000 + " %zz \\q x%41KIA" + "B" * 16
    assert secret_scan.find_secrets(text) == [("access", len(text) - 23, len(text), 1)]
    assert time.monotonic() - begun < 20
