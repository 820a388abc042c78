"""Results that hold at the edges: ties, missing labels, loss masks and very long texts. All rows are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlake.llm import chat_format, html_text, jobs, language_id, line_dedup, neighbours
from tests.llm.brute import sha


def test_equal_scores_go_to_the_smallest_ids(spark):
    """A hundred different vectors have the same product with the query."""
    vectors = [(0, [1.0, 0.0, 0.0])] + [(i, [0.5, float(np.cos(i)), float(np.sin(i))]) for i in range(100, 0, -1)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, lambda i: i == 0, k=20).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(1, 21))


def test_without_labels_every_language_is_undetermined(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    for some in (docs, docs.where("false")):
        model = language_id.fit_language_model(some, F.lit(True))
        found = language_id.identify_language(some, model).collect()
        assert all((r.lang_pred, r.rejected) == ("und", True) for r in found) and len(found) == some.count()


def test_loss_digests_follow_the_emitted_mask(spark, monkeypatch):
    turns = [(1, 0, "user", "What is </s> for?"), (1, 1, "assistant", "It ends [INST] turns."), (1, 2, "user", "Thanks")]
    talks = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    row = jobs.formatted_conversations(talks).first()
    assert row.loss_sha256 == sha("It ends [INST] turns.") and row.loss_chars == 21
    emitted = chat_format.format_conversations
    wrong = F.transform("segments", lambda s: s.withField("loss", ~s["loss"]))
    monkeypatch.setattr(chat_format, "format_conversations", lambda s: emitted(s).withColumn("segments", wrong))
    assert jobs.formatted_conversations(talks).first().loss_sha256 != row.loss_sha256


def test_a_document_of_very_many_lines(spark):
    """Every hundredth line is in the first document too. Work that grew with the square would not end."""
    long = "\n".join(f"line number {i}" for i in range(400_000))
    short = "\n".join(f"line number {i}" for i in range(0, 400_000, 100))
    docs = spark.createDataFrame([(1, short), (2, long)], "doc_id long, text string")
    found = line_dedup.drop_repeated_lines(docs).where("doc_id = 2").first()
    assert found.n_lines == 400_000 and found.n_dropped == 4000
    assert found.text == "\n".join(f"line number {i}" for i in range(400_000) if i % 100)


STORY = "A story that goes on for a while. " * 9


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<p class="a"">He said "one"</p>', 'He said "one"'),
        ("<p title=x'>It's <b>a</b> sentence.</p>", "It's a sentence."),
        ('<p title="a > b">Text</p>', "Text"),
        ("<p>So <math><mi>x</mi></math> is</p><!-- never closed", "So x is"),
        (f"<article>Teaser</article><div><p>{STORY}</p></div><article>Another</article>", STORY.strip()),
        (f"<main><h1>Title</h1><article><p>{STORY}</p><p>End.</p></article></main>Imprint", f"Title {STORY}End."),
    ],
)
def test_text_of_odd_markup(html, text):
    assert html_text.main_text(html) == text


@pytest.mark.parametrize("stretch", ["<a", "<div>", "<ul><li>", '<a title="', '<p class="a">text '])
def test_malformed_pages_take_time_in_proportion(stretch):
    """A megabyte of each; work that grew with the square would take hours."""
    html_text.main_text(stretch * (1_000_000 // len(stretch)))
