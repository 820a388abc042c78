"""Single stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string"


def test_short_answers_of_a_benchmark_drop_no_document(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten"
    items = [(1, "Paris"), (2, f"{passage} eleven"), (3, "Which town lies on the Seine? Paris"), (4, "Why?")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, "Why we went to Paris"), (2, f"so {passage} it is"), (3, "which town lies on the seine: paris"), (4, None)]
    kept = corpus_pipeline.drop_benchmark_documents(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert sorted(row.doc_id for row in kept.collect()) == [1, 4]


def test_texts_that_share_an_id_are_documents_of_their_own(spark):
    text, other = " ".join(f"word{i}" for i in range(60)), " ".join(f"sign{i}" for i in range(60))
    rows = [(1, text), (5, f"{text} more"), (5, other), (5, other), (7, f"{other} more"), (None, "no id"), (8, None)]
    kept = corpus_pipeline.keep_one_near_duplicate(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(map(str, kept.collect())) == sorted(
        map(str, spark.createDataFrame([(1, text), (5, other), (None, "no id"), (8, None)], SCHEMA).collect())
    )
