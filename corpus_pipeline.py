"""Turn a table of raw documents into packed training sequences, stage by stage.

Each stage works on everything its predecessor kept. It takes the session, the
documents and the folder of the tables, and returns documents with the same
columns; the last one returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm import decontamination, language_id, line_dedup, near_dedup, packing
from flightlake.llm.jobs import tokenizer_file
from flightlake.workspace import new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language the model rejects; the others carry the predicted one."""
    model = language_id.fit_language_model(docs, F.lit(True))
    known = language_id.identify_language(docs, model).where("not rejected")
    return known.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that a document with a smaller id holds, and documents of which nothing is left."""
    kept = line_dedup.drop_repeated_lines(docs)
    kept = kept.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id.

    Different texts with one id are documents of their own; of rows with the same id and text, one stays.
    """
    if not docs.groupBy("doc_id").count().where("doc_id is not null and count > 1").isEmpty():
        return _keep_one_of_shared_ids(spark, docs)
    dropped = near_dedup.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def _keep_one_of_shared_ids(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The same for ids that several rows have: each text gets a number of its own, in the order of the ids."""
    key = ["doc_id", "text_hash"]
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    named = hashed.where("doc_id is not null").dropDuplicates(key)
    folder = new_work_dir(spark, "document_numbers")
    numbers = named.select(key).orderBy(key).withColumn("number", F.monotonically_increasing_id())
    numbers.write.parquet(f"{folder}/numbers")
    numbered = named.join(spark.read.parquet(f"{folder}/numbers"), key)
    dropped = near_dedup.near_duplicates(numbered, id_col="number").where("not kept").select("number")
    kept = numbered.join(dropped.hint("shuffle_hash"), "number", "left_anti").select(docs.columns)
    return kept.unionByName(docs.where("doc_id is null"))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark.

    A passage is ten words of an item. A shorter item counts as a whole if it has a question of five words or
    more with it; a bare answer, which may be a common word, tells nothing about a document.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    n_words = F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"))
    benchmark = benchmark.where((n_words >= 10) | ((n_words >= 5) & F.col("text").rlike("[?\uff1f\u061f]")))
    return decontamination.find_contamination(docs, benchmark).where(F.size("hit_words") == 0).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    return packing.pack_examples(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_near_duplicate),
    ("benchmark", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to shared storage and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
