"""The operators applied to whole tables, with results short enough to check and compare.

Each job takes a session and the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm import (
    alignment,
    chat_format,
    decontamination,
    divergence,
    exact_dedup,
    html_text,
    language_id,
    line_dedup,
    near_dedup,
    neighbours,
    packing,
    secret_scan,
    suffix_dedup,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary, by default that of training sequences, in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens: one row for each piece, with a checksum of its token ids."""
    pieces = packing.pack_examples(_table(spark, root, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(_table(spark, root, "pages")).select("page_id", "url", "text", "n_chars")


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    found = neighbours.nearest_neighbours(_table(spark, root, "embeddings"), lambda vec_id: vec_id % 20 == 0)
    return found.select("query_id", "rank", "vec_id", "score")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document comes from benchmark items, and from which."""
    found = decontamination.find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    n_hit = F.aggregate("hit_words", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def held_out() -> Column:
    """A fixed quarter of the documents, by their id, that no language model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model trained on three quarters of them."""
    documents = _table(spark, root, "documents")
    model = language_id.fit_language_model(documents, ~held_out())
    found = language_id.identify_language(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats passages of 50 bytes or more from documents with smaller ids."""
    found = suffix_dedup.remove_repeated_passages(_table(spark, root, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts of open ones by kind, and all places, encoded ones too."""
    found = secret_scan.scan_secrets(_table(spark, root, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["depth"] == 0)

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [count(kind) for kind in secret_scan.KINDS]
    return found.select("doc_id", *counts, _sha256(places(base)).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines every document loses to documents with smaller ids, and a digest of what stays."""
    kept = line_dedup.drop_repeated_lines(_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and digest what can be read back from the formatted text."""
    written = chat_format.format_conversations(chat_format.format_segments(conversations))
    turns = written.select("conv_id", "formatted", "segments", chat_format.read_turns(F.col("formatted")).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    masked = F.filter("segments", lambda s: s["loss"])
    learned = F.array_join(F.transform(masked, lambda s: chat_format.unescape(s["text"], chat_format.INSTRUCTION)), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(said).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        _sha256(learned).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles, directly or in chains."""
    return near_dedup.near_duplicates(_table(spark, root, "documents"), shingle_words=4)


def aligned_tokenizations(spark: SparkSession, root: str) -> DataFrame:
    """How two tokenizers cut every document, and how usual their links of token ids are in all documents."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = alignment.align_tokens(_table(spark, root, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    counted = alignment.count_links(aligned.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def diverging_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far the wording of each source is from the others of its language, and the terms it favours."""
    return divergence.source_divergence(_table(spark, root, "documents"))


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose texts are the same but for white space, and which of them stays."""
    return exact_dedup.add_documents(_table(spark, root, "documents"))
