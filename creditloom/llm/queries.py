"""Queries that run each operator with its production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id, embedding)
and ``pages`` (page_id, url, html). Where an operator outputs texts or token lists, the query returns their digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm import bpe, packing
from creditloom.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    label_by_landmarks,
    load_sample_layouts,
)
from creditloom.llm.jaccard_join import cluster_near_duplicates
from creditloom.llm.lm_scoring import score_documents
from creditloom.llm.quality import (
    QualityModel,
    evaluate_quality,
    select_trusted_documents,
)
from creditloom.llm.sharding import assign_shards
from creditloom.llm.substring_dedup import remove_repeated_passages
from creditloom.llm.top_k import top_inner_products
from creditloom.llm.url_filter import Rule, UrlModel, classify_urls, label_by_keywords
from creditloom.llm.words import WHITESPACE_PATTERN
from creditloom.sources.parquet import read_parquet
from creditloom.sources.storage import join_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 1024
NUM_SHARDS = 16
NEIGHBOURS = 5
QUERY_STRIDE = 50
VECTOR_SCALE = 256
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents and return word counts and a digest of the remaining text."""
    deduped_df = remove_repeated_passages(table(spark, data_dir, "documents"))
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("kept_text", F.lit("")), WHITESPACE_PATTERN, " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's heuristic quality metrics, likelihood ratio and filter flags."""
    evaluated_df = evaluate_documents(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", "log_ratio"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word-level BPE token count and digests of its token IDs and decoded text."""
    round_trip_df = bpe.round_trip(
        table(spark, data_dir, "documents"), bpe.BpeTokenizer.load(WORD_TOKENIZER)
    )
    return round_trip_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and unigram models trained with a 20% holdout."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    scored_df = score_documents(
        table(spark, data_dir, "documents").select("doc_id", "text"), ~held_out
    )
    metric_columns = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_bytes",
    )
    return scored_df.select("doc_id", held_out.alias("held_out"), *metric_columns)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size. Identical texts share a shard."""
    text = F.coalesce("text", F.lit(""))
    df = table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    sharded_df = assign_shards(
        df, NUM_SHARDS, size=F.col("size"), group=F.col("digest"), order=F.col("doc_id")
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th vector by inner product, with components quantized to 1/256."""

    def quantize(component: Column) -> Column:
        scaled = VECTOR_SCALE * component.cast("double")
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    vectors = table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    return top_inner_products(
        vectors.where(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and markup."""
    pages = table(spark, data_dir, "pages")
    model = fit_extractor(
        label_by_landmarks(pages).unionByName(load_sample_layouts(spark))
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extract_main_text(pages, model).select("page_id", "url", "text", n_chars)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and the minimum ID in its connected component of near-duplicates."""
    return cluster_near_duplicates(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's token ID checksum and position in a sequence of up to 1024 tokens."""
    return tokenize_and_pack(table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the deciding rule, if any."""
    pages = table(spark, data_dir, "pages")
    classified_df = classify_urls(
        pages, UrlModel.fit(label_by_keywords(pages)), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return read_parquet(spark, join_path(data_dir, f"{name}.parquet"))


def evaluate_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Evaluate quality, using documents labelled high-quality and not flagged as toxic as the trusted corpus."""
    trusted_ids = labels.where((F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1))
    return evaluate_quality(
        documents,
        QualityModel.fit(select_trusted_documents(documents, trusted_ids), documents),
    )


def tokenize_and_pack(documents: DataFrame) -> DataFrame:
    """Tokenize documents, append the end token, split and pack. Checksums replace the token IDs before any shuffle."""
    encoded = bpe.encode_to_binary(
        documents.select("doc_id", "text"), bpe.TiktokenTokenizer.load(BYTE_TOKENIZER)
    )
    terminated = encoded.select(
        "doc_id",
        F.concat("ids", F.lit(END_OF_DOCUMENT.to_bytes(4, "little"))).alias("ids"),
    )
    pieces = packing.split_into_pieces(terminated, SEQUENCE_TOKENS)
    digests = pieces.select(
        "doc_id", *packing.PIECE_COLUMNS, F.crc32("ids").alias("ids_crc32")
    )
    return packing.pack_sequences(
        digests, SEQUENCE_TOKENS, key=F.struct("doc_id", "piece", "ids_crc32")
    )
