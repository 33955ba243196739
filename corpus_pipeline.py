"""Corpus preprocessing pipeline: quality filtering, near-duplicate removal, substring deduplication, sequence packing.

Each stage takes a Spark session, the previous stage's output, and the directory of input tables. All stages except
the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.jaccard_join import cluster_near_duplicates, deduplicate_by_cluster
from creditloom.llm.queries import evaluate_documents, tokenize_and_pack, table
from creditloom.llm.substring_dedup import remove_repeated_passages
from creditloom.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including null, empty and very short texts.

    Texts marked good in the ``labels`` table form the reference set. Duplicate rows are all kept or all dropped.
    """
    return (
        evaluate_documents(_wrap_documents(docs), table(spark, sf_dir, "labels"))
        .where("kept")
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of exact and near duplicates.

    Rows with no words or a null ID are never treated as duplicates and are always kept.
    """
    return deduplicate_by_cluster(docs, cluster_near_duplicates(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that already appear in an earlier document and update ``n_chars``.

    Documents with all words removed are dropped. Those with none removed, such as null or empty texts, are unchanged.
    """
    deduped_df = remove_repeated_passages(
        docs.select(
            "doc_id", "text", F.struct("*").dropFields("text").alias("document")
        )
    )
    is_unchanged = F.col("n_removed") == 0
    columns = {name: F.col("document")[name] for name in docs.columns} | {
        "text": F.col("kept_text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_unchanged, columns["n_chars"]).otherwise(
            F.length("kept_text")
        )
    filtered_df = deduped_df.where(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their chunks into training sequences. Null or empty text yields only an EOS token."""
    return tokenize_and_pack(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage.

    An empty table produces an empty result.
    """
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the ID and text, and nest the original row in a struct so operators cannot overwrite its columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))
