"""Dense one-hot encoding: one named 0/1 column per category.

MLlib's encoder outputs a single vector, orders categories by frequency and drops one of them. A
feature table needs named columns that remain stable when new data is encoded.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from creditloom.sources.parquet import create_small_df, write_parquet

VOCABULARY_SCHEMA = "field string, categories array<string>, position int"


def count_categories(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the row ``count`` per ``field`` and non-null ``category``, for all fields in one pass."""
    unpivoted_df = df.unpivot([], list(fields), "field", "category")
    return (
        unpivoted_df.where(F.col("category").isNotNull())
        .groupBy("field", "category")
        .count()
    )


def indicator_column(field: str, category: str) -> str:
    """Return the indicator column name for a category, such as ``channel_R``.

    Spark column names are case-insensitive, and other readers reject spaces and punctuation. Unless a
    category is 1-32 uppercase letters or digits, it is sanitized and given a hash suffix to avoid collisions.
    """
    if re.fullmatch(r"[A-Z0-9]{1,32}", category):
        return f"{field}_{category}"
    sanitized = re.sub(r"[^A-Za-z0-9]", "_", category)[:32]
    return f"{field}_{sanitized}_{hashlib.sha256(category.encode()).hexdigest()[:10]}"


def is_indicator(column: StructField) -> bool:
    """Return whether a column is an indicator, with its ``field`` and original ``category`` in its metadata."""
    return "category" in column.metadata


def display_name(column: StructField) -> str:
    """Return a human-readable name: an indicator's field and original category, otherwise the column name."""
    metadata = column.metadata
    return (
        f"{metadata['field']}_{metadata['category']}"
        if is_indicator(column)
        else column.name
    )


@dataclass(frozen=True)
class Vocabulary:
    """The known categories of each field, in code point order. Case and whitespace are significant."""

    categories: Mapping[str, tuple[str, ...]]

    @classmethod
    def fit(cls, df: DataFrame, fields: Sequence[str]) -> Vocabulary:
        """Collect the distinct non-null values of each field.

        Cardinality is not capped, as the values take about as much memory as the encoded schema.
        """
        return cls._of_pairs(
            fields, count_categories(df, fields).drop("count").collect()
        )

    @classmethod
    def of_schema(cls, schema: StructType, fields: Sequence[str]) -> Vocabulary:
        """Recover the vocabulary of an encoded table from its column metadata."""
        indicator_metadata = [
            column.metadata for column in schema if is_indicator(column)
        ]
        return cls._of_pairs(
            fields,
            [
                (metadata["field"], metadata["category"])
                for metadata in indicator_metadata
            ],
        )

    @classmethod
    def _of_pairs(
        cls, fields: Sequence[str], pairs: Iterable[tuple[str, str]]
    ) -> Vocabulary:
        sorted_pairs = sorted(pairs)
        return cls(
            {
                field: tuple(value for name, value in sorted_pairs if name == field)
                for field in fields
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Load a vocabulary written by :meth:`save`."""
        rows = spark.read.schema(VOCABULARY_SCHEMA).parquet(path).collect()
        return cls(
            {
                row.field: tuple(row.categories)
                for row in sorted(rows, key=lambda row: row.position)
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the vocabulary as a Parquet table with one row per field."""
        rows = [
            (field, values, position)
            for position, (field, values) in enumerate(self.categories.items())
        ]
        write_parquet(create_small_df(spark, rows, VOCABULARY_SCHEMA), path)

    def columns(self) -> list[str]:
        """Return the indicator column names."""
        return [
            indicator_column(field, value)
            for field, values in self.categories.items()
            for value in values
        ]

    def indicators(self) -> list[Column]:
        """Return the 0/1 indicator columns. A null or unseen value encodes as all zeros for its field."""
        return [
            F.col(field)
            .eqNullSafe(value)
            .cast("int")
            .alias(
                indicator_column(field, value),
                metadata={"field": field, "category": value},
            )
            for field, values in self.categories.items()
            for value in values
        ]

    def encoded_as_digits(self, field: str) -> Column:
        """Encode a raw field as the same bit string as :meth:`digits`, without creating indicator columns."""
        values = self.categories[field]
        ordinal = F.array_position(
            F.from_json(F.lit(json.dumps(values)), "array<string>"), F.col(field)
        )
        zeros = F.lit("0" * len(values))
        return F.when(
            ordinal > 0, F.overlay(zeros, F.lit("1"), ordinal.cast("int"))
        ).otherwise(zeros)

    def digits(self, *fields: str) -> Column:
        """Concatenate the indicator columns of encoded fields into a bit string such as ``010``."""
        names = [
            indicator_column(field, value)
            for field in fields
            for value in self.categories[field]
        ]
        return F.array_join(
            F.array(*names).cast("array<int>").cast("array<string>"), ""
        )

    def unseen_count(self) -> Column:
        """Count the non-null, out-of-vocabulary values in each row."""
        unseen_flags = [
            F.col(field).isNotNull() & ~F.col(field).isin(*values)
            for field, values in self.categories.items()
        ]
        return sum((is_unseen.cast("int") for is_unseen in unseen_flags), F.lit(0))
