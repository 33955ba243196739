"""Parsing of headerless delimited files with positional fields.

Files are read as lines and split here, because Spark's CSV reader does not report why a line is
malformed, and treats short lines, extra fields and quotes as errors or syntax. Only an empty field
is a missing value; text is never trimmed or reinterpreted.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.functions.parsing import is_blank, plain_double, strict_long

PARSERS = {
    "long": (strict_long, "an integer"),
    "double": (plain_double, "a decimal number"),
}
BYTE_ORDER_MARK = "\ufeff"
PARSE_ERROR_SCHEMA = "file_name string, line string, reason string"


@dataclass(frozen=True)
class Field:
    """A field to extract from a line. ``position`` is zero-based; ``type`` is string, long or double."""

    position: int
    name: str
    type: str = "string"
    required: bool = False

    def value(self, text: Column) -> Column:
        """Parse the text as the field's type, returning null if it is missing or invalid."""
        return text if self.type == "string" else PARSERS[self.type][0](text)

    def fault(self, text: Column, value: Column) -> Column:
        """Return the field's validation error message, or null if it is valid."""
        error = F.when(F.lit(self.required) & text.isNull(), f"{self.name} is missing")
        if self.type == "string":
            return error
        return error.when(
            text.isNotNull() & value.isNull(),
            f"{self.name} is not {PARSERS[self.type][1]}",
        )


@dataclass(frozen=True)
class Layout:
    """The fields to extract from a file type. Lines may be shorter or longer than the layout."""

    fields: tuple[Field, ...]
    separator: str = "|"

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def width(self) -> int:
        """The minimum number of fields a line needs to cover the layout."""
        return max(field.position for field in self.fields) + 1

    def with_fields(self, *fields: Field) -> Layout:
        """Return a copy of this layout with additional fields."""
        return replace(self, fields=self.fields + fields)

    def requiring(self, name: str) -> Layout:
        """Return a copy of this layout with the named field marked as required."""
        fields = tuple(
            replace(field, required=True) if field.name == name else field
            for field in self.fields
        )
        return replace(self, fields=fields)

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse each ``line`` into typed columns, adding ``is_short`` and, for malformed lines, a ``reason``."""
        # Exploding a one-element array keeps the optimizer from inlining the split into every filter.
        tokens = F.split("line", re.escape(self.separator), self.width + 1)
        split_df = lines.withColumn("pieces", F.explode(F.array(tokens)))
        raw_cols = {
            field: F.nullif(F.get("pieces", field.position), F.lit(""))
            for field in self.fields
        }
        typed_df = split_df.withColumns(
            {field.name: field.value(text) for field, text in raw_cols.items()}
        )
        errors = F.concat_ws(
            "; ",
            *(field.fault(text, F.col(field.name)) for field, text in raw_cols.items()),
        )
        validation_cols = {
            "is_short": F.size("pieces") < self.width,
            "reason": F.nullif(errors, F.lit("")),
        }
        return typed_df.withColumns(validation_cols).drop("pieces")

    def records(self, lines: DataFrame) -> DataFrame:
        """Like :meth:`parse`, but skip lines that are empty or contain only spaces."""
        return self.parse(lines.where(~is_blank(F.col("line"))))

    def sound_records(self, lines: DataFrame) -> DataFrame:
        """Like :meth:`records`, but drop malformed lines."""
        return self.records(lines).where(F.col("reason").isNull())


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read lines from a file, a directory (recursively) or a glob pattern.

    Each ``line`` includes its file's ``file_path`` and ``file_modification_time``, and the
    ``file_block_start`` of its input split.
    """
    return _with_file_metadata(spark.read.text(location, recursiveFileLookup=True))


def stream_lines(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files arriving at a location, with the same schema as :func:`read_lines`."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_metadata(reader.text(location, recursiveFileLookup=True))


def restore_files(lines: DataFrame, location: str) -> str:
    """Restore archived lines as text files at a new location, partitioned by quarter.

    Each file becomes a directory of part files, so that no single task has to write a very large file.
    :func:`file_name` maps the part files back to the original file name.
    """
    source_cols = ["source_quarter", "file_name"]
    has_bom = F.left("line", F.lit(1)).eqNullSafe(BYTE_ORDER_MARK)
    sorted_df = (
        lines.where(~has_bom)
        .sortWithinPartitions(*source_cols, "line_id")
        .select(*source_cols, "line")
    )
    sorted_df.write.partitionBy(*source_cols).text(location)

    # The reader strips a leading byte order mark (BOM) from each part file. To preserve lines that start with a BOM,
    # write them to separate part files and prepend an extra BOM to each file.
    partition_cols = [*source_cols, "stretch"]
    bom_df = lines.where(F.col("line").startswith(BYTE_ORDER_MARK)).withColumn(
        "stretch", F.shiftright("line_id", 20)
    )
    is_first_line = (
        F.row_number().over(Window.partitionBy(*partition_cols).orderBy("line_id")) == 1
    )
    escaped_line = F.concat_ws("", F.when(is_first_line, BYTE_ORDER_MARK), "line")
    bom_df.select(*partition_cols, escaped_line).write.partitionBy(
        *partition_cols
    ).mode("append").text(location)
    return location


def source_quarter() -> Column:
    """Extract the quarter, such as ``2023Q1``, from the deepest directory in ``file_path`` that ends with one."""
    base_path = F.substring_index("file_path", "/file_name=", 1)
    return F.nullif(
        F.regexp_extract(base_path, r".*([0-9]{4}Q[0-9])(/|\z)", 1), F.lit("")
    )


def file_name() -> Column:
    """Return the decoded ``file_path``, or the original name of a restored file.

    This is more expensive than parsing a line, so jobs compute it only for the lines they report on.
    """
    path = _percent_decode(F.col("file_path"))
    restored_name = F.nullif(
        F.regexp_extract(path, "/file_name=([^/]+)/", 1), F.lit("")
    )
    return F.coalesce(_percent_decode(restored_name), path)


def parse_error_struct() -> Column:
    """Build the ``PARSE_ERROR_SCHEMA`` struct used to quarantine a malformed record; null for a valid record."""
    error = F.struct(file_name().alias("file_name"), "line", "reason")
    return F.when(F.col("reason").isNotNull(), error).alias("refusal")


def get_malformed_records(records: DataFrame) -> DataFrame:
    """Return quarantine rows for records whose :func:`parse_error_struct` column is not null."""
    return records.where(F.col("refusal").isNotNull()).select("refusal.*")


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return records with no parse error, the complement of :func:`get_malformed_records`."""
    return records.where(F.col("refusal").isNull()).drop("refusal")


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    metadata_cols = [
        f"_metadata.{name}"
        for name in ("file_path", "file_modification_time", "file_block_start")
    ]
    return text_df.select(*metadata_cols, F.col("value").alias("line"))


def _percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path. Unlike in form encoding, a plus sign is literal."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
