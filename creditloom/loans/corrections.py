"""Apply published corrections, each of which upserts a loan's full terms or withdraws the loan."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numeric import total
from creditloom.loans.features import build_features, get_vocabulary
from creditloom.loans.labels import DEFAULT_RULE
from creditloom.loans.schema import LOAN_ID, TERM_COLUMNS
from creditloom.operators.ordering import OrderedSlices, max_row_per_key
from creditloom.sources.scratch import materialize

WITHDRAWAL = "D"

# A changelog entry holds a loan's terms as of a release. The latest release takes precedence, then the highest id.
ENTRY_COLUMNS = ["released_at", "correction_id", "withdrawn", *TERM_COLUMNS]


def correction_entries(corrections: DataFrame) -> DataFrame:
    """Convert corrections to changelog entries."""
    return corrections.withColumn(
        "withdrawn", F.col("change_type") == WITHDRAWAL
    ).select(LOAN_ID, *ENTRY_COLUMNS)


def original_entries(originations: DataFrame) -> DataFrame:
    """Convert originations to changelog entries. Their release time is null, which sorts before every correction."""
    initial_columns = {
        "released_at": F.lit(None).cast("timestamp"),
        "correction_id": F.lit(None).cast("long"),
        "withdrawn": F.lit(False),
    }
    return originations.withColumns(initial_columns).select(
        LOAN_ID, "source_quarter", *ENTRY_COLUMNS
    )


def deciding_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each loan."""
    return max_row_per_key(entries, [LOAN_ID], ENTRY_COLUMNS)


def latest_entries(entries: DataFrame) -> DataFrame:
    """Like :func:`deciding_entries`, but also return ``source_quarter``, which only a loan's original entry has."""
    latest = entries.groupBy(LOAN_ID).agg(
        F.max("source_quarter").alias("source_quarter"),
        F.max(F.struct(*ENTRY_COLUMNS)).alias("entry"),
    )
    return latest.select(LOAN_ID, "source_quarter", "entry.*")


def terms_as_of(
    originations: DataFrame, corrections: DataFrame, as_of: datetime
) -> DataFrame:
    """Return a point-in-time snapshot of loan terms, applying the corrections released at or before ``as_of``."""
    released = correction_entries(corrections.where(F.col("released_at") <= as_of))
    entries = original_entries(originations).unionByName(
        released, allowMissingColumns=True
    )
    return (
        latest_entries(entries)
        .where(~F.col("withdrawn"))
        .select(LOAN_ID, "source_quarter", *TERM_COLUMNS)
    )


def versions(originations: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of loan terms: versions numbered from 1, valid from ``valid_from`` to ``valid_to``.

    A null bound is open-ended. A withdrawal closes a version without opening a new one. A loan may have any
    number of corrections, so they are ordered in slices rather than in a single task per loan.
    """
    per_release = max_row_per_key(
        correction_entries(corrections), [LOAN_ID, "released_at"], ENTRY_COLUMNS[1:]
    )
    entries = (
        original_entries(originations).drop("source_quarter").unionByName(per_release)
    )
    ordered = OrderedSlices.by(
        entries.drop("correction_id"), [LOAN_ID], ["released_at"]
    )
    intervals = (
        ordered.running_totals(version=(~F.col("withdrawn")).cast("int"))
        .successor("valid_to")
        .rows
    )
    return intervals.where(~F.col("withdrawn")).select(
        LOAN_ID,
        F.col("version").cast("int"),
        F.col("released_at").alias("valid_from"),
        "valid_to",
        *TERM_COLUMNS,
    )


def versions_at_default(loan_versions: DataFrame, history: DataFrame) -> DataFrame:
    """Return each defaulted loan's row of :func:`versions` as of when its first default record was received.

    ``status`` is ``in_force``, or ``no_version`` if the loan was unknown, withdrawn or not yet published at that time.
    ``changed_later`` flags loans that were subsequently updated, published or withdrawn. Such a change may have
    been triggered by the default, in which case it would leak the label into the features.
    """
    known_at = F.col("default_known_at")
    start = F.col("valid_from")
    end = F.col("valid_to")
    first_defaults = (
        history.where(DEFAULT_RULE.is_bad())
        .groupBy(LOAN_ID)
        .agg(F.min("received_at").alias("default_known_at"))
    )
    # Spark can split skewed join partitions (heavily corrected loans) only if this aggregate is materialized first.
    defaults = materialize(first_defaults, "defaults")
    unexpired_versions = loan_versions.join(defaults, LOAN_ID).where(
        end.isNull() | (known_at < end)
    )

    def sum_micros(timestamp: Column) -> Column:
        return total(F.unix_micros(timestamp).cast("decimal(20,0)"))

    is_later = F.coalesce(start > known_at, F.lit(False))
    terms = F.struct(*TERM_COLUMNS)
    # Validity intervals never overlap, so the sums are equal only if there are no gaps.
    has_gap = (F.count(end) != F.count_if(is_later)) | (
        sum_micros(end) != sum_micros(F.when(is_later, start))
    )
    # Grouping directly by the join key would reuse the join's partitioning and prevent skew join optimization.
    loans = unexpired_versions.groupBy(F.struct(LOAN_ID).alias("loan")).agg(
        F.max(F.when(~is_later, F.struct("version", *TERM_COLUMNS))).alias("then"),
        (has_gap | (F.min(terms) != F.max(terms))).alias("differs"),
    )
    return defaults.join(loans, F.struct(LOAN_ID) == F.col("loan"), "left").select(
        LOAN_ID,
        known_at,
        F.when(F.col("then").isNull(), "no_version")
        .otherwise("in_force")
        .alias("status"),
        "then.version",
        F.coalesce("differs", F.lit(False)).alias("changed_later"),
        *(f"then.{name}" for name in TERM_COLUMNS),
    )


def compute_feature_changes(features: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the change set for a feature table: its columns plus ``change`` (insert, replace or delete).

    ``updates`` holds the :func:`deciding_entries` of the affected loans. New rows are encoded with the
    table's existing vocabulary. Deletes contain the old row; inserts and replacements contain the new one.
    """
    new = build_features(updates.where(~F.col("withdrawn")), get_vocabulary(features))
    old = features.join(updates, LOAN_ID, "left_semi")
    fields = [field for field in features.schema if field.name != LOAN_ID]
    row = F.struct(*(field.name for field in fields))
    joined = old.select(LOAN_ID, row.alias("old")).join(
        new.select(LOAN_ID, row.alias("new")), LOAN_ID, "full"
    )
    change = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .otherwise("replace")
    )
    columns = [
        F.coalesce("new", "old")[field.name].alias(field.name, metadata=field.metadata)
        for field in fields
    ]
    return joined.select(LOAN_ID, *columns, change.alias("change"))
