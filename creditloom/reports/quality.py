"""Data quality reports on the source data, the labels and the records excluded from the training set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.numeric import ratio, total
from creditloom.functions.parsing import lenient_int, padded_int
from creditloom.functions.periods import period_text, try_month_number, utc_month
from creditloom.loans.features import VALIDITY_RULES, encode, is_valid
from creditloom.loans.labels import DEFAULT_RULE
from creditloom.loans.months import PERIOD
from creditloom.loans.schema import LOAN_ID
from creditloom.loans.training import all_not_null, get_model_inputs
from creditloom.operators.encoding import Vocabulary
from creditloom.operators.labelling import collect_value_sets

STATUS_COLUMN = DEFAULT_RULE.level_column
CODE_COLUMN = DEFAULT_RULE.code_column


def label_evidence(history: DataFrame) -> DataFrame:
    """Return each loan's distinct statuses and codes, pipe-delimited, with a flag for each label condition."""
    return collect_value_sets(history, [LOAN_ID], DEFAULT_RULE).select(
        LOAN_ID,
        F.array_join("levels", "|").alias("statuses"),
        F.array_join("codes", "|").alias("codes"),
        F.col("ever_level").alias("ever_delinquent"),
        F.col("ever_code").alias("ever_loss_code"),
    )


def key_reconciliation(originations: DataFrame, history: DataFrame) -> DataFrame:
    """Reconcile loan IDs across both tables by quarter and ``fate``: ``used``, or the first exclusion reason."""
    passthrough_cols = ["source_quarter", "is_valid"]
    features = encode(
        originations.withColumn("is_valid", is_valid()),
        Vocabulary({}),
        passthrough_cols,
    )
    loans = features.select(
        LOAN_ID,
        *passthrough_cols,
        all_not_null(list(get_model_inputs(features, passthrough_cols))).alias(
            "is_complete"
        ),
    )
    history_summary = history.groupBy(LOAN_ID).agg(
        F.count("*").alias("rows"), F.max(DEFAULT_RULE.is_bad()).alias("defaulted")
    )
    status = (
        F.when(F.col("is_valid").isNull(), "no_origination")
        .when(~F.col("is_valid"), "invalid")
        .when(F.col("rows").isNull(), "no_history")
        .when(~F.col("is_complete"), "null_input")
        .otherwise("used")
    )
    by_status = loans.join(history_summary, LOAN_ID, "full").groupBy(
        "source_quarter", status.alias("fate")
    )
    return by_status.agg(
        F.count("*").alias("loans"),
        total("rows").alias("monthly_rows"),
        F.count_if("defaulted").alias("defaults"),
    )


def validity_rule_report(originations: DataFrame, labels: DataFrame) -> DataFrame:
    """Count, per quarter and validity rule, the loans that fail it, fail only that rule, or fail it and default."""
    rule_names = [rule.column for rule in VALIDITY_RULES]
    failure_flags = originations.select(
        LOAN_ID,
        "source_quarter",
        *((~rule.passes()).cast("int").alias(rule.column) for rule in VALIDITY_RULES),
    )
    failure_patterns = (
        failure_flags.join(labels, LOAN_ID, "left")
        .groupBy("source_quarter", *rule_names)
        .agg(
            F.count("*").alias("loans"),
            F.count("label").alias("labelled"),
            total("label").alias("defaults"),
        )
        .withColumn("alone", (sum(F.col(name) for name in rule_names) == 1).cast("int"))
    )
    count_cols = ["loans", "labelled", "defaults"]
    per_rule = failure_patterns.unpivot(
        ["source_quarter", "alone", *count_cols], rule_names, "rule_name", "fails"
    )
    fails = F.col("fails")
    report = per_rule.groupBy("source_quarter", "rule_name").agg(
        F.sum("loans").alias("loans"),
        F.sum(fails * F.col("loans")).alias("failing"),
        F.sum(fails * F.col("alone") * F.col("loans")).alias("failing_alone"),
        F.sum(fails * F.col("labelled")).alias("failing_labelled"),
        F.sum(fails * F.col("defaults")).alias("failing_defaults"),
    )
    return report.withColumn(
        "failing_default_rate",
        ratio(F.col("failing_defaults"), F.col("failing_labelled")),
    )


def history_audit(history: DataFrame) -> DataFrame:
    """Count each loan's duplicate rows, invalid periods, missing and conflicting months, and months after closure.

    Aggregation runs in three stages: distinct rows, loan months, then loans. The first shuffles on all
    content columns and the others use map-side aggregation, so no task receives all rows of a skewed loan.
    """
    content_cols = [column for column in history.columns if column != "received_at"]
    deduplicated = history.groupBy(*content_cols).agg(F.count("*").alias("copies"))
    loan_months = deduplicated.groupBy(
        LOAN_ID, try_month_number(F.col(PERIOD)).alias("month")
    ).agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("distinct_rows"),
        (F.min(STATUS_COLUMN) != F.max(STATUS_COLUMN)).alias("conflicting"),
        F.max(F.col(CODE_COLUMN).isNotNull()).alias("closing"),
    )
    month = F.col("month")
    loans = loan_months.groupBy(LOAN_ID).agg(
        F.sum("rows").alias("row_count"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("repeated_rows"),
        total(F.when(month.isNull(), F.col("rows"))).alias("odd_period_rows"),
        F.count(month).cast("int").alias("reported_months"),
        F.coalesce(F.max(month) - F.min(month) + 1 - F.count(month), F.lit(0))
        .cast("int")
        .alias("missing_months"),
        F.count_if(month.isNotNull() & F.col("conflicting"))
        .cast("int")
        .alias("conflicting_months"),
        F.min(F.when(F.col("closing"), month)).alias("closed_in"),
        F.collect_list(month).alias("calendar"),
    )
    months_after_closing = F.size(
        F.filter("calendar", lambda reported_month: reported_month > F.col("closed_in"))
    )
    return loans.withColumn("months_after_closing", months_after_closing).drop(
        "closed_in", "calendar"
    )


def status_code_census(history: DataFrame) -> DataFrame:
    """Profile each raw status and code: its row count, loan count and interpretation by the label rule."""
    unpivoted = history.unpivot(
        LOAN_ID, [STATUS_COLUMN, CODE_COLUMN], "field", "raw_value"
    )
    value_counts = unpivoted.groupBy("field", "raw_value").agg(
        F.count("*").alias("row_count"), F.count_distinct(LOAN_ID).alias("loans")
    )
    is_status = F.col("field") == STATUS_COLUMN
    value = F.col("raw_value")
    is_bad = F.when(is_status, DEFAULT_RULE.reaches_threshold(value)).otherwise(
        DEFAULT_RULE.has_code(value)
    )
    return value_counts.withColumns(
        {"parsed": F.when(is_status, padded_int(value)), "is_bad": is_bad}
    )


def label_rule_sensitivity(
    history: DataFrame, thresholds: Sequence[int] = range(1, 7)
) -> DataFrame:
    """Compare default counts across delinquency thresholds, with and without loss codes, in a single pass."""
    loans = history.groupBy(LOAN_ID).agg(
        F.max(lenient_int(F.col(STATUS_COLUMN))).alias("worst"),
        F.max(DEFAULT_RULE.has_code()).alias("lost"),
    )
    loan_counts = loans.groupBy("worst", "lost").count()

    def is_default(threshold: int, with_codes: bool) -> Column:
        return (F.col("worst") >= threshold) | (F.col("lost") & with_codes)

    def count_loans_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    is_baseline_default = is_default(DEFAULT_RULE.threshold, True)
    variants = [
        F.struct(
            F.lit(threshold).alias("threshold"),
            F.lit(with_codes).alias("with_codes"),
            total("count").alias("loans"),
            count_loans_where(is_default(threshold, with_codes)).alias("defaults"),
            count_loans_where(
                is_default(threshold, with_codes) & ~is_baseline_default
            ).alias("gained"),
            count_loans_where(
                ~is_default(threshold, with_codes) & is_baseline_default
            ).alias("cleared"),
        )
        for threshold in thresholds
        for with_codes in (True, False)
    ]
    return loan_counts.agg(F.array(*variants).alias("variants")).select(
        F.inline("variants")
    )


def labels_as_known(history: DataFrame) -> DataFrame:
    """Count known loans, known defaults and unreported defaults as of the end of each month in which data arrived.

    A default is unreported from the period it occurred in until the month its first bad row arrived.
    Each loan emits a few dated deltas, whose running totals cover all months without a rescan.
    """
    received_month = utc_month(F.col("received_at"))
    is_bad = DEFAULT_RULE.is_bad()
    loans = history.groupBy(LOAN_ID).agg(
        utc_month(F.min("received_at")).alias("seen"),
        utc_month(F.min(F.when(is_bad, F.col("received_at")))).alias("revealed"),
        F.min(F.when(is_bad, try_month_number(F.col(PERIOD)))).alias("happened"),
    )
    is_late_arriving = F.col("happened") < F.col("revealed")
    deltas = F.stack(
        F.lit(4),
        *(F.lit("known_loans"), F.col("seen"), F.lit(1)),
        *(F.lit("known_defaults"), F.col("revealed"), F.lit(1)),
        *(
            F.lit("hidden_defaults"),
            F.when(is_late_arriving, F.col("happened")),
            F.lit(1),
        ),
        *(
            F.lit("hidden_defaults"),
            F.when(is_late_arriving, F.col("revealed")),
            F.lit(-1),
        ),
    ).alias("counter", "month", "step")
    deliveries = history.select(
        F.lit("deliveries").alias("counter"),
        received_month.alias("month"),
        F.lit(1).alias("step"),
    )
    counters = ["known_loans", "known_defaults", "hidden_defaults"]
    events = (
        loans.select(deltas).where(F.col("month").isNotNull()).unionByName(deliveries)
    )
    monthly_deltas = (
        events.groupBy("month")
        .pivot("counter", [*counters, "deliveries"])
        .sum("step")
        .fillna(0)
    )
    # An unpartitioned window is safe here: only one row per calendar month remains.
    running_totals = monthly_deltas.withColumns(
        {counter: F.sum(counter).over(Window.orderBy("month")) for counter in counters}
    )
    return running_totals.where(F.col("deliveries") > 0).select(
        period_text(F.col("month")).alias("as_of_period"), *counters
    )
