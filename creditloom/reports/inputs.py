"""Model feature reports: category values, distributions, predictive power and drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numeric import band, ratio, ratio_or_zero
from creditloom.loans.features import CATEGORY_FIELDS, is_valid
from creditloom.loans.training import TrainingSet
from creditloom.ml.vectors import SummaryStats
from creditloom.operators.encoding import count_categories
from creditloom.operators.metrics import compute_ranking_metrics
from creditloom.operators.ordering import OrderedSlices, exact_quantiles
from creditloom.sources.parquet import create_small_df
from creditloom.sources.scratch import materialize

# Bin width for each numeric field.
BAND_WIDTHS = {"credit_score": 50, "dti": 10, "original_interest_rate": 1}
BINNED_FIELDS = (*BAND_WIDTHS, *CATEGORY_FIELDS)
# Floor on a bin's share, so that the population stability index stays finite for empty bins.
MIN_BIN_SHARE = 0.0001


def vocabulary_report(originations: DataFrame) -> DataFrame:
    """List the category values of valid loans, each with its ``ordinal`` within the field and ``loans`` count."""
    counts = count_categories(originations.where(is_valid()), CATEGORY_FIELDS)
    indexed = (
        OrderedSlices.by(counts, ["field"], ["category"])
        .running_totals(ordinal=F.lit(1))
        .rows
    )
    return indexed.select(
        "field", "category", F.col("ordinal").cast("int"), F.col("count").alias("loans")
    )


def summarize_features(training: TrainingSet) -> DataFrame:
    """Compute the count, mean, standard deviation, range and exact median of each feature by split and label.

    All statistics are derived from value counts, and the median from their running total, so no
    task has to hold a whole group's values in memory.
    """
    group_cols = ["input_name", "split", "label"]
    value, count = F.col("value"), F.col("count")
    value_counts = (
        training.by_input("split", "label").groupBy(*group_cols, "value").count()
    )
    ordered = OrderedSlices.by(value_counts, group_cols, ["value"]).running_totals(
        up_to=count
    )
    totals = ordered.group_totals(loans=count, value_sum=value * count).rows
    with_mean = totals.withColumn("mean", F.col("value_sum") / F.col("loans"))
    # The median is the average of the one or two values whose cumulative count range includes the midpoint.
    is_median_value = (2 * (F.col("up_to") - count) <= F.col("loans")) & (
        2 * F.col("up_to") >= F.col("loans")
    )
    return with_mean.groupBy(*group_cols).agg(
        F.sum(count).alias("loans"),
        F.max("mean").alias("mean_value"),
        F.sqrt(
            ratio(F.sum(count * (value - F.col("mean")) ** 2), F.sum(count) - 1)
        ).alias("stddev_value"),
        F.min(value).alias("min_value"),
        F.avg(F.when(is_median_value, value)).alias("median_value"),
        F.max(value).alias("max_value"),
    )


def feature_ranking_metrics(training: TrainingSet) -> DataFrame:
    """Compute the exact univariate AUC and Kolmogorov-Smirnov statistic of each feature.

    Every feature gets a row. Both metrics are null unless both classes are present.
    """
    names = create_small_df(
        training.rows.sparkSession, zip(training.inputs.values()), "input_name string"
    )
    return names.join(
        compute_ranking_metrics(training.by_input("label"), ["input_name"], "value"),
        "input_name",
        "left",
    )


def compute_feature_correlations(training: TrainingSet) -> DataFrame:
    """Compute pairwise Pearson correlations among the features and label; null if either column is constant.

    Only non-zero values are multiplied, so the number of products per loan does not grow with category cardinality.
    Numeric features are centred for numerical stability; indicators are left uncentred to preserve sparsity.
    """
    summary = SummaryStats.of(training.rows, [*training.columns, "label"])
    numeric_cols = training.numbers
    centred = training.rows.withColumns(
        dict(zip(numeric_cols, summary.only(numeric_cols).centred()))
    )
    entries = F.transform(
        F.array(*summary.columns),
        lambda value, i: F.struct(i.alias("at"), value.alias("value")),
    )
    sparse_rows = centred.select(
        F.filter(entries, lambda entry: entry["value"] != 0).alias("entries")
    )
    exploded = sparse_rows.withColumn("one", F.explode("entries")).withColumn(
        "other", F.explode("entries")
    )
    pairs = exploded.select(
        "one.at", "other.at", F.col("one.value") * F.col("other.value")
    ).toDF("a", "b", "product")
    product_sums = (
        pairs.where(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.sum("product").alias("products"))
    )

    names = [*training.inputs.values(), "label"]
    means = [
        0.0 if column in numeric_cols else mean
        for column, mean in zip(summary.columns, summary.mean)
    ]
    stats_rows = zip(range(len(names)), names, means, summary.variance)
    stats = create_small_df(
        training.rows.sparkSession,
        stats_rows,
        "at int, name string, mean double, variance double",
    )
    stats_a, stats_b = (
        stats.toDF(side, f"name_{side}", f"mean_{side}", f"variance_{side}")
        for side in "ab"
    )
    lower_indices = F.explode(F.sequence(F.lit(0), F.col("b") - 1))
    all_pairs = (
        stats_b.where(F.col("b") > 0)
        .repartition("b")
        .withColumn("a", lower_indices)
        .join(stats_a, "a")
    )
    co_moment = F.coalesce("products", F.lit(0.0)) - summary.count * F.col(
        "mean_a"
    ) * F.col("mean_b")
    correlation = ratio(
        co_moment, (summary.count - 1) * F.sqrt("variance_a") * F.sqrt("variance_b")
    )
    return all_pairs.join(product_sums, ["a", "b"], "left").select(
        F.least("name_a", "name_b").alias("name_a"),
        F.greatest("name_a", "name_b").alias("name_b"),
        F.when(F.abs(correlation) > 1, F.signum(correlation))
        .otherwise(correlation)
        .alias("correlation"),
        F.lit(summary.count).cast("long").alias("loans"),
    )


def information_value(loans: DataFrame) -> DataFrame:
    """Compute default rate and weight of evidence per bin of labelled loans, and information value per field."""
    by_bin = _unpivot_to_bins(loans, "label").groupBy("field", "bin")
    counts = materialize(
        by_bin.agg(F.count("*").alias("loans"), F.sum("label").alias("defaults")),
        "bins",
    )
    non_defaults = F.col("loans") - F.col("defaults")
    counts = _with_field_sums(
        counts, all_defaults=F.col("defaults"), all_others=non_defaults
    )
    # Smooth both counts by 0.5 so that a bin with no defaults has a finite weight of evidence.
    bad_share = ratio(F.col("defaults") + 0.5, F.col("all_defaults"))
    good_share = ratio(non_defaults + 0.5, F.col("all_others"))
    with_woe = counts.withColumns(
        {
            "default_rate": F.col("defaults") / F.col("loans"),
            "woe": F.log(good_share / bad_share),
        }
    )
    report = _with_field_sums(
        with_woe, information_value=(good_share - bad_share) * F.col("woe")
    )
    return report.drop("all_defaults", "all_others")


def population_stability(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compute each bin's share of valid baseline and current loans, and each field's population stability index."""
    return _compute_psi(
        _unpivot_to_bins(baseline.where(is_valid())),
        _unpivot_to_bins(current.where(is_valid())),
    )


def score_stability(
    baseline: DataFrame, current: DataFrame, bands: int = 10
) -> DataFrame:
    """Compute the population stability index of ``probability`` over ``bands`` quantile bins of the baseline.

    Drift in individual features can offset or compound; this measures the net effect on the model.
    Each band's ``upper_probability`` is inclusive, and the last band is unbounded.
    """
    edges = F.lit(exact_quantiles(baseline, "probability", bands)).cast("array<double>")
    band_number = F.size(F.filter(edges, lambda edge: edge < F.col("probability"))) + 1
    baseline_bins, current_bins = (
        loans.dropna(subset="probability").select(
            F.lit("probability").alias("field"), band_number.alias("bin")
        )
        for loans in (baseline, current)
    )
    report = _compute_psi(baseline_bins, current_bins).drop("field")
    upper_edge = F.try_element_at(edges, F.col("bin")).alias("upper_probability")
    return report.select(
        F.col("bin").alias("band"), upper_edge, *report.drop("bin").columns
    )


def bin_field(field: str) -> Column:
    """Return an unscaled field's bin as a string: the band if numeric, otherwise the category. Nulls are preserved."""
    return (
        band(F.col(field), BAND_WIDTHS[field]).cast("string")
        if field in BAND_WIDTHS
        else F.col(field)
    )


def _unpivot_to_bins(loans: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot to one row per loan and ``field``, with the corresponding ``bin``."""
    binned = loans.withColumns({field: bin_field(field) for field in BINNED_FIELDS})
    return binned.unpivot(list(id_cols), list(BINNED_FIELDS), "field", "bin")


def _compute_psi(baseline_bins: DataFrame, current_bins: DataFrame) -> DataFrame:
    combined = baseline_bins.withColumn("is_new", F.lit(False)).union(
        current_bins.withColumn("is_new", F.lit(True))
    )
    counts = combined.groupBy("field", "bin").agg(
        F.count_if(~F.col("is_new")).alias("old_loans"),
        F.count_if("is_new").alias("new_loans"),
    )
    counts = _with_field_sums(
        materialize(counts, "bins"),
        old_total=F.col("old_loans"),
        new_total=F.col("new_loans"),
    )
    old_share, new_share = (
        F.greatest(
            ratio_or_zero(F.col(f"{side}_loans"), F.col(f"{side}_total")),
            F.lit(MIN_BIN_SHARE),
        )
        for side in ("old", "new")
    )
    shares = counts.withColumns({"old_share": old_share, "new_share": new_share})
    report = _with_field_sums(
        shares, stability_index=(new_share - old_share) * F.log(new_share / old_share)
    )
    return report.drop("old_total", "new_total")


def _with_field_sums(bins: DataFrame, **exprs: Column) -> DataFrame:
    """Add per-field sums. Dirty data can produce any number of bins, but only one row per field is broadcast."""
    sums = bins.groupBy("field").agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    return bins.join(F.broadcast(sums), "field")
