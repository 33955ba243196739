"""Cohort default rates by origination terms, seller and loan age."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.numeric import band, ratio
from creditloom.loans.features import (
    CATEGORY_FIELDS,
    CREDIT_SCORE_RANGE,
    build_features,
    is_valid,
)
from creditloom.loans.schema import LOAN_ID
from creditloom.ml.clustering import segment
from creditloom.operators.encoding import Vocabulary

SCORE_BAND = 50
SIMILARITY_FEATURES = ("credit_score", "dti", "original_interest_rate", "original_upb")


def labelled_loans(originations: DataFrame, labels: DataFrame) -> DataFrame:
    """Join valid originations to their labels, leaving the loan terms unscaled."""
    return originations.where(is_valid()).join(labels, LOAN_ID)


def default_rate_cube(loans: DataFrame) -> DataFrame:
    """Compute default rates of labelled loans, by count and balance, over a cube of quarter and category fields.

    ``rolled_up`` is the grouping ID, with one bit per rolled-up field. It distinguishes subtotals from null values.
    """
    dimensions = ["source_quarter", *CATEGORY_FIELDS]
    balance = F.greatest("original_upb", F.lit(0))
    # Pre-aggregate so that the cube's 16x row expansion applies to groups rather than individual loans.
    aggregated = loans.groupBy(*dimensions).agg(
        F.count("*").alias("loans"),
        F.sum("label").alias("defaults"),
        F.sum(balance).alias("total_upb"),
        F.sum(balance * F.col("label")).alias("defaulted_upb"),
    )
    cube = aggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("loans").alias("loans"),
        F.sum("defaults").alias("defaults"),
        ratio(F.sum("defaults"), F.sum("loans")).alias("default_rate"),
        F.sum("total_upb").alias("total_upb"),
        F.sum("defaulted_upb").alias("defaulted_upb"),
        ratio(F.sum("defaulted_upb"), F.sum("total_upb")).alias("upb_default_rate"),
    )
    return cube.select(
        "rolled_up", *(column for column in cube.columns if column != "rolled_up")
    )


def seller_scorecard(loans: DataFrame) -> DataFrame:
    """Compare actual and expected defaults per seller, based on labelled loans in the same quarter and score band."""
    seller = F.nullif(F.lower(F.trim("seller_name")), F.lit("")).alias("seller")
    score_band = band(F.col("credit_score"), SCORE_BAND).alias("score_band")
    counts = loans.groupBy(seller, "source_quarter", score_band).agg(
        F.count("*").alias("loans"), F.sum("label").alias("defaults")
    )
    counts = counts.withColumn("peers", F.struct("source_quarter", "score_band"))
    peer_rates = counts.groupBy("peers").agg(
        (F.sum("defaults") / F.sum("loans")).alias("peer_rate")
    )
    by_seller = counts.join(peer_rates, "peers").groupBy("seller")
    scorecard = by_seller.agg(
        F.sum("loans").alias("loans"),
        F.sum("defaults").alias("defaults"),
        F.sum(F.col("loans") * F.col("peer_rate")).alias("expected_defaults"),
    )
    return scorecard.withColumn(
        "default_ratio", ratio(F.col("defaults"), F.col("expected_defaults"))
    )


def cluster_loans(originations: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Cluster valid loans by credit score, DTI, interest rate and original balance, dropping loans missing any."""
    features = build_features(originations, Vocabulary({}))
    points = features.select(
        LOAN_ID, *(F.col(name).cast("double") for name in SIMILARITY_FEATURES)
    ).dropna()
    return segment(points, SIMILARITY_FEATURES, num_clusters).drop(*SIMILARITY_FEATURES)


def vintage_curves(outcomes: DataFrame) -> DataFrame:
    """Compute each quarter's cumulative default rate at every age from 1 to its maximum loan age."""
    exit_counts = outcomes.groupBy(
        "source_quarter", F.col("age").alias("ending_age")
    ).agg(
        F.count("*").alias("loans"),
        F.count_if(F.col("outcome") == "default").alias("defaults"),
    )
    quarter_window = Window.partitionBy("source_quarter")
    # Expand each observed age to fill the preceding gap of ages with no events.
    exit_counts = exit_counts.withColumn(
        "first_age",
        F.lag("ending_age", 1, 0).over(quarter_window.orderBy("ending_age")) + 1,
    )
    ages = exit_counts.withColumn(
        "cohort_loans", F.sum("loans").over(quarter_window)
    ).withColumn("age", F.explode(F.sequence("first_age", "ending_age")))
    new_defaults = F.when(
        F.col("age") == F.col("ending_age"), F.col("defaults")
    ).otherwise(0)
    cumulative_defaults = F.sum(new_defaults).over(quarter_window.orderBy("age"))
    return ages.select(
        "source_quarter",
        "age",
        "cohort_loans",
        new_defaults.alias("new_defaults"),
        cumulative_defaults.alias("cumulative_defaults"),
        (cumulative_defaults / F.col("cohort_loans")).alias("cumulative_rate"),
    )


def survival_curves(outcomes: DataFrame) -> DataFrame:
    """Estimate survival (Kaplan-Meier) and cumulative default incidence (Aalen-Johansen) by score band.

    ``outcomes`` must include ``credit_score``. Closure is a competing risk for default, and open
    loans are right-censored at their current age.
    """
    score = F.col("credit_score")
    outcome = F.col("outcome")
    score_band = (band(score, SCORE_BAND) * SCORE_BAND).cast("int").alias("score_band")
    exit_counts = (
        outcomes.where(score.between(*CREDIT_SCORE_RANGE))
        .groupBy(score_band, "age")
        .agg(
            F.count_if(outcome == "default").alias("defaults"),
            F.count_if(outcome == "closed").alias("closings"),
            F.count_if(outcome == "open").alias("censored"),
        )
    )
    band_window = Window.partitionBy("score_band")
    cumulative_window = band_window.orderBy("age")
    event_count = F.col("defaults") + F.col("closings")
    at_risk = F.sum(event_count + F.col("censored")).over(
        band_window.orderBy(F.desc("age"))
    )
    curves = exit_counts.select(
        "score_band",
        "age",
        at_risk.alias("at_risk"),
        "defaults",
        "closings",
        "censored",
    )
    curves = curves.withColumn(
        "survival",
        F.product(1 - event_count / F.col("at_risk")).over(cumulative_window),
    )
    marginal_incidence = (
        F.col("defaults")
        / F.col("at_risk")
        * F.lag("survival", 1, 1.0).over(cumulative_window)
    )
    curves = curves.withColumn("default_incidence", marginal_incidence)
    return curves.withColumn(
        "default_incidence", F.sum("default_incidence").over(cumulative_window)
    )
