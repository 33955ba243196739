"""Points-based credit scorecard: an additive default model that an underwriter can apply manually."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.ml.logistic import LogisticProblem
from creditloom.reports.inputs import BINNED_FIELDS, bin_field, information_value
from creditloom.sources.scratch import materialize


@dataclass(frozen=True)
class PointScale:
    """Score scaling: ``points`` at non-default odds of ``odds`` to 1, with ``doubling`` points to double the odds."""

    points: float = 600
    odds: float = 50
    doubling: float = 20

    def share_of(self, log_odds: Column, num_terms: int) -> Column:
        """Convert one of the ``num_terms`` additive terms in the log odds of default to points."""
        return self.points / num_terms - self.doubling / math.log(2) * (
            log_odds + math.log(self.odds) / num_terms
        )


def points_scorecard(loans: DataFrame, scale: PointScale = PointScale()) -> DataFrame:
    """Fit a scorecard on labelled loans and return the ``points`` for each field and bin.

    A logistic regression is fitted on the weight-of-evidence (WoE) encoded fields, and a loan's score
    is the sum of its bins' points. Nulls get their own bin, so no loans are dropped.
    """
    loans = materialize(loans.select("label", *BINNED_FIELDS), "scorecard-loans")
    bins = materialize(
        information_value(loans).select("field", "bin", "loans", "defaults", "woe"),
        "bins",
    )
    # Wrap each bin in a struct to make the join null-safe.
    bin_keys = [
        F.struct(bin_field(field).alias("bin")).alias(field) for field in BINNED_FIELDS
    ]
    encoded = loans.groupBy("label", *bin_keys).count()
    for field in BINNED_FIELDS:
        woe_lookup = bins.where(F.col("field") == field).select(
            F.struct("bin").alias(field), "woe"
        )
        encoded = (
            encoded.join(woe_lookup, field).drop(field).withColumnRenamed("woe", field)
        )

    # If either class is missing, every WoE is null and the fit raises an error.
    model = LogisticProblem(
        materialize(encoded.dropna(), "evidence"), BINNED_FIELDS, copies="count"
    ).fit()
    coefficient = F.map_from_arrays(
        F.lit(list(model.columns)), F.lit(list(model.coefficients))
    )[F.col("field")]
    log_odds = coefficient * F.col("woe") + model.intercept / len(BINNED_FIELDS)
    return bins.withColumns(
        {
            "coefficient": coefficient,
            "points": scale.share_of(log_odds, len(BINNED_FIELDS)),
        }
    )
