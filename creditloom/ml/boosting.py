"""Gradient-boosted trees with logistic loss (Friedman, 2001), trained by MLlib."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.ml.vectors import NotEnoughData, as_vector, get_num_partitions
from creditloom.operators.metrics import predicted_class
from creditloom.sources.scratch import checkpoint_df

VECTOR_COLUMN = "_inputs"
# Each tree's residuals depend on the previous tree's; checkpointing limits recomputation after an executor is lost.
TREES_PER_CHECKPOINT = 10


@dataclass(frozen=True)
class BoostedModel:
    """A fitted ensemble with its input columns and training row counts."""

    columns: tuple[str, ...]
    ensemble: GBTClassificationModel
    train_rows: int
    train_positives: int

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Assemble the inputs into the ensemble's feature vector column."""
        return df.withColumn(VECTOR_COLUMN, as_vector(self.columns))

    def predict(self, df: DataFrame, leaf_column: str = "") -> DataFrame:
        """Add ``probability`` and ``prediction``, plus a vector of leaf indices if ``leaf_column`` is set."""
        return self.predict_vectors(self.with_vector(df), leaf_column)

    def predict_vectors(self, df: DataFrame, leaf_column: str = "") -> DataFrame:
        """Like :meth:`predict`, for rows whose inputs are already assembled in ``VECTOR_COLUMN``."""
        transformed_df = self.ensemble.transform(
            df, {self.ensemble.leafCol: leaf_column}
        )
        scored_df = transformed_df.withColumn(
            "probability", vector_to_array(F.col("_chances"))[1]
        )
        return scored_df.withColumn(
            "prediction", predicted_class(F.col("probability"))
        ).drop(VECTOR_COLUMN, "_chances")

    def log_loss_by_size(self, df: DataFrame) -> list[float]:
        """Compute the mean log loss (natural logarithm) after each boosting iteration, in a single pass."""
        # MLlib reports the deviance, which is twice the log loss.
        return [
            deviance / 2
            for deviance in self.ensemble.evaluateEachIteration(self.with_vector(df))
        ]


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient boosting hyperparameters. Each input is binned into at most ``bins`` candidate split thresholds.

    MLlib does not regularise the values of small leaves, so ``min_leaf_rows`` prevents overfitting to
    individual loan defaults.
    """

    trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    bins: int = 256
    min_leaf_rows: int = 50
    seed: int = 42

    def fit(self, df: DataFrame, columns: Sequence[str]) -> BoostedModel:
        """Fit the ensemble on rows with a 0/1 ``label`` and non-null double ``columns``."""
        num_rows, num_positives = df.agg(F.count("*"), F.sum("label")).first()
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        if num_rows == 0:
            raise NotEnoughData("boosted trees need train rows")
        estimator = GBTClassifier(
            featuresCol=VECTOR_COLUMN,
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            maxBins=self.bins,
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
            checkpointInterval=TREES_PER_CHECKPOINT,
        )
        partitioned_df = df.select("label", *columns).repartition(
            get_num_partitions(num_rows, num_cores)
        )
        sorted_df = partitioned_df.sortWithinPartitions(*columns, "label").select(
            "label", as_vector(columns).alias(VECTOR_COLUMN)
        )
        # MLlib pairs rows with their residuals by position. Recomputing a lost partition from the
        # shuffle could change its row order, so checkpoint to keep the order stable.
        ensemble = estimator.fit(checkpoint_df(sorted_df))
        ensemble.setProbabilityCol("_chances").setRawPredictionCol("").setPredictionCol(
            ""
        )
        return BoostedModel(tuple(columns), ensemble, num_rows, num_positives)
