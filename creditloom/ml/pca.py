"""Principal component analysis. MLlib's PCA projects without centring, so this module centres the data first."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA, PCAModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.ml.vectors import NotEnoughData, SummaryStats

COMPONENTS = 5
# Without native LAPACK, MLlib falls back to a Java implementation that keeps global state and is not
# thread-safe. Concurrent calls can leave one thread in an infinite loop.
_DECOMPOSITION_LOCK = threading.Lock()


def coordinate_columns(num_components: int) -> list[str]:
    """Return the names of the principal component columns added by a projection."""
    return [f"pc{number}" for number in range(1, num_components + 1)]


@dataclass(frozen=True, eq=False)
class PrincipalComponents:
    """Fitted principal components, ordered by decreasing variance. The sign of each component is arbitrary."""

    summary: SummaryStats
    standardize: bool
    model: PCAModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        num_components: int = COMPONENTS,
        standardize: bool = False,
    ) -> PrincipalComponents:
        """Fit on the centred columns, which are left unscaled unless ``standardize`` is set."""
        return cls.fit_summarized(
            df, SummaryStats.of(df, columns), num_components, standardize
        )

    @classmethod
    def fit_summarized(
        cls,
        df: DataFrame,
        summary: SummaryStats,
        num_components: int,
        standardize: bool = False,
    ) -> PrincipalComponents:
        """Like :meth:`fit`, using precomputed summary statistics."""
        if summary.count < 2:
            raise NotEnoughData("principal components need at least two rows")
        estimator = PCA(
            k=num_components, inputCol="_centred_vector", outputCol="_coordinates"
        )
        centred_df = _centre(df, summary, standardize)
        with _DECOMPOSITION_LOCK:
            return cls(summary, standardize, estimator.fit(centred_df))

    @property
    def loadings(self) -> np.ndarray:
        """The matrix of unit-length components, with one row per input column and one column per component."""
        return self.model.pc.toArray()

    @property
    def variance_shares(self) -> np.ndarray:
        """The explained variance ratio of each component, or 0 if all inputs are constant."""
        return np.nan_to_num(self.model.explainedVariance.toArray())

    @property
    def variances(self) -> np.ndarray:
        """The sample variance along each component."""
        input_variances = self.summary.variance
        return self.variance_shares * (
            np.count_nonzero(input_variances)
            if self.standardize
            else input_variances.sum()
        )

    def project(self, df: DataFrame) -> DataFrame:
        """Add the component scores ``pc1``, ``pc2``, etc., and the squared reconstruction error as ``residual``."""
        projected_df = self.model.transform(_centre(df, self.summary, self.standardize))
        projected_df = projected_df.withColumn(
            "_coordinates", vector_to_array(F.col("_coordinates"))
        )
        component_names = coordinate_columns(self.model.getK())
        output_columns = {
            name: F.col("_coordinates")[index]
            for index, name in enumerate(component_names)
        }
        input_squared_norm, projected_squared_norm = (
            F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)
            for vector in ("_centred", "_coordinates")
        )
        output_columns["residual"] = F.greatest(
            input_squared_norm - projected_squared_norm, F.lit(0.0)
        )
        return projected_df.withColumns(output_columns).drop(
            "_centred", "_centred_vector", "_coordinates"
        )


def reduce_dimensions(
    df: DataFrame,
    train_df: DataFrame,
    columns: Sequence[str],
    num_components: int = COMPONENTS,
) -> DataFrame:
    """Fit PCA on ``train_df`` and project ``df``. The result is empty if ``train_df`` has fewer than two rows."""
    try:
        return PrincipalComponents.fit(train_df, columns, num_components).project(df)
    except NotEnoughData:
        output_columns = [*coordinate_columns(num_components), "residual"]
        return df.withColumns(dict.fromkeys(output_columns, F.lit(0.0))).where(
            F.lit(False)
        )


def reduce_vectors(
    df: DataFrame, column: str, vector_size: int, num_components: int = COMPONENTS
) -> DataFrame:
    """Replace an array column with its PCA scores, keeping only arrays of exactly ``vector_size`` finite values."""
    all_finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    element_columns = {
        f"_entry{index}": F.get(column, index).cast("double")
        for index in range(vector_size)
    }
    valid_df = df.where((F.size(column) == vector_size) & all_finite).withColumns(
        element_columns
    )
    return reduce_dimensions(
        valid_df, valid_df, list(element_columns), num_components
    ).drop(column, *element_columns)


def _centre(df: DataFrame, summary: SummaryStats, standardize: bool) -> DataFrame:
    centred_df = df.withColumn(
        "_centred",
        F.array(*(summary.standardized() if standardize else summary.centred())),
    )
    return centred_df.withColumn("_centred_vector", array_to_vector(F.col("_centred")))
