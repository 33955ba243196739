"""Score new loans with a fitted model and its training vocabulary."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.loans.features import encode, is_valid
from creditloom.loans.schema import LOAN_ID
from creditloom.loans.training import TrainingSet, all_not_null, get_model_inputs
from creditloom.ml.boosting import BoostedModel, BoostedTrees
from creditloom.ml.logistic import Logistic, LogisticModel
from creditloom.operators.encoding import Vocabulary
from creditloom.operators.metrics import predicted_class
from creditloom.sources.parquet import create_small_df, write_parquet
from creditloom.sources.storage import get_commit_time

Estimator = Logistic | BoostedTrees

SCORED = "scored"
SCORER_SCHEMA = """
    vocabulary array<struct<field string, categories array<string>>>,
    columns array<string>, coefficients array<double>, intercept double,
    train_means array<double>, train_rows long, train_positives long, ensemble string
"""


@dataclass(frozen=True)
class Scorer:
    """A vocabulary and fitted model that predict a loan's probability of default from its terms."""

    vocabulary: Vocabulary
    model: LogisticModel | BoostedModel

    @classmethod
    def fit(
        cls, training_set: TrainingSet, estimator: Estimator = Logistic()
    ) -> Scorer:
        """Fit a model on the training split."""
        return cls(
            training_set.vocabulary,
            estimator.fit(training_set.train, training_set.columns),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the vocabulary and model as a single Parquet row so that they always stay in sync.

        A tree ensemble is written first, to a new directory ``<path>_trees-<id>`` that the row references.
        """
        model_data = {
            **vars(self.model),
            "vocabulary": list(self.vocabulary.categories.items()),
        }
        if isinstance(self.model, BoostedModel):
            model_data["ensemble"] = f"_trees-{uuid.uuid4().hex}"
            self.model.ensemble.write().save(path.rstrip("/") + model_data["ensemble"])
        row = [model_data.get(name) for name in StructType.fromDDL(SCORER_SCHEMA).names]
        write_parquet(create_small_df(spark, [row], SCORER_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorer:
        """Load a scorer written by :meth:`save`."""
        if get_commit_time(spark, path) is None:
            raise FileNotFoundError(f"no complete model is stored at {path}")
        row = spark.read.schema(SCORER_SCHEMA).parquet(path).first()
        model_data = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in row.asDict().items()
        }
        model_class = BoostedModel if row.ensemble else LogisticModel
        if row.ensemble:
            model_data["ensemble"] = GBTClassificationModel.load(
                path.rstrip("/") + row.ensemble
            )
        vocabulary = Vocabulary(
            {field: tuple(categories) for field, categories in row.vocabulary}
        )
        return cls(
            vocabulary,
            model_class(*(model_data[field.name] for field in fields(model_class))),
        )

    def score(self, loans_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Return each loan's ``status``, with a ``probability`` and ``prediction`` if it is ``scored``.

        Other loans have status ``invalid`` or ``null_input``. This is a projection, so it works on streams.
        """
        scored_df = score_with_models({"own": self}, loans_df, carry).withColumn(
            "probability", F.col("probability.own")
        )
        return scored_df.withColumn("prediction", predicted_class(F.col("probability")))

    def reasons(self, loans_df: DataFrame, top_n: int = 3) -> DataFrame:
        """Return the ``top_n`` inputs that most increase the log odds of each scorable loan.

        An input's contribution is its coefficient times its deviation from the training mean. Ties are
        broken by ascending input name. Inputs are ranked within each row to avoid a shuffle.
        """
        if not isinstance(self.model, LogisticModel):
            raise TypeError(
                "reasons need a logistic model; creditloom.ml.explain explains the scores of trees"
            )
        display_names = get_model_inputs(encode(loans_df, self.vocabulary))
        model_terms = zip(
            self.model.columns, self.model.coefficients, self.model.train_means
        )
        contributions = [
            F.struct(
                (-coefficient * (F.col(column) - mean)).alias("negated"),
                F.lit(display_names[column]).alias("input_name"),
                F.lit(coefficient).alias("coefficient"),
                (F.col(column) - mean).alias("deviation"),
            )
            for column, coefficient, mean in model_terms
        ]
        top_reasons = F.posexplode(
            F.slice(F.sort_array(F.array(*contributions)), 1, top_n)
        ).alias("before", "reason")
        ranked_df = (
            self.inputs(loans_df)
            .where(F.col("status") == SCORED)
            .select(LOAN_ID, top_reasons)
        )
        return ranked_df.select(
            LOAN_ID,
            (F.col("before") + 1).alias("place"),
            "reason.input_name",
            "reason.coefficient",
            "reason.deviation",
            (-F.col("reason.negated")).alias("contribution"),
        )

    def inputs(self, loans_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Return each loan's ``status`` and model inputs. Inputs may be null unless the status is ``scored``."""
        features_df = encode(
            loans_df, self.vocabulary, [is_valid().alias("is_valid"), *carry]
        )
        status = F.when(~F.col("is_valid"), "invalid").when(
            ~all_not_null(self.model.columns), "null_input"
        )
        inputs = [F.col(column).cast("double") for column in self.model.columns]
        return features_df.select(
            LOAN_ID, *carry, status.otherwise(SCORED).alias("status"), *inputs
        )


def score_with_models(
    scorers: Mapping[str, Scorer], loans_df: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return each loan's ``status`` and a ``probability`` struct with one field per model (null unless ``scored``).

    The models must share the same vocabulary and inputs, so each loan is encoded once and no join is needed.
    """
    first, *others = scorers.values()
    if any(
        (other.vocabulary, other.model.columns)
        != (first.vocabulary, first.model.columns)
        for other in others
    ):
        raise ValueError(
            "models that score together must have been fitted on the same inputs"
        )
    # Tree models cannot handle nulls, so fill them with zeros and mask the affected scores afterwards.
    df = first.inputs(loans_df, carry).fillna(0.0, list(first.model.columns))
    probability_columns = []
    for index, (name, scorer) in enumerate(scorers.items()):
        df = scorer.model.predict(df).withColumnRenamed(
            "probability", f"_probability{index}"
        )
        probability_columns.append(
            F.when(F.col("status") == SCORED, F.col(f"_probability{index}")).alias(name)
        )
    return df.select(
        LOAN_ID, *carry, "status", F.struct(*probability_columns).alias("probability")
    )
