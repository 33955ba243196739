"""Build the training set of model inputs and targets by joining features with labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.loans.features import build_features, get_vocabulary
from creditloom.loans.schema import LOAN_ID
from creditloom.ml.pca import PrincipalComponents, coordinate_columns
from creditloom.operators.encoding import Vocabulary, display_name, is_indicator
from creditloom.operators.splitting import TEST, TRAIN, HashSplit
from creditloom.sources.scratch import materialize

# Feature table columns that are not model inputs.
NON_INPUT_COLUMNS = (LOAN_ID, "harp_indicator")
# Prefix of the row index column in tables written by pandas and similar libraries.
ROW_INDEX_PREFIX = "__"
DEFAULT_SPLIT = HashSplit(test_share=0.3, seed=42)


@dataclass(frozen=True)
class TrainingSet:
    """Loans with their ``label``, their ``split`` and their model inputs as double columns.

    ``inputs`` maps each input column, in order, to its display name in reports.
    """

    rows: DataFrame
    inputs: Mapping[str, str]
    vocabulary: Vocabulary

    @property
    def columns(self) -> list[str]:
        return list(self.inputs)

    @property
    def numbers(self) -> list[str]:
        """The numeric input columns, excluding indicators."""
        indicators = set(self.vocabulary.columns())
        return [column for column in self.inputs if column not in indicators]

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == TEST)

    def materialized(self) -> TrainingSet:
        """Materialize the rows so that iterative training does not recompute the join on every pass."""
        return replace(self, rows=materialize(self.rows, "training-set"))

    def reduced(self, num_components: int) -> TrainingSet:
        """Replace the inputs with their principal component scores, fitting PCA on the training split only."""
        projected_df = PrincipalComponents.fit(
            self.train, self.columns, num_components
        ).project(self.rows)
        inputs = {name: name for name in coordinate_columns(num_components)}
        return replace(
            self, rows=projected_df.drop(*self.columns, "residual"), inputs=inputs
        )

    def with_digits(self) -> DataFrame:
        """Return each loan's label and numeric inputs, with all indicators packed into one ``indicators`` string."""
        digits = self.vocabulary.digits(*self.vocabulary.categories)
        return self.rows.select(
            LOAN_ID, "label", *self.numbers, digits.alias("indicators")
        )

    def by_input(self, *id_columns: str) -> DataFrame:
        """Unpivot to one row per loan and input, with ``id_columns`` followed by ``input_name`` and ``value``."""
        exploded_df = self.rows.select(
            *id_columns, F.posexplode(F.array(*self.columns)).alias("position", "value")
        )
        return exploded_df.select(
            *id_columns, self.input_name(F.col("position")).alias("input_name"), "value"
        )

    def input_name(self, position: Column) -> Column:
        """Return the display name of the input at a zero-based position."""
        return F.get(F.lit(list(self.inputs.values())), position)


def get_model_inputs(
    features_df: DataFrame, carry: Sequence[str] = ()
) -> dict[str, str]:
    """Map a feature table's input columns to their display names, with numeric columns before indicators."""
    fields = sorted(features_df.schema, key=is_indicator)
    excluded_columns = {*NON_INPUT_COLUMNS, *carry}
    return {
        field.name: display_name(field)
        for field in fields
        if field.name.lower() not in excluded_columns
        and not field.name.startswith(ROW_INDEX_PREFIX)
    }


def all_not_null(columns: Sequence[str]) -> Column:
    """Return whether all the columns are non-null."""
    return (
        F.least(F.lit(True), *(F.col(column).isNotNull() for column in columns))
        if columns
        else F.lit(True)
    )


def build_training_set(
    features_df: DataFrame,
    labels_df: DataFrame,
    split: HashSplit = DEFAULT_SPLIT,
    carry: Sequence[str] = (),
) -> TrainingSet:
    """Inner join features with labels, dropping loans that have a null model input.

    ``carry`` lists passthrough columns of ``features_df`` that are not model inputs. Both sides grow
    with the loan portfolio, so the join has no broadcast hint; Spark splits its skewed partitions.
    """
    inputs = get_model_inputs(features_df, carry)
    joined_df = features_df.where(_is_complete(features_df, carry)).join(
        labels_df, LOAN_ID
    )
    split_column = split.side(F.col(LOAN_ID)).alias("split")
    training_df = joined_df.select(
        LOAN_ID,
        "label",
        split_column,
        *(F.col(column).cast("double") for column in inputs),
        *carry,
    )
    return TrainingSet(training_df, inputs, get_vocabulary(features_df))


def get_incomplete_rows(features_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the labelled feature rows that :func:`build_training_set` drops because a model input is null."""
    return features_df.where(~_is_complete(features_df)).join(labels_df, LOAN_ID)


def build_training_set_from_originations(
    originations_df: DataFrame,
    labels_df: DataFrame,
    carry: Mapping[str, str] | None = None,
    vocabulary: Vocabulary | None = None,
) -> TrainingSet:
    """Build a training set from loaded originations. ``carry`` maps aliases to unscaled passthrough columns."""
    carry = carry or {}
    passthrough_columns = [F.col(column).alias(name) for name, column in carry.items()]
    return build_training_set(
        build_features(originations_df, vocabulary, passthrough_columns),
        labels_df,
        carry=list(carry),
    )


def credit_scores(originations_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the ``label``, ``split`` and unscaled credit ``score`` of each loan in the training set."""
    # Indicators are never null, so they don't affect which loans are included and can be skipped.
    training_set = build_training_set_from_originations(
        originations_df, labels_df, {"score": "credit_score"}, Vocabulary({})
    )
    return training_set.rows.select(LOAN_ID, "label", "split", "score")


def _is_complete(features_df: DataFrame, carry: Sequence[str] = ()) -> Column:
    """Return whether all model inputs of a row are non-null. Indicators are never null, so they are not checked."""
    inputs = get_model_inputs(features_df, carry)
    return all_not_null(
        [
            field.name
            for field in features_df.schema
            if field.name in inputs and not is_indicator(field)
        ]
    )
