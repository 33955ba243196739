"""Feature engineering for loan terms: validation, scaling, encoding and derived features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numeric import log_compound_growth, min_max_scale
from creditloom.functions.parsing import flag
from creditloom.loans.schema import LOAN_ID
from creditloom.operators.encoding import Vocabulary, is_indicator
from creditloom.operators.validity import less_than, not_equal_to, passes_all, within

# The valid credit score range, and the sentinel values that the source files use for "unknown".
CREDIT_SCORE_RANGE = (301, 850)
VALIDITY_RULES = (
    within("credit_score", *CREDIT_SCORE_RANGE),
    not_equal_to("first_time_homebuyer_flag", "9"),
    less_than("number_of_units", 5),
    not_equal_to("occupancy_status", "9"),
    not_equal_to("dti", 999),
    not_equal_to("channel", "9"),
    not_equal_to("loan_purpose", "9"),
)

# Maps each one-hot encoded field to the column that holds its indicators as a digit string.
ONEHOT_COLUMNS = {
    "occupancy_status": "occupancy_onehot",
    "channel": "channel_onehot",
    "loan_purpose": "purpose_onehot",
}
CATEGORY_FIELDS = tuple(ONEHOT_COLUMNS)


def is_valid() -> Column:
    """Return a predicate that is true for loans passing every validity rule."""
    return passes_all(VALIDITY_RULES)


def fit_vocabulary(loans: DataFrame) -> Vocabulary:
    """Fit a vocabulary of category values on the valid loans."""
    return Vocabulary.fit(loans.where(is_valid()), CATEGORY_FIELDS)


def get_vocabulary(features: DataFrame) -> Vocabulary:
    """Return the vocabulary used to encode a feature table."""
    return Vocabulary.of_schema(features.schema, CATEGORY_FIELDS)


def encode(
    loans: DataFrame, vocabulary: Vocabulary, passthrough: Sequence[Column | str] = ()
) -> DataFrame:
    """Encode every loan, valid or not, as a feature row followed by the ``passthrough`` columns.

    This is a single projection. The log of a non-positive balance is null.
    """
    return _select_features(loans, vocabulary.indicators(), passthrough)


def build_features(
    loans: DataFrame,
    vocabulary: Vocabulary | None = None,
    passthrough: Sequence[Column | str] = (),
) -> DataFrame:
    """Build feature rows for the valid loans. If ``vocabulary`` is omitted, it is fitted on these loans."""
    if vocabulary is None:
        vocabulary = fit_vocabulary(loans)
    return encode(loans.where(is_valid()), vocabulary, passthrough)


def build_features_with_digits(loans: DataFrame) -> DataFrame:
    """Equivalent to :func:`build_features` followed by :func:`with_digits`, without intermediate indicator columns."""
    vocabulary = fit_vocabulary(loans)
    digits = [
        vocabulary.encoded_as_digits(field).alias(name)
        for field, name in ONEHOT_COLUMNS.items()
    ]
    return _select_features(loans.where(is_valid()), digits)


def with_digits(features: DataFrame) -> DataFrame:
    """Collapse each field's indicators into a string such as ``010``, so all feature tables have the same schema."""
    vocabulary = get_vocabulary(features)
    digits = [
        vocabulary.digits(field).alias(name) for field, name in ONEHOT_COLUMNS.items()
    ]
    other_columns = [
        column.name for column in features.schema if not is_indicator(column)
    ]
    insert_idx = other_columns.index("log_rate_prod_term")
    return features.select(
        *other_columns[:insert_idx], *digits, *other_columns[insert_idx:]
    )


def _select_features(
    loans: DataFrame,
    categories: Sequence[Column],
    passthrough: Sequence[Column | str] = (),
) -> DataFrame:
    log_growth = log_compound_growth(
        F.col("original_interest_rate"), F.col("original_loan_term")
    )
    return loans.select(
        LOAN_ID,
        min_max_scale(F.col("credit_score").cast("double"), *CREDIT_SCORE_RANGE)
        .cast("float")
        .alias("credit_score"),
        flag(F.col("first_time_homebuyer_flag")).alias("first_time_homebuyer_flag"),
        "number_of_units",
        "dti",
        "original_interest_rate",
        "original_loan_term",
        flag(F.col("harp_indicator")).alias("harp_indicator"),
        *categories,
        log_growth.alias("log_rate_prod_term"),
        F.log("original_upb").alias("original_upb"),
        *passthrough,
    )
