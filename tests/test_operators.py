"""Test the generic DataFrame operators on small synthetic datasets."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from creditloom.loans.labels import DEFAULT_RULE
from creditloom.operators.encoding import Vocabulary, display_name
from creditloom.operators.labelling import compute_ever_bad_labels, collect_value_sets
from creditloom.operators.metrics import (
    CONFUSION_CELLS,
    compare_auc,
    confusion_rows,
    compute_ranking_metrics,
    evaluate_classifiers,
)
from creditloom.operators.ordering import (
    SLICE,
    OrderedSlices,
    exact_quantiles,
    max_row_per_key,
    top_n_per_group,
)
from creditloom.operators.splitting import HashSplit, batch_conditions
from creditloom.sources.parquet import read_parquet, create_small_df, write_parquet
from tests import exact, made_up
from tests.support import to_sorted_tuples

history_rows = st.lists(
    st.tuples(
        st.sampled_from("abcd"),
        st.sampled_from(["0", "2", "3", *made_up.EDGE_CASE_STATUSES]),
        st.sampled_from([None, *made_up.EDGE_CASE_CODES]),
    ),
    max_size=12,
)


@settings(max_examples=12, deadline=None, derandomize=True)
@given(history_rows, history_rows)
def test_labels_are_monotonic_and_ignore_order_and_duplicates(spark, earlier, later):
    def create_history_df(rows):
        return create_small_df(
            spark,
            rows,
            "key string, delinquency_status string, zero_balance_code string",
        )

    def compute_labels(rows):
        return dict(
            compute_ever_bad_labels(
                create_history_df(rows).repartition(3), ["key"], DEFAULT_RULE
            )
            .select("key", "label")
            .collect()
        )

    combined_labels = compute_labels(earlier + later)
    assert compute_labels(later[::-1] + earlier * 2) == combined_labels
    assert all(
        combined_labels[key] >= label for key, label in compute_labels(earlier).items()
    )
    value_sets = collect_value_sets(
        create_history_df(earlier + later), ["key"], DEFAULT_RULE
    ).collect()
    assert {
        row.key: row.ever_level or row.ever_code for row in value_sets
    } == combined_labels


def test_one_hot_encoding_parquet_round_trip_with_edge_case_values(spark, tmp_path):
    values = [
        "",
        "P",
        "P ",
        "P_",
        "R",
        "a.b",
        "a`b",
        "r",
        "x" * 99,
        "x" * 100,
        "Ａ",
        "\U0001f3e0",
    ]
    df = create_small_df(
        spark,
        [(value, None) for value in [*values[::-1], None]],
        "kind string, unused string",
    )
    vocabulary = Vocabulary.fit(df, ["kind", "unused"])
    assert vocabulary.categories == {"kind": tuple(values), "unused": ()}

    write_parquet(
        df.select("kind", *vocabulary.indicators()), str(tmp_path / "encoded")
    )
    encoded_df = read_parquet(spark, str(tmp_path / "encoded"))
    assert Vocabulary.of_schema(encoded_df.schema, ["kind", "unused"]) == vocabulary
    assert [display_name(column) for column in encoded_df.schema][1:] == [
        f"kind_{value}" for value in values
    ]
    for kind, digits in encoded_df.select(
        "kind", vocabulary.digits("kind", "unused")
    ).collect():
        assert digits == "".join("1" if value == kind else "0" for value in values)

    vocabulary.save(spark, str(tmp_path / "vocabulary"))
    loaded = Vocabulary.load(spark, str(tmp_path / "vocabulary"))
    assert list(loaded.categories.items()) == list(vocabulary.categories.items())


def test_unseen_count_excludes_nulls(spark):
    df = create_small_df(
        spark,
        [("A", None), ("a", None), (None, None), ("B", "A")],
        "known string, other string",
    )
    unseen_count = Vocabulary({"known": ("A",), "other": ()}).unseen_count()
    assert [count for (count,) in df.select(unseen_count).collect()] == [0, 1, 0, 2]


def test_digit_encoding_does_not_require_indicator_columns(spark):
    vocabulary = Vocabulary({"kind": ("", 'a"\\', "\U0001f3e0"), "unused": ()})
    values = [*vocabulary.categories["kind"], "new", None]
    df = create_small_df(spark, zip(values, values), "kind string, unused string")
    digits = df.select(
        vocabulary.encoded_as_digits("kind"), vocabulary.encoded_as_digits("unused")
    ).collect()
    assert digits == [
        (expected, "") for expected in ("100", "010", "001", "000", "000")
    ]


def test_hash_split_depends_only_on_key_and_seed(spark):
    def collect_test_keys(split, num_partitions):
        keys_df = spark.range(0, 10_000, 1, num_partitions)
        return {
            key for (key,) in keys_df.where(split.side(F.col("id")) == "test").collect()
        }

    baseline_keys = collect_test_keys(HashSplit(), 1)
    assert len(baseline_keys) == pytest.approx(3_000, abs=150)
    assert (
        collect_test_keys(HashSplit(), 7)
        == baseline_keys
        != collect_test_keys(HashSplit(seed=1), 1)
    )
    assert collect_test_keys(HashSplit(test_share=0.1), 1) < baseline_keys
    with pytest.raises(ValueError):
        HashSplit(test_share=30)


@pytest.mark.parametrize(
    "values", [[], [5, 5], [0, 1], [None, -(2**63), 0, 2**63 - 1], list(range(20))]
)
def test_every_row_is_in_exactly_one_batch(spark, values):
    df = create_small_df(spark, [(value,) for value in values], "value long")
    batches = [
        [value for (value,) in df.where(condition).collect()]
        for condition in batch_conditions(df, "value", 3)
    ]
    assert [value for batch in batches for value in batch] == values


def test_max_row_per_key_and_top_n_per_group(spark):
    values = [("a", 1, "z"), ("a", 2, None), ("a", 2, "b"), (None, None, "y")]
    df = create_small_df(spark, values, "k string, n int, t string")
    assert set(to_sorted_tuples(max_row_per_key(df, ["k"], ["n", "t"]))) == {
        ("a", 2, "b"),
        (None, None, "y"),
    }
    top_df = top_n_per_group(df, ["k"], [F.desc("n"), F.desc("t")], 2)
    assert set(to_sorted_tuples(top_df)) == {
        ("a", 2, "b", 1),
        ("a", 2, None, 2),
        (None, None, "y", 1),
    }


def test_window_calculations_span_slices_of_skewed_groups(spark, many_partitions):
    rng = random.Random(0)
    group_sizes = {
        None: 900,
        "large": 2_000,
        **{f"small{index}": index % 4 + 1 for index in range(200)},
    }
    rows, expected = [], set()
    for group, size in group_sizes.items():
        times = [None, *sorted(rng.sample(range(10**6), size - 1))]
        values = rng.choices(range(-3, 9), k=size)
        rows += zip([group] * size, times, values)
        expected |= set(
            zip(
                [group] * size,
                times,
                values,
                accumulate(values),
                [*times[1:], None],
                [size] * size,
            )
        )
    rng.shuffle(rows)
    ordered = OrderedSlices.by(
        create_small_df(spark, rows, "grp string, at int, value int"), ["grp"], ["at"]
    )
    assert (
        ordered.sliced.groupBy(SLICE).count().agg(F.max("count")).first()[0]
        < len(rows) / 4
    )
    result = (
        ordered.running_totals(so_far=F.col("value"))
        .successor("next_at")
        .group_totals(size=F.lit(1))
    )
    assert set(
        to_sorted_tuples(result.rows)
    ) == expected and result.rows.count() == len(rows)
    partition_sizes = Counter(
        row.task
        for row in result.rows.withColumn("task", F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < len(rows) / 4


@pytest.mark.parametrize(
    "counts, accuracy, f1, rates",
    [
        ((312, 10, 64, 14), 0.815, 28 / 102, [312 / 322, 10 / 322, 64 / 78, 14 / 78]),
        ((39, 0, 1, 0), 0.975, 0, [1, 0, 1, 0]),
        ((10, 0, 0, 0), 1, 0, [1, 0, 0, 0]),
        ((0, 0, 0, 0), 0, 0, [0, 0, 0, 0]),
    ],
)
def test_classification_metrics(spark, counts, accuracy, f1, rates):
    test_rows = [
        ("test", *cell)
        for cell, count in zip(CONFUSION_CELLS.values(), counts)
        for _ in range(count)
    ]
    df = create_small_df(
        spark,
        [*test_rows, ("train", 1, 1), ("train", 1, 0)],
        "split string, label int, prediction double",
    )
    metrics_df = evaluate_classifiers(df, {"rule": F.col("prediction")})
    metrics = metrics_df.first()
    assert (metrics.tn, metrics.fp, metrics.fn, metrics.tp) == counts
    assert (metrics.train_score, metrics.test_score, metrics.f1) == pytest.approx(
        (0.5, accuracy, f1)
    )
    assert [
        cell[-1] for cell in to_sorted_tuples(confusion_rows(metrics_df))
    ] == pytest.approx(rates)
    if metrics.tp:
        evaluator = MulticlassClassificationEvaluator(
            metricName="fMeasureByLabel", metricLabel=1
        )
        assert metrics.f1 == pytest.approx(
            evaluator.evaluate(df.where("split = 'test'"))
        )


def test_ranking_metrics_with_ties_constant_scores_and_single_class(spark):
    groups = {
        "ties": [(1, 0), (2, 0), (2, 1), (3, 1)],
        "constant": [(7, 0), (7, 1)],
        "one_label": [(1, 1), (2, 1)],
    }
    values = [(name, *row) for name in groups for row in groups[name]]
    df = create_small_df(spark, values, "name string, score int, label int")
    expected = {("ties", 0.875, 0.5), ("constant", 0.5, 0), ("one_label", None, None)}
    assert (
        set(to_sorted_tuples(compute_ranking_metrics(df, ["name"], "score")))
        == expected
    )


@pytest.mark.parametrize(
    "values, expected",
    [
        ([], []),
        ([None, 4], [4, 4, 4]),
        ([*range(1, 101)], [25, 50, 75]),
        ([7] * 600 + [*range(400)], [7, 7, 149]),
    ],
    ids=["empty", "single", "distinct", "mostly_equal"],
)
def test_exact_quantiles(spark, many_partitions, values, expected):
    assert (
        exact_quantiles(
            create_small_df(spark, [(value,) for value in values], "value int"),
            "value",
            4,
        )
        == expected
    )


def test_auc_comparison_matches_pairwise_reference(spark, many_partitions):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 400)
    fine = (labels + rng.normal(size=400)).round(1)
    coarse = np.maximum(labels + rng.integers(-4, 3, 400), 0)
    df = create_small_df(
        spark, zip(labels, fine, coarse), "label int, fine double, coarse long"
    )
    row = compare_auc(df, "fine", "coarse").first()
    assert (row.auc, row.baseline_auc) == pytest.approx(
        (exact.auc(labels, fine), exact.auc(labels, coarse))
    )
    assert row.standard_error == pytest.approx(
        exact.auc_gain_standard_error(labels, fine, coarse)
    )
    gain = row.auc - row.baseline_auc
    margin = 1.959964 * row.standard_error
    assert (row.lower_bound, row.gain, row.upper_bound) == pytest.approx(
        (gain - margin, gain, gain + margin)
    )

    single_class_row = compare_auc(df.where("label = 1"), "fine", "coarse").first()
    assert tuple(single_class_row) == (labels.sum(), labels.sum(), *[None] * 6)
