"""Markov chains over a small set of named states.

Each chain is a small row-major matrix stored as a nested array in a single column. This lets Spark's
array functions solve any number of chains in parallel, one per DataFrame row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.numeric import total


def state_vector(states: Sequence[str], state: Column, count: Column) -> Column:
    """Aggregate ``count`` into a vector with one sum per state."""
    return F.array(*(total(F.when(state == name, count)) for name in states)).cast(
        "array<double>"
    )


def transition_count_matrix(
    states: Sequence[str], source: Column, target: Column, count: Column
) -> Column:
    """Aggregate ``count`` into a matrix of sums by source state (row) and target state (column)."""
    return F.array(
        *(
            state_vector(states, target, F.when(source == name, count))
            for name in states
        )
    )


def chances(moves: Column) -> Column:
    """Normalize transition counts to one-step probabilities. States with no outgoing transitions are absorbing."""

    def normalize_row(row: Column, source: Column) -> Column:
        self_loop = F.transform(
            row, lambda _, target: (target == source).cast("double")
        )
        return F.when(
            vector_sum(row) > 0, F.transform(row, lambda count: count / vector_sum(row))
        ).otherwise(self_loop)

    return F.transform(moves, normalize_row)


def absorption_probabilities(moves: Column) -> Column:
    """Return the probability that each state (row) eventually reaches each absorbing state (column).

    States are eliminated one at a time by redistributing their incoming transitions over their outgoing
    ones. This needs no subtraction or linear solve, so it is numerically stable for slowly absorbing
    chains and also correct for chains with closed cycles.
    """

    def eliminate_state(matrix: Column, state: Column) -> Column:
        outgoing = F.transform(
            matrix[state],
            lambda count, target: F.when(target != state, count).otherwise(0.0),
        )

        def redistribute(row: Column) -> Column:
            updated = F.zip_with(
                row,
                outgoing,
                lambda direct, weight: direct
                + row[state] * weight / vector_sum(outgoing),
            )
            return F.transform(
                updated,
                lambda count, target: F.when(target != state, count).otherwise(0.0),
            )

        return F.when(
            vector_sum(outgoing) > 0, F.transform(matrix, redistribute)
        ).otherwise(matrix)

    return F.aggregate(
        F.sequence(F.lit(0), F.size(moves) - 1), moves, eliminate_state, chances
    )


def forecast(initial_counts: Column, transition_matrix: Column, steps: int) -> Column:
    """Return the expected count in each state after 0 to ``steps`` steps, as an array of vectors."""

    def append_step(trajectory: Column, _: Column) -> Column:
        return F.concat(
            trajectory,
            F.array(_apply_transition(F.element_at(trajectory, -1), transition_matrix)),
        )

    return F.aggregate(
        F.array_repeat(F.lit(0), steps), F.array(initial_counts), append_step
    )


def matrix_power(transition_matrix: Column, steps: int) -> Column:
    """Return the ``steps``-step transition matrix (rows are sources, columns are targets), for ``steps >= 1``."""

    def multiply(matrix: Column, _: Column) -> Column:
        return F.transform(
            matrix, lambda row: _apply_transition(row, transition_matrix)
        )

    return F.aggregate(F.array_repeat(F.lit(0), steps - 1), transition_matrix, multiply)


def vector_sum(vector: Column) -> Column:
    """Sum the elements of an array."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, value: acc + value)


def _apply_transition(vector: Column, transition_matrix: Column) -> Column:
    def sum_inflow(_: Column, target: Column) -> Column:
        return vector_sum(
            F.zip_with(
                vector, transition_matrix, lambda count, row: count * row[target]
            )
        )

    return F.transform(vector, sum_inflow)
