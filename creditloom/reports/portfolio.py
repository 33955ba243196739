"""Monthly portfolio reports: balances, state transitions and Markov chain forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.numeric import ratio, total
from creditloom.loans.months import (
    DEFAULT_STATES,
    FINAL_STATES,
    LATE_STATES,
    PERIOD,
    STATES,
    has_closed,
    latest_period,
    moves,
    with_month_number,
    previous_month_value,
    loan_month_window,
    with_transitions,
    join_loan_terms,
)
from creditloom.loans.schema import LOAN_ID
from creditloom.operators import markov
from creditloom.operators.ordering import top_n_per_group

PAID_OFF_CODE = "01"


def monthly_summary(loan_months: DataFrame) -> DataFrame:
    """Summarize open loans, open balance, delinquencies, closures and first defaults per period."""
    state = F.col("state")
    # Keep the loan ID only for months in default: the aggregate stays small but still identifies first defaults.
    defaulted_loan_id = F.when(state.isin(*DEFAULT_STATES), F.col(LOAN_ID)).alias(
        "defaulter"
    )
    aggregated = loan_months.groupBy(PERIOD, "state", defaulted_loan_id).agg(
        F.count("*").alias("loans"), F.sum("balance").alias("balance")
    )
    first_period = F.min(PERIOD).over(Window.partitionBy("defaulter"))
    aggregated = aggregated.withColumn(
        "is_first", F.col("defaulter").isNotNull() & (F.col(PERIOD) == first_period)
    )

    def count_loans_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("loans")))

    is_open = ~state.isin(*FINAL_STATES)
    return aggregated.groupBy(PERIOD).agg(
        count_loans_where(is_open).alias("open_loans"),
        total(F.when(is_open, F.col("balance")))
        .cast("decimal(24,2)")
        .alias("open_balance"),
        count_loans_where(state.isin(*LATE_STATES)).alias("late_loans"),
        count_loans_where(state == "late_3").alias("serious_loans"),
        ratio(count_loans_where(state == "late_3"), count_loans_where(is_open)).alias(
            "serious_rate"
        ),
        count_loans_where(state == "lost").alias("lost_loans"),
        count_loans_where(state == "closed").alias("closed_loans"),
        F.count_if("is_first").alias("first_defaults"),
    )


def roll_rates(loan_months: DataFrame) -> DataFrame:
    """Compute the transition count, share of the source state and balance for each period and state pair."""
    counts = (
        moves(loan_months)
        .groupBy(PERIOD, "from_state", "to_state")
        .agg(F.count("*").alias("moves"), total("balance").alias("balance"))
    )
    share = F.col("moves") / F.sum("moves").over(
        Window.partitionBy(PERIOD, "from_state")
    )
    return counts.select(
        PERIOD, "from_state", "to_state", "moves", share.alias("share"), "balance"
    )


def prepayment_speeds(originations: DataFrame, loan_months: DataFrame) -> DataFrame:
    """Compute the share of opening balance paid off in full per quarter and period, monthly and annualized."""
    code = F.col("zero_balance_code")
    opening_balance = F.col("opening")
    with_opening = with_month_number(loan_months).withColumn(
        "opening", previous_month_value(F.when(code.isNull(), F.col("balance")))
    )
    is_paid_off = code == PAID_OFF_CODE
    payoff_totals = (
        join_loan_terms(
            with_opening.where(opening_balance > 0),
            originations.select(LOAN_ID, "source_quarter"),
        )
        .groupBy("source_quarter", PERIOD)
        .agg(
            F.count("*").alias("loans"),
            F.sum(opening_balance).alias("opening_balance"),
            F.count_if(is_paid_off).alias("paid_off_loans"),
            total(F.when(is_paid_off, opening_balance)).alias("paid_off_balance"),
        )
    )
    monthly_rate = ratio(F.col("paid_off_balance"), F.col("opening_balance"))
    return payoff_totals.withColumns(
        {"monthly_rate": monthly_rate, "annual_rate": 1 - F.pow(1 - monthly_rate, 12)}
    )


def watchlist(
    originations: DataFrame, loan_months: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` delinquent loans by balance for each property state in the latest period."""
    is_delinquent = F.col("state").isin(*LATE_STATES) & F.col("balance").isNotNull()
    delinquent = loan_months.where(
        (F.col(PERIOD) == latest_period(loan_months)) & is_delinquent
    )
    with_property_state = delinquent.join(
        originations.select(LOAN_ID, "property_state"), LOAN_ID
    )
    top_loans = top_n_per_group(
        with_property_state,
        ["property_state"],
        [F.desc("balance"), F.asc(LOAN_ID)],
        top_n,
    )
    return top_loans.select(
        "property_state", "place", LOAN_ID, PERIOD, "balance", "months_late"
    )


def eventual_loss_probability(
    originations: DataFrame, loan_months: DataFrame
) -> DataFrame:
    """Compute loss and closure absorption probabilities per quarter and state, assuming observed transition rates."""
    transitions = join_loan_terms(
        moves(loan_months), originations.select(LOAN_ID, "source_quarter")
    )
    counts = transitions.groupBy("source_quarter", "from_state", "to_state").count()
    matrix = markov.transition_count_matrix(
        STATES, F.col("from_state"), F.col("to_state"), F.col("count")
    )
    chains = counts.groupBy("source_quarter").agg(matrix.alias("counts"))
    with_probabilities = chains.withColumns(
        {
            "state": F.lit(list(STATES)),
            "ends": markov.absorption_probabilities(F.col("counts")),
        }
    )
    per_state = with_probabilities.select(
        "source_quarter", F.inline(F.arrays_zip("state", "counts", "ends"))
    )
    return per_state.select(
        "source_quarter",
        "state",
        markov.vector_sum(F.col("counts")).cast("long").alias("moves"),
        F.col("ends")[STATES.index("lost")].alias("loss_probability"),
        F.col("ends")[STATES.index("closed")].alias("closing_probability"),
    ).where(F.col("moves") > 0)


def state_forecast(loan_months: DataFrame, horizon: int = 24) -> DataFrame:
    """Forecast the expected monthly count of currently open loans in each state, assuming observed transition rates."""
    counts = with_transitions(loan_months).groupBy(PERIOD, "state", "to_state").count()
    # An unpartitioned window is safe here: only a few dozen rows per period remain.
    counts = counts.withColumn(
        "is_latest", F.col(PERIOD) == F.max(PERIOD).over(Window.partitionBy())
    )
    state, count = F.col("state"), F.col("count")
    open_count = F.when(F.col("is_latest") & ~state.isin(*FINAL_STATES), count)
    chain = counts.agg(
        markov.state_vector(STATES, state, open_count).alias("start"),
        markov.transition_count_matrix(STATES, state, F.col("to_state"), count).alias(
            "counts"
        ),
    )
    forecast = markov.forecast(F.col("start"), markov.chances(F.col("counts")), horizon)
    per_month = chain.select(F.posexplode(forecast).alias("months_ahead", "expected"))
    expected_by_state = F.map_from_arrays(F.lit(list(STATES)), "expected")
    return per_month.select(
        "months_ahead", F.explode(expected_by_state).alias("state", "expected_loans")
    )


def balance_at_risk(
    originations: DataFrame, loan_months: DataFrame, horizon: int = 12
) -> DataFrame:
    """Estimate the balance of currently open loans expected to end in a loss, per quarter and state.

    Loss probabilities come from each quarter's own transitions, over ``horizon`` months and over the loan lifetime.
    Recoveries are unknown, so the results measure exposure rather than net loss.
    """
    transitions = with_transitions(loan_months).withColumn(
        "has_closed", has_closed().over(loan_month_window())
    )
    with_quarter = join_loan_terms(
        transitions, originations.select(LOAN_ID, "source_quarter")
    )
    is_currently_open = (F.col(PERIOD) == latest_period(loan_months)) & ~F.col(
        "has_closed"
    )
    aggregated = with_quarter.groupBy("source_quarter", "state", "to_state").agg(
        F.count("*").alias("months"),
        F.count_if(is_currently_open).alias("loans"),
        total(F.when(is_currently_open, F.col("balance"))).alias("balance"),
    )
    state = F.col("state")
    chains = aggregated.groupBy("source_quarter").agg(
        markov.transition_count_matrix(
            STATES, state, F.col("to_state"), F.col("months")
        ).alias("counts"),
        *(
            markov.state_vector(STATES, state, F.col(name)).alias(name)
            for name in ("loans", "balance")
        ),
    )
    forecast_cols = {
        "state": F.lit(list(STATES)),
        "near": markov.matrix_power(F.col("chances"), horizon),
        "lifetime": markov.absorption_probabilities(F.col("counts")),
    }
    with_probabilities = chains.withColumn(
        "chances", markov.chances(F.col("counts"))
    ).withColumns(forecast_cols)
    per_state = with_probabilities.select(
        "source_quarter", F.inline(F.arrays_zip("loans", "balance", *forecast_cols))
    )
    loss_probs = {
        span: F.col(span)[STATES.index("lost")] for span in ("near", "lifetime")
    }
    return per_state.where(F.col("loans") > 0).select(
        "source_quarter",
        "state",
        F.col("loans").cast("long"),
        "balance",
        *(prob.alias(f"{span}_loss_probability") for span, prob in loss_probs.items()),
        *(
            (prob * F.col("balance")).alias(f"{span}_balance_at_risk")
            for span, prob in loss_probs.items()
        ),
    )
