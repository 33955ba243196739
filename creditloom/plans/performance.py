"""Plans for analysing performance at the loan, cohort and portfolio levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.loans import behaviour
from creditloom.plans.book import Book
from creditloom.reports import cohorts, portfolio, servicing, sketches
from creditloom.sources.parquet import write_parquet
from creditloom.sources.scratch import create_scratch_folder


def loan_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Return each loan's first default or closure and its age at that event.

    One row per loan with a performance record since its first payment. A loan with neither event is
    treated as open as of its last record.
    """
    book = Book(spark, tables)
    return behaviour.compute_outcomes(book.originations, book.states)


def horizon_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Label each loan for default within 12, 24 and 36 months.

    Fixed horizons control for older loans having had longer to default. Null means the outcome is not yet known.
    """
    return behaviour.horizon_labels(loan_outcomes(spark, tables))


def delinquency_spells(spark: SparkSession, tables: str) -> DataFrame:
    """Find each spell of consecutive delinquent months and its outcome.

    Returns one row per spell. The outcome is cured, lost, closed, or unknown if the next month is missing.
    """
    return behaviour.delinquency_spells(Book(spark, tables).months)


def trailing_payment_features(spark: SparkSession, tables: str) -> DataFrame:
    """Build payment behaviour features over a trailing 12-month window.

    Returns one row per loan and month. Later months are never used, so there is no look-ahead leakage.
    """
    return behaviour.build_trailing_features(Book(spark, tables).months)


def modification_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether each modified loan redefaulted, closed or is still paying.

    Returns one row per modified loan with the number of months to the outcome.
    """
    return servicing.modification_outcomes(Book(spark, tables).history)


def default_rate_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Compute default rates for every combination of quarter, occupancy, channel and purpose, with subtotals.

    Returns one row per group, with rates by count and balance. ``rolled_up`` distinguishes subtotals from null values.
    """
    return cohorts.default_rate_cube(Book(spark, tables).labelled_loans)


def seller_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each lender's actual defaults with the expected defaults for comparable loans.

    Returns one row per lender. Stratifying by quarter and score band avoids penalising lenders with
    riskier borrowers.
    """
    return cohorts.seller_scorecard(Book(spark, tables).labelled_loans)


def vintage_default_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each origination quarter's cumulative default rate by months on book.

    Returns one row per quarter and loan age, so recent and older vintages can be compared at the same
    age.
    """
    return cohorts.vintage_curves(loan_outcomes(spark, tables))


def survival_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate survival and cumulative default risk by credit score band.

    Returns one row per band and loan age. Payoff is treated as a competing risk and open loans as
    right-censored.
    """
    book = Book(spark, tables)
    return cohorts.survival_curves(
        behaviour.compute_outcomes(
            book.originations, book.states, carry=["credit_score"]
        )
    )


def loan_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster loans into eight segments by credit score, debt ratio, interest rate and size.

    Returns one row per loan with its squared distance to the cluster centroid. The clustering is
    deterministic.
    """
    return cohorts.cluster_loans(Book(spark, tables).originations)


def monthly_portfolio_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise portfolio size, delinquency and first defaults by month.

    Returns one row per reporting period.
    """
    return portfolio.monthly_summary(Book(spark, tables).months)


def roll_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Compute monthly transition rates between the current, delinquent, loss and closed states.

    Returns one row per period and state pair. Rising roll rates into delinquency are an early sign of
    portfolio deterioration.
    """
    return portfolio.roll_rates(Book(spark, tables).months)


def prepayment_speeds(spark: SparkSession, tables: str) -> DataFrame:
    """Compute prepayment speeds by origination quarter.

    Returns one row per quarter and period, with the prepaid share of the balance as a monthly and an
    annualised rate.
    """
    book = Book(spark, tables)
    return portfolio.prepayment_speeds(book.originations, book.months)


def delinquent_watchlist(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 20 largest delinquent loans per property state in the latest month.

    These are the loans where servicer outreach can prevent the largest losses.
    """
    book = Book(spark, tables)
    return portfolio.watchlist(book.originations, book.months)


def eventual_loss_probability(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the lifetime loss probability by origination quarter and loan state.

    Returns one row per quarter and state, assuming historical transition rates hold.
    """
    book = Book(spark, tables)
    return portfolio.eventual_loss_probability(book.originations, book.states)


def portfolio_state_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast the state distribution of currently open loans over the next 24 months.

    Returns one row per month and state with the expected loan count under historical transition rates.
    """
    return portfolio.state_forecast(Book(spark, tables).states)


def balance_at_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate how much of the current outstanding balance will end in a loss.

    Returns one row per quarter and state, with 12-month (``near``) and lifetime estimates for loss provisioning.
    """
    book = Book(spark, tables)
    return portfolio.balance_at_risk(book.originations, book.months)


def approx_balance_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate quantiles of the unpaid balance by month.

    Returns one row per period and percentile. Uses mergeable sketches to avoid sorting the history.
    """
    return sketches.balance_quantiles(Book(spark, tables).history)


def approx_distinct_loans(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct reporting and defaulting loans per month, per year and overall from stored monthly sketches.

    Distinct counts are not additive, but sketches are mergeable, so rolling up to longer periods needs
    no additional scan.
    """
    monthly_sketches = sketches.monthly_loan_sketches(Book(spark, tables).history)
    return sketches.distinct_loans_by_span(
        write_parquet(monthly_sketches, create_scratch_folder(spark, "sketches"))
    )
