"""Layouts of the raw files and schemas of the loaded tables."""

from __future__ import annotations

from creditloom.sources.delimited import Field, Layout

LOAN_ID = "loan_sequence_number"

# Fields read from an origination file, which has one line per loan with its terms at origination.
ORIGINATION_LAYOUT = Layout(
    (
        Field(0, "credit_score", "long", required=True),
        Field(2, "first_time_homebuyer_flag"),
        Field(6, "number_of_units", "long", required=True),
        Field(7, "occupancy_status"),
        Field(9, "dti", "long", required=True),
        Field(10, "original_upb", "long", required=True),
        Field(12, "original_interest_rate", "double"),
        Field(13, "channel"),
        Field(19, LOAN_ID),
        Field(20, "loan_purpose"),
        Field(21, "original_loan_term", "long", required=True),
        Field(28, "harp_indicator"),
    )
)

# Fields read from a performance file, which has one line per loan and month. Codes keep their leading zeros.
PERFORMANCE_LAYOUT = Layout(
    (Field(0, LOAN_ID), Field(3, "delinquency_status"), Field(8, "zero_balance_code"))
)

# Extended layouts with the additional fields that the loaded tables keep for reporting.
FULL_ORIGINATION_LAYOUT = ORIGINATION_LAYOUT.requiring(LOAN_ID).with_fields(
    Field(1, "first_payment_period"),
    Field(11, "original_ltv", "long"),
    Field(16, "property_state"),
    Field(23, "seller_name"),
)
FULL_PERFORMANCE_LAYOUT = PERFORMANCE_LAYOUT.requiring(LOAN_ID).with_fields(
    Field(1, "reporting_period"),
    Field(2, "current_upb"),
    Field(4, "loan_age"),
    Field(5, "remaining_months"),
    Field(6, "repurchase_flag"),
    Field(7, "modification_flag"),
    Field(9, "zero_balance_period"),
    Field(10, "current_interest_rate"),
)

# Loan terms: the non-key attributes provided by an origination record or a correction.
TERM_COLUMNS = [name for name in ORIGINATION_LAYOUT.names if name != LOAN_ID]

_TERMS_SCHEMA = ", ".join(
    f"{field.name} {field.type}"
    for field in ORIGINATION_LAYOUT.fields
    if field.name != LOAN_ID
)
_LINES_SCHEMA = "line_id long, source_quarter string, file_name string, line string"
_ORIGINATIONS_SCHEMA = (
    f"{LOAN_ID} string, source_quarter string, {_TERMS_SCHEMA}, original_ltv long, "
    "first_payment_period string, property_state string, seller_name string"
)

LOAN_TERMS_SCHEMA = f"{LOAN_ID} string, {_TERMS_SCHEMA}"

TABLE_SCHEMAS = {
    "origination_lines": _LINES_SCHEMA,
    "performance_lines": _LINES_SCHEMA,
    "originations": _ORIGINATIONS_SCHEMA,
    "new_originations": f"{_ORIGINATIONS_SCHEMA}, received_at timestamp",
    "origination_corrections": (
        f"correction_id long, {LOAN_ID} string, released_at timestamp, change_type string, {_TERMS_SCHEMA}"
    ),
    "monthly_performance": (
        f"{LOAN_ID} string, reporting_period string, current_upb string, delinquency_status string, "
        "loan_age string, remaining_months string, repurchase_flag string, modification_flag string, "
        "zero_balance_code string, zero_balance_period string, current_interest_rate string, "
        "received_at timestamp"
    ),
}
