"""Column expressions shared by the jobs; all are built-in Spark functions."""

from fibreline.functions.columns import (
    brand_of_seal,
    busy_port,
    clean_code,
    code_value,
    credit_note,
    decimal_text,
    first_of_month,
    free_port,
    is_finished_stage,
    is_installed,
    is_resolved_tech_change,
    lower_median,
    signed_bill_amount,
    stage_id,
    stage_name,
    strict_json,
    strip_white_space,
)

__all__ = [
    "brand_of_seal",
    "busy_port",
    "clean_code",
    "code_value",
    "credit_note",
    "decimal_text",
    "first_of_month",
    "free_port",
    "is_finished_stage",
    "is_installed",
    "is_resolved_tech_change",
    "lower_median",
    "signed_bill_amount",
    "stage_id",
    "stage_name",
    "strict_json",
    "strip_white_space",
]
