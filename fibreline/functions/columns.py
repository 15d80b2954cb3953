"""Column expressions used across the jobs.

Every function returns a ``Column`` made of Spark built-ins, so it stays inside
whole-stage code generation and is pushed into scans where possible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fibreline import config

_DIGITS_ONLY = r"\A[0-9]+\z"
_INTEGER_JSON_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c: str | Column) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return F.regexp_replace(_col(c), r"\A\s+|\s+\z", "")


def clean_code(c: str | Column) -> Column:
    """The customer code text when it is one or more ASCII digits, else null."""
    c = _col(c)
    return F.when(c.rlike(_DIGITS_ONLY), c)


def code_value(c: str | Column) -> Column:
    """Integer value of a digits-only code ('007' gives 7); null otherwise or on overflow."""
    return clean_code(c).try_cast("bigint")


def decimal_text(c: str | Column) -> Column:
    """An integer as decimal text without leading zeros."""
    return _col(c).cast("bigint").cast("string")


def brand_of_seal(c: str | Column) -> Column:
    """'B' when the seal contains the brand-B mark in any case, 'W' for other seals, null without seal."""
    seal = _col(c)
    return (
        F.when(seal.isNull(), F.lit(None).cast("string"))
        .when(seal.rlike("(?i)" + config.BRAND_B_SEAL_MARK), F.lit(config.BRAND_B))
        .otherwise(F.lit(config.BRAND_W))
    )


def busy_port(state: str | Column) -> Column:
    """True when the upper-cased state (not trimmed) is a taken state."""
    return F.upper(_col(state)).isin(*config.BUSY_STATES)


def free_port(state: str | Column) -> Column:
    return F.upper(_col(state)) == F.lit(config.FREE_STATE)


def is_installed(state: str | Column) -> Column:
    """Registration state equal to the installed state, case and spaces counting."""
    return _col(state) == F.lit(config.INSTALLED_STATE)


def credit_note(bill_type: str | Column) -> Column:
    """True for bill types that are credit notes; a null type is not one."""
    return F.coalesce(_col(bill_type).isin(*config.CREDIT_NOTE_TYPES), F.lit(False))


def signed_bill_amount(amount: str | Column, bill_type: str | Column) -> Column:
    """Bill amount, negated for credit notes."""
    a = _col(amount)
    return F.when(credit_note(bill_type), -a).otherwise(a)


def first_of_month(d: str | Column) -> Column:
    return F.trunc(_col(d), "month")


def strict_json(text: str | Column) -> Column:
    """The JSON value that a text consists of, as a variant; null if the text is anything more or less.

    The JSON parser ignores what follows a complete value, so the text is parsed in two places: as
    the only element of an array, and as the only member of an object. What closes one of them
    early is an error in the other, so nothing can follow the value.
    """
    element = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), _col(text), F.lit("}")))
    alone = F.variant_get(element, "$[1]", "variant").isNull() & member.isNotNull()
    return F.when(alone, F.variant_get(element, "$[0]", "variant"))


def _stage_array(stage: str | Column) -> Column:
    return F.when(strict_json(stage).isNotNull(), F.from_json(_col(stage), "array<string>"))


def stage_name(stage: str | Column) -> Column:
    """Second element of a JSON stage array as text, null unless the array has two or more."""
    arr = _stage_array(stage)
    return F.when(F.size(arr) >= 2, F.get(arr, 1))


def stage_id(stage: str | Column) -> Column:
    """First element of a JSON stage array when it is an integer number and the array has two or more."""
    arr = _stage_array(stage)
    parsed = F.try_parse_json(_col(stage))
    first_type = F.schema_of_variant(F.variant_get(parsed, "$[0]", "variant"))
    return F.when(
        (F.size(arr) >= 2) & first_type.isin(*_INTEGER_JSON_TYPES),
        F.try_variant_get(parsed, "$[0]", "bigint"),
    )


def is_finished_stage(stage: str | Column) -> Column:
    """True when the stage name, white space stripped and upper-cased, is the finished stage."""
    return F.coalesce(
        F.upper(strip_white_space(stage_name(stage))) == F.lit(config.FINISHED_STAGE), F.lit(False)
    )


def is_resolved_tech_change(category: str | Column, state: str | Column) -> Column:
    return (_col(category) == F.lit(config.TECH_CHANGE_CATEGORY)) & (
        _col(state) == F.lit(config.RESOLVED_STATE)
    )


def lower_median(column: str) -> Column:
    """Lower median of a column in an aggregate: the value at rank ceil(n / 2), nulls skipped.

    ``percentile_disc`` keeps a count per distinct value, so memory follows the
    number of distinct values in a group, not its row count.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{column}`)")
