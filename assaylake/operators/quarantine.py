"""Apply hard rules to separate valid rows for silver from rejected rows for quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, when

from assaylake.contracts import HardRule
from assaylake.functions.columns import all_of, any_of, is_true, typed_null
from assaylake.functions.times import utc_now

REASON_COLUMN = "quarantine_reason"
REJECTED_AT_COLUMN = "quarantine_ts"


def first_failure_reason(rules: Sequence[HardRule]) -> Column:
    """Return the reason of the first rule whose condition is true, or null. A null condition is not a violation."""
    return coalesce(
        *(when(expr(rule.condition), rule.reason) for rule in rules),
        typed_null("string"),
    )


def with_quarantine_reason(typed_df: DataFrame, rules: Sequence[HardRule]) -> DataFrame:
    return typed_df.withColumn(REASON_COLUMN, first_failure_reason(rules))


def filter_valid_rows(typed_df: DataFrame, rules: Sequence[HardRule]) -> DataFrame:
    """Return rows that violate no rule. Each rule is a separate predicate, so simple ones can be pushed down."""
    return typed_df.filter(all_of(~is_true(expr(rule.condition)) for rule in rules))


def rejected_rows(typed_df: DataFrame, rules: Sequence[HardRule]) -> DataFrame:
    """Return rows that violate a rule, including duplicates, with the first failure reason and rejection timestamp."""
    rejected_df = typed_df.filter(any_of(expr(rule.condition) for rule in rules))
    return rejected_df.withColumns(
        {REASON_COLUMN: first_failure_reason(rules), REJECTED_AT_COLUMN: utc_now()}
    )
