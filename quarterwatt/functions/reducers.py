"""Aggregate functions that are independent of row order and support partial aggregation before a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, max_by, min_by, struct, when


def last_row_by(order: Sequence[str], *value_columns: str) -> Column:
    """Return the last row by ``order`` as a struct of ``order`` and ``value_columns``, including nulls.

    Partial results can be merged by taking the maximum of the structs, which is the last row overall.
    """
    return F.max(struct(*order, *value_columns))


def first_non_null(value: Column | str, order: Sequence[str]) -> Column:
    return min_by(value, when(isnotnull(value), struct(*order)))


def last_non_null(value: Column | str, order: Sequence[str]) -> Column:
    return max_by(value, when(isnotnull(value), struct(*order)))


def vote_margin(flag_column: str) -> Column:
    """Return the true count minus the false count, or null if all values are null. Partial margins can be summed."""
    return F.sum(col(flag_column).cast("int") * 2 - 1)


def majority_vote(flag_column: str) -> Column:
    """Return the most frequent non-null value of a flag: false on a tie, null if all values are null."""
    return vote_margin(flag_column) > 0


def max_by_weight(value: Column | str, weight_column: str) -> Column:
    """Return the non-null value with the highest weight, breaking ties by the smallest value."""
    return min_by(value, when(isnotnull(value), struct(-col(weight_column), value)))


def share_true(flag_column: str) -> Column:
    """Return the fraction of a flag's non-null values that are true."""
    return avg(col(flag_column).cast("int"))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    value = col(value) if isinstance(value, str) else value
    return F.sum(when(condition, value).otherwise(0))
