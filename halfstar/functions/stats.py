"""Expressions for error metrics, regularization and count bucketing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, length, lit, rpad, zeroifnull


def sql_double(value: float) -> str:
    """Format a number as a SQL double literal. Without the suffix, Spark would parse it as a decimal."""
    return f"{float(value)!r}D"


def rmse(error: str = "error") -> str:
    """Return a SQL aggregate for the root mean square error. Evaluates to null on empty input."""
    return f"sqrt(avg(({error}) * ({error})))"


def hashed_uniform(key: str, seed: int, draw: int) -> str:
    """Return SQL for a hash-based pseudo-random number from -1 to 1 that is deterministic across retries."""
    return f"(xxhash64({key}, {seed}, {draw}) / {sql_double(2**63)})"


def regularized_mean(total: str, count: str, penalty: float) -> str:
    """Return SQL for a mean shrunk toward zero, equivalent to adding ``penalty`` zero-valued observations."""
    return f"(({total}) / ({count} + {sql_double(penalty)}))"


def power_of_two_bucket(count: Column) -> Column:
    """Round a positive count down to a power of two, avoiding the floating-point error of a logarithm."""
    return call_function("shiftleft", lit(1).cast("long"), length(F.bin(count)) - 1)


def power_of_ten_bucket(count: Column) -> Column:
    """Round a positive count down to a power of ten, avoiding the floating-point error of a logarithm."""
    return rpad(lit("1"), length(count.cast("string")), "0").cast("long")


def grand_total(df: DataFrame, column: str) -> Column:
    """Return the sum of a column as a scalar subquery, or 0 if the DataFrame is empty."""
    return df.agg(zeroifnull(F.sum(column))).scalar()


def row_count(df: DataFrame) -> Column:
    """Return the DataFrame's row count as a scalar subquery."""
    return df.selectExpr("count(*)").scalar()
