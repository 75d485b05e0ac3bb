"""Numeric expressions for measures, which may contain nulls, negative sentinel values and constant runs."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stored concentrations have four decimal places, so scaling by this factor gives an integer.
FIXED_POINT_SCALE = 10_000


def null_if_negative(col_name: str) -> Column:
    """Replace negative values, such as the sentinel -9999, with null."""
    return F.expr(f"IF({col_name} >= 0, {col_name}, NULL)")


def all_non_negative(col_names: Iterable[str]) -> Column:
    """Check whether all the given columns are non-null and non-negative."""
    return F.expr(" AND ".join(f"{name} >= 0" for name in col_names))


def to_fixed_point(concentration: Column) -> Column:
    """Convert a stored concentration to a fixed-point integer, which sums and compares as exactly as a decimal, but faster."""
    return F.rint(concentration.cast("double") * FIXED_POINT_SCALE).cast("bigint")


def nan_as_null(col_names: Iterable[str]) -> dict[str, Column]:
    """Return a `withColumns` mapping that replaces NaN with null in the given double columns."""
    return {name: F.expr(f"nanvl({name}, NULL)") for name in col_names}


def rounded_mean(total: Column, count: Column) -> Column:
    """Return `total / count` rounded once to 2 decimal places, half away from zero, or null if there are no values.

    This differs from `round(avg(x), 2)`, which rounds twice on decimals and misses ties on doubles. Here the
    exact total is scaled to hundredths and divided with integer division.
    """
    rounding_offset = F.when(total < 0, -count).otherwise(count)
    hundredths = F.call_function(
        "div", total.cast("decimal(30,4)") * 200 + rounding_offset, count * 2
    )
    return F.when(count > 0, hundredths / 100)


def has_multiple_values(col: Column | str) -> Column:
    """Check whether a group has at least two distinct values. Variance is unreliable here, as it can miss 0 by an ULP."""
    return F.min(col) < F.max(col)


def pearson(x: str, y: str, min_pairs: int = 3) -> Column:
    """Return an aggregate for the Pearson correlation of two columns, which must be null in the same rows.

    The result is null for fewer than `min_pairs` pairs, or for a constant column, where Spark's `corr` would raise.
    """
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    is_defined = (
        (F.count(x) >= min_pairs) & has_multiple_values(x) & has_multiple_values(y)
    )
    return F.when(is_defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), coefficient)))


def cast_to_portable_types(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double and smallint columns to int, so that every consumer can read them."""

    def build_select_expr(name: str, dtype: str) -> str:
        target_type = (
            "DOUBLE"
            if dtype.startswith("decimal")
            else "INT" if dtype == "smallint" else None
        )
        return f"CAST({name} AS {target_type}) AS {name}" if target_type else name

    return df.selectExpr(*(build_select_expr(name, dtype) for name, dtype in df.dtypes))
