"""Avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression for `withColumn` so that it is evaluated only once per row.

    Predicate pushdown inlines an expression into a filter once per reference. Spark cannot push the filter
    past a generator, so a single-row generator acts as an optimization barrier.
    """
    return F.explode(F.array(expr))
