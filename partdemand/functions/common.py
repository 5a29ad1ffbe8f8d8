"""Helpers shared by the other expression modules."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    Spark does not eliminate common subexpressions inside higher-order functions, so an expensive
    value that is used twice, or used in a lambda, would otherwise be recomputed each time.
    """
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)


def replaced(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    """Apply each `(old, new)` string replacement in order."""
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def with_computed_once(rows: DataFrame, name: str, value: ColumnOrName) -> DataFrame:
    """Add a column like `withColumn`, but prevent downstream filters from recomputing it.

    Predicate pushdown inlines projected expressions into the filter, duplicating expensive work.
    Spark does not do this with the output of a generator.
    """
    return rows.withColumn(name, F.explode(F.array(value)))
