"""Small general-purpose column expressions."""

from collections.abc import Mapping, Sequence
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflock.functions.algebra import array_of, coordinates, quoted

EPOCH = datetime(1970, 1, 1)


def all_finite(*names: str) -> Column:
    """Check that no named column is NaN or infinite. Nulls propagate, so a filter also drops those rows."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.expr(
        " AND ".join(
            f"abs({value}) < double('Infinity')" for value in coordinates(names)
        )
    )


def finite_or_null(name: str) -> Column:
    return F.when(all_finite(name), F.col(quoted(name)))


def cluster_name(names: Sequence[str], cluster_col: str = "prediction") -> Column:
    """Look up a name by cluster id, returning null if the id is out of range."""
    return F.get(F.lit(list(names)), F.col(cluster_col))


def array_literal(values: np.ndarray) -> Column:
    """Return a literal column of nested double arrays with the same shape as ``values``."""
    return F.expr(array_of(values))


def count_literal(count: float) -> Column:
    """Return a row count as a ``bigint`` literal, even if it would fit in an ``int``."""
    return F.lit(int(count)).cast("bigint")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. ``lit`` alone would interpret the value in the local time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def interval_start(time_col: str, seconds: int) -> Column:
    """Floor a ``timestamp_ntz`` to the start of its clock-aligned interval, regardless of session time zone."""
    elapsed = f"({quoted(time_col)} - TIMESTAMP_NTZ '0001-01-01 00:00:00')"
    interval = f"INTERVAL '{seconds:d}' SECOND"
    return F.expr(
        f"TIMESTAMP_NTZ '0001-01-01 00:00:00' + {interval} * ({elapsed} DIV {interval})"
    )


def with_computed_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Predicate pushdown copies projected expressions into the filter, once per reference. Spark does not
    push filters on a generator's output below it, so the columns are produced by a single-row generator.
    """
    return rows.select(
        "*",
        F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))),
    )
