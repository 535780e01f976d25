"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_PREFIX_SUM_BLOCK_SIZE = 256


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Return 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(_WORD_PATTERN)).cast("long")


def digest(*cols: Column | str) -> Column:
    """Return a 128-bit hash of the columns, wide enough to use as a key across trillions of rows."""
    return F.struct(
        F.xxhash64(*cols).alias("high"), F.xxhash64(F.lit(1), *cols).alias("low")
    )


def to_hex(value: Column) -> Column:
    """Format a long as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def identity(id_col: str, text_col: str) -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. It sorts by id, nulls last."""
    return F.struct(
        F.isnull(id_col).alias("unnamed"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would recompute it per element in an array lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def rank_among(value: Column, bounds: Sequence[int]) -> Column:
    """Count the ``bounds`` that are at most ``value`` using binary search. ``bounds`` must be sorted ascending."""
    if not bounds:
        return F.lit(0)
    bounds_col = F.from_json(F.lit(json.dumps(list(bounds))), "array<long>")
    steps = F.lit([2**power for power in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda i, step: F.when(
            F.try_element_at(bounds_col, i + step) <= value, i + step
        ).otherwise(i),
    )


def prefix_sums(numbers: Column) -> Column:
    """Return the n + 1 prefix sums of an array of n integers, starting with 0.

    Appending to an array copies it, so the sums are appended one block at a time.
    """

    def append_block_sums(totals: Column, block: Column) -> Column:
        last_total = F.slice(totals, -1, 1)
        block_sums = F.aggregate(
            block,
            last_total,
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )
        return F.concat(totals, F.slice(block_sums, 2, _PREFIX_SUM_BLOCK_SIZE))

    def compute_prefix_sums(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_PREFIX_SUM_BLOCK_SIZE))
        blocks = F.transform(
            starts, lambda start: F.slice(values, start, _PREFIX_SUM_BLOCK_SIZE)
        )
        return F.aggregate(blocks, F.array(F.lit(0)), append_block_sums)

    return bind(numbers, compute_prefix_sums)
