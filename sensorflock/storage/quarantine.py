"""Split valid and invalid rows, and quarantine the invalid ones.

Parsers and validators add a ``reason`` column, which is null for valid rows. Valid and invalid rows are
then written in a single pass to the ``quarantined=false`` and ``quarantined=true`` partitions of one table,
so the input is parsed once and every row ends up in one of the two partitions.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflock.storage.outputs import Output

REASON_COLUMN = "reason"
QUARANTINED = "quarantined"


class ValidationResult(NamedTuple):
    """The accepted and rejected rows of a stored table, split on the ``quarantined`` flag."""

    accepted: DataFrame
    rejected: DataFrame

    @classmethod
    def of(cls, stored_df: DataFrame) -> Self:
        is_quarantined = F.col(QUARANTINED)
        return cls(
            stored_df.where(~is_quarantined).drop(QUARANTINED, REASON_COLUMN),
            stored_df.where(is_quarantined).drop(QUARANTINED),
        )


def accepted(df: DataFrame) -> DataFrame:
    return df.where(F.col(REASON_COLUMN).isNull())


def rejected(df: DataFrame) -> DataFrame:
    return df.where(F.col(REASON_COLUMN).isNotNull())


def fail_on_invalid_rows(df: DataFrame) -> DataFrame:
    """Add a lazy check that fails the job on the first invalid row and includes that row in the error."""
    message = F.concat(F.lit("invalid row: "), F.to_json(F.struct("*")))
    return df.where(
        F.when(F.col(REASON_COLUMN).isNull(), True).otherwise(F.raise_error(message))
    )


def flagged(df: DataFrame, evidence: Sequence[str]) -> DataFrame:
    """Add the ``QUARANTINED`` flag and null out the ``evidence`` columns (e.g. the raw line) for valid rows."""
    is_invalid = F.col(REASON_COLUMN).isNotNull()
    return df.withColumns(
        {
            QUARANTINED: is_invalid,
            **{name: F.when(is_invalid, F.col(name)) for name in evidence},
        }
    )


def write_with_quarantine(
    df: DataFrame,
    output: Output,
    name: str,
    *,
    evidence: Sequence[str],
    partition_by: Sequence[str] = (),
    strict: bool = False,
) -> ValidationResult:
    """Write valid and invalid rows to separate partitions. With ``strict``, an invalid row fails the write instead."""
    flagged_df = flagged(fail_on_invalid_rows(df) if strict else df, evidence)
    valid_df, invalid_df = ValidationResult.of(
        output.write(name, flagged_df, [QUARANTINED, *partition_by])
    )
    return ValidationResult(valid_df.drop(*evidence), invalid_df)
