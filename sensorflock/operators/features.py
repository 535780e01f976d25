"""Row validation and feature vector assembly for clustering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflock.functions.algebra import coordinates
from sensorflock.functions.columns import all_finite
from sensorflock.storage.quarantine import REASON_COLUMN


def filter_valid_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the rows with no null, NaN or infinite features."""
    return df.where(all_finite(*features))


def filter_invalid_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the rows with null, NaN or infinite features, listing those features in ``reason``."""
    return _add_rejection_reason(
        df.where(~all_finite(*features).eqNullSafe(True)), features
    )


def assemble_vectors(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a ``features`` array to valid rows, and a ``reason`` listing the invalid features to all other rows."""
    vector = F.array(*map(F.expr, coordinates(features)))
    return _add_rejection_reason(df, features).withColumn(
        "features", F.when(F.col(REASON_COLUMN).isNull(), vector)
    )


def _add_rejection_reason(df: DataFrame, features: Sequence[str]) -> DataFrame:
    invalid_names = [
        F.when(all_finite(name), None).otherwise(name) for name in features
    ]
    return df.withColumn(
        REASON_COLUMN,
        F.when(all_finite(*features), None).otherwise(F.concat_ws(",", *invalid_names)),
    )
