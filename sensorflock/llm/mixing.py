"""Mix sources to target weights using hash-based sampling, without sorting or shuffling the documents.

Each source is repeated for as many full epochs as fit in its target size. The remainder is filled with documents whose
hash is at or below a sampling threshold. The threshold comes from histograms of size by hash bucket: the cumulative
sum identifies the bucket where the budget is exhausted, and only that bucket is refined. All budgets use the same
hashes, so the mix for a smaller budget is a subset of the mix for a larger one.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflock.frames import collect_at_most
from sensorflock.llm.columns import unique_column_name
from sensorflock.llm.tables import create_literal_dataframe, save

Source = str | None
Weights = Mapping[Source, float]

# Limit on sources times budgets. It bounds every broadcast in this module; larger plans are rejected.
MAX_TARGETS = 200_000

_HASH_BITS = 60
_BITS_PER_LEVEL = 12
_TARGET_KEY_COLS = ["source", "budget"]
_TARGETS_SCHEMA = "source string, budget double, source_size long, target double, epochs long, wanted double"


def cyclic_weights(pattern: Sequence[float]) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that assigns weights by cycling ``pattern`` over sources in code point order, nulls last."""

    def assign_weights(sources: Sequence[Source]) -> Weights:
        return dict(
            zip(
                sorted(sources, key=lambda source: (source is None, source)),
                cycle(pattern),
            )
        )

    return assign_weights


def allocate_budget(
    total_budget: float,
    weights: Weights,
    source_sizes: Mapping[Source, int],
    max_repeats: float,
) -> dict[Source, Fraction]:
    """Allocate targets by weight, capping each at ``max_repeats`` times its source size and redistributing the excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights cannot be negative")
    positive_weights = {
        source: Fraction(weights[source])
        for source in source_sizes
        if weights.get(source)
    }
    targets = dict.fromkeys(source_sizes, Fraction(0))
    remaining_budget = Fraction(total_budget)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights,
        key=lambda source: source_sizes[source] / positive_weights[source],
    ):
        targets[source] = min(
            remaining_budget * positive_weights[source] / remaining_weight,
            Fraction(max_repeats) * source_sizes[source],
        )
        remaining_budget -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def plan_mix(
    documents: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    *,
    size: Column,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    source_col: str = "source",
    key_cols: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Return each row once per ``budget``, with its number of ``copies``, ``source_size`` and source ``target``.

    A budget is a fraction of the total size. ``weights`` maps sources to weights, or is a callable that builds the
    mapping from the observed sources; a source with no weight gets no copies. Documents are never split, so a source
    deviates from its target by at most half the size of one key. The result depends on the keys and the seed, not on
    partitioning.

    Null is a valid source and a valid key. Rows with the same key are sampled together, and each counts toward the
    target. A null size is treated as 0. Other columns are preserved, but the four output columns overwrite any with
    the same name. Empty input returns no rows.
    """
    if not budgets or min(budgets) < 0:
        raise ValueError("there must be a budget, and none can be negative")
    source = F.col(source_col).cast("string")
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *key_cols), 64 - _HASH_BITS
    )
    row_size = F.coalesce(size.cast("long"), F.lit(0))
    sizes_df = save(
        documents.select(
            source.alias("source"), sample_hash.alias("draw"), row_size.alias("size")
        ),
        "mix-sizes",
    )
    plan_df = _add_sampling_thresholds(
        sizes_df, _compute_targets(sizes_df, weights, set(budgets), max_repeats)
    )

    plan_col = unique_column_name(documents, "plan")
    plan = F.col(plan_col)
    joined_df = documents.join(
        F.broadcast(plan_df.select(F.struct("*").alias(plan_col))),
        source.eqNullSafe(plan["source"]),
    )
    copies = plan["epochs"] + (sample_hash <= plan["threshold"]).cast("long")
    output_columns = {
        column: plan[column] for column in ("budget", "source_size", "target")
    }
    return joined_df.withColumns({**output_columns, "copies": copies}).drop(plan_col)


def mix_sources(
    documents: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    *,
    size: Column,
    budget: float = 1.0,
    **options,
) -> DataFrame:
    """Return the mixed dataset, repeating each row unchanged for the number of copies ``plan_mix`` assigns it."""
    row_col = unique_column_name(documents, "row")
    plan_df = plan_mix(
        documents.withColumn(row_col, F.struct("*")),
        weights,
        size=size,
        budgets=[budget],
        **options,
    )
    return plan_df.select(
        row_col, F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select(f"{row_col}.*")


def _compute_targets(
    sizes_df: DataFrame,
    weights: Weights | Callable,
    budgets: set[float],
    max_repeats: int,
) -> DataFrame:
    """Compute each target as a number of full ``epochs`` plus a remaining size, ``wanted``."""
    sizes = dict(
        collect_at_most(
            sizes_df.groupBy("source").agg(F.sum("size")),
            MAX_TARGETS // len(budgets),
            "sources",
        )
    )
    source_weights = weights(list(sizes)) if callable(weights) else weights
    rows = []
    for budget in budgets:
        for source, target in allocate_budget(
            Fraction(budget) * sum(sizes.values()), source_weights, sizes, max_repeats
        ).items():
            epochs, remainder = divmod(target, sizes[source] or 1)
            rows.append(
                (
                    source,
                    float(budget),
                    sizes[source],
                    float(target),
                    epochs,
                    float(remainder),
                )
            )
    return create_literal_dataframe(sizes_df.sparkSession, rows, _TARGETS_SCHEMA)


def _add_sampling_thresholds(sizes_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Add each target's threshold by narrowing its boundary bucket (``low`` to ``high``) to a single hash value."""
    remainder = F.col("wanted")
    low = F.col("low")
    high = F.col("high")
    resolved_dfs = [targets_df.where(remainder == 0).withColumn("threshold", F.lit(-1))]
    pending_df = targets_df.where(remainder > 0).withColumns(
        {"low": F.lit(0), "high": F.lit(2**_HASH_BITS)}
    )
    for shift in range(_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        if pending_df.isEmpty():
            break
        boundaries_df = save(
            _find_boundary_buckets(sizes_df, pending_df, targets_df.columns, shift),
            "mix-boundaries",
        )
        threshold = F.when(2 * remainder >= F.col("size"), high).otherwise(low - 1)
        resolved_dfs.append(
            boundaries_df.where(low == high).select(
                *targets_df.columns, threshold.alias("threshold")
            )
        )
        pending_df = boundaries_df.where(low < high).drop("size")
    return reduce(DataFrame.unionByName, resolved_dfs)


def _find_boundary_buckets(
    sizes_df: DataFrame, ranges_df: DataFrame, target_columns: list[str], shift: int
) -> DataFrame:
    """Find each range's bucket where the cumulative size reaches ``wanted``, and the size still needed from it."""
    renamed_df = sizes_df.withColumnRenamed("source", "own_source")
    join_condition = F.col("own_source").eqNullSafe(F.col("source")) & F.col(
        "draw"
    ).between(F.col("low"), F.col("high"))
    histogram_df = (
        renamed_df.join(F.broadcast(ranges_df), join_condition)
        .groupBy(*target_columns, F.shiftright("draw", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy(*_TARGET_KEY_COLS).orderBy("bucket")
    ) - F.col("size")
    remainders_df = histogram_df.withColumn("wanted", F.col("wanted") - preceding_size)
    return remainders_df.where(
        (F.col("wanted") > 0) & (F.col("wanted") <= F.col("size"))
    ).drop("bucket")
