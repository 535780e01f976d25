"""Two-stage aggregation of quantile sketches, so that no single task merges every partition's sketch."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LANES = 128


def lane() -> Column:
    """Return the first-stage salt key. It is constant per partition, so a task still builds one sketch per group."""
    return F.pmod(F.spark_partition_id(), F.lit(_LANES))


def merged_sketch(sketch: str) -> Column:
    """Return the second-stage aggregate, which merges a group's KLL sketches across salt keys."""
    sketches = F.collect_list(sketch)
    remaining = F.slice(sketches, 2, _LANES)
    return F.aggregate(
        remaining,
        F.get(sketches, 0),
        lambda left, right: F.kll_sketch_merge_double(left, right),
    )
