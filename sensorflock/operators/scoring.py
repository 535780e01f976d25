"""Score the same rows with multiple models in a single scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflock.functions.algebra import quoted
from sensorflock.operators.clustering import ClusterModel


def with_prediction(
    rows: DataFrame, output_col: str, model: ClusterModel, features: Sequence[str]
) -> DataFrame:
    """Add the model's prediction as ``output_col``, omitting its other output columns."""
    return model.transform(rows, features).select(
        *map(quoted, rows.columns), F.col("prediction").alias(output_col)
    )


def stack_predictions(
    rows: DataFrame, prediction_cols: Sequence[str], model_col: str
) -> DataFrame:
    """Unpivot prediction columns into one row each, with the source column's name in ``model_col``."""
    passthrough_cols = [
        quoted(name) for name in rows.columns if name not in prediction_cols
    ]
    structs = [
        F.struct(F.lit(name).alias(model_col), F.col(quoted(name)).alias("prediction"))
        for name in prediction_cols
    ]
    return rows.select(*passthrough_cols, F.inline(F.array(*structs)))


def score_with_models(
    rows: DataFrame,
    models: Mapping[str, ClusterModel],
    features: Sequence[str],
    model_col: str,
) -> DataFrame:
    """Return one row per input row and model, with the model's name in ``model_col`` and its ``prediction``."""
    for name, model in models.items():
        rows = with_prediction(rows, name, model, features)
    return stack_predictions(rows, list(models), model_col)
