"""Daily k-means models, each trained on a rolling window of the preceding days.

All days are fitted in the same passes. Each row is broadcast-joined to the model of every day that trains on it,
so input rows are never shuffled or stored more than once, regardless of skew between days.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflock.errors import NoTrainingData
from sensorflock.frames import (
    cached,
    collect_at_most,
    double_fields_ddl,
    create_small_dataframe,
)
from sensorflock.functions import algebra
from sensorflock.models import Centers, ClusterTotals, Scaler, z_names
from sensorflock.models.scaler import z_score_step
from sensorflock.operators.kmeans import PRECISE_STOPPING, StoppingCriteria
from sensorflock.operators.scaling import feature_moments

DAY_COLUMN = "scored_on"

# Over two centuries. Limits the size of the broadcast model table; exceeding it raises an error.
MAX_DAYS = 80_000


@dataclass(frozen=True)
class DailyModels:
    """Stacked scalers and cluster centres, with one entry for each day in ``days``."""

    features: Sequence[str]
    days: list[date]
    scalers: Scaler
    model: Centers

    def only(self, indices: np.ndarray) -> Self:
        scalers = Scaler(self.scalers.mean[indices], self.scalers.std[indices])
        days = [self.days[i] for i in indices]
        return DailyModels(
            self.features, days, scalers, Centers(self.model.centers[indices])
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add z-scores, ``prediction`` and ``squared_distance``, dropping rows whose ``scored_on`` has no model."""
        params = {
            "_mean": self.scalers.mean,
            "_divisor": self.scalers.divisors,
            "_center": self.model.centers,
        }
        means, divisors, centers = (
            algebra.parameter_names(name, array.shape[1:])
            for name, array in params.items()
        )
        param_cols = [*means, *divisors, *centers.flat]
        values = np.hstack([array.reshape(len(array), -1) for array in params.values()])
        params_df = create_small_dataframe(
            rows.sparkSession,
            zip(self.days, *values.T),
            f"{DAY_COLUMN} date, {double_fields_ddl(param_cols)}",
        )
        steps = [
            z_score_step(self.features, means, divisors),
            *self.model.steps(z_names(self.features), centers),
        ]
        return algebra.apply_steps_without_temp_columns(
            rows.join(F.broadcast(params_df), DAY_COLUMN), steps
        ).drop(*param_cols)

    def totals(self, rows: DataFrame) -> ClusterTotals:
        sums = F.expr(algebra.sums(["1D", "squared_distance", *z_names(self.features)]))
        totals_by_day = {
            day: np.zeros((self.model.k, len(self.features) + 2)) for day in self.days
        }
        for day, cluster_id, values in (
            self.transform(rows).groupBy(DAY_COLUMN, "prediction").agg(sums).collect()
        ):
            totals_by_day[day][cluster_id] = values
        return ClusterTotals(np.array(list(totals_by_day.values())))


def fit_daily(
    rows: DataFrame,
    features: Sequence[str],
    initial_model: Centers,
    training_days: int,
    stopping: StoppingCriteria = PRECISE_STOPPING,
) -> tuple[DailyModels, ClusterTotals]:
    """Fit a model for each ``scored_on`` day that has data in the preceding ``training_days`` days.

    Expects valid rows. Every day starts from ``initial_model``, whose centres are z-scores. Returns the models
    and their training totals for the final centres.
    """
    with cached(rows.select(DAY_COLUMN, *features)) as points_df:
        exploded_df = points_df.withColumn(
            "_ahead", F.explode(F.lit(list(range(1, training_days + 1))))
        )
        training_df = exploded_df.withColumn(
            DAY_COLUMN, F.date_add(DAY_COLUMN, "_ahead")
        )
        moments_df = feature_moments(training_df, features, [DAY_COLUMN]).join(
            points_df.select(DAY_COLUMN).distinct(), DAY_COLUMN
        )
        if not (daily_stats := sorted(collect_at_most(moments_df, MAX_DAYS, "days"))):
            raise NoTrainingData(
                f"no day has usable readings in the {training_days} days before it"
            )
        scalers = Scaler(
            *(
                [[row[f"{stat}_{name}"] for name in features] for row in daily_stats]
                for stat in ("mean", "std")
            )
        )
        centers = np.tile(initial_model.centers, (len(daily_stats), 1, 1))
        models = DailyModels(
            features,
            [row[DAY_COLUMN] for row in daily_stats],
            scalers,
            Centers(centers),
        )
        active_indices, iteration = np.arange(len(daily_stats)), 0
        while len(active_indices):
            iteration += 1
            current = models.only(active_indices)
            updated = current.model.moved(current.totals(training_df))
            centers[active_indices] = updated.centers
            models = replace(models, model=Centers(centers))
            active_indices = active_indices[
                ~stopping.ends(iteration, current.model, updated)
            ]
        return models, models.totals(training_df)
