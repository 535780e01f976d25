"""Persistence of a scaler and the models fitted on its output as one small Parquet table."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession

from sensorflock.frames import collect_at_most, create_small_dataframe
from sensorflock.models.centers import Centers
from sensorflock.models.mixture import Mixture
from sensorflock.models.scaler import Scaler
from sensorflock.models.tree import ClusterTree

# One row per model part (scaler, cluster, tree node or mixture component). part_id is its id within the model.
_SCHEMA = (
    "features array<string>, name string, kind string, part_id bigint, "
    "center array<double>, std array<double>, weight double, covariance array<array<double>>"
)
_MAX_PARTS = 100_000


@dataclass(frozen=True)
class ModelBundle:
    """Everything needed to score new readings without the training data."""

    features: Sequence[str]
    scaler: Scaler
    models: Mapping[str, Centers | Mixture]

    def to_table(self, spark: SparkSession) -> DataFrame:
        named_models = [(None, self.scaler), *self.models.items()]
        rows = [
            (list(self.features), name, *part)
            for name, model in named_models
            for part in _serialize_model(model)
        ]
        return create_small_dataframe(spark, rows, _SCHEMA)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a bundle from a Parquet table in the ``to_table`` format."""
        rows = collect_at_most(
            spark.read.schema(_SCHEMA).parquet(path), _MAX_PARTS, "model parts"
        )
        if not any(row.kind == "scaler" for row in rows):
            raise ValueError(f"{path} holds no stored models")
        parts_by_model = defaultdict(list)
        for row in sorted(rows, key=lambda row: (row.name or "", row.part_id)):
            parts_by_model[row.name].append(row)
        models = {
            name: _deserialize_model(parts) for name, parts in parts_by_model.items()
        }
        return cls(tuple(rows[0].features), models.pop(None), models)


def _serialize_model(model: Scaler | Centers | Mixture) -> Iterator[tuple]:
    match model:
        case Scaler():
            yield "scaler", 0, model.mean, model.std, None, None
        case ClusterTree():
            for node, center in model.nodes.items():
                yield "tree", node, center, None, None, None
        case Centers():
            for cluster_id, center in enumerate(model.centers):
                yield "centers", cluster_id, center, None, None, None
        case Mixture():
            for j in range(model.k):
                yield "mixture", j, model.centers[j], None, model.weights[
                    j
                ], model.covariances[j].tolist()
        case _:
            raise TypeError(f"cannot store a {type(model).__name__}")


def _deserialize_model(parts: Sequence[Row]) -> Scaler | Centers | Mixture:
    centers = [part.center for part in parts]
    match parts[0].kind:
        case "scaler":
            return Scaler(parts[0].center, parts[0].std)
        case "tree":
            return ClusterTree({part.part_id: part.center for part in parts})
        case "centers":
            return Centers(centers)
        case "mixture":
            return Mixture(
                [part.weight for part in parts],
                centers,
                [part.covariance for part in parts],
            )
        case unknown:
            raise ValueError(f"unknown kind of model: {unknown}")
