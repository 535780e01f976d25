"""Broadcast models to Python workers."""

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class WorkerBroadcast[T]:
    """Broadcasts an object together with its class definition, and unpickles it once per worker.

    A plain broadcast would need this package installed on the executors.
    """

    def __init__(self, spark: SparkSession, value: T):
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    def get(self) -> T:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("pickled"))
        return cache["value"]
