"""Input readers and helpers shared across queries."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from sensorflock.errors import NoTrainingData
from sensorflock.frames import double_fields_ddl, create_small_dataframe
from sensorflock.operators.features import filter_valid_rows
from sensorflock.plans.roads import ROAD_Z
from sensorflock.plans.rooms import ROOM_Z
from sensorflock.sensors import ROAD_FEATURES, ROOM_FEATURES
from sensorflock.sources.tables import read_table, table_path
from sensorflock.sources.topics import FolderTopic

Query = Callable[[SparkSession, str], DataFrame]

ROOM_FIELDS = double_fields_ddl(ROOM_FEATURES)
ROOM_Z_FIELDS = double_fields_ddl(ROOM_Z)
ROAD_FIELDS = ", ".join(f"{name} int" for name in ROAD_FEATURES)
ROAD_Z_FIELDS = double_fields_ddl(ROAD_Z)


def empty_if_no_training_data(schema: str) -> Callable[[Query], Query]:
    """Decorate a query to return an empty DataFrame with the given schema on NoTrainingData."""

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except NoTrainingData:
                return create_small_dataframe(spark, [], schema)

        return wrapper

    return decorator


def room_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "occupancy_readings")


def road_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traffic_readings")


def history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "history_lines")


def read_usable_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_rows(room_readings(spark, data_dir), ROOM_FEATURES)


def read_usable_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_rows(road_readings(spark, data_dir), ROAD_FEATURES)


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings topic from the archived message log. File order is not guaranteed."""
    return FolderTopic(table_path(data_dir, "topic_messages")).subscribe(spark)
