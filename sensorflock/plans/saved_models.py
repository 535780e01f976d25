"""Train once, then score new readings using only the saved scaler and models."""

from pyspark.sql import DataFrame

from sensorflock.models import z_names
from sensorflock.models.store import ModelBundle
from sensorflock.operators.clustering import fit_all_algorithms
from sensorflock.operators.features import filter_valid_rows
from sensorflock.operators.points import training_points
from sensorflock.operators.scoring import score_with_models
from sensorflock.plans.rooms import ROOM_Z, scale_rooms
from sensorflock.sensors import ROOM_FEATURES, TRAIN
from sensorflock.storage.outputs import Output

_TABLE = "models"


def train_room_models(readings: DataFrame, output: Output, k: int = 2) -> DataFrame:
    """Fit the scaler and all three algorithms to the training set and save them as one bundle."""
    rooms = scale_rooms(readings, "train")
    with training_points(rooms.train, ROOM_Z) as points:
        bundle = ModelBundle(
            ROOM_FEATURES, rooms.scalers[TRAIN], fit_all_algorithms(points, k)
        )
    return output.write(_TABLE, bundle.to_table(readings.sparkSession))


def score_with_saved(readings: DataFrame, folder: str) -> DataFrame:
    """Score with the models saved in ``folder``, returning one ``prediction`` row per valid reading and ``algorithm``."""
    bundle = ModelBundle.load(readings.sparkSession, Output(folder).path(_TABLE))
    scaled_df = bundle.scaler.transform(
        filter_valid_rows(readings, bundle.features), bundle.features
    )
    scaled_columns = z_names(bundle.features)
    return score_with_models(
        scaled_df, bundle.models, scaled_columns, "algorithm"
    ).drop(*scaled_columns)
