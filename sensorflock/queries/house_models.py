"""Fixed models and initializations for queries that score without fitting or refit reproducibly."""

import numpy as np

from sensorflock.models import Centers, ClusterTree, Mixture
from sensorflock.sensors import ROAD_FEATURES, ROOM_FEATURES


def _diagonal_centers(levels: list[float], n_features: int) -> np.ndarray:
    return np.outer(levels, np.ones(n_features))


# Room models in z-scores: empty rooms are slightly below the mean in every feature, occupied rooms well above it.
ROOM_STATES = Centers(_diagonal_centers([-0.5, 1.5], len(ROOM_FEATURES)))
INITIAL_ROOM_MIXTURE = Mixture.around(ROOM_STATES.centers)
UNLABELLED_ROOM_STATES = Centers(
    _diagonal_centers([1.7, -1.0, 0.7, -0.3], len(ROOM_FEATURES))
)
PROJECTED_ROOM_STATES = Centers([(-1, 0), (3, 0)])

# Room centers in sensor units: empty, occupied, and one far outside the range of real readings.
LIVE_ROOM_STATES = Centers([(20, 27, 50, 500, 0.004), (22, 30, 350, 800, 0.005)])
UNREACHABLE_ROOM_STATE = (35, 80, 5000, 9000, 0.03)

# Road models in sensor units: free-flowing and congested clusters, each split into two subclusters.
ROAD_STATES = Centers([(70, 68, 4), (200, 25, 19)])
FINE_ROAD_STATES = Centers([(60, 75, 3), (80, 55, 5), (160, 28, 18), (240, 20, 22)])
ROAD_STATES_WITH_GRIDLOCK = Centers([*FINE_ROAD_STATES.centers, (1800, 0, 60)])
ROAD_TREE = ClusterTree(
    dict(
        enumerate(
            [
                ROAD_STATES.centers.mean(axis=0),
                *ROAD_STATES.centers,
                *FINE_ROAD_STATES.centers,
            ],
            start=1,
        )
    )
)
ROAD_MIXTURE = Mixture(
    weights=[0.8, 0.2],
    centers=[(70, 68, 4), (190, 27, 18)],
    covariances=[
        [(150, -40, 0), (-40, 120, 0), (0, 0, 8)],
        [(3000, -300, 100), (-300, 80, -20), (100, -20, 36)],
    ],
)

# Initial road models in z-scores: light, busy and jammed centers, and a two-component GMM for per-segment fits.
INITIAL_ROAD_LEVELS = Centers([(-0.5, 0.5, -0.5), (0, -0.5, 0.5), (2, -2, 2)])
INITIAL_SEGMENT_MIXTURE = Mixture.around(
    _diagonal_centers([-0.5, 1.5], len(ROAD_FEATURES))
)
