"""Fitted models: small immutable objects that score batch or streaming DataFrames.

For per-group fits, a model's arrays may have a leading group axis. Methods that accept and
return NumPy arrays are then vectorized across all groups.
"""

from sensorflock.models.centers import Centers, ClusterTotals
from sensorflock.models.forgetful import ForgetfulCenters
from sensorflock.models.mixture import Mixture, MixtureTotals
from sensorflock.models.plane import PrincipalPlane
from sensorflock.models.scaler import Scaler, z_names
from sensorflock.models.tree import ClusterTree

__all__ = [
    "Centers",
    "ClusterTotals",
    "ClusterTree",
    "ForgetfulCenters",
    "Mixture",
    "MixtureTotals",
    "PrincipalPlane",
    "Scaler",
    "z_names",
]
