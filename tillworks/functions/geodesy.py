"""Coordinates and distances on the WGS84 ellipsoid.

Spatial joins prune candidates in Earth-centred, Earth-fixed (ECEF) coordinates, in metres. The poles and the
antimeridian need no special handling there, and chord distance is a lower bound on geodesic distance.
"""

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, cos, expr, radians, sin, sqrt, struct

# WGS84 ellipsoid parameters. Radii are in metres.
EQUATORIAL_RADIUS = 6_378_137.0
FLATTENING = 1 / 298.257223563
POLAR_RADIUS = EQUATORIAL_RADIUS * (1 - FLATTENING)
_ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)

_AXES = ("x", "y", "z")


def to_ecef(longitude: Column, latitude: Column) -> Column:
    """Convert a surface point to an ECEF struct of ``x``, ``y`` and ``z``."""
    lon_rad = radians(longitude)
    lat_rad = radians(latitude)
    prime_vertical_radius = EQUATORIAL_RADIUS / sqrt(
        1 - _ECCENTRICITY_SQUARED * F.pow(sin(lat_rad), 2)
    )
    axis_distance = prime_vertical_radius * cos(lat_rad)
    return struct(
        (axis_distance * cos(lon_rad)).alias("x"),
        (axis_distance * sin(lon_rad)).alias("y"),
        (prime_vertical_radius * (1 - _ECCENTRICITY_SQUARED) * sin(lat_rad)).alias("z"),
    )


def chord_distance(left_col: str, right_col: str) -> Column:
    """Return the Euclidean distance between two ECEF point columns."""
    return _euclidean_norm(f"{left_col}.{axis} - {right_col}.{axis}" for axis in _AXES)


def box_column_names(prefix: str) -> list[str]:
    """Return the six column names of a bounding box.

    The columns are flat rather than nested because joins read them for every candidate pair.
    """
    return [f"{prefix}_{bound}_{axis}" for bound in ("low", "high") for axis in _AXES]


def point_bounding_box(point_col: str, prefix: str) -> list[Column]:
    """Return the bounding box columns for a single point."""
    return [
        expr(f"{point_col}.{axis} AS {name}")
        for axis, name in zip(_AXES * 2, box_column_names(prefix))
    ]


def bounding_box(prefix: str) -> list[Column]:
    """Return aggregate expressions for the bounding box that encloses all boxes in a group."""
    agg_funcs = ["min"] * len(_AXES) + ["max"] * len(_AXES)
    return [
        expr(f"{func}({name}) AS {name}")
        for func, name in zip(agg_funcs, box_column_names(prefix))
    ]


def boxes_within_distance(left: str, right: str, metres: Column | float) -> Column:
    """Check whether two bounding boxes are within ``metres``. If not, every chord between them is longer than that."""
    gaps = (
        f"greatest({left}_low_{axis} - {right}_high_{axis}, {right}_low_{axis} - {left}_high_{axis}, 0)"
        for axis in _AXES
    )
    return _euclidean_norm(gaps) <= metres


def _euclidean_norm(components: Iterable[str]) -> Column:
    return expr(
        "sqrt(" + " + ".join(f"pow({component}, 2)" for component in components) + ")"
    )


def geodesic_to_chord(metres: float) -> float:
    """Convert a short geodesic distance to a chord length. The error is under 1 nm at 100 m and 0.02 mm at 10 km."""
    return 2 * EQUATORIAL_RADIUS * math.sin(metres / (2 * EQUATORIAL_RADIUS))


def max_candidate_chord(chord_length: Column) -> Column:
    """Return the longest chord whose geodesic could be as short as that of a chord of ``chord_length``.

    The ellipsoid's curvature varies by about one percent, so ranking points by chord distance can differ
    slightly from ranking by geodesic distance. The constant term is a tolerance for floating-point error.
    """
    return (
        chord_length * (1 + FLATTENING * F.pow(chord_length / EQUATORIAL_RADIUS, 2))
        + 2e-6
    )


def geodesic_metres(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Return the geodesic distance between two points given in degrees, or null if any coordinate is null."""
    return arrow_udf(_geodesic_batch, "double")(lon1, lat1, lon2, lat2)


def _geodesic_batch(
    lon1: pa.Array, lat1: pa.Array, lon2: pa.Array, lat2: pa.Array
) -> pa.Array:
    lengths = geodesic_lengths(
        *(values.to_numpy(zero_copy_only=False) for values in (lon1, lat1, lon2, lat2))
    )
    return pa.array(lengths, mask=np.isnan(lengths))


def geodesic_lengths(
    lon1: np.ndarray, lat1: np.ndarray, lon2: np.ndarray, lat2: np.ndarray
) -> np.ndarray:
    """Compute geodesic lengths with Vincenty's inverse method (Survey Review, 1975), accurate to 0.1 mm.

    Each pair is normalised so that the point further from the equator comes first and lies in the southern
    hemisphere. This makes the result bitwise identical in both directions.
    """
    swap = np.abs(lat1) < np.abs(lat2)
    beta1 = np.where(swap, lat2, lat1)
    beta2 = np.where(swap, lat1, lat2)
    beta1, beta2 = _reduced_latitude(-np.abs(beta1)), _reduced_latitude(
        np.where(beta1 > 0, -beta2, beta2)
    )
    lon_diff = np.abs(lon1 - lon2)
    lon_diff = np.radians(np.where(lon_diff > 180, 360 - lon_diff, lon_diff))

    sin1 = np.sin(beta1)
    cos1 = np.cos(beta1)
    sin2 = np.sin(beta2)
    cos2 = np.cos(beta2)
    omega = lon_diff
    for _ in range(20):
        sin_sigma = np.hypot(
            cos2 * np.sin(omega), cos1 * sin2 - sin1 * cos2 * np.cos(omega)
        )
        sigma = np.arctan2(sin_sigma, sin1 * sin2 + cos1 * cos2 * np.cos(omega))
        sin_alpha = _safe_divide(cos1 * cos2 * np.sin(omega), sin_sigma)
        cos_2sigma_m = np.cos(sigma) - _safe_divide(2 * sin1 * sin2, 1 - sin_alpha**2)
        omega, prev_omega = (
            lon_diff + _longitude_correction(sin_alpha, sigma, cos_2sigma_m),
            omega,
        )
        unconverged = np.abs(omega - prev_omega) > 1e-15
        if not unconverged.any():
            break
    lengths = _arc_length(sin_alpha, sigma, cos_2sigma_m)
    if unconverged.any():
        lengths[unconverged] = _solve_nearly_antipodal(
            beta1[unconverged], beta2[unconverged], lon_diff[unconverged]
        )
    return lengths


def _solve_nearly_antipodal(
    beta1: np.ndarray, beta2: np.ndarray, lon_diff: np.ndarray
) -> np.ndarray:
    """Compute geodesic lengths by bisecting on the azimuth, for pairs where Vincenty's method does not converge.

    Bisection works because the longitude difference increases monotonically with the azimuth.
    See Karney, "Algorithms for geodesics" (Journal of Geodesy, 2013), section 4.
    """
    sin1 = np.sin(beta1)
    cos1 = np.cos(beta1)
    sin2 = np.sin(beta2)
    cos2 = np.cos(beta2)
    low = np.zeros_like(lon_diff)
    high = np.full_like(lon_diff, np.pi)
    for _ in range(52):
        azimuth = (low + high) / 2
        sin_alpha = np.sin(azimuth) * cos1
        north1 = np.cos(azimuth) * cos1
        north2 = np.sqrt(north1**2 + (cos2**2 - cos1**2))
        sigma1 = np.arctan2(sin1, north1)
        sigma2 = np.arctan2(sin2, north2)
        omega = np.arctan2(sin_alpha * sin2, north2) - np.arctan2(
            sin_alpha * sin1, north1
        )
        undershoots = (
            omega
            - _longitude_correction(sin_alpha, sigma2 - sigma1, np.cos(sigma1 + sigma2))
            < lon_diff
        )
        low = np.where(undershoots, azimuth, low)
        high = np.where(undershoots, high, azimuth)
    return _arc_length(sin_alpha, sigma2 - sigma1, np.cos(sigma1 + sigma2))


def _reduced_latitude(latitude: np.ndarray) -> np.ndarray:
    """Return the latitude on the auxiliary sphere, in radians."""
    return np.arctan((1 - FLATTENING) * np.tan(np.radians(latitude)))


def _safe_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    return np.divide(dividend, divisor, out=np.zeros_like(dividend), where=divisor > 0)


def _longitude_correction(
    sin_alpha: np.ndarray, sigma: np.ndarray, cos_2sigma_m: np.ndarray
) -> np.ndarray:
    """Return an arc's longitude difference on the auxiliary sphere minus that on the ellipsoid.

    ``sin_alpha`` is the sine of the arc's azimuth at the equator, ``sigma`` is its angular length, and
    ``cos_2sigma_m`` is the cosine of twice the angle from the equator to its midpoint.
    """
    cos_sq_alpha = 1 - sin_alpha**2
    c = FLATTENING / 16 * cos_sq_alpha * (4 + FLATTENING * (4 - 3 * cos_sq_alpha))
    return (
        (1 - c)
        * FLATTENING
        * sin_alpha
        * (
            sigma
            + c
            * np.sin(sigma)
            * (cos_2sigma_m + c * np.cos(sigma) * (2 * cos_2sigma_m**2 - 1))
        )
    )


def _arc_length(
    sin_alpha: np.ndarray, sigma: np.ndarray, cos_2sigma_m: np.ndarray
) -> np.ndarray:
    """Convert an arc on the auxiliary sphere to its length on the ellipsoid."""
    u_sq = (1 - sin_alpha**2) * (EQUATORIAL_RADIUS**2 / POLAR_RADIUS**2 - 1)
    a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    higher_order = np.cos(sigma) * (
        2 * cos_2sigma_m**2 - 1
    ) - b / 6 * cos_2sigma_m * (4 * np.sin(sigma) ** 2 - 3) * (
        4 * cos_2sigma_m**2 - 3
    )
    return (
        POLAR_RADIUS
        * a
        * (sigma - b * np.sin(sigma) * (cos_2sigma_m + b / 4 * higher_order))
    )
