"""Single-machine reference implementations of geostatistics, independent of the library."""

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd

from tests.support import query

CAMPUS_FILTER = (
    "lat > 40.109028 AND lat < 40.116430 AND lon > -88.230338 AND lon < -88.222401"
)
WEST_CAMPUS_FILTER = (
    "lat > 40.109028 AND lat < 40.116430 AND lon > -88.230338 AND lon < -88.223750"
)
MAP_EXTENT_FILTER = (
    "lat > 40.10902 AND lat < 40.116430 AND lon > -88.23033 AND lon < -88.223750"
)
BACKGROUND_FILTER = "gamma_cps > 0 AND gamma_cps < 91"
MARCH_11_FILTER = "epoch_s > 1457676000 AND epoch_s < 1457762400"
VALID_EPOCH_FILTER = "epoch_s >= 1000000000 AND epoch_s < 2000000000"

DEFAULT_VARIOGRAM_MODEL = (1, 4, 30)


def load_readings(folder: str, *conditions: str) -> pd.DataFrame:
    """Load the readings that match all the given SQL conditions."""
    return query(folder, f"SELECT * FROM readings WHERE {' AND '.join(conditions)}")


def round_as_printed(value: float, places: int) -> float:
    return float(
        Decimal(repr(value)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)
    )


def round_positions(readings: pd.DataFrame, places: int) -> pd.DataFrame:
    """Round the coordinates and add the gamma count as a `value` column."""
    coordinates = readings[["lat", "lon"]].map(round_as_printed, places=places)
    return readings.assign(**coordinates, value=readings.gamma_cps.astype(float))


def average_by_position(readings: pd.DataFrame, places: int = 4) -> pd.DataFrame:
    """Return the mean gamma count per rounded position."""
    return (
        round_positions(readings, places)
        .groupby(["lat", "lon"], as_index=False)
        .value.mean()
    )


def pairwise_distances(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """Return the distance in metres between each row of `left` and each row of `right`."""
    dlat, dlon = (
        np.subtract.outer(left[axis].to_numpy(), right[axis].to_numpy())
        for axis in ("lat", "lon")
    )
    return np.sqrt((111195 * dlat) ** 2 + (85044 * dlon) ** 2)


def compute_variogram(
    points: pd.DataFrame, max_lag: float = 30, bin_width: float = 1
) -> pd.DataFrame:
    """Compute the binned empirical variogram from all point pairs closer than `max_lag`."""
    distance = pairwise_distances(points, points)
    i, j = np.nonzero(np.triu(distance < max_lag, k=1))
    value = points.value.to_numpy()
    pairs = pd.DataFrame(
        {"d": distance[i, j], "half_square": (value[i] - value[j]) ** 2 / 2}
    )
    return (
        pairs.groupby((pairs.d // bin_width).astype(int).rename("lag_bin"))
        .agg(
            n_pairs=("d", "size"),
            lag_m=("d", "mean"),
            semivariance=("half_square", "mean"),
        )
        .reset_index()
    )


def spherical_semivariance(distance, nugget: float, psill: float, range_m: float):
    t = np.minimum(distance / range_m, 1)
    return nugget + psill * (1.5 * t - 0.5 * t**3)


def min_weighted_mse(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> float:
    """Return the minimum weighted MSE of a linear fit with non-negative coefficients."""
    errors, sqrt_weights = [], np.sqrt(weights)
    for columns in ([x * 0 + 1], [x], [x * 0 + 1, x]):
        design = np.column_stack(columns)
        coefficients = np.linalg.lstsq(
            design * sqrt_weights[:, None], y * sqrt_weights
        )[0]
        errors.append(
            np.average((design @ coefficients.clip(0) - y) ** 2, weights=weights)
        )
    return min(errors)


def assert_best_fit(
    bins: pd.DataFrame, nugget: float, psill: float, range_m: float
) -> None:
    """Assert that no spherical model with an integer range in metres fits the bins better."""
    lag, observed, weights = (
        bins[["lag_m", "semivariance", "n_pairs"]].to_numpy(float).T
    )
    min_error = min(
        min_weighted_mse(spherical_semivariance(lag, 0, 1, r), observed, weights)
        for r in range(1, 61)
    )
    error = np.average(
        (spherical_semivariance(lag, nugget, psill, range_m) - observed) ** 2,
        weights=weights,
    )
    assert min(nugget, psill) >= 0 and 1 <= range_m <= 60
    assert error <= min_error * (1 + 1e-6) + 1e-9


def build_drift_matrix(
    points: pd.DataFrame, reference_points: pd.DataFrame, terms: int = 6
) -> np.ndarray:
    x, y = (
        (points[axis].to_numpy() - reference_points[axis].mean()) * 1000
        for axis in ("lon", "lat")
    )
    return np.column_stack([x * 0 + 1, x, y, x * x, x * y, y * y][:terms])


def compute_trend_residuals(points: pd.DataFrame) -> np.ndarray:
    """Return the residuals of `value` from a least-squares quadratic trend surface."""
    design = build_drift_matrix(points, points)
    value = points.value.to_numpy()
    return value - design @ np.linalg.lstsq(design, value, rcond=1e-9)[0]


def krige(
    samples: pd.DataFrame, sites: pd.DataFrame, model=DEFAULT_VARIOGRAM_MODEL, terms=6
) -> np.ndarray:
    """Solve the semivariogram kriging system; return (sample count, prediction, variance) per site."""
    n = len(samples)
    design = build_drift_matrix(samples, samples, terms)
    if n < terms or np.linalg.matrix_rank(design, rtol=1e-9) < terms:
        return np.tile([n, np.nan, np.nan], (len(sites), 1))

    def semivariance(points: pd.DataFrame) -> np.ndarray:
        distance = pairwise_distances(samples, points)
        return np.where(distance > 0, spherical_semivariance(distance, *model), 0)

    lhs = np.block(
        [[semivariance(samples), design], [design.T, np.zeros((terms, terms))]]
    )
    rhs = np.vstack([semivariance(sites), build_drift_matrix(sites, samples, terms).T])
    weights = np.linalg.solve(lhs, rhs)
    prediction = samples.value.to_numpy() @ weights[:n]
    variance = np.sum(weights * rhs, axis=0)
    return np.column_stack([np.full(len(sites), n), prediction, variance])


def krige_within_50_m(
    samples, sites, terms: int = 6, leave_out_own: bool = False
) -> np.ndarray:
    """Run `krige` for each site using only the samples within 50 m of it."""
    results = [np.empty((0, 3))]
    for i in range(len(sites)):
        site = sites.iloc[[i]]
        with np.errstate(over="ignore", invalid="ignore"):
            distance = pairwise_distances(site, samples)[0]
        neighbour_mask = (distance <= 50) & ((distance > 0) | (not leave_out_own))
        results.append(krige(samples[neighbour_mask], site, terms=terms))
    return np.vstack(results)
