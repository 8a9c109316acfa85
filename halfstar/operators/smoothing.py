"""Local quadratic regression with standard errors (LOESS; Cleveland and Devlin, 1988)."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

CURVE_POINTS = 80
SPAN = 0.75
CONFIDENCE = 0.95
N_COEFFICIENTS = 3
MIN_DEGREES_OF_FREEDOM = 1e-9


def loess(
    df: DataFrame, group_col: str, x: str, y: str, min_points: int = 1
) -> DataFrame:
    """Fit a LOESS curve to each series. `df` must have one row per `group_col` and distinct `x`.

    Each series is fitted in one task, so first aggregate to a bounded axis, such as whole years.
    Returns `group_col`, `point`, evenly spaced `x`, `fit`, its standard error `se` and the
    `half_width` of its confidence band. Values are null where there are too few observations to
    estimate them. Series with fewer than `min_points` observations are dropped.
    """

    def smooth_series(key: tuple, series: pd.DataFrame) -> pd.DataFrame:
        if len(series) < min_points:
            return pd.DataFrame()
        series = series.sort_values(x)
        curve = _fit_curve(series[x].to_numpy(float), series[y].to_numpy(float))
        return curve.rename(columns={"x": x}).assign(**{group_col: key[0]})

    schema = f"""{group_col} {df.schema[group_col].dataType.simpleString()}, point int, {x} double,
        fit double, se double, half_width double"""
    observations_df = df.select(group_col, x, y).dropna(subset=[x, y])
    return observations_df.groupBy(group_col).applyInPandas(smooth_series, schema)


def student_t_quantile(probability: float, dof: float) -> float:
    """Return an upper quantile of Student's t distribution for any positive degrees of freedom.

    With t = sqrt(dof) * sinh(s), the density is proportional to cosh(s) ** -dof. This is smooth
    and decreasing, so quadrature is accurate and Newton's method never overshoots.
    """
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    nodes, weights = np.polynomial.legendre.leggauss(96)

    def density(s):
        return scale * np.exp(-dof * (np.logaddexp(s, -s) - math.log(2)))

    s, step = 0.0, math.inf
    while step > 1e-13 * s:
        mass = s / 2 * weights @ density(s / 2 * (nodes + 1))
        step = (probability - 0.5 - mass) / density(s)
        s += step
    with np.errstate(over="ignore"):
        return float(math.sqrt(dof) * np.sinh(s))


def _fit_curve(x: np.ndarray, y: np.ndarray) -> pd.DataFrame:
    grid_indices = np.arange(CURVE_POINTS)
    grid = x[0] + (x[-1] - x[0]) * grid_indices / (CURVE_POINTS - 1)
    smoother = _build_smoother_matrix(x, grid)
    residual_matrix = np.eye(len(x)) - _build_smoother_matrix(x, x)
    dof = np.sum(residual_matrix**2)
    se = half_width = np.nan
    if dof > MIN_DEGREES_OF_FREEDOM:
        variance = np.sum((residual_matrix @ y) ** 2) / dof
        se = np.sqrt(variance * np.sum(smoother**2, axis=1))
        half_width = se * student_t_quantile((1 + CONFIDENCE) / 2, dof)
    return pd.DataFrame(
        {
            "point": grid_indices,
            "x": grid,
            "fit": smoother @ y,
            "se": se,
            "half_width": half_width,
        }
    )


def _build_smoother_matrix(x: np.ndarray, x_eval: np.ndarray) -> np.ndarray:
    """Build the matrix mapping observations at `x` to fits at `x_eval`; undefined rows are NaN."""
    n_neighbours = math.floor(SPAN * len(x))
    if n_neighbours <= N_COEFFICIENTS:
        return np.full((len(x_eval), len(x)), np.nan)
    offsets = x - x_eval[:, None]
    scaled = offsets / np.sort(np.abs(offsets), axis=1)[:, [n_neighbours - 1]]
    sqrt_weights = np.clip(1 - np.abs(scaled) ** 3, 0, None) ** 1.5
    design = sqrt_weights[..., None] * scaled[..., None] ** np.arange(N_COEFFICIENTS)
    smoother = np.linalg.pinv(design)[:, 0] * sqrt_weights
    smoother[np.count_nonzero(sqrt_weights, axis=1) < N_COEFFICIENTS] = np.nan
    return smoother
