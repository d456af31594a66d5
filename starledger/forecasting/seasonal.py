"""Pooled seasonal forecasting for many correlated time series, such as products or cash categories.

A single series is too short and noisy to estimate seasonality, so one multiplicative curve (trend, annual seasonality
and level shifts) is fitted to the mean of all series. Each series then only needs its own level relative to that curve,
which takes one aggregation regardless of the number of series. Outliers and old periods are down-weighted, not dropped.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    percentile,
    sequence,
    when,
)

from starledger.functions.labels import map_code
from starledger.functions.numbers import or_zero, ratio

# A level shift is accepted if it raises the log-likelihood by at least this multiple of log(number of periods).
LEVEL_SHIFT_THRESHOLD = 3
_MAX_SHIFT_CANDIDATES = 8
_IRLS_ITERATIONS = 40
_RESIDUAL_EPSILON = 1e-12


def seasonal_forecast(
    history: DataFrame,
    series_col: str,
    horizon: int,
    periods_per_year: float,
    half_life: float,
    naive_periods: int = 1,
) -> DataFrame:
    """Return a `forecast` for every series and each `period` from 0 to `horizon` - 1.

    `history` has one `value` per series and negative `period`, where -1 is the latest; missing periods are treated as
    unknown. A series' level is the weighted median of its ratio to the shared curve, which minimises absolute error and
    is robust to one-off spikes. The weights halve every `half_life` periods.

    The model is first backtested on the latest known periods against a naive forecast, the mean of the preceding
    `naive_periods`. The worse the model does, the more weight the naive forecast gets in the blend, reaching 100% when
    the model's error is twice the naive error.
    """
    period = col("period")
    mean_abs_by_period = dict(
        history.groupBy(period).agg(ratio(F.sum(F.abs("value")), count("*"))).collect()
    )

    def forecast_from(origin: int) -> DataFrame:
        train_means = {
            t: value for t, value in mean_abs_by_period.items() if t < origin
        }
        curve_values, period_weights = _fit_seasonal_curve(
            train_means, range(origin, origin + horizon), periods_per_year
        )
        curve = coalesce(map_code("period", curve_values), lit(1.0))
        weight = ceil(
            1000
            * F.pow(2.0, (period - origin) / half_life)
            * map_code("period", period_weights)
        )
        level = or_zero(percentile(col("value") / curve, 0.5, greatest(weight, lit(1))))
        naive = (
            F.sum(when(period >= origin - naive_periods, col("value"))).cast("double")
            / naive_periods
        )
        return (
            history.where(period < origin)
            .groupBy(series_col)
            .agg(level.alias("level"), naive.alias("naive"))
            .withColumn(
                "period", explode(sequence(lit(origin), lit(origin + horizon - 1)))
            )
            .withColumn("learned", col("level") * curve)
        )

    backtest = (
        forecast_from(-horizon)
        .join(history, [series_col, "period"])
        .where(isnotnull("naive"))
    )
    errors = [F.sum(F.abs(col(name) - col("value"))) for name in ("learned", "naive")]
    model_error, naive_error = backtest.agg(*errors).first()
    naive_weight = (
        round(min(max(2 - 2 * naive_error / model_error, 0), 1), 2)
        if model_error
        else 0
    )
    blended = (1 - naive_weight) * col("learned") + naive_weight * coalesce(
        "naive", "learned"
    )
    return forecast_from(0).select(
        series_col, "period", F.round(blended, 6).alias("forecast")
    )


def _fit_seasonal_curve(
    period_means: dict[int, float], future: range, periods_per_year: float
) -> tuple[dict, dict]:
    """Fit the shared curve and return its values and reliability weights, both keyed by period.

    The curve covers every past period with a positive mean and every future period. Trend and seasonality are shrunk
    according to the noise level with the positive-part James-Stein estimator, and are disabled with less than a year
    and a half of history.
    """
    past = sorted(period for period, value in period_means.items() if value > 0)
    periods = np.array([*past, *future])
    n_obs = len(past)
    if not past:
        return dict.fromkeys(future, 1.0), dict.fromkeys(future, 1.0)

    years = periods / periods_per_year
    basis = np.column_stack(
        [years, np.sin(2 * np.pi * years), np.cos(2 * np.pi * years)]
    )
    basis = (basis - basis[:n_obs].mean(axis=0)) * (n_obs >= 1.5 * periods_per_year)
    observed = np.log([period_means[period] for period in past])
    step_basis = _detect_level_shifts(
        observed, basis, shortest=max(2, round(periods_per_year / 12))
    )
    coefs, residuals = _fit_huber_regression(
        np.hstack([basis, step_basis])[:n_obs], observed
    )
    trend_seasonal = basis @ coefs[: basis.shape[1]]
    level = step_basis @ coefs[basis.shape[1] :]

    noise_scale = 1.5 * np.median(np.abs(residuals)) + 1e-6
    explained_ss = np.sum(trend_seasonal[:n_obs] ** 2)
    noise_ss = basis.shape[1] * noise_scale**2
    curve = np.exp(
        level
        - level[-1]
        + trend_seasonal
        * (1 - noise_ss / explained_ss if explained_ss > noise_ss else 0)
    )
    # Down-weight outliers and periods whose level was far below the current one, as both are less informative.
    weights = np.exp(np.minimum(level[:n_obs] - level[-1], 0)) / (
        1 + (residuals / (4 * noise_scale)) ** 2
    )
    return dict(zip(periods.tolist(), curve.tolist())), dict(
        zip(past, weights.tolist())
    )


def _detect_level_shifts(
    observed: np.ndarray, basis: np.ndarray, shortest: int
) -> np.ndarray:
    """Return an intercept column plus one indicator column per detected level shift, set from its changepoint onward.

    `shortest` is the minimum segment length, in observations.
    """

    def step_indicators(changepoints: list[int]) -> np.ndarray:
        return np.arange(len(basis))[:, None] >= changepoints

    def fit_error(changepoints: list[int]) -> float:
        return (
            np.abs(
                _fit_huber_regression(
                    np.hstack([basis, step_indicators(changepoints)])[: len(observed)],
                    observed,
                )[1]
            ).sum()
            + 1e-6
        )

    def shift_score(i: int) -> float:
        median_shift = np.median(observed[i : i + 2 * shortest]) - np.median(
            observed[max(i - 2 * shortest, 0) : i]
        )
        return abs(median_shift) + min(
            abs(observed[i] - observed[i - 1]), abs(median_shift)
        )

    changepoints, n_obs = [0], len(observed)
    ranked = sorted(
        range(shortest, n_obs - shortest + 1), key=shift_score, reverse=True
    )
    while candidates := [
        i for i in ranked if all(abs(i - cp) >= shortest for cp in changepoints)
    ][:_MAX_SHIFT_CANDIDATES]:
        best = min(([*changepoints, i] for i in candidates), key=fit_error)
        if n_obs * np.log(
            fit_error(changepoints) / fit_error(best)
        ) < LEVEL_SHIFT_THRESHOLD * np.log(n_obs):
            break
        changepoints = best
    return step_indicators(changepoints)


def _fit_huber_regression(
    design: np.ndarray, observed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a Huber regression by iteratively reweighted least squares and return the coefficients and residuals."""
    sqrt_weights = np.ones(len(observed))
    for _ in range(_IRLS_ITERATIONS):
        coefs = np.linalg.lstsq(
            design * sqrt_weights[:, None], observed * sqrt_weights
        )[0]
        residuals = observed - design @ coefs
        sqrt_weights = (
            np.maximum(
                np.abs(residuals), np.median(np.abs(residuals)) + _RESIDUAL_EPSILON
            )
            ** -0.5
        )
    return coefs, residuals
