"""NumPy and pandas reference models and forecasts, written for clarity and independent of the code under test."""

import re
from datetime import timedelta

import numpy as np
import pandas as pd

from tests.support import run_sql
from weekcast.columns import FEATURES
from weekcast.queries.features_sql import FEATURE_TABLE

SERIES_KEYS = ["product_code", "product_category"]
KEYS = [*SERIES_KEYS, "week_end"]


def saved_rows(data_dir: str) -> pd.DataFrame:
    return (
        pd.read_parquet(f"{data_dir}/saved_features.parquet")
        .drop_duplicates()
        .sort_values(KEYS, ignore_index=True)
    )


def split_last_year(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    is_test = rows.week_end >= rows.week_end.max() - timedelta(days=365)
    return rows[~is_test], rows[is_test]


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toPandas().sort_values(KEYS, ignore_index=True)


def product_number(code: str) -> int:
    fields = code.split("_")
    return (
        int(fields[1])
        if len(fields) > 1 and re.fullmatch("[0-9]{1,9}", fields[1].strip(" "))
        else 0
    )


def build_raw_features(rows: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
    indicators = {
        f"category={name}": rows.product_category == name
        for name in sorted(set(train.product_category))[1:]
    }
    features = rows[[*FEATURES, *rows.filter(like="extra_")]]
    return features.assign(
        **indicators, product=rows.product_code.map(product_number)
    ).astype(float)


def build_scaled_features(
    rows: pd.DataFrame, train: pd.DataFrame, keep=lambda term: True
) -> np.ndarray:
    train_features = build_raw_features(train, train)
    scaled = (
        build_raw_features(rows, train) - train_features.mean()
    ) / train_features.std(ddof=0)
    scaled.loc[:, train_features.nunique() < 2] = 0.0
    return scaled[[term for term in scaled if keep(term)]].to_numpy()


def fit_linear_weights(train: pd.DataFrame, keep=lambda term: True) -> np.ndarray:
    labels = train.order_demand.to_numpy(dtype=float)
    return np.linalg.pinv(build_scaled_features(train, train, keep), rcond=1e-9) @ (
        labels - labels.mean()
    )


def linear_predictions(
    train: pd.DataFrame, rows: pd.DataFrame, keep=lambda term: True
) -> np.ndarray:
    return np.maximum(
        build_scaled_features(rows, train, keep) @ fit_linear_weights(train, keep)
        + train.order_demand.mean(),
        0,
    )


def msle(actual, predicted) -> float:
    actual, predicted = (
        np.maximum(np.asarray(values, dtype=float), 0) for values in (actual, predicted)
    )
    return float(np.mean((np.log1p(actual) - np.log1p(predicted)) ** 2))


def log_posteriors(
    train: pd.DataFrame, rows: pd.DataFrame, var_smoothing: float
) -> pd.DataFrame:
    """Return unnormalised Gaussian naive Bayes log posteriors, one column per class."""
    train_features = build_scaled_features(train, train)
    features = build_scaled_features(rows, train)
    scores = {}
    for label in train.order_demand.unique():
        class_features = train_features[train.order_demand == label]
        variance = (
            class_features.var(axis=0)
            + var_smoothing * train_features.var(axis=0).max()
        )
        distance = (features - class_features.mean(axis=0)) ** 2 / variance
        scores[label] = (
            np.log(len(class_features)) - (np.log(variance) + distance).sum(axis=1) / 2
        )
    return pd.DataFrame(scores)


def svr_objective(features, labels, intercept, weights, cost, epsilon) -> float:
    return (
        weights @ weights / 2
        + cost
        * np.maximum(np.abs(labels - intercept - features @ weights) - epsilon, 0).sum()
    )


def svr_dual(
    kernel: np.ndarray, labels: np.ndarray, cost: float, epsilon: float
) -> float:
    """Return a near-optimal lower bound on the SVR objective by maximising the dual with pairwise (SMO) updates."""
    alpha = np.zeros(len(labels))
    gradient = labels.astype(float)
    for _ in range(30_000):
        gain_up = np.where(
            alpha < cost, gradient - np.where(alpha >= 0, epsilon, -epsilon), -np.inf
        )
        gain_down = np.where(
            alpha > -cost, -gradient - np.where(alpha <= 0, epsilon, -epsilon), -np.inf
        )
        i, j = gain_up.argmax(), gain_down.argmax()
        if gain_up[i] + gain_down[j] < 1e-2:
            break
        curvature = max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12)
        max_increase = cost - alpha[i] if alpha[i] >= 0 else -alpha[i]
        max_decrease = cost + alpha[j] if alpha[j] <= 0 else alpha[j]
        step = min((gain_up[i] + gain_down[j]) / curvature, max_increase, max_decrease)
        alpha[i] += step
        alpha[j] -= step
        gradient -= step * (kernel[i] - kernel[j])
    return alpha @ labels - epsilon * np.abs(alpha).sum() - alpha @ kernel @ alpha / 2


def build_feature_table(data_dir: str) -> pd.DataFrame:
    return (
        run_sql(FEATURE_TABLE, data_dir)
        .infer_objects()
        .sort_values(KEYS, ignore_index=True)
    )


def forecast(data_dir: str, predict=linear_predictions) -> pd.DataFrame:
    return forecast_recursively(build_feature_table(data_dir), predict)


def trailing_mean(demand) -> pd.Series:
    return sum(demand.shift(lag) for lag in range(1, 8)) / 7


def lagged_ewma(demand) -> pd.Series:
    return demand.transform(lambda series: series.ewm(span=7).mean().shift(1))


def forecast_recursively(
    table: pd.DataFrame, predict=linear_predictions, moving_average=trailing_mean
) -> pd.DataFrame:
    """Forecast horizons 0 to 4, recomputing the lag and trend features over the whole table before each step."""
    history = table[~table.is_future].copy()
    table["order_demand"] = table.order_demand.where(~table.is_future).astype(float)
    forecasts = []
    for horizon in range(5):
        demand = table.groupby(SERIES_KEYS).order_demand
        table["y_lag_pre_oneweek"], table["y_lag_pre_twoweek"] = demand.shift(1).fillna(
            0
        ), demand.shift(2).fillna(0)
        smoothed = moving_average(demand)
        table["y_avg_sma"] = (
            smoothed.groupby([table.product_category, table.week_end])
            .transform("mean")
            .fillna(0)
        )

        is_target_week = table.week_end == history.week_end.max() + timedelta(
            weeks=horizon
        )
        predicted = predict(history, table[is_target_week])
        forecasts.append(
            table.loc[is_target_week, KEYS].assign(horizon=horizon, y_pred=predicted)
        )
        if horizon:
            table.loc[is_target_week, "order_demand"] = predicted
    return pd.concat(forecasts, ignore_index=True)
