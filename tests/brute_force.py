"""Slow, simple NumPy reference implementations for validating the distributed versions."""

import math

import numpy as np
import pandas as pd


def add_intercept(x: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x])


def least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the ordinary least squares coefficients, intercept first."""
    return np.linalg.lstsq(add_intercept(np.asarray(x, float)), np.asarray(y, float))[0]


def rmse(actual: np.ndarray, predicted: np.ndarray) -> float:
    return float(np.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2)))


def held_out_rmse(x: np.ndarray, y: np.ndarray, holdout_mask: np.ndarray) -> float:
    x = np.asarray(x, float)
    y = np.asarray(y)
    holdout_mask = np.asarray(holdout_mask)
    return rmse(
        y[holdout_mask],
        add_intercept(x[holdout_mask])
        @ least_squares(x[~holdout_mask], y[~holdout_mask]),
    )


def auc(labels: np.ndarray, scores: np.ndarray) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        np.mean((np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2)
    )


def concordance(times: np.ndarray, events: np.ndarray, risks: np.ndarray) -> float:
    times, events, risks = map(np.asarray, (times, events, risks))
    comparable = (events[:, None] == 1) & (times[:, None] < times)
    return float(np.mean((np.sign(risks[:, None] - risks)[comparable] + 1) / 2))


def mean_row_spearman(left: np.ndarray, right: np.ndarray) -> float:
    return float(
        pd.DataFrame(left)
        .rank(axis=1)
        .corrwith(pd.DataFrame(right).rank(axis=1), axis=1)
        .mean()
    )


def fit_softmax(x: np.ndarray, labels: np.ndarray, penalty: float) -> np.ndarray:
    """Fit L2-regularised softmax regression by accelerated gradient descent and return the class probabilities."""
    x, one_hot = add_intercept(x), np.eye(labels.max() + 1)[labels]
    ridge = np.array([0.0] + [penalty] * (x.shape[1] - 1))[:, None]
    step = 1 / (np.linalg.norm(x, 2) ** 2 / 2 + penalty)

    def predict_proba(weights: np.ndarray) -> np.ndarray:
        exp_logits = np.exp(x @ weights)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    weights = previous = np.zeros((x.shape[1], one_hot.shape[1]))
    for _ in range(1500):
        lookahead = weights + 0.95 * (weights - previous)
        weights, previous = (
            lookahead
            - step * (x.T @ (predict_proba(lookahead) - one_hot) + ridge * lookahead),
            weights,
        )
    return predict_proba(weights)


def chi_square_p_value(statistic: float, dof: float) -> float:
    """Return the p-value as one minus the power series of the regularised lower incomplete gamma function."""
    a, x = dof / 2, statistic / 2
    if x <= 0:
        return 1.0
    return 1 - math.fsum(
        math.exp((a + k) * math.log(x) - x - math.lgamma(a + k + 1))
        for k in range(int(2 * x) + 200)
    )


def f_test_p_value(statistic: float, dof_between: float, dof_within: float) -> float:
    """Return the p-value from the incomplete beta function's power series, using the tail that converges faster."""

    def incomplete_beta(x: float, a: float, b: float) -> float:
        log_terms = (
            math.lgamma(a + b + k) - math.lgamma(a + 1 + k) + (a + k) * math.log(x)
            for k in range(int(3 * b) + 300)
        )
        return (
            math.fsum(
                math.exp(term + b * math.log1p(-x) - math.lgamma(b))
                for term in log_terms
            )
            if x > 0
            else 0.0
        )

    x = dof_between * statistic / (dof_between * statistic + dof_within)
    a = dof_between / 2
    b = dof_within / 2
    return 1 - incomplete_beta(x, a, b) if x < 0.5 else incomplete_beta(1 - x, b, a)


def indicators(
    df: pd.DataFrame, train_df: pd.DataFrame, keys
) -> dict[tuple, np.ndarray]:
    """One-hot encode ``df``, returning a boolean array per (key, *value) for each category in ``train_df``."""

    def get_categories(rows: pd.DataFrame, columns) -> list[tuple]:
        return [
            tuple(None if pd.isna(item) else str(item) for item in row)
            for row in rows[list(columns)].to_numpy()
        ]

    dummies = {}
    for columns in keys:
        codes = {
            value: code
            for code, value in enumerate(
                dict.fromkeys(get_categories(train_df, columns))
            )
        }
        row_codes = np.array(
            [codes.get(value, -1) for value in get_categories(df, columns)]
        )
        dummies |= {
            ("__".join(columns), *value): row_codes == code
            for value, code in codes.items()
        }
    return dummies


def fit_glm(
    x_numeric,
    dummies: dict,
    labels,
    family: str,
    penalty: float,
    offset=0.0,
    weight=1.0,
) -> tuple[np.ndarray, float]:
    """Fit a GLM by Fisher scoring on the dense design matrix, penalising only the dummy variables.

    Return the coefficients (intercept first) and the mean deviance.
    """
    y, offset, weight = np.broadcast_arrays(
        *(np.asarray(values, float) for values in (labels, offset, weight))
    )
    x = np.column_stack([np.ones(len(y)), x_numeric, *dummies.values()])
    ridge = np.diag([0.0] * (x.shape[1] - len(dummies)) + [penalty] * len(dummies))
    eta = np.log(y + 0.5) if family in ("poisson", "gamma") else np.zeros(len(y))
    for _ in range(2 if family == "gaussian" else 60):
        mean = (
            eta if family == "gaussian" else 1 / (np.exp(-eta) + (family == "binomial"))
        )
        slope = {"gaussian": np.ones(len(y)), "binomial": mean * (1 - mean)}.get(
            family, mean
        )
        irls_weight = weight * (1 if family == "gamma" else slope)
        coefs = np.linalg.solve(
            (x.T * irls_weight) @ x + ridge,
            (x.T * irls_weight) @ (eta - offset + (y - mean) / slope),
        )
        eta = offset + x @ coefs
    deviance = {
        "gaussian": lambda: (y - mean) ** 2,
        "poisson": lambda: 2 * (y * np.log(np.maximum(y, 1e-9) / mean) - y + mean),
        "gamma": lambda: 2 * (y / mean - 1 - np.log(y / mean)),
        "binomial": lambda: -2 * np.log(np.where(y, mean, 1 - mean)),
    }[family]()
    return coefs, np.average(deviance, weights=weight)


def support_vector_margins(
    kernel: np.ndarray, labels: np.ndarray, cost: float
) -> np.ndarray:
    """Compute exact SVM margins by sequential minimal optimisation. The kernel's first rows must match ``labels``."""
    signs, n = 2.0 * labels - 1, len(labels)
    dual_coefs, grad = np.zeros(n), signs.copy()
    lower = np.minimum(0, signs * cost)
    upper = np.maximum(0, signs * cost)
    while True:
        i = np.where(dual_coefs < upper, grad, -np.inf).argmax()
        j = np.where(dual_coefs > lower, grad, np.inf).argmin()
        if grad[i] - grad[j] < 1e-4:
            return kernel @ dual_coefs + (grad[i] + grad[j]) / 2
        curvature = max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12)
        step = min(
            upper[i] - dual_coefs[i],
            dual_coefs[j] - lower[j],
            (grad[i] - grad[j]) / curvature,
        )
        dual_coefs[[i, j]] += step, -step
        grad -= step * (kernel[i] - kernel[j])
