"""Turn a classifier's evidence into a probability."""

from __future__ import annotations

import numpy as np


def logistic_line(evidence: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and bias of the logistic curve that fits 0/1 outcomes, by Newton steps; a light
    penalty keeps the slope finite where the evidence separates them wholly."""
    line = np.zeros(2)
    x = np.column_stack([evidence, np.ones(len(evidence))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (p - positive) + 0.1 * line
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        line = line - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(line[0]), float(line[1])
