"""The fit of quality probabilities goes on until it has settled."""

import numpy as np
import pytest

from medialoom.llm import compression_quality


def _slope(weights, difference, ratio, labels):
    x = compression_quality._terms(difference, ratio)
    return x.T @ (1 / (1 + np.exp(-x @ weights)) - labels) + 0.1 * weights


@pytest.mark.parametrize("n, noise", [(0, 0), (1, 0), (40, 0), (5000, 0), (5000, 0.3), (50_000, 0.01)])
def test_calibration_reaches_the_optimum(n, noise):
    rng = np.random.default_rng(n)
    difference, ratio = rng.normal(0, 0.2, n), rng.uniform(0, 1.2, n)
    labels = ((difference > 0.02) ^ (rng.random(n) < noise)).astype(int)
    weights = compression_quality.calibrate(difference, ratio, labels)
    assert np.abs(_slope(weights, difference, ratio, labels)).max() < 1e-3
