"""Tests for the linear-chain conditional random field (CRF), checked by enumerating all label sequences."""

import math
from itertools import pairwise, product

import numpy as np
import pytest

from riskflow.llm.chain import DenseFeatures, ForwardBackward, fit_crf


@pytest.mark.parametrize("coupling", [-1.0, 0.0, 2.5])
def test_forward_backward_matches_brute_force(coupling):
    rng = np.random.default_rng(0)
    offsets = np.cumsum([0, 0, 1, 7, 0, *rng.integers(1, 8, 40), 0])
    scores = rng.normal(0, 3, offsets[-1])
    marginals = []
    log_partition = 0
    expected_switches = 0
    for start, end in pairwise(offsets):
        labels = np.array(list(product((0, 1), repeat=end - start)))
        switch_counts = (labels[:, 1:] != labels[:, :-1]).sum(axis=1)
        weights = np.exp(labels @ scores[start:end] - coupling * switch_counts)
        marginals += list(weights @ labels / weights.sum())
        log_partition += math.log(weights.sum())
        expected_switches += weights @ switch_counts / weights.sum()
    actual = ForwardBackward(scores, coupling, offsets)
    assert actual.marginals() == pytest.approx(marginals)
    assert (actual.log_partition(), actual.expected_switches()) == pytest.approx(
        (log_partition, expected_switches)
    )


def test_long_chain_with_extreme_scores_is_numerically_stable():
    scores = np.repeat(np.random.default_rng(1).choice([-900.0, 900.0], 500), 1000)
    assert np.allclose(
        ForwardBackward(scores, 8.0, np.array([0, len(scores)])).marginals(), scores > 0
    )


def test_fit_recovers_weights_and_coupling_from_noisy_features():
    rng = np.random.default_rng(2)
    labels = np.cumsum(rng.random(3000) < 1 / 20) % 2 == 1
    offsets = np.arange(0, 3001, 100)
    features = DenseFeatures((labels - 0.5 + rng.normal(size=3000))[:, None])
    model = fit_crf(features, labels, offsets, penalty=0.1)
    assert model.weights == pytest.approx(
        [1], abs=0.25
    ) and model.coupling == pytest.approx(math.log(19), abs=0.4)
    assert ((model.marginals(features, offsets) > 0.5) == labels).mean() > 0.83
