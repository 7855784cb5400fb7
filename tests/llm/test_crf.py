from itertools import pairwise, product

import numpy as np
import pytest

from tillhouse.llm.crf import ChainModel, shift_within_chains


def test_marginals_and_best_paths_match_brute_force():
    rng = np.random.default_rng(1)
    model = ChainModel(rng.normal(size=(6, 3)), rng.normal(size=(3, 3)))
    lengths = np.array([2, 0, 5, 1, 4, 5])
    features = rng.integers(6, size=(lengths.sum(), 2))

    expected_marginals, expected_labels = [], []
    for chain in filter(len, np.split(features, np.cumsum(lengths))):
        paths = np.array(list(product(range(3), repeat=len(chain))))
        potentials = np.exp(
            [
                model.weights[chain.T, path].sum()
                + sum(map(model.transitions.item, pairwise(path)))
                for path in paths
            ]
        )
        expected_marginals += list(
            np.tensordot(potentials / potentials.sum(), np.eye(3)[paths], 1)
        )
        expected_labels += list(paths[potentials.argmax()])
    assert model.marginals(features, lengths) == pytest.approx(
        np.array(expected_marginals)
    )
    assert model.decode(features, lengths).tolist() == expected_labels


def test_learns_transitions_when_features_are_uninformative():
    features = np.array([[1]] + [[0]] * 5)
    labels = np.array([0, 1] * 3)
    model = ChainModel.fit(
        np.tile(features, (20, 1)), np.full(20, 6), np.tile(labels, 20), (2, 2), 0.1
    )
    long_chain = np.array([[1]] + [[0]] * 4999)
    assert model.decode(long_chain, np.array([5000])).tolist() == [0, 1] * 2500
    assert model.marginals(long_chain, np.array([5000])).sum(axis=1) == pytest.approx(1)


def test_shift_does_not_cross_chain_boundaries():
    values = np.arange(1, 5)
    lengths = np.array([3, 0, 1])
    assert shift_within_chains(values, lengths, -1, 0).tolist() == [0, 1, 2, 0]
    assert shift_within_chains(values, lengths, 2, 0).tolist() == [3, 0, 0, 0]
