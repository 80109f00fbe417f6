"""The recurrent network by itself: probabilities, gradients and long documents."""

from __future__ import annotations

import numpy as np
import pytest

from tracelake.llm.recurrent import CLASS_WORDS, END, ENDINGS, Recurrent, lanes, new_weights

FREQUENT = 2 * CLASS_WORDS


@pytest.fixture
def weights():
    random = np.random.default_rng(1)
    made = new_weights(random.integers(1, 99, FREQUENT).astype(float), random.integers(1, 99, ENDINGS).astype(float))
    return made | {name: random.normal(0, 0.3, made[name].shape).astype(np.float32) for name in ("classes", "words")}


def documents(sizes, seed=2):
    random = np.random.default_rng(seed)
    return [np.append(random.integers(1, FREQUENT + ENDINGS, n), END).astype(np.int32) for n in sizes]


def test_probabilities_of_the_next_word_sum_to_one(weights):
    network = Recurrent(weights)
    for before in ([], [5], [7, 70, 3, 64, 9] * 8):
        every = [np.array([*before, word], np.int32) for word in range(FREQUENT + ENDINGS)]
        start = network.score([np.array(before, np.int32)])[0] if before else 0
        assert np.exp(network.score(every) - start).sum() == pytest.approx(1, abs=1e-4)


def test_gradients_equal_finite_differences(weights):
    texts = documents([3, 7, 0, 12, 5])  # each fits in a window, so that no gradient is cut off
    found = {}

    class Watched(Recurrent):
        def _step(self, name, gradient, rows, n):
            found[name] = np.zeros_like(self.w[name])
            found[name][rows] = gradient

    Watched(weights).learn(texts)
    assert found.keys() == weights.keys()
    by = 0.02
    for name, gradient in found.items():
        for place in np.argsort(-np.abs(gradient).ravel())[[0, 1, 5, 20]]:
            loss = []
            for change in (by, -by):
                moved = {k: v.copy() for k, v in weights.items()}
                moved[name].ravel()[place] += change
                loss.append(-Recurrent(moved).score(texts).sum())
            assert gradient.ravel()[place] == pytest.approx((loss[0] - loss[1]) / (2 * by), rel=0.02, abs=0.01), name


def test_a_long_document_is_scored_as_if_alone_and_takes_only_its_own_room(weights):
    texts = documents([30_000, *range(300)])
    words, starts, first = lanes(texts)
    assert len(words) == sum(map(len, texts)) == starts[-1]
    assert all((words[at:at + len(text)] == text).all() for at, text in zip(first, texts, strict=True))
    network = Recurrent(weights)
    together = network.score(texts)
    for i in (0, 1, 150, 300):
        assert together[i] == pytest.approx(network.score([texts[i]])[0], rel=1e-5)
    network.learn(texts)
    assert np.isfinite(network.score(texts)).all()
