"""A small gated recurrent language model in numpy.

The next word is predicted in two steps, first its class and then the word within
the class. Frequent words have a learned softmax within classes of equal size.
All other words fall into classes by their ending, and within those the corpus
counts decide, so the vocabulary has no limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

END = 0
STATE = 16
CLASS_WORDS = 32
ENDINGS = 32
LANES = 512
WINDOW = 16
LEARNT_TOGETHER = 4096  # words over which the state runs on in training
RATE = 0.08
LARGEST = np.float32(60)  # of a logit: sums of exponentials stay finite


def new_weights(counts: np.ndarray, ending_counts: np.ndarray, seed: int = 3) -> dict[str, np.ndarray]:
    """Weights that start at the plain word frequencies; ``counts`` are those of the frequent words."""
    random = np.random.default_rng(seed)
    frequent = len(counts)
    by_class = np.concatenate([counts.reshape(-1, CLASS_WORDS).sum(axis=1), ending_counts]) + 0.5
    f32 = np.float32
    return {
        "inputs": random.normal(0, 0.3, (frequent + ENDINGS, 3 * STATE)).astype(f32),
        "state": random.normal(0, 0.2, (STATE, 3 * STATE)).astype(f32),
        "classes": random.normal(0, 0.05, (STATE, len(by_class))).astype(f32),
        "class_bias": np.log(by_class / by_class.sum()).astype(f32),
        "words": random.normal(0, 0.05, (frequent, STATE)).astype(f32),
        "word_bias": np.log((counts + 0.5) / (counts.sum() + 1)).astype(f32),
    }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place, by way of the hyperbolic tangent, which does not overflow."""
    x *= np.float32(0.5)
    np.tanh(x, out=x)
    x *= np.float32(0.5)
    x += np.float32(0.5)
    return x


def lanes(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lay whole documents one after the other in up to LANES lanes, longest lane first.

    Returns the words lane by lane, where each lane starts (and the last one ends),
    and where each document starts. Nothing is padded, so one long document among
    short ones takes no more room than its own words.
    """
    sizes = np.array([len(d) for d in documents])
    order = np.argsort(-sizes, kind="stable")
    n = min(LANES, len(documents))
    used, lane_of, first = np.zeros(n, np.int64), np.zeros(len(documents), np.int64), np.zeros(len(documents), np.int64)
    for round_start in range(0, len(order), n):  # the next longest go to the emptiest lanes
        some = order[round_start:round_start + n]
        emptiest = np.argsort(used, kind="stable")[:len(some)]
        lane_of[some], first[some] = emptiest, used[emptiest]
        used[emptiest] += sizes[some]
    longest_first = np.argsort(-used, kind="stable")
    starts = np.concatenate([[0], np.cumsum(used[longest_first])])
    first += starts[np.argsort(longest_first)][lane_of]
    words = np.empty(starts[-1], np.int32)
    for start, document in zip(first.tolist(), documents, strict=True):
        words[start:start + len(document)] = document
    return words, starts, first


def windows(starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (step, lane) of each window's words, and which of them lie within their lane."""
    length = np.diff(starts)
    for start in range(0, int(length[0]), WINDOW):
        active = int((length > start).sum())
        at = starts[:active] + np.arange(start, min(start + WINDOW, int(length[0])))[:, None]
        yield at, at < starts[1:active + 1]


class Recurrent:
    """The network with its weights; ``frequent`` words have numbers below that, endings the next."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.w = {k: v.copy() for k, v in weights.items()}
        self.frequent = len(weights["words"])
        self.squares = {k: np.full(v.shape, 1e-4, np.float32) for k, v in weights.items()}

    def _run(self, h: np.ndarray, words: np.ndarray, keep: list | None) -> tuple[np.ndarray, np.ndarray]:
        """States before each word of a window, and the state after it."""
        states = np.empty((*words.shape, STATE), np.float32)
        ends = words == END
        any_end = ends.any(axis=1).tolist()
        for t, g in enumerate(self.w["inputs"][words]):
            states[t] = h
            a = h @ self.w["state"]
            gates = _sigmoid(g[:, :2 * STATE] + a[:, :2 * STATE])
            z, r = gates[:, :STATE], gates[:, STATE:]
            new = np.tanh(g[:, 2 * STATE:] + r * a[:, 2 * STATE:])
            if keep is not None:
                keep.append((h, z, r, new, a[:, 2 * STATE:]))
            h = new + z * (h - new)
            if any_end[t]:
                h[ends[t]] = 0  # the next document starts afresh
        return states, h

    def _predict(self, states: np.ndarray, target: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray | None, dict]:
        """Natural log probability of each target, and the gradients if asked for."""
        logits = states @ self.w["classes"] + self.w["class_bias"]
        p = np.exp(np.minimum(logits, LARGEST, out=logits), dtype=np.float32)
        total = p.sum(axis=1)
        known = target < self.frequent
        word_classes = self.frequent // CLASS_WORDS
        group = np.where(known, target // CLASS_WORDS, target - self.frequent + word_classes)
        rows = np.arange(len(target))
        score = logits[rows, group] - np.log(total)
        back, grads = None, {}
        if learn:
            p /= total[:, None]
            p[rows, group] -= 1
            back = p @ self.w["classes"].T
            grads = {"classes": states.T @ p, "class_bias": p.sum(axis=0),
                     "words": np.zeros_like(self.w["words"]), "word_bias": np.zeros_like(self.w["word_bias"])}
        order = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[order], np.arange(word_classes + 1))
        by_class = states[order[:cuts[-1]]]
        for c in np.flatnonzero(np.diff(cuts)).tolist():
            at, own = order[cuts[c]:cuts[c + 1]], slice(c * CLASS_WORDS, (c + 1) * CLASS_WORDS)
            mine = by_class[cuts[c]:cuts[c + 1]]
            inner = mine @ self.w["words"][own].T + self.w["word_bias"][own]
            q = np.exp(np.minimum(inner, LARGEST, out=inner), dtype=np.float32)
            total = q.sum(axis=1)
            hit = (np.arange(len(at)), target[at] - c * CLASS_WORDS)
            score[at] += inner[hit] - np.log(total)
            if learn:
                q /= total[:, None]
                q[hit] -= 1
                back[at] += q @ self.w["words"][own]
                grads["words"][own] = q.T @ mine
                grads["word_bias"][own] = q.sum(axis=0)
        return score, back, grads

    def score(self, documents: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of each whole document; the state runs on across windows."""
        if not documents:
            return np.zeros(0)
        words, starts, first = lanes(documents)
        found = np.empty(len(words))
        h = np.zeros((len(starts) - 1, STATE), np.float32)
        waiting, places = [], []  # windows of few lanes are predicted together

        def predict() -> None:
            some = np.concatenate(places)
            found[some] = self._predict(np.concatenate(waiting), words[some], False)[0]
            waiting.clear()
            places.clear()

        for at, real in windows(starts):
            inputs = np.where(real, words[np.where(real, at, 0)], END)
            states, h = self._run(h[:at.shape[1]], inputs, None)
            waiting.append(states[real])
            places.append(at[real])
            if len(places) * at.shape[1] >= LANES:
                predict()
        if places:
            predict()
        return np.array([found[start:start + len(d)].sum() for start, d in zip(first.tolist(), documents, strict=True)])

    def learn(self, documents: list[np.ndarray]) -> None:
        """One pass of truncated backpropagation: gradients stop at a window's start, the state does not.

        Every word is learnt from. Longer documents are learnt in parts, side by side, as a
        single lane would take as many steps as it has words.
        """
        if not documents:
            return
        words, starts, _ = lanes([d[i:i + LEARNT_TOGETHER] for d in documents for i in range(0, len(d), LEARNT_TOGETHER)])
        h = np.zeros((len(starts) - 1, STATE), np.float32)
        for at, real in windows(starts):
            inputs, steps = np.where(real, words[np.where(real, at, 0)], END), []
            states, h = self._run(h[:at.shape[1]], inputs, steps)
            _, back, grads = self._predict(states[real], inputs[real], True)
            from_output = np.zeros(states.shape, np.float32)
            from_output[real] = back
            to_inputs, to_states = (np.empty((*inputs.shape, 3 * STATE), np.float32) for _ in range(2))
            ends, back_to_state = inputs == END, np.ascontiguousarray(self.w["state"].T)
            any_end = ends.any(axis=1).tolist()
            after = np.zeros_like(h)
            for t in range(len(inputs) - 1, -1, -1):
                before, z, r, new, inner = steps[t]
                if any_end[t]:
                    after[ends[t]] = 0
                to_input, to_state = to_inputs[t], to_states[t]
                old = after * z
                d_new = (after - old) * (1 - new * new)
                to_input[:, :STATE] = old * (before - new) * (1 - z)
                d_new_r = d_new * r
                to_input[:, STATE:2 * STATE] = d_new_r * inner * (1 - r)
                to_input[:, 2 * STATE:] = d_new
                to_state[:] = to_input
                to_state[:, 2 * STATE:] = d_new_r
                after = old + to_state @ back_to_state + from_output[t]
            grads["state"] = states.reshape(-1, STATE).T @ to_states.reshape(-1, 3 * STATE)
            flat, d = inputs.ravel(), to_inputs.reshape(-1, 3 * STATE)
            order = np.argsort(flat, kind="stable")
            used, at = np.unique(flat[order], return_index=True)
            self._step("inputs", np.add.reduceat(d[order], at, axis=0), used, int(real.sum()))
            for name, gradient in grads.items():
                self._step(name, gradient, slice(None), int(real.sum()))

    def _step(self, name: str, gradient: np.ndarray, rows: np.ndarray | slice, n: int) -> None:
        """Adagrad: each weight moves less the more it has moved before."""
        gradient = gradient / np.float32(np.sqrt(n))
        self.squares[name][rows] += gradient * gradient
        self.w[name][rows] -= RATE * gradient / np.sqrt(self.squares[name][rows])
