"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Each word enters as a learned vector of its own, zero for words never seen in training,
and one made from its characters.  Both directions run side by side; attention weighs
the states of all words, and their weighted sum gives one logit per window.
"""

from __future__ import annotations

import numpy as np

WORD_CHARS = 16
_CHAR_CODES = 128


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def character_codes(words: list[str]) -> np.ndarray:
    """The characters of each word by place, as row numbers of the character table."""
    text = "".join(w[:WORD_CHARS].ljust(WORD_CHARS, "\0") for w in words)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, WORD_CHARS)
    codes = np.where(codes < 96, codes, 96 + codes % (_CHAR_CODES - 96)).astype(np.int64)
    return codes + np.arange(WORD_CHARS) * _CHAR_CODES


def summed(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum the values that belong to each of ``size`` rows."""
    order = np.argsort(rows, kind="stable")
    first = np.flatnonzero(np.diff(rows[order], prepend=-1))
    out = np.zeros((size, values.shape[-1]), values.dtype)
    out[rows[order][first]] = np.add.reduceat(values[order], first)
    return out


class RecurrentNetwork:
    """Parameters, and the passes forward and backward."""

    def __init__(self, words: int, size: int = 8, inputs: int = 12, seed: int = 5):
        rng = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)

        self.size = size
        self.values = {
            "words": np.zeros((words, inputs), np.float32),
            "characters": 0.1 * rng.standard_normal((WORD_CHARS * _CHAR_CODES, inputs)).astype(np.float32),
            "enter": draw(2, 2 * inputs, 3 * size),
            "bias": np.zeros((2, 1, 3 * size), np.float32),
            "repeat": draw(2, size, 3 * size),
            "look": draw(2 * size, size),
            "weigh": draw(size, 1),
            "judge": draw(2 * size, 1),
            "prior": np.zeros(1, np.float32),
        }

    def inputs(self, known: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors of distinct words, and what they add to the gates of each direction."""
        v = self.values
        spelled = np.tanh(v["characters"][codes].sum(1))
        vectors = np.concatenate([v["words"][known], spelled], 1)
        return vectors, vectors @ v["enter"] + v["bias"]

    def forward(self, gates: np.ndarray, windows: np.ndarray, padding: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logits of windows (each a row of numbers of distinct words); ``keep`` gets what ``backward`` needs."""
        v, size = self.values, self.size
        steps = windows.T
        state = np.zeros((2, len(windows), size), np.float32)
        states = np.empty((len(steps), len(windows), 2 * size), np.float32)
        for t in range(len(steps)):
            entering = np.stack([gates[0][steps[t]], gates[1][steps[-1 - t]]])
            again = state @ v["repeat"]
            both = sigmoid(entering[..., : 2 * size] + again[..., : 2 * size])
            update, reset = both[..., :size], both[..., size:]
            new = np.tanh(entering[..., 2 * size :] + reset * again[..., 2 * size :])
            if keep is not None:
                keep.append((state, again, update, reset, new))
            state = new + update * (state - new)
            states[t, :, :size], states[-1 - t, :, size:] = state
        looks = np.tanh(states @ v["look"])
        scores = (looks @ v["weigh"])[..., 0] + np.where(padding.T, np.float32(-1e9), np.float32(0))
        weights = np.exp(scores - scores.max(0))
        weights /= weights.sum(0)
        pooled = np.einsum("tb,tbs->bs", weights, states)
        if keep is not None:
            keep.append((states, looks, weights, pooled))
        return (pooled @ v["judge"])[:, 0] + v["prior"][0]

    def backward(self, wrong: np.ndarray, windows: np.ndarray, vectors: np.ndarray, known: np.ndarray, codes: np.ndarray, keep: list) -> dict[str, np.ndarray]:
        """Gradients of all parameters, given the loss's derivative ``wrong`` by each logit."""
        v, size = self.values, self.size
        states, looks, weights, pooled = keep.pop()
        slope = {"judge": pooled.T @ wrong[:, None], "prior": wrong.sum(keepdims=True)}
        by_pooled = wrong[:, None] * v["judge"][:, 0]
        by_weights = np.einsum("bs,tbs->tb", by_pooled, states)
        by_scores = weights * (by_weights - (weights * by_weights).sum(0))
        by_looks = by_scores[..., None] * v["weigh"][:, 0] * (1 - looks**2)
        slope["weigh"] = np.einsum("tbs,tb->s", looks, by_scores)[:, None]
        slope["look"] = np.einsum("tbs,tbk->sk", states, by_looks)
        by_states = weights[..., None] * by_pooled + by_looks @ v["look"].T
        by_entering = np.empty((2, *windows.T.shape, 3 * size), states.dtype)
        slope["repeat"] = np.zeros_like(v["repeat"])
        after = np.zeros((2, len(windows), size), np.float32)
        for t in reversed(range(len(states))):
            state, again, update, reset, new = keep.pop()
            after = after + np.stack([by_states[t, :, :size], by_states[-1 - t, :, size:]])
            by_new = after * (1 - update) * (1 - new**2)
            by_update = after * (state - new) * update * (1 - update)
            by_reset = by_new * again[..., 2 * size :] * reset * (1 - reset)
            by_entering[0, t], by_entering[1, -1 - t] = np.concatenate([by_update, by_reset, by_new], 2)
            repeated = np.concatenate([by_update, by_reset, by_new * reset], 2)
            slope["repeat"] += state.transpose(0, 2, 1) @ repeated
            after = after * update + repeated @ v["repeat"].transpose(0, 2, 1)
        by_gates = np.stack([summed(windows.T.ravel(), g.reshape(-1, 3 * size), len(known)) for g in by_entering])
        slope["enter"] = vectors.T @ by_gates
        slope["bias"] = by_gates.sum(1, keepdims=True)
        by_vectors = (by_gates @ v["enter"].transpose(0, 2, 1)).sum(0)
        half = v["words"].shape[1]
        slope["words"] = summed(known, by_vectors[:, :half], len(v["words"]))
        spelled = by_vectors[:, half:] * (1 - vectors[:, half:] ** 2)
        slope["characters"] = summed(codes.ravel(), np.repeat(spelled, WORD_CHARS, 0), len(v["characters"]))
        slope["words"][0] = 0  # unseen words stay without a vector of their own
        return slope

    def fit(
        self, windows: np.ndarray, padding: np.ndarray, known: np.ndarray, codes: np.ndarray, labels: np.ndarray, rounds: int,
        rate: float = 0.01, decay: float = 1e-3, batch: int = 128, seed: int = 6,
    ) -> None:
        """Lower the cross-entropy by Adam.

        ``windows`` hold numbers of distinct words, of which ``known`` and ``codes`` have the
        row in the word table (0: none) and the characters.
        """
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(x) for k, x in self.values.items()}
        square = {k: np.zeros_like(x) for k, x in self.values.items()}
        step = 0
        for _ in range(rounds):
            order = rng.permutation(len(windows))
            for first in range(0, len(order), batch):
                own = order[first : first + batch]
                present, local = np.unique(windows[own], return_inverse=True)
                local = local.reshape(len(own), -1)
                # Now and then a word must do with its characters.
                rows = np.where(rng.random(len(present)) < 0.1, 0, known[present])
                vectors, gates = self.inputs(rows, codes[present])
                keep: list = []
                logits = self.forward(gates, local, padding[own], keep)
                slope = self.backward(((sigmoid(logits) - labels[own]) / len(own)).astype(np.float32), local, vectors, rows, codes[present], keep)
                step += 1
                for k, g in slope.items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    self.values[k] *= 1 - rate * decay
                    self.values[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
