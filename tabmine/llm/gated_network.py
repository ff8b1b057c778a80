"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Inputs are arrays of shape (steps, windows, inputs).  Both directions run over the
window, attention weighs the steps, and the weighted sum gives one logit per window.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """Logistic function through tanh, which stays in range for any argument."""
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_weights(inputs: int, hidden: int, seed: int = 3) -> Weights:
    """Random weights for both directions (``f`` and ``b``), attention and output."""
    rng = np.random.default_rng(seed)
    w: Weights = {}
    for side in "fb":
        w[f"{side}_in"] = rng.normal(0, 0.4, (inputs, 3 * hidden))
        w[f"{side}_state"] = rng.normal(0, 0.4 * hidden ** -0.5, (hidden, 3 * hidden))
        w[f"{side}_bias"] = np.zeros(3 * hidden)
    w |= {"attend": rng.normal(0, 0.3, 2 * hidden), "out": rng.normal(0, 0.3, 2 * hidden), "bias": np.zeros(1)}
    return {k: v.astype(np.float32) for k, v in w.items()}


def _states(x: np.ndarray, w: Weights, side: str, keep: list | None) -> np.ndarray:
    """Hidden state after each step; ``keep`` collects what the way back needs."""
    steps, windows, _ = x.shape
    into, state, bias = w[f"{side}_in"], w[f"{side}_state"], w[f"{side}_bias"]
    n = len(state)
    out = np.zeros((steps, windows, n), np.float32)
    h = np.zeros((windows, n), np.float32)
    for t in range(steps) if side == "f" else range(steps - 1, -1, -1):
        own, past = x[t] @ into + bias, h @ state
        gates = _sigmoid(own[:, :2 * n] + past[:, :2 * n])
        stay, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(own[:, 2 * n:] + reset * past[:, 2 * n:])
        if keep is not None:
            keep.append((t, h, gates, new, past[:, 2 * n:]))
        h = new + stay * (h - new)
        out[t] = h
    return out


def _pool(x: np.ndarray, filled: np.ndarray, w: Weights, keep: dict | None = None):
    states = np.concatenate([_states(x, w, s, None if keep is None else keep.setdefault(s, [])) for s in "fb"], axis=2)
    weight = np.exp(np.clip(states @ w["attend"], -20, 20)) * filled
    weight /= np.maximum(weight.sum(0), 1e-9)
    return states, weight, np.einsum("tbh,tb->bh", states, weight)


def logits(x: np.ndarray, filled: np.ndarray, w: Weights) -> np.ndarray:
    """One logit per window; ``filled`` (steps, windows) is 1 where a step holds a word."""
    return _pool(x, filled, w)[2] @ w["out"] + w["bias"][0]


def gradients(x: np.ndarray, filled: np.ndarray, y: np.ndarray, w: Weights) -> tuple[float, Weights]:
    """Mean logistic loss and its gradients by back-propagation through time."""
    keep: dict = {}
    states, weight, pooled = _pool(x, filled, w, keep)
    z = pooled @ w["out"] + w["bias"][0]
    slope = ((_sigmoid(z) - y) / len(y)).astype(np.float32)
    g: Weights = {"out": pooled.T @ slope, "bias": np.array([slope.sum()], np.float32)}
    to_pooled = slope[:, None] * w["out"]
    share = np.einsum("tbh,bh->tb", states, to_pooled)
    to_score = weight * (share - (weight * share).sum(0))
    g["attend"] = np.einsum("tbh,tb->h", states, to_score)
    to_states = weight[:, :, None] * to_pooled + to_score[:, :, None] * w["attend"]
    n = states.shape[2] // 2
    for i, side in enumerate("fb"):
        own, state = w[f"{side}_in"], w[f"{side}_state"]
        g |= {f"{side}_in": np.zeros_like(own), f"{side}_state": np.zeros_like(state), f"{side}_bias": np.zeros(3 * n, np.float32)}
        back = np.zeros((x.shape[1], n), np.float32)
        for t, h, gates, new, past in reversed(keep[side]):
            stay, reset = gates[:, :n], gates[:, n:]
            back = back + to_states[t][:, i * n:(i + 1) * n]
            to_new = back * (1 - stay) * (1 - new * new)
            to_gates = np.concatenate([back * (h - new), to_new * past], 1) * gates * (1 - gates)
            to_own = np.concatenate([to_gates, to_new], 1)
            to_past = np.concatenate([to_gates, to_new * reset], 1)
            g[f"{side}_in"] += x[t].T @ to_own
            g[f"{side}_bias"] += to_own.sum(0)
            g[f"{side}_state"] += h.T @ to_past
            back = back * stay + to_past @ state.T
    return float(np.mean(np.logaddexp(0, z) - y * z)), g


def train(x: np.ndarray, filled: np.ndarray, y: np.ndarray, hidden: int, epochs: int = 6, size: int = 256,
          least_steps: int = 400, rate: float = 0.01, seed: int = 3) -> Weights:
    """Fit by Adam over shuffled batches of windows; few windows get smaller batches and more epochs."""
    size = int(np.clip(len(y) // 16, 32, size))
    epochs = max(epochs, -(-least_steps * size // len(y))) if len(y) else 0
    w, rng, step = new_weights(x.shape[2], hidden, seed), np.random.default_rng(seed), 0
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for i in range(0, len(order), size):
            rows, step = order[i:i + size], step + 1
            for k, g in gradients(x[:, rows], filled[:, rows], y[rows], w)[1].items():
                g = np.clip(g, -1, 1)
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                w[k] = w[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return {k: v.astype(np.float32) for k, v in w.items()}
