"""A small bidirectional gated recurrent network with attention pooling, in numpy.

``predict`` gives one logit for each window of word inputs; ``train`` fits the
weights by gradient descent on labelled windows.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 8


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def new_weights(inputs: int, hidden: int = HIDDEN, seed: int = 0) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    normal = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    weights = {}
    for side in ("ahead", "back"):
        weights[f"{side}_in"] = normal(inputs, 3 * hidden)
        weights[f"{side}_state"] = normal(hidden, 3 * hidden)
        weights[f"{side}_bias"] = np.zeros(3 * hidden, np.float32)
    weights["attend"] = normal(2 * hidden, 1)[:, 0]
    weights["out"] = normal(2 * hidden, 1)[:, 0]
    weights["out_bias"] = np.zeros(1, np.float32)
    return weights


def _run(x: np.ndarray, present: np.ndarray, weights: dict, side: str) -> tuple[np.ndarray, list]:
    """States (steps, windows, hidden) of one direction, with what the gradient needs."""
    w_in, w_state, bias = (weights[f"{side}_{part}"] for part in ("in", "state", "bias"))
    h = len(w_state)
    given = x @ w_in + bias
    state = np.zeros((x.shape[1], h), np.float32)
    states, kept = np.empty((*x.shape[:2], h), np.float32), []
    steps = range(len(x)) if side == "ahead" else range(len(x) - 1, -1, -1)
    for t in steps:
        gates = sigmoid(given[t, :, : 2 * h] + state @ w_state[:, : 2 * h])
        reset, update = gates[:, :h], gates[:, h:]
        new = np.tanh(given[t, :, 2 * h :] + (reset * state) @ w_state[:, 2 * h :])
        open_ = update * present[t][:, None]
        kept.append((t, state, reset, update, new, open_))
        state = state + open_ * (new - state)
        states[t] = state
    return states, kept


def _forward(x: np.ndarray, present: np.ndarray, weights: dict) -> tuple[np.ndarray, tuple]:
    ahead, kept_ahead = _run(x, present, weights, "ahead")
    back, kept_back = _run(x, present, weights, "back")
    states = np.concatenate([ahead, back], axis=2)
    score = np.where(present > 0, states @ weights["attend"], -30.0)
    share = np.exp(score - score.max(axis=0))
    share = (share / share.sum(axis=0)).astype(np.float32)
    pooled = np.einsum("tn,tnh->nh", share, states)
    return pooled @ weights["out"] + weights["out_bias"], (states, share, pooled, kept_ahead, kept_back)


def predict(x: np.ndarray, present: np.ndarray, weights: dict) -> np.ndarray:
    """One logit for each window; ``x`` is (steps, windows, inputs), ``present`` (steps, windows)."""
    return _forward(x, present, weights)[0]


def gradients(x: np.ndarray, present: np.ndarray, labels: np.ndarray, weights: dict) -> tuple[float, dict]:
    """Mean logistic loss and its gradient for every weight."""
    logits, (states, share, pooled, *kept) = _forward(x, present, weights)
    loss = float(np.mean(np.logaddexp(0, logits) - labels * logits))
    d_logit = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)
    grads = {"out": pooled.T @ d_logit, "out_bias": d_logit.sum(keepdims=True)}
    d_pooled = d_logit[:, None] * weights["out"]
    d_share = np.einsum("nh,tnh->tn", d_pooled, states)
    d_score = share * (d_share - (share * d_share).sum(axis=0)) * (present > 0)
    grads["attend"] = np.einsum("tn,tnh->h", d_score, states)
    d_states = share[:, :, None] * d_pooled + d_score[:, :, None] * weights["attend"]
    h = states.shape[2] // 2
    for side, steps, d_side in (("ahead", kept[0], d_states[:, :, :h]), ("back", kept[1], d_states[:, :, h:])):
        w_state = weights[f"{side}_state"]
        d_w = np.zeros_like(w_state)
        d_given = np.empty((*x.shape[:2], 3 * h), np.float32)
        d_state = np.zeros((x.shape[1], h), np.float32)
        for t, before, reset, update, new, open_ in reversed(steps):
            d_state = d_state + d_side[t]
            d_new = d_state * open_ * (1 - new**2)
            d_mixed = d_new @ w_state[:, 2 * h :].T
            d_update = d_state * (new - before) * present[t][:, None] * update * (1 - update)
            d_reset = d_mixed * before * reset * (1 - reset)
            d_gates = np.concatenate([d_reset, d_update], axis=1)
            d_w[:, : 2 * h] += before.T @ d_gates
            d_w[:, 2 * h :] += (reset * before).T @ d_new
            d_given[t] = np.concatenate([d_gates, d_new], axis=1)
            d_state = d_state * (1 - open_) + d_mixed * reset + d_gates @ w_state[:, : 2 * h].T
        grads[f"{side}_state"] = d_w
        grads[f"{side}_in"] = np.einsum("tni,tnh->ih", x, d_given)
        grads[f"{side}_bias"] = d_given.sum(axis=(0, 1))
    return loss, grads


def train(
    x: np.ndarray, present: np.ndarray, labels: np.ndarray, epochs: int = 8, batch: int = 256, rate: float = 0.01, seed: int = 0
) -> dict[str, np.ndarray]:
    """Weights fitted to labelled windows with the Adam rule."""
    weights = new_weights(x.shape[2], seed=seed)
    mean = {k: np.zeros_like(v) for k, v in weights.items()}
    square = {k: np.zeros_like(v) for k, v in weights.items()}
    rng, step = np.random.default_rng(seed), 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for first in range(0, len(order), batch):
            part, step = order[first : first + batch], step + 1
            _, grads = gradients(x[:, part], present[:, part], labels[part], weights)
            for name, grad in grads.items():
                mean[name] += 0.1 * (grad - mean[name])
                square[name] += 0.001 * (grad**2 - square[name])
                move = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
                weights[name] = (weights[name] - rate * move).astype(np.float32)
    return weights
