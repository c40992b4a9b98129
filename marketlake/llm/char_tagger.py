"""A character tagger: a bidirectional LSTM under a linear-chain CRF, in numpy.

Sized for training in seconds on one core: characters are one-hot inputs, so the input layer is a
table lookup, and windows of equal length run as one batch.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Tagger(NamedTuple):
    """``weights`` by name; ``f`` and ``b`` are the forward and backward reader."""

    weights: dict[str, np.ndarray]
    n_tags: int


def new_tagger(n_symbols: int, n_tags: int, hidden: int, rng: np.random.Generator) -> Tagger:
    weights = {"emit": rng.normal(0, 0.2, (2 * hidden, n_tags)), "emit_bias": np.zeros(n_tags),
               "step": np.zeros((n_tags, n_tags)), "first": np.zeros(n_tags)}
    for side in "fb":
        weights[f"{side}_in"] = rng.normal(0, 0.2, (n_symbols, 4 * hidden))
        weights[f"{side}_in"][:, hidden:2 * hidden] += 1.0  # remember by default
        weights[f"{side}_state"] = rng.normal(0, 1 / np.sqrt(hidden), (hidden, 4 * hidden))
    return Tagger({k: v.astype(np.float32) for k, v in weights.items()}, n_tags)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _read(symbols: np.ndarray, into: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """One LSTM over (time, batch) symbols: outputs (time, batch, hidden) and what learning needs."""
    hidden = state.shape[0]
    h = np.zeros((symbols.shape[1], hidden), np.float32)
    c = h
    outputs, trace = np.empty((*symbols.shape, hidden), np.float32), []
    for t, now in enumerate(symbols):
        gates = into[now] + h @ state
        keep = _sigmoid(gates[:, :3 * hidden])
        i, f, o = keep[:, :hidden], keep[:, hidden:2 * hidden], keep[:, 2 * hidden:]
        g = np.tanh(gates[:, 3 * hidden:])
        before, h_before = c, h
        c = f * c + i * g
        squashed = np.tanh(c)
        h = o * squashed
        outputs[t] = h
        trace.append((i, f, o, g, before, squashed, h_before))
    return outputs, trace


def _unread(symbols: np.ndarray, state: np.ndarray, trace: list[tuple], d_out: np.ndarray,
            n_symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of one LSTM's input table and state weights."""
    d_into, d_state = np.zeros((n_symbols, state.shape[1]), np.float32), np.zeros_like(state)
    dh, dc = np.zeros_like(d_out[0]), np.zeros_like(d_out[0])
    for t in range(len(symbols) - 1, -1, -1):
        i, f, o, g, before, squashed, h_before = trace[t]
        dh = dh + d_out[t]
        dc = dc + dh * o * (1 - squashed ** 2)
        d_gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o),
                                  dc * i * (1 - g ** 2)], axis=1)
        np.add.at(d_into, symbols[t], d_gates)
        d_state += h_before.T @ d_gates
        dh, dc = d_gates @ state.T, dc * f
    return d_into, d_state


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def _gradients(model: Tagger, symbols: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean negative log likelihood of ``tags`` (time, batch)."""
    w, (steps, batch) = model.weights, symbols.shape
    ahead, trace_f = _read(symbols, w["f_in"], w["f_state"])
    back, trace_b = _read(symbols[::-1], w["b_in"], w["b_state"])
    both = np.concatenate([ahead, back[::-1]], axis=2)
    emit = both @ w["emit"] + w["emit_bias"]
    alpha, beta = np.empty_like(emit), np.zeros_like(emit)
    alpha[0] = emit[0] + w["first"]
    for t in range(1, steps):
        alpha[t] = _log_sum(alpha[t - 1][:, :, None] + w["step"], 1) + emit[t]
        beta[steps - 1 - t] = _log_sum(w["step"] + (emit[steps - t] + beta[steps - t])[:, None, :], 2)
    total = _log_sum(alpha[-1], 1)
    d_emit = np.exp(alpha + beta - total[:, None])
    pairs = alpha[:-1, :, :, None] + w["step"] + (emit[1:] + beta[1:])[:, :, None, :] - total[:, None, None]
    d_step = np.exp(pairs).sum(axis=(0, 1))
    np.subtract.at(d_step, (tags[:-1], tags[1:]), 1)
    d_emit[np.arange(steps)[:, None], np.arange(batch), tags] -= 1
    d_emit /= batch
    d_both = d_emit @ w["emit"].T
    hidden, n_symbols = ahead.shape[2], len(w["f_in"])
    found = {"emit": np.tensordot(both, d_emit, ((0, 1), (0, 1))), "emit_bias": d_emit.sum(axis=(0, 1)),
             "step": d_step / batch, "first": d_emit[0].sum(axis=0)}
    found["f_in"], found["f_state"] = _unread(symbols, w["f_state"], trace_f, d_both[:, :, :hidden], n_symbols)
    found["b_in"], found["b_state"] = _unread(symbols[::-1], w["b_state"], trace_b, d_both[::-1, :, hidden:], n_symbols)
    return found


def train_tagger(symbols: np.ndarray, tags: np.ndarray, n_symbols: int, n_tags: int, hidden: int = 16, passes: int = 3,
                 batch: int = 25, rate: float = 0.02, seed: int = 0) -> Tagger:
    """Learn from (windows x characters) symbols and their tags, by Adam with a falling rate."""
    rng = np.random.default_rng(seed)
    model = new_tagger(n_symbols, n_tags, hidden, rng)
    mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
    square = {k: np.zeros_like(v) for k, v in model.weights.items()}
    total, step = passes * -(-len(symbols) // batch), 0
    for _ in range(passes):
        order = rng.permutation(len(symbols))
        for at in range(0, len(order), batch):
            rows, step = order[at:at + batch], step + 1
            for k, g in _gradients(model, symbols[rows].T, tags[rows].T).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g ** 2
                unbiased = mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
                model.weights[k] -= (rate * (1 - 0.9 * step / total) * unbiased).astype(np.float32)
    return model


def best_tags(model: Tagger, symbols: np.ndarray) -> np.ndarray:
    """The most likely tag sequence of each window (windows x characters)."""
    w, symbols = model.weights, symbols.T
    ahead, _ = _read(symbols, w["f_in"], w["f_state"])
    back, _ = _read(symbols[::-1], w["b_in"], w["b_state"])
    emit = np.concatenate([ahead, back[::-1]], axis=2) @ w["emit"] + w["emit_bias"]
    score, came = emit[0] + w["first"], np.zeros(emit.shape, np.int8)
    for t in range(1, len(emit)):
        ways = score[:, :, None] + w["step"]
        came[t] = ways.argmax(axis=1)
        score = ways.max(axis=1) + emit[t]
    tags = np.empty(symbols.shape, np.int8)
    tags[-1] = score.argmax(axis=1)
    for t in range(len(emit) - 1, 0, -1):
        tags[t - 1] = came[t][np.arange(symbols.shape[1]), tags[t]]
    return tags.T
