"""A bidirectional gated recurrent network with attention pooling, in numpy.

A word enters as the sum of a vector for the word and vectors for its
character sequences (both hashed), so unseen words still carry their
spelling. Forward and backward passes run side by side as one stacked array.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tierwatch.llm.batches import Words, mix

WORD_ROWS, GRAM_ROWS = 1 << 13, 1 << 13
#: Bytes in a character sequence of a word; words get a mark before and after them.
GRAM = 5
WIDTH, HIDDEN = 12, 12


class Vocabulary:
    """Distinct words of a chunk: table rows of each word and of its character sequences."""

    def __init__(self, words: Words):
        coded = pa.array(words.hashes).dictionary_encode()
        index = coded.indices.to_numpy()
        first = np.empty(len(coded.dictionary), dtype=np.int64)
        first[index[::-1]] = np.arange(len(index))[::-1]
        self.index = index + 1  # 0 stands for the padding after a text
        starts, sizes = words.starts[first], (words.ends - words.starts)[first]
        self.word_rows = np.concatenate([[0], 1 + words.hashes[first] % np.uint64(WORD_ROWS - 1)]).astype(np.int64)
        owner = np.repeat(np.arange(len(first)), sizes)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        left, size = starts[owner], sizes[owner]
        total = np.zeros(len(owner), dtype=np.uint64)
        for offset in range(GRAM):
            place = at + offset - 1
            inside = (place >= 0) & (place < size)
            byte = np.where(inside, words.data[np.where(inside, left + place, 0)], np.uint8(0)).astype(np.uint64)
            total = total * np.uint64(257) + byte
        self.gram_rows = (mix(total) & np.uint64(GRAM_ROWS - 1)).astype(np.int32)
        self.gram_counts = np.concatenate([[0], sizes])


def new_parameters(seed: int = 1) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
    return {
        "words": draw(WORD_ROWS, WIDTH, scale=0.05),
        "grams": draw(GRAM_ROWS, WIDTH, scale=0.1),
        "inputs": draw(2, WIDTH, 3 * HIDDEN, scale=0.4),
        "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32),
        "recurrent": draw(2, HIDDEN, 3 * HIDDEN, scale=0.25),
        "attention": draw(2 * HIDDEN, scale=0.2),
        "output": draw(2 * HIDDEN, scale=0.2),
        "offset": np.zeros(1, np.float32),
    }


def _vectors(p: dict, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    counts = vocabulary.gram_counts
    spelled = np.zeros((len(counts), WIDTH), np.float32)
    if len(counts) > 1:
        spelled[1:] = np.add.reduceat(np.take(p["grams"], vocabulary.gram_rows, axis=0, mode="clip"), (np.cumsum(counts) - counts)[1:], axis=0)
    scale = 1 / np.sqrt(np.maximum(counts, 1)).astype(np.float32)[:, None]
    return np.tanh(p["words"][vocabulary.word_rows] + spelled * scale), scale


def word_inputs(p: dict, vocabulary: Vocabulary) -> np.ndarray:
    """Each distinct word's part of the gates, for both directions."""
    return np.matmul(_vectors(p, vocabulary)[0], p["inputs"]) + p["bias"]


def run(p: dict, inputs: np.ndarray, windows: np.ndarray, trace: list | None = None) -> tuple[np.ndarray, ...]:
    """Logits of ``windows`` (time, window), which hold rows of ``inputs``; 0 is padding."""
    steps, count = windows.shape
    h = np.zeros((2, count, HIDDEN), np.float32)
    states = np.empty((steps, count, 2 * HIDDEN), np.float32)
    x = np.empty((2, count, 3 * HIDDEN), np.float32)
    for t in range(steps):
        np.take(inputs[0], windows[t], axis=0, out=x[0], mode="clip")
        np.take(inputs[1], windows[steps - 1 - t], axis=0, out=x[1], mode="clip")
        again = np.matmul(h, p["recurrent"])
        gates = np.tanh((x[:, :, : 2 * HIDDEN] + again[:, :, : 2 * HIDDEN]) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
        z, r = gates[:, :, :HIDDEN], gates[:, :, HIDDEN:]
        q = again[:, :, 2 * HIDDEN :]
        n = np.tanh(x[:, :, 2 * HIDDEN :] + r * q)
        if trace is not None:
            trace.append((h, z, r, q, n))
        h = n + z * (h - n)
        states[t, :, :HIDDEN] = h[0]
        states[steps - 1 - t, :, HIDDEN:] = h[1]
    weights = states @ p["attention"]
    weights[1:] -= np.float32(1e9) * (windows[1:] == 0)
    weights = np.exp(weights - weights.max(axis=0))
    weights /= weights.sum(axis=0)
    pooled = np.einsum("tb,tbk->bk", weights, states)
    return pooled @ p["output"] + p["offset"], states, weights, pooled


def _scatter(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(rows, values[:, k], size) for k in range(values.shape[1])], axis=1).astype(np.float32)


def gradient(p: dict, vocabulary: Vocabulary, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean log loss of the windows."""
    vectors, scale = _vectors(p, vocabulary)
    inputs = np.matmul(vectors, p["inputs"]) + p["bias"]
    trace: list = []
    logits, states, weights, pooled = run(p, inputs, windows, trace)
    steps = len(windows)
    d_logit = ((1 / (1 + np.exp(-logits)) - labels) / len(labels)).astype(np.float32)
    d_pooled = d_logit[:, None] * p["output"]
    d_weight = np.einsum("bk,tbk->tb", d_pooled, states)
    d_score = weights * (d_weight - (weights * d_weight).sum(axis=0))
    d_states = weights[:, :, None] * d_pooled + d_score[:, :, None] * p["attention"]
    out = {
        "output": d_logit @ pooled,
        "offset": d_logit.sum(keepdims=True),
        "attention": np.einsum("tb,tbk->k", d_score, states),
        "recurrent": np.zeros_like(p["recurrent"]),
    }
    d_inputs = np.empty((2, steps, windows.shape[1], 3 * HIDDEN), np.float32)
    back = p["recurrent"].transpose(0, 2, 1)
    carry = np.zeros((2, windows.shape[1], HIDDEN), np.float32)
    for t in range(steps - 1, -1, -1):
        h, z, r, q, n = trace[t]
        carry[0] += d_states[t, :, :HIDDEN]
        carry[1] += d_states[steps - 1 - t, :, HIDDEN:]
        d_n = carry * (1 - z) * (1 - n * n)
        d_z = carry * (h - n) * z * (1 - z)
        d_r = d_n * q * r * (1 - r)
        gates = np.concatenate([d_z, d_r, d_n * r], axis=2)
        out["recurrent"] += np.matmul(h.transpose(0, 2, 1), gates)
        carry = carry * z + np.matmul(gates, back)
        gates[:, :, 2 * HIDDEN :] = d_n
        d_inputs[0, t], d_inputs[1, steps - 1 - t] = gates
    flat = windows.reshape(-1)
    per_word = np.stack([_scatter(flat, d.reshape(-1, 3 * HIDDEN), inputs.shape[1]) for d in d_inputs])
    out["bias"] = per_word.sum(axis=1, keepdims=True)
    out["inputs"] = np.matmul(vectors.T, per_word)
    d_vector = np.einsum("dug,dwg->uw", per_word, p["inputs"]) * (1 - vectors * vectors)
    out["words"] = _scatter(vocabulary.word_rows, d_vector, WORD_ROWS)
    out["grams"] = _scatter(vocabulary.gram_rows, np.repeat(d_vector * scale, vocabulary.gram_counts, axis=0), GRAM_ROWS)
    return out


class Adam:
    """Adam updates of a dictionary of parameters, with a rate that falls to zero."""

    def __init__(self, parameters: dict[str, np.ndarray], steps: int, rate: float):
        self.parameters, self.steps, self.rate, self.done = parameters, steps, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.square = {k: np.zeros_like(v) for k, v in parameters.items()}

    def update(self, gradients: dict[str, np.ndarray]) -> None:
        self.done += 1
        rate = self.rate * (1 - (self.done - 1) / self.steps) / (1 - 0.9**self.done)
        fix = 1 / (1 - 0.999**self.done)
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.parameters[k] -= (rate * self.mean[k] / (np.sqrt(self.square[k] * fix) + 1e-7)).astype(np.float32)
