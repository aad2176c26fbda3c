"""Linear text models over the presence of words, word beginnings and a text's shape."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lodgeflow.llm.textbytes import mix, prefix_hashes, span_hashes, text_bytes

#: Bytes of a word's beginning that count as features of their own, beside the whole word.
BEGINNINGS = (4, 5, 6)
#: Features a model keeps: those whose frequency differs most between the classes.
KEPT_FEATURES = 2_048
#: Documents of the training sample in which a feature must occur.
LEAST_DOCUMENTS = 4
_FILTER_BITS = 22

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of all texts, and the row each belongs to, in any order and with repeats."""
    raw, raw_bounds = text_bytes(texts)
    data, bounds = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    rows = len(bounds) - 1
    inside = _WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.concatenate(([False], inside))[:-1] & ~edge[:-1]
    after = np.concatenate((inside[1:], [False]))[: len(data)] & ~edge[1:]
    begins = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    sums = prefix_hashes(data.astype(np.uint64) + np.uint64(1))
    words = span_hashes(sums, begins, ends)
    row = np.searchsorted(bounds, begins, side="right") - 1
    ids, owners = [words], [row]
    for size in BEGINNINGS:
        long = np.flatnonzero(ends - begins > size)
        ids.append(span_hashes(sums, begins[long], begins[long] + size) + np.uint64(size))
        owners.append(row[long])
    counts = np.bincount(row, minlength=rows)
    chars = np.maximum(np.diff(bounds), 1)
    marks = lambda flags, at: np.diff(np.concatenate(([0], np.cumsum(flags)))[at])
    again = np.concatenate(([False], (words[1:] == words[:-1]) & (row[1:] == row[:-1]))) if len(words) else np.zeros(0, bool)
    shape = (
        10 * marks(_UPPER[raw], raw_bounds) // np.maximum(np.diff(raw_bounds), 1),
        10 * np.bincount(row[again], minlength=rows) // np.maximum(counts, 1),
        20 * marks(~inside & (data != 32), bounds) // chars,
        np.minimum(chars // np.maximum(counts, 1), 30),
        np.log2(counts + 1).astype(np.int64),
    )
    for kind, level in enumerate(shape):
        ids.append(mix(level.astype(np.uint64) * np.uint64(8) + np.uint64(kind)))
        owners.append(np.arange(rows))
    return np.concatenate(ids), np.concatenate(owners)


@dataclass
class LinearModel:
    """Logistic model: sorted feature hashes with their weights, a bias, and weights of extra inputs."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    extra: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def probabilities(self, ids: np.ndarray, rows: np.ndarray, n: int, extra: np.ndarray) -> np.ndarray:
        """One probability per row 0..n-1; ``extra`` has a column for each extra input."""
        at, owners = present(self.features, ids, rows)
        total = np.bincount(owners, self.weights[at], minlength=n) + self.bias + extra @ self.extra
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def present(features: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``features`` of those that occur, each once for a row, with their rows."""
    if not len(features):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    shift = np.uint64(64 - _FILTER_BITS)
    likely = np.zeros(1 << _FILTER_BITS, bool)
    likely[features >> shift] = True
    hits = np.flatnonzero(likely[ids >> shift])
    at = np.minimum(np.searchsorted(features, ids[hits]), len(features) - 1)
    real = features[at] == ids[hits]
    pairs = np.unique(rows[hits][real] * len(features) + at[real])
    return pairs % len(features), pairs // len(features)


def fit_linear(ids: np.ndarray, rows: np.ndarray, truth: np.ndarray, extra: np.ndarray, steps: int = 300) -> LinearModel:
    """Fit 0/1 ``truth`` of rows 0..n-1; ids are distinct within a row.

    With fewer than two classes the model is the smoothed rate of ones alone.
    """
    n, ones = len(truth), int(truth.sum())
    base = float(np.log((ones + 0.5) / (n - ones + 0.5)))
    if not 0 < ones < n:
        return LinearModel(np.zeros(0, np.uint64), np.zeros(0), base if n else 0.0, np.zeros(extra.shape[1]))
    features, which = np.unique(ids, return_inverse=True)
    total = np.bincount(which, minlength=len(features))
    positive = np.bincount(which, truth[rows].astype(float), minlength=len(features))
    share = (positive + 0.1) / (ones + 0.2), (total - positive + 0.1) / (n - ones + 0.2)
    gain = np.abs(share[0] - share[1]) * np.abs(np.log(share[0] / share[1]))
    gain[total < LEAST_DOCUMENTS] = 0
    kept = np.sort(np.argsort(-gain, kind="stable")[:KEPT_FEATURES])
    kept = kept[gain[kept] > 0]
    place = np.full(len(features), -1)
    place[kept] = np.arange(len(kept))
    use = place[which] >= 0
    at, owners = place[which][use], rows[use]
    size, m = len(kept), extra.shape[1]
    value = np.zeros(size + m + 1)
    value[-1] = base
    first, second = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        score = np.bincount(owners, value[at], minlength=n) + extra @ value[size : size + m] + value[-1]
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - truth
        slope = np.concatenate((np.bincount(at, error[owners], minlength=size), extra.T @ error, [error.sum()])) / n
        slope[:-1] += 2e-5 * value[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        value -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return LinearModel(features[kept], value[:size], float(value[-1]), value[size : size + m])
