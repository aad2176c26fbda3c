"""Sets of hashed word shingles, and keys that near-equal sets must share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lodgeflow.llm.textbytes import mix, prefix_hashes, span_hashes, text_bytes

WORDS = 5
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PLACES = mix(np.arange(1, WORDS + 2, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Words are split at ASCII white space, A-Z count as a-z. A text of fewer
    than five words has its whole sequence as only shingle; without words
    the set is empty.
    """
    data, bounds = text_bytes(texts)
    data = _LOWER[data]
    solid = ~_WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    begins = np.flatnonzero(solid & (edge[:-1] | ~np.concatenate(([False], solid[:-1]))))
    ends = np.flatnonzero(solid & (edge[1:] | ~np.concatenate((solid[1:], [False])))) + 1
    words = span_hashes(prefix_hashes(data.astype(np.uint64) + np.uint64(1)), begins, ends)
    padded = np.concatenate((words, np.zeros(WORDS, np.uint64)))
    runs = mix(sum(padded[k : k + len(words)] * _PLACES[k] for k in range(WORDS)))
    firsts = np.searchsorted(begins, bounds)
    out = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if b - a >= WORDS:
            out.append(np.unique(runs[a : b - WORDS + 1]))
        elif b > a:
            short = np.append(words[a:b], np.uint64(b - a)) * np.append(_PLACES[: b - a], _PLACES[WORDS])
            out.append(mix(short.sum(dtype=np.uint64, keepdims=True)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def fingerprint(shingles: np.ndarray) -> int:
    """A 64-bit value that equal sets share."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _class_of(size: int) -> int:
    """Sizes fall into classes that end at 3, 4, 6, 9, 13, ... (each about 1.5 times the last)."""
    number, end = 0, 3
    while size > end:
        number, end = number + 1, end * 3 // 2
    return number


def _class_end(number: int) -> int:
    end = 3
    for _ in range(number):
        end = end * 3 // 2
    return end


def region_keys(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of which any two sets with a Jaccard similarity of 0.8 or more share at least one.

    Two such sets of together s shingles differ in at most s/9 of them. The
    hash range is cut into more slices than that, so some slice is equal in
    both; its content is the key. As the equal slice could be an empty one,
    a set whose own filled slices are too few adds further cuts until they
    suffice. Sets of neighbouring sizes meet in the cut of the larger one.

    Also returned are the number of each key's cut and how many of that cut's
    keys the set can do without. Two sets still share a key when each leaves
    out that many of its keys from the top of one common order, as the last of
    the keys they share stays in both.
    """
    n = len(shingles)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32)
    keys, cuts, spare = [], [], []
    for number in range(_class_of(n), _class_of(n * 5 // 4) + 1):
        end = _class_end(number)
        slices = 2 * end // 9 + 1 + end // 100 + (end > 4)
        differ = (n + min(end, n * 5 // 4)) // 9
        cut = 0
        while True:
            values = shingles if not cut else np.sort(mix(shingles + np.uint64(cut)))
            place = ((values >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)
            heads = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
            content = np.add.reduceat(mix(values), heads)
            keys.append(mix(content + place[heads] * _PLACES[0] + _PLACES[1:2] * np.uint64(number * 64 + cut)))
            cuts.append(np.full(len(heads), number * 64 + cut, np.int32))
            spare.append(np.full(len(heads), max(len(heads) - differ - 1, 0), np.int32))
            if len(heads) > differ:
                break
            cut += 1
    return np.concatenate(keys), np.concatenate(cuts), np.concatenate(spare)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One bit for about each shingle: whether an odd number of shingles falls on it.

    Two sets differ in at least as many shingles as their sketches differ in bits.
    """
    bits = 1 << max(len(shingles) - 1, 7).bit_length()
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def sketch_difference(a: bytes, b: bytes) -> int:
    """Bits in which two sketches differ; the longer one is folded to the length of the other."""
    size = min(len(a), len(b))
    both = 0
    for sketch in (a, b):
        for start in range(0, len(sketch), size):
            both ^= int.from_bytes(sketch[start : start + size], "little")
    return both.bit_count()
