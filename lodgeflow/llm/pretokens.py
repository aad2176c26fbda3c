"""Byte-level BPE of many texts with each distinct word encoded once.

Byte-level BPE first splits a text into pretokens (words with their leading
space, numbers, punctuation, white space) and merges bytes only inside them.
``encode_texts`` splits whole batches with array operations and hands each
distinct pretoken to the tokenizer a single time per worker. Texts that hold
an added token, such as an end mark, go to the tokenizer whole.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lodgeflow.llm.textbytes import prefix_hashes, span_hashes, text_bytes

OTHER, LETTER, NUMBER, SPACE, EDGE = range(5)
#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: English endings that form a pretoken with the apostrophe before them.
ENDINGS = ["s", "t", "re", "ve", "m", "ll", "d"]
#: Pretokens that a worker remembers before it starts afresh.
REMEMBERED = 2_000_000


@lru_cache(1)
def character_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


def pretoken_starts(chars: np.ndarray, doc_starts: np.ndarray) -> np.ndarray:
    """Positions at which a pretoken begins; ``doc_starts`` are the first characters of nonempty texts."""
    n = len(chars)
    kind = character_classes()[chars]
    first = np.zeros(n + 1, bool)
    first[doc_starts] = True
    first[n] = True
    before = np.concatenate(([EDGE], kind[:-1])).astype(np.uint8)
    before[first[:n]] = EDGE
    after = np.concatenate((kind[1:], [EDGE])).astype(np.uint8)
    after[first[1:]] = EDGE
    space, blank = kind == SPACE, chars == 0x20
    start = kind != before
    last_blank = np.concatenate(([False], blank[:-1])) & ~first[:n]
    start &= space | ~last_blank
    start |= space & (after != SPACE) & (after != EDGE)
    for mark in np.flatnonzero((chars == 0x27) & start & (after == LETTER)):
        for ending in ENDINGS:
            stop = mark + 1 + len(ending)
            if stop <= n and not first[mark + 1 : stop].any() and "".join(map(chr, chars[mark + 1 : stop])) == ending:
                start[mark + 1] = False
                if stop < n and not first[stop] and kind[stop] == LETTER:
                    start[stop] = True
                break
    return np.flatnonzero(start)


@lru_cache(1)
def _worker(path: str) -> tuple[Tokenizer, dict[int, bytes], list[str]]:
    tokenizer = Tokenizer.from_file(path)
    return tokenizer, {}, [added.content for added in tokenizer.get_added_tokens_decoder().values()]


def encode_texts(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and how many each text has, as the tokenizer itself gives them."""
    tokenizer, _, added = _worker(path)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    holds = np.zeros(len(texts), bool)
    for content in added:
        holds |= pc.match_substring(texts, content).to_numpy(zero_copy_only=False)
    if not holds.any():
        return _encode_words(texts, path)
    ids, sizes = _encode_words(pc.if_else(pa.array(holds), "", texts), path)
    parts = np.split(ids, np.cumsum(sizes)[:-1])
    for i in np.flatnonzero(holds):
        parts[i] = np.array(tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids, np.uint16)
    return np.concatenate(parts), np.array([len(part) for part in parts], np.int64)


def _encode_words(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """``encode_texts`` for texts without added tokens."""
    tokenizer, known, _ = _worker(path)
    data, bounds = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint16), np.zeros(len(texts), np.int64)
    whole = data.tobytes().decode("utf-8")
    chars = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
    heads = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    doc_bounds = heads[bounds]
    starts = pretoken_starts(chars, doc_bounds[:-1][np.diff(doc_bounds) > 0])
    ends = np.append(starts[1:], len(chars))
    hashes = span_hashes(prefix_hashes(chars.astype(np.uint64) + np.uint64(1)), starts, ends)
    distinct, at, which = np.unique(hashes, return_index=True, return_inverse=True)
    keys = distinct.tolist()
    if len(known) > REMEMBERED:
        known.clear()
    missing = [i for i, key in enumerate(keys) if key not in known]
    words = [whole[starts[at[i]] : ends[at[i]]] for i in missing]
    for i, e in zip(missing, tokenizer.encode_batch(words, add_special_tokens=False)):
        known[keys[i]] = np.array(e.ids, np.uint16).tobytes()
    ids = [known[key] for key in keys]
    flat = np.frombuffer(b"".join(ids), np.uint16)
    sizes = np.fromiter(map(len, ids), np.int32, len(ids)) // 2
    begins = np.cumsum(sizes, dtype=np.int32) - sizes
    long = sizes[which]
    upto = np.concatenate(([0], np.cumsum(long, dtype=np.int32)))
    at = np.repeat(begins[which] - upto[:-1], long)
    at += np.arange(upto[-1], dtype=np.int32)
    tokens = flat.take(at)
    return tokens, np.diff(upto[np.searchsorted(starts, doc_bounds)]).astype(np.int64)
