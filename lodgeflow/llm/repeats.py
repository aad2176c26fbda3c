"""Removal of byte strings that occur more than once in a collection.

Windows of the length that counts are grouped by fingerprints, not sorted:
only equality matters, and equal windows have equal fingerprints. Neighbouring
windows mostly share the first fingerprint (the ``digit``), so a run of them
travels as one row. Each step splits the groups of the one before:

1. the smallest hash of a ``GRAM``-byte string within the window; runs that
   are alone with theirs are done,
2. the hash of the whole run's text; equal runs repeat at every start,
3. for runs that are equal only in part, the same two hashes of short parts
   of the run: first of what all windows of a part have in common, then of
   the part's whole text,
4. the hash of the window itself, for parts that are again equal only in part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.storage import stored
from lodgeflow.llm.textbytes import BYTE_VALUES, mix, pieces, powers, prefix_hashes, span_hashes, text_bytes


def _all_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    return mix((sums[length:] - sums[:-length]) * powers(len(sums))[1][: len(sums) - length])


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    n = len(values)
    rows = np.append(values, np.full(-n % width, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def window_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts with the same first digit: digit, hash of the run's text, text number, first and last start."""
    gram = length // 2
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    sums = prefix_hashes(BYTE_VALUES[data])
    grams = _all_hashes(sums, gram)
    digit = _sliding_least(grams, length - gram + 1)
    ends = bounds[1:]
    owner = np.repeat(np.arange(len(ends)), np.diff(bounds))[: len(digit)]
    valid = np.arange(len(digit)) + length <= ends[owner]
    passed = grams[: len(digit) - 1] == digit[:-1]  # later windows have their digit from another place, even where it is equal
    new = np.concatenate(([True], passed | (digit[1:] != digit[:-1]) | (owner[1:] != owner[:-1]))) & valid
    first = np.flatnonzero(new)
    stop = np.minimum(np.append(first[1:], len(digit)), ends[owner[first]] - length + 1)
    return digit[first], span_hashes(sums, first, stop - 1 + length), owner[first], first - bounds[owner[first]], stop - 1 - bounds[owner[first]]


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        digit, run, owner, first, last = window_runs(*text_bytes(batch.column("text")), length)
        keys = batch.column("text_key").to_numpy(zero_copy_only=False)[owner]
        yield pa.RecordBatch.from_arrays(
            [pa.array(digit.view(np.int64)), pa.array(run.view(np.int64)), pa.array(keys), pa.array(first, pa.int64()), pa.array(last, pa.int64())],
            names=["digit", "run", "text_key", "first", "last"])


def run_parts(sums: np.ndarray, grams: np.ndarray, first: np.ndarray, last: np.ndarray, length: int, step: int) -> tuple[np.ndarray, ...]:
    """Runs cut into parts of ``step`` starts at most: hash of the parts' common core, of their text, run number, first and last start.

    The cuts lie at multiples of ``step`` before the string that gave the run
    its digit, so equal windows of different runs fall into parts with the same core.
    """
    width = length - length // 2 + 1
    anchor = first + np.array([grams[f : f + width].argmin() for f in first.tolist()], np.int64)
    far, near = (anchor - first) // step, (anchor - last) // step
    count = far - near + 1
    run = np.repeat(np.arange(len(first)), count)
    nearest = anchor[run] - step * (far[run] - np.arange(len(run)) + np.repeat(np.cumsum(count) - count, count))
    begin, end = np.maximum(first[run], nearest - step + 1), np.minimum(last[run], nearest)
    return span_hashes(sums, nearest, nearest - step + 1 + length), span_hashes(sums, begin, end + length), run, begin, end


def _parts(batches: Iterator[pa.RecordBatch], length: int, step: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        data, bounds = text_bytes(batch.column("text"))
        sums = prefix_hashes(BYTE_VALUES[data])
        grams = _all_hashes(sums, length // 2)
        for key, start, runs in zip(batch.column("text_key").to_pylist(), bounds.tolist(), batch.column("runs").to_pylist()):
            first, last, copies = (np.array([r[name] for r in runs], np.int64) for name in ("first", "last", "copies"))
            core, text, run, begin, end = run_parts(sums, grams, first + start, last + start, length, step)
            yield pa.RecordBatch.from_arrays(
                [pa.array(core.view(np.int64)), pa.array(text.view(np.int64)), pa.array(np.full(len(run), key)), pa.array(begin - start), pa.array(end - start), pa.array(copies[run])],
                names=["digit", "run", "text_key", "first", "last", "copies"])


def _digests(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        data, bounds = text_bytes(batch.column("text"))
        out = []
        for i, found in enumerate(batch.column("found").to_pylist()):
            text = data[bounds[i] : bounds[i + 1]]
            change = np.zeros(len(text) + 1, np.int64)
            for r in found or ():
                change[r["first"]] += 1
                change[r["last"] + length] -= 1
            gone = np.cumsum(change[:-1]) > 0
            spans = int(np.count_nonzero(gone & ~np.concatenate(([False], gone[:-1]))))
            out.append((len(text), int(gone.sum()), spans, hashlib.sha256(text[~gone].tobytes()).hexdigest(), text[~gone].tobytes()))
        columns = list(zip(*out))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3]), pa.array(columns[4], pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Every document without the bytes covered by a repeated string of ``length`` bytes.

    Columns: doc_id, n_bytes, n_removed, n_spans (maximal removed stretches),
    kept_sha256 and kept (the bytes that stay, which may cut a character).
    Strings repeat within a document or across, but never span two. They are
    judged on the input. Equal texts of ``length`` bytes or more vanish in
    every copy; NULL counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"))
    runs = texts.filter(F.octet_length("text") >= length).select("text", "text_key").mapInArrow(
        partial(_runs, length=length), "digit long, run long, text_key long, first long, last long")
    several = runs.groupBy("digit").agg(F.count("*").alias("n")).filter("n > 1").select("digit")
    shared = stored(runs.join(several, "digit"), "runs")
    parts, equal = shared.withColumn("copies", F.lit(1)), []
    for step in (max(length // 25, 1), 1, 0):
        whole = parts.groupBy("digit", "run").agg(F.sum("copies").alias("copies"), F.min(F.struct("text_key", "first", "last")).alias("one"))
        whole = stored(whole, "runs")
        several = whole.filter("copies > 1").select("digit", "run")
        equal.append(parts.filter("copies = 1").join(several, ["digit", "run"]).select("text_key", "first", "last"))
        if step:
            parted = whole.groupBy("digit").agg(F.count("*").alias("kinds"), F.min("copies").alias("least")).filter("kinds > 1 and least = 1").select("digit")
            probes = whole.join(parted, "digit").select("one.*", "copies").groupBy("text_key").agg(F.collect_list(F.struct("first", "last", "copies")).alias("runs"))
            probed = texts.dropDuplicates(["text_key"]).select("text_key", "text").join(probes, "text_key")
            parts = stored(probed.mapInArrow(partial(_parts, length=length, step=step), "digit long, run long, text_key long, first long, last long, copies long"), "parts")
    found = reduce(DataFrame.union, equal).distinct().groupBy("text_key").agg(F.collect_list(F.struct("first", "last")).alias("found"))
    return texts.join(found, "text_key", "left").mapInArrow(
        partial(_digests, length=length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
