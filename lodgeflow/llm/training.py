"""Bounded samples of labelled documents, and models fitted to them in one task."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.storage import stored
from lodgeflow.llm.textbytes import pieces
from lodgeflow.llm.textmodel import KEPT_FEATURES, LEAST_DOCUMENTS, text_features

#: Labelled documents that models are fitted to.
SAMPLE_ROWS = 10_000
#: Features for each column of truth that the training task gets: those whose frequency differs most.
CANDIDATE_FEATURES = 2 * KEPT_FEATURES


def _distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        ids, rows = text_features(batch.column("text"))
        order = np.argsort(rows, kind="stable")
        ids, rows = ids[order], rows[order]
        bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1))
        packed = [np.unique(ids[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("truth"), pa.array(packed, pa.binary())], names=["truth", "ids"])


def _telling(sample: DataFrame, width: int) -> np.ndarray:
    """Features of the sample that occur often enough and tell most about some column of truth, sorted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            truth = np.array([list(x) for x in batch.column("truth").to_pylist()], float).reshape(-1, width)
            ids = [np.frombuffer(x, np.int64) for x in batch.column("ids").to_pylist()]
            rows = np.repeat(np.arange(len(ids)), [len(x) for x in ids])
            found, which = np.unique(np.concatenate([*ids, np.zeros(0, np.int64)]), return_inverse=True)
            ones = [np.bincount(which, column[rows], minlength=len(found)) for column in truth.T]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found, np.bincount(which, minlength=len(found)), *ones)], names=["id", "n", *names])

    names = [f"ones{i}" for i in range(width)]
    counts = sample.mapInArrow(count, ", ".join(["id long", "n long", *[f"{c} double" for c in names]]))
    counts = stored(counts.groupBy("id").agg(*[F.sum(c).alias(c) for c in ("n", *names)]).filter(F.col("n") >= LEAST_DOCUMENTS), "features")
    everyone = sample.agg(F.count("*"), *[F.sum(F.col("truth")[i]) for i in range(width)]).first()
    kept: set[int] = set()
    for name, ones in zip(names, everyone[1:]):
        inside = (F.col(name) + 0.1) / ((ones or 0) + 0.2)
        outside = (F.col("n") - F.col(name) + 0.1) / (everyone[0] - (ones or 0) + 0.2)
        gain = F.abs(inside - outside) * F.abs(F.log(inside / outside))
        kept |= {r.id for r in counts.orderBy(F.desc(gain), "id").limit(CANDIDATE_FEATURES).select("id").collect()}
    return np.sort(np.array(list(kept), np.int64))


def fitted(docs: DataFrame, labels: DataFrame, truth: list[str], fit: Callable, rows: int = SAMPLE_ROWS):
    """``fit(ids, owners, truth_matrix)`` over a sample of at most ``rows`` labelled documents.

    The sample are the labels with the smallest hashes of doc_id. Labels with
    a NULL in doc_id or in a ``truth`` column are left out. Features are chosen
    by distributed counts, so the one task that fits gets ``CANDIDATE_FEATURES``
    different ones for each column at most. The result of ``fit`` must be small,
    as it returns through the driver.
    """
    known = labels.dropna(subset=["doc_id", *truth])
    sample = known.select("doc_id", F.array(*[F.col(c).cast("double") for c in truth]).alias("truth")).orderBy(F.xxhash64("doc_id"), "truth").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "truth")

    every = stored(texts.mapInArrow(_distinct_features, "truth array<double>, ids binary"), "features")
    telling = _telling(every, len(truth))

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = [np.frombuffer(x, np.int64) for x in batch.column("ids").to_pylist()]
            left = [x[np.isin(x, telling)].tobytes() for x in left]
            yield pa.RecordBatch.from_arrays([batch.column("truth"), pa.array(left, pa.binary())], names=["truth", "ids"])

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [pdf for pdf in batches if len(pdf)]
        ids = [np.frombuffer(x, np.uint64) for pdf in held for x in pdf["ids"]]
        owners = np.repeat(np.arange(len(ids)), [len(x) for x in ids])
        values = np.array([list(x) for pdf in held for x in pdf["truth"]], float).reshape(-1, len(truth))
        yield pd.DataFrame({"model": [pickle.dumps(fit(np.concatenate([*ids, np.zeros(0, np.uint64)]), owners, values))]})

    models = every.mapInArrow(narrow, every.schema).repartition(1).mapInPandas(train, "model binary").collect()
    return pickle.loads(models[0].model) if models else fit(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros((0, len(truth))))
