"""Toxicity scores from a chain of linear classifiers.

The categories are predicted one after another. Each model sees the words of
the text and the probabilities of the categories before it. For training,
those probabilities come from models that did not see the document (out of
fold), as they will for new documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.columns import Shielded
from lodgeflow.llm.textbytes import pieces
from lodgeflow.llm.textmodel import LinearModel, fit_linear, text_features
from lodgeflow.llm.training import fitted

FOLDS = 3


def fit_chain(ids: np.ndarray, rows: np.ndarray, truth: np.ndarray) -> list[LinearModel]:
    """One model per column of ``truth``, in order."""
    n, categories = truth.shape
    fold = np.arange(n) % FOLDS
    earlier, chain = np.zeros((n, 0)), []
    for category in range(categories):
        target = truth[:, category]
        chain.append(fit_linear(ids, rows, target, earlier))
        if category == categories - 1:
            break
        unseen = np.zeros(n)
        for k in range(FOLDS):
            train, test = fold != k, fold == k
            place = np.cumsum(train) - 1
            use = train[rows]
            model = fit_linear(ids[use], place[rows[use]], target[train], earlier[train])
            unseen[test] = model.probabilities(ids, rows, n, earlier)[test]
        earlier = np.column_stack((earlier, unseen))
    return chain


def chain_probabilities(chain: list[LinearModel], texts: pa.Array) -> np.ndarray:
    """A row per text and a column per category."""
    ids, rows = text_features(texts)
    found = np.zeros((len(texts), 0))
    for model in chain:
        found = np.column_stack((found, model.probabilities(ids, rows, len(texts), found)))
    return found


def toxicity_scores(docs: DataFrame, labels: DataFrame, categories: list[str]) -> DataFrame:
    """All columns of ``docs`` with a struct ``toxicity`` that holds a probability for each category.

    ``labels`` has doc_id and a 0/1 column for each category; at most
    ``training.SAMPLE_ROWS`` of its documents train the chain. A NULL or
    empty text is scored by the shape of an empty text. Without labels every
    probability is 0.5. A column named ``toxicity`` in ``docs`` is replaced.
    """
    docs = docs.drop("toxicity")
    chain = fitted(docs, labels, categories, fit_chain)
    text = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = chain_probabilities(chain, batch.column(text))
            columns = [pa.array(found[:, i]) for i in range(len(categories))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.StructArray.from_arrays(columns, names=categories)], names=[*batch.schema.names, "toxicity"])

    scored = ", ".join(f"`{c}`: double" for c in categories)
    return docs.mapInArrow(score, docs.select("*", F.lit(None).cast(f"struct<{scored}>").alias("toxicity")).schema)


def without_toxic(docs: DataFrame, labels: DataFrame, categories: list[str], reject: str, most: float = 0.5) -> DataFrame:
    """The rows and columns of ``docs`` whose probability of the category ``reject`` is at most ``most``."""
    own = Shielded(docs)
    return own.restored(toxicity_scores(own.table, labels, categories).filter(F.col("toxicity")[reject] <= most))
