"""Document rates that bring a collection to target shares of soft domains.

A classifier trained on a labelled table gives each document a probability
for every domain. Projected gradient steps then find rates, none below a
bound, for which the expected tokens of each domain match the targets. A
step needs one sum per domain over all documents; a document's rate follows
from its probabilities and the sums of earlier steps, so no per-document
state is kept between steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.columns import Shielded
from lodgeflow.llm.storage import stored
from lodgeflow.llm.textbytes import pieces
from lodgeflow.llm.textmodel import LinearModel, fit_linear, text_features
from lodgeflow.llm.training import fitted

STEPS = 20
#: Pull of the rates towards 1, which picks one among many exact solutions.
PULL = 1e-3


def fit_domains(ids: np.ndarray, rows: np.ndarray, truth: np.ndarray) -> list[LinearModel]:
    """One model per domain column."""
    return [fit_linear(ids, rows, column, np.zeros((len(truth), 0))) for column in truth.T]


def domain_probabilities(models: list[LinearModel], texts: pa.Array) -> np.ndarray:
    """A row per text that sums to 1 over the domains."""
    ids, rows = text_features(texts)
    found = np.column_stack([m.probabilities(ids, rows, len(texts), np.zeros((len(texts), 0))) for m in models])
    return found / found.sum(1, keepdims=True)


def with_domains(docs: DataFrame, labels: DataFrame, domains: list[str]) -> DataFrame:
    """All columns of ``docs`` with ``domain_p`` (a probability per domain) and ``tokens`` (words split at spaces).

    ``labels`` has doc_id and a 0/1 column per domain. Columns of those names
    in ``docs`` are replaced. Without labels all domains are equally likely.
    """
    docs = docs.drop("domain_p", "tokens")
    models = fitted(docs, labels, domains, fit_domains)
    text = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = domain_probabilities(models, batch.column(text))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found), pa.list_(pa.float64()))], names=[*batch.schema.names, "domain_p"])

    scored = docs.mapInArrow(score, docs.select("*", F.lit(None).cast("array<double>").alias("domain_p")).schema)
    return scored.withColumn("tokens", F.coalesce(F.size(F.filter(F.split("text", r"\s+"), lambda word: word != "")), F.lit(0)).cast("long"))


def rates(probabilities: np.ndarray, pulls: list[np.ndarray], least: float) -> tuple[np.ndarray, np.ndarray]:
    """The rates after the steps whose domain errors are ``pulls``, and the point at which to take the next errors."""
    rate = ahead = np.ones(len(probabilities))
    speed = 1.0
    for pull in pulls:
        new = np.maximum(least, (ahead - probabilities @ pull + PULL) / (1 + PULL))
        faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        ahead, rate, speed = new + (speed - 1) / faster * (new - rate), new, faster
    return rate, ahead


def fit_rates(scored: DataFrame, targets: list[float], least: float = 0.0) -> list[np.ndarray]:
    """The domain errors of each step, from which ``with_rates`` derives every rate.

    ``scored`` has tokens and domain_p and is read once per step, so pass a
    stored table. ``targets`` are shares that sum to 1. The total stays that
    of the input where ``least`` is 0; where it is above, the total grows as far as the shares
    need, since documents can then only be added.
    """
    wanted = np.array(targets)

    def sums(pulls: list[np.ndarray]) -> np.ndarray:
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(len(wanted))
            for pdf in batches:
                if len(pdf):
                    p = np.stack(pdf["domain_p"].to_numpy())
                    total += p.T @ (pdf["tokens"].to_numpy() * rates(p, pulls, least)[1])
            yield pd.DataFrame({"domain": range(len(wanted)), "tokens": total})

        parts = scored.select("tokens", "domain_p").mapInPandas(add, "domain int, tokens double")
        found = {r.domain: r.tokens for r in parts.groupBy("domain").agg(F.sum("tokens").alias("tokens")).collect()}
        return np.array([found.get(i, 0.0) for i in range(len(wanted))])

    pulls: list[np.ndarray] = []
    now = start = np.maximum(sums(pulls), 1e-9)
    for _ in range(STEPS):
        total = now.sum() if least else start.sum()
        pulls.append((now - wanted * total) / start)
        now = sums(pulls)
    return pulls


def with_rates(scored: DataFrame, pulls: list[np.ndarray], least: float = 0.0) -> DataFrame:
    """``scored`` with each document's ``rate`` and the ``copies`` that stand for it.

    The copies are the whole part of the rate, plus one with the chance of
    the rest, decided by a hash of doc_id and tokens.
    """
    rated = F.pandas_udf(lambda p: pd.Series(rates(np.stack(p.to_numpy()), pulls, least)[0]), "double")
    chance = F.pmod(F.xxhash64("doc_id", "tokens"), F.lit(1 << 30)) / float(1 << 30)
    return scored.withColumn("rate", rated("domain_p")).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def mixed(docs: DataFrame, labels: DataFrame, targets: dict[str, float], least: float = 1.0) -> DataFrame:
    """The columns of ``docs``, its rows repeated (or left out, for ``least`` below 1) to meet the target shares.

    ``labels`` has a 0/1 column for each domain that ``targets`` names. NULL
    and empty texts have no tokens; they follow their domains' rates. All columns
    keep their values, whatever they are called. An empty table gives no rows.
    """
    own = Shielded(docs)
    scored = stored(with_domains(own.table, labels, list(targets)), "domains")
    rated = with_rates(scored, fit_rates(scored, list(targets.values()), least), least)
    return own.restored(rated.filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))))
