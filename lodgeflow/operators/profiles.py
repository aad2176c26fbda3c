"""Profiles and side outputs of the cleaning: what it drops, damages or merges.

These operators answer questions the plain jobs cannot: which raw rows a job
quarantines and why, which money values become NULL, which keys still carry
several versions, and whether the separator-free key is safe. Each is one or
two aggregations with partial aggregation, so skewed keys and heavily
repeated rows are reduced map-side.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.text import is_blank
from lodgeflow.operators.rows import blanks_to_empty, composite_key_column
from lodgeflow.operators.upsert import broadcast_limit

# Copies of one repeated row are produced in chunks of at most this many, so
# a row repeated millions of times never becomes one huge array in one task.
COPY_CHUNK = 4096
# What 64 places for fingerprints take in a broadcast: the number of a word and its bits.
WORD_BYTES = 16


def replicate(df: DataFrame, copies: str) -> DataFrame:
    """One output row per copy: each row of ``df`` repeated ``copies`` times.

    Copies are generated in bounded chunks and the chunks are spread over
    tasks before expansion, so a heavily repeated row is written by many
    tasks rather than one.
    """
    n = F.col(copies)
    chunked = df.filter(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / COPY_CHUNK).cast("long")))
    )
    sized = chunked.withColumn("_size", F.least(F.lit(COPY_CHUNK).cast("long"), n - F.col("_chunk") * COPY_CHUNK))
    spread = sized.repartition(*[F.col(c) for c in sized.columns])
    return (
        spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size"))))
        .drop("_chunk", "_size", "_copy", copies)
    )


def repeated_fingerprints(filled: DataFrame, words: int, held: list | None = None) -> tuple[DataFrame, bool]:
    """Where the fingerprints (64-bit row hashes) fall that two or more rows hold, and whether these places are few.

    Each fingerprint falls on one bit of ``words`` words, of which only those
    with a bit set are returned (``_word``, ``_bits``). However many rows repeat,
    the result keeps its bound; more fingerprints of single rows then fall on a
    set bit too. Only the fingerprints are shuffled, 8 bytes per row, with
    partial aggregation. With ``held`` the words are persisted for their later
    use and appended to ``held`` for the caller to release.
    """
    repeated = (
        filled.select(F.xxhash64(*filled.columns).alias("_h")).groupBy("_h")
        .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    )
    marked = repeated.groupBy(_word(words).alias("_word")).agg(F.expr("bit_or(shiftleft(1L, cast(_h & 63 AS int)))").alias("_bits"))
    if held is not None:
        marked = marked.persist(StorageLevel.MEMORY_AND_DISK)
        held.append(marked)
    return marked, marked.count() <= words // 2


def _word(words: int) -> Column:
    """The word that a fingerprint ``_h`` falls on; its last six bits tell the bit."""
    return F.pmod(F.shiftright("_h", 6), F.lit(words))


def quarantine_rows(
    raw: DataFrame,
    key_column: str,
    damaged: Mapping[str, Callable[[Column], Column]] | None = None,
    dedupe: bool = True,
    broadcast_bytes: int | None = None,
    held: list | None = None,
    near: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Every raw row copy a cleaning job drops or damages, with the reason.

    Reasons, in turn: ``repeated_row`` for each copy beyond the first of a
    row equal in all columns; ``blank_key`` for remaining rows whose key
    column is ``''``; then, for rows still kept, ``bad_<column>`` wherever a
    non-blank value of a ``damaged`` column cleans to NULL. One row may get
    several ``bad_`` reasons. Raw values (NULL read as ``''``) plus ``reason``.

    Whole rows are first reduced to fingerprints, and those that repeat to bits
    that fit under ``broadcast_bytes``. One more pass keeps just the candidate
    rows (a fingerprint on a set bit, a blank key or a damaged value), which are
    persisted while they are few. Fingerprints that meet by chance only add
    candidates that the exact grouping removes.
    Where nothing may be broadcast, every row is grouped exactly; with ``near``, columns computed from
    the row, after a shuffle that keeps rows of one key and ``near`` together,
    as such rows compress well. ``held`` collects persisted
    frames for the caller to release once the result is written.
    """
    filled = blanks_to_empty(raw)
    columns = filled.columns
    blank = is_blank(key_column)
    reasons = [F.when(blank, F.lit("blank_key"))]
    lossy = []
    for column, clean in (damaged or {}).items():
        lost = ~blank & (F.col(column) != "") & clean(F.col(column)).isNull()
        lossy.append(lost)
        reasons.append(F.when(lost, F.lit(f"bad_{column}")))
    flag = reduce(lambda a, b: a | b, [blank, *lossy])

    parts, extra = [], {}
    if dedupe:
        limit = broadcast_limit(filled.sparkSession) if broadcast_bytes is None else broadcast_bytes
        words = limit // WORD_BYTES
        if words > 0:
            marked, few = repeated_fingerprints(filled, words, held)
            hashed = filled.withColumn("_h", F.xxhash64(*columns)).withColumn("_word", _word(words))
            repeated = F.coalesce(F.expr("getbit(_bits, cast(_h & 63 AS int)) = 1"), F.lit(False))
            candidates = hashed.join(F.broadcast(marked), "_word", "left").filter(repeated | flag).select(*columns)
            if few and held is not None:
                candidates = candidates.persist(StorageLevel.MEMORY_AND_DISK)
                held.append(candidates)
        else:
            candidates, extra = filled, dict(near or {})
        grouped = candidates.withColumns(extra).repartition(key_column, *extra) if extra else candidates
        copies = grouped.groupBy(*columns, *extra).agg(F.count(F.lit(1)).alias("_copies")).filter(F.col("_copies") > 1).drop(*extra)
        parts.append(
            replicate(copies.withColumn("_extra", F.col("_copies") - 1).drop("_copies"), "_extra")
            .withColumn("reason", F.lit("repeated_row"))
        )
        flagged = candidates.filter(flag).dropDuplicates()
    else:
        flagged = filled.filter(flag)
    tagged = flagged.select(*columns, F.explode(F.filter(F.array(*reasons), lambda r: r.isNotNull())).alias("reason"))
    parts.append(tagged)
    return reduce(DataFrame.unionByName, [p.select(*columns, "reason") for p in parts])


def cast_losses(
    raw: DataFrame,
    key_column: str,
    id_columns: Sequence[str],
    columns: Mapping[str, Callable[[Column], Column]],
    audit_value: Callable[[Column], Column],
) -> DataFrame:
    """Values the cleaning turns into NULL although they were not blank.

    Rows are taken as the job keeps them (NULL read as ``''``, exact repeats
    removed, blank keys dropped). The loss filter runs before the repeat
    removal, so only lossy rows reach the shuffle. Output: ``id_columns``,
    ``column_name``, ``raw_value`` and ``units`` (the audit's reading).
    """
    filled = blanks_to_empty(raw).filter(~is_blank(key_column))
    lossy = {c: (F.col(c) != "") & clean(F.col(c)).isNull() for c, clean in columns.items()}
    candidates = filled.filter(reduce(lambda a, b: a | b, lossy.values())).dropDuplicates()
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).alias("raw_value"),
                audit_value(F.col(c)).alias("units"),
                lossy[c].alias("_lost"),
            )
            for c in columns
        ]
    )
    return (
        candidates.select(*id_columns, F.inline(rows))
        .filter(F.col("_lost"))
        .select(*id_columns, "column_name", "raw_value", "units")
    )


def rows_of_repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``df`` whose key occurs on two or more rows; a key with a NULL never does.

    Keys are counted first (two columns, partial aggregation) and then filter
    the rows; Spark picks the join by the size it finds at run time.
    """
    repeated = df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return df.join(repeated.select(*keys), list(keys), "left_semi")


def version_counts(
    raw: DataFrame,
    keys: Sequence[str],
    key_column: str,
    clean: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Per key with two or more raw rows: distinct raw rows (``raw_versions``)
    and distinct cleaned rows (``clean_versions``).

    Raw rows are read with NULL as ``''``, exact repeats removed and blank
    keys dropped; ``clean`` is the job's value cleaning. NULL equals NULL when
    rows are compared. Only rows of keys held more than once reach the
    whole-row shuffles, since a key held once has one version of each kind.
    """
    kept = blanks_to_empty(raw).filter(~is_blank(key_column))
    distinct_raw = rows_of_repeated_keys(kept, keys).dropDuplicates()
    cleaned = clean(distinct_raw)
    return (
        cleaned.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.struct(*cleaned.columns).alias("_clean"))
        .groupBy(*[f"_k_{k}" for k in keys])
        .agg(F.count(F.lit(1)).alias("raw_versions"), F.count_distinct("_clean").alias("clean_versions"))
        .select(*[F.col(f"_k_{k}").alias(k) for k in keys], "raw_versions", "clean_versions")
    )


def conflicting_key_rows(raw: DataFrame, keys: Sequence[str], key_column: str, clean) -> DataFrame:
    """Keys that still have two or more distinct rows after cleaning."""
    return version_counts(raw, keys, key_column, clean).filter(F.col("clean_versions") >= 2)


def post_clean_duplicate_rows(raw: DataFrame, keys: Sequence[str], key_column: str, clean) -> DataFrame:
    """Keys whose distinct raw rows become identical only after cleaning."""
    return version_counts(raw, keys, key_column, clean).filter(F.col("clean_versions") < F.col("raw_versions"))


def blank_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, ``''`` values and NULL values, one scan per table."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(df.columns):
            aggs.append(F.count_if(F.col(c).cast("string") == "").alias(f"_e{i}"))
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        rows = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"_e{i}").cast("long").alias("empty_count"),
                    F.col(f"_n{i}").cast("long").alias("null_count"),
                )
                for i, c in enumerate(df.columns)
            ]
        )
        parts.append(
            df.agg(*aggs).select(
                F.lit(name).alias("table_name"), F.col("_rows").cast("long").alias("row_count"), F.inline(rows)
            ).select("table_name", "column_name", "row_count", "empty_count", "null_count")
        )
    return reduce(DataFrame.union, parts)


def composite_key_collisions(df: DataFrame, columns: Sequence[str], sep: str = "") -> DataFrame:
    """Key texts produced by two or more distinct column tuples.

    Rows with a NULL part are skipped. An empty result means the joined key
    can stand in for the columns.
    """
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    pairs = df.filter(present).select(composite_key_column(columns, sep).alias("key"), *columns).distinct()
    return (
        pairs.groupBy("key")
        .agg(F.count(F.lit(1)).alias("pairs"))
        .filter(F.col("pairs") > 1)
    )


def orphan_references(children: DataFrame, child_key: str, parents: DataFrame, parent_key: str) -> DataFrame:
    """Non-blank child key values absent from the parent keys, with their row counts.

    Children are counted per key value before the anti-join, so a value held
    by a large share of the child rows is a single row in the join.
    """
    counted = (
        children.filter(~is_blank(child_key))
        .groupBy(child_key)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    known = parents.select(F.col(parent_key).alias(child_key)).filter(F.col(child_key).isNotNull()).distinct()
    return counted.join(known, child_key, "left_anti")


def stated_count_mismatches(
    df: DataFrame, group: str, member: str, stated: str, key_column: str | None = None
) -> DataFrame:
    """Groups whose stated member count disagrees with the members actually present.

    Rows are read as a job keeps them (NULL as ``''``, exact repeats removed,
    blank keys and blank groups dropped). Per ``group``: ``members`` (distinct ``member``
    values) and the smallest and largest stated count; a group appears when
    the stated counts differ from each other or from ``members``.
    """
    kept = blanks_to_empty(df).dropDuplicates().filter(~is_blank(key_column or member) & ~is_blank(group))
    per_group = kept.groupBy(group).agg(
        F.count_distinct(member).alias("members"),
        F.min(F.col(stated).try_cast("long")).alias("stated_min"),
        F.max(F.col(stated).try_cast("long")).alias("stated_max"),
    )
    disagree = (
        (F.col("stated_min") != F.col("stated_max"))
        | (F.col("stated_max") != F.col("members"))
        | F.col("stated_min").isNull()
    )
    return per_group.filter(disagree)
