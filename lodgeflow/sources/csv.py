"""The raw zone: headered CSV folders, one per dataset, at ``<root>/<name>/``.

Writer and reader share one set of options so that commas, double quotes
(doubled inside quoted values), line breaks and leading or trailing spaces
survive a round trip. Every column is read as a string and empty fields,
quoted or not, come back as ``''``.

Every landing is a folder of its own below the dataset's folder, and the newest
complete one is read. Files that were put into the dataset's folder by other
means are read as they are.
"""

from __future__ import annotations

import csv
import json
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.operators.rows import blanks_to_empty
from lodgeflow.sources.tables import current_version, new_version_path, path_exists, read_text, write_text

# Options shared by the raw-zone writer and reader (RFC 4180 style quoting).
QUOTING = {"header": "true", "quote": '"', "escape": '"'}

# The writer must not trim values. It quotes a value only when it holds a
# delimiter, a quote or a line break, which keeps files small.
WRITE_OPTIONS = {**QUOTING, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# One task reads a compressed file whole, so such files hold a bounded number
# of rows: a large export is still read in parallel.
COMPRESSED = {"compression": "gzip", "maxRecordsPerFile": "250000"}

# Stands for a field without any character while reading; no value equals it.
NO_VALUE = "\x01"

# What landing notes about an export, beside its files.
RECORD = "_landed.json"


def dataset_folder(root: str, name: str) -> str:
    """The raw-zone folder of a dataset: one folder per dataset, named after it."""
    return f"{root.rstrip('/')}/{name}"


def raw_folder(spark: SparkSession, root: str, name: str) -> str:
    """The folder (or file) that holds a dataset's latest export."""
    path = dataset_folder(root, name)
    return current_version(spark, path) or path


def string_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def _first_record(lines: Iterator[tuple[int, str]]) -> Iterator[list[str]]:
    """The header, if this part of a file starts the file; nothing after it is read."""
    for at, line in islice(lines, 1):
        if at == 0:
            yield next(csv.reader([line.removeprefix("\ufeff")]), [])


def _check_headers(spark: SparkSession, path: str, columns: Sequence[str]) -> None:
    """Fail with a clear message when any file's header is not exactly ``columns``.

    Spark's reader compares the headers too, but without regard to case. Every
    file is opened by a task of its own, which reads one line.
    """
    parts = spark.sparkContext.newAPIHadoopFile(
        path, "org.apache.hadoop.mapreduce.lib.input.TextInputFormat", "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text"
    )
    expected = list(columns)
    other = parts.mapPartitions(_first_record).filter(lambda header: header != expected).fold(None, lambda a, b: a or b)
    if other is not None:
        raise ValueError(f"a CSV header in {path} is {other}, expected {expected}")


def spans_lines(spark: SparkSession, path: str) -> bool:
    """Whether any value in the files holds a line break: then some line has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).filter(quotes % 2 == 1).isEmpty()


def landing_record(spark: SparkSession, folder: str) -> dict | None:
    """What landing noted about a raw-zone folder: ``columns``, ``rows`` and ``line_breaks``; None for files that came another way."""
    path = f"{folder}/{RECORD}"
    return json.loads(read_text(spark, path)) if path_exists(spark, path) else None


def scan_raw_csv(
    spark: SparkSession,
    root: str,
    name: str,
    columns: Sequence[str],
    multiline: bool | None = None,
    mode: str = "FAILFAST",
    keep_nulls: bool = False,
) -> DataFrame:
    """Read the latest export in ``<root>/<name>/`` as an all-string table with empty fields as ``''``.

    With ``keep_nulls``, fields without any character are NULL and only quoted
    empty ones are ``''``, as ``land_raw_csv`` writes the two.

    ``columns`` is the expected header; an export is rejected at once if any of
    its files has a header that differs in names, case or order. Large files
    are split among tasks unless values hold line breaks. Landing notes whether
    they do; for other files one pass over the lines finds out. ``multiline``
    sets it by hand. Records are parsed whole even where few columns are asked
    for: otherwise a value that does hold a line break could pass unnoticed in
    a count.
    """
    path = raw_folder(spark, root, name)
    landed = landing_record(spark, path)
    if not landed:
        _check_headers(spark, path, columns)
    elif landed["columns"] != list(columns):
        raise ValueError(f"the CSV header in {path} is {landed['columns']}, expected {list(columns)}")
    if multiline is None:
        multiline = landed["line_breaks"] if landed else spans_lines(spark, path)
    df = (
        spark.read.options(**QUOTING)
        .option("multiLine", str(multiline).lower())
        .option("enforceSchema", "false")
        .option("columnPruning", "false")
        .option("mode", mode)
        .option("nullValue", NO_VALUE if keep_nulls else "")
        .schema(string_schema(columns))
        .csv(path)
    )
    return df if keep_nulls else blanks_to_empty(df)


def land_raw_csv(df: DataFrame, root: str, name: str, replace: bool = False, compress: bool = False) -> str:
    """Write ``df`` as headered CSV into the dataset's own raw-zone folder.

    Each task writes its own file, so a large table lands as many files that
    later read in parallel. With ``compress`` they are gzip files, which take
    about a tenth of the space. A dataset that has landed before is an error unless
    ``replace`` is set: then readers move on to the new export in one step, as
    soon as it is complete. Earlier exports are kept. The returned folder holds
    the files and a note of how many rows they have and whether any value
    holds a line break.
    """
    spark, path = df.sparkSession, dataset_folder(root, name)
    if not replace and path_exists(spark, path):
        raise FileExistsError(f"{name} has already landed in {path}")
    folder, seen = new_version_path(path), Observation()
    held = [F.coalesce(F.contains(F.col(f"`{c}`").cast("string"), F.lit(end)), F.lit(False)) for c in df.columns for end in "\n\r"]
    breaks = reduce(lambda a, b: a | b, held)
    counted = df.observe(seen, F.count(F.lit(1)).alias("rows"), F.coalesce(F.max(breaks), F.lit(False)).alias("line_breaks"))
    counted.write.options(**WRITE_OPTIONS, **(COMPRESSED if compress else {})).mode("errorifexists").csv(folder)
    write_text(spark, f"{folder}/{RECORD}", json.dumps({"columns": df.columns, **seen.get}))
    return folder
