"""Benchmark questions in documents, also with other numbers, names or units.

Texts become templates: words in lower case, with typed placeholders for
numbers, names and units. Windows of template tokens are looked up by hash at
every position. Where enough of a question lines up with a document, the values
in the placeholders are compared: a question asked again with new values
replaces each value the same way wherever it stands. Questions that are too
short for a window, or have too few words, must stand in the document as a
whole, where only their numbers may be new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Template tokens in a window.
WINDOW = 8
#: Words that a question's window must have besides placeholders.
LEAST_WORDS = 4
#: Part of a question that must line up with the document.
LEAST_SHARE = 0.4
#: Tokens in a row that count where a question is found in several parts.
LEAST_RUN = 4
#: Tokens in a row with unchanged values that are a leak, whatever their share of the question.
LONG_RUN = 40
#: Question windows up to this number are sent to every task (24 MB); more are joined by hash.
BROADCAST_WINDOWS = 1_000_000

UNITS = ("mm cm m km g kg mg t l ml s ms min h hz kb mb gb tb w kw v a j n pa k c f ft in mi yd lb oz gal mph kmh usd eur gbp "
         "percent dollars dollar euros euro pounds pound meters metres kilometers kilometres miles inches feet grams kilograms liters litres "
         "seconds minutes hours days weeks months years").split()
NAME_MARK = "\x01"
_NAME = r"(?<=[\p{L}\p{N},;:] )(?=\p{Lu}\p{Ll})"
#: Tokens of questions that must stand as they are: signs count too, as in 2 + 2.
_EXACT_TOKEN = r"[\p{L}\p{M}]+|\p{N}+(?:[.,:]\p{N}+)*|[\p{S}%*/-]"
_TOKEN = NAME_MARK + r"?[\p{L}\p{M}]+|\p{N}+(?:[.,:]\p{N}+)*|[%€$£°]"


def raw_tokens(text: Column) -> Column:
    """Words, numbers and unit signs in order; a capitalised word within a sentence carries ``NAME_MARK``."""
    marked = F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), NAME_MARK, " "), _NAME, NAME_MARK)
    return F.regexp_extract_all(marked, F.lit(_TOKEN), F.lit(0))


def template(tokens: Column) -> Column:
    """Lower-case words, and ``#n``, ``#x`` and ``#u`` for numbers, names and units after a number."""
    def typed(token: Column, before: Column) -> Column:
        first = F.substring(token, 1, 1)
        return (
            F.when(first.between("0", "9"), "#n").when(first == NAME_MARK, "#x").when(first.isin("%", "€", "$", "£", "°"), "#u")
            .when(F.substring(before, 1, 1).between("0", "9") & F.lower(token).isin(UNITS), "#u").otherwise(F.lower(token))
        )
    before = F.concat(F.array(F.lit("")), F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0))))
    return F.zip_with(tokens, before, typed)


def exact_tokens(text: Column) -> Column:
    """Lower-case words, numbers and signs in order, without punctuation."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_EXACT_TOKEN), F.lit(0))


def windows(tokens: Column, length: int = WINDOW) -> Column:
    """Position and hash of every window; none for fewer than ``length`` tokens."""
    starts = F.when(F.size(tokens) >= length, F.sequence(F.lit(0), F.size(tokens) - length)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(tokens, i + 1, length)).alias("hash")))


def _sent(sought: DataFrame) -> DataFrame:
    return F.broadcast(sought) if sought.count() <= BROADCAST_WINDOWS else sought


def _with_runs(lined_up: DataFrame) -> DataFrame:
    """``lined_up`` with ``whole`` and ``runs``: all equal tokens at a shift, and those in a row.

    Each has its positions in the item (``at``), ``steady`` where no old value
    stands for two new ones, and ``same`` where all values are unchanged.
    """
    def judged(at: Column) -> Column:
        slots = F.array_distinct(F.transform(
            F.filter(at, lambda i: F.get("item", i).startswith("#")),
            lambda i: F.struct(F.lower(F.get("item_raw", i)).alias("asked"), F.lower(F.get("doc_raw", i + F.col("shift"))).alias("found"))))
        return F.struct(
            at.alias("at"), (F.size(F.array_distinct(F.transform(slots, lambda s: s.asked))) == F.size(slots)).alias("steady"),
            (~F.exists(slots, lambda s: s.asked != s.found)).alias("same"))
    equal = F.filter(F.sequence(F.lit(0), F.size("item") - 1), lambda i: (i + F.col("shift") >= 0) & F.get("item", i).eqNullSafe(F.get("doc", i + F.col("shift"))))
    firsts = F.filter("equal", lambda p, k: (k == 0) | (F.get("equal", k - 1) != p - 1))
    lasts = F.filter("equal", lambda p, k: (k == F.size("equal") - 1) | (F.get("equal", k + 1) != p + 1))
    rows = F.filter(F.zip_with("firsts", "lasts", lambda a, b: F.sequence(a, b)), lambda r: F.size(r) >= LEAST_RUN)
    return (
        lined_up.withColumn("equal", equal).withColumn("firsts", firsts).withColumn("lasts", lasts)
        .withColumn("whole", judged(F.col("equal"))).withColumn("runs", F.transform(rows, judged))
    )


def _asked_again(docs: DataFrame, items: DataFrame, sought: DataFrame) -> DataFrame:
    """Leaks of ``items`` whose windows are ``sought`` (item_id, item_at, hash)."""
    raw = docs.select(text_key(F.col("text")).alias("text_key"), raw_tokens(F.col("text")).alias("raw"))
    hits = (
        raw.select("text_key", template(F.col("raw")).alias("doc"))
        .select("text_key", F.explode(windows(F.col("doc"))).alias("w"))
        .select("text_key", F.col("w.at").alias("at"), F.col("w.hash").alias("hash"))
        .join(_sent(sought), "hash")
        .select("text_key", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    )
    shifts = hits.groupBy("text_key", "item_id").agg(F.collect_set("shift").alias("shifts"))
    texts = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text").join(shifts, "text_key").join(items, "item_id")
    texts = texts.withColumn("doc_raw", raw_tokens(F.col("text"))).withColumn("doc", template(F.col("doc_raw")))
    part = lambda tokens, shift: F.slice(tokens, F.greatest(shift, F.lit(0)) + 1, F.size("item"))
    beside = F.transform("shifts", lambda s: F.struct(F.least(s, F.lit(0)).alias("shift"), part("doc", s).alias("doc"), part("doc_raw", s).alias("doc_raw")))
    # only the stretch beside the item goes on, not the whole text once for every shift
    lined_up = texts.select("doc_id", "text_key", "item_id", "item", "item_raw", F.explode(F.when(F.size("doc") > 0, beside)).alias("beside")).select(
        "doc_id", "text_key", "item_id", "item", "item_raw", "beside.*")
    size = F.size("item")
    covered = lambda keep: F.flatten(F.transform(F.filter("runs", keep), lambda r: r.at))
    parts = _with_runs(lined_up).select(
        "doc_id", "text_key", "item_id", size.alias("size"),
        F.when(F.col("whole.steady"), F.size("whole.at")).otherwise(0).alias("n"), F.when(F.col("whole.same"), F.size("whole.at")).otherwise(0).alias("n_same"),
        covered(lambda r: r.steady).alias("at"), covered(lambda r: r.same).alias("at_same"),
        F.exists("runs", lambda r: r.same & (F.size(r.at) >= LONG_RUN)).alias("long"))
    together = lambda at: F.size(F.array_distinct(F.flatten(F.collect_set(at))))
    found = parts.groupBy("doc_id", "text_key", "item_id", "size").agg(
        F.greatest(F.max("n"), together("at")).alias("n"), F.greatest(F.max("n_same"), together("at_same")).alias("n_same"), F.max("long").alias("long"))
    enough = lambda n: F.col("long") | (F.col(n) / F.col("size") >= LEAST_SHARE)
    return found.filter(enough("n")).select("doc_id", "text_key", "item_id", (F.col("n") / F.col("size")).alias("share"), enough("n_same").alias("same_values"))


def _whole(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Leaks of ``items`` (item_id, exact) that stand in a document as a whole, word for word.

    Numbers may differ where the item has ``LEAST_WORDS`` words besides them;
    a number that occurs twice must have the same new value in both places.
    """
    is_number = lambda t: t.rlike(r"^\p{N}")
    form = lambda tokens: F.transform(tokens, lambda t: F.when(is_number(t), "#n").otherwise(t))
    items = items.withColumn("length", F.least(F.size("exact"), F.lit(WINDOW))).withColumn("form", form(F.col("exact")))
    longest = F.lit(items.agg(F.max(F.size("exact"))).first()[0] or 0)
    lengths = sorted(r.length for r in items.select("length").distinct().collect())
    wordy = F.size(F.filter("exact", lambda t: t.rlike(r"^\p{L}"))) >= LEAST_WORDS
    sought = _sent(items.select("item_id", "exact", "form", wordy.alias("wordy"), F.xxhash64(F.slice("form", F.lit(1), F.col("length"))).alias("hash")))
    texts = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), exact_tokens(F.col("text")).alias("doc")).withColumn("doc_form", form(F.col("doc")))
    starts = F.concat(*[windows(F.col("doc_form"), n) for n in lengths]) if lengths else F.array().cast("array<struct<at:int,hash:bigint>>")
    values = F.array_distinct(F.filter(F.arrays_zip("exact", "there"), lambda v: is_number(v["exact"])))
    steady = F.size(F.array_distinct(F.transform(values, lambda v: v["exact"]))) == F.size(values)
    return (
        texts.select("doc_id", "text_key", F.explode(F.transform(starts, lambda w: F.struct(w["hash"].alias("hash"), F.slice("doc", w["at"] + 1, longest).alias("there")))).alias("w"))
        .select("doc_id", "text_key", "w.*").join(sought, "hash")
        .withColumn("there", F.slice("there", F.lit(1), F.size("exact"))).withColumn("same", F.col("there") == F.col("exact"))
        .filter(F.col("same") | (F.col("wordy") & (form(F.col("there")) == F.col("form")) & steady))
        .groupBy("doc_id", "text_key", "item_id").agg(F.lit(1.0).alias("share"), F.max("same").alias("same_values"))
    )


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, text_key, item_id, share, same_values.

    ``share`` is the part of the item's template found in the document, in one
    stretch or in several; ``same_values`` is false where the item was asked
    with other values. ``LONG_RUN`` unchanged tokens in a row count whatever
    their share. Items without a window of ``LEAST_WORDS`` words are found
    where they stand as a whole, with other numbers at most. NULL and empty
    texts match nothing; very long and repetitive texts are compared like all
    others. Equal documents give one row per doc_id and item. ``text_key`` is
    ``text_key(text)``.
    """
    items = benchmark.select("item_id", exact_tokens(F.col("text")).alias("exact"), raw_tokens(F.col("text")).alias("item_raw"))
    items = items.withColumn("item", template(F.col("item_raw"))).filter(F.size("exact") > 0).distinct()
    words = lambda i: F.size(F.filter(F.slice("item", i + 1, WINDOW), lambda t: ~t.startswith("#")))
    items = items.withColumn("windows", F.filter(windows(F.col("item")), lambda w: words(w["at"]) >= LEAST_WORDS))
    long = items.filter(F.size("windows") > 0)
    sought = long.select("item_id", F.explode("windows").alias("w")).select("item_id", F.col("w.at").alias("item_at"), F.col("w.hash").alias("hash"))
    found = _asked_again(docs, long.select("item_id", "item", "item_raw"), sought)
    short = items.filter(F.size("windows") == 0).select("item_id", "exact")
    return found if short.isEmpty() else found.union(_whole(docs, short))


def text_key(text: Column) -> Column:
    """Tells different texts of one doc_id apart; NULL counts as empty."""
    return F.md5(F.coalesce(text, F.lit("")))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows and columns of ``docs`` whose text holds no benchmark item."""
    leaked = benchmark_leaks(docs, benchmark).select(F.col("text_key").alias("_leaked")).distinct()
    return docs.join(leaked, text_key(docs["text"]) == leaked["_leaked"], "left_anti")
