"""Personal data replaced by keyed surrogates of the same type and format.

Every different value gets one surrogate, wherever it stands, so references
to the same person or account stay linked. The surrogate follows from a
secret key and the value. Where two values would share one, or where one
equals a value that occurs in the texts, the later value tries again until
all surrogates differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.columns import Shielded
from lodgeflow.llm.storage import stored

TITLES_FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mlle", "Señora", "Señorita", "Sra", "Srta", "Signora", "Госпожа", "Κυρία")
TITLES_MALE = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Signor", "Господин", "Κύριος")
FIRST_FEMALE = "Anna Clara Dora Elena Flora Greta Hanna Ida Julia Karla Lena Maria Nora Olga Paula Rita Sara Tina Vera Zita".split()
FIRST_MALE = "Adam Boris Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leo Martin Nils Oskar Paul Robert Simon Tom Victor".split()
SYLLABLES = "ba be bo da de do fa fi ga go ka ke ko la le li lo ma me mi mo na ne no pa pe po ra re ri ro sa se so ta te ti to va vi vo".split()
#: Latin letters of surrogate names, and the letters that stand for them in other scripts.
LATIN, CYRILLIC, GREEK = "abcdefghijklmnoprstuvxz", "абкдефгхийклмнопрстувкз", "αβκδεφγχιικλμνοπρστυβξζ"
#: What stands for other characters of secrets: the first class that fits counts. Letters of further scripts become Latin ones.
OTHER_CHARACTERS = {
    r"[\p{IsCyrillic}&&\p{Lu}]": "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ", r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"[\p{IsGreek}&&\p{Lu}]": "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ", r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
    r"\p{Lu}": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", r"[\p{L}\p{M}]": "abcdefghijklmnopqrstuvwxyz", r"\p{N}": "0123456789", "(?s).": "!#$%&*+?@^~",
}

_NAME = r"\p{Lu}[\p{Ll}\p{M}]+(?:-\p{Lu}[\p{Ll}\p{M}]+)?"
#: A value's type, and how it looks; where several fit, the first counts.
PATTERNS = {
    "email": r"[\w.%+-]++@[\w-]+(?:\.[\w-]+)+",
    "secret": r"(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{30,}|sk-[A-Za-z0-9_-]{20,})"
              r"|(?<=[=:][ \"']{0,3})(?<=(?i:password|passwd|pwd|secret|token|api_key|apikey) {0,2}[=:] {0,2}[\"']?)[^\s\"'=:]{6,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![\w+])\d(?:[ -]?\d){12,18}(?!\w)",
    "phone": r"(?<!\w)(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,5}(?:[ .-]?\d{2,5}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "name": rf"(?<!\p{{L}})(?:{'|'.join(TITLES_FEMALE + TITLES_MALE)})\.? {_NAME}(?: {_NAME})?",
}
ANY = r"(?<![\p{L}\p{N}_])(?:" + "|".join(f"(?:{p})" for p in PATTERNS.values()) + ")"


def kind_of(value: Column) -> Column:
    """The type of a value that ``ANY`` found."""
    kind = F.when(value.rlike(r"^[^@\s]+@"), "email")
    for name in ("ip", "ssn", "iban", "card", "phone", "name"):
        kind = kind.when(value.rlike(rf"^(?:{PATTERNS[name]})$"), name)
    return kind.otherwise("secret")


def _pick(digest: Column, i: Column, choices: list[str]) -> Column:
    return F.element_at(F.array(*map(F.lit, choices)), (F.pmod(F.xxhash64(digest, i), F.lit(len(choices))) + 1).cast("int"))


def _same_format(value: Column, digest: Column, all_new: Column) -> Column:
    """Digits for digits, small letters for small, capitals for capitals; all else stays, or is drawn from its own class where ``all_new``.

    ``-``, ``_``, ``.`` and ``/`` shape a value and always stay.
    """
    def change(char: Column, i: Column) -> Column:
        draw = lambda letters: F.substr(F.lit(letters), (F.pmod(F.xxhash64(digest, i), F.lit(len(letters))) + 1).cast("int"), F.lit(1))
        new = (F.when(char.between("0", "9"), draw("0123456789")).when(char.between("a", "z"), draw("abcdefghijklmnopqrstuvwxyz"))
               .when(char.between("A", "Z"), draw("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).when(~all_new | char.isin("-", "_", ".", "/"), char))
        for kind, letters in OTHER_CHARACTERS.items():
            new = new.when(char.rlike(kind), draw(letters))
        return new.otherwise(char)
    return F.array_join(F.transform(F.split(value, ""), change), "")


def _checked_card(number: Column) -> Column:
    """The number with its last digit set so that the card checksum holds."""
    digits = F.reverse(F.regexp_replace(F.expr("substring({0}, 1, length({0}) - 1)".format("drawn")), r"\D", ""))
    double = lambda d, i: F.when(i % 2 == 0, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)
    total = F.aggregate(F.transform(F.split(digits, ""), lambda c, i: double(c.cast("int"), i)), F.lit(0), lambda a, x: a + x)
    return F.concat(F.expr("substring(drawn, 1, length(drawn) - 1)"), F.pmod(-total, F.lit(10)).cast("string"))


def with_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``values`` (value, kind, attempt) with a ``surrogate`` that follows from the key and these columns."""
    value, more = F.col("value"), F.col("attempt")
    digest = F.sha2(F.concat_ws("\x00", F.lit(key), "kind", "value", more.cast("string")), 256)
    syllables = lambda count, salt: F.array_join(F.transform(F.sequence(F.lit(1), count), lambda i: _pick(F.col("digest"), i + salt, SYLLABLES)), "")
    drawn = values.withColumn("digest", digest).withColumn("drawn", _same_format(value, F.col("digest"), F.col("kind") == "secret"))
    octet = lambda i: (F.pmod(F.xxhash64("digest", F.lit(i)), F.lit(254)) + 1).cast("string")
    title = F.regexp_extract(value, r"^(\S+) ", 1)
    female = F.regexp_replace(title, r"\.$", "").isin(*TITLES_FEMALE)
    first = F.when(female, _pick(F.col("digest"), F.lit(0), FIRST_FEMALE)).otherwise(_pick(F.col("digest"), F.lit(0), FIRST_MALE))
    last = F.initcap(syllables(3 + more, 100))
    latin = F.when(F.size(F.split(value, " ")) > 2, F.concat_ws(" ", first, last)).otherwise(last)
    other = lambda letters: F.translate(latin, LATIN + LATIN.upper(), letters + letters.upper())
    name = F.when(value.rlike(r"\p{IsCyrillic}"), other(CYRILLIC)).when(value.rlike(r"\p{IsGreek}"), other(GREEK)).otherwise(latin)
    longer = F.when(more > 0, syllables(more, 200)).otherwise("")  # few values fit a short format, so a retry adds to it
    local = F.concat(F.substring_index("drawn", "@", 1), longer)
    domain = F.concat(F.lit("@mail."), syllables(F.lit(2), 300), F.lit(".example"))
    return drawn.withColumn(
        "surrogate",
        F.when(F.col("kind") == "email", F.concat(local, domain)).when(F.col("kind") == "ip", F.concat_ws(".", *map(octet, range(4))))
        .when(F.col("kind") == "card", _checked_card(F.col("drawn"))).when(F.col("kind") == "name", F.concat_ws(" ", title, name))
        .when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), F.expr("substring(drawn, 5)"), F.when(F.col("kind") == "secret", longer).otherwise("")))
        .when(F.col("kind") == "secret", F.concat("drawn", longer))
        .when(value.startswith("+"), F.concat(F.regexp_extract(value, r"^(\+\d{1,3})(?=\D)|^\+", 0), F.expr("substring(drawn, length(regexp_extract(value, '^([+][0-9]{1,3})(?=[^0-9])|^[+]', 0)) + 1)")))
        .otherwise(F.col("drawn")),
    ).drop("digest", "drawn")


def distinct_surrogates(values: DataFrame, key: str) -> DataFrame:
    """value and surrogate for all rows of ``values`` (value, kind): no surrogate twice, and none that is itself a value."""
    settled = stored(with_surrogates(values.withColumn("attempt", F.lit(0)), key), "surrogates")
    while True:
        holders = settled.groupBy("surrogate").agg(F.min("value").alias("holder"), F.count("*").alias("n"))
        taken = settled.select(F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        clashes = holders.join(taken, "surrogate", "left").filter("n > 1 or real").select("surrogate", F.when(F.col("real"), None).otherwise(F.col("holder")).alias("holder"))
        again = settled.join(clashes, "surrogate").filter(~F.col("value").eqNullSafe(F.col("holder"))).select("value")
        if again.isEmpty():
            return settled.select("value", "surrogate")
        retried = settled.join(again.withColumn("retry", F.lit(1)), "value", "left").select("value", "kind", (F.col("attempt") + F.coalesce("retry", F.lit(0))).alias("attempt"))
        settled = stored(with_surrogates(retried, key), "surrogates")


def pseudonymized(docs: DataFrame, key: str) -> DataFrame:
    """All rows and columns of ``docs``, personal data in ``text`` replaced, with ``n_replaced``.

    ``n_replaced`` counts the values replaced in the text (a column of that
    name is replaced). Texts without any, empty and NULL texts stay as they
    are. The same key gives the same surrogates as long as no clash differs.
    """
    own = Shielded(docs.drop("n_replaced"))
    docs = own.table.withColumn("_found", F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    holding = docs.filter(F.size("_found") > 0).withColumn("_key", F.md5("text"))
    per_text = stored(holding.groupBy("_key").agg(F.first("_found").alias("found")), "found")
    each = per_text.select("_key", F.explode(F.array_distinct("found")).alias("value"))
    mapping = distinct_surrogates(each.select("value").distinct().withColumn("kind", kind_of(F.col("value"))), key)
    maps = each.join(mapping, "value").groupBy("_key").agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("_map"))
    between = F.split("text", ANY, -1)
    filled = F.zip_with("_between", "_found", lambda text, value: F.concat(text, F.coalesce(F.element_at("_map", value), F.lit(""))))
    replaced = holding.join(maps, "_key").withColumn("_between", between).withColumn("text", F.array_join(filled, "")).withColumn("n_replaced", F.size("_found"))
    untouched = docs.filter(F.coalesce(F.size("_found"), F.lit(0)) <= 0).withColumn("n_replaced", F.lit(0))
    return own.restored(untouched, ("n_replaced",)).unionByName(own.restored(replaced, ("n_replaced",)))
