from hypothesis import given, settings
from hypothesis import strategies as st

from lodgeflow.functions import (
    delete_special_chars,
    is_blank,
    lenient_int_cast,
    lower_text,
    money_to_units,
    normalize_text,
    replace_special_chars,
    strip_currency,
    trim_text,
)

TEXT_CASES = [
    ("Skylit Midtown Castle", "skylit midtown castle"),
    ("  Entire home/apt ", "entire home apt"),
    ("Hell's Kitchen", "hell s kitchen"),
    ("Cozy, sunny & quiet!", "cozy  sunny   quiet"),
    ("José", "jos"),
    ("a\tb\nc", "a b c"),
    ("A😀B", "a b"),
    ("★★★", ""),
    ("", ""),
    (None, None),
]

MONEY_CASES = [
    ("$150.00", 150), ("$99.99", 99), (" $75.50 ", 75), ("-$5.99", -5), ("$0.999", 0), ("$.50", 0),
    ("$12.", 12), ("$+7", 7), ("$2147483647.99", 2147483647), ("$1,250.00", None),
    ("$2147483648.00", None), ("$1e3", None), ("abc", None), ("", None), (None, None), ("$.", None),
    ("-$2147483648.5", -2147483648), ("$-2147483649", None), ("150.00", 150), ("$ 7 ", 7), ("$\t7", None),
]

UNITS_CASES = [
    ("$1,250.00", 1250), ("$99.99", 99), ("150.00", 150), (" $75.50 ", 75), ("-$5.99", 5), ("$12", 0),
    ("", None), (None, None), ("$1e3", None), ("1 250", None), ("\t$15.00\n", 15),
    ("$99999999999999999999.00", None),
]


def _single(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr("s")).collect()]


def test_normalize_text_edge_values(spark):
    got = _single(spark, [i for i, _ in TEXT_CASES], normalize_text)
    assert got == [o for _, o in TEXT_CASES]


def test_trim_keeps_tabs_and_newlines(spark):
    assert _single(spark, ["  Cozy loft ", "a\tb ", "\tx\t", "", None], trim_text) == [
        "Cozy loft", "a\tb", "\tx\t", "", None]


def test_replace_special_chars_counts_code_points(spark):
    assert _single(spark, ["Cozy, sunny & quiet!", "A😀B", None], replace_special_chars) == [
        "Cozy  sunny   quiet ", "A B", None]


def test_lower_text_is_unicode_aware(spark):
    assert _single(spark, ["ŁUKASZ", "Zoë", "ABC", None], lower_text) == ["łukasz", "zoë", "abc", None]


def test_probe_form_keeps_ascii_whitespace(spark):
    got = _single(spark, ["Sunny Loft Near Quay", "Marrow's End", "Cozy, sunny & quiet!", "a\u000bb c", None],
                  delete_special_chars)
    assert got == ["sunny loft near quay", "marrows end", "cozy sunny  quiet", "a\u000bbc", None]


def test_money_cast_edge_values(spark):
    got = _single(spark, [i for i, _ in MONEY_CASES], lambda c: lenient_int_cast(strip_currency(c)))
    assert got == [o for _, o in MONEY_CASES]


def test_strip_currency_keeps_commas_and_spaces(spark):
    assert _single(spark, ["$1,250.00", " $75.50 ", "$$1", "", None], strip_currency) == [
        "1,250.00", " 75.50 ", "1", "", None]


def test_money_to_units_edge_values(spark):
    got = _single(spark, [i for i, _ in UNITS_CASES], money_to_units)
    assert got == [o for _, o in UNITS_CASES]


def test_is_blank_works_on_numbers_and_text(spark):
    df = spark.createDataFrame([("", 1), (" ", None), (None, 0)], "s string, n int")
    assert [tuple(r) for r in df.select(is_blank("s"), is_blank("n")).collect()] == [
        (True, False), (False, True), (True, False)]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=50, max_size=200))
def test_normalize_is_idempotent_and_clean(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    once = df.select(normalize_text("s").alias("s"))
    twice = once.select(normalize_text("s").alias("s"))
    a = [r[0] for r in once.collect()]
    b = [r[0] for r in twice.collect()]
    assert a == b
    for v in a:
        assert all(ch in "abcdefghijklmnopqrstuvwxyz0123456789 " for ch in v)
        assert v == v.strip(" ")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-(2**40), 2**40), st.integers(0, 99)), min_size=20, max_size=100))
def test_money_cast_matches_integer_truncation(spark, amounts):
    texts = [f"{'-' if n < 0 else ''}${abs(n)}.{c:02d}" for n, c in amounts]
    got = _single(spark, texts, lambda c: lenient_int_cast(strip_currency(c)))
    want = [n if -(2**31) <= n < 2**31 else None for n, _ in amounts]
    assert got == want


def test_money_rules_do_not_depend_on_ansi_mode(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert _single(spark, [i for i, _ in MONEY_CASES], lambda c: lenient_int_cast(strip_currency(c))) == [
                o for _, o in MONEY_CASES]
            assert _single(spark, [i for i, _ in UNITS_CASES], money_to_units) == [o for _, o in UNITS_CASES]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
