"""Main text of web pages through wrappers inferred for each host.

A wrapper is a regular expression without unions over a page's tokens. It
starts as the first page and is aligned with one page after another: texts
that differ become slots, tokens that only some pages have become optional,
and adjacent equal groups become one repeated group. Texts that never differ
are the host's template and not part of any article. Wrappers of parts of a
host merge by the same alignment, so no task sees all pages of a large host.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.markup import page_blocks
from lodgeflow.llm.storage import stored

#: Pages that share more than this part of the shorter one's text are copies of one article.
COPY_SHARE = 0.5
#: Tokens in a repeated group at most.
LONGEST_GROUP = 12
#: Parts in which the wrappers of one host are merged first.
MERGED_PARTS = 32
#: Template texts up to this size are sent to every task; more are joined by host.
BROADCAST_BYTES = 8 << 20

Key = str | tuple


@dataclass
class Wrapper:
    """Tokens in order (a tuple is a repeated group), the fixed text of each text token (None: a slot), which are optional.

    ``sample`` has the texts of one page, and ``several`` tells whether the
    pages hold different articles, not just copies of one.
    """

    keys: tuple[Key, ...]
    fixed: tuple[str | None, ...]
    optional: tuple[bool, ...]
    sample: frozenset[str] = field(default_factory=frozenset)
    several: bool = False


def fold(keys: list[Key], owned: list[list[int]], groups: frozenset[tuple] = frozenset()) -> tuple[list[Key], list[list[int]]]:
    """Adjacent equal groups, and single copies of known ``groups``, as one repeated group each; ``owned`` follows along."""
    sizes = sorted({len(g) for g in groups} | set(range(1, LONGEST_GROUP + 1)))
    for size in sizes:
        out: list[Key] = []
        kept: list[list[int]] = []
        i = 0
        while i < len(keys):
            group = tuple(keys[i : i + size])
            copies = 1
            while len(group) == size and tuple(keys[i + copies * size : i + (copies + 1) * size]) == group:
                copies += 1
            if len(group) == size and "#" in group and (copies > 1 or group in groups):
                taken = [x for part in owned[i : i + copies * size] for x in part]
                if out and out[-1] == group:
                    kept[-1] = kept[-1] + taken
                else:
                    out.append(group)
                    kept.append(taken)
                i += copies * size
            else:
                if out and isinstance(keys[i], tuple) and out[-1] == keys[i]:
                    kept[-1] = kept[-1] + owned[i]
                else:
                    out.append(keys[i])
                    kept.append(owned[i])
                i += 1
        keys, owned = out, kept
    return keys, owned


def first_wrapper(shape: list[str], texts: list[str]) -> Wrapper:
    """The wrapper of a single page."""
    number = iter(range(len(texts)))
    keys, owned = fold(list(shape), [[next(number)] if token == "#" else [] for token in shape])
    return Wrapper(tuple(keys), tuple(texts[o[0]] if k == "#" else None for k, o in zip(keys, owned)), (False,) * len(keys), frozenset(texts))


def _copies(a: frozenset[str], b: frozenset[str]) -> bool:
    """Whether two pages' texts are mostly the same; a page without text is a copy of any."""
    size = lambda texts: sum(map(len, texts))
    return size(a & b) > COPY_SHARE * min(size(a), size(b)) or not size(a) or not size(b)


def _regrouped(w: Wrapper, groups: frozenset[tuple]) -> Wrapper:
    keys, owned = fold(list(w.keys), [[i] for i in range(len(w.keys))], groups)
    return Wrapper(tuple(keys), tuple(w.fixed[o[0]] if len(o) == 1 else None for o in owned), tuple(all(w.optional[i] for i in o) for o in owned), w.sample, w.several)


def merged(a: Wrapper, b: Wrapper) -> Wrapper:
    """The wrapper that fits all pages of both."""
    if a.keys != b.keys:
        groups = frozenset(k for k in a.keys + b.keys if isinstance(k, tuple))
        a, b = _regrouped(a, groups), _regrouped(b, groups)
    keys, fixed, optional = [], [], []
    steps = [("equal", 0, len(a.keys), 0, len(b.keys))] if a.keys == b.keys else SequenceMatcher(None, a.keys, b.keys, autojunk=False).get_opcodes()
    for step, a1, a2, b1, b2 in steps:
        if step == "equal":
            keys += a.keys[a1:a2]
            fixed += [x if x == y else None for x, y in zip(a.fixed[a1:a2], b.fixed[b1:b2])]
            optional += [x or y for x, y in zip(a.optional[a1:a2], b.optional[b1:b2])]
        else:
            keys += a.keys[a1:a2] + b.keys[b1:b2]
            fixed += a.fixed[a1:a2] + b.fixed[b1:b2]
            optional += [True] * (a2 - a1 + b2 - b1)
    several = a.several or b.several or not _copies(a.sample, b.sample)
    return Wrapper(tuple(keys), tuple(fixed), tuple(optional), frozenset() if several else max(a.sample, b.sample, key=len), several)


def template_texts(w: Wrapper) -> frozenset[str]:
    """Texts that all pages of the wrapper share, if these hold two different articles at least.

    Copies of one article tell nothing about what belongs to it.
    """
    if not w.several:
        return frozenset()
    return frozenset(text for text, optional in zip(w.fixed, w.optional) if text and not optional)


def main_text(page: str, template: frozenset[str] = frozenset()) -> str:
    """The page's article: blocks of its main element (of the whole page without one) that are neither set aside nor template."""
    _, blocks = page_blocks(page)
    within = [(text, aside) for text, aside, main in blocks if main] or [(text, aside) for text, aside, _ in blocks]
    return " ".join(text for text, aside in within if not aside and text not in template)


def _combined(wrappers: Iterator[Wrapper]) -> Wrapper:
    total = next(wrappers)
    for other in wrappers:
        total = merged(total, other)
    return total


def host_wrappers(pages: DataFrame) -> DataFrame:
    """One pickled wrapper per host, from all pages of the table."""

    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found: dict[str, Wrapper] = {}
            for host, page in zip(pdf["host"], pdf["html"]):
                shape, blocks = page_blocks(page)
                own = first_wrapper(shape, ["" if aside else text for text, aside, _ in blocks])
                found[host] = merged(found[host], own) if host in found else own
            yield pd.DataFrame({"host": list(found), "wrapper": [pickle.dumps(w) for w in found.values()]})

    def join(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [pdf["host"].iloc[0]], "wrapper": [pickle.dumps(_combined(map(pickle.loads, pdf["wrapper"])))]})

    partial = pages.filter("html is not null").select("host", "html").mapInPandas(infer, "host string, wrapper binary")
    parts = partial.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(MERGED_PARTS))).applyInPandas(join, "host string, wrapper binary")
    return parts.groupBy("host").applyInPandas(join, "host string, wrapper binary")


def with_host(pages: DataFrame) -> DataFrame:
    """``pages`` with the lower-case host of the url; pages without one share the host ''."""
    return pages.withColumn("host", F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://([^/?#]*)", 1)))


def extracted_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    ``text`` is the article with references decoded and white space reduced
    to single spaces; it is empty for a NULL or empty page and for one
    without an article. Repeated rows stay; other columns are ignored.
    """
    hosted = with_host(pages.select("page_id", "url", "html"))
    texts = F.udf(lambda w: sorted(template_texts(pickle.loads(w))), "array<string>")
    templates = stored(host_wrappers(hosted).select("host", texts("wrapper").alias("template")), "templates").filter(F.size("template") > 0)
    size = templates.agg(F.sum(F.length(F.concat_ws("", "template")) + F.length("host") + 100)).first()[0] or 0
    known = F.broadcast(templates) if size <= BROADCAST_BYTES else templates
    article = F.pandas_udf(
        lambda pages, fixed: pd.Series([main_text(h or "", frozenset(t if t is not None else ())) for h, t in zip(pages, fixed)], dtype="object"), "string"
    )
    found = hosted.join(known, "host", "left").select("page_id", "url", article("html", "template").alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
