"""A page's markup as a stream of structure tokens and text blocks."""

from __future__ import annotations

import html
import re

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|object)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Tags inside a line of text; they neither end a block nor shape a page.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags without an end tag, and tags whose end tag may be missing.
VOID = frozenset("area base br col embed hr img input link meta source track".split())
OPEN_ENDED = frozenset("p li dt dd tr td th option thead tbody tfoot".split())
#: Elements, and words in class, id or role, that mark what is not the main text.
ASIDE_TAGS = frozenset("nav header footer aside form button select menu dialog head".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
    "cookies discussion disqus footer form header menu modal nav navbar navigation newsletter notice popup promo promoted related "
    "replies respond search share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)
MAIN_TAGS = frozenset(["article", "main"])
#: Elements that hold a page or its main text, whatever their class says.
FRAME_TAGS = MAIN_TAGS | {"html", "body"}
#: A form with this part of the text that is left is the page itself.
FORM_SHARE = 0.9


def _set_aside(tag: str, names: list[str], within_main: bool) -> bool:
    if tag in FRAME_TAGS:
        return False
    words = {part for name in names for part in re.split(r"[^a-z]+", name.lower())}
    if tag == "header" and within_main:  # the heading of an article belongs to it
        return bool(words & (ASIDE_NAMES - {"header"}))
    return tag in ASIDE_TAGS - {"form"} or bool(words & (ASIDE_NAMES - {"form"}))


def _is_form(tag: str, names: list[str]) -> bool:
    return tag not in FRAME_TAGS and (tag == "form" or any("form" in re.split(r"[^a-z]+", name.lower()) for name in names))


def _without_forms(blocks: list[tuple[str, bool, bool, bool]]) -> list[tuple[str, bool, bool]]:
    """Blocks (text, set aside, within the main element, in a form) with forms set aside, unless they hold nearly all text."""
    any_main = any(main for _, _, main, _ in blocks)
    left = [(len(text), form) for text, aside, main, form in blocks if not aside and (main or not any_main)]
    is_page = sum(n for n, form in left if form) >= FORM_SHARE * sum(n for n, _ in left)
    return [(text, aside or (form and not is_page), main) for text, aside, main, form in blocks]


def page_blocks(page: str) -> tuple[list[str], list[tuple[str, bool, bool]]]:
    """Structure tokens of a page, ``#`` for each text block, and the blocks as (text, set aside, within the main element)."""
    shape: list[str] = []
    blocks: list[tuple[str, bool, bool, bool]] = []
    stack: list[tuple[str, bool, bool, bool]] = []  # tag, set aside, main, in a form
    held: list[str] = []

    def close_block() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            shape.append("#")
            blocks.append((text, *(stack[-1][1:] if stack else (False, False, False))))

    done = 0
    for found in _TOKEN.finditer(page):
        held.append(page[done : found.start()])
        done = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        names = [a or b or c for a, b, c in _NAMES.findall(found["attributes"])]
        aside, main, form = stack[-1][1:] if stack else (False, False, False)
        if tag in INLINE and not (names and not found["end"] and (_set_aside(tag, names, main) or _is_form(tag, names))) and not any(t == tag for t, *_ in stack[-1:]):
            continue
        close_block()
        if found["end"]:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if at is not None:
                del stack[at:]
                if tag not in OPEN_ENDED:
                    shape.append("/" + tag)
        elif tag not in VOID:
            if tag in OPEN_ENDED and stack and stack[-1][0] == tag:
                stack.pop()
                aside, main, form = stack[-1][1:] if stack else (False, False, False)
            if tag in MAIN_TAGS:  # what holds the main text is no form, and no box beside it
                aside, form = aside and tag != "main", False
            stack.append((tag, aside or _set_aside(tag, names, main), main or tag in MAIN_TAGS, form or _is_form(tag, names)))
            shape.append(".".join([tag, *sorted(set(" ".join(names).split()))]))
    held.append(page[done:])
    close_block()
    return shape, _without_forms(blocks)
