"""Extract the main text of web pages from flat blocks of text.

A page becomes a list of blocks.  Each is described by its own and its
neighbours' word count and link density, and by what kind of element holds it;
a decision tree trained on a small labelled table says which blocks are text.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmflow.llm.texts import KEPT, map_texts
from crmflow.session import read_table

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "article", "extra")
#: Blocks labelled by hand, a row each: FEATURES, then 1 for main text.  "links" is the share of words in links,
#: "article" 1 inside an article, -1 outside the article of a page that has one and 0 on pages without one, and
#: "extra" 1 in menus, page headers, footers, adverts, forms, comments and the like.
LABELLED_BLOCKS = """
 6 0.0   0 0.0  80 0.0  1 0  1
80 0.0   6 0.0  95 0.0  1 0  1
95 0.1  80 0.0   1 0.0  1 0  1
 1 0.0  95 0.1  12 0.0  1 0  1
12 0.0   1 0.0   0 0.0  1 0  1
 4 1.0  40 0.0  60 0.0  1 0  1
 9 0.6  30 0.1   3 1.0  1 0  1
 2 0.0   1 0.0   1 0.0  1 0  1
 1 0.0   0 0.0   0 0.0  1 0  1
 8 0.0  60 0.0   0 0.0  1 0  1
 3 1.0  50 0.0   0 0.0  1 0  1
 6 0.0   9 0.0   2 1.0  1 0  1
 2 0.0   3 1.0   2 1.0  1 0  1
 4 0.0   1 1.0   5 1.0  1 0  1
 3 0.0   6 1.0   4 1.0  1 0  1
 1 0.0   2 1.0   3 1.0  1 0  1
 9 1.0   2 1.0   3 1.0  1 0  1
45 1.0   3 0.0  20 0.0  1 0  1
 2 1.0  60 0.0  40 0.0  1 0  1
 7 0.8   9 1.0   0 0.0  1 0  1
12 1.0   8 0.0   9 1.0  1 0  1
 3 1.0   7 0.9   8 0.2  1 0  1
11 1.0   1 1.0   1 1.0  1 0  1
 2 0.5   7 0.0   1 1.0  1 0  1
 2 0.0   3 0.0   0 0.0  1 0  1
 5 1.0   2 1.0   0 0.0  1 0  1
 3 1.0   4 1.0   2 1.0  1 0  1
25 0.9   0 0.0   3 1.0  1 0  1
 7 0.0   2 1.0   5 1.0  1 0  1
 4 0.7   9 0.8  50 0.0  1 0  1
 1 1.0   0 0.0   1 1.0  1 1  0
12 0.0  60 0.0  25 0.0  1 1  0
70 0.0  90 0.0   4 0.0  1 1  0
 3 0.5  12 0.0   0 0.0  1 1  0
 1 1.0   0 0.0   1 1.0 -1 1  0
 8 0.0   1 1.0   6 0.0 -1 1  0
45 0.0  12 0.0   0 0.0 -1 1  0
 9 0.1  12 0.0   0 0.0 -1 1  0
 5 0.0   0 0.0  10 0.0 -1 0  0
30 0.0  75 0.0   0 0.0 -1 0  0
60 0.1   2 1.0   8 0.0 -1 0  0
80 0.0  70 0.0  90 0.0 -1 0  0
25 0.0   5 0.0  40 0.0 -1 0  0
 2 1.0   2 1.0   2 1.0 -1 0  0
 1 1.0   0 0.0   1 1.0  0 1  0
40 0.0  50 0.0  30 0.0  0 1  0
 7 0.0  60 0.0   0 0.0  0 1  0
22 0.2   3 1.0   9 0.0  0 1  0
 2 1.0   2 1.0   2 1.0  0 0  0
 3 1.0   0 0.0   4 1.0  0 0  0
12 0.9   3 1.0  40 0.0  0 0  0
25 0.8  30 0.0   5 1.0  0 0  0
 1 1.0  60 0.0   0 0.0  0 0  0
40 1.0   9 0.0   7 0.0  0 0  0
 8 0.7   6 0.0  11 0.0  0 0  0
 4 0.0   2 1.0   3 1.0  0 0  0
 2 0.0   5 1.0   4 1.0  0 0  0
 1 0.0   1 1.0   1 1.0  0 0  0
 3 0.0   1 1.0   2 1.0  0 0  0
 4 0.0   6 1.0   9 1.0  0 0  0
 7 0.0   2 1.0   3 1.0  0 0  1
 3 0.0   2 1.0  45 0.0  0 0  1
 4 0.0  50 0.0   2 1.0  0 0  1
 2 0.0   3 0.2   4 1.0  0 0  1
 5 0.0   3 1.0   2 0.5  0 0  1
 6 0.0   4 0.0   0 0.0  0 0  1
 3 0.0   0 0.0   2 1.0  0 0  1
 8 0.0   9 0.0   7 0.0  0 0  1
 2 0.0   3 0.0   2 0.0  0 0  1
 1 0.0   1 0.0   1 0.0  0 0  1
 4 0.3   5 0.0   6 0.2  0 0  1
 5 0.4  12 0.0   0 0.0  0 0  1
 3 0.0  40 0.0   3 1.0  0 0  1
 7 0.0   2 1.0  70 0.0  0 0  1
 5 0.0  45 0.0  65 0.0  0 0  1
 2 0.0  60 0.0  30 0.0  0 0  1
70 0.0   7 0.0  85 0.0  0 0  1
85 0.1  70 0.0   5 0.0  0 0  1
18 0.0   2 1.0   3 1.0  0 0  1
30 0.2   5 0.0  40 0.1  0 0  1
22 0.0  40 0.0   0 0.0  0 0  1
45 0.0   2 1.0  30 0.0  0 0  1
60 0.1   2 1.0   8 0.0  0 0  1
90 0.0   0 0.0  50 0.0  0 0  1
99 0.0   0 0.0   0 0.0  0 0  1
50 0.0   4 0.0   3 0.5  0 0  1
"""

#: Elements that run on inside a block; every other tag ends one.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
EXTRA = frozenset("nav footer aside form menu button select dialog".split())
#: Words in class names, ids and roles that mark an element as no part of the text.
EXTRA_NAMES = frozenset("ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
                        "contentinfo cookie cookies consent disqus footer form login menu modal nav navbar navigation newsletter notice "
                        "pagination popup promo promoted related replies search share sharing sidebar signup social sponsor sponsored "
                        "subscribe toolbar widget".split())
HEADER_NAMES = frozenset(("header", "masthead"))
#: Words that say nothing about what an element holds.  A name with any other word, such as share-price, names something else.
NEUTRAL_NAMES = frozenset("area article articles bar block blocks bottom box column container entry global inner item items left link links list "
                          "main module outer page panel post posts primary right row secondary section site sub top wrap wrapper".split())
#: Characters of scripts that put no space between words; each counts as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORDS = re.compile(rf"[{UNSPACED}]|[^\s{UNSPACED}]+")
#: A line that names the page's owner belongs to the footer, whatever holds it; "(c)" after "(b)" is a list item, and
#: prose can begin with the word copyright and a year.
OWNER_LINE = re.compile(r"(?:[Cc]opyright |COPYRIGHT )?(?:©|\([Cc]\))|(?:[Cc]opyright|COPYRIGHT) \d{4}(?:\s?[-–,]\s?\d{4})*(?:,? (?:by )?[A-Z]|\W*\Z)")
HIDDEN = "script|style|title|textarea|template|noscript|svg|math|iframe|object|canvas|audio|video"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<hidden>{HIDDEN})\b[^>]*(?:(?<=/)>|>.*?(?:</(?P=hidden)\s*>|\Z))"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?a-z][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: A name such as "has-sidebar" tells what stands beside or inside an element, not what the element is.
BESIDE = re.compile(r"(?:has|with|without|no)[-_]")
LETTERS = re.compile("[a-z]+")
#: Elements that are never wrapped around the page's text.  A form can be, and so can any element with one of EXTRA_NAMES.
NEVER_AROUND_TEXT = EXTRA - {"form"}
#: How surely an element is extra: by its name, where no article came before; by its name, after an article, as comments
#: and related articles are; by what it is.  An article ends the first state, the main element the first two.
NAMED, NAMED_AFTER_ARTICLE, CERTAIN = 1, 2, 3


def name_parts(attributes: str) -> set[str]:
    """The words of those names that consist of extra, header and neutral words only."""
    parts: set[str] = set()
    for found in NAMES.findall(attributes):
        for name in "".join(found).lower().split():
            words = set(LETTERS.findall(name))
            if not BESIDE.match(name) and words <= EXTRA_NAMES | HEADER_NAMES | NEUTRAL_NAMES:
                parts |= words
    return parts


def is_extra(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds something else than the page's text."""
    if tag in EXTRA or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "main", "article"):
        return False
    parts = name_parts(attributes)
    return not parts.isdisjoint(EXTRA_NAMES) or not in_article and not parts.isdisjoint(HEADER_NAMES)


def count_words(text: str) -> int:
    return len(text.split()) if text.isascii() else len(WORDS.findall(text))


def blocks_of(html: str, wrappers: frozenset[int] = frozenset()) -> list[tuple[str, int, int, int, int]]:
    """Blocks in page order: text, words, words in links, and ``article`` and ``extra`` as in ``FEATURES``.

    An element that seems extra but holds most of the page, with little text
    before it, is wrapped around the text, as a form often is.  Such elements
    are ``wrappers``, by where they begin, when the page is read again.
    """
    blocks, pieces, open_ = [], [], []  # open_: tag, and the state before it
    article = link = False
    at, extra, seen_article, after_article = 0, 0, False, False
    holder, held = None, {}  # the element that made the state extra, and the unlinked words before and in each such element
    total = 0

    def close():
        nonlocal total
        text = " ".join("".join(p for p, _ in pieces).split())
        if text:
            linked = count_words("".join(p if in_link else " " for p, in_link in pieces))
            n = count_words(text)
            owner = (not article and OWNER_LINE.match(text)
                     and not (blocks and blocks[-1][0].lower().startswith("(b)")))
            blocks.append((text, n, linked, article, CERTAIN if owner else extra))
            total += n - linked
            if extra == NAMED:
                before, inside = held.get(holder, (total - n + linked, 0))
                held[holder] = before, inside + n - linked
        pieces.clear()

    for found in MARKUP.finditer(html):
        if found.start() > at:
            pieces.append((unescape(html[at : found.start()]), link))
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            link = not found["end"]
        if tag in INLINE and tag != "span":
            continue
        if tag not in INLINE:
            close()
        if tag in VOID or found["attributes"].endswith("/") and tag != "p":
            continue
        if not found["end"]:
            if tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option", "html", "head", "body"):
                continue  # often left open; they say nothing about what they hold
            level = CERTAIN if tag in NEVER_AROUND_TEXT else NAMED_AFTER_ARTICLE if after_article else NAMED
            starts_extra = level > extra and found.start() not in wrappers and is_extra(tag, found["attributes"], article)
            open_.append((tag, article, extra))
            if tag == "span" and not starts_extra:
                continue
            if starts_extra:
                close()
                extra, holder = level, found.start()
            elif tag == "main" and extra < CERTAIN or tag == "article" and extra == NAMED and "comment" not in name_parts(found["attributes"]):
                extra = 0  # what seemed extra is wrapped around the text
            article = article or tag in ("article", "main")
            seen_article |= article and not extra
            after_article |= tag == "article" and not extra
        elif any(o[0] == tag for o in open_):
            while open_:
                name, before, was_extra = open_.pop()
                if (before, was_extra) != (article, extra):
                    close()
                article, extra = before, was_extra
                if name == tag:
                    break
    if at < len(html):
        pieces.append((unescape(html[at:]), link))
    close()
    around = {begin for begin, (before, inside) in held.items() if 2 * inside > total and 4 * before < inside}
    if around and not seen_article:
        return blocks_of(html, wrappers | around)
    return [(text, n, linked, 1 if a else -1 if seen_article else 0, int(e > 0)) for text, n, linked, a, e in blocks]


def features_of(blocks: list[tuple[str, int, int, int, int]]) -> np.ndarray:
    words = np.array([0, *(b[1] for b in blocks), 0], dtype=float)
    links = np.array([0, *(b[2] for b in blocks), 0], dtype=float) / np.maximum(words, 1)
    return np.column_stack([words[1:-1], links[1:-1], words[:-2], links[:-2], words[2:], links[2:],
                            [b[3] for b in blocks], [b[4] for b in blocks]])


def grow_tree(x: np.ndarray, y: np.ndarray):
    """Decision tree by Gini impurity: a label, or (feature, threshold, tree up to it, tree above it)."""
    best = None
    if 0 < y.sum() < len(y):
        for f in range(x.shape[1]):
            values = np.unique(x[:, f])
            for cut in (values[1:] + values[:-1]) / 2:
                low = x[:, f] <= cut
                impurity = sum(part.sum() * (1 - part.mean()) for part in (y[low], y[~low]))
                if best is None or impurity < best[0] - 1e-9:
                    best = (impurity, f, cut, low)
    if best is None:
        return bool(2 * y.sum() > len(y))
    _, f, cut, low = best
    return f, float(cut), grow_tree(x[low], y[low]), grow_tree(x[~low], y[~low])


def block_tree():
    """The tree that fits ``LABELLED_BLOCKS``."""
    table = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()], dtype=float)
    return grow_tree(table[:, :-1], table[:, -1])


def judge(tree, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(x), tree)
    f, cut, below, above = tree
    return np.where(x[:, f] <= cut, judge(below, x), judge(above, x))


def main_text(html: str | None, tree) -> str:
    """The blocks of main text, one per line."""
    blocks = blocks_of(html or "")
    if not blocks:
        return ""
    return "\n".join(b[0] for b, keep in zip(blocks, judge(tree, features_of(blocks))) if keep)


def extract_main_text(pages: DataFrame, keep: list[str] | None = None, html: str = "html") -> DataFrame:
    """Main text of every page: ``kept`` (the columns ``keep``) and ``text``.

    A null or empty page, and one without main text, gives an empty text.
    """
    tree = block_tree()
    return map_texts(pages, lambda: lambda rows: [[main_text(h, tree) for h in rows.to_pylist()]],
                     [T.StructField("text", T.StringType())], keep or ["page_id"], html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    found = extract_main_text(read_table(spark, tables_dir, "pages", ["page_id", "url", "html"]), ["page_id", "url"])
    return found.select(F.col(f"{KEPT}.page_id").alias("page_id"), F.col(f"{KEPT}.url").alias("url"), "text",
                        F.length("text").cast("long").alias("n_chars"))
