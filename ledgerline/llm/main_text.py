"""Main text of web pages by the maximum-scoring subsequence of words and tags.

A page is read as a sequence of text runs and tags. Words score positive and tags negative, so the contiguous stretch with
the highest total is the article; one linear scan finds it. The weights are learned from labelled pages: those that mark
their own main text with an ``article`` or ``main`` element. A word's weight depends on the kind of element that holds it
(menu, footer, advert, ...), a tag's on its name, each by how much more often it lies inside the main text than outside.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline.llm.storage import read_table, text_batches

# Pages that the weights are learned from, about this many, chosen by a hash of their ids.
TRAINING_PAGES = 2000
# Weight of what no labelled page holds, and the least of words that are known not to belong to an article: an advert
# between two paragraphs must not cut the article in two.
_UNSEEN = -0.2
_RAW = "script|style|noscript|template|textarea|select|svg|iframe|object"
# Attributes of a tag: a quote opens a value only after an equals sign.
_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
# What may stand in a page's head; any other tag ends a head that isn't closed.
_HEAD = "meta|title|link|base|script|style|noscript|template"
_PIECE = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<head\b{_ATTRIBUTES}>(?:<({_RAW}|title)\b{_ATTRIBUTES}>.*?(?:</\2\s*>|\Z)|<!--.*?-->|(?!</head|<(?!/?(?:{_HEAD})\b)[a-z]).)*+(?:</head\s*>)?"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)\b({_ATTRIBUTES})>|<[!?][^>]*>",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Elements that hold no part of an article, and words in class, id or role that say the same of any element.
_ELEMENTS = {"nav": "menu", "menu": "menu", "footer": "footer", "header": "header", "aside": "sidebar", "form": "form",
             "button": "form", "dialog": "notice", "article": "main", "main": "main"}
_NAMES = {
    "comment": r"comments?|replies|reply|respond|disqus",
    "advert": r"ads?|adverts?|advertisement|sponsor(?:ed)?|promo(?:tion)?|banner",
    "menu": r"nav(?:igation|bar)?|menu|breadcrumbs?|pagination|pager|toc",
    "sidebar": r"sidebar|related|widget|complementary|share|sharing|social|recommended",
    "footer": r"footer|copyright|contentinfo",
    "header": r"header|masthead",
    "notice": r"notices?|cookies?|consent|gdpr|alert|popup|modal|overlay|newsletter|subscribe|signup|paywall",
    "form": r"form|search|login",
}
_NAME_KINDS = re.compile("|".join(rf"(?P<{kind}>(?<![a-z])(?:{words})(?![a-z]))" for kind, words in _NAMES.items()), re.I)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


def _kind(name: str, attributes: str) -> str | None:
    """What an element is known to hold: a part of the page outside the article, the main text, or nothing special.

    An article or main element is main text whatever it is called, unless it is a comment.
    """
    names = " ".join(v.strip("\"'") for v in _NAMED.findall(attributes)) if attributes else ""
    if names and name not in ("body", "html") and (found := _NAME_KINDS.search(names)):
        if found.lastgroup == "comment" or _ELEMENTS.get(name) != "main":
            return found.lastgroup
    return _ELEMENTS.get(name)


def _place(kinds: list[str]) -> tuple[str, list[str], int | None]:
    """The innermost of the open kinds, a header counting as part of what it heads, the furniture around that, and how
    much furniture is around the outermost main text, if there is any."""
    at = next((n for n in reversed(range(len(kinds))) if kinds[n] != "header"), 0)
    return kinds[at] if kinds else "plain", [k for k in kinds[:at] if k != "main"], kinds.index("main") if "main" in kinds else None


def pieces(page: str) -> list[tuple[str, str, str, bool]]:
    """The page in order as (``text``, kind, text, inside) and (``tag``, name, ``""`` or ``block``, inside).

    A text's kind is that of the innermost element of a known kind around it, ``main`` inside the main text, else
    ``plain``. An article within more furniture than most of the main text is a comment or a teaser and has the kind of
    that furniture. ``inside`` tells whether a main text is open, be it around furniture. Scripts, styles, comments and
    the page's head are left out.
    """
    found = list(_placed_pieces(page))
    sizes: Counter = Counter()
    for what, _, text, (kind, furniture, _) in found:
        if what == "text" and kind == "main":
            sizes[len(furniture)] += len(text.strip())
    usual = max(sizes, key=sizes.get, default=0)
    out = []
    for what, name, text, (kind, furniture, outer) in found:
        if what == "text":
            name = furniture[-1] if kind == "main" and len(furniture) > usual else kind
        out.append((what, name, text, outer is not None and outer <= usual))
    return out


def _placed_pieces(page: str) -> Iterator[tuple[str, str, str, tuple]]:
    held: list[list] = []  # open elements of a known kind: name, kind, how many of that name are open since
    at = 0
    place = _place([])
    for tag in _PIECE.finditer(page):
        if tag.start() > at:
            yield "text", "", page[at : tag.start()], place
        at = tag.end()
        name = (tag[4] or "").lower()
        if not name:
            continue
        if tag[3]:
            places = [n for n, x in enumerate(held) if x[0] == name]
            if places:
                held[places[-1]][2] -= 1
                if not held[places[-1]][2]:
                    del held[places[-1] :]
        elif name not in _VOID and not tag[5].endswith("/"):
            if name == "p" and held and held[-1][0] == "p":
                held.pop()  # a paragraph ends where the next one begins
            if found := _kind(name, tag[5]):
                held.append([name, found, 1])
            elif same := next((x for x in reversed(held) if x[0] == name), None):
                same[2] += 1
        place = _place([k for _, k, _ in held])
        yield "tag", name, "" if name in _INLINE else "block", place
    if at < len(page):
        yield "text", "", page[at:], place


def count_pieces(page: str) -> Counter:
    """Counts of (``word`` or ``tag``, kind or name, inside the main text) in a page that marks its main text."""
    counts: Counter = Counter()
    found = pieces(page)
    inside = False
    if any(what == "text" and kind == "main" for what, kind, *_ in found):
        for what, kind, text, _ in found:
            if what == "text":
                inside = kind == "main"
                counts["word", kind, inside] += len(text.split())
            else:
                counts["tag", kind, inside] += 1
    return counts


def weights_of(counts: dict[tuple[str, str, bool], int]) -> dict[tuple[str, str], float]:
    """Weights of words by kind and of tags by name: log-odds of lying in the main text, kept within bounds.

    Words of the main text and plain words score 1, other words, which are left out of the result anyway, a little below 0, tags between -2 and -0.1.
    """
    inside = {what: sum(n for (w, _, i), n in counts.items() if w == what and i) + 1 for what in ("word", "tag")}
    outside = {what: sum(n for (w, _, i), n in counts.items() if w == what and not i) + 1 for what in ("word", "tag")}
    weights = {("word", "main"): 1.0, ("word", "plain"): 1.0}
    for what, kind in {(w, k) for w, k, _ in counts}:
        odds = math.log((counts.get((what, kind, True), 0) + 0.5) / inside[what]) - math.log((counts.get((what, kind, False), 0) + 0.5) / outside[what])
        if what == "tag":
            weights[what, kind] = min(-0.1, max(-2.0, odds))
        elif kind not in ("main", "plain"):
            weights[what, kind] = min(0.0, max(_UNSEEN, odds))
    return weights


def main_text(page: str, weights: dict[tuple[str, str], float]) -> str:
    """The text of the best stretch of a page, its blocks joined by single spaces."""
    found = pieces(page)
    marked = any(what == "text" and kind == "main" and text.strip() for what, kind, text, _ in found)
    best, total, first, span = 0.0, 0.0, 0, (0, 0)
    for n, (what, kind, text, inside) in enumerate(found):
        if inside and (what == "tag" or kind != "main"):
            pass  # nothing in a marked main text can cut it
        elif what == "tag":
            total += weights.get((what, kind), _UNSEEN)
        elif kind == "plain" and marked:
            total -= len(text.split())
        else:
            total += weights.get(("word", kind), _UNSEEN) * len(text.split())
        if total <= 0:
            total, first = 0.0, n + 1
        elif total > best:
            best, span = total, (first, n + 1)
    kept = []
    for what, kind, text, _ in found[slice(*span)]:
        if what == "tag":
            kept.append(" " if text else "")
        elif kind == "main" or kind == "plain" and not marked:
            kept.append(html.unescape(text))
    return " ".join("".join(kept).split())


def learned_weights(pages: DataFrame) -> dict[tuple[str, str], float]:
    """Weights from about ``TRAINING_PAGES`` of the pages; those that don't mark their main text teach nothing."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                counts.update(count_pieces(page))
        rows = [{"what": what, "kind": kind, "inside": inside, "n": n} for (what, kind, inside), n in counts.items()]
        yield from pa.Table.from_pylist(rows, schema).to_batches()

    schema = pa.schema({"what": pa.string(), "kind": pa.string(), "inside": pa.bool_(), "n": pa.int64()})
    draw = F.shiftrightunsigned(F.xxhash64("page_id"), 11) * F.lit(2.0**-53)
    sample = pages.where(F.col("html").isNotNull() & (draw < TRAINING_PAGES / max(pages.count(), 1))).select("html")
    counts = sample.mapInArrow(count, "what string, kind string, inside boolean, n long").groupBy("what", "kind", "inside")
    return weights_of({(r["what"], r["kind"], r["inside"]): r["n"] for r in counts.agg(F.sum("n").alias("n")).orderBy(F.desc("n")).limit(500).collect()})


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add column ``text``, the main text of ``html``: empty for a NULL or empty page and where no text scores above its tags."""
    text_batches(pages.sparkSession)
    weights = learned_weights(pages)

    @F.arrow_udf(StringType())
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page, weights) if page else "" for page in column.to_pylist()], pa.string())

    return pages.withColumn("text", extract("html"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length."""
    return with_main_text(read_table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
