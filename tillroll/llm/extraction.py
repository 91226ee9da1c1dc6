"""Main text of web pages: the best-scoring run of words and tags.

A page is a sequence of words, which score positive, and tags, which score negative by how
rarely pages have them inside their article; the weights are learned from pages that mark
their article.  One linear scan finds the contiguous run with the highest sum.  Text of
elements that are never article text, such as menus or forms, counts as nothing, as do the tags
in them, so a run goes on behind them.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pages with a marked article that weights are learned from at most.
TRAINING_PAGES = 1000

PART = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|<[!?][^>]*>"
    r"|<(script|style|noscript|template|title|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>"
    r"|([^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
#: Elements that hold no article text.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
#: Words in a class, id or role that mark an element as no article text.
ASIDE_NAME = re.compile(
    r"(?:class|id|role)\s*=\s*[\"']?[^\"'>]*?(?<![a-z])(?<!\bno-)(?<!\bhas-)(?<!\bwith-)(?<!\bwithout-)"
    r"(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|discussion|footer|gdpr|menu|modal|nav|navbar|navigation"
    r"|newsletter|notices?|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])",
    re.IGNORECASE,
)
HIDDEN = re.compile(r"\shidden(?=[\s=/]|$)|display\s*:\s*none", re.IGNORECASE)
ARTICLE = {"article", "main"}
#: Comes before the name of an element that is left out with all it holds.
SKIPPED = "/"
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    *("a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd"),
    *("label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"),
}


def parts(page: str) -> Iterator[tuple[str, str, bool]]:
    """Tags ``(name, "", in_article)`` and texts ``("", text, in_article)`` in page order.  An
    element that is no article text is a single tag, its name marked by ``SKIPPED``.

    An article inside such an element, like a teaser in a sidebar, is left out with it.  If the
    element is never closed, the article ends it.
    """
    aside, depth, article = "", 0, 0
    ends: dict[str, int] = {}

    def closes_after(name: str, place: int) -> bool:
        if name not in ends:
            ends[name] = max((m.start() for m in re.finditer(rf"</{re.escape(name)}\s*>", page, re.IGNORECASE)), default=-1)
        return ends[name] >= place

    for match in PART.finditer(page):
        _, closing, name, attributes, text = match.groups()
        if text is not None:
            if not aside:
                yield "", text, article > 0
            continue
        if name is None:
            continue
        name = name.lower()
        if name in ARTICLE and not ASIDE_NAME.search(attributes) and not (aside and closes_after(aside, match.end())):
            article = max(0, article + (-1 if closing else 1))
            aside, depth = "", 0
        elif aside:
            if name == aside:
                depth += -1 if closing else 1
                aside = aside if depth else ""
            continue
        elif not closing and name not in VOID and not attributes.endswith("/"):
            header = name == "header" and not article
            if name in ASIDE or header or (attributes and (ASIDE_NAME.search(attributes) or HIDDEN.search(attributes))):
                aside, depth = (name, 1) if name not in ("body", "html") else ("", 0)
            if aside:
                name = SKIPPED + name
        yield name, "", article > 0


def count_tags(page: str) -> Counter:
    """How often a page has each tag, and words as ``""``, inside and outside its article."""
    counts: Counter = Counter()
    for name, text, inside in parts(page):
        if name.startswith(SKIPPED):
            continue
        counts[name, inside] += len(text.split()) if not name else 1
    return counts


def learn_weights(pages: DataFrame) -> dict[str, float]:
    """Weights of tags, and of words under ``""``, from pages that mark their article.

    A weight is the log of how much likelier a tag is inside an article than outside, held
    between -3 and -0.1 for tags and between 1 and 3 for words, so that no single tag outweighs
    a sentence.  Without such pages tags weigh -0.5.
    """
    marked = pages.where(F.lower("html").contains("<article")).select("page_id").where("page_id IS NOT NULL")
    chosen = marked.distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(TRAINING_PAGES)

    @F.pandas_udf("array<struct<name: string, inside: boolean, count: bigint>>")
    def count(batch: pd.Series) -> pd.Series:
        return pd.Series([[{"name": n, "inside": i, "count": c} for (n, i), c in count_tags(p).items()] for p in batch], dtype=object)

    sample = pages.join(F.broadcast(chosen), "page_id").select(count(F.coalesce("html", F.lit(""))).alias("tags"))
    tags = sample.select(F.inline("tags")).groupBy("name", "inside").agg(F.sum("count").alias("count"))
    counts = {(r["name"], r["inside"]): r["count"] for r in tags.collect()}
    total = {side: sum(c for (_, s), c in counts.items() if s == side) + 1 for side in (True, False)}
    weights = {"": 1.0}
    for name in {n for n, _ in counts}:
        inside, outside = ((counts.get((name, side), 0) + 0.5) / total[side] for side in (True, False))
        weight = math.log(inside / outside)
        weights[name] = min(-0.1, max(-3.0, weight)) if name else min(3.0, max(1.0, weight))
    return weights


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Text of the best-scoring run; blocks are joined by line breaks."""
    blocks: list[str] = []
    pieces: list[str] = []
    scores: list[tuple[float, int]] = []

    def close() -> None:
        blocks.append(" ".join(html.unescape("".join(pieces)).split()))
        pieces.clear()

    for name, text, _ in parts(page or ""):
        if not name:
            pieces.append(text)
            scores.append((weights[""] * len(text.split()), len(blocks)))
            continue
        if name.removeprefix(SKIPPED) not in INLINE:
            close()
        elif name == "br":
            pieces.append(" ")
        scores.append((0.0 if name.startswith(SKIPPED) else weights.get(name, -0.5), -1))
    close()

    best = total = 0.0
    start, span = 0, (0, 0)
    for place, (score, _) in enumerate(scores):
        if total <= 0:
            total, start = 0.0, place
        total += score
        if total > best:
            best, span = total, (start, place + 1)
    chosen = dict.fromkeys(k for _, k in scores[slice(*span)] if k >= 0)
    return "\n".join(blocks[k] for k in chosen if blocks[k])


def extract_text(page: Column, weights: dict[str, float]) -> Column:
    """Main text of a page's HTML, empty if it has none; null and empty pages have none, and equal
    pages give equal texts.  Nothing inside the main text is cut to a length."""

    @F.pandas_udf("string")
    def extract(batch: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, weights) for p in batch], dtype=object)

    return extract(page)
