"""Main text of web pages, from flat text blocks that a decision tree sorts.

A page becomes a list of text blocks, each with its word count and link density, those of its
neighbours, and where it stands: inside an article, inside an element that is named for
navigation, adverts, comments and the like, or neither. A small decision tree, grown from the
labelled blocks below, says which blocks are main text. An article element that holds less
than half of the page's running text is a teaser, and its page one without an article.

Defined results: a null, empty or wholly boilerplate page gives an empty text; unclosed tags
and comments end with the page; repeated rows give repeated results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = set("""address article aside blockquote body button caption dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main nav ol option p pre section select summary table
tbody td tfoot th thead tr ul""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
BOILERPLATE = set("nav footer aside form head menu dialog button select fieldset".split())
#: Names in an element's class, id or role that mark what it holds as boilerplate. They count
#: whole, so "share" is one and "share-price" is none.
NAMED = set("""ad ads adsense advert advertisement advertising ad-banner ad-container ad-slot banner breadcrumb breadcrumbs comment comments
comment-list comment-section comments-area complementary consent contentinfo cookie cookies cookie-banner cookie-consent cookie-notice disqus
disqus_thread footer site-footer page-footer gdpr site-header page-header header-nav login masthead menu main-menu menubar modal nav navbar navigation
main-nav main-navigation site-nav newsletter newsletter-signup notice notices notification pager pagination popup promo promoted promotion
recommendations recommended related related-articles related-links related-posts replies respond share share-buttons sharing sidebar left-sidebar
right-sidebar signup social social-links social-media social-share sponsor sponsored subscribe toolbar widget""".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(script|style|noscript|template|iframe|textarea|title|svg|object|canvas)\b(?:[^>"']++|"[^"]*"|'[^']*')*+>.*?(?:</\1\b[^>]*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>"""
    r"""|<(/?)([a-z][^\s/>]*)([^>]*)(?:>|\Z)"""
    r"""|<[!?/][^>]*(?:>|\Z)""", re.S | re.I)

#: Word counts above this one tell no more.
MANY_WORDS = 10
#: Labelled blocks: whether the block is in named boilerplate or outside the page's article;
#: words and link density of the block, the one before and the one after; main text?
LABELLED = [
    # boilerplate by its place, whatever it holds
    (1, 10, 0.0, 10, 0.0, 10, 0.0, 0), (1, 2, 1.0, 2, 1.0, 2, 1.0, 0), (1, 3, 0.0, 10, 0.0, 7, 0.0, 0), (1, 10, 0.1, 0, 0.0, 10, 0.0, 0), (1, 1, 1.0, 0, 0.0, 1, 1.0, 0),
    (1, 7, 0.0, 3, 1.0, 10, 0.0, 0), (1, 4, 0.5, 10, 0.1, 0, 0.0, 0), (1, 10, 0.0, 2, 1.0, 2, 1.0, 0), (1, 1, 0.0, 10, 0.0, 10, 0.0, 0), (1, 5, 1.0, 10, 0.0, 10, 0.0, 0),
    # running text, among text, next to menus and alone
    (0, 10, 0.0, 10, 0.0, 10, 0.0, 1), (0, 10, 0.1, 6, 0.0, 10, 0.2, 1), (0, 10, 0.0, 2, 1.0, 10, 0.0, 1), (0, 10, 0.0, 10, 0.0, 3, 1.0, 1), (0, 10, 0.3, 2, 1.0, 2, 1.0, 1),
    (0, 10, 0.4, 10, 0.0, 10, 0.0, 1), (0, 10, 0.0, 0, 0.0, 0, 0.0, 1), (0, 10, 0.0, 3, 1.0, 3, 1.0, 1), (0, 8, 0.5, 10, 0.0, 10, 0.0, 1), (0, 6, 0.0, 2, 1.0, 2, 1.0, 1),
    # titles and short lines next to text
    (0, 6, 0.0, 2, 1.0, 10, 0.0, 1), (0, 2, 0.0, 2, 1.0, 10, 0.0, 1), (0, 1, 0.0, 10, 0.0, 10, 0.0, 1), (0, 2, 0.0, 10, 0.0, 0, 0.0, 1), (0, 2, 0.0, 10, 0.0, 2, 1.0, 1),
    (0, 3, 0.0, 1, 0.0, 2, 0.0, 1), (0, 1, 0.0, 0, 0.0, 0, 0.0, 1), (0, 1, 0.0, 2, 0.0, 3, 1.0, 1), (0, 3, 0.0, 0, 0.0, 10, 0.0, 1), (0, 1, 0.0, 2, 1.0, 1, 0.0, 1),
    # a linked line between lines of text
    (0, 3, 1.0, 10, 0.0, 10, 0.0, 1), (0, 2, 1.0, 7, 0.0, 9, 0.1, 1), (0, 10, 1.0, 10, 0.2, 4, 0.0, 1), (0, 5, 0.8, 5, 0.0, 10, 0.0, 1), (0, 1, 1.0, 1, 0.0, 2, 0.0, 1),
    # menus and lists of links, their ends next to text, and labels between links
    (0, 2, 1.0, 2, 1.0, 2, 1.0, 0), (0, 2, 1.0, 0, 0.0, 2, 1.0, 0), (0, 3, 1.0, 2, 1.0, 10, 0.0, 0), (0, 4, 1.0, 10, 0.0, 3, 1.0, 0), (0, 10, 0.9, 3, 1.0, 9, 0.8, 0),
    (0, 10, 0.8, 10, 0.0, 6, 1.0, 0), (0, 7, 0.7, 2, 1.0, 3, 1.0, 0), (0, 2, 1.0, 2, 1.0, 0, 0.0, 0), (0, 1, 1.0, 1, 1.0, 1, 0.0, 0), (0, 5, 0.8, 1, 0.0, 2, 0.9, 0),
    (0, 1, 0.0, 3, 1.0, 2, 1.0, 0), (0, 2, 0.0, 2, 1.0, 4, 1.0, 0), (0, 3, 0.0, 10, 1.0, 1, 1.0, 0),
]


@dataclass
class Node:
    """A split of a decision tree, or a leaf where ``feature`` is below 0."""

    feature: int
    limit: float = 0.0
    below: Node | None = None
    above: Node | None = None
    label: bool = False


def grow(rows: np.ndarray, labels: np.ndarray) -> Node:
    """Grow a tree until its leaves are pure, each time by the split of the lowest Gini impurity."""
    if labels.all() or not labels.any():
        return Node(-1, label=bool(labels[0]))
    best = (np.inf, -1, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in ((values[1:] + values[:-1]) / 2).tolist():
            low = rows[:, feature] < limit
            impurity = sum(part.size * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            best = min(best, (impurity, feature, limit))
    _, feature, limit = best
    if feature < 0:
        return Node(-1, label=labels.mean() >= 0.5)
    low = rows[:, feature] < limit
    return Node(feature, limit, grow(rows[low], labels[low]), grow(rows[~low], labels[~low]))


@lru_cache(1)
def block_tree() -> Node:
    table = np.array(LABELLED, float)
    return grow(table[:, :-1], table[:, -1])


def text_blocks(html: str) -> list[tuple[str, bool, bool, int, int]]:
    """The page's blocks: text, named boilerplate, in an article, words, words in links."""
    blocks, parts, stack = [], [], []
    words = linked = marked = inside = at = 0
    link = False

    def end_block():
        nonlocal words, linked
        if words:
            blocks.append((" ".join("".join(parts).split()), marked > 0, inside > 0, words, linked))
        parts.clear()
        words = linked = 0

    def close(depth):
        nonlocal marked, inside
        for _, m, i in stack[depth:]:
            marked, inside = marked - m, inside - i
        del stack[depth:]

    for tag in [*MARKUP.finditer(html), None]:
        text = unescape(html[at : tag.start() if tag else len(html)])
        if text:
            parts.append(text)
            n = len(text.split())
            words, linked = words + n, linked + n * link
        if tag is None:
            break
        at = tag.end()
        name = (tag[3] or tag[6] or "").lower()
        if not name:
            continue
        ends, attributes = tag[2] or tag[5], tag[4] or tag[7] or ""
        if name == "a":
            link = not ends
        if name == "br":
            parts.append(" ")
        if name in BLOCKS:
            end_block()
        if ends:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                if stack[depth][1]:
                    end_block()
                close(depth)
            continue
        if name in VOID:
            continue
        if name in BLOCKS and stack and (stack[-1][0] == "p" or name == "li" == stack[-1][0]):
            close(len(stack) - 1)
        is_marked = name in BOILERPLATE or name == "header" and not inside
        if attributes and not is_marked and name not in ("html", "body", "main"):
            names = {name for x in NAMES.findall(attributes) for name in re.sub(r"([a-z])([A-Z])", r"\1-\2", x.strip("\"'")).lower().split()}
            is_marked = bool(names & NAMED or HIDDEN.search(attributes))
        if is_marked or name not in INLINE:
            if is_marked and name not in BLOCKS:
                end_block()
            stack.append((name, is_marked, name in ("article", "main")))
            marked, inside = marked + is_marked, inside + stack[-1][2]
    end_block()
    return blocks


def main_text(html: str | None) -> str:
    """The page's main text, a line for each block."""
    blocks = text_blocks(html or "")
    # an article counts as the page's own if it holds most of the running text
    running = [(b[2], b[3] - b[4]) for b in blocks if not b[1]]
    has_article = 2 * sum(n for inside, n in running if inside) > sum(n for _, n in running)
    shape = [(0, 0.0), *[(min(b[3], MANY_WORDS), b[4] / b[3]) for b in blocks], (0, 0.0)]
    kept = []
    for i, (text, marked, inside, *_) in enumerate(blocks):
        row = (marked or has_article and not inside, *shape[i + 1], *shape[i], *shape[i + 2])
        node = block_tree()
        while node.feature >= 0:
            node = node.below if row[node.feature] < node.limit else node.above
        if node.label:
            kept.append(text)
    return "\n".join(kept)


def extract_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """Replace each page's html by its main text, and a column with the name of ``out`` too."""
    pages = pages.select([c for c in pages.columns if c == html or c != out])
    position = pages.columns.index(html)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column(position)], pa.string())
            columns = [*batch.columns[:position], *batch.columns[position + 1 :]]
            names = [*batch.schema.names[:position], *batch.schema.names[position + 1 :]]
            yield pa.RecordBatch.from_arrays([*columns, texts], names=[*names, out])

    return pages.mapInArrow(run, pages.drop(F.col(html)).schema.add(out, "string"))
