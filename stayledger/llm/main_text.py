"""The main text of web pages, found by scoring the tree of elements.

Every paragraph earns points for its length and its commas and passes them to
its parent, half of them to its grandparent. An element's score is lowered by
the share of its text that lies in links. The best element and those of its
siblings that also look like text, however short, make up the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that never hold article text.
DROPPED = frozenset(
    "head script style noscript template nav footer aside form button select textarea iframe "
    "object svg canvas audio video dialog menu".split())
#: Words in a class, id or role that mark page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|"
    r"cookies?|disqus|footer|masthead|menu|modal|nav\w*|newsletter|notices?|popup|promo\w*|related|"
    r"respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE)
#: Furniture that can hold more text than the article itself.
WORDY = re.compile(r"comments?|disqus|respond|cookies?|consent|modal|popup|notices?", re.IGNORECASE)
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure "
    "h1 h2 h3 h4 h5 h6 header hr html li main ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()) | DROPPED
#: Blocks that are paragraphs themselves; text right inside others counts for those.
PARAGRAPHS = frozenset("p pre li dd dt td th blockquote h1 h2 h3 h4 h5 h6 figcaption caption".split())
ARTICLES = frozenset(("article", "main"))
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element that an opening tag of the same kind closes, and where the search for it ends.
CLOSED_BY_OWN = {"li": ("ul", "ol"), "dd": ("dl",), "dt": ("dl",), "td": ("tr", "table"),
                 "th": ("tr", "table"), "tr": ("table",), "option": ("select",)}


class _Page(HTMLParser):
    """Elements as parallel lists, in page order, and the blocks of text inside them."""

    def __init__(self, layout: frozenset[int] = frozenset()) -> None:
        """``layout``: elements to keep although their names hold a word for furniture."""
        super().__init__(convert_charrefs=True)
        self.layout = layout
        self.named: dict[int, float] = {}  # elements named like furniture, and the share of text that clears them
        self.barred, self.plain = [False], [0]  # dropped whatever the names are; characters outside links
        self.tags, self.parents, self.dropped = ["html"], [-1], [False]
        self.open = [0]
        self.links = 0
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            inner = next(i for i in reversed(self.open) if self.tags[i] in BLOCKS)
            self.blocks.append((inner, text, min(self.linked, len(text))))
        self.parts, self.linked = [], 0

    def close(self) -> None:
        super().close()
        self.end_block()

    def _leave(self, depth: int) -> None:
        """Close all elements from ``depth`` of the open ones on."""
        if any(self.tags[i] in BLOCKS for i in self.open[depth:]):
            self.end_block()
        self.links -= sum(self.tags[i] == "a" for i in self.open[depth:])
        del self.open[depth:]

    def _close_last(self, tag: str, until: tuple[str, ...] = ()) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                return self._leave(depth)
            if self.tags[self.open[depth]] in until:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            self._close_last("p", ("td", "th", "li", "div", "article", "section", "blockquote"))
            if tag == "body":
                self._close_last("head")
        if tag in CLOSED_BY_OWN:
            self._close_last(tag, CLOSED_BY_OWN[tag])
        if tag in VOID:
            self.parts.append(" " if tag in ("br", "hr") else "")
            return
        above = self.open[-1]
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        inside_article = any(self.tags[i] in ARTICLES for i in self.open)
        element = len(self.tags)
        self.tags.append(tag)
        self.parents.append(above)
        if tag not in ("body", "html", *ARTICLES) and named and FURNITURE.search(named):
            self.named[element] = 0.9 if WORDY.search(named) else 0.5
        self.barred.append(self.barred[above] or tag in DROPPED or (tag == "header" and not inside_article)
                           or any(k == "hidden" for k, _ in attrs))
        self.plain.append(0)
        self.dropped.append(self.dropped[above] or self.barred[element]
                            or (element in self.named and element not in self.layout))
        self.open.append(element)
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        self._close_last(tag)

    def handle_data(self, data: str) -> None:
        if not self.links and not self.barred[self.open[-1]]:
            self.plain[self.open[-1]] += len(data.strip())
        if not self.dropped[self.open[-1]]:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)


def _layout(page: _Page) -> frozenset[int]:
    """Elements named like furniture that are the layout around the page's text.

    Such an element holds the page's articles or most of its text, and no
    article lies beside it.
    """
    n = len(page.tags)
    text = list(page.plain)
    articles = [int(t in ARTICLES and not b) for t, b in zip(page.tags, page.barred, strict=True)]
    own = list(articles)
    for i in range(n - 1, 0, -1):
        text[page.parents[i]] += text[i]
        articles[page.parents[i]] += articles[i]
    # Articles by the innermost element around them that is named like furniture.
    group, inside, count = [0] * n, [0] * n, [0] * n
    for i in range(1, n):
        above = page.parents[i]
        group[i] = i if i in page.named else group[above]
        inside[i] = inside[above] + own[i]
        count[group[i]] += own[i]
    outer, found = {0: count[0]}, set()
    for i, share in page.named.items():
        above = page.parents[i]
        around = group[above]
        outer[i] = outer[around] + count[i]
        if page.barred[i] or (around and around not in found) or outer[around] > inside[above]:
            continue
        if (articles[i] and not inside[above]) or text[i] > share * text[0]:
            found.add(i)
    return frozenset(found)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, one a line; empty if there is none.

    Character references are decoded and white space inside a block becomes one
    space. NULL and pages without text give an empty string.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    if page.named and (layout := _layout(page)):
        page = _Page(layout)
        page.feed(html or "")
        page.close()
    n = len(page.tags)
    scores, length, linked = [0.0] * n, [0] * n, [0] * n
    for element, text, in_links in page.blocks:
        length[element] += len(text)
        linked[element] += in_links
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - in_links / len(text))
        above = page.parents[element] if page.tags[element] in PARAGRAPHS else element
        for share in (1.0, 0.5):
            if above >= 0:
                scores[above] += points * share
                above = page.parents[above]
    for i in range(n - 1, 0, -1):  # children come after their parents
        length[page.parents[i]] += length[i]
        linked[page.parents[i]] += linked[i]
    density = [a / b if b else 0.0 for a, b in zip(linked, length, strict=True)]
    scores = [s * (1 - d) for s, d in zip(scores, density, strict=True)]
    if not page.blocks:
        return ""
    best = max(range(n), key=lambda i: (scores[i], -i))
    above = best
    while above >= 0:  # the whole article, where the page marks one
        if page.tags[above] in ARTICLES:
            best = above
        above = page.parents[above]
    kept = [False] * n
    for i in range(n):
        sibling = i and page.parents[i] == page.parents[best] and page.tags[best] not in ARTICLES and (
            scores[i] >= max(3.0, 0.2 * scores[best])
            or ((page.tags[i] in PARAGRAPHS or page.tags[i] == page.tags[best])
                and density[i] < 0.25 and length[i] > 0))
        kept[i] = i == best or bool(sibling) or (i > 0 and kept[page.parents[i]])
    return "\n".join(text for element, text, _ in page.blocks if kept[element])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html, ...)."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, "
                 "text string, n_chars long")
