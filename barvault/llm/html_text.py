"""Main text of web pages by scoring the containers of their paragraphs."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = set("html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tr td th figure figcaption address hr header footer nav aside form fieldset details summary".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
SKIPPED = set("head script style noscript template nav header footer aside form button select textarea iframe svg canvas object dialog menu".split())
# Words in class or id names of parts around an article.
BOILERPLATE = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|sponsored|promo|sidebar|menu|nav|navbar|breadcrumbs?|header|footer|comments?|replies|disqus|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|related)(?=$|[\s_-])", re.I)
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
_SPACE = re.compile(r"\s+")


class _Page(HTMLParser):
    """Elements with parents, and text blocks in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.skip, self.doubtful = [-1], ["#root"], [False], [False]
        self.stack, self.blocks = [0], []
        self.buffer, self.linked = [], 0

    def flush(self):
        text = _SPACE.sub(" ", "".join(self.buffer)).strip()
        if text:
            at = next(n for n in reversed(self.stack) if n == 0 or self.tag[n] in BLOCKS)
            self.blocks.append((at, text, self.linked))
        self.buffer, self.linked = [], 0

    def parse_marked_section(self, i, report=1):
        """Drop a declaration that HTML doesn't know, up to its first ``>``, as browsers do; the parser gives up on some."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            end = self.rawdata.find(">", i)
            return end + 1 if end >= 0 else -1

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.flush()
            for at in range(len(self.stack) - 1, 0, -1):
                name = self.tag[self.stack[at]]
                if tag in CLOSED_BY.get(name, ()):
                    del self.stack[at:]
                    break
                if name in BLOCKS:
                    break
        if tag == "br":
            self.buffer.append(" ")
        if tag in VOID:
            return
        top = self.stack[-1]
        marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        hidden = any(k == "hidden" for k, _ in attrs)
        inner_header = tag == "header" and any(self.tag[n] == "article" for n in self.stack)
        marked = tag == "form" or (tag not in ("html", "body", "main", "article") and bool(BOILERPLATE.search(marks)))
        doubtful = marked and tag in BLOCKS and (tag == "form" or tag not in SKIPPED or inner_header)
        skip = self.skip[top] or hidden or (not doubtful and (marked or (tag in SKIPPED and not inner_header)))
        self.parent.append(top)
        self.tag.append(tag)
        self.skip.append(skip)
        self.doubtful.append(doubtful)
        self.stack.append(len(self.tag) - 1)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.flush()
        for at in range(len(self.stack) - 1, 0, -1):
            if self.tag[self.stack[at]] == tag:
                del self.stack[at:]
                return

    def handle_data(self, data):
        if not self.skip[self.stack[-1]]:
            self.buffer.append(data)
            if any(self.tag[n] == "a" for n in self.stack[-4:]):
                self.linked += len(data)


def _drop_surroundings(page: _Page) -> None:
    """Drop the blocks of forms and of elements named like boilerplate, unless such an element wraps the article.

    It does when it holds the page's main element (or else its longest article),
    or nearly all paragraph text of the page or article around it.
    """
    if not any(page.doubtful):
        return
    n = len(page.tag)
    size = [0] * n
    paragraphs = [(at, len(text)) for at, text, _ in page.blocks if page.tag[at] == "p"]
    for at, length in paragraphs or [(at, len(text)) for at, text, _ in page.blocks]:
        size[at] += length
    for at in range(n - 1, 0, -1):  # children come after their parents
        size[page.parent[at]] += size[at]
    anchors = [k for k in range(n) if page.tag[k] == "main"] or [k for k in range(n) if page.tag[k] == "article"]
    around, up = set(), max(anchors, key=lambda k: size[k], default=-1)
    while up >= 0:
        around.add(up)
        up = page.parent[up]
    scope, dropped = [0] * n, [False] * n
    for at in range(1, n):
        above = page.parent[at]
        scope[at] = above if page.tag[above] in ("article", "main") else scope[above]
        wraps = at in around or size[at] > 0.8 * size[scope[at]]
        dropped[at] = dropped[above] or (page.doubtful[at] and not wraps)
    page.blocks = [b for b in page.blocks if not dropped[b[0]]]


def main_text(html: str | None) -> str:
    """Blocks of the best container and its worthy siblings, one per line; empty when the page has no text."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.flush()
    _drop_surroundings(page)
    n = len(page.tag)
    score, size, links = [0.0] * n, [0] * n, [0] * n
    for at, text, linked in page.blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        up, share = page.parent[at] if at else 0, 1.0
        while up >= 0:
            score[up] += points * share
            up, share = page.parent[up], share / 2
        size[at] += len(text)
        links[at] += linked
    for at in range(n - 1, 0, -1):  # children come after their parents
        size[page.parent[at]] += size[at]
        links[page.parent[at]] += links[at]
    density = [min(1.0, b / a) if a else 0.0 for a, b in zip(size, links)]
    value = [s * (1 - d) for s, d in zip(score, density)]
    best = max(range(n), key=lambda k: value[k])
    up = best
    while up > 0:
        if page.tag[up] in ("article", "main"):
            best = up
            break
        up = page.parent[up]
    kept = {best}
    for at in range(1, n):
        if page.parent[at] == page.parent[best] and page.tag[best] not in ("article", "main", "body") and density[at] < 0.3 and (
                value[at] >= 0.2 * value[best] or page.tag[at] in ("p", "h1", "h2", "h3")):
            kept.add(at)
    inside = [False] * n
    for at in range(n):
        inside[at] = at in kept or (at > 0 and inside[page.parent[at]])
    return "\n".join(text for at, text, _ in page.blocks if inside[at])


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page; NULL html gives empty text."""
    @F.pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield html.map(main_text, na_action=None).astype("object")

    return pages.select("page_id", "url", text_of(F.coalesce("html", F.lit(""))).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
