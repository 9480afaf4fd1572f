"""The main text of web pages, found by how much text stands between tags.

Parser events cut a page into lines, one for each block of text. Each line has a ratio of text to tags. The
ratios are smoothed over neighbouring lines with a Gaussian, so that a short paragraph between long ones counts
as text and a long menu entry does not. Lines above a threshold show where the content is, and the whole region
around them is kept, short lines included.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bandstand.llm.common import per_batch

#: Elements that start a line of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre search section summary table tbody td "
    "tfoot th thead title tr ul".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
INNER = HEADINGS | frozenset("blockquote center dd dl dt li ol p pre ul".split())  # parts of a text, not of a page's layout
#: Elements that close an open element of the first kind when they start.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
ARTICLES = frozenset(["article", "main"])
#: Elements that never hold content.
NOISE = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe map math menu nav noembed noframes noscript object "
    "script search select style svg template textarea title video".split()
)
UNSEEN = frozenset("datalist head hidden iframe noembed noframes noscript object script style svg template title".split())
ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words in the class or id of an element that holds no content.
NOISE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense alert banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice notification pager pagination "
    "popup promo promoted promotion recommended related replies reply respond search share sharing sidebar signup skip "
    "social sponsor sponsored subscribe subscription toolbar widget widgets".split()
)
HEADER_NAMES = frozenset(["header", "masthead"])  # of a page; an article's own header holds its title
LAYOUT = re.compile(r"(?:has|no|with|without)-")  # classes that describe what stands beside an element
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
PIECE = 1 << 16  # characters given to the parser at a time
SIGMA = 1.0
COMMENTS = frozenset("comment comments disqus replies reply respond".split())


class Element:
    """An open element; ``noise`` says why it holds no content, ``article`` is the article it belongs to."""

    __slots__ = ("tag", "above", "noise", "article", "depth")

    def __init__(self, tag: str, above: Element | None, noise: str = "", article: Element | None = None):
        self.tag, self.above, self.noise, self.article = tag, above, noise, article
        self.depth = above.depth + 1 if above else 0


class Line:
    """A block of text: its text without noise, the characters and tags in it, and the element that holds it."""

    __slots__ = ("text", "ratio", "linked", "inside", "heading")

    def __init__(self, text: str, ratio: float, linked: bool, inside: Element, heading: bool):
        self.text, self.ratio, self.linked, self.inside, self.heading = text, ratio, linked, inside, heading


def noise_of(tag: str, attrs: dict[str, str | None], in_article: bool) -> str:
    """Why an element holds no content; '' if it may."""
    if tag in NOISE or tag == "header" and not in_article:
        return tag
    if "hidden" in attrs or HIDDEN.search(attrs.get("style") or ""):
        return "hidden"
    if (role := attrs.get("role")) in ROLES:
        return role
    if tag in ("html", "body", "main"):
        return ""
    names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split()
    parts = {p.lower() for n in names if not LAYOUT.match(n) for p in NAME_PARTS.findall(n)}
    found = parts & COMMENTS or parts & NOISE_NAMES or (set() if in_article else parts & HEADER_NAMES)
    return min(found, default="")


class PageLines(HTMLParser):
    """Collects a page's lines from parser events."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.top = Element("", None)
        self.lines, self.parts, self.links = [], [], 0
        self.tags = self.linked = self.noise = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text or self.noise:
            inside, inner = self.top, set()
            while inside.above and (inside.tag not in BLOCKS or inside.tag in INNER):
                inner.add(inside.tag)
                inside = inside.above
            menu = "li" in inner and self.linked >= len(text)
            ratio = (len(text) + self.noise - self.linked) / max(1, self.tags)
            self.lines.append(Line(text, ratio, menu, inside, not inner.isdisjoint(HEADINGS)))
        self.parts, self.tags, self.linked, self.noise = [], 0, 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in EMPTY:
            return
        if tag in BLOCKS:
            while self.top.above and (self.top.tag == "p" or self.top.tag not in BLOCKS):
                self.top = self.top.above  # a block ends the paragraph and what is left open in it
            if self.top.tag in CLOSES.get(tag, ()):
                self.top = self.top.above
            self.links = 0
        noise = self.top.noise
        if tag in ARTICLES and noise not in COMMENTS:
            noise = ""  # what was left open before an article does not hold it
        own = noise_of(tag, dict(attrs), self.top.article is not None) if attrs or not noise else ""
        noise = own if own in COMMENTS else noise or own
        self.links += tag == "a"
        self.top = Element(tag, self.top, noise, self.top.article)
        if tag in ARTICLES and not noise:
            self.top.article = self.top

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # as browsers do, the slash is ignored

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
            self.links = 0
        self.tags += 1
        if tag == "a":
            self.links = 0
        found = self.top
        while found.above and found.tag != tag and (tag in BLOCKS or found.tag not in BLOCKS):
            found = found.above
        if found.above and found.tag == tag:
            self.top = found.above

    def handle_data(self, data: str) -> None:
        if self.top.noise:
            self.noise += 0 if self.top.noise in UNSEEN else len(data.strip())
            return
        self.parts.append(data)
        if self.links:
            self.linked += len(data)


def read_lines(html: str) -> list[Line]:
    parser = PageLines()
    for i in range(0, len(html), PIECE):
        parser.feed(html[i : i + PIECE])
    if parser.rawdata.startswith("<!--"):
        parser.rawdata = ""  # a comment that is never closed hides the rest, as in browsers
    parser.close()
    parser.end_line()
    return parser.lines


def smooth(ratios: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Each value as the mean of its neighbourhood, weighted by a Gaussian."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(ratios, reach, mode="edge"), kernel / kernel.sum(), "valid")


def split_point(values: np.ndarray) -> float:
    """The threshold between two clusters of values: half way between their means."""
    low, high = values.min(), values.max()
    for _ in range(50):
        middle = (low + high) / 2
        above = values > middle
        if not above.any() or above.all():
            return middle
        means = values[~above].mean(), values[above].mean()
        if means == (low, high):
            break
        low, high = means
    return (low + high) / 2


def common(a: Element, b: Element) -> Element:
    """The innermost element around both."""
    while a is not b:
        if a.depth >= b.depth:
            a = a.above
        else:
            b = b.above
    return a


def is_within(inner: Element, outer: Element) -> bool:
    while inner.depth > outer.depth:
        inner = inner.above
    return inner is outer


def without_menus(lines: list[Line]) -> list[Line]:
    """The lines with text, but for three or more list items in a row that are nothing but links."""
    kept, run = [], []
    for line in lines:
        if line.linked:
            run.append(line)
            continue
        if line.text:
            kept += [*(run if len(run) < 3 else []), line]
        run = []
    return kept + (run if len(run) < 3 else [])


def select(lines: list[Line]) -> list[Line]:
    """The lines of the content regions.

    Lines whose smoothed ratio is above the threshold show the regions: the articles around them or, in a page
    that marks none, the innermost element around them all. Everything in a region is kept but noise, and so are
    headings right before it.
    """
    texts = without_menus(lines)
    if not texts:
        return []
    ratios = smooth(np.array([line.ratio for line in lines]))
    high = {id(line) for line, ratio in zip(lines, ratios) if ratio >= split_point(ratios)}
    found = [line for line in texts if id(line) in high] or texts
    regions = {id(a): a for line in found if (a := line.inside.article)}
    if regions:
        kept = [any(is_within(line.inside, a) for a in regions.values()) for line in texts]
    else:
        region = found[0].inside
        for line in found:
            region = common(region, line.inside)
        holders = {id(line.inside) for line in found}
        at = [i for i, line in enumerate(texts) if id(line) in high] or [0, len(texts)]
        kept = [
            is_within(line.inside, region) and (at[0] <= i <= at[-1] or id(line.inside) in holders)
            for i, line in enumerate(texts)
        ]
    for i in reversed(range(len(texts) - 1)):
        kept[i] = kept[i] or texts[i].heading and kept[i + 1]
    return [line for line, keep in zip(texts, kept) if keep]


def main_text(html: str | None) -> str:
    """The main text of a page, its blocks joined by an empty line; '' if there is none."""
    return "\n\n".join(line.text for line in select(read_lines(html))) if html else ""


def extract(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of every whole page as column ``into``, which replaces one of that name.

    NULL and empty pages give ''. Repeated rows and all other columns are kept as they are.
    """
    kept = [c for c in pages.columns if c != into]
    slim = pages.select(*(f"`{c}`" for c in kept if c != html), html)

    def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(page.as_py()) for page in batch.column(batch.num_columns - 1)]
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*batch.schema.names[:-1], into])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in slim.schema.fields[:-1]]
    return slim.mapInArrow(per_batch(lambda: apply), ", ".join([*kinds, f"`{into}` string"]))
