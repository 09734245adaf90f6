"""Main text of web pages by the distribution of text over their lines.

A page is cut into lines, one for each block element. Summed over a sliding
window of lines, the text lengths surge where the article begins and dive
where it ends; the lines between are kept. Elements that seldom hold article
text (scripts, forms, adverts and the like) are left out, unless an article
element or most of the page's text lies in them; menus, headers and footers
leave a gap of empty lines, so that the sums fall to zero there.

An article or main element counts only if the densest text of the page lies in
it. Then text in such elements needs no length, and text next to them must be
long enough by itself. Otherwise, as on a page whose elements are teasers of
other articles, all lines are judged alike.
"""

import html
import re
from bisect import bisect_right
from collections import defaultdict
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 3
LINE_CHARS = 80  # a stretch away from the densest one needs so much text in a window

TAG = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.DOTALL)
MARKS = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe"}
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "svg", "head"}
WRAPPERS = {"form", "head"}  # these may hold a whole page
EDGES = {"nav", "header", "footer"}  # the article lies between these, not around them
MAIN = {"article", "main"}
BLOCKS = set("address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html li main ol p pre section summary table tbody tfoot thead tr ul".split())
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Words in class, id or role that name a part of the page around its article.
NOISE = set("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies consent disqus footer menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted related share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget".split())


class Tag(NamedTuple):
    start: int
    end: int  # of a script and the like, where its content ends
    name: str  # empty for a comment
    closing: bool
    attributes: str
    before: int  # length of the page's text before it, without that of links


def _has_noise_marks(attributes: str) -> bool:
    marks = " ".join("".join(m) for m in MARKS.findall(attributes)).lower()
    return bool(NOISE.intersection(re.split(r"[^a-z]+", marks)))


def _is_noise(name: str, attributes: str, in_main: bool) -> bool:
    if name in ASIDE or (name == "header" and not in_main):
        return True
    if not attributes or name in ("html", "body") or name in MAIN:
        return False
    return _has_noise_marks(attributes)


class Tags:
    """The tags of a page, closed by an empty one at its end."""

    def __init__(self, page: str):
        self.all: list[Tag] = []
        self.closed_by: dict[int, int] = {}
        self.articles: list[int] = []  # where article and main elements begin
        opened: dict[str, list[int]] = defaultdict(list)
        at, before, link = 0, 0, False
        while tag := TAG.search(page, at):
            before += 0 if link else len(page[at : tag.start()].strip())
            at, name, closing, i = tag.end(), (tag[2] or "").lower(), bool(tag[1]), len(self.all)
            if name in RAW and not closing:
                end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            elif closing and opened[name]:
                self.closed_by[opened[name].pop()] = i
            elif name and not closing:
                opened[name].append(i)
                if name in MAIN and not _has_noise_marks(tag[3]):
                    self.articles.append(i)
            link = not closing if name == "a" else link
            self.all.append(Tag(tag.start(), at, name, closing, tag[3] or "", before))
        before += 0 if link else len(page[at:].strip())
        self.all.append(Tag(len(page), len(page), "", False, "", before))

    def noise_end(self, i: int) -> tuple[int, bool, bool]:
        """For the noise element that tag i opens: the tag at which it ends,
        whether an article lies in it, and whether most of the page's text
        does. One that is never closed ends before the next article."""
        nth = bisect_right(self.articles, i)
        article = self.articles[nth] if nth < len(self.articles) else len(self.all) - 1
        end = self.closed_by.get(i, article)
        if i in self.closed_by and self.all[i].name in ASIDE - WRAPPERS:
            return end, False, False
        held = self.all[end].before - self.all[i].before
        return end, article < end, held >= LINE_CHARS and 2 * held > self.all[-1].before


def page_lines(page: str) -> list[tuple[str, int, bool]]:
    """The page's lines outside noise: text, length without that of links
    (0 for a gap), and whether the line lies in an article or main element.
    One within noise doesn't count as such, unless most text lies there."""
    lines: list[tuple[str, int, bool]] = []
    texts: list[str] = []
    linked, main, link = 0, 0, False
    tags = Tags(page)
    at, i, doubtful = 0, 0, -1  # up to tag `doubtful`, articles lie within noise

    def close() -> None:
        nonlocal linked
        if text := " ".join(html.unescape("".join(texts)).split()):
            lines.append((text, max(0, len(text) - linked) if linked < 0.8 * len(text) else 0, main > 0 and i > doubtful))
        texts.clear()
        linked = 0

    while i < len(tags.all):
        tag = tags.all[i]
        between = page[at : tag.start]
        texts.append(between)
        linked += len(between) if link else 0
        at, name = tag.end, tag.name
        if not tag.closing and name and name not in VOID and name not in RAW and _is_noise(name, tag.attributes, main > 0):
            end, has_article, has_most = tags.noise_end(i)
            if not has_article and not has_most:
                if name in ASIDE or name in BLOCKS:
                    close()
                    if name in EDGES and not main:
                        lines.extend([("", 0, False)] * WINDOW)
                closed = i in tags.closed_by
                at, i = (tags.all[end].end, end + 1) if closed else (tags.all[end].start, end)
                continue
            if not has_most:
                close()
                doubtful = max(doubtful, end)
        if name in BLOCKS or name in WRAPPERS:
            close()
            main = max(0, main + (-1 if tag.closing else 1)) if name in MAIN else main
        elif name == "a":
            link = not tag.closing
        elif name in ("br", "td", "th"):
            texts.append(" ")
        i += 1
    close()
    return lines


def _window_sums(lines: list[tuple[str, int, bool]]) -> np.ndarray:
    """Text length of each line and the next ones, from WINDOW lines before
    the first one on."""
    lengths = np.array([0] * WINDOW + [n for _, n, _ in lines] + [0] * WINDOW)
    return np.convolve(lengths, np.ones(WINDOW, dtype=np.int64))[WINDOW - 1 :][: len(lengths)]


def _set_apart(lines: list[tuple[str, int, bool]]) -> list[tuple[str, int, bool]]:
    """The lines with a gap wherever an article or main element begins or ends.
    Single links in it, such as its title, count a little; lists of links don't."""
    out: list[tuple[str, int, bool]] = []
    for (inside, flows), run in groupby(lines, key=lambda line: (line[2], line[1] > 0)):
        run = list(run)
        if out and out[-1][2] != inside:
            out.extend([("", 0, inside)] * WINDOW)
        out.extend([(text, 1, True) for text, _, _ in run] if inside and not flows and len(run) < WINDOW else run)
    return out


def main_text(page: str | None) -> str:
    """The article of a page, its lines joined by line feeds; empty if there
    is none."""
    lines = page_lines(page or "")
    densest = int(_window_sums(lines).argmax())
    window = lines[max(densest - WINDOW, 0) : densest]
    marked = 2 * sum(n for _, n, inside in window if inside) > sum(n for _, n, _ in window)
    if marked:
        lines = _set_apart(lines)
    sums = _window_sums(lines)
    flowing = np.diff((sums > 0).astype(np.int8), prepend=0, append=0)
    surges, dives = np.flatnonzero(flowing > 0), np.flatnonzero(flowing < 0)
    if not len(surges):
        return ""
    peaks = [int(sums[a:b].max()) for a, b in zip(surges, dives)]
    least = min(max(peaks), max(LINE_CHARS, max(peaks) // 4))
    # A sum surges WINDOW - 1 lines before the first line with text.
    found = [(lines[max(a - 1, 0) : b - WINDOW], peak) for a, b, peak in zip(surges, dives, peaks)]
    return "\n".join(text for stretch, peak in found if peak >= least or (marked and stretch[-1][2]) for text, _, _ in stretch if text)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, `text` and its `n_chars` for every page. Null and empty
    pages have an empty text; broken markup is read as far as it goes."""

    def extract(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [main_text(page) for page in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, type=pa.string()), pa.array([len(t) for t in texts], type=pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
