"""Main text of web pages by tag-path ratios.

Text of one role (paragraphs, menu entries, teasers) sits on one root-to-leaf path of
tags. Per page and path the mean text length and the mean number of punctuation marks are
taken, smoothed along the page, fused into one ratio, and cut at a threshold. The paths
above it give the place of the article: an <article> or <main> that holds most of their text,
or else the parts of the page they lie in. The article is then everything in that place but
elements whose tag or class name them as something else (menus, forms, adverts, ...).
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.session import ship_package

# A comment, another declaration, or a tag with its name and attributes; quotes count only after "=".
MARKUP = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?)*+)(?:>|\Z)", re.S)
NAMING = re.compile(r"\b(class|id|role|hidden|style)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template svg select button".split())
BLOCKS = frozenset(
    "html body address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
# Elements that an opening tag ends when they were left open, and where the search for them stops.
ENDS = {"li": ("li", ("ul", "ol")), "dt": ("dt dd", ("dl",)), "dd": ("dt dd", ("dl",)), "tr": ("tr td th", ("table",)),
        "td": ("td th", ("tr", "table")), "th": ("td th", ("tr", "table"))}
FURNITURE_TAGS = frozenset("head nav footer aside form menu dialog".split())
FURNITURE_NAMES = frozenset(
    "ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies "
    "consent gdpr notice notices alert sidebar aside menu nav navbar navigation breadcrumb breadcrumbs footer "
    "masthead comment comments respond discussion disqus share sharing social related recommended newsletter "
    "subscribe subscription popup modal overlay widget widgets pagination pager toolbar complementary contentinfo "
    "search login".split())
# Words that say nothing of the content; with them a name of a side element stays one, such as related-posts.
PLAIN_NAMES = frozenset(
    "area article articles bar block box button buttons container content form hidden icons inner inline item items link "
    "links list post posts row section stories unit wrap wrapper".split()) | {""}
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")
THRESHOLD = 0.4
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class _Page:
    """Elements of a page as parallel lists, and its blocks of text in page order."""

    def __init__(self, source: str, by_name: bool):
        self.parent, self.tag, self.path, self.furniture = [-1], [""], [0], [False]
        self.in_article, self.in_heading = [False], [False]
        self.paths: dict[tuple[int, str, tuple[str, ...]], int] = {}
        self.blocks: list[tuple[int, list[tuple[int, str]]]] = []
        self.by_name = by_name
        self.stack = [0]
        self.open_text: list[tuple[int, str]] = []
        self.block = 0
        at = 0
        while found := MARKUP.search(source, at):
            self.text(source[at:found.start()])
            at = found.end()
            if name := (found[2] or "").lower():
                if found[1]:
                    self.close(name)
                elif name in RAW:
                    end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(source, at)
                    at = end.end() if end else len(source)
                else:
                    self.open(name, found[3])
        self.text(source[at:])
        self.end_block()

    def text(self, raw: str) -> None:
        if raw:
            self.open_text.append((self.stack[-1], html.unescape(raw)))

    def end_block(self) -> None:
        if self.open_text:
            if any(not part.isspace() for _, part in self.open_text):
                self.blocks.append((self.block, self.open_text))
            self.open_text = []
        self.block = self.stack[-1]

    def open(self, name: str, attributes: str) -> None:
        if name == "br":
            self.text("\n")
        if name in BLOCKS:
            self.end_block()
            self.end_open("p", ())
            if name in ENDS:
                self.end_open(*ENDS[name])
        if name in VOID:
            return
        above = self.stack[-1]
        inside = self.in_article[above]
        words = self.names(attributes, inside) if attributes and self.by_name else ()
        self.parent.append(above)
        self.tag.append(name)
        self.path.append(self.paths.setdefault((self.path[above], name, words), len(self.paths) + 1))
        self.furniture.append(self.furniture[above] or self.is_furniture(name, words, inside))
        self.in_article.append(inside or name in ("article", "main"))
        self.in_heading.append(self.in_heading[above] or name in HEADINGS)
        self.stack.append(len(self.tag) - 1)
        if name in BLOCKS:
            self.block = self.stack[-1]

    def names(self, attributes: str, inside: bool) -> tuple[str, ...]:
        """Class names and ids; inside an article ids do not count, since they often repeat the words of a heading."""
        words = []
        for key, *values in NAMING.findall(attributes):
            value = "".join(values).lower()
            if key.lower() == "hidden" or key.lower() == "style" and re.search(r"display\s*:\s*none", value):
                words.append("hidden")
            elif key.lower() != "style" and not (inside and key.lower() == "id"):
                words += value.split()
        return tuple(words)

    def is_furniture(self, name: str, words: Sequence[str], inside: bool) -> bool:
        if name in FURNITURE_TAGS or name == "header" and not inside:
            return True
        if name in ("html", "body", "article", "main") and not any(w.startswith("comment") for w in words):
            return False
        for word in words:
            parts = re.split(r"[^a-z]+", word)
            if inside and not FURNITURE_NAMES.union(PLAIN_NAMES).issuperset(parts):
                continue  # such as related-work: a section of the article
            if word == "hidden" or FURNITURE_NAMES.intersection(parts) and not {"no", "has", "with"}.intersection(parts):
                return True
            if not inside and parts[-1] == "header":
                return True
        return False

    def end_open(self, names: str, stop: Sequence[str]) -> None:
        for depth in range(len(self.stack) - 1, 0, -1):
            tag = self.tag[self.stack[depth]]
            if tag in names.split():
                del self.stack[depth:]
                return
            if tag in stop or names == "p" and tag in BLOCKS:
                return

    def close(self, name: str) -> None:
        if name in BLOCKS:
            self.end_block()
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.tag[self.stack[depth]] == name:
                del self.stack[depth:]
                break
        if name in BLOCKS:
            self.block = self.stack[-1]

    def parts(self, place: int) -> list[int]:
        """For each element the child of ``place`` that holds it, ``place`` for itself, or -1 outside."""
        part = [-1] * len(self.tag)
        part[place] = place
        for e in range(place + 1, len(self.tag)):
            part[e] = e if self.parent[e] == place else part[self.parent[e]]
        return part


def _smooth(xs: list[float]) -> list[float]:
    return [(a + 2 * b + c) / 4 for (a, b), (_, c) in pairwise(pairwise([xs[0], *xs, xs[-1]]))]


def _content_blocks(page: _Page, blocks: list[int]) -> set[int]:
    """Blocks with a leaf on a path whose fused ratio passes the threshold."""
    length, marks, leaves = defaultdict(int), defaultdict(int), defaultdict(int)
    order = []
    for b in blocks:
        for element, part in page.blocks[b][1]:
            if part.isspace():
                continue
            path = page.path[element]
            order.append((b, path, len(part)))
            leaves[path] += 1
            length[path] += len(part)
            marks[path] += len(PUNCTUATION.findall(part))
    by_length = _smooth([length[p] / leaves[p] for _, p, _ in order])
    by_marks = _smooth([marks[p] / leaves[p] for _, p, _ in order])
    fused = [(a * (1 + m)) ** 0.5 for a, m in zip(by_length, by_marks)]
    return {b for (b, _, _), ratio in zip(order, fused) if ratio >= THRESHOLD * max(fused)}


def _article(page: _Page) -> list[int]:
    """Numbers of the blocks that make up the article."""
    blocks = [b for b, (element, _) in enumerate(page.blocks) if not page.furniture[element]]
    if not blocks:
        return []
    content = _content_blocks(page, blocks)
    held = [0] * len(page.tag)
    for b in content:
        held[page.blocks[b][0]] += sum(len(part) for _, part in page.blocks[b][1])
    for e in range(len(held) - 1, 0, -1):
        held[page.parent[e]] += held[e]
    for tag in ("article", "main"):
        best = max((e for e, size in enumerate(held) if size and page.tag[e] == tag), key=lambda e: (held[e], -e), default=0)
        if best and 2 * held[best] > held[0]:
            part = page.parts(best)
            return [b for b in blocks if part[page.blocks[b][0]] >= 0]
    place = max(e for e, size in enumerate(held) if size == held[0])  # the innermost around all content
    part = page.parts(place)
    kept = {part[page.blocks[b][0]] for b in content}
    return [b for b in blocks if (own := part[page.blocks[b][0]]) >= 0 and (own in kept or page.in_heading[page.blocks[b][0]])]


def main_text(source: str | None) -> str:
    """The article of one page: its blocks in page order, two line feeds between them."""
    if not source:
        return ""
    for by_name in (True, False):  # a page may name its only text like a side element
        page = _Page(source, by_name)
        if chosen := _article(page):
            texts = (" ".join("".join(part for _, part in page.blocks[b][1]).split()) for b in chosen)
            return "\n\n".join(t for t in texts if t)
    return ""


def extract_main_text(pages: DataFrame, keep: Sequence[str] = ("page_id", "url"), html_col: str = "html") -> DataFrame:
    """(kept columns, text, n_chars) of every page, in one pass without a shuffle.

    A null, empty or text-free page has an empty text. Broken markup (missing, crossed or
    cut-off tags) is read as far as it goes. Rows are independent of each other; repeated
    rows give repeated results, and columns other than ``keep`` are left out.
    """
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(source) for source in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())],
                                             names=[*batch.schema.names[:-1], "text"])

    rows = pages.select(*[F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)], F.col(html_col).cast("string").alias("html"))
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]] + ["text string"])
    return rows.mapInArrow(run, schema).select(
        *[F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)], "text", F.length("text").cast("long").alias("n_chars"))
