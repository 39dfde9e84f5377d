"""Main text of web pages by wrapper induction.

Pages of one host share a template.  A few example pages of each host are
parsed and their trees aligned by simple tree matching.  Nodes with the same
text everywhere belong to the template; the varying ones, and those that a
single page has, are slots, and the smallest container around all slots is
where the host keeps its articles.  Every page is then read from that
container, which is told from others of its name by their fixed texts.  Blocks
inside it that all example pages have, such as notices, are left out.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.llm.common import map_keyed, slices, stored, table

EXAMPLES = 8
FIXED_PAGES = 4  # so many examples must agree on a block before it counts as the template's
MAX_DEPTH = 100
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|</?[a-zA-Z](?:[^>\"']|\"[^\"]*\"|'[^']*')*>|</?[a-zA-Z][^>]*>|[^<]+|<", re.DOTALL)
TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
ATTRIBUTE = re.compile(r"([^\s\"'<>/=]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
HIDING_STYLE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
SPACE = re.compile(r"\s+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg math".split())
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption td th address summary".split())
CONTAINERS = frozenset("html body article main section div ul ol dl table thead tbody tfoot tr figure details hgroup center "
                       "nav header footer aside form fieldset head".split())
BLOCKS = TEXT_BLOCKS | CONTAINERS
#: Elements that never hold the article.
ASIDE = frozenset("head nav footer aside form button select dialog menu".split()) | RAW
#: Parts of class, id and role names that mark what surrounds an article.
MARKS = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
                  "cookies consent discussion disqus footer login masthead menu modal nav navbar navigation newsletter notice notices overlay pager pagination "
                  "popup promo promotion related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe "
                  "toolbar widget widgets".split())
#: Those marks that articles are also about; they count only beside words for parts of a page.
TOPICAL = frozenset("banner discussion notice notices promotion reply replies respond search share sharing social".split())
PAGE_PARTS = frozenset("area article bar block body box button buttons container content form group icon icons inner left link links list main page "
                       "panel post right row section site text top wrap wrapper".split())
#: Open elements that a start tag closes, by tag; any block closes an open paragraph.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table article section div main body".split())


class Node:
    """An element with its name, children and own text; ``aside`` marks what is not part of an article."""

    __slots__ = ("aside", "children", "depth", "name", "tag")

    def __init__(self, tag: str, name: str, aside: bool, depth: int):
        self.tag, self.name, self.aside, self.depth = tag, name, aside, depth
        self.children: list[Node | str] = []


def _is_hidden(source: str) -> bool:
    """Whether a start tag hides its element: by an attribute ``hidden``, for readers of screens, or by its style."""
    for name, value in ATTRIBUTE.findall(source, TAG.match(source).end()):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true" or name == "style" and HIDING_STYLE.search(value):
            return True
    return False


def _is_marked(name: str) -> bool:
    """Whether a class, id or role names a part of the page that surrounds an article."""
    parts = set(re.split(r"[^a-z]+", name)) - {""}
    return not (MARKS - TOPICAL).isdisjoint(parts) or not TOPICAL.isdisjoint(parts) and parts <= TOPICAL | PAGE_PARTS


def _is_aside(tag: str, source: str, above: list[Node]) -> bool:
    if tag in ASIDE or tag == "header" and above[-1].tag != "section" and all(node.tag not in ("article", "main") for node in above):
        return True
    if "=" not in source and "hidden" not in source.lower():
        return False
    if _is_hidden(source):
        return True
    names = (name for value in NAMES.findall(source) for name in value.strip("\"'").lower().split())
    return tag not in ("html", "body", "article", "main") and any(map(_is_marked, names))


def parse(page: str | None) -> Node:
    """The element tree of a page; unclosed, misnested and stray tags are taken as browsers do."""
    root = Node("", "", False, 0)
    stack, at, page = [root], 0, page or ""
    while match := TOKEN.match(page, at):
        source, at = match.group(), match.end()
        tag = TAG.match(source)
        if tag is None:
            if not source.startswith(("<!", "<?")):
                stack[-1].children.append(source)
            continue
        closing, name = tag[1], tag[2].lower()
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == name), 0)
            if depth:
                del stack[depth:]
            continue
        if name in BLOCKS:
            _close(stack, {"p"}, BLOCKS - {"p"})
        if name in CLOSES:
            _close(stack, CLOSES[name], SCOPES)
        parent = stack[-1]
        node = Node(name, f"{name}.{'.'.join(v.strip(chr(34) + chr(39)) for v in NAMES.findall(source))}" if "=" in source else name,
                    _is_aside(name, source, stack), parent.depth + 1)
        parent.children.append(node)
        if name in ("article", "main", "h1"):  # a form around the whole page is no form of its own
            for around in stack:
                around.aside &= around.tag != "form"
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and not source.endswith("/>") and (node.depth < MAX_DEPTH or node.aside):
            stack.append(node)
    return root


def _close(stack: list[Node], tags: set[str], until: frozenset[str]) -> None:
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag in tags:
            del stack[i:]
            return
        if stack[i].tag in until:
            return


def blocks(node: Node) -> list[str]:
    """Text blocks of the article part of ``node`` in page order, without surrounding or repeated white space."""
    found: list[str] = []
    line: list[str] = []

    def end() -> None:
        text = SPACE.sub(" ", html.unescape("".join(line))).strip()
        if text:
            found.append(text)
        line.clear()

    def walk(part: Node) -> None:
        for child in part.children:
            if isinstance(child, str):
                line.append(child)
            elif child.tag == "br":
                line.append(" ")
            elif not child.aside:
                block = child.tag in BLOCKS or child.tag == "hr" or child.tag == "header"
                if block:
                    end()
                walk(child)
                if block:
                    end()

    walk(node)
    end()
    return found


class Slot:
    """A template node: its elements in the aligned pages, the distinct texts they have there, and its children."""

    def __init__(self, node: Node):
        self.name, self.tag, self.nodes = node.name, node.tag, [node]
        self.texts = {_own_text(node)}
        self.children = _runs(node)


def _own_text(node: Node) -> str:
    """Text of an element that holds text; equal neighbours in a run are compared as one."""
    return " ".join(blocks(node)) if node.tag not in CONTAINERS and node.tag else "".join(c for c in node.children if isinstance(c, str)).strip()


def _runs(node: Node) -> list[Slot]:
    """Template nodes of the article part; neighbours of one name, such as paragraphs, are one node."""
    found: list[Slot] = []
    for child in node.children:
        if isinstance(child, str) or child.aside or child.tag in VOID:
            continue
        slot = Slot(child)
        if found and found[-1].name == slot.name and slot.tag in TEXT_BLOCKS:
            found[-1].texts = {" ".join([*found[-1].texts, *slot.texts])}
        else:
            found.append(slot)
    return found


def match_trees(left: Slot, right: Slot) -> tuple[int, list]:
    """Simple tree matching: the largest number of node pairs that keep names, order and ancestry, and the pairs."""
    if left.name != right.name:
        return 0, []
    rows, columns = left.children, right.children
    best = [[(0, None)] * (len(columns) + 1) for _ in range(len(rows) + 1)]
    for i, a in enumerate(rows, 1):
        for j, b in enumerate(columns, 1):
            size, pairs = match_trees(a, b)
            best[i][j] = max([(best[i - 1][j - 1][0] + size, (i - 1, j - 1, pairs)), (best[i - 1][j][0], (i - 1, j, None)),
                              (best[i][j - 1][0], (i, j - 1, None))], key=lambda choice: choice[0])
    i, j, found = len(rows), len(columns), [(left, right)]
    while i and j:
        i, j, pairs = best[i][j][1]
        found += pairs or []
    return best[-1][-1][0] + 1, found


def merge_tree(template: Slot, other: Slot) -> None:
    """Add a page to the template: texts of matched nodes, and the nodes that the template lacks at their place."""
    pairs = match_trees(template, other)[1]
    partner = {id(match): slot for slot, match in pairs}
    for slot, match in pairs:
        slot.texts |= match.texts
        slot.nodes += match.nodes
        at = 0
        for child in match.children:
            if id(child) in partner:
                at = next(i for i, c in enumerate(slot.children) if c is partner[id(child)]) + 1
            else:
                slot.children.insert(at, child)
                at += 1


def induce_wrapper(pages: list[str | None]) -> str:
    """The way to the container of the varying texts in pages of one template, and its fixed blocks, as JSON; empty if nothing varies.

    Each step is the container's name and the checksums of the texts that other
    containers of that name have beside it; fixed blocks are checksums too.
    """
    template, *others = [Slot(parse(page)) for page in pages]
    for other in others:
        merge_tree(template, other)
    steps = []
    for slot in _container(template, len(pages) > 1) or []:
        beside = {_checksum(node) for c in template.children if c is not slot and c.name == slot.name for node in c.nodes}
        steps.append([slot.name, sorted(beside)])
        template = slot
    fixed = _fixed_blocks(template.nodes) if len(template.nodes) == len(pages) else []
    return json.dumps([steps, fixed]) if steps or fixed else ""


def _fixed_blocks(containers: list[Node]) -> list[int]:
    """Checksums of the blocks that the aligned containers of all pages share.

    Where shared blocks make up most of the text the pages are versions of one
    article, and nothing is fixed.
    """
    texts = [blocks(node) for node in containers]
    shared = set(texts[0]).intersection(*texts[1:])
    size = sum(len(text) for own in texts for text in own if text in shared)
    if len(texts) < FIXED_PAGES or 2 * size > sum(len(text) for own in texts for text in own):
        return []
    return sorted(map(_text_checksum, shared))


def _text_checksum(text: str) -> int:
    return zlib.crc32(text.encode("utf-8", "replace"))


def _checksum(node: Node) -> int:
    return _text_checksum("\n".join(blocks(node)))


def _container(slot: Slot, varying: bool) -> list[Slot] | None:
    """The way from ``slot`` down to the smallest container of all texts (if ``varying``, of those that differ or that one page has)."""
    inside = [(child, path) for child in slot.children if (path := _container(child, varying)) is not None]
    own = any(slot.texts) and (not varying or len(slot.texts) > 1 or len(slot.nodes) == 1)
    if not inside and not own:
        return None
    only = inside[0] if len(inside) == 1 and not own else None
    if only and only[0].tag in CONTAINERS:
        return [only[0], *only[1]]
    return []


def main_text(page: str | None, wrapper: str = "") -> str:
    """Text blocks of the page's article, joined by newlines; a page without the host's container is read by itself."""
    root = parse(page)
    steps, fixed = json.loads(wrapper) if wrapper else ([], [])
    part = _follow(root, steps) if steps else None
    if part is None:
        own = _container(Slot(root), False)
        part = own[-1].nodes[0] if own else root
    return "\n".join(text for text in blocks(part) if not fixed or _text_checksum(text) not in fixed)


def _follow(node: Node, steps: list) -> Node | None:
    """The container that ``steps`` lead to, or the one around it where several could be meant, so that no text is lost."""
    for name, beside in steps:
        found = [c for c in node.children if isinstance(c, Node) and c.name == name and not c.aside]
        if beside or len(found) > 1:
            found = [c for c in found if c.children and _checksum(c) not in beside]
        if len(found) > 1:
            return node
        if not found:
            return None
        node = found[0]
    return node


def host_wrappers(pages: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """``(host, wrapper)`` from at most ``examples`` pages of each host, picked by a hash of their address."""
    order = Window.partitionBy("host").orderBy(F.xxhash64("url"), "version")
    picked = stored(pages.select("host", "url", "version").distinct().withColumn("place", F.row_number().over(order))
                    .where(F.col("place") <= examples).select("url", "version"), "page_examples")

    def induce(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [key[0]], "wrapper": [induce_wrapper(group.sort_values(["url", "version"])["html"].tolist())]})

    examples_of = pages.join(picked, ["url", "version"]).select("host", "url", "version", "html").dropDuplicates(["url", "version"])
    return examples_of.groupBy("host").applyInPandas(induce, "host string, wrapper string")


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)``: the main text of every page of ``(page_id, url, html)``.

    Null and empty pages give an empty text.  Pages without a host in their
    address are read by themselves, as are pages that lack their host's
    container.  Repeated rows repeat; other columns are ignored.
    """
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]+)", 1))
    keyed = pages.select("page_id", "url", "html", F.nullif(host, F.lit("")).alias("host"), F.xxhash64("html").alias("version"))
    wrappers = stored(host_wrappers(keyed.where("host IS NOT NULL AND length(html) > 0")), "page_wrappers")

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, "html"):
            texts = [main_text(page, wrapper or "") for page, wrapper in zip(frame["html"], frame["wrapper"])]
            yield frame[["page_id", "url"]].assign(text=texts)

    return map_keyed(keyed.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper"), "page_id", extract, "url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page, with its length in characters."""
    return extract_text(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
