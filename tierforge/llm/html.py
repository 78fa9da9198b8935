"""Main text of web pages by composite text density.

Every block element gets its characters per tag, lowered where links hold much of the text. The
subtree whose children have the highest sum of densities holds the article; menus, adverts and
forms are short, full of links, or marked as such. Neighbours of that subtree belong to the article
if they are at least as dense as the thinnest element between it and the body.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.sources.tables import read_table

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^\"'>]++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>", re.S)
_MARKS = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

#: Elements whose content is never text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
#: Elements around the article.
AROUND = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
#: Words in a class, id or role that mark adverts, notices and readers' comments.
FOREIGN = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
    r"footer|masthead|comments?|disqus|replies|contentinfo)(?:$|[\s_-])", re.I)
#: Words that mark lists of links. A part of the article may have such a name too, so these need the links as well.
LINKING = re.compile(r"(?:^|[\s_-])(?:nav|navbar|navigation|menu|breadcrumbs?|sidebar|share|social|related|search|complementary)(?:$|[\s_-])", re.I)
#: Adverts inside a line of text.
ADVERT = re.compile(r"(?:^|[\s_-])(?:ad|ads|advert\w*|sponsor\w*|promo\w*)(?:$|[\s_-])", re.I)
#: Names that tell what a page has or lacks, such as no-sidebar, say nothing about the element itself.
_STATE = re.compile(r"(?:^|(?<=\s))(?:no|not|with|without|has|have|is|show|hide)[-_]\S+", re.I)
#: Shorter parts with a linking name go even without links. About 140 characters, counted without spaces as in all blocks.
_SHORT = 115
VOID = {"br", "img", "hr", "meta", "link", "input", "area", "base", "col", "embed", "source", "track", "wbr"}
#: Elements inside a line of text; all others begin a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q",
          "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that a new one of the same group ends.
ITEMS = ({"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"})


class Block:
    """A block element: its text runs and child blocks in page order, and counts over its subtree."""

    __slots__ = ("around", "chars", "density", "link_chars", "links", "marks", "name", "parent", "parts", "tags")

    def __init__(self, name: str, parent: Block | None, around: bool = False, marks: str = ""):
        self.name, self.parent, self.around, self.marks, self.parts = name, parent, around, marks, []
        self.chars = self.link_chars = self.links = 0
        self.tags, self.density = 1, 0.0


def _names(attributes: str) -> str:
    """The class, id and role of a tag, without names of a page's state."""
    if "=" not in attributes:
        return ""
    return _STATE.sub("", " ".join(filter(None, (x for t in _MARKS.findall(attributes) for x in t))))


def leave_out_marked(blocks: list[Block]) -> None:
    """Mark blocks as around the article by their names, and all blocks inside them.

    A block that holds the page's heading and most of its text is no advert, whatever its name.
    """
    size, links, heads = ({id(b): v for b, v in zip(blocks, values, strict=True)} for values in (
        [b.chars for b in blocks], [b.link_chars for b in blocks], [b.name in ("h1", "main") for b in blocks]))
    for b in reversed(blocks[1:]):
        for totals in (size, links, heads):
            totals[id(b.parent)] += totals[id(b)]
    for b in blocks[1:]:
        n = size[id(b)]
        marked = FOREIGN.search(b.marks) or (LINKING.search(b.marks) and (n < _SHORT or 3 * links[id(b)] > n))
        wraps = heads[id(b)] and 2 * n > size[id(blocks[0])]
        b.around = b.around or b.parent.around or bool(marked and not wraps and b.name not in ("article", "main"))


def parse(page: str) -> tuple[Block, list[Block]]:
    """The tree of blocks below the body, and its blocks in page order."""
    root = node = Block("body", None)
    blocks, at, in_link = [root], 0, False

    def text(run: str) -> None:
        if run:
            run = html.unescape(run) if "&" in run else run
            node.parts.append(run)
            n = len(run) - run.count(" ")
            node.chars += n
            node.link_chars += n * in_link

    while m := _TAG.search(page, at):
        text(page[at:m.start()])
        at, name = m.end(), (m[2] or "").lower()
        if not name or name in ("html", "body"):
            continue
        if name in RAW:
            if not m[1] and not m[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif name in INLINE:
            if name == "a":
                in_link = not m[1]
                node.links += in_link
            elif name == "br":
                node.parts.append(" ")
            # An advert within a line is cut out of it, with all that it holds.
            if m[1]:
                up = node
                while up.name in INLINE and up.name != name:
                    up = up.parent
                node = up.parent if up.name in INLINE else node
            elif name not in VOID and (node.name in INLINE or ADVERT.search(_names(m[3]))):
                new = Block(name, node, True)
                node.parts.append(new)
                blocks.append(new)
                node = new
        elif m[1]:
            up = node
            while up is not root and up.name != name:
                up = up.parent
            node, in_link = (up.parent if up is not root else node), False
        else:
            # A block ends an open paragraph; an item ends the item before it.
            if node.name == "p":
                node = node.parent
            same = next((g for g in ITEMS if name in g), ())
            up = node
            while same and up is not root and up.name not in ("ul", "ol", "dl", "table", "select"):
                if up.name in same:
                    node = up.parent
                    break
                up = up.parent
            in_article = name == "header" and _inside(node, ("article", "main"))
            new = Block(name, node, node.around or name in AROUND or (name == "header" and not in_article), _names(m[3]))
            node.parts.append(new)
            blocks.append(new)
            if name not in VOID:
                node = new
    text(page[at:])
    return root, blocks


def _inside(node: Block | None, names: tuple[str, ...]) -> Block | None:
    while node is not None and node.name not in names:
        node = node.parent
    return node


def article_root(root: Block, blocks: list[Block]) -> Block:
    """The subtree that holds the article."""
    for b in reversed(blocks[1:]):
        if not b.around:
            up = b.parent
            up.chars, up.link_chars, up.links, up.tags = up.chars + b.chars, up.link_chars + b.link_chars, up.links + b.links, up.tags + b.tags
    linked = root.link_chars / max(1, root.chars)
    own = [b for b in blocks if not b.around]
    for b in own:
        links = max(1, b.link_chars)
        base = math.log(b.chars / max(1, b.chars - b.link_chars) * b.link_chars + linked * b.chars + math.e)
        b.density = b.chars / b.tags * math.log1p(b.chars / links * b.tags / max(1, b.links)) / math.log1p(base)

    def total(b: Block) -> float:
        inner = [p.density for p in b.parts if isinstance(p, Block) and not p.around]
        return sum(inner) if inner else b.density

    best = max(own, key=total)  # the outermost of equals: it comes first
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    least = min(b.density for b in path)
    for up in path[1:]:
        if any(isinstance(p, Block) and p not in path and not p.around and p.density >= max(least, 1e-9) for p in up.parts):
            best = up
    return _inside(best, ("article", "main")) or best


def extract_text(page: str | None) -> str:
    """Main text of a page, a line for each block; empty for a page without any."""
    if not page:
        return ""
    root, blocks = parse(page)
    leave_out_marked(blocks)
    text = _text_of(article_root(root, blocks))
    if not text and any(b.marks for b in blocks):
        # The names took everything, so they can't mean what they usually do.
        text = _text_of(article_root(*parse(page)))
    return text


def _text_of(block: Block) -> str:
    lines: list[str] = []
    run: list[str] = []

    def flush() -> None:
        if line := " ".join("".join(run).split()):
            lines.append(line)
        run.clear()

    todo: list = [block]
    while todo:
        x = todo.pop()
        if isinstance(x, str):
            run.append(x)
            continue
        if x is not None and x.around and x.name in INLINE:
            continue
        flush()
        if x is not None and not x.around:
            todo.append(None)
            todo.extend(reversed(x.parts))
    flush()
    return "\n".join(lines)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``pages`` (html and any other columns) with ``text`` instead of html, and its ``n_chars``.

    NULL, empty and text-free pages give an empty text; repeated rows give equal ones; an empty table
    gives no rows; pages of any length are read whole. Columns named text or n_chars are replaced.
    """
    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in batches:
            yield s.map(extract_text, na_action=None)

    df = pages.drop("text", "n_chars").withColumn("text", main_text("html")).drop("html")
    return df.withColumn("n_chars", F.length("text").cast("bigint"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(read_table(spark, root, "pages").select("page_id", "url", "html"))
