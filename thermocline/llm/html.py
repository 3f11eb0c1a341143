"""Layout-aware rendering of web pages to plain text.

Each page is parsed into a tree of elements with HTML's implied tags (an open
paragraph ends at the next block, a list item at the next item, a cell at the
next cell, ...), then rendered as a browser would lay it out: invisible
elements print nothing, white space collapses, blocks start on lines of their
own, paragraphs and headings stand apart by an empty line, list items carry
bullets or numbers, preformatted text keeps its lines, and the cells of a
table are padded into aligned columns.

Pages are independent, so the work is one pass over the rows. Defined results:
null or empty markup gives empty text; unknown tags are inline; tags that are
never closed end with their parent; a lone ``<`` is text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from thermocline.llm.words import map_texts

# Elements that print nothing.
INVISIBLE = frozenset(
    "head title style script template noscript iframe object datalist audio video canvas colgroup".split()
)
# Elements of drawings and formulas that print nothing; a drawing shows text only inside the second set.
FOREIGN_INVISIBLE = frozenset("defs desc metadata symbol annotation annotation-xml".split())
DRAWN = ("text", "foreignobject")
# Elements whose content is text up to their own end tag.
RAW = frozenset("script style textarea title iframe noscript".split())
RAW_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.I) for tag in RAW}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Blocks with an empty line around them, and blocks without.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr".split())
PLAIN = frozenset(
    "html body div article aside nav section main header footer address form fieldset figcaption details summary"
    " li dt dd tr caption thead tbody tfoot center".split()
)
BLOCKS = SPACED | PLAIN
LISTS = frozenset("ul ol menu".split())
# An opening tag ends these open elements, if no element of the second set lies between.
IMPLIED_ENDS = {
    "li": ({"li"}, LISTS),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}
# These end at the first text or opening tag that cannot stand in them.
ONLY_HOLD = {
    "head": frozenset("base basefont bgsound link meta noframes noscript script style template title".split()),
    "colgroup": frozenset(("col", "template")),
}
# An end tag does not reach beyond these.
SCOPES = frozenset("table td th caption".split())
END_BARRIERS = {
    "table": frozenset(),
    **dict.fromkeys("tr td th caption thead tbody tfoot".split(), frozenset({"table"})),
}

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>?",
    re.S,
)
ATTRIBUTE = re.compile(r"([^\s/>=][^\s/>=]*+)(?:\s*+=\s*+(?:\"([^\"]*+)\"?|'([^']*+)'?|([^\s>\"'][^\s>]*+)))?")
# Attributes without these words hide nothing.
MAY_HIDE = re.compile("hidden|style", re.I)
# Widest padding of a table column; longer cells are printed whole, unaligned.
MAX_WIDTH = 40
# A table inside so many others is laid out as a plain block.
MAX_NESTED_TABLES = 12
# White space that collapses; a single space already is one.
SPACE = re.compile(r"[\t\n\r\f][ \t\n\r\f]*+| [ \t\n\r\f]++")


def attributes(attrs: str) -> dict[str, str]:
    """Names and values of a tag's attributes; the first of a name counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(attrs):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


def hides(attrs: str) -> bool:
    """Whether a tag's attributes make its element invisible."""
    named = attributes(attrs)
    parts = (part.partition(":") for part in named.get("style", "").lower().split(";"))
    style = {name.strip(): value.replace("!important", "").strip() for name, _, value in parts}
    # A stated display overrides the attribute.
    display = style.get("display") or ("none" if "hidden" in named else "")
    return display == "none" or style.get("visibility") == "hidden"


class Element:
    __slots__ = ("tag", "attrs", "hidden", "own_line", "start", "children")

    def __init__(self, tag: str, attrs: str = ""):
        self.tag = tag
        self.attrs = attrs
        self.hidden = tag in INVISIBLE or (bool(attrs) and MAY_HIDE.search(attrs) is not None and hides(attrs))
        # Options and texts of drawings are no blocks of a page, but stand on lines of their own.
        self.own_line = tag == "option"
        found = re.match(r"\s*(-?\d{1,9})", attributes(attrs).get("start", "")) if tag == "ol" and attrs else None
        self.start = int(found[1]) if found else 1
        self.children: list[Element | str] = []


def parse(markup: str) -> Element:
    """The element tree of a page."""
    root = Element("html")
    stack = [root]
    open_tags: defaultdict[str, int] = defaultdict(int)
    at, size = 0, len(markup)

    def close(ends: Collection[str], barrier: Collection[str]) -> None:
        for tag in ends:
            if open_tags[tag]:
                break
        else:
            return
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in ends:
                while len(stack) > depth:
                    open_tags[stack.pop().tag] -= 1
                return
            if stack[depth].tag in barrier:
                return

    while at < size:
        less = markup.find("<", at)
        token = TOKEN.match(markup, less) if less >= 0 else None
        # A "<" that opens no tag is text.
        to = less if token else less + 1 if less >= 0 else size
        if to > at:
            text = markup[at:to]
            if stack[-1].tag in ONLY_HOLD and not text.isspace():
                close((stack[-1].tag,), ())
            if not open_tags["svg"] or any(open_tags[tag] for tag in DRAWN):
                stack[-1].children.append(unescape(text) if "&" in text else text)
        at = token.end() if token else to
        if not token or not token["tag"]:
            continue
        tag = token["tag"].lower()
        if token["end"]:
            if tag == "br" or tag == "p" and not open_tags["p"]:
                stack[-1].children.append(Element(tag))
            else:
                close((tag,), END_BARRIERS.get(tag, SCOPES))
            continue
        if tag == "html":
            continue
        if tag not in ONLY_HOLD.get(stack[-1].tag, (tag,)):
            close((stack[-1].tag,), ())
        if tag in BLOCKS:
            close(("p",), SCOPES)
        if tag in IMPLIED_ENDS:
            close(*IMPLIED_ENDS[tag])
        if tag == "table" and open_tags[tag] >= MAX_NESTED_TABLES:
            tag = "div"
        element = Element(tag, token["attrs"])
        stack[-1].children.append(element)
        if open_tags["svg"] or open_tags["math"] or tag in ("svg", "math"):
            element.hidden |= tag in FOREIGN_INVISIBLE
            element.own_line = tag == "text"
            if token["attrs"].endswith("/") or token[0].endswith("/>"):
                continue
        if tag in RAW:
            end = RAW_ENDS[tag].search(markup, at)
            if tag == "textarea":
                element.children.append(unescape(markup[at : end.start() if end else size]).removeprefix("\n"))
            at = end.end() if end else size
        elif tag not in VOID:
            stack.append(element)
            open_tags[tag] += 1
    return root


class Page:
    """Lines of text under construction."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False  # an empty line is due before the next text
        self.space = False  # a collapsed space is due before the next text
        self.indent = ""
        self.bullet = ""

    def write(self, text: str) -> None:
        """Add inline text with collapsed white space."""
        words = SPACE.sub(" ", text)
        if words == " " or not words:
            self.space |= bool(words)
            return
        if not self.line:
            words = words.lstrip(" ")
            self.open_line()
        elif self.space and words[0] != " ":
            self.line.append(" ")
        self.space = words[-1] == " "
        self.line.append(words[:-1] if self.space else words)

    def open_line(self) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.line.append(self.indent + self.bullet)
        if self.bullet:
            self.indent += " " * len(self.bullet)
            self.bullet = ""

    def end_line(self, spaced: bool = False) -> None:
        if self.line:
            self.lines.append("".join(self.line).rstrip(" "))
            self.line = []
        self.space = False
        self.gap |= spaced

    def exact(self, text: str) -> None:
        """Add preformatted text, line by line."""
        for k, line in enumerate(text.expandtabs(8).split("\n")):
            if k:
                if not self.line:
                    self.open_line()
                self.end_line()
            if line:
                if not self.line:
                    self.open_line()
                elif self.space:
                    self.line.append(" ")
                self.space = False
                self.line.append(line)

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines)


def shown_options(select: Element) -> list[Element | str]:
    """What a selection shows: all options of a list, else the chosen one."""
    named = attributes(select.attrs)
    if "multiple" in named or re.fullmatch(r"\s*0*([2-9]|[1-9]\d+)\s*", named.get("size", "")):
        return select.children
    options, todo = [], select.children[::-1]
    while todo:
        node = todo.pop()
        if isinstance(node, Element) and not node.hidden:
            if node.tag == "option":
                options.append((node, attributes(node.attrs)))
            else:
                todo.extend(reversed(node.children))
    chosen = [o for o, a in options if "selected" in a][-1:] or [o for o, a in options if "disabled" not in a][:1]
    return chosen[0].children if chosen else []


def render(root: Element) -> str:
    """All visible text of a tree, laid out in lines."""
    page = Page()
    # Explicit stack, so that deeply nested pages need no deep recursion.
    todo: list[tuple] = [("open", root, False)]
    counters: list[int | None] = []
    while todo:
        what, node, exact = todo.pop()
        if what == "close":
            tag, indent = node
            if tag in LISTS:
                counters.pop()
            page.end_line(tag in SPACED and not (tag in LISTS and counters))
            page.bullet = ""
            page.indent = indent
        elif isinstance(node, str):
            page.exact(node) if exact else page.write(node)
        elif node.hidden:
            continue
        elif node.tag == "br":
            if not page.line:
                page.open_line()
            page.end_line()
        elif node.tag == "table":
            page.end_line(True)
            for line in table_lines(node):
                page.exact(line)
                page.end_line()
            page.end_line(True)
        else:
            tag = node.tag
            if tag in BLOCKS or tag in LISTS or node.own_line:
                nested = tag in LISTS and bool(counters)
                # A list item's first block goes on the bullet's line.
                page.end_line(tag in SPACED and not nested and not page.bullet)
                todo.append(("close", (tag, page.indent), exact))
            if tag in LISTS:
                counters.append(node.start if tag == "ol" else None)
            elif tag == "li":
                number = counters[-1] if counters else None
                page.bullet = "- " if number is None else f"{number}. "
                if number is not None:
                    counters[-1] = number + 1
            elif tag in ("dd", "blockquote"):
                page.indent += "  "
            inner = exact or tag in ("pre", "textarea")
            children = shown_options(node) if tag == "select" else node.children
            todo.extend(("open", child, inner) for child in reversed(children))
    return page.text()


def table_lines(table: Element) -> list[str]:
    """A table's rows as lines, its cells padded to the width of their column."""
    lines: list[str] = []
    rows: list[list[list[str]]] = []
    todo = list(reversed(table.children))
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            if node.strip():
                lines.append(SPACE.sub(" ", node).strip())
        elif node.hidden:
            continue
        elif node.tag in ("thead", "tbody", "tfoot"):
            todo.extend(reversed(node.children))
        elif node.tag == "tr":
            cells = [c for c in node.children if isinstance(c, str) and c.strip() or isinstance(c, Element) and not c.hidden]
            rows.append([cell_lines(c) for c in cells])
        elif text := "\n".join(cell_lines(node)):
            lines.extend(text.split("\n"))
    widths: list[int] = []
    for row in rows:
        # A cell that spans lines of prose does not widen its column.
        for k, cell in enumerate(row):
            widths.extend([0] * (k + 1 - len(widths)))
            widths[k] = max(widths[k], *(min(len(x), MAX_WIDTH) for x in cell), 0)
    for row in rows:
        for k in range(max((len(cell) for cell in row), default=0)):
            parts = [(cell[k] if k < len(cell) else "").ljust(w) for cell, w in zip(row, widths)]
            lines.append("  ".join(parts).rstrip())
    return lines


def cell_lines(cell: Element | str) -> list[str]:
    body = Element("div")
    body.children = [cell] if isinstance(cell, str) or cell.tag not in ("td", "th") else cell.children
    return render(body).split("\n")


def page_text(markup: str | None) -> str:
    return render(parse(markup)) if markup else ""


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the rendered visible text of each page's ``html`` column.

    All other columns stay; one named ``text`` is replaced.
    """

    def compute(markup: pa.Array) -> list[pa.Array]:
        return [pa.array([page_text(m) for m in markup.to_pylist()], pa.string())]

    keep = [c for c in pages.columns if c != html]
    return map_texts(pages, compute, [StructField("text", StringType())], text=html, keep=keep)
