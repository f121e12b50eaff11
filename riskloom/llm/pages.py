"""Text of web pages as a reader sees it.

A page becomes a tree with the end tags that HTML implies, hidden parts are
left out, and the rest is laid out: blocks on lines of their own, list items
with marks, table cells in aligned columns, also where cells span several of
them, preformatted text as it is. Labels
of drawings, formulas, filled text areas and chosen options are text too.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.common import with_text_columns

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head script style template noscript iframe object datalist audio video canvas title".split())
#: Blocks with an empty line around them, and those on a line of their own.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCK = SPACED | set(
    "html body address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup legend li main menu nav search section summary tr caption thead tbody tfoot".split()
)
#: An opening tag ends these open elements, up to the nearest of the limits.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    **{x: ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}) for x in ("thead", "tbody", "tfoot")},
    "body": ({"head"}, set()),
    "option": ({"option"}, {"select", "datalist", "optgroup"}),
    "optgroup": ({"option", "optgroup"}, {"select", "datalist"}),
    "input": ({"select"}, set()),
}
#: Tags that mean nothing outside a table.
TABLE_PARTS = set("caption colgroup col thead tbody tfoot tr td th".split())
#: What ends an open paragraph, and what shields one from outside.
ENDS_PARAGRAPH = BLOCK - {"html", "body", "tr", "caption", "thead", "tbody", "tfoot"}
PARAGRAPH_LIMITS = {"table", "td", "th", "caption", "button", "foreignobject", "desc", "mtext"}
#: Elements of drawings and formulas whose children are HTML again.
HOLDS_HTML = {"svg": {"foreignobject", "desc", "title"}, "math": {"mi", "mo", "mn", "ms", "mtext"}}
#: HTML elements that end an open drawing or formula.
ENDS_DRAWING = set(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split()
)
#: Parts of a drawing that are not drawn themselves.
UNDRAWN = set("defs desc metadata symbol clippath mask marker pattern".split())
#: Formula elements that show their first child only, and those that set their children apart.
FIRST_ONLY = {"semantics", "maction"}
APART = {"mfrac", "mtable", "mtr"}
#: Boxes inside a line, apart from the text around them.
BOXES = {"": {"textarea", "select", "option"}, "svg": {"text", "foreignobject"}, "math": set()}
IN_HEAD = set("base basefont bgsound link meta noscript script style template title head".split())
#: Properties that leave out an element with all it holds, and the values that do.
INVISIBLE = {"display": {"none"}, "content-visibility": {"hidden"}}
#: What an element's own ``visibility`` says; any other value is its parent's.
VISIBILITY = {"visible": True, "initial": True, "hidden": False, "collapse": False}
#: Table parts that ``visibility: collapse`` takes away.
COLLAPSIBLE = {"tr", "thead", "tbody", "tfoot"}
#: The most columns and rows that HTML lets one cell span.
MOST_COLUMNS, MOST_ROWS = 1000, 65534
STYLE_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
#: One declaration of a style attribute; strings and brackets may hold semicolons.
DECLARATION = re.compile(r"""(?:"[^"]*"?|'[^']*'?|\((?:"[^"]*"?|'[^']*'?|[^"')])*+\)?|[^;"'(])++""")
KEYWORDS = re.compile(r"[a-z][a-z -]*")
SPACE = re.compile(r"[ \t\n\r\f]+")


def declared(style: str) -> dict[str, str]:
    """The values that a style attribute gives ``visibility`` and the properties in
    ``INVISIBLE``; the last one counts, an important one before others."""
    values, important = {}, set()
    for declaration in DECLARATION.findall(STYLE_COMMENT.sub(" ", style)):
        name, _, value = declaration.lower().partition(":")
        name, (value, mark, _) = name.strip(), value.partition("!")
        if (name in INVISIBLE or name == "visibility") and KEYWORDS.fullmatch(value.strip()) and (mark or name not in important):
            values[name] = value.strip()
            if mark:
                important.add(name)
    return values


class Node:
    """An element; ``kind`` is svg or math for parts of drawings and formulas,
    ``inside`` the same for its children."""

    __slots__ = ("tag", "attributes", "children", "kind", "inside", "label")

    def __init__(self, tag: str, attributes: dict[str, str | None], parent: Node | None = None):
        self.tag, self.attributes, self.children = tag, attributes, []
        self.kind = tag if tag in HOLDS_HTML else parent.inside if parent else ""
        self.inside = "" if self.kind and self.holds_html() else self.kind
        self.label = self.kind == "svg" and (tag == "text" or parent.label)

    def holds_html(self) -> bool:
        if self.tag == "annotation-xml":
            return (self.attributes.get("encoding") or "").lower() in ("text/html", "application/xhtml+xml")
        return self.tag in HOLDS_HTML[self.kind]

    def style(self) -> dict[str, str]:
        style = declared(self.attributes.get("style") or "")
        if self.kind == "svg":
            return {x: (self.attributes.get(x) or "").strip().lower() for x in ("display", "visibility")} | style
        return style

    def hidden(self, style: dict[str, str]) -> bool:
        """Whether nothing of the element is seen, whatever its children say."""
        a = self.attributes
        return (
            self.tag in HIDDEN
            or "hidden" in a
            or any(style.get(name) in values for name, values in INVISIBLE.items())
            or self.tag in COLLAPSIBLE and style.get("visibility") == "collapse"
            or self.tag == "dialog" and "open" not in a
            or self.kind == "svg" and self.tag in UNDRAWN
            or self.kind == "math" and self.tag == "mphantom"
        )

    def boxed(self) -> bool:
        return self.tag in BOXES[self.kind] or self.label and self.tag == "tspan" and "x" in self.attributes

    def shown(self) -> list[Node | str]:
        """The children that can be seen."""
        if self.tag == "select":
            return self.chosen()
        if self.tag == "details" and "open" not in self.attributes:
            return [x for x in self.children if isinstance(x, Node) and x.tag == "summary"][:1]
        if self.tag in ("option", "optgroup") and self.attributes.get("label"):
            return [self.attributes["label"], *(self.children if self.tag == "optgroup" else [])]
        if self.inside == "svg" and not self.label:
            return [x for x in self.children if isinstance(x, Node)]
        if self.inside == "math":
            parts = [x for x in self.children if isinstance(x, Node) or x.strip()]
            if self.tag in FIRST_ONLY:
                return parts[:1]
            return [x for part in parts for x in (part, " ")][:-1] if self.tag in APART else parts
        return self.children

    def spans(self) -> tuple[int, int]:
        """How many columns and rows a table cell takes; no rows are all that follow."""

        def number(name: str, least: int, most: int) -> int:
            digits = re.match(r"\s*\+?0*(\d+)", self.attributes.get(name) or "")
            return min(max(int(digits[1][:9]), least), most) if digits else 1

        return number("colspan", 1, MOST_COLUMNS), number("rowspan", 0, MOST_ROWS)

    def chosen(self) -> list[Node | str]:
        """What a closed list shows of its options; an open one shows them all."""
        if "multiple" in self.attributes or re.fullmatch(r"\s*0*([2-9]|[1-9]\d+)\s*", self.attributes.get("size") or ""):
            return self.children
        selected, usable, waiting = [], [], [(x, False) for x in reversed(self.children)]
        while waiting:
            node, disabled = waiting.pop()
            if isinstance(node, str):
                continue
            disabled = disabled or "disabled" in node.attributes
            if node.tag != "option":
                waiting += [(x, disabled) for x in reversed(node.children)]
            elif "selected" in node.attributes:
                selected.append(node)
            elif not disabled:
                usable.append(node)
        return [x for option in selected[-1:] or usable[:1] for x in option.shown()]


class TreeBuilder(HTMLParser):
    """The page as a tree; unclosed and stray tags are mended as browsers do."""

    CDATA_CONTENT_ELEMENTS = (*HTMLParser.CDATA_CONTENT_ELEMENTS, "textarea")

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.open = [self.root]
        #: Where open elements of each tag stand in ``open``, so that deep pages need no search.
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    def push(self, node: Node) -> None:
        self.places[node.tag].append(len(self.open))
        self.open.append(node)

    def close_from(self, place: int) -> None:
        while len(self.open) > place:
            self.places[self.open.pop().tag].pop()

    def innermost(self, tags: set[str]) -> int:
        return max((self.places[x][-1] for x in tags if self.places[x]), default=0)

    def close_until(self, tags: set[str], limits: set[str]) -> None:
        """Ends the outermost open element of ``tags`` inside the nearest limit."""
        limit = self.innermost(limits)
        inside = [places[i] for places in map(self.places.__getitem__, tags) if (i := bisect_right(places, limit)) < len(places)]
        if inside:
            self.close_from(min(inside))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            self.root.attributes.update(attrs)
            return
        if tag in TABLE_PARTS and not self.places["table"]:
            return
        if tag not in IN_HEAD:
            self.close_until({"head"}, set())
        if tag in ENDS_DRAWING:
            while self.open[-1].inside:
                self.close_from(len(self.open) - 1)
        if tag in ENDS_PARAGRAPH:
            self.close_until({"p"}, PARAGRAPH_LIMITS)
        if tag in CLOSES:
            self.close_until(*CLOSES[tag])
        node = Node(tag, dict(attrs), self.open[-1])
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.push(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Only parts of drawings and formulas end here, and boxes that would
        otherwise take in the text after them."""
        self.handle_starttag(tag, attrs)
        last = self.open[-1]
        if last.tag == tag and (last.kind or tag in ("textarea", "select")):
            self.close_from(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag("br", [])
            return
        place = self.innermost({tag})
        outside = tag in ("table", "tr", "thead", "tbody", "tfoot", "body")
        if place and (outside or place >= self.innermost({"td", "th", "table"})):
            self.close_from(place)

    def unknown_decl(self, data: str) -> None:
        if self.open[-1].inside and data.startswith("CDATA["):
            self.handle_data(data[6:])

    def close(self) -> None:
        super().close()
        if self.cdata_elem == "textarea" and self.rawdata:
            self.handle_data(self.rawdata)

    def handle_data(self, data: str) -> None:
        if self.cdata_elem == "textarea":
            data = unescape(data if self.open[-1].children else re.sub(r"\A\r?\n", "", data))
        if self.open[-1].tag == "head" and data.strip():
            self.close_from(len(self.open) - 1)
        self.open[-1].children.append(data)


class Layout:
    """Lines of text built up from inline text and block breaks."""

    def __init__(self):
        self.lines: list[str] = []
        self.line = ""
        self.mark = ""
        self.preformatted = False

    def text(self, data: str) -> None:
        data = SPACE.sub(" ", data)
        self.line += data.lstrip(" ") if not self.line or self.line[-1] in " \n" else data

    def end_line(self, spaced: bool = False) -> None:
        if self.line.strip(" "):
            self.lines.append(self.mark + (self.line.rstrip(" ") if self.preformatted else self.line.strip(" ")))
            self.mark = " " * len(self.mark)
        self.line, self.preformatted = "", False
        if spaced and self.lines and self.lines[-1]:
            self.lines.append("")

    def block(self, lines: list[str]) -> None:
        """Finished lines, the first after the waiting list mark."""
        self.end_line()
        for line in lines:
            self.lines.append((self.mark + line).rstrip() if line else "")
            self.mark = " " * len(self.mark)

    def finished(self) -> list[str]:
        self.end_line()
        lines = self.lines
        start, stop = 0, len(lines)
        while start < stop and not lines[start]:
            start += 1
        while stop > start and not lines[stop - 1]:
            stop -= 1
        return lines[start:stop]


class Table:
    """Rows of cells, each its lines with the columns and rows it spans. Rows of
    one head, body or foot belong together: no cell reaches beyond them."""

    def __init__(self):
        self.rows: list[list[tuple[list[str], int, int]]] = []
        self.ends: list[int] = []

    def end_group(self) -> None:
        self.ends.append(len(self.rows))

    def add(self, lines: list[str], columns: int, rows: int) -> None:
        if not self.rows:
            self.rows.append([])
        self.rows[-1].append((lines, columns, rows))

    def placed(self) -> list[list[tuple[int, int, list[str]]]]:
        """Per row its cells as first column, column after the last, and lines:
        each takes the next columns that no cell from above reaches into."""
        placed, taken = [], []
        ends = [*self.ends, len(self.rows)]
        for y, row in enumerate(self.rows):
            group_end = ends[bisect_right(ends, y)]
            taken = [x for x in taken if x[2] > y] if row else taken
            cells, reaching, column, above = [], [], 0, 0
            for lines, columns, rows in row:
                while above < len(taken) and taken[above][0] <= column:
                    column = max(column, taken[above][1])
                    above += 1
                cells.append((column, column + columns, lines))
                end = min(y + rows, group_end) if rows else group_end
                if end > y + 1:
                    reaching.append((column, column + columns, end))
                column += columns
            placed.append(cells)
            if reaching:
                joined: list[tuple[int, int, int]] = []
                for start, stop, end in sorted(taken + reaching):
                    if joined and joined[-1][1:] == (start, end):
                        start = joined.pop()[0]
                    joined.append((start, stop, end))
                taken = joined
        return placed

    def lines(self) -> list[str]:
        """The rows as text, every column as wide as its widest cell line; a
        spanning cell widens the last of its columns if they are too narrow."""
        placed = self.placed()
        starts = sorted({start for row in placed for start, _, _ in row})
        widths = [0] * len(starts)
        rows = [[(bisect_left(starts, a), bisect_left(starts, b), lines) for a, b, lines in row] for row in placed]
        for first, after, lines in sorted((x for row in rows for x in row), key=lambda x: x[1] - x[0]):
            room = sum(widths[first:after]) + 2 * (after - first - 1)
            widths[after - 1] += max(max(map(len, lines), default=0) - room, 0)
        offsets = [0]
        for width in widths:
            offsets.append(offsets[-1] + width + 2)
        made = []
        for row in rows:
            for n in range(max((len(lines) for _, _, lines in row), default=0)):
                parts, at = [], 0
                for first, _, lines in row:
                    if n < len(lines) and lines[n]:
                        parts += [" " * (offsets[first] - at), lines[n]]
                        at = offsets[first] + len(lines[n])
                made.append("".join(parts).rstrip())
        return made


def visible_text(html: str) -> str:
    """The page's visible text, laid out; nesting may be of any depth."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    layouts = [Layout()]
    tables: list[Table] = []
    counters: list[int | None] = []
    preformatted = 0
    steps: list[tuple[object, bool, bool]] = [(builder.root, True, True)]
    while steps:
        node, entering, visible = steps.pop()
        now = layouts[-1]
        if isinstance(node, str):
            if not visible:
                continue
            if preformatted:
                first, *more = node.expandtabs(8).split("\n")
                now.line += first
                for line in more:
                    now.lines.append((now.mark + now.line).rstrip())
                    now.mark, now.line = " " * len(now.mark), line
                now.preformatted = True
            else:
                now.text(node)
            continue
        tag = node.tag
        if entering:
            style = node.style()
            if node.hidden(style):
                continue
            visible = VISIBILITY.get(style.get("visibility"), visible)
            steps.append((node, False, visible))
            steps += [(child, True, visible) for child in reversed(node.shown())]
            if node.boxed():
                now.text(" ")
            if tag in BLOCK:
                now.end_line(spaced=tag in SPACED and not (counters and tag in ("ul", "ol")))
            if tag == "br":
                if now.line.strip(" "):
                    now.end_line()
                elif now.lines:
                    now.lines.append("")
            elif tag == "img" and visible:
                now.text(node.attributes.get("alt") or "")
            elif tag == "input" and visible and (node.attributes.get("type") or "text").lower() in ("button", "submit", "reset"):
                now.text(node.attributes.get("value") or "")
            elif tag in ("pre", "textarea"):
                preformatted += 1
            elif tag in ("ul", "ol", "menu"):
                start = node.attributes.get("start") or "1"
                counters.append(int(start) if tag == "ol" and re.fullmatch(r"-?\d{1,9}", start) else 1 if tag == "ol" else None)
            elif tag in ("li", "td", "th"):
                layouts.append(Layout())
            elif tag == "table":
                tables.append(Table())
            elif tag in ("thead", "tbody", "tfoot"):
                tables[-1].end_group()
            elif tag == "tr":
                tables[-1].rows.append([])
        else:
            if tag in ("pre", "textarea"):
                preformatted -= 1
            elif tag in ("ul", "ol", "menu"):
                counters.pop()
            elif tag == "li":
                lines = layouts.pop().finished()
                now = layouts[-1]
                mark = "- "
                if counters and counters[-1] is not None:
                    mark, counters[-1] = f"{counters[-1]}. ", counters[-1] + 1
                first = mark if visible else " " * len(mark)
                now.block([(first if i == 0 else " " * len(mark)) + line if line else "" for i, line in enumerate(lines)] if lines else [])
            elif tag in ("td", "th"):
                cell = layouts.pop().finished()
                now = layouts[-1]
                tables[-1].add(cell, *node.spans())
            elif tag in ("thead", "tbody", "tfoot"):
                tables[-1].end_group()
            elif tag == "table":
                now.block(tables.pop().lines())
            if node.boxed():
                now.text(" ")
            if tag in BLOCK:
                now.end_line(spaced=tag in SPACED and not (counters and tag in ("ul", "ol")))
    lines = layouts[0].finished()
    return "\n".join(line for i, line in enumerate(lines) if line or lines[i - 1])


def extract_text(df: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of ``df`` (all when None) and ``text``, the visible text
    of each whole page. Null and empty pages give an empty text; repeated rows
    stay; an existing ``text`` is replaced; an empty table gives an empty table."""

    def load():
        return lambda pages: [pa.array([visible_text(x) for x in pages], pa.string())]

    return with_text_columns(df, {"text": "string"}, load, html, keep)
