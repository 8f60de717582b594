"""The visible text of web pages, laid out as a browser with plain styles would.

A page is read tag by tag.  Tags that HTML lets authors leave out are implied,
hidden parts are skipped, and the rest is laid out in boxes: blocks begin on a
new line, paragraphs stand apart, list items get their mark and indent, and the
cells of a table are aligned in columns, across several where they say so.

Of a page's own style rules those count that show or hide elements by name, class
and id, from where they stand on.  Rules for special media are passed over.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import batches as arrow

TAG = re.compile(r"<(?:!--(?:.*?-->|.*)|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)"
                 r"((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)(?:>|\Z)|/[^>]*>?)", re.S)
ATTRIBUTE = re.compile(r"([^\s/>=]+)(?:\s*=\s*(?:\"([^\"]*)\"?|'([^']*)'?|([^\s>]*)))?")
#: Declarations of a style that hide an element.
HIDDEN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))\s*"
                    r"(?:!\s*important\s*)?(?=;|$)", re.I)
STYLE_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
#: What a style says on showing an element, and the selectors that name no other element.
SHOWING = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)", re.I)
SELECTOR = re.compile(r"(\*|[a-zA-Z][\w-]*)?((?:[.#][\w-]+)*)")
SPACE = re.compile(r"[ \t\n\r\f]+")
START = re.compile(r"\s*([+-]?\d{1,9})")

VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is no markup, and elements that show nothing.
RAW = set("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = set("head script style title template noscript iframe noembed noframes datalist object "
             "audio video canvas".split())
#: Drawings and formulas, their parts that show nothing, and those whose text stands apart.
DRAWN = {"svg", "math"}
UNDRAWN = set("defs desc metadata symbol clippath mask pattern marker annotation annotation-xml "
              "mphantom".split())
APART = {"text", "mtd"}
#: Blocks that begin a line, and those of them with an empty line around.
BLOCK = set("address article aside body center dd details dialog dir div dl dt fieldset figcaption "
            "figure footer form header hgroup html legend li main menu nav ol optgroup option "
            "search section summary table ul".split())
SPACED = set("blockquote h1 h2 h3 h4 h5 h6 p pre table ul ol dl figure hr".split())
LISTS = set("ul ol menu dir".split())
#: An opening tag ends these elements, if they are open within the second set.
ENDS = {"li": ({"li"}, LISTS), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
        "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}),
        "optgroup": ({"option", "optgroup"}, {"select"}),
        "body": ({"head"}, {"html"})}
ENDS |= {part: ({"tr", "td", "th", "caption", "thead", "tbody", "tfoot"}, {"table"})
         for part in ("thead", "tbody", "tfoot")}
#: Elements that keep an end tag or an implied end from reaching further out.
WALLS = {"td", "th", "table", "caption", "foreignobject"}
#: End tags that reach further.
REACHING = {"table", "tr", "tbody", "thead", "tfoot", "body", "html"}


def attributes_of(text: str) -> dict[str, str]:
    """A tag's attributes by name in lower case; of repeated ones the first counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


def is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(HIDDEN.search(STYLE_COMMENT.sub("", attributes.get("style", ""))))


def shown_by(style: str) -> dict[str, bool]:
    """For display and visibility, if set, whether the style hides the element."""
    return {name.lower(): value.lower() in ("none", "hidden", "collapse")
            for name, value in SHOWING.findall(STYLE_COMMENT.sub("", style))}


class StyleRules:
    """The rules of a page that show or hide elements."""

    def __init__(self):
        self.rules = defaultdict(list)  # by one of the names that an element must have
        self.count = 0

    def read(self, sheet: str) -> None:
        nested = False
        for rule in STYLE_COMMENT.sub("", sheet).replace("<!--", "").replace("-->", "").split("}"):
            if nested and not rule.strip():
                nested = False
                continue
            selectors, _, style = rule.partition("{")
            nested |= "{" in style
            shown = {} if nested else shown_by(style)
            for selector in selectors.rpartition(";")[2].split(",") if shown else ():
                self.add(selector.strip(), shown)

    def add(self, selector: str, shown: dict[str, bool]) -> None:
        match = SELECTOR.fullmatch(selector)
        names = re.findall(r"[.#][\w-]+", match[2]) if match else []
        if match and match[1] and match[1] != "*":
            names.append(match[1].lower())
        if names:
            self.count += 1
            rank = (selector.count("#"), selector.count("."), names[-1][0] not in ".#", self.count)
            self.rules[names[0]].append((rank, set(names), shown))

    def hide(self, name: str, attributes: dict[str, str]) -> bool:
        """True if the most special rules hide the element and its own style says nothing else."""
        if not self.rules:
            return False
        own = {name, "#" + attributes.get("id", ""), *("." + c for c in attributes.get("class", "").split())}
        found = [rule for key in own if key in self.rules for rule in self.rules[key] if rule[1] <= own]
        shown: dict[str, bool] = {}
        for _, _, by_rule in sorted(found, key=lambda rule: rule[0]):
            shown |= by_rule
        return any((shown | shown_by(attributes.get("style", ""))).values())


class Box:
    """Lines of text that are laid out together: a page or a table cell."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False      # an empty line is due before the next text
        self.space = False    # a space is due before the next word
        self.indent, self.mark = "", ""
        self.across, self.down = 1, 1   # the columns and rows that a cell takes up

    def text(self, text: str, kept: bool) -> None:
        if kept:
            first, *rest = text.replace("\r\n", "\n").split("\n")
            self.add(first)
            for line in rest:
                self.end_line(True)
                self.add(line)
            return
        words = SPACE.sub(" ", text)
        bare = words.strip(" ")
        if not bare:
            self.space |= bool(words)
            return
        self.add((" " if self.line and (self.space or words[0] == " ") else "") + bare)
        self.space = words[-1] == " "

    def add(self, text: str) -> None:
        if not text:
            return
        if not self.line:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = False
            mark = self.mark
            self.line.append(self.indent[:len(self.indent) - len(mark)] + mark)
            self.mark = ""
        self.line.append(text)

    def end_line(self, forced: bool = False) -> None:
        if self.line:
            self.lines.append("".join(self.line).rstrip())
        elif forced and self.lines:
            self.lines.append("")
        self.line, self.space = [], False

    def finished(self) -> list[str]:
        self.end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


def span(text: str | None, most: int) -> int:
    """The columns or rows of a cell; 0 stands for all that follow."""
    number = START.match(text or "")
    return min(int(number[1]), most) if number and int(number[1]) >= 0 else 1


def placed(rows: list[list[Box]]) -> list[list[tuple[int, int, list[str]]]]:
    """Each row's cells with their first column and the one after their last.

    A cell stands behind those before it and beside those that reach down from
    earlier rows.  Columns in which no cell begins are left out.
    """
    free_from: dict[int, int] = {}
    grid = []
    for y, row in enumerate(rows):
        x, cells = 0, []
        for cell in row:
            while free_from.get(x, 0) > y:
                x += 1
            end = x + max(cell.across, 1)
            cells.append((x, end, cell.lines))
            if cell.down != 1:
                free_from.update(dict.fromkeys(range(x, end), y + cell.down if cell.down else len(rows)))
            x = end
        grid.append(cells)
    begun = sorted({x for cells in grid for x, _, _ in cells})
    return [[(bisect_left(begun, x), bisect_left(begun, end), lines) for x, end, lines in cells]
            for cells in grid]


def aligned(rows: list[list[Box]]) -> list[str]:
    """A table's rows of cells as lines, with each column as wide as its widest cell."""
    grid = [cells for cells in placed(rows) if any(lines for _, _, lines in cells)]
    widths = [0] * max((cells[-1][1] for cells in grid), default=0)

    def room(x: int, end: int) -> int:
        return sum(widths[x:end]) + 3 * (end - x - 1)

    for x, end, lines in sorted((cell for cells in grid for cell in cells), key=lambda c: c[1] - c[0]):
        widths[end - 1] += max(max(map(len, lines), default=0) - room(x, end), 0)
    found = []
    for cells in grid:
        for k in range(max(len(lines) for _, _, lines in cells)):
            parts, at = [], 0
            for x, end, lines in cells:
                parts += [" " * width for width in widths[at:x]]
                parts.append((lines[k] if k < len(lines) else "").ljust(room(x, end)))
                at = end
            found.append(" | ".join(parts).rstrip(" "))
    return found


class Page:
    """A page that is being laid out."""

    def __init__(self):
        self.open: list[tuple[str, bool]] = []      # elements, and whether each hides its content
        self.places = defaultdict(list)             # where the open elements of a name stand in it
        self.styles = StyleRules()
        self.hidden = 0
        self.boxes = [Box()]
        self.tables: list[list[list[Box]]] = []
        self.lists: list[int | None] = []           # the next number, or None for bullets
        self.kept = 0
        self.drawn = 0                              # drawings and formulas that are open

    def start(self, name: str, tag: str) -> None:
        if name in ENDS:
            ended, within = ENDS[name]
            self.close(ended, within)
        elif name in BLOCK or name in SPACED:
            self.close({"p"}, WALLS)
        if name in ("td", "th") and self.tables and (not self.open or not self.is_open("tr")):
            self.start("tr", "")
        box = self.boxes[-1]
        if name in VOID:
            if self.hidden:
                return
            if name == "br":
                box.end_line(True)
            elif name == "hr":
                box.end_line()
                box.gap = True
            return
        attributes = attributes_of(tag) if tag else {}
        hides = name in UNSEEN or is_hidden(attributes) or self.styles.hide(name, attributes) or self.drawn > 0 and (
            name in UNDRAWN or attributes.get("display") == "none" or attributes.get("visibility") == "hidden")
        self.drawn += name in DRAWN
        self.places[name].append(len(self.open))
        self.open.append((name, hides))
        self.hidden += hides
        if self.hidden:
            return
        if name in BLOCK or name in SPACED:
            box.end_line()
            box.gap |= name in SPACED and not (name in LISTS and self.lists)
        if name in LISTS:
            number = START.match(attributes.get("start", "")) if name == "ol" else None
            self.lists.append((int(number[1]) if number else 1) if name == "ol" else None)
            box.indent += "   "
        elif name == "li":
            number = self.lists[-1] if self.lists else None
            box.mark = " - " if number is None else f"{number}. ".rjust(3)
            if number is not None:
                self.lists[-1] = number + 1
        elif name in ("dd", "blockquote"):
            box.indent += "   "
        elif name == "pre":
            self.kept += 1
        elif name == "table":
            self.tables.append([])
        elif name == "tr" and self.tables:
            self.tables[-1].append([])
        elif name in ("td", "th") and self.tables:
            self.boxes.append(Box())
            self.boxes[-1].across = span(attributes.get("colspan"), 1000)
            self.boxes[-1].down = span(attributes.get("rowspan"), 65534)

    def nearest(self, names: set[str]) -> int:
        """The place of the innermost open element of these names, or -1."""
        return max((self.places[name][-1] for name in names if self.places[name]), default=-1)

    def is_open(self, name: str) -> bool:
        return self.nearest({name}) > self.nearest({"table"})

    def end_from(self, place: int) -> None:
        while len(self.open) > place:
            self.end_last()

    def close(self, names: set[str], within: set[str]) -> None:
        """Ends the outermost of ``names`` that is open inside the nearest of ``within``."""
        wall = self.nearest(within)
        inside = [places[i] for places in map(self.places.__getitem__, names)
                  if (i := bisect_right(places, wall)) < len(places)]
        if inside:
            self.end_from(min(inside))

    def end(self, name: str) -> None:
        if name == "p" and not self.is_open("p"):
            self.start("p", "")
        self.close_nearest(name)

    def close_nearest(self, name: str) -> None:
        place = self.nearest({name})
        if place >= 0 and (name in REACHING or place >= self.nearest(WALLS)):
            self.end_from(place)

    def end_last(self) -> None:
        name, hides = self.open.pop()
        self.places[name].pop()
        self.drawn -= name in DRAWN
        hidden, self.hidden = self.hidden, self.hidden - hides
        if hidden:
            return
        if name in ("td", "th") and self.tables and len(self.boxes) > 1:
            cell = self.boxes.pop()
            cell.finished()
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.tables[-1][-1].append(cell)
            return
        box = self.boxes[-1]
        if name in BLOCK or name in SPACED:
            box.end_line()
            box.gap |= name in SPACED and not (name in LISTS and len(self.lists) > 1)
        if name in LISTS and self.lists:
            self.lists.pop()
            box.indent = box.indent[:-3]
        elif name == "li":
            box.mark = ""
        elif name in ("dd", "blockquote"):
            box.indent = box.indent[:-3]
        elif name == "pre":
            self.kept -= 1
        elif name in APART and self.drawn:
            box.space = True
        elif name == "table" and self.tables:
            for line in aligned(self.tables.pop()):
                box.add(line)
                box.end_line()
            box.gap = True

    def text(self, text: str) -> None:
        if not self.hidden and text:
            self.boxes[-1].text(unescape(text) if "&" in text else text, self.kept > 0)

    def finished(self) -> str:
        while self.open:
            self.end_last()
        return "\n".join(self.boxes[0].finished())


def visible_text(html: str) -> str:
    """All text that a reader of the page sees, laid out in lines."""
    page, at = Page(), 0
    while True:
        tag = TAG.search(html, at)
        if tag is None:
            page.text(html[at:])
            return page.finished()
        page.text(html[at:tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            page.end(name)
            continue
        page.start(name, tag[3])
        if page.drawn and tag[3].endswith("/") and name not in VOID:
            page.end_last()  # only there does a slash end an element
            continue
        if name in RAW:
            close = re.compile(rf"</{name}(?=[\s/>])", re.I).search(html, at)
            if name == "style":
                page.styles.read(html[at:close.start() if close else len(html)])
            if name in ("textarea", "xmp"):
                page.text(html[at:close.start() if close else len(html)])
            at = close.start() if close else len(html)


def extracted(pages: DataFrame) -> DataFrame:
    """page_id and text of every page.

    Null and empty pages have an empty text, and a page without tags is its own
    text.  Elements left open end with the page.  Columns other than page_id and
    html are ignored; repeated rows are laid out each for itself.
    """

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.slices(batches, "html"):
            found = [visible_text(html) for html in arrow.texts(batch.column("html"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), pa.array(found, pa.string())], ["page_id", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "html").mapInArrow(
        lay_out, "page_id long, text string")
