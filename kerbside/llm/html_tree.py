"""Parse HTML into an element tree, inserting the tags that HTML allows authors to omit.

Implements the HTML standard's tree construction rules where they affect text placement. Any string
is accepted, and parsing takes linear time even for deeply nested or malformed input.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NUMERIC_CHARREF_PATTERN = re.compile(r"(?<=&#)0*([0-9]{1,8})[0-9]*")

# Element groups, as defined by the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
BLOCK_TAGS = HEADING_TAGS.union(
    LIST_TAGS,
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li main nav p pre search section summary table
    xmp""".split(),
)
_ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
_TABLE_STRUCTURE_TAGS = _ROW_GROUP_TAGS | {"table", "tr"}
_TABLE_PART_TAGS = _ROW_GROUP_TAGS | CELL_TAGS | {"caption", "colgroup", "tr"}
_SCOPE_TAGS = CELL_TAGS | {
    "button",
    "caption",
    "marquee",
    "object",
    "table",
    "template",
}
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.IGNORECASE)
    for name in "iframe noembed noframes noscript script style textarea title xmp".split()
}

# Open elements are indexed by tag name and by every category that contains the tag.
_TAGS_BY_CATEGORY = {
    "#heading": HEADING_TAGS,
    "#term": {"dd", "dt"},
    "#foreign": {"math", "svg"},
    "#row group": _ROW_GROUP_TAGS,
    "#scope": _SCOPE_TAGS,
    "#list scope": _SCOPE_TAGS | LIST_TAGS | {"dl"},
    "#table scope": {"table", "template"},
    "#block": _SCOPE_TAGS | BLOCK_TAGS,
}
_CATEGORIES_BY_TAG = {
    name: tuple(
        category for category, names in _TAGS_BY_CATEGORY.items() if name in names
    )
    for name in frozenset().union(*_TAGS_BY_CATEGORY.values())
}
# Start tag -> (tag or category it implicitly closes, scope boundary). <p> is handled separately.
_IMPLIED_END_TAGS = {
    "li": ("li", "#list scope"),
    "dd": ("#term", "#list scope"),
    "dt": ("#term", "#list scope"),
    "a": ("a", "#block"),
    "option": ("option", "#block"),
    "optgroup": ("optgroup", "#block"),
    "rp": ("rt", "#block"),
    "rt": ("rp", "#block"),
    "table": ("table", "#scope"),
} | dict.fromkeys(HEADING_TAGS, ("#heading", "#block"))


@dataclass(slots=True, eq=False)
class Element:
    name: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


def parse(html: str) -> Element:
    """Parse HTML and return the body. Head elements are included; filter them out by tag name."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, pos = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, pos):
        builder.add_text(_decode_charrefs(html[pos : match.start()]))
        pos, (is_end_tag, name, attributes) = match.end(), match.groups()
        if not name or (name := name.lower()) in ("html", "head", "body"):
            continue
        if is_end_tag:
            builder.end(name)
            continue
        builder.start(name, attributes)
        if name in ("pre", "textarea") and html.startswith("\n", pos):
            pos += 1
        if name in _RAW_TEXT_END_PATTERNS:
            text = html[
                pos : (pos := _RAW_TEXT_END_PATTERNS[name].search(html, pos).start())
            ]
            builder.add_text(_decode_charrefs(text) if name == "textarea" else text)
    builder.add_text(_decode_charrefs(html[pos:]))
    return builder.open[0]


def _decode_charrefs(text: str) -> str:
    """Decode character references, truncating decimals to eight digits (already out of range)."""
    return unescape(_NUMERIC_CHARREF_PATTERN.sub(r"\1", text)) if "&" in text else text


class _TreeBuilder:
    """Builds the tree using a stack of open elements, with depths indexed by tag and category."""

    def __init__(self):
        self.open = [Element("body")]
        self._depths = defaultdict(list)

    def add_text(self, text: str) -> None:
        if text and not (
            self.open[-1].name in _TABLE_STRUCTURE_TAGS and text.isspace()
        ):
            self._attach(text)

    def start(self, name: str, attributes: str = "") -> None:
        if name in _TABLE_PART_TAGS and not self._make_way_in_table(name):
            return
        if name in BLOCK_TAGS:
            self._close("#foreign", "#block")
            self._close("p", "#scope")
        if name in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[name])
        attribute_matches = reversed(_ATTRIBUTE_PATTERN.findall(attributes))
        element = Element(
            name, {key.lower(): "".join(values) for key, *values in attribute_matches}
        )
        self._attach(element)
        is_foreign = name in _TAGS_BY_CATEGORY["#foreign"] or self._depth("#foreign")
        if name not in VOID_TAGS and not (is_foreign and attributes.endswith("/")):
            for key in (name, *_CATEGORIES_BY_TAG.get(name, ())):
                self._depths[key].append(len(self.open))
            self.open.append(element)

    def end(self, name: str) -> None:
        if name == "br" or name == "p" and self._depth("p") <= self._depth("#scope"):
            self.start(name)
        if name in _TABLE_PART_TAGS or name == "table":
            self._close(name, "#table scope")
        elif name in ("template", "select", "svg", "audio", "video", "canvas"):
            self._close(name, name)
        elif name == "li":
            self._close(name, "#list scope")
        elif name in BLOCK_TAGS or name in _SCOPE_TAGS:
            self._close("#heading" if name in HEADING_TAGS else name, "#scope")
        else:
            self._close(name, "#block")

    def _make_way_in_table(self, name: str) -> bool:
        """Make a table part's parent the current element; return False if the tag is to be skipped."""
        if not (table_depth := self._depth("#table scope")):
            return False
        if name in CELL_TAGS:
            if self._depth("tr") < table_depth:
                self.start("tr")
            self._pop_to(self._depth("tr") + 1)
        else:
            self._pop_to(
                max(table_depth, self._depth("#row group") if name == "tr" else 0) + 1
            )
        return name != "colgroup"

    def _attach(self, node: Element | str) -> None:
        """Append a node to the current element, foster-parenting content between table cells."""
        is_table_part = isinstance(node, Element) and node.name in _TABLE_PART_TAGS
        table_depth = self._depth("#table scope")
        is_between_cells = (
            self.open[-1].name in _TABLE_STRUCTURE_TAGS
            and self.open[table_depth].name == "table"
        )
        if is_between_cells and not is_table_part:
            self.open[table_depth - 1].children.insert(-1, node)
        else:
            self.open[-1].children.append(node)

    def _close(self, key: str, boundary: str) -> None:
        if (depth := self._depth(key)) and depth >= self._depth(boundary):
            self._pop_to(depth)

    def _pop_to(self, depth: int) -> None:
        while len(self.open) > depth:
            name = self.open.pop().name
            for key in (name, *_CATEGORIES_BY_TAG.get(name, ())):
                self._depths[key].pop()

    def _depth(self, key: str) -> int:
        return depths[-1] if (depths := self._depths[key]) else 0
