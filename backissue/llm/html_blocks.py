"""Split HTML into text blocks, each annotated with its tag path."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Standard HTML elements, grouped by their role in text layout.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q ruby s samp small "
    "span strike strong sub sup time tt u var".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_GROUPING_TAGS = set(
    "blockquote dl figure hgroup ol table tbody tfoot thead tr ul".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_DOCUMENT_TAGS = {"html", "head", "body"}
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "body": {"head"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu nav navbar navigation "
    "newsletter notice popup promo related replies share sidebar sponsor sponsored".split()
)
# Classes like "has-sidebar" or "tag-cookies" describe an element's contents rather than its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


@dataclass(eq=False)
class TagPath:
    """A sequence of tags from the root. Equal paths within a page share one instance.

    ``section`` is the nearest ancestor path, skipping grouping elements such as lists, tables and
    blockquotes.
    """

    section: "TagPath | None" = None
    tag: str = ""
    in_main: bool = False
    in_furniture: bool = False


class TextBlock(NamedTuple):
    path: TagPath
    text: str
    n_linked: int


def extract_text_blocks(html: str) -> list[TextBlock]:
    """Return visible text blocks in page order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Browsers treat "<![" as the start of a comment, but HTMLParser may reject it.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    parser.clear_wrappers()
    return parser.blocks


class _PathSegment(NamedTuple):
    """The key that uniquely identifies a tag path.

    ``seems_furniture`` is a weak boilerplate signal, set for forms and elements with boilerplate
    keywords in their attributes. It is ignored for page wrappers.
    """

    parent: TagPath
    tag: str
    name: str | None
    is_main: bool
    is_furniture: bool
    seems_furniture: bool

    def in_furniture(self, is_wrapper: bool = False) -> bool:
        is_boilerplate = self.is_furniture or (self.seems_furniture and not is_wrapper)
        return not self.is_main and (is_boilerplate or self.parent.in_furniture)


class _OpenElement(NamedTuple):
    tag: str
    path: TagPath
    hidden: bool


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[TextBlock] = []
        self._stack = [_OpenElement("", TagPath(), False)]
        self._n_open: Counter[str] = Counter()
        self._paths: dict[_PathSegment, TagPath] = {}
        self._pieces: list[str] = []
        self._n_linked = 0

    def handle_starttag(self, tag, attrs):
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._pieces.append(" ")
            return
        attributes = dict(attrs)
        hidden = tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        if tag in _INLINE_TAGS or tag in _NON_TEXT_TAGS:
            path = self._stack[-1].path
            hidden = hidden or _has_boilerplate_attributes(attributes)
        else:
            self.end_block()
            if not self._stack[-1].hidden or self._stack[-1].tag == "p":
                self.handle_endtag("p")
            while (open_tag := self._stack[-1].path.tag) in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.handle_endtag(open_tag)
            path = self._path_to(tag, attributes)
        self._stack.append(_OpenElement(tag, path, hidden or self._stack[-1].hidden))
        self._n_open[tag] += 1

    def handle_endtag(self, tag):
        if tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS:
            self.end_block()
        target_depth = self._n_open[tag] - 1
        while 0 <= target_depth < self._n_open[tag]:
            if self._stack[-1].path is not self._stack[-2].path:
                self.end_block()
            self._n_open[self._stack.pop().tag] -= 1

    def handle_data(self, data):
        if not self._stack[-1].hidden:
            self._pieces.append(data)
            if self._n_open["a"]:
                self._n_linked += len(data.strip())

    def end_block(self):
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                n_link_chars = min(self._n_linked, len(text))
                self.blocks.append(TextBlock(self._stack[-1].path, text, n_link_chars))
            self._pieces, self._n_linked = [], 0

    def clear_wrappers(self):
        """Clear the boilerplate flag on elements that wrap the whole page.

        Some sites wrap the page in a form, or in a div named after its sidebar. Such an element
        is treated as content if it contains an h1 and most of the page's other text. This step is
        skipped if an h1 or main content already exists outside the boilerplate.
        """
        content_paths = (
            block.path for block in self.blocks if not block.path.in_furniture
        )
        if any(path.in_main or path.tag == "h1" for path in content_paths):
            return
        h1_chars, body_chars = Counter(), Counter()
        for block in self.blocks:
            (h1_chars if block.path.tag == "h1" else body_chars)[block.path] += len(
                block.text
            )
        threshold = body_chars.total() / 2
        for segment, path in reversed(self._paths.items()):
            h1_chars[segment.parent] += h1_chars[path]
            body_chars[segment.parent] += body_chars[path]
        for segment, path in self._paths.items():
            path.in_furniture = segment.in_furniture(
                h1_chars[path] > 0 and body_chars[path] > threshold
            )

    def _path_to(self, tag: str, attributes: dict) -> TagPath:
        parent = self._stack[-1].path
        segment = _PathSegment(
            parent,
            tag,
            # A div has no semantics of its own, so include its class or id in the key.
            name=(
                (attributes.get("class") or attributes.get("id"))
                if tag == "div"
                else None
            ),
            is_main=tag == "main" or attributes.get("role") == "main",
            is_furniture=tag in _BOILERPLATE_TAGS
            or (tag == "header" and not parent.in_main),
            seems_furniture=tag == "form"
            or (tag not in _DOCUMENT_TAGS and _has_boilerplate_attributes(attributes)),
        )
        if segment not in self._paths:
            is_grouped = parent.tag in _GROUPING_TAGS or parent.tag == "header"
            section = parent.section if is_grouped else parent
            in_main = parent.in_main or segment.is_main or tag == "article"
            self._paths[segment] = TagPath(
                section, tag, in_main, segment.in_furniture()
            )
        return self._paths[segment]


def _is_hidden(attributes: dict) -> bool:
    style = attributes.get("style") or ""
    return "hidden" in attributes or "display:none" in style.replace(" ", "")


def _has_boilerplate_attributes(attributes: dict) -> bool:
    if not attributes:
        return False
    attribute_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    )
    return any(
        word.lower() in _BOILERPLATE_WORDS
        for word in _WORD_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub("", attribute_text)
        )
    )
