"""Split an HTML page into text lines, each with context flags from its enclosing elements."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# HTML elements, grouped by how they affect text extraction.
_INLINE_TAGS = set(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q
    ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object rt select svg template video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li option td th tr".split())

# ARIA roles and class/id keywords that indicate boilerplate around an article.
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs consent cookie
    cookies copyright footer login masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related share sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
_COMMENT_KEYWORDS = set("comment comments disqus replies reply".split())
_MODIFIER_CLASS = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")

# Class names and ids that identify the article body and its enclosing main content area.
_ARTICLE_NAME = re.compile(
    r"(?<!\S)(?:article|entry|post|story)[-_]*(?:body|content|text)(?!\S)"
)
_MAIN_NAME = re.compile(
    r"(?<!\S)(?:article|content|entry|main|main[-_]?content|post|story)(?!\S)"
)
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")

# Minimum fraction of link text for a line to be flagged as a link, e.g. "Home | News | Contact".
_LINK_DENSITY_THRESHOLD = 0.7

_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAMING_ATTRIBUTES = "class", "id", "itemprop"
_RELEVANT_ATTRIBUTE = re.compile(
    r"\b(?:class|hidden|id|itemprop|role|style)\b", re.IGNORECASE
)

# Context bit flags for Line.place. FURNITURE marks boilerplate. A form or boilerplate class can
# also wrap a whole page, so it only sets LIKELY_FURNITURE, which becomes WRAPPED for an article
# nested inside it.
(
    ARTICLE,
    MAIN,
    FURNITURE,
    LIKELY_FURNITURE,
    WRAPPED,
    HEADER,
    HEADING,
    TITLE,
    LINK,
    _UNSEEN,
) = (2**bit for bit in range(10))
_TAG_FLAGS = dict.fromkeys(_HEADING_TAGS, HEADING) | {"h1": HEADING | TITLE, "a": LINK}


class Line(NamedTuple):
    """The text of one block and the context flags that apply to the whole block."""

    text: str
    place: int


def extract_text_lines(html: str) -> list[Line]:
    """Return one line per block, in order, with entities decoded and whitespace collapsed.

    Malformed HTML is handled roughly as in a browser: an end tag closes any elements still open
    inside its element, and an unmatched end tag is ignored.
    """
    lines, runs = [], []
    for text, flags in _iter_text_runs(html):
        if text is not None:
            decoded = (
                unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
            )
            runs.append((decoded, flags))
        elif runs:
            if line := " ".join("".join(part for part, _ in runs).split()):
                lines.append(
                    Line(line, runs[0][1] if len(runs) == 1 else _common_flags(runs))
                )
            runs = []
    return lines


def _common_flags(runs: list[tuple[str, int]]) -> int:
    common, total_chars, link_chars = -1, 0, 0
    for text, flags in runs:
        if length := len(text.strip()):
            common &= flags
            total_chars += length
            link_chars += length if flags & LINK else 0
    return (
        common | LINK if link_chars >= _LINK_DENSITY_THRESHOLD * total_chars else common
    )


def _iter_text_runs(html: str) -> Iterator[tuple[str | None, int]]:
    """Yield each visible text run with its flags, and ``(None, 0)`` at each block boundary."""
    elements = _OpenElementStack()
    for text, is_end_tag, tag, attributes in _iter_tags(html):
        if text and not elements.place & _UNSEEN:
            yield text, elements.place
        if tag == "br":
            yield " ", elements.place
        elif tag:
            if (
                tag not in _INLINE_TAGS
                and tag not in _NON_TEXT_TAGS
                and not elements.place & _UNSEEN
            ):
                yield None, 0
            if is_end_tag:
                elements.close(tag)
            else:
                elements.open(tag, attributes)
    yield None, 0


def _iter_tags(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text. Comments, scripts, etc. get an empty tag name."""
    pos = 0
    while match := _MARKUP.search(html, pos):
        text, (slash, tag, attributes) = html[pos : match.start()], match.groups("")
        tag, pos = tag.lower(), match.end()
        if tag in _RAW_TEXT_END and not slash:
            pos = (
                pos
                if attributes.endswith("/")
                else _RAW_TEXT_END[tag].search(html, pos).end()
            )
            tag = ""
        yield text, bool(slash), tag, attributes
    yield html[pos:], False, "", ""


class _OpenElementStack:
    """Tracks the open elements and their combined context flags at the current parse position."""

    def __init__(self):
        self.place = 0
        self._stack: list[tuple[str, int]] = []
        self._depths = Counter()

    def open(self, tag: str, attributes: str) -> None:
        if (
            self._depths["p"]
            and tag not in _INLINE_TAGS
            and not self._within_widget(tag)
        ):
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._stack and self._stack[-1][0] == tag:
            self.close(tag)
        if tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self._stack.append((tag, self.place))
            self._depths[tag] += 1
            self.place = _compute_element_flags(tag, attributes, self.place)

    def close(self, tag: str) -> None:
        closed_tag = None
        while self._depths[tag] and closed_tag != tag:
            closed_tag, self.place = self._stack.pop()
            self._depths[closed_tag] -= 1

    def _within_widget(self, tag: str) -> bool:
        if tag in _NON_TEXT_TAGS:
            return True
        return bool(self.place & _UNSEEN) and any(
            self._depths[other] for other in _NON_TEXT_TAGS
        )


def _compute_element_flags(tag: str, attributes: str, parent_flags: int) -> int:
    attr_values, names, words = {}, "", set()
    if _RELEVANT_ATTRIBUTE.search(attributes):
        normalised = _CAMEL_CASE_BOUNDARY.sub("-", attributes).lower()
        attr_values = {
            key: "".join(value) for key, *value in _ATTRIBUTE.findall(normalised)
        }
    if attr_values and tag not in ("html", "body") and tag not in _HEADING_TAGS:
        names = _MODIFIER_CLASS.sub(
            "", " ".join(attr_values.get(key, "") for key in _NAMING_ATTRIBUTES)
        )
        words = set(re.findall("[a-z]+", names))
    role = attr_values.get("role")

    if (
        tag in _NON_TEXT_TAGS
        or "hidden" in attr_values
        or _INVISIBLE_STYLE.search(attr_values.get("style", ""))
    ):
        return parent_flags | _UNSEEN
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or words & _COMMENT_KEYWORDS
    ):
        return parent_flags | FURNITURE
    if words & _BOILERPLATE_KEYWORDS or tag == "form":
        return parent_flags | LIKELY_FURNITURE
    if tag == "article" or role == "article" or _ARTICLE_NAME.search(names):
        return _mark_as_content(parent_flags) | ARTICLE
    if tag == "main" or role == "main":
        return _mark_as_content(parent_flags) | MAIN
    if tag == "header" or "header" in words:
        return parent_flags | HEADER
    return parent_flags | (MAIN if _MAIN_NAME.search(names) else _TAG_FLAGS.get(tag, 0))


def _mark_as_content(flags: int) -> int:
    return flags ^ LIKELY_FURNITURE | WRAPPED if flags & LIKELY_FURNITURE else flags
