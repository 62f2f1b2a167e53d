"""Convert HTML to lines: one per text block, with blank lines in place of container boundaries and boilerplate."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*>?
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]) (?:[^<>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*) (?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+) >?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    """address blockquote br caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li
    menu ol p pre summary table th tr ul""".split()
)
_PROSE_TAGS = _BLOCK_TAGS - _CONTAINER_TAGS - _VOID_TAGS | {"section"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Tags, ARIA roles and class/id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright crumbs disclaimer discussion disqus foot footer gdpr login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply respond share sharing
    side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Modifier classes such as `has-sidebar` or `tag-cookies` don't indicate the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|no|with|without|tag|category)[-_]"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Landmark levels. A higher level is a stronger signal that the element contains the main content.
_ARTICLE, _HEADLINE = 1, 2
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.7


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. `kind` comes from its tag and attributes; later fields are derived from the document tree."""

    tag: str
    parent: "Element | None"
    kind: str = ""
    n_chars: int = 0
    landmark: int = 0
    has_blocks: bool = False
    dropped: bool = False
    in_header: bool = False
    in_link: bool = False
    in_headline: bool = False
    in_prose: bool = False
    in_container: bool = False
    article: "Element | None" = None

    @property
    def has_headline(self) -> bool:
        return self.landmark == _HEADLINE

    @property
    def is_loose(self) -> bool:
        """Whether, within its article, the element is in a container but not in a prose tag (`p`, `section`, etc.)."""
        return self.in_container and not self.in_prose


class Line(NamedTuple):
    text: str = ""
    article: Element | None = None
    is_headline: bool = False
    # Number of links if the line is mostly link text, otherwise 0.
    n_links: int = 0
    element: Element | None = None


def extract_page_lines(page: str, article_gap: int) -> list[Line]:
    """Return one line per text block, with HTML entities decoded and whitespace collapsed.

    The start and end of a container each add one blank line, or two if it has nested blocks. The start and end of an
    article each add `article_gap` blank lines.
    """
    elements, events = _parse_html(page)
    _propagate_element_flags(elements)
    lines, fragments = [], []
    for element, text in events:
        if text is None:
            lines += _build_line(fragments)
            fragments = []
            if element.article is element and not element.dropped:
                lines += [Line()] * article_gap
            elif element.tag in _CONTAINER_TAGS and not element.dropped:
                lines += [Line()] * (1 + element.has_blocks)
        elif not element.dropped and not element.in_header:
            fragments.append((element, text))
    return list(_drop_menus(lines + _build_line(fragments)))


def _parse_html(page: str) -> tuple[list[Element], list[tuple[Element, str | None]]]:
    """Parse a page into its elements (parents first) and (element, text) events in document order.

    An event whose text is None marks the start or end of a block.
    """
    current = Element("", None)
    elements, events, open_tags, position = [current], [], Counter(), 0

    def close_tag(tag: str) -> None:
        nonlocal current
        while open_tags[tag]:
            closed, current = current, current.parent
            open_tags[closed.tag] -= 1
            if closed.tag in _BLOCK_TAGS:
                events.append((closed, None))
            if closed.tag == tag:
                break

    for match in _MARKUP_PATTERN.finditer(page):
        if match.start() > position:
            events.append((current, page[position : match.start()]))
        position, tag = match.end(), (match["tag"] or "").lower()
        if match["closing"]:
            close_tag(tag)
        elif tag:
            if tag in _BLOCK_TAGS and tag != "br":
                close_tag("p")
            if current.tag in _IMPLIED_END_TAGS.get(tag, ()):
                close_tag(current.tag)
            elements.append(
                Element(tag, current, _classify_element(tag, match["attributes"]))
            )
            if tag in _BLOCK_TAGS:
                events.append((elements[-1], None))
            if tag not in _VOID_TAGS and not (
                tag == "svg" and match["attributes"].endswith("/")
            ):
                current = elements[-1]
                open_tags[tag] += 1
    events.append((current, page[position:]))
    for element, text in events:
        element.n_chars += len(text.strip()) if text else 0
    return elements, events


def _classify_element(tag: str, raw_attributes: str) -> str:
    """Classify an element by its tag and attributes.

    Return `furniture` (definite boilerplate), `suspect` (likely boilerplate, based on its name), `header`, `article`,
    `landmark`, or an empty string if none applies.
    """
    attributes = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    role = attributes.get("role", "").lower()
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    if tag in ("html", "body"):
        return ""
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or is_hidden
        or attributes.get("aria-hidden") == "true"
    ):
        return "furniture"
    tokens = (
        _tokenize_names(f"{attributes.get('class', '')} {attributes.get('id', '')}")
        if attributes
        else set()
    )
    if tag == "form" or tokens & _BOILERPLATE_KEYWORDS:
        return "suspect"
    if "article" in (tag, role):
        return "article"
    if tag in ("h1", "main") or role == "main":
        return "landmark"
    return "header" if tag == "header" or "header" in tokens else ""


def _tokenize_names(names: str) -> set[str]:
    filtered_names = " ".join(
        name for name in names.split() if not _MODIFIER_CLASS_PATTERN.search(name)
    )
    return {
        token.lower() for token in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", filtered_names)
    }


def _propagate_element_flags(elements: list[Element]) -> None:
    root = elements[0]
    for element in reversed(elements[1:]):
        element.landmark = max(
            element.landmark,
            {"article": _ARTICLE, "landmark": _HEADLINE}.get(element.kind, 0),
        )
        parent = element.parent
        parent.has_blocks |= element.has_blocks or (
            element.tag in _BLOCK_TAGS and element.tag not in _VOID_TAGS
        )
        if element.kind != "furniture":
            parent.n_chars += element.n_chars
            parent.landmark = max(parent.landmark, element.landmark)
    for element in elements[1:]:
        parent = element.parent
        # Treat nested articles as user comments. Keep likely boilerplate if it wraps the main content.
        is_likely_boilerplate = element.kind == "suspect" or (
            element.kind == "article" and parent.article is not None
        )
        wraps_main_content = (
            0 < element.landmark == root.landmark and 2 * element.n_chars > root.n_chars
        )
        element.dropped = (
            parent.dropped
            or element.kind == "furniture"
            or (is_likely_boilerplate and not wraps_main_content)
        )
        element.article = element if element.kind == "article" else parent.article
        element.in_link = parent.in_link or element.tag == "a"
        element.in_headline = parent.in_headline or element.tag == "h1"
        if element.kind != "article":
            element.in_prose = parent.in_prose or element.tag in _PROSE_TAGS
            element.in_container = parent.in_container or element.tag in _CONTAINER_TAGS
        is_article_title = element.tag == "h1" and element.article is not None
        element.in_header = (
            parent.in_header or element.kind == "header"
        ) and not is_article_title


def _build_line(fragments: list[tuple[Element, str]]) -> list[Line]:
    fragments = [(element, _decode_entities(text)) for element, text in fragments]
    words = "".join(text for _, text in fragments).split()
    if not words:
        return []
    link_lengths = [
        len("".join(text.split())) for element, text in fragments if element.in_link
    ]
    is_mostly_links = sum(link_lengths) >= _MENU_LINK_SHARE * sum(map(len, words))
    first_element = fragments[0][0]
    return [
        Line(
            " ".join(words),
            first_element.article,
            first_element.in_headline,
            len(link_lengths) * is_mostly_links,
            first_element,
        )
    ]


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating long numeric references to stay within Python's integer parsing limit."""
    return html.unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )


def _drop_menus(lines: list[Line]) -> Iterator[Line]:
    for _, group in groupby(
        lines, lambda line: line.n_links > 0 and not line.is_headline
    ):
        group = list(group)
        is_menu = (
            sum(line.n_links for line in group if not line.is_headline) >= _MENU_LINKS
        )
        yield from [Line()] * len(group) if is_menu else group
