"""Extract text from HTML, producing one line per text block and marking breaks between layout regions."""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Self

# Matches comments, raw text elements, tags and declarations. Each may end at end of input, to handle truncated pages.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?][^>]*+(?:>|\Z) | </?\Z""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w:-]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Modifier class names describe an element's state or topic rather than its purpose.
_MODIFIER = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{64,};?")

# HTML tags grouped by their role in a page.
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_CONTAINER_TAGS = {"article", "center", "div", "form", "main", "td"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_WIDGET_TAGS = {
    "audio",
    "button",
    "canvas",
    "label",
    "object",
    "select",
    "svg",
    "template",
    "video",
}
_LIST_TAGS = {"dl", "ol", "table", "ul"}
_PROSE_TAGS = {
    "address",
    "blockquote",
    "caption",
    "dd",
    "details",
    "dt",
    "figcaption",
    "li",
    "p",
    "pre",
    "summary",
    "th",
}
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | _LIST_TAGS
    | _PROSE_TAGS
    | {"br", "fieldset", "figure", "hr", "section", "tr"}
)
# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that indicate an element's purpose.
_ARTICLE_NAMES = {"article", "entry", "post", "story"}
_CONTENT_NAMES = {"content", "main"}
_COMMENT_NAMES = {"comment", "comments", "disqus", "replies", "reply", "respond"}
_BOILERPLATE_NAMES = {
    *(
        "breadcrumb",
        "breadcrumbs",
        "menu",
        "nav",
        "navbar",
        "navigation",
        "pager",
        "pagination",
        "toolbar",
        "topbar",
    ),
    *(
        "contentinfo",
        "copyright",
        "foot",
        "footer",
        "header",
        "legal",
        "logo",
        "masthead",
    ),
    *(
        "aside",
        "complementary",
        "recommended",
        "related",
        "share",
        "sharing",
        "side",
        "sidebar",
        "social",
        "widget",
    ),
    *(
        "alert",
        "consent",
        "cookie",
        "cookies",
        "dialog",
        "disclaimer",
        "gdpr",
        "modal",
        "notice",
        "popup",
    ),
    *(
        "ad",
        "ads",
        "advert",
        "advertisement",
        "advertising",
        "adverts",
        "banner",
        "promo",
        "sponsor",
        "sponsored",
    ),
    *("login", "newsletter", "search", "signup", "subscribe"),
    *_COMMENT_NAMES,
}
# Layout words that can accompany those keywords without turning a name into a topic, unlike "effects" in "side-effects".
_LAYOUT_NAMES = {
    *(
        "area",
        "bar",
        "block",
        "box",
        "container",
        "inner",
        "panel",
        "section",
        "slot",
        "unit",
        "wrap",
        "wrapper",
    ),
    *(
        "articles",
        "body",
        "buttons",
        "form",
        "item",
        "links",
        "list",
        "posts",
        "stories",
        "thread",
        "tools",
    ),
    *(
        "bottom",
        "inline",
        "left",
        "right",
        "site",
        "top",
        *_ARTICLE_NAMES,
        *_CONTENT_NAMES,
    ),
}
_COMMENTS_HEADING = re.compile(
    r"\d+ (comments?|responses?|replies|reply)( (on|to) .*)?|comments ?\(\d+\)|leave a (comment|reply)",
    re.IGNORECASE,
)
# An element's text weight is divided by this factor for each boilerplate signal.
_BOILERPLATE_PENALTY = 32


@dataclass(eq=False)
class _Element:
    """A parsed HTML element. Counts include all descendants; ``landmarks`` counts h1, article and main elements.

    ``region`` is the enclosing article, or else the innermost multi-line container. ``plain_names`` holds tokens from
    names that only describe a purpose. ``doubts`` counts boilerplate signals on the element and its ancestors.
    """

    tag: str
    names: set[str]
    parent: Self | None = None
    block: Self | None = None
    plain_names: frozenset[str] = frozenset()
    doubts: int = 0
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    lines: int = 0
    landmarks: int = 0
    dropped: bool = False
    region: Self | None = None
    in_content: bool = False
    in_article: bool = False
    in_comments: bool = False


@dataclass(frozen=True)
class Line:
    """A text block. ``weight`` is its non-link length, boosted for content and reduced by boilerplate signals (``doubts``)."""

    text: str
    weight: float
    doubts: int
    after_break: bool


def extract_text_lines(page: str) -> list[Line]:
    """Return a page's text blocks, excluding those that are hidden or inside boilerplate or widget tags."""
    elements, fragments = _scan(page)
    _classify_elements(elements)
    visible = [fragment for fragment in fragments if not fragment[1].dropped]
    # When a page has several articles, most are teasers, so they get a smaller boost.
    articles = {
        element.region
        for _, element, _ in visible
        if element.in_article and not element.doubts
    }
    article_boost = 16 if len(articles) == 1 else 2
    lines, previous = [], elements[0]
    for _, group in groupby(visible, key=itemgetter(0)):
        parts = list(group)
        if text := " ".join("".join(text for _, _, text in parts).split()):
            block = parts[0][1].block
            non_link_ratio = 1 - block.link_chars / max(block.chars, 1)
            boost = (3 if block.in_content else 1) * (
                article_boost if block.in_article else 1
            )
            factor = (
                1 / _BOILERPLATE_PENALTY ** min(block.doubts, 9)
                if block.doubts
                else boost
            )
            lines.append(
                Line(
                    text,
                    max(1, len(text) * non_link_ratio) * factor,
                    block.doubts,
                    _is_region_break(previous, block),
                )
            )
            previous = block
    return lines


def _is_region_break(previous: _Element, block: _Element) -> bool:
    """Return whether the region changes, ignoring transitions from a heading into a direct child region."""
    if previous.region is block.region:
        return False
    is_child_region = (
        previous.region
        and block.region
        and block.region.parent.region is previous.region
    )
    return not (previous.tag in _HEADING_TAGS and is_child_region)


def _tokenize(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield each unescaped text fragment with the following tag's name (if any), end-tag flag and attributes."""
    page = _OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", page)
    position = 0
    for markup in _MARKUP.finditer(page):
        text = html.unescape(page[position : markup.start()])
        position = markup.end()
        yield text, (markup["tag"] or "").lower(), bool(markup["closes"]), markup[
            "attributes"
        ]
    yield html.unescape(page[position:]), "", False, ""


def _scan(page: str) -> tuple[list[_Element], list[tuple[int, _Element, str]]]:
    """Parse a page into elements (parents first) and text fragments, each with its line number and element."""
    current = _Element("", set())
    current.block = current
    elements, fragments, open_by_tag = [current], [], defaultdict(list)
    line_no, last_counted_line = 0, None

    def close_element(element: _Element) -> None:
        nonlocal current
        while current is not element.parent:
            current = open_by_tag[current.tag].pop().parent

    for text, tag, is_end_tag, attributes in _tokenize(page):
        if text:
            fragments.append((line_no, current, text))
        if length := len(text.strip()):
            if current.block.tag in _HEADING_TAGS and _COMMENTS_HEADING.fullmatch(
                text.strip()
            ):
                _mark_comments(current.block, elements)
            current.chars += length
            current.lines += line_no != last_counted_line
            last_counted_line = line_no
        line_no += tag in _BLOCK_TAGS
        can_close = open_by_tag[tag] and (
            tag in _BLOCK_TAGS or open_by_tag[tag][-1].block is current.block
        )
        if can_close and (is_end_tag or tag == "a"):
            close_element(open_by_tag[tag][-1])
        if (
            not tag
            or is_end_tag
            or tag in _VOID_TAGS
            or attributes.endswith("/")
            and tag != "a"
        ):
            continue
        while tag in _BLOCK_TAGS and (
            current.block.tag == "p"
            or current.block.tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            close_element(current.block)
        current = _create_element(tag, attributes, current)
        elements.append(current)
        open_by_tag[tag].append(current)
    return elements, fragments


def _mark_comments(heading: _Element, elements: list[_Element]) -> None:
    """Mark a div or section as a comment section if it starts with the given comments heading."""
    container = heading.parent
    if (
        container.tag in ("div", "section")
        and container in elements[-3:]
        and not container.chars
    ):
        container.names.add("comments")
        container.plain_names |= {"comments"}


def _create_element(tag: str, attributes: str, parent: _Element) -> _Element:
    element = _Element(
        tag,
        set(),
        parent,
        parent.block,
        landmarks=int(tag in ("h1", "article", "main")),
    )
    if tag in _BLOCK_TAGS:
        element.block = element
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        # Heading ids are generated from the heading text, so they do not indicate purpose.
        if (
            name in ("class", "role", "itemprop")
            or name == "id"
            and tag not in _HEADING_TAGS
        ):
            for identifier in _MODIFIER.sub("", value).split():
                parts = {part.lower() for part in _NAME_PART.findall(identifier)}
                element.names |= parts
                # Section ids are often generated from text too, so only comment keywords apply to them.
                keywords = (
                    _COMMENT_NAMES
                    if (tag, name) == ("section", "id")
                    else _BOILERPLATE_NAMES
                )
                if parts - keywords <= _LAYOUT_NAMES:
                    element.plain_names |= parts
        element.links |= tag == "a" and name == "href"
        element.dropped |= (
            name == "hidden" or name == "style" and bool(_HIDDEN_STYLE.search(value))
        )
    return element


def _classify_elements(elements: list[_Element]) -> None:
    """Aggregate counts bottom-up, then propagate drop flags, boilerplate signals and regions top-down."""
    root, *descendants = elements
    for element in reversed(descendants):
        parent = element.parent
        parent.chars += element.chars
        parent.link_chars += (
            element.chars
            if element.tag == "a" and element.links
            else element.link_chars
        )
        parent.links += element.links
        parent.lines += element.lines
        parent.landmarks += element.landmarks
    article = _find_main_article(descendants)
    article_path, element = set(), article
    while element:
        article_path.add(element)
        element = element.parent

    for element in descendants:
        parent = element.parent
        is_container = element.tag in _CONTAINER_TAGS and element.lines > 1
        names = {element.tag} | (element.names if is_container else set())
        element.in_content = parent.in_content or bool(names & _CONTENT_NAMES)
        element.in_article = (
            parent.in_article or element is article or bool(names & _ARTICLE_NAMES)
        )
        # Some sites wrap the whole page in a form or an element named after the sidebar, or omit an end tag.
        is_wrapper = (
            element.landmarks == root.landmarks > 0
            and element.lines > 2
            and 2 * element.chars > root.chars
        )
        element.dropped |= (
            parent.dropped or _has_boilerplate_tag(element) and not is_wrapper
        )
        element.doubts = parent.doubts + (
            not is_wrapper
            and element not in article_path
            and _is_likely_boilerplate(element)
        )
        starts_region = (
            is_container or element.in_article or element.doubts > parent.doubts
        )
        element.region = (
            element if starts_region and not parent.in_article else parent.region
        )


def _find_main_article(elements: list[_Element]) -> _Element | None:
    """Return the longest non-comment article, preferring one with a headline and falling back to the main element."""
    for element in elements:
        element.in_comments = element.parent.in_comments or bool(
            element.plain_names & _COMMENT_NAMES
        )
    candidates = (
        element
        for element in elements
        if element.tag in ("article", "main") and not element.in_comments
    )
    return max(
        candidates,
        key=lambda el: (el.tag == "article", el.landmarks > 1, el.chars),
        default=None,
    )


def _is_article_header(element: _Element) -> bool:
    return element.in_article or bool(
        element.landmarks and (element.in_content or element.names & _ARTICLE_NAMES)
    )


def _has_boilerplate_tag(element: _Element) -> bool:
    if element.tag == "header":
        return not _is_article_header(element)
    return element.tag in _BOILERPLATE_TAGS or element.tag in _WIDGET_TAGS


def _is_likely_boilerplate(element: _Element) -> bool:
    """Return whether a block's names or link density suggest boilerplate. Inside content, names must be unambiguous."""
    if element.tag not in _BLOCK_TAGS:
        return False
    is_in_content = element.parent.in_article or element.parent.in_content
    signals = (
        element.plain_names if is_in_content else element.names
    ) & _BOILERPLATE_NAMES
    if signals - ({"header"} if _is_article_header(element) else set()):
        return True
    is_generic_container = element.tag in ("div", "center")
    min_links = 1 if is_generic_container else 2 if element.tag in _LIST_TAGS else 3
    is_mostly_links = (
        element.links >= min_links and element.link_chars > 0.7 * element.chars
    )
    return (
        is_mostly_links
        and not element.landmarks
        and (is_generic_container or not element.in_article)
    )
