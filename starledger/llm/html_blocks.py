"""Parse a web page into visible text blocks and the tags between them, with a structural hint for each element."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Element hints. BOX is a generic container. FURNITURE is boilerplate identified by tag or role, and NAMED_FURNITURE by
# class or id only. SUSPECT has an ambiguous name that could also be a topic, such as "market-share".
BOX, PROSE, HEADLINE, ARTICLE, MAIN, SUSPECT, NAMED_FURNITURE, FURNITURE, COMMENTS = (
    range(9)
)
# Sentinel element index for segments that contain tags rather than text.
TAGS = -1

# Standard HTML elements by category: void (no content), inline, hidden (never extracted as text), and prose
# (body text).
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr picture q rp rt"
    " ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_PROSE_TAGS = set(
    "blockquote caption dd dt figcaption h2 h3 h4 h5 h6 li p pre td th".split()
)

# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_COMMENT_WORDS = set("comment commentlist comments disqus replies respond".split())
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs footer masthead nav navbar newsletter popup promo"
    " sidebar sponsored".split()
)
# These can also be topics, so they only mark boilerplate when the rest of the name consists of layout words.
_AMBIGUOUS_WORDS = set(
    "banner consent cookie cookies menu navigation notice related share sponsor".split()
)
_LAYOUT_WORDS = set(
    "area article articles bar block body bottom box buttons container content item left links list main page post"
    " posts reader right section site social stories text thread tools top user widget wrap wrapper".split()
)
# Class names such as "has-sidebar" describe a layout or a topic, not the element itself.
_DESCRIPTIVE_WORDS = set("category has no tag with without".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python's int() raises on numbers with thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")

# Fast path: most tags are short, simple and repeated on every page of a host, so they are parsed by regex and cached.
# All other tags, including those that open raw text elements, fall back to the standard parser.
_RAW_TEXT_TAG_PATTERN = (
    "iframe|noembed|noframes|noscript|plaintext|script|style|textarea|title|xmp"
)
_PLAIN_START = re.compile(
    rf'<(?!{_RAW_TEXT_TAG_PATTERN})[a-z][a-z0-9]{{0,20}}(?: [a-z-]{{1,20}}="[^"&<>]{{0,200}}"){{0,8}}>'
)
_PLAIN_ATTRIBUTE_PATTERN = re.compile(r' ([a-z-]+)="([^"]*)"')
_PLAIN_END = re.compile(r"</([a-z][a-z0-9]*)>")


class TextSegment(NamedTuple):
    text: str
    element: int = TAGS
    # Per-page id shared by sibling blocks with the same tag and classes, such as an article's paragraphs.
    family: int = 0
    is_links: bool = False


class ParsedPage(NamedTuple):
    """Segments in document order, plus the parent and hint of each block-level element. Element 0 is the root."""

    pieces: list[TextSegment]
    parents: list[int]
    hints: list[int]


class _StartTag(NamedTuple):
    name: str
    is_block: bool
    is_unseen: bool
    has_href: bool
    # Representation of a block-level tag in the token stream.
    token: str
    hint: int


class _OpenElement(NamedTuple):
    tag: str
    is_unseen: bool = False
    is_link: bool = False
    # Tag, element index and family of the nearest block-level ancestor, or of this element if it is block-level.
    block_tag: str = ""
    element: int = 0
    family: int = 0


def cut_page(html: str) -> ParsedPage:
    """Parse HTML into segments, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    parser.feed(
        _OVERLONG_CHARREF_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BOM}")
        )
    )
    parser.close()
    parser.end_block()
    parser.page.pieces.append(TextSegment(" ".join(parser.tags)))
    return parser.page


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.page = ParsedPage([], [0], [BOX])
        self.tags = []
        self._open = [_OpenElement("")]
        self._open_tags = Counter()
        self._families = {}
        self._text, self._is_all_links = [], True

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which is unused."""
        return end

    def parse_starttag(self, start: int) -> int:
        if match := _PLAIN_START.match(self.rawdata, start):
            self._start(_parse_plain_start_tag(match[0]))
            return match.end()
        return super().parse_starttag(start)

    def parse_endtag(self, start: int) -> int:
        if self.cdata_elem is None and (match := _PLAIN_END.match(self.rawdata, start)):
            self.handle_endtag(match[1])
            return match.end()
        return super().parse_endtag(start)

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        self._start(
            _build_start_tag(tag, {name: value or "" for name, value in attributes})
        )

    def _start(self, start_tag: _StartTag) -> None:
        tag, is_block, is_hidden, has_href, token, hint = start_tag
        block_tag = self._open[-1].block_tag
        if is_block and (
            block_tag == "p"
            or block_tag == tag
            and tag in ("li", "dt", "dd", "td", "th")
        ):
            self.handle_endtag(block_tag)
        parent = self._open[-1]
        if parent.is_unseen or is_hidden:
            open_element = _OpenElement(
                tag, True, parent.is_link, tag, parent.element, parent.family
            )
        elif is_block:
            self.end_block()
            self.tags.append(token)
            family = self._families.setdefault(
                (parent.element, token), len(self._families) + 1
            )
            open_element = _OpenElement(
                tag, False, parent.is_link, tag, len(self.page.parents), family
            )
            self.page.parents.append(parent.element)
            self.page.hints.append(hint)
        else:
            is_link = has_href if tag == "a" else parent.is_link
            open_element = _OpenElement(
                tag, False, is_link, parent.block_tag, parent.element, parent.family
            )
            if tag == "br":
                self._text.append(" ")
        if tag not in _VOID_TAGS:
            self._open.append(open_element)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost matching element and any unclosed descendants. Unmatched end tags are ignored."""
        while self._open_tags[tag]:
            innermost = self._open[-1]
            if innermost.tag not in _INLINE_TAGS and not innermost.is_unseen:
                self.end_block()
                self.tags.append(f"</{innermost.tag}>")
            self._open_tags[self._open.pop().tag] -= 1
            if innermost.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._text.append(data)
            self._is_all_links &= self._open[-1].is_link or not any(
                map(str.isalnum, data)
            )

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat `<![...>` as a comment, as browsers do. The standard parser raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if not self._text:
            return
        if text := " ".join("".join(self._text).split()):
            container = self._open[-1]
            is_links = self._is_all_links and any(map(str.isalnum, text))
            self.page.pieces.extend(
                [
                    TextSegment(" ".join(self.tags)),
                    TextSegment(text, container.element, container.family, is_links),
                ]
            )
            self.tags = []
        self._text, self._is_all_links = [], True


@lru_cache(4096)
def _parse_plain_start_tag(markup: str) -> _StartTag:
    return _build_start_tag(
        markup[1:-1].partition(" ")[0], dict(_PLAIN_ATTRIBUTE_PATTERN.findall(markup))
    )


def _build_start_tag(tag: str, attributes: dict[str, str]) -> _StartTag:
    is_hidden = (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
    if tag in _INLINE_TAGS or tag in _HIDDEN_TAGS:
        return _StartTag(tag, False, is_hidden, "href" in attributes, "", BOX)
    token = f"<{'.'.join([tag, *attributes.get('class', '').split()])}>"
    return _StartTag(
        tag,
        True,
        is_hidden,
        "href" in attributes,
        token,
        _element_hint(tag, attributes),
    )


def _element_hint(tag: str, attributes: dict[str, str]) -> int:
    role = attributes.get("role", "").lower()
    if "main" in (tag, role):
        return MAIN
    if tag in ("html", "body"):
        return BOX
    # Ignore heading ids, which are usually generated from the heading text.
    ids = (
        [] if tag[0] == "h" and tag[1:].isdigit() else attributes.get("id", "").split()
    )
    classes = attributes.get("class", "").split()
    name_hint = max(
        (_name_hint(name, name in classes) for name in classes + ids), default=BOX
    )
    if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        return max(FURNITURE, name_hint)
    if name_hint != COMMENTS and (
        "article" in (tag, role) or attributes.get("itemprop") == "articleBody"
    ):
        return ARTICLE
    tag_hint = {"form": NAMED_FURNITURE, "header": SUSPECT, "h1": HEADLINE}.get(
        tag, PROSE if tag in _PROSE_TAGS else BOX
    )
    return max(tag_hint, name_hint)


def _name_hint(name: str, is_class: bool) -> int:
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
    keywords = {
        word
        for word in words
        if word in _COMMENT_WORDS
        or word in _BOILERPLATE_WORDS
        or word in _AMBIGUOUS_WORDS
    }
    if words & _DESCRIPTIVE_WORDS or not keywords:
        return (
            SUSPECT
            if "header" in words and not words & {"article", "entry", "post"}
            else BOX
        )
    if words - keywords <= _LAYOUT_WORDS:
        return COMMENTS if keywords & _COMMENT_WORDS else NAMED_FURNITURE
    return NAMED_FURNITURE if is_class and keywords & _BOILERPLATE_WORDS else SUSPECT
