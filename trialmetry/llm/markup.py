"""Parses possibly malformed HTML into a well-nested tree of block elements and text blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

TEXT = "#text"
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Prose tags contain body text; layout tags only structure the page.
PROSE_TAGS = {
    *HEADING_TAGS,
    *"p pre blockquote ul ol li dl dt dd table thead tbody tfoot tr td th".split(),
}
PROSE_TAGS |= {
    "caption",
    "figure",
    "figcaption",
    "address",
    "details",
    "summary",
    "hgroup",
}
LAYOUT_TAGS = set(
    "div section article main center header footer nav aside form menu dialog".split()
)
_BLOCK_TAGS = PROSE_TAGS | LAYOUT_TAGS
_BREAK_TAGS = {"br", "hr"}
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

# Matches comments, declarations, non-content elements (script, style, etc.) and ordinary tags.
_TOKEN_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*+>?
    | (script|style|title|textarea|template|noscript|svg|iframe|object|select|button)(?=[\s/>])
      [^>]*+(?:(?<=/)>|.*?(?:</\1\s*>|\Z))
    | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Node:
    """An HTML element or text block. ``names`` holds an element's class, id and role."""

    tag: str
    names: str = ""
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    linked_chars: int = 0


def _extract_element_names(attributes: str) -> str:
    """Return an element's class, id and role without page-specific numbers, or "hidden" if hidden."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if "hidden" in values or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")):
        return "hidden"
    classes = re.sub(
        r"(?<![a-zA-Z0-9])[0-9]+\b|\b(odd|even)\b", "", values.get("class", "")
    )
    element_id = re.sub(r"[0-9]+", "", values.get("id", ""))
    return " ".join(f"{classes} {element_id} {values.get('role', '')}".split())


def _decode_entities(raw: str) -> str:
    return (
        html.unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", raw))
        if "&" in raw
        else raw
    )


def parse_html(page: str) -> Node:
    """Parse an HTML page into a tree, dropping inline markup and inferring missing end tags."""
    stack, open_counts = [Node("body")], Counter()
    text_parts, linked_chars, in_link, pos = [], 0, False, 0

    def flush_text() -> None:
        nonlocal linked_chars
        if text := " ".join("".join(text_parts).split()):
            stack[-1].children.append(
                Node(TEXT, "", [], text, min(linked_chars, len(text)))
            )
        text_parts.clear()
        linked_chars = 0

    def close_element() -> str:
        open_counts[stack[-1].tag] -= 1
        return stack.pop().tag

    for token in _TOKEN_PATTERN.finditer(page := page.removeprefix("\ufeff")):
        if token.start() > pos:
            text_parts.append(_decode_entities(page[pos : token.start()]))
            linked_chars += in_link * len(text_parts[-1])
        pos = token.end()
        _, closing, tag, attributes = token.groups()
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not closing and "href" in attributes.lower()
        elif text_parts and (tag in _BLOCK_TAGS or tag in _BREAK_TAGS):
            flush_text()
        if tag not in _BLOCK_TAGS:
            continue
        if closing:
            in_link = False
            while open_counts[tag] and close_element() != tag:
                pass
            continue
        while (
            (top := stack[-1].tag) == "p"
            or top in HEADING_TAGS
            or top in _IMPLIED_END_TAGS.get(tag, ())
        ):
            close_element()
        element = Node(tag, _extract_element_names(attributes) if attributes else "")
        stack[-1].children.append(element)
        stack.append(element)
        open_counts[tag] += 1
    text_parts.append(_decode_entities(page[pos:]))
    flush_text()
    return stack[0]
