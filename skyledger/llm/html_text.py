"""Extract the visible text, title and links from arbitrary HTML in a single linear-time pass."""

import re
from dataclasses import dataclass
from html import unescape

# Block-level elements, whose opening and closing tags produce a line break.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary "
    "table td th tr ul".split()
)
# Maps each link tag to the attribute that holds its URL.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (script|style|template|title)(?![^\s/>]){_ATTRIBUTES_PATTERN}(?<!/)>?(.*?)(?:</\1\s*>|\Z)
            | (/?[a-z][^\s/>]*|[!?])({_ATTRIBUTES_PATTERN})>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Python rejects very long integer strings, so oversized character references are truncated. This is
# safe because eight significant digits are already outside the Unicode range.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{100})0*([0-9]{1,8})[0-9]*+")


@dataclass(frozen=True)
class ParsedPage:
    """Content extracted from an HTML page.

    `text` has one line per block with whitespace collapsed. `links` holds (tag, URL) pairs.
    """

    title: str | None
    text: str
    links: list[tuple[str, str]]


def parse_html(html: str) -> ParsedPage:
    """Parse HTML into its title, text and links, skipping comments, scripts and styles.

    Unterminated markup extends to the end of the input. Self-closing elements, such as XHTML's
    `<script/>`, are treated as empty.
    """
    leading_text, *parts = _MARKUP_RE.split(_LONG_CHAR_REF_RE.sub(r"&#\1", html))
    title = None
    text_chunks = [_normalize_inline_text(leading_text)]
    links = []
    for raw_tag, raw_text, tag, attributes, text in zip(
        *[iter(parts)] * 5, strict=True
    ):
        tag = (tag or "").lower()
        if tag.lstrip("/") in BLOCK_TAGS:
            text_chunks.append("\n")
        elif tag in LINK_ATTRIBUTES:
            if url := _get_attribute(attributes, LINK_ATTRIBUTES[tag]):
                links.append((tag, url))
        elif title is None and (raw_tag or "").lower() == "title":
            title = " ".join(unescape(raw_text).split())
        if text:
            text_chunks.append(_normalize_inline_text(text))
    lines = (" ".join(line.split()) for line in "".join(text_chunks).split("\n"))
    return ParsedPage(title, "\n".join(filter(None, lines)), links)


def _normalize_inline_text(text: str) -> str:
    return unescape(text).replace("\n", " ")


def _get_attribute(attributes: str, attribute_name: str) -> str | None:
    for name, *value_groups in _ATTRIBUTE_RE.findall(attributes):
        if name.lower() == attribute_name:
            value = "".join(value_groups).strip()
            return re.sub(r"&#?\w+;", lambda entity: unescape(entity[0]), value)
    return None
