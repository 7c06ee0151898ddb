"""A lenient single-pass HTML parser that extracts a page's visible text, title, meta tags and links."""

import re
from html import unescape
from typing import NamedTuple

# HTML elements whose content is not rendered, and inline elements that do not start a new line.
_HIDDEN_TAGS = "script|style|template|noscript|title"
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
# Everything after an opening delimiter is optional, so malformed markup never makes the regex backtrack.
_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_HIDDEN_TAGS})(?![^\s/>]){_ATTRIBUTES}>?(.*?)(?:</\1[^>]*>?|\Z)"
    rf"|(/?[a-z][^\s/>]*)({_ATTRIBUTES})>?|[!?/][^>]*>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Page(NamedTuple):
    """A parsed page. ``text`` has one line for the title and one per block, with whitespace collapsed."""

    text: str
    title: str | None
    metas: list[dict]
    links: list[dict]


def parse_page(html: str) -> Page:
    """Parse an HTML page, tolerating unclosed and improperly nested tags."""
    parts = _MARKUP.split(_OVERLONG_REFERENCE.sub("\ufffd", html))
    blocks = [[parts[0]]]
    title = None
    metas = []
    links = []
    anchors, anchor_text = [], []
    for hidden_tag, content, tag, raw_attrs, text in zip(
        *(parts[group::5] for group in range(1, 6))
    ):
        if tag:
            tag = tag.lower()
            if tag.lstrip("/") not in _INLINE_TAGS and blocks[-1]:
                blocks.append([])
            if tag in ("a", "/a"):
                anchor_text = []
            if raw_attrs:
                attrs = {
                    name.lower(): unescape("".join(value))
                    for name, *value in _ATTRIBUTE.findall(raw_attrs)
                }
                if tag == "meta":
                    metas.append(attrs)
                elif url_attr := next(
                    (name for name in ("href", "src", "action") if name in attrs), None
                ):
                    links.append(
                        {"path": f"{tag.upper()}@/{url_attr}", "url": attrs[url_attr]}
                    )
                    if tag == "a":
                        anchors.append((links[-1], anchor_text))
        elif hidden_tag and title is None and hidden_tag.lower() == "title":
            title = _normalize_text([content])
        if text:
            blocks[-1].append(text)
            anchor_text.append(text)
    for link, pieces in anchors:
        link["text"] = _normalize_text(pieces)
    return Page(
        "\n".join(filter(None, [title, *map(_normalize_text, blocks)])),
        title,
        metas,
        links,
    )


def _normalize_text(pieces: list[str]) -> str:
    return " ".join("".join(map(unescape, pieces)).split())
