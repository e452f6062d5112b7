"""Web pages as sequences of text blocks with the path of tags that each one stands in."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section select "
    "summary table tbody td tfoot th thead title tr ul".split())
# Elements whose content is no text of the page.  The raw ones hold no tags and run to the end of the page if unclosed.
RAW_TAGS = ("script", "style", "textarea", "iframe")
HIDDEN_TAGS = ("noscript", "template", "svg", "object")

# A > inside a quoted value does not end a tag; quotes count only right after an equals sign.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+)|=)*+"""
_TOKEN = re.compile(
    rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)|[^<]+|<", re.DOTALL)
_RAW_START = {tag: re.compile(rf"<{tag}(?=[\s/>])", re.IGNORECASE) for tag in RAW_TAGS}
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+(?:>|\Z)", re.IGNORECASE) for tag in RAW_TAGS}
_HIDDEN = re.compile(rf"<(/?)({'|'.join(HIDDEN_TAGS)})(?=[\s/>])({_ATTRIBUTES})(?:>|\Z)", re.IGNORECASE)
_CLOSED_ITSELF = re.compile(r"""(?:^|[\s"'])/$""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]
    linked: float


def _names(tag: str, attributes: str) -> tuple[str, ...]:
    """What an element is called: its tag and the words of its class, id and role."""
    given = " ".join("".join(found) for found in _NAMES.findall(attributes)) if "=" in attributes else ""
    return (tag, *_WORD.findall(given.lower()))


def _hidden_parts(page: str) -> dict[int, int]:
    """Start and end of every hidden element that is closed; the content of unclosed ones is read as text."""
    parts: dict[int, int] = {}
    opened: dict[str, list[int]] = {}
    for tag in _HIDDEN.finditer(page):
        own = opened.setdefault(tag[2].lower(), [])
        if not tag[1]:
            if not _CLOSED_ITSELF.search(tag[3]):
                own.append(tag.start())
        elif own:
            start = own.pop()
            parts[start] = tag.end()
            # An end tag closes the elements left open within.
            for others in opened.values():
                while others and others[-1] > start:
                    others.pop()
    return parts


def _markup(page: str) -> Iterator[re.Match[str]]:
    """Tags (slash, name, attributes) and texts of a page in order, without hidden elements and raw content."""
    hidden = _hidden_parts(page)
    ends: dict[str, tuple[int, int]] = {}

    def after(token: re.Match[str]) -> int:
        """Where reading goes on after a tag or text."""
        at, tag = token.end(), token[2] and not token[1] and token[2].lower()
        if tag not in RAW_TAGS:
            return at
        if ends.get(tag, (-1, -1))[0] < at:
            found = _RAW_END[tag].search(page, at)
            ends[tag] = found.span() if found else (len(page), len(page))
        start, end = ends[tag]
        # <iframe/> is empty, unless an end tag of its own follows.
        empty = _CLOSED_ITSELF.search(token[3]) and (start == len(page) or _RAW_START[tag].search(page, at, start))
        return at if empty else end

    at = 0
    while at < len(page):
        for token in _TOKEN.finditer(page, at):
            if token.start() in hidden:
                at = hidden[token.start()]
                break
            yield token
            at = after(token)
            if at != token.end():
                break


def read_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space made single.

    A block is the text between two places where a block element starts or ends.  Its path
    holds the names of the open elements; ``linked`` is the share of its characters in links.
    Tags, comments and quoted attributes end where a browser ends them.  Broken markup is read as
    far as it goes: an end tag closes the elements left open within.
    """
    blocks: list[Block] = []
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    in_link, link_size = False, 0

    def finish() -> None:
        nonlocal link_size
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                path = tuple(name for _, names in open_tags for name in names)
                blocks.append(Block(text, path, min(1.0, link_size / len(text))))
            parts.clear()
        link_size = 0

    for token in _markup(page):
        tag, closes = token[2], token[1]
        if tag is None:
            text = token[0]
            if text[0] != "<" or text == "<":
                # A character reference ends where a tag starts, so texts are decoded before they are joined.
                text = html.unescape(text)
                parts.append(text)
                link_size += len(text) if in_link else 0
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not closes
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCK_TAGS:
            finish()
            if closes:
                for at in range(len(open_tags) - 1, -1, -1):
                    if open_tags[at][0] == tag:
                        del open_tags[at:]
                        break
            else:
                # A paragraph or list item ends where the next one starts.
                if open_tags and open_tags[-1][0] in ("p", "li") and tag in ("p", "li", open_tags[-1][0]):
                    open_tags.pop()
                if tag != "hr":
                    open_tags.append((tag, _names(tag, token[3])))
    finish()
    return blocks
