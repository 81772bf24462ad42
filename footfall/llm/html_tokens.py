"""Tokenize HTML into a balanced stream of block tags and text, tolerating malformed markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# A token is either the name of an opening element or one of these two markers.
TEXT_TOKEN = "#text"
CLOSE_TOKEN = "/"

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form header hgroup li main menu nav ol p pre search section summary table td th tr ul".split()
)
_BREAK_TAGS = frozenset(("br", "hr"))
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"})

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|select|button|noscript|template|iframe|svg|object|video|audio|canvas)
        (?=[\s>])[^>]*+(?<!/)>(.*?)(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Eight digits already exceed the Unicode range, and thousands would hit Python's int conversion limit.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_SKIPPED_INLINE_HINTS = frozenset(
    "hidden ad ads advert advertisement sponsored".split()
)


class Page(NamedTuple):
    """A tokenized page. ``blocks`` holds the text of each ``TEXT_TOKEN``, and ``link_chars`` its link text length.

    ``subject`` combines the title and main headings, and is used to identify duplicates of a page.
    """

    tokens: tuple[str, ...]
    blocks: list[str]
    link_chars: list[int]
    subject: str


def _extract_hints(attributes: str) -> list[str]:
    """Return the sorted words in an element's class, id, role and itemprop, plus "hidden" if it is not displayed."""
    words = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            words.update(map(str.lower, _NAME_PART.findall(value)))
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            words.add("hidden")
    return sorted(words)


class _PageBuilder:
    """Build tokens from tags and text in document order, inserting missing end tags and dropping empty elements."""

    def __init__(self):
        self.tokens = []
        self.blocks = []
        self.link_chars = []
        self.subject = []
        self.stack, self.open = [], Counter()
        self.pieces = []
        self.linked = 0
        self.in_link = False
        self.muted = []

    def text(self, text: str) -> None:
        if not self.muted:
            self.pieces.append(
                unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            if self.in_link:
                self.linked += len(self.pieces[-1].strip())

    def inline(self, tag: str, attributes: str, is_closing: bool) -> None:
        if tag == "a":
            self.in_link = not is_closing
        if self.muted and tag == self.muted[-1]:
            self.muted = self.muted[:-1] if is_closing else [*self.muted, tag]
        elif (
            attributes
            and not (is_closing or self.muted or tag in _VOID_TAGS)
            and _SKIPPED_INLINE_HINTS & set(_extract_hints(attributes))
        ):
            self.muted = [tag]

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            self.tokens.append(TEXT_TOKEN)
            self.blocks.append(text)
            self.link_chars.append(min(self.linked, len(text)))
            if self.stack and self.stack[-1] in ("h1", "h2"):
                self.subject.append(text)
        self.pieces, self.linked, self.muted = [], 0, []

    def start(self, tag: str, attributes: str) -> None:
        self.end_block()
        while self.stack and self.stack[-1] in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self.pop()
        self.stack.append(tag)
        self.open[tag] += 1
        self.tokens.append(
            ".".join([tag, *_extract_hints(attributes)]) if attributes else tag
        )

    def end(self, tag: str) -> None:
        self.end_block()
        if self.open[tag]:
            while self.pop() != tag:
                pass
        if tag in ("li", "nav", "td"):
            self.in_link = False

    def pop(self) -> str:
        if self.tokens[-1] in (TEXT_TOKEN, CLOSE_TOKEN):
            self.tokens.append(CLOSE_TOKEN)
        else:
            self.tokens.pop()
        self.open[self.stack[-1]] -= 1
        return self.stack.pop()


def tokenize_page(html: str) -> Page:
    """Tokenize an HTML page. Element tokens combine the tag and its hints, as in ``div.comment.list``.

    Comments, scripts, styles and form controls are skipped, and inline elements are reduced to their text.
    Character references are decoded, and whitespace is collapsed within each block. ``<br>`` ends a block.
    """
    builder = _PageBuilder()
    parts = iter(_MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}")))
    builder.text(next(parts))
    for skipped_tag, content, closing_slash, tag, attributes, text in zip(*[parts] * 6):
        if tag:
            tag = tag.lower()
            if tag in _BREAK_TAGS:
                builder.end_block()
            elif tag not in _BLOCK_TAGS:
                builder.inline(tag, attributes, bool(closing_slash))
            elif closing_slash:
                builder.end(tag)
            else:
                builder.start(tag, attributes)
        elif skipped_tag and skipped_tag.lower() == "title":
            builder.subject.append(content)
        if text:
            builder.text(text)
    builder.end_block()
    while builder.stack:
        builder.pop()
    return Page(
        tuple(builder.tokens),
        builder.blocks,
        builder.link_chars,
        "\n".join(builder.subject or builder.blocks),
    )
