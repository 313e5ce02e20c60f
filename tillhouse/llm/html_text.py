"""Extract the visible text, title and links from HTML. Accepts any input and runs in linear time."""

import html
import re
from dataclasses import dataclass, field

# Elements that start a new line, and elements whose content is not rendered.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol p pre section table td th tr ul".split()
)
HIDDEN_TAGS = "script|style|template|noscript|title"

# A self-closing hidden element, as in SVG and XHTML, is parsed as an ordinary tag.
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
      | ({HIDDEN_TAGS})(?![^\s/>])[^>]*+(?<!/)>?(.*?)(?:</\1\s*>|\Z)
      | /?([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>])*+)>?
      | [!?][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_HREF_PATTERN = re.compile(
    r"""(?:^|\s)href\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.IGNORECASE
)
# Eight significant digits already exceed the Unicode range, and Python refuses to parse thousands of digits.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")
_PARTIAL_TAG_PATTERN = re.compile(r"(?:</?)?\Z")
_PARTIAL_CHARREF_PATTERN = re.compile(r"&[^\s&;\0]*+\Z")

_BREAK_MARKER = "\0"


@dataclass
class StreamingPageParser:
    """Parses one page incrementally from chunks split at any position, buffering only incomplete markup."""

    title: str | None = None
    links: list[str] = field(default_factory=list)
    _markup: str = ""
    _reference: str = ""
    # Pending whitespace between the emitted text and the next word; None before the first word.
    _gap: str | None = None

    def read(self, chunk: str, is_last: bool = True) -> str:
        """Parse the next chunk and return the newly extracted text."""
        markup, self._markup = self._markup + chunk.replace(_BREAK_MARKER, ""), ""
        if not is_last:
            trailing_starts = (
                match.start()
                for match in _MARKUP_PATTERN.finditer(markup)
                if match.end() == len(markup)
            )
            split_at = next(
                trailing_starts,
                _PARTIAL_TAG_PATTERN.search(markup, max(len(markup) - 2, 0)).start(),
            )
            markup, self._markup = markup[:split_at], markup[split_at:]
        visible, self._reference = self._reference + self._without_markup(markup), ""
        if not is_last and (
            partial_charref := _PARTIAL_CHARREF_PATTERN.search(visible)
        ):
            visible, self._reference = (
                visible[: partial_charref.start()],
                partial_charref[0],
            )

        # A sentinel letter on each side represents the adjacent text, so whitespace at chunk boundaries is normalized too.
        prefix = (
            "" if self._gap is None else "x" + self._gap.replace("\n", _BREAK_MARKER)
        )
        lines = (
            " ".join(line.split())
            for line in f"{prefix}{_unescape(visible)}x".split(_BREAK_MARKER)
        )
        normalized = "\n".join(filter(None, lines))[bool(prefix) : -1]
        text = normalized.rstrip(" \n")
        if text or prefix:
            self._gap = normalized[len(text) :]
        return text

    def _without_markup(self, markup: str) -> str:
        parts, visible = _MARKUP_PATTERN.split(markup), []
        for text, hidden_tag, content, tag, attributes in zip(
            *(parts[offset::5] for offset in range(5)), strict=False
        ):
            visible.append(text)
            tag = tag and tag.lower()
            if tag in BLOCK_TAGS:
                visible.append(_BREAK_MARKER)
            elif tag == "a" and (href_match := _HREF_PATTERN.search(attributes)):
                self.links.append(_unescape(href_match[href_match.lastindex]))
            elif hidden_tag and self.title is None and hidden_tag.lower() == "title":
                self.title = " ".join(_unescape(content).split())
        return "".join(visible) + parts[-1]


def _unescape(text: str) -> str:
    return (
        html.unescape(_LONG_CHARREF_PATTERN.sub(r"&#0\1", text))
        if "&" in text
        else text
    )
