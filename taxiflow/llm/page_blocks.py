"""Leaf text blocks of a web page with the features that tell article text from the rest."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

#: Elements that begin and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search section select summary "
    "table tbody td tfoot th thead tr ul".split())

#: Elements without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: Elements whose content is never text of the page.
UNSEEN_TAGS = frozenset("script style noscript template head title svg math iframe object canvas audio video".split())

#: Elements that may stand in a page's head; any other one ends a head that is still open.
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())

#: Elements whose start ends an open element of the same name.
REPEATED_TAGS = frozenset("li dd dt tr td th option".split())

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class _Element:
    tag: str
    features: frozenset[str]
    unseen: bool
    linked: bool


@dataclass
class Block:
    """Text between two block boundaries; ``context`` describes the elements around it."""

    context: frozenset[str]
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())

    def text_features(self, text: str) -> tuple[str, ...]:
        words = text.count(" ") + 1
        share = self.link_chars / len(text)
        return (f"words:{min(words.bit_length(), 7)}", f"links:{min(int(share * 4), 3) if share else -1}",
                "ends:stop" if text[-1] in ".!?…:;。" else "ends:other",
                "has:copyright" if "©" in text else "has:no-copyright")


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._stack = [_Element("", frozenset(), False, False)]
        self._open: Block | None = None
        self._in_head = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._in_head and tag not in HEAD_TAGS and self._stack[-1].tag in ("head", "title"):
            self._end("head", through=True)
        self._in_head = tag == "head" or self._in_head and any(e.tag == "head" for e in self._stack)
        if tag in BLOCK_TAGS:
            self._open = None
            self._end("p", through=False)
            if tag in REPEATED_TAGS:
                self._end(tag, through=False)
        elif tag == "br" and self._open:
            self._open.parts.append(" ")
        if tag in VOID_TAGS:
            return
        above = self._stack[-1]
        features = above.features
        if tag in BLOCK_TAGS or attrs:
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            words = {f"named:{w.lower()}" for w in _NAME_WORDS.findall(names)} if names else set()
            features = features.union(words, {f"in:{tag}"} if tag in BLOCK_TAGS else ())
        self._stack.append(_Element(tag, features, above.unseen or tag in UNSEEN_TAGS, above.linked or tag == "a"))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._open = None
        self._end(tag, through=tag in BLOCK_TAGS or tag in UNSEEN_TAGS)

    def _end(self, tag: str, through: bool) -> None:
        """Close the innermost open ``tag``; unless ``through``, only within the block around it."""
        for i in range(len(self._stack) - 1, 0, -1):
            open_tag = self._stack[i].tag
            if open_tag == tag:
                del self._stack[i:]
                return
            if not through and open_tag in BLOCK_TAGS:
                return

    def handle_data(self, data: str) -> None:
        around = self._stack[-1]
        if around.unseen:
            return
        if self._open is None:
            self._open = Block(around.features)
            self.blocks.append(self._open)
        self._open.parts.append(data)
        if around.linked:
            self._open.link_chars += len(data)


def page_blocks(html: str) -> list[tuple[str, frozenset[str], tuple[str, ...]]]:
    """``(text, context features, text features)`` of every block with text, in page order."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    return [(text, b.context, b.text_features(text)) for b in reader.blocks if (text := b.text)]
