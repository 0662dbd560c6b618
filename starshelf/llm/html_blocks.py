"""Split an HTML page into text blocks, each annotated with the role inferred from its markup.

The parser is single-pass and tolerates malformed HTML: unclosed elements end with their parent,
and unmatched end tags are ignored.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# How strongly the markup identifies a block as main content, from weakest to strongest.
UNDECLARED, MAIN, ARTICLE = range(3)

_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?"
    r"|(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?)""",
    re.DOTALL | re.IGNORECASE,
)
_LABEL_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""
)
_INVISIBLE = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])|display\s*:\s*none"""
)

# HTML tags grouped by layout role.
_BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu "
    "nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SIBLING_CLOSED_TAGS = set("a dd dt li option td th tr".split())
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header label menu nav select svg".split()
)
_NON_BOILERPLATE_TAGS = {"html", "body", "main", "h1"}

# Keywords in class names, ids and roles that indicate boilerplate or main content.
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_CONTENT_WORDS = set("article content entry main post story".split())
# A class such as "has-sidebar" describes a state or a topic, not the element's role.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")


@dataclass
class _BoilerplateCandidate:
    """An element treated as boilerplate unless it is later found to wrap the main content."""

    is_furniture: bool
    may_wrap: bool = False


class _Scope(NamedTuple):
    name: str
    zone: _BoilerplateCandidate
    declared: int = UNDECLARED
    in_link: bool = False
    is_hidden: bool = False
    in_headline: bool = False


class Block(NamedTuple):
    """Text between block boundaries; ``first`` is the index of its first token in the page."""

    text: str
    first: int
    words: int
    mostly_links: bool
    scope: _Scope

    @property
    def is_furniture(self) -> bool:
        """Whether the markup identifies the block as boilerplate, such as a menu, ad or comment."""
        return self.scope.zone.is_furniture


class Page:
    """A parsed page with text ``blocks`` and a space-separated ``stream`` of block tags and words."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self._tokens, self._token_count = ["<>"], 1
        self._scopes = [_Scope("", _BoilerplateCandidate(False))]
        self._open = Counter()
        self._text, self._link_size, self._text_scope = [], 0, self._scopes[0]

        parts = _MARKUP.split(html.removeprefix("\ufeff"))
        self._add_text(parts[0])
        for closing_slash, name, attributes, text in zip(
            *(parts[i::5] for i in range(2, 6))
        ):
            if closing_slash:
                self._end(name.lower())
            elif name:
                self._start(name.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block("</>")
        self.stream = " ".join(self._tokens)

    def _add_text(self, text: str) -> None:
        scope = self._scopes[-1]
        if not scope.is_hidden:
            self._text.append(unescape(text))
            self._text_scope = scope
            self._link_size += len(text.strip()) if scope.in_link else 0

    def _end_block(self, tag: str) -> None:
        if self._text:
            if words := "".join(self._text).split():
                text = " ".join(words)
                mostly_links = 2 * self._link_size > len(text)
                self.blocks.append(
                    Block(
                        text,
                        self._token_count,
                        len(words),
                        mostly_links,
                        self._text_scope,
                    )
                )
                self._tokens.append(text)
                self._token_count += len(words)
            self._text, self._link_size = [], 0
        self._tokens.append(tag)
        self._token_count += 1

    def _start(self, name: str, attributes: str) -> None:
        labels, is_invisible = _parse_attributes(attributes)
        if name in _SIBLING_CLOSED_TAGS and self._scopes[-1].name == name:
            self._close(name)
        if name in _BLOCK_TAGS:
            self._end_block(f"<{'.'.join([name, *sorted(labels)])}>")
            self._close("p")
        if name == "br":
            self._add_text(" ")
        if name in _VOID_TAGS or (name == "svg" and attributes.endswith("/")):
            return

        _, zone, content_level, in_link, is_hidden, in_headline = self._scopes[-1]
        boilerplate_hints = labels & _BOILERPLATE_WORDS | ({name} & _BOILERPLATE_TAGS)
        is_article_header = content_level == ARTICLE and boilerplate_hints == {"header"}
        if (
            boilerplate_hints
            and not is_article_header
            and name not in _NON_BOILERPLATE_TAGS
        ):
            if name in _BLOCK_TAGS:
                zone = _BoilerplateCandidate(
                    True,
                    may_wrap=name == "form"
                    or (content_level and boilerplate_hints == {"header"}),
                )
            else:
                is_hidden = True
        elif name == "article" or "articlebody" in labels:
            content_level = ARTICLE
        elif name == "main" or (labels & _CONTENT_WORDS and name in _BLOCK_TAGS):
            content_level = max(content_level, MAIN)
        if name == "main" or (name == "h1" and zone.may_wrap):
            zone.is_furniture = False

        in_link = in_link or name == "a"
        in_headline = in_headline or name == "h1"
        is_hidden = is_hidden or is_invisible
        self._scopes.append(
            _Scope(name, zone, content_level, in_link, is_hidden, in_headline)
        )
        self._open[name] += 1

    def _end(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_block(f"</{name}>")
        self._close(name)

    def _close(self, name: str) -> None:
        while self._open[name]:
            closed_tag = self._scopes.pop().name
            self._open[closed_tag] -= 1
            if closed_tag == name:
                return


@lru_cache(maxsize=4096)
def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the words in an element's class, id, role and itemprop, and whether it is hidden."""
    attributes = attributes.lower()
    names = " ".join(
        value.strip("\"'") for value in _LABEL_ATTRIBUTE.findall(attributes)
    ).split()
    label_text = " ".join(
        name for name in names if not name.startswith(_MODIFIER_PREFIXES)
    )
    may_be_hidden = "hidden" in attributes or "none" in attributes
    return frozenset(re.findall("[a-z]+", label_text)), may_be_hidden and bool(
        _INVISIBLE.search(attributes)
    )
