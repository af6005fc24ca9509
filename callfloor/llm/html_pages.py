"""Tokenize a web page into block-level tags and the text blocks between them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import xxhash

# Block-level elements used for text content, and those used for page layout.
TEXT_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre summary ul".split()
)
_LAYOUT_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header hgroup main menu nav section "
    "table td th tr".split()
)
# Elements whose content is skipped, and void elements, which have no content.
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Tags, and words in class, id and role attributes, that mark boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts promo sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "breadcrumb breadcrumbs byline comment comments complementary consent contentinfo footer masthead nav navbar "
    "navigation newsletter pagination popup related replies sidebar subscribe".split()
)
# These words can also label article content, so they mark boilerplate only if the rest of the label is layout words.
_AMBIGUOUS_WORDS = frozenset(
    "banner cookie cookies header menu notice reply share social sponsor widget".split()
)
_LAYOUT_WORDS = frozenset(
    "area bar block bottom box button buttons container global icons item left links list main page right site "
    "tools top wrap wrapper".split()
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Role:
    """All elements of a page that share the same DOM path of tags and names from the root."""

    token: int
    parent: "Role | None" = None
    tag: str = ""
    is_named: bool = False
    is_furniture: bool = False
    count: int = 0


@dataclass(slots=True)
class Token:
    """A start tag, an end tag or a text block.

    ``prose`` and ``linked`` count the characters outside and inside links. For a text block they cover its own
    text; for a start tag they cover the blocks directly inside the element.
    """

    token: int
    role: Role
    text: str = ""
    prose: int = 0
    linked: int = 0


def tokenize_page(html: str) -> list[Token]:
    """Tokenize a whole page, tolerating malformed HTML. Identical paths and texts get the same ids across pages."""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    return parser.tokens


def _hash_content(seed: int, content: str) -> int:
    return xxhash.xxh3_64_intdigest(content.encode(errors="replace"), seed) >> 1


def _get_attribute_labels(attributes: dict[str, str]) -> list[str]:
    return [
        label
        for key in ("class", "id", "role")
        for label in attributes.get(key, "").split()
    ]


def _words(label: str) -> set[str]:
    return {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", label)}


def _is_boilerplate_label(label: str) -> bool:
    words = _words(label) - _LAYOUT_WORDS
    return bool(words & _BOILERPLATE_WORDS or words and words <= _AMBIGUOUS_WORDS)


@dataclass(slots=True)
class _OpenElement:
    start: Token
    children: Counter[str] = field(default_factory=Counter)


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.tokens: list[Token] = []
        self._roles: dict[int, Role] = {}
        self._open: list[_OpenElement] = []
        self._open_tags: Counter[str] = Counter()
        self._unread: list[str] = []
        self._pending: list[str] = []
        self._in_link, self._linked = False, 0
        self._enter(Role(_hash_content(0, "page")))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in TEXT_TAGS or tag in _LAYOUT_TAGS
        if self._unread and not (
            is_block and len(self._unread) == 1 and self._ends(tag, self._unread[0])
        ):
            if tag not in _VOID_TAGS:
                self._unread.append(tag)
            return
        self._unread.clear()
        attributes = {name: value or "" for name, value in attrs}
        if is_block or tag in ("br", "hr"):
            self._end_block()
        while is_block and self._ends(tag, self._open[-1].start.role.tag):
            self._leave()
        if tag in _VOID_TAGS or tag in ("html", "body"):
            return
        if (
            tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        ):
            self._unread.append(tag)
        elif is_block:
            self._enter(self._role_of(tag, attributes))
        elif any(
            _words(label) & _ADVERT_WORDS for label in _get_attribute_labels(attributes)
        ):
            self._unread.append(tag)
        elif tag == "a":
            self._in_link = "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if tag in reversed(self._unread):
            while self._unread.pop() != tag:
                pass
        elif self._open_tags[tag]:
            self._unread.clear()
            while self._leave() != tag:
                pass
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._pending.append(data)
            self._linked += len(data) if self._in_link else 0

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do; the base class raises on unknown marked sections."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._open:
            self._leave()

    @staticmethod
    def _ends(start_tag: str, open_tag: str) -> bool:
        return open_tag == "p" or open_tag in _IMPLIED_END_TAGS.get(start_tag, ())

    def _role_of(self, tag: str, attributes: dict[str, str]) -> Role:
        """Get or create the role for an element.

        Siblings are distinguished by their first class or id with digits removed; unnamed layout elements by position.
        """
        parent = self._open[-1]
        labels = _get_attribute_labels(attributes)
        name = re.sub(r"\d", "", labels[0]) if labels else ""
        if not labels and tag in _LAYOUT_TAGS:
            parent.children[tag] += 1
            name = str(parent.children[tag])
        is_article_header = tag == "header" and self._open_tags["article"] > 0
        is_boilerplate = not is_article_header and (
            tag in _BOILERPLATE_TAGS or any(map(_is_boilerplate_label, labels))
        )
        token_id = _hash_content(parent.start.token, f"<{tag} {name} {is_boilerplate}")
        if token_id not in self._roles:
            self._roles[token_id] = Role(
                token_id, parent.start.role, tag, bool(labels), is_boilerplate
            )
        return self._roles[token_id]

    def _enter(self, role: Role) -> None:
        role.count += 1
        self.tokens.append(Token(role.token, role))
        self._open.append(_OpenElement(self.tokens[-1]))
        self._open_tags[role.tag] += 1

    def _leave(self) -> str:
        self._end_block()
        role = self._open.pop().start.role
        self.tokens.append(Token(~role.token, role))
        self._open_tags[role.tag] -= 1
        self._in_link = False
        return role.tag

    def _end_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            start = self._open[-1].start
            link_chars = min(self._linked, len(text))
            self.tokens.append(
                Token(
                    _hash_content(start.token, f">{text}"),
                    start.role,
                    text,
                    len(text) - link_chars,
                    link_chars,
                )
            )
            start.prose += len(text) - link_chars
            start.linked += link_chars
        self._pending, self._linked = [], 0
