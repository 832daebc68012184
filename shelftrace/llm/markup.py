"""Parse an HTML page into a sequence of tokens, each identified by its DOM path."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import xxhash

ROOT_ROLE = 0

# HTML elements that are inline or have no content.
INLINE_TAGS = frozenset(
    "a abbr area b base bdi bdo big body cite code col data del dfn em embed font head html i img input ins kbd label "
    "link mark meta nobr param picture q rp rt ruby s samp small source span strike strong sub sup time track tt u var "
    "wbr".split()
)
# HTML elements that can appear inside a run of text without being part of it.
EMBEDDED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
# HTML elements, and keywords in class, id and role attributes, that indicate boilerplate rather than article content.
BOILERPLATE_TAGS = EMBEDDED_TAGS | frozenset(
    "aside dialog footer header menu nav".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer masthead menu nav navbar navigation newsletter notice popup promo related share sidebar "
    "social sponsor sponsored subscribe".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# HTML layout elements. Siblings with the same label are distinguished by index, capped at _MAX_SIBLING_INDEX.
_LAYOUT_TAGS = frozenset("article div table td tr".split())
_MAX_SIBLING_INDEX = 8
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

_HTML_TOKEN_PATTERN = re.compile(
    r"""(?P<text>[^<]+)
    | <!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)[^>]*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    | (?P<stray><)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S*)""", re.IGNORECASE
)
# Names such as "has-sidebar" and "tag-cookies" describe something associated with an element, not the element itself.
_QUALIFIER_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+")
_DIGITS_PATTERN = re.compile("[0-9]{2,}")


@dataclass
class ElementRole:
    """The elements of a page that share a path of labels. A label is a tag plus its first class, id or role name."""

    parent: int
    tag: str
    label: str
    is_marked: bool
    count: int = 0


@dataclass
class TextBlock:
    """A run of text, with the role of its containing element and its number of non-link characters."""

    token: int
    role: int
    text: str
    plain_chars: int


class Page:
    """An HTML page parsed into `roles`, text `blocks` and `tokens`. Malformed markup is tolerated.

    A token is the role hash for a start tag, its bitwise complement for an end tag, or, for text, the text's hash
    seeded with its role. Roles are ordered after their parents.
    """

    def __init__(self, html: str):
        self.roles = {ROOT_ROLE: ElementRole(ROOT_ROLE, "", "", False, 1)}
        self.blocks: list[TextBlock] = []
        self.tokens = [ROOT_ROLE]
        self._open = [ROOT_ROLE]
        self._open_tags = Counter()
        self._labels_seen = [{}]
        self._texts = []
        self._link_chars = 0
        self._in_link = False
        self._interrupted = []
        for (
            text,
            _,
            closing,
            tag,
            attributes,
            unmatched_bracket,
        ) in _HTML_TOKEN_PATTERN.findall(html):
            if text or unmatched_bracket:
                self._texts.append(unescape(text or unmatched_bracket))
                self._link_chars += self._in_link * len(self._texts[-1])
            elif tag:
                self._read_tag(tag.lower(), bool(closing), attributes)
        while self._open:
            self._close()
        self.furniture = self._find_furniture()

    def _read_tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        is_custom = "-" in tag or ":" in tag
        if (
            tag in INLINE_TAGS
            or is_custom
            and self._open_tags["p"]
            and not self._open_tags[tag]
        ):
            self._in_link = not is_closing if tag == "a" else self._in_link
        elif is_closing and (n_open := self._open_tags[tag]):
            while self._open_tags[tag] == n_open:
                self._close()
        elif tag in EMBEDDED_TAGS:
            if not is_closing and not attributes.endswith("/"):
                self._interrupted.append((self._texts, self._link_chars, self._in_link))
                self._texts, self._link_chars = [], 0
                self._start(tag, attributes)
        else:
            self._end_block()
            if not is_closing and tag not in ("br", "hr"):
                while (
                    innermost := self.roles[self._open[-1]].tag
                ) == "p" or innermost in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                    self._close()
                self._start(tag, attributes)

    def _start(self, tag: str, attributes: str) -> None:
        label, is_marked = _classify_element(
            tag, " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
        )
        sibling_index = self._labels_seen[-1].get(label, 0)
        self._labels_seen[-1][label] = sibling_index + 1
        role = _hash_token(
            f"<{label} {min(sibling_index, _MAX_SIBLING_INDEX) if tag in _LAYOUT_TAGS else 0}",
            self._open[-1],
        )
        if role not in self.roles:
            self.roles[role] = ElementRole(self._open[-1], tag, label, is_marked)
        self.roles[role].count += 1
        self._open.append(role)
        self._labels_seen.append({})
        self._open_tags[tag] += 1
        self.tokens.append(role)

    def _close(self) -> None:
        self._end_block()
        role = self._open.pop()
        tag = self.roles[role].tag
        self._labels_seen.pop()
        self._open_tags[tag] -= 1
        self._in_link = False
        self.tokens.append(~role)
        if tag in EMBEDDED_TAGS:
            self._texts, self._link_chars, self._in_link = self._interrupted.pop()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.tokens.append(_hash_token(text, self._open[-1]))
            self.blocks.append(
                TextBlock(
                    self.tokens[-1],
                    self._open[-1],
                    text,
                    max(len(text) - self._link_chars, 0),
                )
            )
        self._texts, self._link_chars = [], 0

    def _find_furniture(self) -> set[int]:
        """Return boilerplate roles and their descendants. `is_marked` is ignored on <h1>, <main> and their ancestors."""
        main_path_roles = set()
        for token, role in reversed(self.roles.items()):
            if role.tag in ("h1", "main") or token in main_path_roles:
                main_path_roles |= {token, role.parent}
        boilerplate_roles = set()
        for token, role in self.roles.items():
            is_article_header = (
                role.tag == "header" and self.roles[role.parent].tag == "article"
            )
            is_boilerplate = (
                role.tag in BOILERPLATE_TAGS
                and not is_article_header
                or role.is_marked
                and token not in main_path_roles
            )
            if is_boilerplate or role.parent in boilerplate_roles:
                boilerplate_roles.add(token)
        return boilerplate_roles


@lru_cache(maxsize=1024)
def _classify_element(tag: str, names: str) -> tuple[str, bool]:
    """Return an element's label and whether it is marked as boilerplate. Marked and unmarked labels never collide."""
    filtered_names = _QUALIFIER_PATTERN.sub("", names)
    words = map(
        str.lower, _WORD_PATTERN.findall(f"{filtered_names} {filtered_names.lower()}")
    )
    is_marked = (
        tag == "form"
        or tag not in HEADING_TAGS
        and not BOILERPLATE_WORDS.isdisjoint(words)
    )
    first_name = _DIGITS_PATTERN.sub("", names.lower().partition(" ")[0].strip("\"'"))
    return f"{tag}{'!' if is_marked else '.'}{first_name}", is_marked


def _hash_token(text: str, role: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), role) >> 1
