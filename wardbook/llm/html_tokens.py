"""Parse HTML into block tokens and text nodes, tolerating malformed or deeply nested markup."""

import re
from collections import Counter
from functools import cache
from html import unescape
from typing import NamedTuple

TEXT = "#text"
# Cue tokens carry no text. They mark a preceding question, a button, or a textarea in a form.
QUESTION, BUTTON, WRITING_BOX = CUES = "#question", "#button", "#writing-box"
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# Boilerplate levels, from weakest to strongest signal: none, a partial class or id match such as
# "related-work", a full match such as "share-bar", or a boilerplate tag, role or hidden element.
UNMARKED, HINTED, NAMED, DECLARED = range(4)

# HTML elements, grouped by how they affect text extraction.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var".split()
)
_BLOCKS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre search section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_SKIPPED_TAGS = _RAW_TEXT | frozenset(
    "annotation audio button canvas datalist object select svg template video".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
_END_TAGS = {tag: re.compile(rf"</{tag}[\s/>]", re.I) for tag in _SKIPPED_TAGS}
# Maps each element whose end tag may be missing to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    **dict.fromkeys(HEADINGS, HEADINGS | {"p"}),
}

# Tags, ARIA roles and class or id keywords that indicate boilerplate, followed by the generic
# layout words that may accompany those keywords in a full match.
_BOILERPLATE_TAGS = frozenset(
    {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
)
_BOILERPLATE_ROLES = frozenset(
    "alertdialog banner complementary contentinfo dialog menu navigation search toolbar".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies dialog footer header masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply share sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box container inline item left links list page posts reader "
    "right section site slot top unit user wrap wrapper".split()
)

# Matches a comment, tag or declaration. An unterminated one matches through the end of the input,
# which avoids rescanning it.
_MARKUP = re.compile(
    r"""<(?: !--(?: -?> | .*?(?: --!?> | \Z ))
           | (/?) ([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*) >?
           | [!?/][^>]*>? )""",
    re.S | re.X,
)
_SCRIPT_DELIMITERS = re.compile(r"<!(?=--)|-->|</?script(?=[\s/>])", re.I)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_SELF_CLOSING = (" /", '"/', "'/")
_QUESTION_MARKS = ("?", "\N{FULLWIDTH QUESTION MARK}", "\N{ARABIC QUESTION MARK}")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Token(NamedTuple):
    """A block, text node or cue. `label` is `tag` or `tag.name`; `mark` is a boilerplate level."""

    depth: int
    label: str
    mark: int = UNMARKED


class Page(NamedTuple):
    """Tokens in document order from the root, with each text token's text and link text length."""

    tokens: list[Token]
    texts: list[str]
    link_chars: list[int]


def parse_page(html: str) -> Page:
    """Parse HTML into a `Page`, decoding character references and collapsing whitespace.

    Blocks with no text or cue are dropped, except for `article`, which is kept even when empty.
    Unknown elements are treated as inline when they occur within a sentence. An unclosed skipped
    element, such as an iframe or svg, ends at the next block, except that an unclosed button in a
    paragraph ends with that paragraph.
    """

    @cache
    def find_last_end_tag(tag: str) -> int:
        return max((end.start() for end in _END_TAGS[tag].finditer(html)), default=-1)

    parser, position = _PageParser(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            parser.read(html[position : markup.start()])
        position, (closing, tag, attributes) = markup.end(), markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            parser.end(tag)
        elif attributes == "/" or attributes.endswith(_SELF_CLOSING):
            parser.start(tag, attributes)
            parser.end(tag)
        elif tag in ("script", "style"):
            position = _find_raw_text_end(html, tag, position)
        else:
            is_unclosed = tag in _SKIPPED_TAGS and find_last_end_tag(tag) < position
            parser.start(tag, attributes, is_unclosed)
            if tag in _RAW_TEXT and not is_unclosed:
                position = _find_raw_text_end(html, tag, position)
    parser.read(html[position:])
    return parser.finish()


def _find_raw_text_end(html: str, tag: str, position: int) -> int:
    """Return the offset at which a raw text element's content ends.

    A script may contain nested script tags between <!-- and -->.
    """
    if tag != "script":
        end = _END_TAGS[tag].search(html, position)
        return end.start() if end else len(html)
    in_comment = in_nested_script = False
    for delimiter in _SCRIPT_DELIMITERS.finditer(html, position):
        if delimiter[0] == "<!":
            in_comment = True
        elif delimiter[0] == "-->":
            in_comment = in_nested_script = False
        elif not delimiter[0].startswith("</"):
            in_nested_script = in_comment
        elif in_nested_script:
            in_nested_script = False
        else:
            return delimiter.start()
    return len(html)


class _PageParser:
    def __init__(self) -> None:
        self._page = Page([Token(0, "body")], [], [])
        self._open = ["body"]
        self._open_counts = Counter()
        self._pieces = []
        self._has_words = False
        self._link_chars = 0
        self._in_link = False
        # The element whose content is being skipped, and counts of the open tags inside it.
        self._skipped = None
        self._open_in_skipped = Counter()
        self._skips_to_block = False
        # Counts of unknown elements that are open within the current sentence.
        self._open_in_text = Counter()
        self._cue = None

    def start(self, tag: str, attributes: str, is_unclosed: bool = False) -> None:
        if self._skips_to_block and tag in _BLOCKS:
            self._skipped = None
        if self._skipped:
            self._open_in_skipped[tag] += 1
        elif tag in _VOID:
            if tag in ("br", "hr"):
                self._pieces.append(" ")
        # A button at the start of a heading is a section toggle that wraps the heading text.
        elif tag in _DOCUMENT_TAGS or (
            tag == "button" and self._is_at_start_of_heading()
        ):
            return
        elif tag in _BLOCKS or not (
            tag in _INLINE or tag in _SKIPPED_TAGS or self._in_sentence()
        ):
            self._start_block(tag, attributes)
        elif tag in _SKIPPED_TAGS or _has_boilerplate_attributes(attributes):
            self._skipped, self._open_in_skipped = tag, Counter([tag])
            self._skips_to_block = is_unclosed and (self._open[-1], tag) != (
                "p",
                "button",
            )
            if tag == "textarea" and self._open_counts["form"]:
                self._cue = WRITING_BOX
            elif tag == "button":
                self._cue = self._cue or BUTTON
        elif tag in _INLINE:
            self._in_link |= tag == "a" and "href" in attributes.lower()
        else:
            self._open_in_text[tag] += 1

    def end(self, tag: str) -> None:
        if self._skipped and self._open_in_skipped[tag]:
            self._open_in_skipped[tag] -= 1
            if not self._open_in_skipped[self._skipped]:
                self._skipped = None
        elif tag == "a":
            self._in_link = False
        elif tag == "br":
            self.read(" ")
        elif self._open_in_text.get(tag):
            self._open_in_text[tag] -= 1
        elif self._open_counts[tag]:
            self._end_text()
            self._skipped, self._in_link = None, False
            while self._end_block() != tag:
                pass
        elif tag == "p":
            self._end_text()

    def read(self, text: str) -> None:
        if not self._skipped:
            if "&" in text:
                text = unescape(_OVERLONG_CHAR_REFERENCE.sub("�", text))
            self._pieces.append(text)
            self._has_words = self._has_words or bool(text.strip())
            if self._in_link:
                self._link_chars += len(text.strip())

    def finish(self) -> Page:
        self._end_text()
        while len(self._open) > 1:
            self._end_block()
        return self._page

    def _is_at_start_of_heading(self) -> bool:
        return self._open[-1] in HEADINGS and not self._has_words

    def _in_sentence(self) -> bool:
        return self._has_words or self._open[-1] == "p" or self._open[-1] in HEADINGS

    def _end_text(self) -> None:
        self._open_in_text.clear()
        if not (self._pieces or self._cue):
            return
        if text := " ".join("".join(self._pieces).split()):
            self._page.tokens.append(Token(len(self._open), TEXT))
            self._page.texts.append(text)
            self._page.link_chars.append(min(self._link_chars, len(text)))
            if text.endswith(_QUESTION_MARKS):
                self._page.tokens.append(Token(len(self._open), QUESTION))
        if self._cue:
            self._page.tokens.append(Token(len(self._open), self._cue))
        self._pieces, self._has_words, self._link_chars, self._cue = [], False, 0, None

    def _start_block(self, tag: str, attributes: str) -> None:
        self._end_text()
        while self._open[-1] == "p" or tag in _IMPLICITLY_CLOSED_BY.get(
            self._open[-1], ()
        ):
            self._end_block()
        label, level = (
            _get_label_and_boilerplate_level(tag, attributes)
            if attributes
            else (tag, UNMARKED)
        )
        # Article and section headers and blockquote footers belong to the content, not the site.
        if tag == "header" and any(
            map(self._open_counts.get, ("article", "main", "section"))
        ):
            level = max(level, HINTED)
        elif tag in _BOILERPLATE_TAGS and (self._open[-1], tag) != (
            "blockquote",
            "footer",
        ):
            level = DECLARED
        self._page.tokens.append(Token(len(self._open), label, level))
        self._open.append(tag)
        self._open_counts[tag] += 1

    def _end_block(self) -> str:
        tag = self._open.pop()
        self._open_counts[tag] -= 1
        if self._page.tokens[-1].depth == len(self._open) and tag != "article":
            self._page.tokens.pop()
        return tag


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }


def _has_boilerplate_attributes(attributes: str) -> bool:
    """Return whether an element has a boilerplate role or is hidden (not merely collapsed)."""
    lowered = attributes.lower()
    if "hidden" not in lowered and "none" not in lowered and "role" not in lowered:
        return False
    values = _parse_attributes(lowered)
    return (
        values.get("hidden", "until-found") != "until-found"
        or bool(_HIDDEN_STYLE.search(values.get("style", "")))
        or not _BOILERPLATE_ROLES.isdisjoint(values.get("role", "").split())
    )


def _get_label_and_boilerplate_level(tag: str, attributes: str) -> tuple[str, int]:
    """Return an element's label and boilerplate level.

    The label uses the first class, falling back to the id without trailing digits. The level takes
    all classes and the id into account.
    """
    values = _parse_attributes(attributes)
    names = [
        *values.get("class", "").split(),
        values.get("id", "").rstrip("0123456789"),
    ]
    roles = values.get("role", "").lower().split()
    effective_tag = "main" if tag in ("div", "section") and "main" in roles else tag
    label = f"{effective_tag}.{names[0]}" if names[0] else effective_tag
    if _has_boilerplate_attributes(attributes):
        return label, DECLARED
    return label, max(map(_get_boilerplate_level, names))


def _get_boilerplate_level(name: str) -> int:
    words = {word.lower() for word in _NAME_WORD.findall(name)}
    if words.isdisjoint(_BOILERPLATE_WORDS):
        return UNMARKED
    return NAMED if words - _BOILERPLATE_WORDS <= _LAYOUT_WORDS else HINTED
