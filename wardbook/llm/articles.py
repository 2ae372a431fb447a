"""Classify the slots of a page layout as article content or boilerplate using the host's wrapper.

The main signals are how much each slot varies across the host and which wrapper terms repeat or
are optional. Markup hints are secondary: a name alone never removes an element, and an element
that encloses the main text is never treated as boilerplate.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from wardbook.llm.html_tokens import (
    BUTTON,
    CUES,
    DECLARED,
    HEADINGS,
    QUESTION,
    TEXT,
    UNMARKED,
    WRITING_BOX,
    Token,
)

# Each text is classified as KEEP, DROP or its slot number. A slot number marks template text,
# which is kept only on pages where it differs from the slot's constant value.
KEEP, DROP = -1, -2

# A slot is template text if, on average, at least this many distinct articles share each value.
MIN_TEMPLATE_EVIDENCE = 3
# A block is a link list if its link density exceeds this threshold.
_LINK_DENSITY_THRESHOLD = 0.8
# Names, dates and labels are assumed to be shorter than this.
_BYLINE_CHARS = 40
# Score bonus (in characters) for being in <main> or <article>, and multiplier for boilerplate hints.
_DECLARED_WORTH, _HINTED_SHARE = 500, 0.25
# Number of comment signals offset by each heading level or by an opening question.
_SECTION_TAG_THRESHOLDS = {"h1": 3, "h2": 3, "h3": 2, QUESTION: 3}

# Content elements, whose text is attributed to the enclosing container.
_CONTENT_TAGS = HEADINGS | frozenset(
    f"{TEXT} blockquote caption dd dl dt figcaption figure ol p pre table tbody tfoot th thead tr "
    "ul".split()
)
# Elements that can be a user comment, and elements that never hold a comment's first text.
_POST_TAGS = frozenset({"article", "div", "li"})
_CAPTION_CODE_CELL_TAGS = frozenset({"caption", "figcaption", "pre", "td", "th"})
# Inset elements within an article. A container that holds only these is not a comment.
_INSET_TAGS = frozenset({"blockquote", "figure", "ol", "ul"})


class Binding(NamedTuple):
    """The index and flags of the wrapper term that a token is aligned with."""

    term: int
    group: int
    optional: bool
    repeats: bool
    is_slot: bool


class SlotStats(NamedTuple):
    """Statistics for one slot across a host's distinct pages.

    `n_pages` counts the pages that fill the slot and `n_wordings` its distinct values. The other
    fields describe a typical value: characters per page, characters per text, and link density.
    """

    n_pages: int
    n_wordings: int
    page_chars: float
    text_chars: float
    link_share: float

    @property
    def prose(self) -> float:
        """The estimated number of non-link characters in this slot that are unique to a page."""
        # A single value has novelty 1 if seen on one page, and close to 0 if seen on two or more.
        novelty = (self.n_wordings - 0.9) / (self.n_pages - 0.9)
        return self.page_chars * (1 - self.link_share) * novelty


def classify_text_tokens(
    tokens: Sequence[Token], bindings: Sequence[Binding], slots: Mapping[int, SlotStats]
) -> list[int]:
    """Return KEEP, DROP or a slot number for each text token. Requires at least one text token.

    The *body* is the element with the most prose outside boilerplate and comment threads; ties go
    to the first. The article is the enclosing <article> element, or otherwise starts at the
    headline. Within it, link lists, template text and containers whose structure and name both
    indicate boilerplate are removed.
    """
    layout = _Layout(tokens, bindings, slots)
    decisions = dict(_ArticleRegion(layout).verdicts())
    return [decisions.get(text, DROP) for text in layout.texts]


@dataclass(eq=False, slots=True)
class _Block:
    """A tree node spanning token positions `start` to `stop`, with aggregates over its subtree."""

    label: str
    tag: str
    mark: int
    binding: Binding
    parent: "_Block | None"
    start: int
    stop: int
    children: list["_Block"] = field(default_factory=list)
    heading: str | None = None
    first_text: "_Block | None" = None
    last_text: "_Block | None" = None
    # Text nodes only: the previous text node, and the first position of each cue that follows.
    previous: "_Block | None" = None
    cues: dict[str, int] = field(default_factory=dict)
    prose: float = 0.0
    chars: float = 0.0
    link_chars: float = 0.0
    traits: frozenset[str] = frozenset()
    # Across this block and its ancestors: the highest boilerplate mark, and <article>/<main> tags.
    suspicion: int = UNMARKED
    declarations: frozenset[str] = frozenset()
    # Whether the block is one of several parts of a text, and whether it is in a comment thread.
    flows: bool = False
    in_thread: bool = False

    @property
    def is_links(self) -> bool:
        return self.link_chars > _LINK_DENSITY_THRESHOLD * self.chars

    @property
    def asks(self) -> bool:
        """Whether the block starts with a question followed by more text."""
        return (
            QUESTION in self.first_text.cues and self.first_text is not self.last_text
        )

    @property
    def invites_reply(self) -> bool:
        """Whether the block is prose that starts with a byline and ends in a button or template link."""
        first, last = self.first_text, self.last_text
        has_byline = "varying" in first.traits and (
            "short" in first.traits or first.link_chars > 0
        )
        has_link = last.is_links and last.traits.isdisjoint({"varying", "long"})
        has_control = has_link or last.cues.get(BUTTON, self.stop) < self.stop
        is_prose = {"fresh", "long"} <= self.traits and "exhibit" not in self.traits
        return has_byline and has_control and is_prose and not first.heading

    @property
    def is_inset(self) -> bool:
        """Whether the block only wraps quotes, figures or lists, or is a list item with sub-items."""
        children = self.children[1:] if self.tag == "li" else self.children
        return bool(children) and all(child.tag in _INSET_TAGS for child in children)

    def holds(self, other: "_Block | None") -> bool:
        return other is not None and self.start <= other.start < self.stop

    def ancestors(self) -> Iterator["_Block"]:
        block = self
        while block:
            yield block
            block = block.parent


class _Layout:
    """A page's block tree, annotated with features derived from the wrapper.

    A block's traits describe what it contains:

    - `varying`: text that differs between articles.
    - `running`: non-heading text.
    - `fresh`: text that is both varying and running, and is not a link.
    - `paragraph`: fresh text in a <p>.
    - `short`, `long`: text below, or at or above, the byline length threshold.
    - `exhibit`: text in a caption, code block or table cell.
    - `title`: an <h1> or <main>.
    - `writing box`: a text input that is not inside a smaller block with fresh prose.
    """

    def __init__(
        self,
        tokens: Sequence[Token],
        bindings: Sequence[Binding],
        slots: Mapping[int, SlotStats],
    ) -> None:
        self.blocks = _build_block_tree(tokens, bindings)
        self.slots = slots
        self.root, self.texts = self.blocks[0], [
            b for b in self.blocks if b.tag == TEXT
        ]
        self._sum_up()
        title_starts = (
            t.start for t in self.texts if t.heading == "h1" and "varying" in t.traits
        )
        title_start = next(title_starts, 0)
        fresh = [text for text in self.texts if "fresh" in text.traits]
        after_title = [text for text in fresh if text.start > title_start] or fresh
        self._weigh_marks(lead=next(iter(after_title), None), is_titled=title_start > 0)
        self.story = self._find_story(after_title)
        self._story_prose = _prose_score(self.story)
        for block in self.blocks:
            block.in_thread |= block is not self.root and block.parent.in_thread
            block.in_thread |= self._is_discussion(block)
            for siblings in _find_repeated_children(block):
                if len(siblings) == 1 and not siblings[0].binding.repeats:
                    siblings[0].in_thread = self._is_lone_comment(siblings[0])
                    continue
                in_thread = self._is_thread(siblings)
                for sibling in siblings:
                    sibling.in_thread, sibling.flows = in_thread, not in_thread
            # Treat a thread's parent as part of it if the rest is only headings or similar text.
            non_thread = [child for child in block.children if not child.in_thread]
            if (
                non_thread != block.children
                and self.story
                and block.start > self.story[0].start
            ):
                block.in_thread |= not any(
                    {"fresh", "long"} <= child.traits for child in non_thread
                )

    def by_container(self, texts: list[_Block]) -> dict[_Block, list[_Block]]:
        """Group texts by container element, excluding declared boilerplate and comment threads."""
        containers = {}
        texts_by_container = defaultdict(list)
        for block in self.blocks:
            is_content = block.tag in _CONTENT_TAGS or block.flows
            containers[block] = containers[block.parent] if is_content else block
        for text in texts:
            if text.suspicion < DECLARED and not text.in_thread:
                texts_by_container[containers[text]].append(text)
        return texts_by_container

    def _sum_up(self) -> None:
        texts_by_term = defaultdict(list)
        for text in self.texts:
            texts_by_term[text.binding.term].append(text)
        # Pages with the same article match almost everywhere, so they are not evidence of a template.
        n_articles = max(
            self.slots.values(), key=lambda s: (s.prose * s.n_pages, s)
        ).n_wordings
        for term, texts in texts_by_term.items():
            slot = self.slots[term]
            is_varying = (
                min(slot.n_pages, n_articles) < MIN_TEMPLATE_EVIDENCE * slot.n_wordings
            )
            is_fresh = (
                is_varying
                and not texts[0].heading
                and slot.link_share <= _LINK_DENSITY_THRESHOLD
            )
            traits = {
                "varying": is_varying,
                "running": not texts[0].heading,
                "fresh": is_fresh,
                "paragraph": is_fresh and texts[0].parent.tag == "p",
                "exhibit": texts[0].parent.tag in _CAPTION_CODE_CELL_TAGS,
                "short": slot.text_chars < _BYLINE_CHARS,
                "long": slot.text_chars >= _BYLINE_CHARS,
            }
            for text in texts:
                text.first_text = text.last_text = text
                text.traits = frozenset(filter(traits.get, traits))
                text.prose, text.chars = slot.prose / len(texts), slot.page_chars / len(
                    texts
                )
                text.link_chars = text.chars * slot.link_share
        for block in reversed(self.blocks[1:]):
            parent = block.parent
            parent.first_text = block.first_text or parent.first_text
            parent.last_text = parent.last_text or block.last_text
            parent.prose += block.prose
            parent.chars += block.chars
            parent.link_chars += block.link_chars
            owns_input = {"fresh", "long", "writing box"} <= block.traits
            parent.traits |= (
                block.traits - {"writing box"} if owns_input else block.traits
            )

    def _weigh_marks(self, lead: _Block | None, is_titled: bool) -> None:
        """Propagate markup hints to descendants, unless the main text's position contradicts them."""
        for block in self.blocks[1:]:
            starts_article = "title" in block.traits or (
                block.mark < DECLARED and block.holds(lead)
            )
            wraps_article = (
                starts_article
                and "running" in block.traits
                and 2 * block.prose > self.root.prose
            )
            block.suspicion = max(
                block.parent.suspicion, UNMARKED if wraps_article else block.mark
            )
            if not block.suspicion:
                block.declarations = block.parent.declarations
                if (starts_article or not is_titled) and not block.binding.repeats:
                    block.declarations |= {block.tag} & {"article", "main"}

    def _find_story(self, fresh_texts: list[_Block]) -> list[_Block]:
        """Return the main text: that of the first container with at least a third of the top score."""

        def score(texts: list[_Block]) -> float:
            return min(
                _prose_score(texts),
                sum(self.slots[t.binding.term].text_chars for t in texts),
            )

        candidates = self.by_container(fresh_texts).values()
        max_score = max(map(score, candidates), default=0)
        return next(
            (texts for texts in candidates if 3 * score(texts) >= max_score), []
        )

    def _is_afterword(self, block: _Block) -> bool:
        """Return whether a block follows the main text and has at most twice as much prose."""
        follows_main_text = bool(self.story) and block.start > self.story[-1].start
        return follows_main_text and block.prose <= 2 * self._story_prose

    def _is_discussion(self, block: _Block) -> bool:
        """Return whether a block after the main text has a template heading and a comment form."""
        if not ({"fresh", "writing box"} <= block.traits and self._is_afterword(block)):
            return False
        first_text = block.first_text
        return (
            self._has_paragraphs()
            and bool(first_text.heading)
            and "varying" not in first_text.traits
        )

    def _has_paragraphs(self) -> bool:
        """Return whether the main text has multiple paragraphs, on this page or on others."""
        return len(self.story) > 1 or self.story[-1].parent.binding.repeats

    def _is_lone_comment(self, block: _Block) -> bool:
        """Return whether a block is optional and consists of a byline, text and a reply control."""
        has_byline = {"varying", "short"} <= block.first_text.traits and not block.asks
        if not (has_byline and block.invites_reply and self._is_afterword(block)):
            return False
        parent = block.parent
        return block.binding.optional or (
            parent.binding.optional and self._is_afterword(parent)
        )

    def _own_heading_before(self, block: _Block) -> str | None:
        """Return the tag of the heading right before a block, if its text is unique to each article."""
        text = block.first_text.previous
        if text is None or text.heading == "h1" or not block.parent.holds(text):
            return None
        slot = self.slots[text.binding.term]
        return (
            text.heading
            if MIN_TEMPLATE_EVIDENCE <= slot.n_pages == slot.n_wordings
            else None
        )

    def _is_thread(self, siblings: list[_Block]) -> bool:
        """Return whether similar siblings show at least two signals of being a comment thread.

        The signals are a byline in every sibling and a boilerplate name. Siblings after the main
        text also get one each for being optional, having reply controls, following multiple
        paragraphs, and being in a separate container with at most twice the main text's prose.
        Leading headings and questions reduce the signal count.
        """
        first = siblings[0]
        parent = siblings[0].parent
        main_texts = self.story
        has_bylines = all({"short", "long"} <= sibling.traits for sibling in siblings)
        has_reply_controls = all(sibling.invites_reply for sibling in siblings)
        is_item = "exhibit" in first.first_text.traits or (
            first.tag == "li" and not has_bylines
        )
        is_post = (
            first.tag in _POST_TAGS
            and not is_item
            and (first.mark or "long" in first.traits)
        )
        if not (is_post or has_reply_controls):
            return False
        is_marked = bool(first.mark or parent.mark and "title" not in parent.traits)
        if not (is_marked or has_reply_controls) and all(
            sibling.is_inset for sibling in siblings
        ):
            return False
        signals = [has_bylines, is_marked]
        headings = [first.first_text.heading]
        if not is_marked and all(sibling.asks for sibling in siblings):
            headings.append(QUESTION)
        if main_texts and main_texts[0].start < first.start:
            last = main_texts[-1].parent
            is_interleaved = (
                last.parent is parent and 0 < last.binding.group == first.binding.group
            )
            if first.start < main_texts[-1].start or is_interleaved:
                return False
            is_separate = not parent.holds(main_texts[-1])
            signals.append(
                first.binding.optional or (is_separate and parent.binding.optional)
            )
            signals.append(has_reply_controls)
            if is_separate and not is_marked:
                headings.append(self._own_heading_before(parent))
            if first.tag != "li":
                signals.append(self._has_paragraphs())
                signals.append(self._is_afterword(parent))
        if (
            not parent.holds(main_texts[0] if main_texts else None)
            and "varying" in parent.first_text.traits
        ):
            headings.append(parent.first_text.heading)
        return (
            sum(signals)
            - max(_SECTION_TAG_THRESHOLDS.get(heading, 0) for heading in headings)
            >= 2
        )


class _ArticleRegion:
    """The article region of a layout: the contents of `_scope` from position `_start` onward."""

    def __init__(self, layout: _Layout) -> None:
        self._layout = layout
        texts_by_container = layout.by_container(layout.texts)

        def score(block: _Block) -> float:
            return _prose_score(
                texts_by_container.get(block, [])
            ) + _DECLARED_WORTH * len(block.declarations)

        candidates = (
            b for b in layout.blocks if b.tag not in _CONTENT_TAGS and not b.flows
        )
        self._body = body = max(
            (block for block in candidates if not block.in_thread), key=score
        )
        self._own = set(texts_by_container[body])
        self._is_in_paragraphs = any("paragraph" in text.traits for text in self._own)
        fresh_texts = [
            text for text in texts_by_container[body] if "fresh" in text.traits
        ] or [body]
        self._first = fresh_texts[0]
        self._last = fresh_texts[-1]
        # Include main text that starts in an ancestor of the body.
        lead = next(iter(layout.story), None)
        lead_container = next(
            (block for block in body.ancestors() if lead in texts_by_container[block]),
            body,
        )
        if lead in self._own or (
            lead_container is not body and lead.start < self._first.start
        ):
            self._first = lead

        article = next(
            (block for block in body.ancestors() if block.tag == "article"), None
        )
        self._headline = self._find_headline(article)
        self._declared = article
        self._scope = article or next(
            block
            for block in lead_container.ancestors()
            if block.holds(self._headline or lead_container)
        )
        starts_mid_scope = self._scope is layout.root or self._scope is not (
            article or lead_container
        )
        self._start = (self._headline or self._first).start if starts_mid_scope else 0

    def verdicts(self) -> Iterator[tuple[_Block, int]]:
        """Yield each text that may be kept, paired with KEEP or its slot number."""
        if self._headline:
            yield self._headline, KEEP
        stack = [self._scope]
        while stack:
            precedes_content = False
            for block in reversed(stack.pop().children):
                if block.holds(self._body) or block.holds(self._headline):
                    stack.append(block)
                elif block.stop <= self._start or block.mark == DECLARED:
                    continue
                elif block.in_thread or self._is_menu(block):
                    precedes_content = False
                    continue
                elif precedes_content and self._is_caption(block):
                    yield from ((text, KEEP) for text in _iter_text_blocks(block))
                elif self._is_furniture(block):
                    continue
                elif "varying" not in block.traits and not self._is_paragraph(block):
                    yield from (
                        (text, text.binding.term) for text in _iter_text_blocks(block)
                    )
                    continue
                elif block.tag in _CONTENT_TAGS:
                    yield from ((text, KEEP) for text in _iter_text_blocks(block))
                else:
                    stack.append(block)
                precedes_content = True

    def _find_headline(self, article: _Block | None) -> _Block | None:
        """Return the last of the highest-level article-specific headings before the main text."""

        def is_article_specific(text: _Block) -> bool:
            has_multiple_values = self._layout.slots[text.binding.term].n_wordings > 1
            is_exempt = text.heading == "h1" and (
                has_multiple_values or self._body.holds(text)
            )
            is_boilerplate = text.in_thread or (text.suspicion and not is_exempt)
            return "varying" in text.traits and not is_boilerplate

        preceding_texts = (
            text for text in self._layout.texts if text.start < self._first.start
        )
        headings = [
            text
            for text in preceding_texts
            if text.heading and is_article_specific(text)
        ]
        if article:
            is_titled = article.first_text is None or article.first_text.heading
            headings = (
                [] if is_titled else [text for text in headings if text.heading == "h1"]
            )
        return min(reversed(headings), key=lambda text: text.heading, default=None)

    def _is_paragraph(self, block: _Block) -> bool:
        """Return whether a block is plain body text, which is kept regardless of its content.

        If the body uses <p> elements, bare text nodes between them do not qualify.
        """
        is_plain = block.label == "p" or (
            block.tag == TEXT and not self._is_in_paragraphs
        )
        return is_plain and block.first_text in self._own

    def _is_menu(self, block: _Block) -> bool:
        is_text = "running" not in block.traits or self._is_paragraph(block)
        return block.is_links and not is_text and "paragraph" not in block.traits

    def _is_caption(self, block: _Block) -> bool:
        """Return whether a block is a heading or inset label that introduces the next content."""
        if "running" not in block.traits:
            return True
        starts_inset = block is block.parent.children[0] and not block.parent.holds(
            self._body
        )
        return starts_inset and "long" not in block.traits and not block.mark

    def _is_furniture(self, block: _Block) -> bool:
        """Return whether a block's name, structure and position together indicate boilerplate."""
        if block.tag == "article" and self._declared:
            return True
        is_container = block.tag not in _CONTENT_TAGS and not block.flows
        is_root_scope = self._scope is self._layout.root
        body_end = (
            self._last.stop if self._body is self._layout.root else self._body.stop
        )
        if is_container and not self._declared and block.start >= body_end:
            if is_root_scope or block.mark or "paragraph" not in block.traits:
                return True
        if not block.mark:
            return False
        is_titled = "running" in block.traits and block.first_text.heading
        signals = (
            not (is_titled or block.tag == "section"),
            "paragraph" not in block.traits
            and (is_container or "running" not in block.traits),
            block.stop <= self._first.start or block.start >= self._last.stop,
        )
        return block.mark + sum(signals) >= 3


def _build_block_tree(
    tokens: Sequence[Token], bindings: Sequence[Binding]
) -> list[_Block]:
    """Return the blocks in document order. Cues are recorded on the preceding text, not as blocks."""
    blocks, stack, last_text = [], [], None

    def close_blocks(depth: int, position: int) -> None:
        while len(stack) > depth:
            closed = stack.pop()
            closed.stop = position
            if stack and not closed.children and closed.tag not in (TEXT, "article"):
                stack[-1].traits |= stack[-1].children.pop().traits - {"title"}
                blocks.pop()

    for position, ((depth, label, mark), binding) in enumerate(zip(tokens, bindings)):
        close_blocks(depth, position)
        tag = label.partition(".")[0]
        parent = stack[-1] if stack else None
        if tag == WRITING_BOX:
            parent.traits |= {"writing box"}
        if tag in CUES:
            if last_text:
                last_text.cues.setdefault(tag, position)
            continue
        block = _Block(label, tag, mark, binding, parent, position, position + 1)
        if tag == TEXT:
            block.previous, last_text = last_text, block
        if parent:
            parent.children.append(block)
            block.heading = tag if tag in HEADINGS else parent.heading
        if tag in ("h1", "main"):
            block.traits = frozenset({"title"})
        blocks.append(block)
        stack.append(block)
    close_blocks(0, len(tokens))
    return blocks


def _find_repeated_children(parent: _Block) -> Iterator[list[_Block]]:
    """Group a block's children by structural similarity."""
    groups = defaultdict(list)
    previous_label = None
    run_id = 0
    for child in parent.children:
        run_id += child.label != previous_label
        previous_label = child.label
        if child.tag in _CONTENT_TAGS or not child.first_text:
            continue
        first_tag = child.children[0].tag
        if "title" in child.traits and (child.tag, first_tag) != ("section", "h1"):
            continue
        # Group sections by tag, as their labels may differ. Group bare texts only if consecutive.
        name = (
            child.tag
            if first_tag in HEADINGS or child.tag == "section"
            else child.label
        )
        groups[name, first_tag, run_id * (first_tag == TEXT)].append(child)
    return iter(groups.values())


def _prose_score(texts: list[_Block]) -> float:
    return sum(text.prose * (_HINTED_SHARE if text.suspicion else 1) for text in texts)


def _iter_text_blocks(root: _Block) -> Iterator[_Block]:
    stack = [root]
    while stack:
        block = stack.pop()
        if block.tag == TEXT:
            yield block
        stack += (
            child
            for child in block.children
            if child.mark < DECLARED and not child.in_thread
        )
