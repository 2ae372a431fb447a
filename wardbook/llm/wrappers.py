"""Infer a site's template as a union-free regular expression, based on RoadRunner (Crescenzi, 2001).

The first sample is the initial wrapper, and each subsequent sample is aligned against it. On a
mismatch, extra terms that repeat the preceding match form a repeated group, and any others become
optional. Aligned text nodes share a slot. A sample is either a page's token stream or another
wrapper, so wrappers inferred from subsets of a site can be merged into one for the whole site.

Siblings are aligned level by level using an explicit stack, so there is no depth or length limit.
"""

from collections import defaultdict, deque
from collections.abc import Container, Hashable, Iterable, Sequence, Set
from dataclasses import dataclass, field
from itertools import groupby, takewhile
from math import inf
from typing import NamedTuple

from wardbook.llm.html_tokens import TEXT


class Term(NamedTuple):
    """An element or text slot. A wrapper lists its terms in document order, starting at the root.

    Siblings with the same non-zero `group` repeat together. `repeats` is true if the term was
    actually observed more than once under the same parent on some page.
    """

    depth: int
    label: str
    group: int = 0
    optional: bool = False
    repeats: bool = False


def infer_wrapper(
    samples: Iterable[Sequence[Term]],
) -> tuple[list[Term], list[list[int]]]:
    """Return a wrapper that generalizes all samples, and the wrapper index of each sample term."""
    trees = [_build_nodes(sample) for sample in samples]
    wrapper = []
    stack = [(0, 0, _Place([tree[0] for tree in trees], set(), False))]
    while stack:
        depth, group, place = stack.pop()
        aligned = None
        for node in place.nodes:
            node.went_to, runs = len(wrapper), _group_sibling_runs(node.children)
            aligned = runs if aligned is None else _align(aligned, runs)
        wrapper.append(Term(depth, place.label, group, place.optional, place.repeats))
        for group_id, run in reversed(list(enumerate(aligned, start=1))):
            stack += (
                (depth + 1, group_id * run.repeated, child)
                for child in run.places[::-1]
            )
    return wrapper, [[node.went_to for node in tree] for tree in trees]


def format_wrapper(wrapper: Sequence[Term], fixed_slots: Container[int] = ()) -> str:
    """Render the wrapper as a regular expression, marking the slots indexed by `fixed_slots`."""
    parts_by_depth = defaultdict(list)
    for index, term in reversed(list(enumerate(wrapper))):
        content = ""
        for group, members in groupby(
            parts_by_depth.pop(term.depth + 1, [])[::-1], lambda part: part[0]
        ):
            joined = "".join(rendered for _, rendered in members)
            content += f"({joined})+" if group else joined
        slot = "#fixed" if index in fixed_slots else TEXT
        rendered = slot if term.label == TEXT else f"<{term.label}>{content}</>"
        parts_by_depth[term.depth].append(
            (term.group, f"({rendered})?" if term.optional else rendered)
        )
    return parts_by_depth[0][0][1]


@dataclass(eq=False, slots=True)
class _Node:
    """A tree node for one term of a sample. `family` identifies the parent, so siblings share it."""

    term: Term
    family: int
    children: list["_Node"] = field(default_factory=list)
    went_to: int = -1

    def kinds(self) -> set[Hashable]:
        """Return the match keys: this node's label paired with each possible first child label."""
        kinds = set()
        for child in self.children:
            kinds.add((self.term.label, child.term.label))
            if not child.term.optional:
                return kinds
        return kinds or {(self.term.label, None)}


@dataclass(eq=False, slots=True)
class _Place:
    """A wrapper term under construction, with the nodes aligned to it so far."""

    nodes: list[_Node]
    kinds: set[Hashable]
    optional: bool

    @property
    def label(self) -> str:
        return self.nodes[0].term.label

    @property
    def repeats(self) -> bool:
        parent_ids = {node.family for node in self.nodes}
        return len(parent_ids) < len(self.nodes) or any(
            node.term.repeats for node in self.nodes
        )

    def merge(self, other: "_Place") -> None:
        self.nodes += other.nodes
        self.kinds |= other.kinds
        self.optional |= other.optional


@dataclass(eq=False, slots=True)
class _Run:
    """A single `_Place` or a repeated group of them. Two runs match if they share a kind."""

    places: list[_Place]
    repeated: bool
    by_kind: dict[Hashable, _Place] = field(default_factory=dict)

    def kinds(self) -> Set[Hashable]:
        return self.by_kind.keys() if self.repeated else self.places[0].kinds

    def labels(self) -> set[Hashable]:
        return {place.label for place in self.places}

    def absorb(self, *sequences: list["_Run"]) -> "_Run":
        """Generalize this group in place to match each sequence of runs, and return it."""
        for sequence in sequences:
            for repeated, runs in groupby(sequence, lambda run: run.repeated):
                place_lists = [run.places for run in runs]
                for places in (
                    place_lists if repeated else [[place for [place] in place_lists]]
                ):
                    self._read(places)
        return self

    def _read(self, places: list[_Place]) -> None:
        """Merge one or more full repetitions into the group, marking skipped members optional."""
        members = self.places
        cursor = 0
        is_first_repetition = not self.places
        for place in places:
            matches = [
                self.by_kind[kind] for kind in place.kinds if kind in self.by_kind
            ]
            if matches:
                index = min(map(members.index, matches))
                _mark_optional(
                    members[cursor:index]
                    if index >= cursor
                    else members[cursor:] + members[:index]
                )
                members[index].merge(place)
                is_first_repetition = False
            else:
                place.optional |= not is_first_repetition
                members.insert(index := cursor, place)
            self.by_kind |= dict.fromkeys(place.kinds, members[index])
            cursor = index + 1
        _mark_optional(members[cursor:])


class _Side:
    """A queue of the remaining runs on one side of an alignment, indexed by kind and label."""

    def __init__(self, runs: list[_Run]) -> None:
        self.waiting = deque(runs)
        self._taken = 0
        self._ahead = defaultdict(deque)
        for position, run in enumerate(runs):
            for key in run.kinds() | run.labels():
                self._ahead[key].append(position)

    def take(self) -> _Run:
        run = self.waiting.popleft()
        self._taken += 1
        for key in run.kinds() | run.labels():
            self._ahead[key].popleft()
        return run

    def take_leading(self, kinds: Set[Hashable]) -> list[_Run]:
        taken = []
        while self.waiting and self.waiting[0].kinds() & kinds:
            taken.append(self.take())
        return taken

    def count(self, keys: Set[Hashable]) -> int:
        return max(len(self._ahead[key]) for key in keys)

    def distance(self, keys: Set[Hashable]) -> float:
        positions = (self._ahead[key][0] for key in keys if self._ahead[key])
        return min(positions, default=inf) - self._taken

    def has_surplus(self, other: "_Side") -> bool:
        """Return whether this side has more remaining matches for its next run than `other`."""
        kinds = self.waiting and self.waiting[0].kinds()
        return bool(kinds) and self.count(kinds) > other.count(kinds)


def _build_nodes(sample: Sequence[Term]) -> list[_Node]:
    nodes, path = [], [_Node(sample[0], 0)]
    for term in sample:
        del path[term.depth + 1 :]
        nodes.append(_Node(term, id(path[-1]) if term.depth else id(nodes)))
        path[-1].children.append(nodes[-1])
        path.append(nodes[-1])
    return nodes


def _group_sibling_runs(siblings: list[_Node]) -> list[_Run]:
    runs = []
    for group, nodes in groupby(siblings, lambda node: node.term.group):
        places = [_Place([node], node.kinds(), node.term.optional) for node in nodes]
        if group:
            runs.append(
                _Run(
                    places,
                    True,
                    {kind: place for place in places for kind in place.kinds},
                )
            )
        else:
            runs += (_Run([place], False) for place in places)
    return runs


def _align(wrapper: list[_Run], sample: list[_Run]) -> list[_Run]:
    """Align two sequences of runs into a single sequence that matches both."""
    if len(wrapper) == len(sample) and all(map(_is_simple_match, wrapper, sample)):
        for wrapper_run, sample_run in zip(wrapper, sample):
            wrapper_run.places[0].merge(sample_run.places[0])
        return wrapper
    aligned = []
    last_index_by_kind = {}
    left = _Side(wrapper)
    right = _Side(sample)
    while left.waiting or right.waiting:
        run = (
            _extend_group(aligned, left, right)
            or _match_runs(left, right)
            or _detect_repeated_group(aligned, last_index_by_kind, right, left)
            or _detect_repeated_group(aligned, last_index_by_kind, left, right)
            or _skip_as_optional(left, right)
        )
        last_index_by_kind |= dict.fromkeys(run.kinds(), len(aligned))
        aligned.append(run)
    return aligned


def _is_simple_match(one: _Run, other: _Run) -> bool:
    return not (one.repeated or other.repeated) and bool(one.kinds() & other.kinds())


def _extend_group(aligned: list[_Run], left: _Side, right: _Side) -> _Run | None:
    """Pop and extend the last aligned run if it is a group that either side repeats further."""
    if not aligned or not aligned[-1].repeated:
        return None
    repetitions = [side.take_leading(aligned[-1].kinds()) for side in (left, right)]
    return aligned.pop().absorb(*repetitions) if any(repetitions) else None


def _match_runs(left: _Side, right: _Side) -> _Run | None:
    """Merge both sides' next runs if they share a kind, or share a label and have no better match."""
    if not left.waiting or not right.waiting:
        return None
    left_run = left.waiting[0]
    right_run = right.waiting[0]
    if not left_run.kinds() & right_run.kinds():
        has_better_match = right.count(left_run.kinds()) or left.count(
            right_run.kinds()
        )
        if has_better_match or left_run.labels().isdisjoint(right_run.labels()):
            return None
    if left_run.repeated or right_run.repeated:
        kinds = left_run.kinds() | right_run.kinds()
        return _Run([], True).absorb(
            left.take_leading(kinds), right.take_leading(kinds)
        )
    left.take().places[0].merge(right.take().places[0])
    return left_run


def _detect_repeated_group(
    aligned: list[_Run], last_index_by_kind: dict, side: _Side, other: _Side
) -> _Run | None:
    """Build a new group if a side's extra runs repeat every required term since their last match."""
    if not side.has_surplus(other):
        return None

    def last_match_index(run: _Run) -> int:
        return max(last_index_by_kind.get(kind, -1) for kind in run.kinds())

    start = last_match_index(side.waiting[0])
    if start < 0:
        return None
    repeated_runs = list(
        takewhile(lambda run: last_match_index(run) >= start, side.waiting)
    )
    repeated_kinds = set().union(*(run.kinds() for run in repeated_runs))
    trailing_places = (
        place for index in range(start, len(aligned)) for place in aligned[index].places
    )
    if not all(
        place.optional or place.kinds & repeated_kinds for place in trailing_places
    ):
        return None
    group_start = start
    while group_start and last_match_index(aligned[group_start - 1]) >= start:
        group_start -= 1
    group_runs, aligned[group_start:] = aligned[group_start:], []
    return _Run([], True).absorb(group_runs, [side.take() for _ in repeated_runs])


def _skip_as_optional(left: _Side, right: _Side) -> _Run:
    """Pop a run and mark it optional, preferring the side with extra runs, then the shorter skip."""

    def skip_cost(side: _Side, other: _Side) -> tuple:
        target = other.waiting[0]
        distances = side.distance(target.kinds()), side.distance(target.labels())
        return not side.has_surplus(other), distances

    both_have_runs = left.waiting and right.waiting
    skip_left = (
        skip_cost(left, right) <= skip_cost(right, left)
        if both_have_runs
        else left.waiting
    )
    run = (left if skip_left else right).take()
    _mark_optional(run.places)
    return run


def _mark_optional(places: list[_Place]) -> None:
    for place in places:
        place.optional = True
