"""Infer a site's template as a union-free regular expression (Crescenzi, Mecca and Merialdo).

Each page starts as an expression that matches only itself. Two expressions are generalised by
aligning them: differing text becomes a slot, differing counts become a repeated group, and
unmatched terms become optional. Because both inputs are expressions, wrappers built from different
sets of pages can be merged in any grouping.
"""

import json
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, fields
from difflib import SequenceMatcher
from itertools import groupby, pairwise

from farelake.llm.markup import PROSE_TAGS, TEXT, Node

_GROUP_LABEL = "+"
_MIN_SUPPORT = 3
_MAX_POSITIONS = 4
_RARE_TERM_RATIO = 0.05


@dataclass(slots=True)
class Term:
    """A wrapper node: an element containing `terms`, a repeated group of `terms`, or a text slot.

    `repeats` is true if the term occurred more than once at the same position on some page. As long
    as a slot's text is constant, `checksum` holds its checksum and `witnesses` holds the
    fingerprints of a few pages that contained it.
    """

    label: str
    terms: list["Term"] = field(default_factory=list)
    optional: bool = False
    repeats: bool = False
    seen: int = 1
    chars: int = 0
    linked_chars: int = 0
    checksum: int | None = None
    witnesses: list[int] = field(default_factory=list)

    @property
    def is_template_text(self) -> bool:
        """Whether this slot has the same text on at least `_MIN_SUPPORT` distinct pages."""
        return len(self.witnesses) >= _MIN_SUPPORT

    @property
    def members(self) -> list["Term"]:
        return self.terms if self.label == _GROUP_LABEL else [self]


def build_page_wrapper(node: Node, fingerprint: int | None = None) -> Term:
    """Build the wrapper for a single page.

    The page is fingerprinted by its longest text, so duplicate pages add no support.
    """
    if fingerprint is None:
        fingerprint = zlib.crc32(
            max(_collect_texts(node), key=len, default="").encode()
        )
    if node.tag == TEXT:
        counts = {"chars": len(node.text), "linked_chars": node.linked_chars}
        return Term(
            TEXT,
            checksum=zlib.crc32(node.text.encode()),
            witnesses=[fingerprint],
            **counts,
        )
    terms = [build_page_wrapper(child, fingerprint) for child in node.children]
    if len(terms) > 1:
        # Paragraphs and long lists can be identified as repeated groups from a single page.
        counts = Counter(
            (child.label, child.tag in PROSE_TAGS) for child in node.children
        )
        loops = [
            {label}
            for (label, is_prose), n in counts.items()
            if n > (is_prose or _MAX_POSITIONS)
        ]
        terms = [
            term for _, term in _collapse_loops(terms, _expand_loops(loops, [terms]))
        ]
    return Term(node.label, terms)


def generalise(ours: Term, theirs: Term) -> Term:
    """Merge two terms with the same label into one that matches everything either matched.

    Both inputs may be mutated and must not be reused.
    """
    if ours.label == _GROUP_LABEL:
        ours.terms = _build_group_body([ours.terms, theirs.terms])
    elif ours.label == TEXT:
        ours.chars += theirs.chars
        ours.linked_chars += theirs.linked_chars
        if ours.checksum == theirs.checksum:
            ours.witnesses = sorted({*ours.witnesses, *theirs.witnesses})[:_MIN_SUPPORT]
        else:
            ours.checksum, ours.witnesses = None, []
    else:
        ours.terms = _align_terms(ours.terms, theirs.terms)
    ours.optional |= theirs.optional
    ours.repeats |= theirs.repeats
    ours.seen += theirs.seen
    return ours


def match_children(term: Term, node: Node) -> Iterator[tuple[Term, Node]]:
    """Yield a (matching term, child) pair for each child of `node`.

    A child with no match in the wrapper gets a new term, so no text is lost.
    """
    members_by_position = [
        {member.label: member for member in subterm.members} for subterm in term.terms
    ]
    cursor = 0
    for child in node.children:
        match_idx = next(
            (
                i
                for i in range(cursor, len(members_by_position))
                if child.label in members_by_position[i]
            ),
            None,
        )
        if match_idx is None:
            yield build_page_wrapper(child), child
        else:
            yield members_by_position[match_idx][child.label], child
            cursor = match_idx + (term.terms[match_idx].label != _GROUP_LABEL)


def prune(wrapper: Term, max_terms: int) -> Term:
    """Remove rare terms from a wrapper that has more than `max_terms` terms.

    The template is preserved regardless of size: all template text and its enclosing elements,
    and every term that appears on at least 5% of pages.
    """

    def drop_rare_terms(term: Term, min_seen: float) -> bool:
        """Drop the rare descendants of `term` and return whether it contains template text."""
        template_flags = [drop_rare_terms(subterm, min_seen) for subterm in term.terms]
        term.terms = [
            subterm
            for subterm, has_template_text in zip(term.terms, template_flags)
            if has_template_text or (subterm.seen >= min_seen and subterm.members)
        ]
        return term.is_template_text or any(template_flags)

    counts = sorted((term.seen for term in _walk(wrapper)), reverse=True)
    if len(counts) > max_terms:
        drop_rare_terms(
            wrapper, min(counts[max_terms] + 1, _RARE_TERM_RATIO * wrapper.seen)
        )
    return wrapper


def expression(term: Term) -> str:
    """Render the wrapper as a human-readable expression, such as `<ul>(<li>#text</>)+</>`."""
    inner = "".join(map(expression, term.terms))
    if term.label == _GROUP_LABEL:
        return f"({inner}){'*' if term.optional else '+'}"
    if term.label == TEXT:
        rendered = "#fixed" if term.is_template_text else TEXT
    else:
        rendered = f"<{term.label}>{inner}</>"
    return f"({rendered})?" if term.optional else rendered


def serialize_wrapper(wrapper: Term) -> bytes:
    field_names = [f.name for f in fields(Term)]
    payload = json.dumps(
        wrapper, default=lambda term: [getattr(term, name) for name in field_names]
    )
    return zlib.compress(payload.encode())


def decoded(data: bytes) -> Term:
    def build_term(label: str, terms: list, *rest) -> Term:
        return Term(label, [build_term(*subterm) for subterm in terms], *rest)

    return build_term(*json.loads(zlib.decompress(data)))


def _collect_texts(node: Node) -> list[str]:
    return (
        [node.text]
        if node.text
        else [text for child in node.children for text in _collect_texts(child)]
    )


def _walk(term: Term) -> Iterator[Term]:
    yield term
    for subterm in term.terms:
        yield from _walk(subterm)


def _get_labels(terms: Iterable[Term]) -> list[str]:
    return [term.label for term in terms]


def _align_terms(ours: list[Term], theirs: list[Term]) -> list[Term]:
    """Align two term sequences. Count mismatches become repeated groups; others become optional."""
    if (labels := _get_labels(ours)) == _get_labels(
        theirs
    ) and _GROUP_LABEL not in labels:
        return list(map(generalise, ours, theirs))
    our_counts = Counter(labels)
    their_counts = Counter(_get_labels(theirs))
    loops = [
        set(_get_labels(term.terms))
        for term in ours + theirs
        if term.label == _GROUP_LABEL
    ]
    loops += [
        {label}
        for label in our_counts
        if label != _GROUP_LABEL and 0 < their_counts[label] != our_counts[label]
    ]
    loop_by_label = _expand_loops(loops, [ours, theirs])
    left = _collapse_loops(ours, loop_by_label)
    right = _collapse_loops(theirs, loop_by_label)

    keys = ([key for key, _ in side] for side in (left, right))
    terms, unmatched = [], (set(), set())
    for opcode, *bounds in SequenceMatcher(None, *keys, autojunk=False).get_opcodes():
        left_block, right_block = (
            left[bounds[0] : bounds[1]],
            right[bounds[2] : bounds[3]],
        )
        if opcode == "equal":
            terms += [
                generalise(a, b) for (_, a), (_, b) in zip(left_block, right_block)
            ]
        else:
            for unmatched_labels, side in zip(unmatched, (left_block, right_block)):
                for _, term in side:
                    unmatched_labels.update(_get_labels(term.members))
                    term.optional = True
                    terms.append(term)
    # Without unions, only a repeated group can express terms that appear in either order.
    reordered = [{label} for label in sorted(unmatched[0] & unmatched[1])]
    if reordered:
        loops = [*reordered, *map(set, set(loop_by_label.values()))]
        terms = [
            term for _, term in _collapse_loops(terms, _expand_loops(loops, [terms]))
        ]
    return terms


def _expand_loops(
    loops: list[set[str]], sequences: list[list[Term]]
) -> dict[str, frozenset[str]]:
    """Expand each loop to include all labels between its members; return a label-to-loop map."""
    loop_by_label: dict[str, frozenset[str]] = {}
    label_sequences = [
        _get_labels(member for term in terms for member in term.members)
        for terms in sequences
    ]
    while loops:
        pending = loops.pop()
        loop = frozenset(pending).union(
            *{loop_by_label[label] for label in pending if label in loop_by_label}
        )
        loop_by_label |= dict.fromkeys(loop, loop)
        for labels in label_sequences:
            positions = [i for i, label in enumerate(labels) if label in loop]
            if positions and not loop.issuperset(
                run := labels[positions[0] : positions[-1] + 1]
            ):
                loops.append(set(run))
    return loop_by_label


def _collapse_loops(
    terms: list[Term], loop_by_label: dict[str, frozenset[str]]
) -> list[tuple[object, Term]]:
    """Collapse each loop's run of terms into one group and return (alignment key, term) pairs."""
    collapsed: list[tuple[object, Term]] = []
    for loop, group in groupby(
        terms, lambda term: loop_by_label.get(term.members[0].label)
    ):
        run = list(group)
        if loop is None:
            collapsed += [(term.label, term) for term in run]
        elif _get_labels(run) == [_GROUP_LABEL]:
            collapsed.append((loop, run[0]))
        else:
            optional = all(t.optional for t in run)
            seen = max(t.seen for t in run)
            collapsed.append(
                (
                    loop,
                    Term(_GROUP_LABEL, _build_group_body([run]), optional, seen=seen),
                )
            )
    return collapsed


def _build_group_body(runs: list[list[Term]]) -> list[Term]:
    """Build a group body that matches every run. Terms missing from any repetition are optional."""
    body: dict[str, Term] = {}
    occurrences, num_repeats = Counter(), 0
    for run in runs:
        labels, seen_labels = [], set()
        for term in run:
            # Unroll a nested group twice to preserve its repetition.
            labels += _get_labels(term.members) * (
                2 if term.label == _GROUP_LABEL else 1
            )
            for member in term.members:
                member.optional |= term.optional
                member.repeats |= member.label in seen_labels
                seen_labels.add(member.label)
                if body.setdefault(member.label, member) is not member:
                    generalise(body[member.label], member)
        rank = {label: i for i, label in enumerate(body)}
        num_repeats += 1 + sum(
            rank[next_label] <= rank[label] for label, next_label in pairwise(labels)
        )
        occurrences.update(labels)
    for label, member in body.items():
        member.optional |= occurrences[label] < num_repeats
    return list(body.values())
