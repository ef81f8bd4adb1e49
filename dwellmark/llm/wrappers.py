"""Wrapper induction: learn the template tree shared by a host's pages, with content statistics for each node.

Traversals do not recurse on Python's call stack, so tree depth is not bound by the recursion limit.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Generator, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

import numpy as np
from xxhash import xxh64_intdigest

from dwellmark.llm.dom import TextBlock, Element

# Distinct texts sampled per node, by hash, to estimate how often its texts repeat.
MAX_SAMPLED_TEXTS = 8

# Minimum run of same-structure siblings without a class to treat as a list. Shorter runs are more likely to be
# separate parts of the layout.
_MIN_BARE_LIST_LENGTH = 8
# Maximum number of child matchings cached per alignment. Evicted entries are recomputed on demand.
_MATCHING_CACHE_SIZE = 2**14
# Large enough that one extra matched pair outweighs any number of shared-text bonuses.
_PAIR_WEIGHT = 2**32
_SERIALIZED_FIELDS = (
    "label",
    "is_furniture",
    "pages",
    "uses",
    "chars",
    "link_chars",
    "constant",
    "texts",
)


@dataclass(slots=True, eq=False, repr=False)
class Node:
    """A node in a host's template tree.

    Attributes:
        pages: the number of pages that contain the node.
        uses: its total occurrences, which can exceed ``pages`` for list items.
        chars, link_chars: character counts outside and inside links, summed over all occurrences.
        constant: maps the hash of each block it held on every page to the block's non-link character count.
        texts: maps the ``MAX_SAMPLED_TEXTS`` smallest hashes of its per-page text to their page counts.
        shape: a structural hash of the labels in its subtree.
    """

    label: str
    is_furniture: bool = False
    pages: int = 1
    uses: int = 1
    chars: int = 0
    link_chars: int = 0
    constant: dict[str, int] = field(default_factory=dict)
    texts: dict[str, int] = field(default_factory=dict)
    children: list["Node"] = field(default_factory=list)
    shape: int = field(init=False)

    def __post_init__(self):
        self.reshape()

    @property
    def tag(self) -> str:
        """The label without its class."""
        return self.label.partition(".")[0]

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def reshape(self) -> None:
        """Recompute ``shape`` from the children's structural hashes."""
        self.shape = _hash_structure(self, [child.shape for child in self.children])

    def add_counts(self, other: "Node") -> None:
        """Accumulate the statistics of the same node from other pages. The result does not depend on call order."""
        self.is_furniture &= other.is_furniture
        self.pages += other.pages
        self.uses += other.uses
        if other.texts:
            self.chars += other.chars
            self.link_chars += other.link_chars
            self.constant = dict(self.constant.items() & other.constant.items())
            sampled_hashes = sorted({*self.texts, *other.texts})[:MAX_SAMPLED_TEXTS]
            self.texts = {
                text_hash: self.texts.get(text_hash, 0) + other.texts.get(text_hash, 0)
                for text_hash in sampled_hashes
            }

    def merge(self, other: "Node") -> "Node":
        """Merge another tree in place, combining matched nodes and inserting unmatched ones in sibling order."""
        for target, source, _, child_matchings in reversed(
            list(_run_trampoline(_match_subtrees(self, other)).walk())
        ):
            target.add_counts(source)
            matches = {matching.left: matching.right for matching in child_matchings}
            merged = []
            source_children = iter(source.children)
            for child in target.children:
                if child in matches:
                    merged += iter(source_children.__next__, matches[child])
                merged.append(child)
            target.children = [*merged, *source_children]
            target.reshape()
        return self

    def without(self, labels: Collection[str]) -> "Node":
        """Prune descendants with the given labels, and their subtrees, in place."""
        for node in reversed(list(self.walk())):
            node.children = [
                child for child in node.children if child.label not in labels
            ]
            node.reshape()
        return self

    def to_json(self) -> str:
        """Serialize the tree as a flat JSON list of nodes in document order, each with its child count."""
        nodes = [
            [*(getattr(node, name) for name in _SERIALIZED_FIELDS), len(node.children)]
            for node in self.walk()
        ]
        return json.dumps(nodes, sort_keys=True, separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> "Node":
        """Deserialize a tree produced by ``to_json``."""
        stack = []
        for *field_values, num_children in reversed(json.loads(text)):
            stack.append(cls(*field_values, [stack.pop() for _ in range(num_children)]))
        return stack.pop()


def hash_block(block: TextBlock) -> str:
    """Return the text hash that identifies a block in a wrapper."""
    return f"{xxh64_intdigest(block.text.encode()):x}"


def build_page_wrapper(page: Element) -> tuple[Node, dict[int, Node]]:
    """Build the wrapper for a single page, collapsing the items of each list into one node.

    Returns the root and a mapping from each element's ``id`` to its node.
    """
    structure_hashes, node_by_element_id = {}, {}
    for element in reversed(list(page.walk())):
        structure_hashes[id(element)] = _hash_structure(
            element, [structure_hashes[id(child)] for child in element.children]
        )
    queue = [(_build_wrapper_node([page]), [page])]
    for node, elements in queue:
        node_by_element_id.update((id(element), node) for element in elements)
        children_by_position = zip(*(element.children for element in elements))
        for _, child_groups in groupby(
            children_by_position, lambda group: structure_hashes[id(group[0])]
        ):
            child_groups = list(child_groups)
            if (
                "." in child_groups[0][0].label
                or len(child_groups) >= _MIN_BARE_LIST_LENGTH
            ):
                child_groups = [
                    [element for group in child_groups for element in group]
                ]
            node.children += map(_build_wrapper_node, child_groups)
            queue += zip(node.children[-len(child_groups) :], child_groups)
    for node, _ in reversed(queue):
        node.reshape()
    return queue[0][0], node_by_element_id


def match_trees(left: Node, right: Node) -> list[tuple[Node, Node]]:
    """Return the maximum matching that preserves labels, parents and sibling order (simple tree matching; Yang, 1991)."""
    return (
        [
            matching[:2]
            for matching in _run_trampoline(_match_subtrees(left, right)).walk()
        ]
        if left.label == right.label
        else []
    )


def _hash_structure(tree: Element | Node, child_hashes: list[int]) -> int:
    return (
        xxh64_intdigest(f"{tree.label} {tree.is_furniture} {child_hashes}".encode())
        >> 1
    )


def _build_wrapper_node(elements: Collection[Element]) -> Node:
    first, *_ = elements
    node = Node(first.label, first.is_furniture, uses=len(elements))
    if blocks := [block for element in elements for block in element.blocks]:
        node.link_chars = sum(block.link_chars for block in blocks)
        node.chars = sum(len(block.text) for block in blocks) - node.link_chars
        node.constant = {
            hash_block(block): len(block.text) - block.link_chars for block in blocks
        }
        node.texts = {hash_block(TextBlock(" ".join(node.constant), 0)): 1}
    return node


class _Matching(NamedTuple):
    """A matched pair of nodes, with the matchings of their children and the total weight."""

    left: Node
    right: Node
    weight: int
    inner: list["_Matching"]

    def walk(self) -> Iterator["_Matching"]:
        stack = [self]
        while stack:
            yield (matching := stack.pop())
            stack += reversed(matching.inner)


def _run_trampoline(generator: Generator) -> _Matching:
    """Run a generator that yields its recursive calls and is sent their results, and return its final value."""
    stack, result = [generator], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


def _match_subtrees(left: Node, right: Node) -> Generator:
    """Find the maximum-weight matching of two trees with the same root label. Run with ``_run_trampoline``."""
    # Skip children whose label is missing on the other side, since they cannot match. On a large host this
    # eliminates most of a wrapper's children.
    common_labels = {child.label for child in left.children} & {
        child.label for child in right.children
    }
    left_children, right_children = (
        [child for child in node.children if child.label in common_labels]
        for node in (left, right)
    )
    key_attr = "label" if len(left_children) == len(common_labels) else "shape"
    child_matchings = []
    if [getattr(child, key_attr) for child in left_children] == [
        getattr(child, key_attr) for child in right_children
    ]:
        for pair in zip(left_children, right_children):
            child_matchings.append((yield _match_subtrees(*pair)))
    else:
        child_matchings = yield from _find_best_alignment(left_children, right_children)
    shares_text = not left.constant.keys().isdisjoint(right.constant)
    return _Matching(
        left,
        right,
        _PAIR_WEIGHT
        + shares_text
        + sum(matching.weight for matching in child_matchings),
        child_matchings,
    )


def _find_best_alignment(left_nodes: list[Node], right_nodes: list[Node]) -> Generator:
    """Find the alignment with the most pairs, breaking ties by most pairs sharing text, then by earliest position."""
    cache = _MatchingCache(right_nodes)
    # Keep one row of the dynamic programming table in memory. For the others, store two backpointer bits per cell.
    best_scores = np.zeros(len(right_nodes) + 1, np.int64)
    backpointers = []
    for left in reversed(left_nodes):
        weights = yield from cache.weights(left)
        match_scores = best_scores[1:] + weights
        row = np.maximum.accumulate(np.maximum(match_scores, best_scores[:-1])[::-1])[
            ::-1
        ]
        backpointers.append(
            np.packbits(
                [(weights > 0) & (row == match_scores), row == best_scores[:-1]], axis=1
            )
        )
        best_scores[:-1] = row
    j, alignment = 0, []
    for left, packed_bits in zip(left_nodes, reversed(backpointers)):
        if j == len(right_nodes):
            break
        is_matched, is_skipped = np.unpackbits(packed_bits, axis=1)
        j += int((is_matched | is_skipped)[j:].argmax())
        if is_matched[j]:
            alignment.append((yield from cache.matching(left, j)))
            j += 1
    return alignment


class _MatchingCache:
    """Memoizes the matchings of trees against each of ``right_nodes``.

    Unless two trees share text, the weight depends only on their shapes, and even a long list has few distinct shapes.
    """

    def __init__(self, right_nodes: list[Node]):
        self._rights = right_nodes
        self._shapes = {}
        self._holders = defaultdict(set)
        self._sizes = {}
        self._known = {}
        self._first_alike = [
            self._shapes.setdefault(right.shape, j)
            for j, right in enumerate(right_nodes)
        ]
        for j, right in enumerate(right_nodes):
            for block_hash in _iter_constant_blocks(right):
                self._holders[right.label, block_hash].add(j)

    def matching(self, left: Node, j: int) -> Generator:
        if (left, j) not in self._known:
            if len(self._known) == _MATCHING_CACHE_SIZE:
                self._known.clear()
            self._known[left, j] = yield _match_subtrees(left, self._rights[j])
        return self._known[left, j]

    def weights(self, left: Node) -> Generator:
        if left.shape not in self._sizes:
            pair_counts = np.zeros(len(self._rights), np.int64)
            for j in self._shapes.values():
                if self._rights[j].label == left.label:
                    pair_counts[j] = (
                        yield from self.matching(left, j)
                    ).weight // _PAIR_WEIGHT
            self._sizes[left.shape] = pair_counts[self._first_alike].astype(
                np.min_scalar_type(pair_counts.max())
            )
        weights = self._sizes[left.shape].astype(np.int64) * _PAIR_WEIGHT
        for j in set().union(
            *(
                self._holders.get((left.label, block_hash), ())
                for block_hash in _iter_constant_blocks(left)
            )
        ):
            weights[j] = (yield from self.matching(left, j)).weight
        return weights


def _iter_constant_blocks(tree: Node) -> Iterable[str]:
    return (block_hash for node in tree.walk() for block_hash in node.constant)
