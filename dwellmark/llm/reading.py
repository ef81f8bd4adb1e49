"""Extract a page's article text using per-node statistics aggregated across its host.

Text that is identical on every page is template text, and nodes whose text varies are slots. Ads and reader comments
also vary, so the article is taken to be the region of slots with the most prose. Markup that identifies an element
as boilerplate counts against it, but the wrapper overrides this when the element contains the title and most of the
variable text, or nearly all of the variable text.
"""

import math
from collections.abc import Callable, Collection, Iterator
from statistics import median_low

from dwellmark.llm.dom import HEADING_TAGS, TEXT, parse_html
from dwellmark.llm.wrappers import Node, hash_block, match_trees, build_page_wrapper

# Text must be constant across at least this many distinct articles to count as template text.
MIN_ARTICLES = 3

# Tags that contain prose rather than define a page region.
_PROSE_TAGS = frozenset(
    (TEXT, *HEADING_TAGS, *"blockquote dd dl dt figure li ol p pre ul".split())
)
_LANDMARK_TAGS = frozenset(("article", "h1", "main"))
# Score multipliers: a boost for subtrees with a landmark, and a penalty for constant or comment-like text.
_LANDMARK_WEIGHT, _DOUBTFUL_WEIGHT = 4, 0.05
# Maximum fraction of a comment or teaser that its byline (name or date) may take up.
_BYLINE_SHARE = 1 / 3
# Recurring texts of at least this mean length are boilerplate notices. Shorter ones are field values, e.g. a verdict.
_SENTENCE_CHARS = 60


def extract_article_text(html: str, wrapper: Node | None) -> str:
    """Extract the article text from a page, using its host's wrapper if available."""
    page = parse_html(html)
    root, node_by_element_id = build_page_wrapper(page)
    content = _PageExtractor(root, wrapper).content()
    return " ".join(
        block.text
        for element in page.walk()
        if (template := content.get(node_by_element_id[id(element)])) is not None
        for block in element.blocks
        if not template or hash_block(block) not in template
    )


class _PageExtractor:
    """Select a page's content nodes. ``_seen`` maps each node to its matching wrapper node, or itself if unmatched."""

    def __init__(self, root: Node, wrapper: Node | None):
        self._root, self._nodes = root, list(root.walk())
        self._seen = {node: node for node in self._nodes} | dict(
            match_trees(root, wrapper) if wrapper else ()
        )
        self._copies = self._copies_among(self._nodes)
        landmark_counts = self._within(lambda node: node.tag in _LANDMARK_TAGS)
        self._excluded = self._furniture() | {
            node for node in self._menus() if not landmark_counts[node]
        }
        self._signed = {
            node for node in self._signed_records() if not landmark_counts[node]
        }

        self._varies = self._within(self._is_varying_slot, self._excluded)
        self._has_landmark = self._within(
            lambda node: node.tag in _LANDMARK_TAGS
            and (node.tag != "h1" or self._varies[node] > 0),
            self._excluded,
        )
        penalized = self._below(self._signed)
        self._mass = self._within(
            lambda node: self._varying_chars(node)
            * (_DOUBTFUL_WEIGHT if node in penalized else 1),
            self._excluded,
        )

    def content(self) -> dict[Node, dict[str, int]]:
        """Map each text node of the article to its template blocks."""
        region = self._main_region()
        slots = self._without_comments(region)
        if not any(node.tag == "h1" for node in region.walk()):
            titles = {
                node for node in self._nodes if node.tag == "h1" and self._varies[node]
            }
            slots += filter(self._below(titles).__contains__, self._slots(self._root))
        if not slots:
            return {}
        n_articles = max(len(self._seen[slot].texts) for slot in slots)
        article_pages = self._seen[max(slots, key=self._mass.get)].pages
        n_copies = self._copies_among(slots)
        record_nodes = self._below(
            {
                node
                for node in self._nodes
                if self._is_repeated(node) and self._varies[node]
            }
        )
        content = {}
        for slot in slots:
            stats = self._seen[slot]
            # Pages without this article's main slot must contain other articles.
            has_support = (
                min(max(n_articles, stats.pages // article_pages), stats.pages)
                >= MIN_ARTICLES
            )
            has_support &= stats.pages > n_copies
            if (
                slot in record_nodes
                and _is_numbering(stats)
                and stats.chars < _SENTENCE_CHARS * stats.uses
            ):
                content[slot] = {}
            elif not (has_support and _is_boilerplate_notice(slot, stats, n_copies)):
                content[slot] = stats.constant if has_support else {}
        return content

    def _main_region(self) -> Node:
        """Descend the top-scoring branch, stopping at an article tag or before losing the title or related text."""
        region = self._root
        while region.tag != "article":
            children = [
                child for child in region.children if child not in self._excluded
            ]
            branches = [child for child in children if child.tag not in _PROSE_TAGS]
            if not branches:
                break
            branch = max(branches, key=self._weight)
            if not self._has_landmark[branch] and self._belongs_with(
                branch, children, region is self._root
            ):
                break
            region = branch
        return region

    def _belongs_with(
        self, branch: Node, siblings: list[Node], is_top_level: bool
    ) -> bool:
        """Check whether the article extends into the branch's siblings as a title, prose or additional sections."""
        others = [node for node in siblings if node is not branch]
        prose = [node for node in others if node.tag in _PROSE_TAGS]
        is_section = branch.tag == "section" or (
            "." in branch.label and self._is_repeated(branch)
        )
        sections = [
            node
            for node in others
            if node.label == branch.label or node.tag == branch.tag == "section"
        ]
        return (
            (not is_top_level and any(self._has_landmark[node] for node in others))
            or 2 * sum(map(self._mass.get, prose)) > self._mass[branch]
            or (is_section and any(self._varies[node] for node in sections + prose))
        )

    def _without_comments(self, region: Node) -> list[Node]:
        """Return the region's slots, excluding trailing comments.

        Bylined records are dropped only if they follow all of the article text, appear on only some pages, and the
        region is not an article element.
        """
        slots = list(self._slots(region))
        records = [node for node in region.walk() if node in self._signed]
        if region.tag == "article" or any(
            self._seen[node].pages >= self._seen[region].pages for node in records
        ):
            return slots
        comments = self._below(set(records))
        body_indices = [
            i
            for i, slot in enumerate(slots)
            if slot not in comments and self._varies[slot]
        ]
        return [
            slot
            for i, slot in enumerate(slots)
            if slot not in comments or not body_indices or i < body_indices[-1]
        ]

    def _furniture(self) -> set[Node]:
        """Return the nodes flagged as boilerplate, except those that contain the article.

        Some sites wrap the whole page in a form, or in an element named after its sidebar.
        """
        flagged = {node for node in self._nodes if node.is_furniture}
        chars = self._within(self._varying_chars)
        dominant = [node for node in flagged if 2 * chars[node] > chars[self._root]]
        if not dominant:
            return flagged
        title_counts = self._within(lambda node: node.tag in ("h1", "main"))
        varies = self._within(self._is_varying_slot)
        clean_chars = self._within(self._varying_chars, flagged)
        is_untitled = not any(node.tag == "h1" and varies[node] for node in self._nodes)

        def contains_article(node: Node) -> bool:
            has_all_text = (
                self._seen[node].pages >= MIN_ARTICLES
                and clean_chars[self._root] < _DOUBTFUL_WEIGHT * chars[node]
            )
            is_article = node.tag == "article" and not self._is_repeated(node)
            return bool(
                title_counts[node]
                or (is_untitled and varies[node] and (has_all_text or is_article))
            )

        return flagged.difference(filter(contains_article, dominant))

    def _menus(self) -> Iterator[Node]:
        """Yield the elements with high link density."""
        excess_link_chars = self._within(
            lambda node: self._seen[node].link_chars - 2 * self._seen[node].chars
        )
        return (
            node
            for node in self._nodes[1:]
            if node.label != TEXT and excess_link_chars[node] > 0
        )

    def _signed_records(self) -> Iterator[Node]:
        """Yield repeated items that look like comments or teasers because they have a short, byline-like field."""
        repeated = filter(self._is_repeated, self._nodes)
        items = [
            node
            for node in repeated
            if node.tag in ("div", "li") and len(node.children) > 1
        ]
        if not items:
            return
        mean_chars = {
            node: self._seen[node].chars / self._seen[node].uses for node in self._nodes
        }
        fields = {
            node
            for node in self._nodes
            if node.label == TEXT and not _is_numbering(self._seen[node])
        }
        captions = {
            node
            for node in self._nodes
            if node.tag in (*HEADING_TAGS, "header", "figure")
        }
        min_field_chars = self._within(
            lambda node: mean_chars[node] if node in fields else math.inf, captions, min
        )
        total_chars = self._within(mean_chars.get)
        yield from (
            item
            for item in items
            if min_field_chars[item] <= _BYLINE_SHARE * total_chars[item]
        )

    def _within(
        self,
        metric: Callable[[Node], float],
        excluded: Collection[Node] = (),
        aggregate: Callable = sum,
    ) -> dict[Node, float]:
        """Aggregate ``metric`` over each node and its descendants, skipping ``excluded`` child subtrees."""
        totals = {}
        for node in reversed(self._nodes):
            totals[node] = aggregate(
                [
                    metric(node),
                    *[
                        totals[child]
                        for child in node.children
                        if child not in excluded
                    ],
                ]
            )
        return totals

    def _below(self, roots: set[Node]) -> set[Node]:
        """Return the given nodes and all their descendants."""
        subtree_nodes = set(roots)
        for node in self._nodes if roots else ():
            if node in subtree_nodes:
                subtree_nodes.update(node.children)
        return subtree_nodes

    def _slots(self, root: Node) -> Iterator[Node]:
        """Yield the candidate content text nodes under ``root`` in document order."""
        stack = [root]
        while stack:
            if (node := stack.pop()).label == TEXT:
                yield node
            stack += (
                child
                for child in reversed(node.children)
                if child not in self._excluded
            )

    def _copies_among(self, nodes: list[Node]) -> int:
        """Estimate how many pages may share an article, based on the largest given node that varies across the host."""
        varying = [
            stats for stats in map(self._seen.get, nodes) if len(stats.texts) > 1
        ]
        body = max(
            varying,
            key=lambda stats: stats.chars / stats.pages - sum(stats.constant.values()),
            default=None,
        )
        # Use the second-highest count, since one heavily duplicated article is not representative of the others.
        return sorted(body.texts.values())[-2] if body else 1

    def _is_repeated(self, node: Node) -> bool:
        return self._seen[node].uses > self._seen[node].pages

    def _is_varying_slot(self, node: Node) -> bool:
        """Check whether the node is a text node that is not known to be constant across pages."""
        return node.label == TEXT and (
            self._seen[node].pages <= self._copies or len(self._seen[node].texts) > 1
        )

    def _varying_chars(self, node: Node) -> float:
        """Return the node's mean non-link character count per page, with constant text heavily downweighted."""
        stats = self._seen[node]
        constant_chars = (
            sum(stats.constant.values()) if stats.pages > self._copies else 0
        )
        return stats.chars / stats.pages - (1 - _DOUBTFUL_WEIGHT) * constant_chars

    def _weight(self, node: Node) -> float:
        return self._mass[node] * (_LANDMARK_WEIGHT if self._has_landmark[node] else 1)


def _is_numbering(field: Node) -> bool:
    """Check whether a list field varies across items but not across pages, e.g. "Step 1" and "Step 2"."""
    return bool(field.constant) and max(len(field.constant), len(field.texts)) > 1


def _is_boilerplate_notice(slot: Node, stats: Node, n_copies: int) -> bool:
    """Check whether the slot's texts are sentence-length and typically recur across articles, as this page's may."""
    [text] = slot.texts
    n_pages = min(median_low(stats.texts.values()), stats.texts.get(text, math.inf))
    varying_chars = stats.chars - stats.pages * sum(stats.constant.values())
    return (
        varying_chars >= _SENTENCE_CHARS * stats.uses
        and n_pages >= MIN_ARTICLES * n_copies
    )
