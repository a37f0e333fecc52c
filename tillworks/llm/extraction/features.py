"""DOM node features for the classifier, based on subtree, attributes, depth and siblings rather than vocabulary."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.batches import lengths_to_offsets
from tillworks.llm.extraction.dom import HEADING_TAGS, TEXT_TAG, DomForest

# Tokens in a class, id or role attribute that indicate boilerplate, and tokens that indicate article content.
NOISE_TOKENS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus
    foot footer gdpr legal login masthead menu meta modal nav navbar navigation newsletter notice notification pager
    pagination popup promo promotion rail recommended related replies reply respond responses search share sharing side
    sidebar signup skip social sponsor sponsored subscribe tags toolbar topbar trending widget""".split()
)
CONTENT_TOKENS = frozenset(
    "article body content entry main post prose story text".split()
)

_NOISE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_TAG_GROUPS = (
    {TEXT_TAG},
    {"p", "pre", "blockquote"},
    {"h1"},
    HEADING_TAGS - {"h1"},
    {"ul", "ol", "dl", "table", "tr"},
    {"li", "dd", "dt", "td", "th"},
    {"form"},
)
_TAG_TO_GROUP = {
    tag: group_id for group_id, tags in enumerate(_TAG_GROUPS, 1) for tag in tags
}
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*|'[^']*|\S*)""", re.IGNORECASE
)
_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class _TreeAggregator:
    """Vectorized sums over subtrees and ancestor paths for all nodes of a forest."""

    def __init__(self, forest: DomForest):
        self.node = np.arange(len(forest.tags))
        self.end = np.array(forest.ends)
        self.roots = np.array(forest.roots)
        self.page = np.searchsorted(self.roots, self.node, "right") - 1
        self.root = self.roots[self.page]
        self.parent = np.maximum(forest.parents, self.root)
        self.depth = self.along_path(np.ones(len(self.node)))

    def in_subtree(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def along_path(self, values: np.ndarray) -> np.ndarray:
        return np.cumsum(values - np.bincount(self.end, values)[:-1])

    def in_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.parent, values * (self.node != self.root), len(self.node)
        )

    def holds(self, targets: np.ndarray) -> np.ndarray:
        return (self.node <= targets) & (targets < self.end)

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the index of the highest-scoring node in its page, taking the first on ties."""
        best_nodes = np.flatnonzero(
            scores == np.maximum.reduceat(scores, self.roots)[self.page]
        )
        return best_nodes[np.searchsorted(best_nodes, self.roots)][self.page]


def compute_node_features(forest: DomForest) -> np.ndarray:
    """Return the feature matrix, with one row per feature and one column per node."""
    tree = _TreeAggregator(forest)
    parent = tree.parent
    grandparent = tree.parent[tree.parent]
    tag_group = np.array([_TAG_TO_GROUP.get(tag, 0) for tag in forest.tags])
    hints = {
        element: _extract_markup_hints(*element)
        for element in set(zip(forest.tags, forest.attributes))
    }
    is_noise, is_content, is_header = np.array(
        [hints[element] for element in zip(forest.tags, forest.attributes)]
    ).T

    texts = pa.array(forest.texts, pa.large_string())
    text_lengths = pc.utf8_length(texts).to_numpy()
    chars = tree.in_subtree(text_lengths)
    link_chars = tree.in_subtree(np.array(forest.link_chars))
    punctuation_count = tree.in_subtree(
        sum(pc.count_substring(texts, mark).to_numpy() for mark in ".,")
    )
    link_density = link_chars / np.maximum(chars, 1)
    page_fraction = chars / np.maximum(chars[tree.root], 1)
    control_density = tree.in_subtree(np.array(forest.controls)) / np.maximum(chars, 1)
    num_siblings = tree.in_children(chars > 0)[parent]
    sibling_key = parent * (len(_TAG_GROUPS) + 1) + tag_group

    prose_node, title_node = _find_reference_nodes(
        tree, tag_group, chars - link_chars, is_noise, is_content, is_header
    )
    # Some sites wrap the article in a form, or in a class such as "has-sidebar". Don't flag those wrappers as noise.
    contains_article = tree.holds(prose_node) & (
        tree.in_subtree((is_content & ~is_noise) | (tag_group == _TAG_TO_GROUP["h1"]))
        > 0
    )
    is_noise = is_noise & ~contains_article
    noise_depth, content_depth, header_depth = map(
        tree.along_path, (is_noise, is_content, is_header)
    )

    features = [
        *(tag_group == group_id for group_id in range(len(_TAG_GROUPS) + 1)),
        *(
            tag_group[parent],
            tree.depth,
            tree.end - tree.node,
            chars,
            chars / (tree.end - tree.node),
        ),
        *(
            punctuation_count / np.maximum(chars, 1),
            control_density,
            control_density[parent],
        ),
        *(link_density, link_density[parent], link_density[grandparent]),
        *(page_fraction, page_fraction[parent], page_fraction[grandparent]),
        (
            lengths_to_offsets(text_lengths)[:-1]
            - lengths_to_offsets(text_lengths)[tree.root]
        )
        / np.maximum(chars[tree.root], 1),
        *(
            num_siblings,
            num_siblings[parent],
            np.bincount(sibling_key)[sibling_key],
            chars * num_siblings / np.maximum(chars[parent], 1),
        ),
        *(is_noise, is_content, is_header, noise_depth, content_depth, header_depth),
        noise_depth
        - np.minimum(
            noise_depth[prose_node],
            noise_depth[np.where(title_node == tree.root, prose_node, title_node)],
        ),
        *_relative_position_features(prose_node, tree, noise_depth),
        *_relative_position_features(title_node, tree, noise_depth),
    ]
    return np.array(features, np.float32)


def _find_reference_nodes(
    tree: _TreeAggregator,
    tag_group: np.ndarray,
    non_link_chars: np.ndarray,
    *hints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each node, return its page's element with the most prose and its most likely headline (or else the root)."""
    noise_depth, content_depth, header_depth = map(tree.along_path, hints)
    weight = 0.002 ** np.minimum(noise_depth, 9) * np.where(content_depth > 0, 8, 1)
    # Paragraph text is attributed to the paragraph's parent; other text to the element that directly contains it.
    prose_chars = tree.in_children(
        non_link_chars * (tag_group == _TAG_TO_GROUP[TEXT_TAG])
    )
    is_paragraph = tag_group == _TAG_TO_GROUP["p"]
    prose_node = tree.best_of_page(
        (tree.in_children(prose_chars * is_paragraph) + prose_chars * ~is_paragraph)
        * weight
    )
    heading_score = (
        (tag_group == _TAG_TO_GROUP["h1"]) + 0.05 * (tag_group == _TAG_TO_GROUP["h2"])
    ) * np.where(non_link_chars, 1, 0.01)
    return prose_node, tree.best_of_page(
        heading_score * weight * np.where(header_depth > content_depth, 0.02, 1)
    )


def _relative_position_features(
    reference_node: np.ndarray, tree: _TreeAggregator, noise_depth: np.ndarray
) -> list[np.ndarray]:
    """Return the steps up, steps down, change in noise depth and direction from the reference node to each node."""
    common_ancestor_depth = tree.along_path(tree.holds(reference_node))
    steps_up = tree.depth[reference_node] - common_ancestor_depth
    steps_down = tree.depth - common_ancestor_depth
    return [
        steps_up,
        steps_down,
        noise_depth - noise_depth[reference_node],
        np.sign(tree.node - reference_node),
    ]


def _extract_markup_hints(tag: str, attributes: str) -> tuple[bool, bool, bool]:
    tokens = {
        token.lower()
        for value in _NAME_ATTRIBUTE_PATTERN.findall(attributes)
        for token in _TOKEN_PATTERN.findall(value)
    }
    is_noise = tag in _NOISE_TAGS or not NOISE_TOKENS.isdisjoint(tokens)
    is_content = tag in ("article", "main") or not CONTENT_TOKENS.isdisjoint(tokens)
    return is_noise, is_content, tag == "header" or "header" in tokens
