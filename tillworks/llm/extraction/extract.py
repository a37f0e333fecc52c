"""Extract the main text of a page from its scored DOM nodes."""

from collections.abc import Sequence
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame

from tillworks.llm.batches import lengths_to_offsets, map_column_in_arrow, sanitize_utf8
from tillworks.llm.extraction.classifier import SLICE_BYTES, NodeClassifier
from tillworks.llm.extraction.dom import DomForest
from tillworks.llm.extraction.features import compute_node_features


def extract_main_text(pages: DataFrame, classifier: NodeClassifier) -> DataFrame:
    """Replace the full-page ``html`` column with the article ``text``, one block per line in document order.

    Character references are decoded, and whitespace or line breaks within a block collapse to one space. Malformed or
    truncated markup is parsed best-effort. A null, empty or boilerplate-only page yields an empty string. Rows are
    processed independently with no shuffle: duplicates are kept, and other columns pass through except an existing
    ``text``.
    """

    def extract_batch(html_batch: pa.Array) -> list[pa.Array]:
        return [extract_article_texts(html_batch.to_pylist(), classifier)]

    return map_column_in_arrow(
        pages, "html", sanitize_utf8("html"), extract_batch, "text string", SLICE_BYTES
    )


def extract_article_texts(
    pages: Sequence[str], classifier: NodeClassifier
) -> pa.StringArray:
    """Return the article text of each page."""
    forest = DomForest(pages)
    text_offsets = lengths_to_offsets([len(text) for text in forest.texts])
    # Zero the scores of nodes with no text so that they do not affect the selection.
    log_odds = classifier.log_odds(compute_node_features(forest)) * (
        text_offsets[forest.ends] > text_offsets[:-1]
    )
    is_selected = select_content_nodes(forest.parents, log_odds.tolist())
    spans = (slice(root, forest.ends[root]) for root in forest.roots)
    return pa.array(
        [
            "\n".join(filter(None, compress(forest.texts[span], is_selected[span])))
            for span in spans
        ],
        pa.string(),
    )


def select_content_nodes(
    parents: Sequence[int], log_odds: Sequence[float]
) -> list[bool]:
    """Return a mask of the maximum-likelihood set of nodes in which every selected node's parent is also selected.

    A node's gain is its own log-odds plus the positive gains of its children. High-confidence paragraphs can thus
    outweigh a low-scoring wrapper, while a high-confidence advert is pruned along with any plausible paragraph inside
    it. Parents must precede their children.
    """
    gains = [*log_odds, 0.0]
    for node in reversed(range(len(parents))):
        if gains[node] > 0:
            gains[parents[node]] += gains[node]
    is_selected = [True] * len(gains)
    for node, parent in enumerate(parents):
        is_selected[node] = is_selected[parent] and gains[node] > 0
    return is_selected[:-1]
