"""Gradient-boosted trees that predict whether a DOM node has main text. Trained with MLlib, scored with NumPy."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from tillworks.llm.batches import (
    iter_slices,
    to_list_array,
    lengths_to_offsets,
    sanitize_utf8,
)
from tillworks.llm.extraction.dom import DomForest
from tillworks.llm.extraction.features import compute_node_features
from tillworks.session import checkpoint_reliably

SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class NodeClassifier:
    """A tree ensemble. Each tree maps a node id to its feature, threshold, left and right child, and log-odds."""

    trees: tuple[dict[int, tuple], ...]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NodeClassifier":
        """Load a saved MLlib model, collecting fewer than ``2 ** (depth + 1)`` rows per tree to the driver."""
        weights = spark.read.parquet(f"{path}/treesMetadata").toDF(
            "treeID", "metadata", "weight"
        )
        nodes = (
            spark.read.parquet(f"{path}/data")
            .join(weights, "treeID")
            .select("treeID", "weight", "nodeData.*")
        )
        threshold = get("split.leftCategoriesOrThreshold", 0)
        log_odds = 2 * col("weight") * col("prediction")
        nodes = nodes.select(
            "treeID",
            "id",
            "split.featureIndex",
            threshold,
            "leftChild",
            "rightChild",
            log_odds,
        )
        trees = {}
        for tree_id, node_id, *node in nodes.collect():
            trees.setdefault(tree_id, {})[node_id] = tuple(node)
        return cls(tuple(trees[tree_id] for tree_id in sorted(trees)))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Score each column of :func:`compute_node_features`. Runs in the task that parsed the page, so no shuffle."""
        scores = np.zeros(features.shape[1])
        for tree in self.trees:
            stack = [(0, np.arange(len(scores)))]
            while stack:
                node_id, samples = stack.pop()
                feature, threshold, left, right, log_odds = tree[node_id]
                if left < 0:
                    scores[samples] += log_odds
                elif len(samples):
                    left_mask = features[feature][samples] <= np.float64(threshold)
                    stack += [(left, samples[left_mask]), (right, samples[~left_mask])]
        return scores


def train_node_classifier(
    labelled_pages: DataFrame, path: str, num_trees: int = 16, max_depth: int = 6
) -> NodeClassifier:
    """Train on ``html`` and ``main_text`` (one block per line), and save the model to the new directory ``path``."""
    pages = labelled_pages.select(
        *(sanitize_utf8(column).alias(column) for column in ("html", "main_text"))
    )
    nodes = checkpoint_reliably(
        pages.mapInArrow(
            _extract_labelled_features, "features array<float>, label double"
        )
    )
    gbt = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.4,
        minInstancesPerNode=10,
        seed=0,
        checkpointInterval=-1,
    )
    gbt.fit(nodes.withColumn("features", array_to_vector(col("features")))).save(path)
    return NodeClassifier.load(labelled_pages.sparkSession, path)


def _extract_labelled_features(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the features of every node whose subtree has text, labelled by whether any of it is main text."""
    for batch in batches:
        main_texts = iter(batch["main_text"].to_pylist())
        for pages in iter_slices(batch["html"], SLICE_BYTES):
            forest, is_main = DomForest(pages.to_pylist()), []
            for root in forest.roots:
                lines = set(next(main_texts).split("\n")) - {""}
                is_main += [
                    text in lines for text in forest.texts[root : forest.ends[root]]
                ]
            main_offsets = lengths_to_offsets(is_main)
            text_offsets = lengths_to_offsets([len(text) for text in forest.texts])
            has_text = text_offsets[forest.ends] > text_offsets[:-1]
            has_main_text = (main_offsets[forest.ends] > main_offsets[:-1])[has_text]
            features = compute_node_features(forest).T[has_text]
            vectors = to_list_array(
                np.arange(len(features) + 1) * features.shape[1], features.ravel()
            )
            yield pa.record_batch(
                [vectors, has_main_text.astype(np.float64)], ["features", "label"]
            )
