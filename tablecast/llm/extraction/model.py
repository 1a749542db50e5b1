"""Train a main content classifier for DOM nodes and select a consistent set of nodes per page."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame

from tablecast.llm import arrays
from tablecast.llm.batches import map_slices, sliced_udf, sanitize_text
from tablecast.llm.extraction.dom import DomForest
from tablecast.llm.extraction.features import (
    Features,
    to_feature_matrix,
    extract_node_features,
)
from tablecast.llm.extraction.layouts import compose
from tablecast.llm.extraction.trees import TreeEnsemble
from tablecast.llm.sampling import sample_by_hash
from tablecast.session import materialize

# The sample size is bounded, so a fixed partition count suffices and makes training reproducible.
_TRAINING_PARTITIONS = 4

_TREE_PARAMS = {"maxDepth": 6, "minInstancesPerNode": 10, "stepSize": 0.4, "seed": 0}


@dataclass(frozen=True)
class ExtractionModel:
    """Gradient-boosted trees that predict whether a node's subtree contains main content."""

    trees: TreeEnsemble

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        html_col: str = "html",
        max_pages: int = 300,
        composed_pages: int = 1_500,
        nodes_per_page: int = 16,
        n_trees: int = 20,
    ) -> ExtractionModel:
        """Train on ``max_pages`` sampled from ``pages``, plus ``composed_pages`` synthetic pages.

        A sampled page is labelled from its ``data-main`` attributes if present, and otherwise only
        where its landmarks are unambiguous. Each page contributes at most ``nodes_per_page``
        examples. If ``pages`` is empty, the model is trained on the synthetic pages alone.
        """
        spark = pages.sparkSession
        sample_df = sample_by_hash(
            pages.select(sanitize_text(html_col).alias("html")), "html", max_pages
        )
        seeds_df = spark.range(composed_pages, numPartitions=_TRAINING_PARTITIONS)
        sample_examples = partial(_sample_training_examples, most=nodes_per_page)
        schema = "row array<float>, label double"
        crawled_df = map_slices(
            sample_df, lambda html: sample_examples(html.to_pylist()), schema
        )
        synthetic_df = map_slices(
            seeds_df,
            lambda seeds: sample_examples(map(compose, seeds.to_pylist())),
            schema,
        )

        train_df = crawled_df.union(synthetic_df).select(
            array_to_vector("row").alias("features"), "label"
        )
        # MLlib pairs rows with their residuals by position, so checkpoint to fix the row order.
        model = GBTClassifier(maxIter=n_trees, **_TREE_PARAMS).fit(
            materialize(train_df)
        )
        return cls(TreeEnsemble.of(spark, model))

    def extract(self, html: Column | str) -> Column:
        """Extract a page's main text by joining the selected blocks, in order, with single spaces.

        Character references are decoded and whitespace within a block is collapsed. Null or empty
        pages, and pages without main content, return an empty string. Malformed markup is
        tolerated, and subtrees with even odds are excluded. The result depends only on ``html``,
        so duplicate rows get the same text and other columns have no effect.
        """
        return sliced_udf(self._extract, "string")(sanitize_text(html))

    def _extract(self, pages: pa.Array) -> pa.Array:
        forest = DomForest.parse(pages.to_pylist())
        features = extract_node_features(forest)
        nonempty_nodes = np.flatnonzero(features["chars"])
        log_odds = np.zeros(len(forest))
        log_odds[nonempty_nodes] = self.trees.log_odds(
            to_feature_matrix(features, nonempty_nodes)
        )
        is_selected = (
            select_content_nodes(forest, log_odds) & (forest.chars > 0)
        ).tolist()
        spans = map(slice, forest.roots, forest.ends[forest.roots])
        texts = [
            " ".join(compress(forest.texts[span], is_selected[span])) for span in spans
        ]
        return pa.array(texts, pa.string())


def select_content_nodes(forest: DomForest, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of the most likely node set that includes every selected node's parent.

    A subtree's gain is its root's log odds plus the positive gains of its children. High-scoring
    paragraphs can therefore retain an uncertain wrapper, while a confidently rejected sidebar is
    dropped together with its uncertain paragraphs.
    """
    gains = log_odds.tolist()
    parents = forest.parents.tolist()
    for node in reversed(range(len(gains))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    return forest.above(np.array(gains) <= 0) == 0


def _sample_training_examples(pages: Iterable[str], most: int) -> dict:
    """Sample up to ``most`` labelled nodes per page by hashing their text length and position."""
    forest = DomForest.parse(pages)
    features = extract_node_features(forest)
    is_main, is_labelled = _label_nodes(forest, features)
    nodes = np.flatnonzero(is_labelled & (features["chars"] > 0))
    roots = forest.per_page(np.arange(len(forest)), np.minimum)[nodes]
    hashes = arrays.mix64(
        ((nodes - roots) << 32 | features["chars"][nodes]).view(np.uint64)
    )
    rank_in_page = np.arange(len(nodes)) - roots.searchsorted(roots)
    nodes = nodes[np.lexsort((hashes, roots))][rank_in_page < most]
    matrix = to_feature_matrix(features, nodes)
    offsets = np.arange(len(matrix) + 1) * len(features)
    return {
        "row": arrays.to_list_array(matrix.ravel(), offsets),
        "label": is_main[nodes].astype(float),
    }


def _label_nodes(
    forest: DomForest, features: Features
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: nodes that contain main content, and nodes whose label is known."""
    has_annotations = forest.per_page(forest.marked, np.maximum) > 0
    is_annotated = forest.above(forest.marked) > 0

    is_article = features["content_landmark"] * features["holds_headline"] > 0
    is_article &= features["share_of_free_prose"] > 0.5
    is_prose = (
        (forest.hints == 0) & (features["link_density"] < 0.2) & ~features["set_aside"]
    )
    is_prose &= (
        features["is_paragraph"] | features["is_headline"] | features["is_heading"]
    )
    is_innermost = is_article & (forest.below(is_article) == 1)
    inferred_main = (
        (forest.above(is_innermost) > 0) & is_prose & (features["within_repeated"] == 0)
    )

    is_main = forest.below(np.where(has_annotations, is_annotated, inferred_main)) > 0
    has_article = forest.per_page(inferred_main, np.logical_or)
    return is_main, has_annotations | has_article & (is_main | features["set_aside"])
