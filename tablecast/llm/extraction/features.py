"""DOM node features for the extraction model. All features are language-independent."""

from __future__ import annotations

import numpy as np

from tablecast.llm.extraction.dom import DomForest
from tablecast.llm.extraction.markup import (
    CONTENT_MASK,
    BOILERPLATE_MASK,
    HINTS,
    NODE_KINDS,
)

Features = dict[str, np.ndarray]


def extract_node_features(forest: DomForest) -> Features:
    """Compute all features, keyed by name, with one value per node."""
    features = _markup_features(forest)
    features |= _subtree_features(forest, features)
    features |= _position_features(forest, features)
    return features | _sibling_features(forest, features)


def to_feature_matrix(features: Features, nodes: np.ndarray) -> np.ndarray:
    """Build a feature matrix with one row for each of ``nodes``.

    Values are rounded so that a tree cannot overfit by isolating tiny ones.
    """
    return (
        np.array([values[nodes] for values in features.values()], np.float32).round(2).T
    )


def _markup_features(forest: DomForest) -> Features:
    """Compute features from a node's kind and its own and inherited attribute hints and landmarks."""
    features = {
        f"is_{kind}": forest.kinds == kind_id for kind_id, kind in enumerate(NODE_KINDS)
    }
    for bit, hint in enumerate(HINTS):
        features[hint] = forest.hints >> bit & 1
        features[f"within_{hint}"] = forest.above(features[hint])
    features["within_furniture"] = forest.above(forest.hints & BOILERPLATE_MASK > 0)
    features["holds_content_hint"] = forest.below(forest.hints & CONTENT_MASK > 0)
    features["holds_content_landmark"] = forest.below(features["content_landmark"])
    features["page_content_landmarks"] = forest.per_page(
        features["content_landmark"], np.add
    )
    return features


def _subtree_features(forest: DomForest, base_features: Features) -> Features:
    """Compute text length and density features for each subtree. Prose means non-link text."""
    own_chars = forest.chars
    chars = forest.below(own_chars)
    prose = forest.below(own_chars - forest.link_chars)
    page_prose = forest.per_page(prose, np.maximum)
    is_headline = base_features["is_headline"] & (2 * prose > chars)
    headline_count = forest.below(is_headline)

    # Ignore boilerplate hints on wrappers of the headline, an article or the whole page, because
    # there they only describe the layout.
    has_article = (base_features["holds_content_landmark"] > 0) & (
        base_features["comment_word"] == 0
    )
    is_wrapper = (
        (headline_count > 0)
        | has_article
        | (chars == forest.per_page(chars, np.maximum))
    )
    is_boilerplate = (
        forest.above((forest.hints & BOILERPLATE_MASK > 0) & ~is_wrapper) > 0
    )
    content_prose = forest.below((own_chars - forest.link_chars) * ~is_boilerplate)
    paragraph_chars = forest.among_children(
        prose * (base_features["is_paragraph"] | base_features["is_text"])
    )
    return {
        "chars": chars,
        "prose": prose,
        "share_of_page": _safe_ratio(prose, page_prose),
        "set_aside": is_boilerplate,
        "share_of_free_prose": _safe_ratio(
            content_prose, forest.per_page(content_prose, np.maximum)
        ),
        "page_free_share": _safe_ratio(
            forest.per_page(content_prose, np.maximum), page_prose
        ),
        "link_density": _safe_ratio(chars - prose, chars),
        "chars_per_tag": _safe_ratio(chars, forest.below(forest.tags)),
        "texts": forest.below(own_chars > 0),
        "controls": forest.below(forest.controls),
        "holds_headline": headline_count,
        "page_headlines": forest.per_page(headline_count, np.maximum),
        "paragraph_share": _safe_ratio(paragraph_chars, prose),
        "paragraph_mass": _safe_ratio(
            paragraph_chars,
            forest.per_page(paragraph_chars * ~is_boilerplate, np.maximum),
        ),
    }


def _position_features(forest: DomForest, base_features: Features) -> Features:
    """Compute each node's depth, position in the text and distance from the core.

    The core is the non-boilerplate node with the most paragraph text on its page.
    """
    own_prose = forest.chars - forest.link_chars
    prose_before = np.cumsum(own_prose) - own_prose
    prose_before -= forest.per_page(prose_before, np.minimum)
    prose_before = _safe_ratio(prose_before, forest.per_page(own_prose, np.add))
    is_core = (base_features["paragraph_mass"] == 1) & ~base_features["set_aside"]
    has_core = forest.below(is_core) > 0
    has_headline = base_features["holds_headline"] > 0
    is_plain = (
        (forest.hints == 0)
        & (base_features["link_density"] < 0.5)
        & ~base_features["is_container"]
    )
    return {
        "depth": forest.above(np.ones(len(forest))),
        "prose_before": prose_before,
        "prose_after": 1 - prose_before - base_features["share_of_page"],
        "holds_core": has_core,
        "within_core": forest.above(is_core),
        "plain_text_of_core": is_core[forest.parents] & is_plain,
        "steps_from_core": forest.above(~has_core),
        "steps_from_headline": forest.above(~has_headline),
        "levels_above_core": _levels_to_common_ancestor(forest, has_core),
        "levels_above_article": _levels_to_common_ancestor(
            forest, has_core & has_headline
        ),
    }


def _sibling_features(forest: DomForest, base_features: Features) -> Features:
    """Compute features that compare each node with its parent and siblings."""
    parents = forest.parents
    has_text = base_features["chars"] > 0
    sibling_count = forest.among_children(has_text)[parents]
    group_key = parents * len(NODE_KINDS) + forest.kinds
    same_kind_count = np.bincount(group_key, has_text)[group_key]
    mean_prose = _safe_ratio(base_features["prose"][parents], sibling_count)
    is_repeated = (
        base_features["is_container"]
        & (same_kind_count > 2)
        & (base_features["link_density"] > 0)
    )
    is_title = (base_features["is_headline"] | base_features["is_heading"]) & (
        base_features["link_density"] < 0.5
    )
    has_title = (
        forest.among_children(is_title & (parents + 1 == np.arange(len(forest)))) > 0
    )
    is_section = (
        has_title & (base_features["paragraph_share"] > 0) & ~base_features["set_aside"]
    )
    features = {
        "is_section": is_section,
        "part_of_section": is_section[parents]
        & (forest.hints == 0)
        & ~base_features["is_container"],
        "siblings": sibling_count,
        "alike_siblings": same_kind_count,
        "alike_share": _safe_ratio(same_kind_count, sibling_count),
        "share_of_parent": _safe_ratio(
            base_features["prose"], base_features["prose"][parents]
        ),
        "against_sibling_mean": _safe_ratio(base_features["prose"], mean_prose),
        "within_repeated": forest.above(is_repeated & ~base_features["holds_core"]),
    }
    inherited = (
        "link_density",
        "paragraph_mass",
        "holds_headline",
        "share_of_page",
        "controls",
    )
    return features | {
        f"parent_{name}": base_features[name][parents] for name in inherited
    }


def _levels_to_common_ancestor(forest: DomForest, on_path: np.ndarray) -> np.ndarray:
    """Count the levels from the end of a path up to its lowest common ancestor with each node.

    ``on_path`` marks the nodes on the path, which starts at the page root.
    """
    shared_depth = forest.above(on_path)
    return forest.per_page(shared_depth, np.maximum) - shared_depth


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
