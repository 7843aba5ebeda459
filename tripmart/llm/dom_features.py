"""Language-independent DOM node features for main-content extraction."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache, partial

import numpy as np

from tripmart.llm.dom import RUN, Forest

# Tags grouped by their role in a page.
_TAG_GROUPS = {
    "run": (RUN,),
    "paragraph": ("p", "pre", "blockquote"),
    "title": ("h1",),
    "heading": ("h2", "h3", "h4", "h5", "h6"),
    "list": ("ul", "ol", "dl", "li", "dt", "dd"),
    "table": ("table", "thead", "tbody", "tr", "td", "th", "caption"),
    "figure": ("figure", "figcaption"),
    "article": ("article",),
    "main": ("main",),
    "header": ("header",),
    "form": ("form",),
    "margin": ("nav", "aside", "footer", "dialog", "menu"),
}
_TAG_TO_GROUP = {tag: i for i, tags in enumerate(_TAG_GROUPS.values()) for tag in tags}

# Prefix and suffix lengths to try when matching an unknown token against known names.
# Short suffix matches are mostly coincidental, such as "side" in "inside".
_PREFIX_LENGTHS = range(3, 16)
_SUFFIX_LENGTHS = range(5, 16)


def extract_node_features(
    forest: Forest, token_scores: Mapping[str, float]
) -> np.ndarray:
    """Return a matrix with one row per feature and one column per node.

    `token_scores` maps attribute tokens to scores from -1 (boilerplate) to 1 (main content).
    See `token_score` for how unknown tokens are handled.
    """
    group_ids = np.array([_TAG_TO_GROUP.get(tag, -1) for tag in forest.tags])
    features = {f"is_{name}": group_ids == i for i, name in enumerate(_TAG_GROUPS)}
    features |= _extract_context_features(forest, features)
    features |= _extract_attribute_features(forest, token_scores, features)
    features |= _extract_density_features(forest, features)
    features |= _extract_sibling_features(forest, features)
    features |= _extract_core_proximity_features(forest, features)
    return np.array(list(features.values()), np.float32)


def token_score(token_scores: Mapping[str, float], token: str) -> float:
    """Return a token's score, falling back to its longest known prefix or suffix, then to 0.

    Sites often concatenate words, as in "commentlist". Ties in length go to the lower score.
    Full names have a leading dot. A word that is only known as a full name gets half that score,
    since "sidebar" could come from either "left-sidebar" or "has-sidebar".
    """
    if token in token_scores or f".{token}" in token_scores or not token.isalpha():
        return token_scores.get(token, token_scores.get(f".{token}", 0.0) / 2)
    affixes = [
        *(token[:n] for n in _PREFIX_LENGTHS),
        *(token[-n:] for n in _SUFFIX_LENGTHS),
    ]
    matches = [
        (-len(affix), token_scores[f".{affix}"])
        for affix in affixes
        if f".{affix}" in token_scores
    ]
    return min(matches, default=(0, 0.0))[1]


def _extract_context_features(forest: Forest, features: dict) -> dict:
    ancestor_flags = {
        f"in_{name}": forest.along_path(np.maximum, features[f"is_{name}"])
        for name in _TAG_GROUPS
        if name != "run"
    }
    landmarks = forest.subtree_sums(features["is_article"] | features["is_main"])
    return ancestor_flags | {
        "depth": forest.depth,
        "titles": forest.subtree_sums(features["is_title"]),
        "landmarks": landmarks,
        "page_landmarks": landmarks[forest.roots][forest.page],
    }


def _extract_attribute_features(
    forest: Forest, token_scores: Mapping[str, float], features: dict
) -> dict:
    min_scores, max_scores = np.zeros((2, len(forest)))
    score_token = cache(partial(token_score, token_scores))
    for node, tokens in enumerate(forest.tokens):
        # Skip page-level classes, which describe the layout (e.g. "has-sidebar").
        if tokens and forest.tags[node] not in ("html", "body"):
            scores = [0.0, *map(score_token, tokens)]
            min_scores[node], max_scores[node] = min(scores), max(scores)
    return {
        "worst_token": min_scores,
        "best_token": max_scores,
        "worst_above": forest.along_path(np.minimum, min_scores),
        "best_above": forest.along_path(np.maximum, max_scores),
        "worst_apart_from_title": forest.along_path(
            np.minimum, min_scores * (features["titles"] == 0)
        ),
    }


def _extract_density_features(forest: Forest, features: dict) -> dict:
    text_lengths = np.array([len(text) for text in forest.texts])
    chars = forest.subtree_sums(text_lengths)
    runs = forest.subtree_sums(features["is_run"])
    page_chars = chars[forest.roots][forest.page]
    offsets = np.cumsum(text_lengths) - text_lengths
    link_density = _safe_ratio(forest.subtree_sums(forest.link_chars), chars)
    controls = forest.subtree_sums(forest.controls)
    grandparent = forest.parent[forest.parent]
    return {
        "chars": chars,
        "runs": runs,
        "run_length": _safe_ratio(chars, runs),
        "text_density": _safe_ratio(chars, forest.subtree_sums(forest.markup)),
        "paragraph_density": _safe_ratio(
            forest.subtree_sums(text_lengths * features["in_paragraph"]), chars
        ),
        "link_density": link_density,
        "parent_link_density": link_density[forest.parent],
        "grandparent_link_density": link_density[grandparent],
        "controls": controls,
        "grandparent_controls": controls[grandparent],
        "page_share": _safe_ratio(chars, page_chars),
        "page_position": _safe_ratio(
            offsets - offsets[forest.roots][forest.page], page_chars
        ),
    }


def _extract_sibling_features(forest: Forest, features: dict) -> dict:
    node_count, chars = len(forest), features["chars"]
    is_child = forest.depth > 0
    siblings = np.bincount(forest.parent, is_child, node_count)[forest.parent]
    paragraphs = np.bincount(forest.parent, features["is_paragraph"], node_count)[
        forest.parent
    ]
    key_to_group: dict[tuple, int] = {}
    group_keys = zip(forest.parent.tolist(), forest.tags, forest.tokens)
    group_ids = np.array(
        [key_to_group.setdefault(key, len(key_to_group)) for key in group_keys]
    )

    left_nodes = np.flatnonzero(forest.end < forest.end[forest.parent])
    right_nodes = forest.end[left_nodes]
    sibling_features = {
        "siblings": siblings,
        "like_siblings": np.bincount(group_ids)[group_ids],
        "sibling_paragraphs": paragraphs,
        "mean_sibling_chars": _safe_ratio(chars[forest.parent], siblings),
        "parent_share": _safe_ratio(chars, chars[forest.parent]),
    }
    for name in ("chars", "link_density"):
        previous, following = np.full((2, node_count), -1.0)
        previous[right_nodes], following[left_nodes] = (
            features[name][left_nodes],
            features[name][right_nodes],
        )
        sibling_features |= {f"previous_{name}": previous, f"next_{name}": following}
    return sibling_features


def _extract_core_proximity_features(forest: Forest, features: dict) -> dict:
    """Compute features describing each node's position relative to its page's *core*.

    The core is the element that directly contains the most non-link text. Text is weighted up where
    tags or attributes suggest main content, and down to almost zero where they suggest boilerplate.
    """
    nodes = np.arange(len(forest))
    boost = features["in_article"] * 2.0 + features["in_main"] + features["best_above"]
    penalty = features["in_margin"] - features["worst_apart_from_title"]
    text_scores = (
        features["is_run"]
        * (features["chars"] - forest.link_chars)
        * np.exp(2 * boost - 12 * penalty)
    )
    is_only_run = features["runs"][forest.parent] == 1
    container = np.where(is_only_run, forest.parent[forest.parent], forest.parent)
    container_scores = np.bincount(container, text_scores, len(forest))
    core = np.lexsort((-container_scores, forest.page))[forest.roots][forest.page]

    contains_core = (nodes <= core) & (core < forest.end)
    common_ancestor = forest.along_path(np.maximum, nodes * contains_core)
    # The branch root is the highest node on the root-to-node path that does not contain the core.
    branch_candidates = np.where(contains_core, len(forest), nodes)
    branch_root = np.minimum(forest.along_path(np.minimum, branch_candidates), nodes)
    feature_names = (
        "chars",
        "runs",
        "link_density",
        "paragraph_density",
        "like_siblings",
        "titles",
    )
    return {
        f"branch_{name}": features[name][branch_root]
        for name in (*feature_names, "controls")
    } | {
        "holds_core": contains_core,
        "follows_core": nodes >= forest.end[core],
        "levels_up_from_core": forest.depth[core] - forest.depth[common_ancestor],
        "levels_down_from_fork": forest.depth - forest.depth[common_ancestor],
        "core_titles": features["titles"][core],
        "fork_in_article": features["in_article"][common_ancestor],
        "fork_best_above": features["best_above"][common_ancestor],
        "worst_on_branch": forest.along_path(
            np.minimum, features["worst_token"] * ~contains_core
        ),
        "form_on_branch": forest.along_path(
            np.maximum, features["is_form"] & ~contains_core
        ),
        "held_share": container_scores[container]
        / np.maximum(container_scores[core], 1e-30),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
