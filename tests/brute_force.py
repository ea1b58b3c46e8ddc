"""Brute-force reference implementations for the explanation and retrieval jobs."""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import partial
from itertools import combinations

import numpy as np

from claimwright.schemas import FEATURES
from tests.support import load


def load_production_trees(data_dir: str) -> list[list[dict]]:
    trees = load(data_dir, "model_trees").to_pylist()
    return [tree["nodes"] for tree in trees if tree["run_id"] == "production"]


def expected_leaf(nodes: list[dict], claims, known, index: int = 0):
    """Return a tree's expected value given the `known` features, averaging other splits by cover."""
    node = nodes[index]
    if node["feature"] is None:
        return node["leaf_value"]
    children = node["left_node"], node["right_node"]
    values = [expected_leaf(nodes, claims, known, child) for child in children]
    if node["feature"] in known:
        return np.where(claims[node["feature"]] < node["threshold"], *values)
    return (
        sum(nodes[child]["cover"] * value for child, value in zip(children, values))
        / node["cover"]
    )


def margins(trees: list[list[dict]], claims, known=FEATURES):
    return sum(expected_leaf(nodes, claims, known) for nodes in trees)


def exact_shapley_values(players, value_fn) -> dict:
    """Compute exact Shapley values by evaluating `value_fn` on every coalition."""
    n_players = len(players)
    coalitions = (
        frozenset(c)
        for size in range(n_players + 1)
        for c in combinations(players, size)
    )
    coalition_values = {coalition: value_fn(coalition) for coalition in coalitions}
    return {
        player: sum(
            (coalition_values[subset | {player}] - value)
            / (n_players * math.comb(n_players - 1, len(subset)))
            for subset, value in coalition_values.items()
            if player not in subset
        )
        for player in players
    }


def get_used_features(trees: list[list[dict]]) -> list[str]:
    return sorted({node["feature"] for nodes in trees for node in nodes} - {None})


def tree_shapley_values(trees: list[list[dict]], claims) -> dict[str, np.ndarray]:
    totals = {name: np.zeros(len(claims[name])) for name in FEATURES}
    for nodes in trees:
        values = exact_shapley_values(
            get_used_features([nodes]), partial(expected_leaf, nodes, claims)
        )
        for name, value in values.items():
            totals[name] += value
    return totals


def word_counts(text: str) -> Counter:
    return Counter(word.lower() for word in re.findall(r"[^\W_]+", text))


def word_cosine_similarity(text_a: str, text_b: str) -> float:
    counts_a = word_counts(text_a)
    counts_b = word_counts(text_b)
    norm_product = math.hypot(*counts_a.values()) * math.hypot(*counts_b.values())
    return (
        sum(counts_a[word] * counts_b[word] for word in counts_a) / norm_product
        if norm_product
        else 0.0
    )


def find_top_k_chunks(query: str, chunks: list, k: int) -> list[tuple]:
    """Return the top k (chunk_id, source_doc, chunk_text, similarity) by exhaustive search."""
    similarities = (
        round((1 + word_cosine_similarity(query, c.chunk_text)) / 2, 4) for c in chunks
    )
    scored = [
        (c.chunk_id, c.source_doc, c.chunk_text, s)
        for c, s in zip(chunks, similarities)
    ]
    return (
        sorted(scored, key=lambda match: (-match[3], match[0]))[:k]
        if query.strip()
        else []
    )
