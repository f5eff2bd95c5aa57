"""Brute-force reference implementations of the corpus operators, for small inputs."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import combinations

import numpy as np

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_KINDS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        min_root, max_root = sorted([roots[src], roots[dst]])
        if min_root != max_root:
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots


def cluster_vectors(rows: list[tuple], min_cosine: float) -> list[tuple]:
    unit_vectors = {}
    for vec_id, embedding, label in rows:
        vector = np.array(embedding or [], dtype=float)
        if label is not None and np.isfinite(vector).all() and vector.any():
            unit_vectors[vec_id] = (label, len(vector)), vector / np.linalg.norm(vector)
    edges = [
        (src, dst)
        for src, dst in combinations(unit_vectors, 2)
        if unit_vectors[src][0] == unit_vectors[dst][0]
        and unit_vectors[src][1] @ unit_vectors[dst][1] >= min_cosine
    ]
    degrees = Counter(node for edge in edges for node in edge)
    roots = find_connected_components((row[0] for row in rows), edges)
    return [(node, degrees[node], root, node == root) for node, root in roots.items()]


def cluster_documents(
    texts: Mapping[int, str | None], shingle_size: int
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        n_shingles = max(len(words) - shingle_size + 1, bool(words))
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in range(n_shingles)
        }

    def meets_jaccard_threshold(left: set, right: set) -> bool:
        n_shared = len(left & right)
        return n_shared > 0 and 100 * n_shared >= 80 * (
            len(left) + len(right) - n_shared
        )

    edges = [
        (src, dst)
        for src, dst in combinations(shingle_sets, 2)
        if meets_jaccard_threshold(shingle_sets[src], shingle_sets[dst])
    ]
    return [
        (node, len(shingle_sets[node]), root, node == root)
        for node, root in find_connected_components(shingle_sets, edges).items()
    ]


def remove_duplicate_spans(texts: Mapping[int, str | None], window: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        rows.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                deduplicated,
            )
        )
    return rows


def compute_unigram_scores(
    training_texts: Iterable[str | None], rows: Iterable[tuple]
) -> list[tuple]:
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    scored_rows = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        log_prob = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        scored_rows.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), log_prob)
        )
    return scored_rows


def scan_generic_secrets(text: str | None) -> list[tuple[str, int, int]]:
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_KINDS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def alignment_score(pattern: list, window: list) -> int:
    best_score, prev_row = 0, [0] * (len(window) + 1)
    for pattern_word in pattern:
        row = [0]
        for column, window_word in enumerate(window):
            row.append(
                max(
                    0,
                    prev_row[column] + (2 if pattern_word == window_word else -1),
                    prev_row[column + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def extract_article_text(markup: str) -> str:
    """Extract the text of a page whose main content is exactly its single `<article>` element."""
    blocks = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
    )
    texts = [
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    ]
    return "\n".join(filter(None, texts))
