"""Brute-force reference implementations used to verify the corpus operators."""

import hashlib
from itertools import batched, combinations, groupby

import numpy as np


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def runs(words, min_words: int) -> list[tuple[int, int, int]]:
    min_period_by_span = {}
    word_hashes = np.array(list(map(hash, words)))
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_hashes[:-period] == word_hashes[period:],
                prepend=False,
                append=False,
            )
        )
        spans = np.column_stack(
            [boundaries[::2], boundaries[1::2] - boundaries[::2] + period]
        )
        for start, length in spans[spans[:, 1] >= max(min_words, 2 * period)].tolist():
            min_period_by_span.setdefault((start, length), period)
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(words: list[str], periodic_runs: list[tuple[int, int, int]]) -> str:
    dropped_indices = {
        i
        for start, length, period in periodic_runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)
    } - {()}


def jaccard_edges(
    sets: dict[int, set], min_percent: int
) -> set[tuple[int, int, int, int]]:
    pair_sizes = (
        (a, b, len(sets[a] & sets[b]), len(sets[a]) + len(sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    return {
        (a, b, overlap, total - overlap)
        for a, b, overlap, total in pair_sizes
        if overlap and 100 * overlap >= min_percent * (total - overlap)
    }


def connected_components(nodes, edges) -> dict[int, int]:
    root_by_node = {node: node for node in nodes}
    for a, b, *_ in edges:
        if len(edge_roots := {root_by_node[a], root_by_node[b]}) == 2:
            root_by_node = {
                node: min(edge_roots) if root in edge_roots else root
                for node, root in root_by_node.items()
            }
    return root_by_node


def leaf_digest(row) -> str:
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def merkle_tree(
    leaves: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's inclusion proof, given as (left, right) sibling hashes per level."""
    level = leaves
    proofs = [[] for _ in leaves]
    leaves_per_node = 1
    while len(level) > 1:
        sibling_groups = list(batched(level, fan_out))
        for leaf_idx, proof in enumerate(proofs):
            group_idx, position = divmod(leaf_idx // leaves_per_node, fan_out)
            proof.append(
                (
                    "".join(sibling_groups[group_idx][:position]),
                    "".join(sibling_groups[group_idx][position + 1 :]),
                )
            )
        level = [sha256("".join(siblings)) for siblings in sibling_groups]
        leaves_per_node = leaves_per_node * fan_out
    return level[0], proofs


def manifest(rows: list[tuple], fan_out: int = 8) -> list[tuple]:
    """Return (doc_id, leaf, subroot, root, proof) for each (doc_id, source, lang, n_chars, text) row."""

    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            leaf_digest(row),
        )

    lang_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    subtrees = [
        merkle_tree([leaf_digest(row) for row in group], fan_out)
        for group in lang_groups
    ]
    root, subroot_proofs = merkle_tree([subroot for subroot, _ in subtrees], fan_out)
    return [
        (row[0], leaf_digest(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            lang_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def compute_root_from_proof(node_hash: str, proof) -> str:
    for left, right in proof:
        node_hash = sha256(left + node_hash + right)
    return node_hash
