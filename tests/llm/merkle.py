"""Pure-Python reference implementation of the Merkle manifest."""

from __future__ import annotations

import hashlib
from itertools import groupby


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's inclusion proof (left and right siblings by level)."""
    nodes, proofs, span = leaves, [[] for _ in leaves], 1
    while len(nodes) > 1:
        for leaf_idx, proof in enumerate(proofs):
            node_idx = leaf_idx // span
            start = node_idx // 16 * 16
            proof.append(
                (
                    "".join(nodes[start:node_idx]),
                    "".join(nodes[node_idx + 1 : start + 16]),
                )
            )
        nodes, span = [
            digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)
        ], span * 16
    return nodes[0], proofs


def build_manifest_entries(rows: list[tuple]) -> list[tuple]:
    """Return each (doc_id, source, ...) row with its leaf hash, subroot, root and proof."""

    def sort_key(row: tuple) -> tuple:
        doc_id, source = row[:2]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id,
            hash_leaf(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        build_tree([hash_leaf(row) for row in group]) for group in source_groups
    ]
    root, subroot_proofs = build_tree([subroot for subroot, _ in subtrees])
    return [
        (row, hash_leaf(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]
