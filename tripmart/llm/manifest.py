"""Build a Merkle manifest of a corpus: a root hash over all rows and an inclusion proof per row.

Rows are the leaves of one tree per source, and the roots of those trees (*subroots*) are the leaves
of a top-level tree. At each level, every group of `FANOUT` consecutive siblings is hashed into a
parent. Digests are SHA-256 in lowercase hex, and are hashed as hex strings.

Siblings are found with lag and lead, masked by the node's slot in its group and the group's size.
Windows are partitioned into blocks of a few groups, so a source of any size is distributed across
all tasks. Text is hashed map-side, and the bottom-up pass shuffles only digests. The top-down pass
shuffles each proof once per sibling group rather than once per leaf.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.ordering import add_row_index
from tripmart.operators.frames import cut_lineage, join_null_safe

FANOUT = 16

# Columns included in the leaf digest, in order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_RUNS_PER_BLOCK = 16
_PROOF_TYPE = "array<struct<left:string,right:string>>"
_PROOF_COLUMNS = ("subroot", "root", "proof")


def leaf_digest(fields: Sequence[Column | str] = FIELDS) -> Column:
    """Hash a row, encoding each value as `<byte length>:<value>` and null as `-`."""

    def encode_field(field: Column | str) -> Column:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        length_prefixed = F.concat(
            F.octet_length(value).cast("string"), F.lit(":"), value
        )
        return F.coalesce(length_prefixed, F.lit("-"))

    return _digest(*map(encode_field, fields))


def build_manifest(docs: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Build a manifest with `doc_id`, `source`, `leaf` and the columns added by `with_proofs`.

    Nulls and empty strings hash differently, and long text is hashed in full. Columns not in
    `fields` are not hashed.
    """
    return with_proofs(compute_leaves(docs, fields))


def compute_leaves(docs: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Return the `doc_id`, `source` and `leaf` digest of each document."""
    return docs.select("doc_id", "source", leaf_digest(fields).alias("leaf"))


def with_proofs(leaves: DataFrame) -> DataFrame:
    """Add `subroot`, `root` and `proof` to rows of `doc_id`, `source` and `leaf`.

    A proof lists the `left` and `right` siblings at each level, from the leaf up. Leaves are sorted
    by ID and sources by their UTF-8 bytes, both ascending with nulls first. Rows with the same ID
    are sorted by digest, and each duplicate row gets its own leaf. A source's only leaf is also its
    subroot. Empty input gives empty output. Other columns pass through unless their names collide
    with an added column.
    """
    _, source_levels = _build_source_trees(leaves.drop(*_PROOF_COLUMNS))
    top_levels = _build_top_tree(source_levels[-1].selectExpr("tree AS below", "node"))
    root = top_levels[-1].withColumns(
        {"root": F.col("node"), "proof": F.array().cast(_PROOF_TYPE)}
    )
    subroots = _propagate_proofs(root, top_levels[:-1], ["root"]).selectExpr(
        "below AS tree", "0L AS index", "node AS subroot", "root", "proof"
    )
    return _propagate_proofs(subroots, source_levels[:-1], ["subroot", "root"]).select(
        "row.*", *_PROOF_COLUMNS
    )


def compute_subroots(leaves: DataFrame) -> DataFrame:
    """Compute `n_docs` and `subroot` for each `source` from leaves or a manifest.

    No proofs are generated. Sources are independent, so a new release only needs to recompute the
    changed sources and pass them to `compute_root` along with the stored rows for the rest.
    """
    trees, levels = _build_source_trees(leaves.select("doc_id", "source", "leaf"))
    subroots = levels[-1].selectExpr("tree", "node AS subroot")
    return trees.join(subroots, "tree").selectExpr(
        "source", "width AS n_docs", "subroot"
    )


def compute_root(subroots: DataFrame) -> str | None:
    """Return the Merkle root over rows of `source` and `subroot`, or None for empty input."""
    root_row = _build_top_tree(
        subroots.selectExpr("source AS below", "subroot AS node")
    )[-1].first()
    return root_row and root_row["node"]


def is_complete(manifest: DataFrame, root: str | None) -> bool:
    """Check that a manifest contains exactly the leaves under a trusted root.

    A proof only shows that its own leaf is included. It remains valid if other rows are removed
    from the manifest or its own row is duplicated.
    """
    return compute_root(compute_subroots(manifest)) == root


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. Only the original leaf gives the true root."""
    return F.aggregate(
        proof, leaf, lambda node, step: _digest(step["left"], node, step["right"])
    )


def proof_digest(proof: Column) -> Column:
    """Hash all siblings in a proof, ordered from the leaf up and from left to right."""
    steps = F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
    return _digest(F.array_join(steps, ""))


def audit(
    docs: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Check a corpus copy against its manifest and a trusted root, giving a `status` per `doc_id`.

    The status is `unlisted` if the ID is only in the copy, `missing` if it is only in the manifest,
    `intact` if its rows exactly match those the manifest proves (including duplicates), and
    `altered` otherwise. Rows absent from both cannot be reported, so also check an untrusted
    manifest with `is_complete`.
    """
    is_proven = (
        root_from_proof(F.col("leaf"), F.col("proof")).eqNullSafe(root).cast("int")
    )
    actual = docs.select("doc_id", leaf_digest(fields), F.lit(1), F.lit(0), F.lit(0))
    expected = manifest.select("doc_id", "leaf", F.lit(0), F.lit(1), is_proven)
    count_columns = ("found", "listed", "proven")
    by_leaf = (
        actual.union(expected)
        .toDF("doc_id", "leaf", *count_columns)
        .groupBy("doc_id", "leaf")
    )
    status = (
        F.when(F.sum("listed") == 0, "unlisted")
        .when(F.sum("found") == 0, "missing")
        .when(F.expr("every(found = listed AND listed = proven)"), "intact")
        .otherwise("altered")
    )
    leaf_counts = by_leaf.agg(*(F.sum(name).alias(name) for name in count_columns))
    return leaf_counts.groupBy("doc_id").agg(status.alias("status"))


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def _build_source_trees(leaves: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the `tree` and `width` per `source`, and the levels. Leaves keep their input `row`."""
    rows = cut_lineage(leaves.select("source", "doc_id", F.struct("*").alias("row")))
    indexed, _ = add_row_index(rows, "place", "source", "doc_id", "row.leaf")
    # The index of a source's first leaf serves as both the tree's ID and its sort key.
    trees = indexed.groupBy("source").agg(
        F.min("place").alias("tree"), F.count("*").alias("width")
    )
    trees = cut_lineage(trees)
    leaf_level = join_null_safe(indexed, trees, ["source"]).selectExpr(
        "tree", "place - tree AS index", "width", "row.leaf AS node", "row"
    )
    return trees, _build_levels(leaf_level, trees.agg(F.max("width")).first()[0] or 0)


def _build_top_tree(nodes: DataFrame) -> list[DataFrame]:
    """Build the levels of the top-level tree, with each `node` as a leaf, ordered by `below`."""
    indexed, count = add_row_index(nodes, "index", "below")
    return _build_levels(
        indexed.withColumns({"tree": F.lit(0), "width": F.lit(count)}), count
    )


def _build_levels(leaf_level: DataFrame, max_width: int) -> list[DataFrame]:
    """Build levels bottom-up until each tree has a single node. Returns at least two levels.

    Each level has `node`, `tree`, a zero-based `index` and the tree's `width` at that level.
    A tree already reduced to one node passes it up unchanged.
    """
    parent_digest = F.when(F.col("width") > 1, _digest(F.col("node"), F.col("right")))
    levels = [leaf_level]
    while max_width > 1 or len(levels) == 1:
        first_children = _with_siblings(levels[-1]).filter(F.col("slot") == 0)
        parents = first_children.select(
            "tree",
            F.expr(f"index div {FANOUT} AS index"),
            F.expr(f"(width + {FANOUT - 1}) div {FANOUT} AS width"),
            F.coalesce(parent_digest, "node").alias("node"),
        )
        levels.append(cut_lineage(parents))
        max_width = -(-max_width // FANOUT)
    return levels


def _with_siblings(level: DataFrame) -> DataFrame:
    """Add each node's `block`, `slot` within its sibling group, and `left` and `right` siblings."""
    slot = F.col("index") % FANOUT
    group_size = F.least(F.col("width") - (F.col("index") - slot), F.lit(FANOUT))
    window = Window.partitionBy("tree", "block").orderBy("index")
    offsets = range(1, FANOUT)
    left = (
        F.when(slot >= offset, F.lag("node", offset).over(window))
        for offset in reversed(offsets)
    )
    right = (
        F.when(slot + offset < group_size, F.lead("node", offset).over(window))
        for offset in offsets
    )
    return level.withColumn(
        "block", F.expr(f"index div {FANOUT * _RUNS_PER_BLOCK}")
    ).withColumns(
        {"slot": slot, "left": F.concat_ws("", *left), "right": F.concat_ws("", *right)}
    )


def _propagate_proofs(
    roots: DataFrame, levels: Sequence[DataFrame], root_columns: Sequence[str]
) -> DataFrame:
    """Return the leaf level with each node's `proof` and the `root_columns` of its tree's root.

    Parents are joined by block to reuse the children's window partitioning. This avoids
    reshuffling the child rows, which are wide once their siblings are added.
    """
    step = F.array(F.struct("left", "right"))
    proof = F.when(F.col("width") > 1, F.concat(step, "proof")).otherwise(
        F.col("proof")
    )
    nodes_with_proofs = roots
    for level in reversed(levels):
        parents = nodes_with_proofs.selectExpr(
            "tree",
            f"index div {_RUNS_PER_BLOCK} AS block",
            f"index * {FANOUT} AS first_child",
            "proof",
            *root_columns,
        )
        joined = _with_siblings(level).join(parents.hint("merge"), ["tree", "block"])
        is_child = (F.col("index") - F.col("first_child")).between(0, FANOUT - 1)
        nodes_with_proofs = joined.filter(is_child).withColumn("proof", proof)
    return nodes_with_proofs
