import pytest
from pyspark.sql import functions as F

from tests.llm import merkle
from tests.llm.support import EDGE_CASE_ROWS
from tests.support import assert_same_rows, get_physical_plan, rows
from tripmart.llm import manifest, queries

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def make_corpus(sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        (i * 7919 % 100_003 - 50, name, "en", i, "Text")
        for i, name in enumerate(sources)
    ]


def assert_matches_reference(docs):
    manifest_df = manifest.build_manifest(docs)
    proof_cols = manifest.proof_digest(F.col("proof")), manifest.root_from_proof(
        F.col("leaf"), F.col("proof")
    )
    actual_df = manifest_df.select("doc_id", "leaf", "subroot", "root", *proof_cols)
    expected = [
        (row[0], leaf, subroot, root, merkle.digest(*map("".join, proof)), root)
        for row, leaf, subroot, root, proof in merkle.build_manifest_entries(
            rows(docs, *manifest.FIELDS)
        )
    ]
    assert_same_rows(rows(actual_df), expected)
    return manifest_df


def test_corpus_manifest_plan_avoids_single_partition_and_python_udfs(spark, data_root):
    manifest_df = assert_matches_reference(
        queries.documents(spark, str(data_root / "sf0.01"))
    )
    assert not any(
        node in get_physical_plan(manifest_df)
        for node in ("SinglePartition", "Python", "NestedLoop")
    )


@pytest.mark.parametrize(
    "sizes",
    [
        {"only": 1},
        {"only": 17},
        {None: 16, "": 1, "b": 256, "Z": 257, "￿": 2, "😀": 33, "hot": 4097},
        {f"source {i}": 1 + i % 2 for i in range(273)},
    ],
    ids=["one row", "one source", "borders of runs and blocks", "many sources"],
)
def test_manifest_matches_reference_across_tree_shapes(spark, sizes):
    assert_matches_reference(spark.createDataFrame(make_corpus(sizes), SCHEMA))


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    records = [
        (doc_id, text and "a", None, None, text) for doc_id, text in EDGE_CASE_ROWS
    ]
    conflicting_cols = (
        "row",
        "tree",
        "index",
        "width",
        "node",
        "place",
        "block",
        "left",
        "root",
    )
    docs = spark.createDataFrame(records, SCHEMA).withColumns(
        dict.fromkeys(conflicting_cols, F.lit("own"))
    )
    assert_matches_reference(docs)
    proof_rows = manifest.with_proofs(
        docs.withColumn("leaf", manifest.leaf_digest())
    ).collect()
    assert all(
        (row[name] == "own") == (name != "root")
        for row in proof_rows
        for name in conflicting_cols
    )
    assert manifest.build_manifest(docs.limit(0)).isEmpty()


def test_audit_classifies_differences_and_detects_forged_entry(spark, tmp_path):
    records = [(i, f"source {i % 3}", "en", 4, "Text") for i in range(40)]
    manifest.build_manifest(spark.createDataFrame(records, SCHEMA)).write.parquet(
        str(tmp_path / "manifest")
    )
    stored_df = spark.read.parquet(str(tmp_path / "manifest"))
    root = stored_df.first().root

    # Simulate tampering with two rows, and forge the second row's manifest leaf to match.
    changed = [(*records[i][:4], "text") for i in (0, 1)]
    added = [records[3], (99, *records[0][1:])]
    tampered_df = spark.createDataFrame(changed + records[3:] + added, SCHEMA)
    forged_leaf = F.when(F.col("doc_id") == 1, merkle.hash_leaf(changed[1])).otherwise(
        F.col("leaf")
    )
    report = manifest.audit(
        tampered_df, stored_df.withColumn("leaf", forged_leaf), root
    )
    assert rows(report.filter("status != 'intact'")) == [
        (0, "altered"),
        (1, "altered"),
        (2, "missing"),
        (3, "altered"),
        (99, "unlisted"),
    ]
    assert report.count() == 41


def test_completeness_check_detects_missing_or_duplicate_entries_despite_valid_proofs(
    spark,
):
    records = make_corpus({"a": 3, "b": 1})
    manifest_df = manifest.build_manifest(spark.createDataFrame(records, SCHEMA))
    stored_df = spark.createDataFrame(manifest_df.toArrow())
    root = stored_df.first().root
    is_first = F.col("doc_id") == records[0][0]
    incomplete_df = stored_df.filter(~is_first)
    report = manifest.audit(
        spark.createDataFrame(records[1:], SCHEMA), incomplete_df, root
    )
    assert rows(report, "status") == [("intact",)] * 3
    assert manifest.is_complete(stored_df, root)
    for tampered_df in (
        incomplete_df,
        stored_df.union(stored_df.filter(is_first)),
        stored_df.limit(0),
    ):
        assert not manifest.is_complete(tampered_df, root)


def test_root_can_be_updated_incrementally_from_source_subroots(spark):
    def build_subroots(records):
        return manifest.compute_subroots(
            manifest.compute_leaves(spark.createDataFrame(records, SCHEMA))
        )

    existing = make_corpus({None: 17, "😀": 2, "b": 1})
    added = make_corpus({"\uffff": 3, "": 1})
    subroots_df = build_subroots(existing).union(build_subroots(added))
    entries = list(merkle.build_manifest_entries(existing + added))
    assert dict(rows(subroots_df, "source", "subroot")) == {
        entry[0][1]: entry[2] for entry in entries
    }
    assert manifest.compute_root(subroots_df) == entries[0][3]
