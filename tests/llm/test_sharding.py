import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
)
from tripmart.llm import queries, sharding
from tripmart.llm.sharding import SlotLoad


def compute_shard_sizes(shard_map, loads):
    sizes = [0] * shard_map.shard_count
    for shard, load in zip(shard_map.shards, loads):
        sizes[shard] += max(load.size, 1)
    return sizes


def assert_contiguous_positions(rows, position_col):
    counts = Counter(row.shard for row in rows)
    expected = {(shard, i) for shard, count in counts.items() for i in range(count)}
    assert {(row.shard, row[position_col]) for row in rows} == expected


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 10_000), min_size=1, max_size=200),
    st.integers(1, 9),
    st.integers(1, 9),
)
def test_shard_sizes_differ_by_at_most_one_slot_after_resharding(
    sizes, old_count, new_count
):
    loads = [SlotLoad(1, size) for size in sizes]
    resized = sharding.balance(loads, new_count, sharding.balance(loads, old_count))
    assert max(compute_shard_sizes(resized, loads)) - min(
        compute_shard_sizes(resized, loads)
    ) <= max(*sizes, 1)
    assert resized.version == 2
    assert sharding.balance(loads, new_count, resized).shards == resized.shards


def test_adding_shard_causes_near_minimal_data_movement():
    loads = [SlotLoad(1, 1000 + slot * 37 % 500) for slot in range(4096)]
    before = sharding.balance(loads, 40)
    after = sharding.balance(loads, 41, before)
    moved_size = sum(
        load.size for load, a, b in zip(loads, before.shards, after.shards) if a != b
    )
    assert moved_size < 1.2 * sum(load.size for load in loads) / 41


def test_corpus_shards_are_balanced_with_contiguous_positions(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = queries.document_shards(spark, data_dir).collect()
    texts = {
        doc.doc_id: doc.text.encode()
        for doc in queries.documents(spark, data_dir).collect()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(40)]
    assert max(sizes) < 1.001 * min(sizes)
    assert_contiguous_positions(rows, "slot")


def test_duplicate_texts_do_not_skew_shards(spark, tmp_path):
    docs = create_documents_df(spark, [(i, generate_text(0, 30)) for i in range(2000)])
    counts = Counter(
        row.shard for row in sharding.shard_documents(docs, 8, str(tmp_path)).collect()
    )
    assert max(counts.values()) - min(counts.values()) <= 2


def test_versions_shard_maps_and_writes_shards(spark, tmp_path):
    docs = create_documents_df(spark, [(i, generate_text(i, 20)) for i in range(300)])
    maps_dir = str(tmp_path / "maps")
    assert sharding.load_map(spark, maps_dir) is None
    sharding.shard_documents(docs, 3, maps_dir)
    sharding.write_shards(
        sharding.shard_documents(docs, 4, maps_dir), str(tmp_path / "shards")
    )
    first_map = sharding.load_map(spark, maps_dir, 1)
    latest_map = sharding.load_map(spark, maps_dir)
    assert (first_map.shard_count, latest_map.shard_count, latest_map.version) == (
        3,
        4,
        2,
    )
    with pytest.raises(ValueError, match="already"):
        sharding.save_map(spark, maps_dir, first_map)
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert len(written_rows) == 300 and all(
        latest_map.shards[row.virtual_slot] == row.shard for row in written_rows
    )


def test_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    docs = create_documents_df(spark, EDGE_CASE_ROWS, with_clashes=True).selectExpr(
        "*", "'old' AS shard"
    )
    rows = sharding.shard_documents(docs, 3, str(tmp_path)).collect()
    assert sorted(row.size for row in rows) == sorted(
        len((text or "").encode()) + 16 for _, text in EDGE_CASE_ROWS
    )
    assert_contiguous_positions(rows, "position")
    assert_conflicting_columns_preserved(rows)
    assert sharding.shard_documents(
        create_documents_df(spark, []), 3, str(tmp_path)
    ).isEmpty()
