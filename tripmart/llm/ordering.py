"""Global row indexing and next-row lookup without an unpartitioned window."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.columns import collection_literal, unique_column_name
from tripmart.operators.frames import cut_lineage

# `monotonically_increasing_id` puts the row offset in these low bits and the partition id above.
_ROW_BITS = 33

# Documents are paired within up to 2**_RANGE_BITS id ranges, each processed by a single task.
_RANGE_BITS = 12


def add_row_index(
    df: DataFrame, index_col: str, *order_by: Column | str
) -> tuple[DataFrame, int]:
    """Add a zero-based `index_col` ordered by `order_by`; return the DataFrame and its row count.

    Each task sorts one range partition, and only the partition sizes are collected to the driver.
    Partitions are materialized before counting, so task retries cannot change an index. The input
    is read twice, once to sample the range boundaries, so it should be cheap to compute.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = cut_lineage(
        sorted_df.withColumn(index_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(index_col, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)),
    ]
    row_index = collection_literal(offsets, "array<bigint>")[partition_id] + F.col(
        index_col
    ).bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn(index_col, row_index), offsets[-1]


def with_next_document(docs: DataFrame, *cols: str) -> DataFrame:
    """Add a `next` struct containing `cols` from the next document in id order.

    The last document wraps around to the first, so a single document is paired with itself. Ties
    are broken by `cols`, and null ids sort last. This takes one shuffle and no global window: the
    first document of each id range is replicated to the end of the previous range.
    """
    num_ranges = 1 << _RANGE_BITS
    doc_id = F.col("doc_id")
    quantiles = collection_literal(
        [i / num_ranges for i in range(1, num_ranges)], "array<double>"
    )
    boundaries = (
        docs.agg(F.percentile_approx(doc_id, quantiles, 4 * num_ranges)).first()[0]
        or []
    )
    min_ids = (
        docs.dropna(subset="doc_id")
        .groupBy(_binary_search_rank(boundaries))
        .agg(F.min(doc_id))
    )
    range_starts = sorted(row[1] for row in min_ids.collect())

    source_range, replica_flag, target_range = (
        unique_column_name(docs, name) for name in ("own", "guest", "range")
    )
    bucketed = docs.withColumn(
        source_range,
        F.nvl2(doc_id, _binary_search_rank(range_starts), F.lit(len(range_starts))) - 1,
    )
    is_range_start = (
        F.get(collection_literal(range_starts, "array<bigint>"), F.col(source_range))
        == doc_id
    )
    prev_range = F.pmod(F.col(source_range) - 1, F.lit(max(len(range_starts), 1)))
    targets = F.when(is_range_start, F.array(source_range, prev_range)).otherwise(
        F.array(source_range)
    )
    replicated = bucketed.select(
        "*", F.posexplode(targets).alias(replica_flag, target_range)
    )
    window = Window.partitionBy(target_range).orderBy(
        replica_flag, doc_id.asc_nulls_last(), *cols
    )
    next_doc = F.coalesce(F.lead(F.struct(*cols)).over(window), F.struct(*cols))
    return (
        replicated.withColumn("next", next_doc)
        .filter(F.col(replica_flag) == 0)
        .drop(source_range, replica_flag, target_range)
    )


def _binary_search_rank(sorted_values: list[int]) -> Column:
    """Count the values less than or equal to `doc_id` by binary search of an ascending list."""
    values = collection_literal(sorted_values, "array<bigint>")
    steps = collection_literal(
        [1 << bit for bit in range(_RANGE_BITS, -1, -1)], "array<int>"
    )

    def advance(rank: Column, step: Column) -> Column:
        can_advance = F.get(values, rank + step - 1) <= F.col("doc_id")
        return F.when(can_advance, rank + step).otherwise(rank)

    return F.aggregate(steps, F.lit(0), advance)
