"""Detect near-duplicate trip records that a meter resent with slightly different timestamps.

Two records match if they share a vendor and route, and both their pickup and dropoff times are
within a tolerance. Pairwise comparison would be quadratic on a busy route, so the (pickup, dropoff)
plane is bucketed into square grid cells as wide as the tolerance. All records within a cell match,
and cross-cell matches can occur only between adjacent cells, which a single sorted sweep checks.
Duplicate groups are the connected components of the linked cells.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import wallclock
from tripmart.functions.measures import sum_columns
from tripmart.functions.numbers import floor_div
from tripmart.operators.components import connected_components
from tripmart.operators.frames import cut_lineage
from tripmart.schema import DROPOFF, DROPOFF_ZONE, PICKUP, PICKUP_ZONE

TOLERANCE = 5 * wallclock.SECOND

_BLOCKING_KEYS = ("vendorid", PICKUP_ZONE, DROPOFF_ZONE)

# Width of the time buckets used to prune isolated records, as a multiple of the tolerance.
_TIME_BUCKET_SIZE = 720


def find_near_duplicate_groups(
    valid_df: DataFrame, tolerance: int = TOLERANCE
) -> DataFrame:
    """Return one row per group of two or more records that match directly or transitively.

    `tolerance` is in microseconds. Records with a null vendor or zone are excluded.
    """
    time_columns = (
        wallclock.micros(PICKUP).alias("x"),
        wallclock.micros(DROPOFF).alias("y"),
    )
    points_df = _drop_isolated_records(
        valid_df.dropna(subset=_BLOCKING_KEYS)
        .groupBy(*_BLOCKING_KEYS, *time_columns)
        .count(),
        tolerance,
    )
    grid_columns = {
        "column": floor_div(F.col("x"), tolerance),
        "row": floor_div(F.col("y"), tolerance),
        "id": F.monotonically_increasing_id(),
    }
    # Truncate the lineage to keep the generated ids stable. A cell's node id is its minimum id.
    points_df = cut_lineage(points_df.withColumns(grid_columns))
    cells_df = points_df.groupBy(*_BLOCKING_KEYS, "column", "row").agg(
        F.min("id").alias("node"),
        F.min(F.struct("x", "y")).alias("first"),
        F.max("x").alias("last"),
        F.sum("count").alias("count"),
    )
    groups_df = (
        cells_df.join(
            connected_components(_find_linked_cells(points_df, tolerance)),
            "node",
            "left",
        )
        .filter("count > 1 OR component IS NOT NULL")
        .groupBy(*_BLOCKING_KEYS, F.coalesce("component", "node"))
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *sum_columns("count"),
        )
    )
    return groups_df.select(
        *_BLOCKING_KEYS,
        wallclock.from_micros(F.col("first.x")).alias("first_pickup"),
        wallclock.from_micros(F.col("first.y")).alias("first_dropoff"),
        wallclock.from_micros(F.col("last")).alias("last_pickup"),
        F.col("count").alias("record_count"),
    )


def _drop_isolated_records(points_df: DataFrame, tolerance: int) -> DataFrame:
    """Drop singleton records that are guaranteed to have no other pickup within the tolerance."""
    x = F.col("x")
    bucket_width = _TIME_BUCKET_SIZE * tolerance
    bucket_window = Window.partitionBy(
        *_BLOCKING_KEYS, floor_div(x, bucket_width)
    ).orderBy(x)
    nearest_gap = F.least(
        x - F.lag(x).over(bucket_window), F.lead(x).over(bucket_window) - x
    )
    is_near_boundary = ~F.pmod(x, bucket_width).between(
        tolerance, bucket_width - tolerance - 1
    )
    is_candidate = (
        (F.col("count") > 1) | is_near_boundary | (F.col("nearest") <= tolerance)
    )
    return (
        points_df.withColumn("nearest", nearest_gap)
        .filter(is_candidate)
        .drop("nearest")
    )


def _find_linked_cells(points_df: DataFrame, tolerance: int) -> DataFrame:
    """Return the edges (`a`, `b`) between adjacent cells that contain matching records.

    Each grid corner is shared by four cells. Let u and v be a record's offsets within its cell.
    A record in an eastern cell is within the pickup tolerance of one in a western cell if its u
    is no greater; the same holds for north, south and v on the dropoff axis. Cells that share a
    side are compared by their min and max offsets. For diagonal cells, the records around a
    corner are swept in order of u, tracking the running min or max v of each eastern cell.
    """
    corner_points_df = points_df.selectExpr(
        *_BLOCKING_KEYS,
        "id",
        f"pmod(x, {tolerance}) AS u",
        f"pmod(y, {tolerance}) AS v",
        """stack(4,
            'ne', column, row,      'nw', column + 1, row,
            'se', column, row + 1,  'sw', column + 1, row + 1
        ) AS (side, corner_x, corner_y)""",
    )
    corner_keys = (*_BLOCKING_KEYS, "corner_x", "corner_y")
    sweep_window = Window.partitionBy(*corner_keys).orderBy(
        "u", F.col("side").endswith("w")
    )
    sweep_df = corner_points_df.withColumns(
        {
            "ne_v": _aggregate_side("ne", F.min, "v").over(sweep_window),
            "se_v": _aggregate_side("se", F.max, "v").over(sweep_window),
        }
    )
    link_conditions = {
        ("sw", "se"): _aggregate_side("se", F.min, "u")
        <= _aggregate_side("sw", F.max, "u"),
        ("sw", "nw"): _aggregate_side("nw", F.min, "v")
        <= _aggregate_side("sw", F.max, "v"),
        ("sw", "ne"): _aggregate_side("sw", F.bool_or, "ne_v <= v"),
        ("nw", "se"): _aggregate_side("nw", F.bool_or, "se_v >= v"),
    }
    edges = (
        F.when(
            is_linked,
            F.struct(
                _aggregate_side(a, F.min, "id").alias("a"),
                _aggregate_side(b, F.min, "id").alias("b"),
            ),
        )
        for (a, b), is_linked in link_conditions.items()
    )
    corners_df = sweep_df.groupBy(*corner_keys).agg(F.array(*edges).alias("edges"))
    return corners_df.select(F.inline("edges")).dropna()


def _aggregate_side(
    side: str, agg_func: Callable[[Column], Column], value_expr: str
) -> Column:
    """Aggregate a SQL expression over the records in one quadrant around a grid corner."""
    return agg_func(F.expr(f"if(side = '{side}', {value_expr}, null)"))
