"""Data profiling, schema conformance and distribution drift for the monthly files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import trip, wallclock
from tripmart.functions.measures import sum_columns, trip_count
from tripmart.functions.numbers import sum_if
from tripmart.schema import PICKUP, TRIP_COLUMNS, conform_column_sql, nan_to_null_sql

# Bin edges for comparing distributions. Each edge is the inclusive lower bound of a bin.
DRIFT_SPLITS = (1, 2, 4, 8, 16, 32, 64)

# Additive smoothing applied to every bin count, to avoid log(0) for empty bins.
_SMOOTHING = 0.5


def profile_numeric_columns(raw_df: DataFrame) -> DataFrame:
    """Compute null, NaN and exact distinct counts and min/max per file and declared numeric column.

    Value counts for all columns are computed in a single scan. Integers use a separate field
    because large ones would lose precision and collide as doubles.
    """
    column_structs = [
        F.struct(
            F.lit(position).alias("position"),
            (F.col(name) if dtype == "bigint" else F.lit(None))
            .cast("bigint")
            .alias("whole"),
            (F.col(name) if dtype == "double" else F.lit(None))
            .cast("double")
            .alias("real"),
        )
        for position, (name, dtype) in enumerate(TRIP_COLUMNS.items())
        if dtype in ("bigint", "double")
    ]
    unpivoted_df = raw_df.select("source_month", F.inline(F.array(*column_structs)))
    counts_df = unpivoted_df.groupBy(*unpivoted_df.columns).count()

    value = F.coalesce("real", F.col("whole").cast("double"))
    non_nan_value = F.when(~F.isnan(value), value)
    name = F.lit(list(TRIP_COLUMNS))[F.col("position")].alias("column_name")
    return counts_df.groupBy("source_month", name).agg(
        F.sum("count").alias("row_count"),
        sum_if(value.isNull(), "count").alias("null_count"),
        sum_if(F.isnan(value), "count").alias("nan_count"),
        F.count(non_nan_value).alias("distinct_count"),
        F.min(non_nan_value).alias("min_value"),
        F.max(non_nan_value).alias("max_value"),
    )


def check_schema_conformance(raw_df: DataFrame) -> DataFrame:
    """Compare each file's columns with the declared schema and count values lost by conforming.

    `status` is 'as_declared', 'converted', 'absent' or 'undeclared'. `lost_values` counts values
    that cannot be cast to the declared type, and all values of an undeclared column. These do
    not fail the load, so they are reported here.
    """
    source_fields = {
        field.name.lower(): field for field in raw_df.drop("source_month").schema
    }
    column_structs = []
    for name in {**TRIP_COLUMNS, **source_fields}:
        field, expected_type = source_fields.get(name), TRIP_COLUMNS.get(name)
        actual_type = field and field.dataType.simpleString()
        value_count_sql = f"count({nan_to_null_sql(field)})" if field else "0L"
        conformed_count_sql = (
            f"count({conform_column_sql(field)})" if field and expected_type else "0L"
        )
        column_structs.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(actual_type).cast("string").alias("found_type"),
                F.lit(_conformance_status(actual_type, expected_type)).alias("status"),
                F.expr(f"{value_count_sql} AS value_count"),
                F.expr(f"{value_count_sql} - {conformed_count_sql} AS lost_values"),
            )
        )
    per_file_df = raw_df.groupBy("source_month").agg(
        F.array(*column_structs).alias("cells")
    )
    return per_file_df.select("source_month", F.inline("cells"))


def profile_out_of_month_trips(staged_df: DataFrame) -> DataFrame:
    """Summarize trips whose pickup time is null or outside their source file's month."""
    daily_df = staged_df.groupBy("source_month", trip.pickup_date()).agg(
        trip_count(),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
    )
    pickup_month = wallclock.month_key("pickup_date").alias("pickup_month")
    monthly_df = daily_df.groupBy("source_month", pickup_month).agg(
        *sum_columns("trip_count"),
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
    )
    share = F.col("trip_count") / F.sum("trip_count").over(
        Window.partitionBy("source_month")
    )
    in_source_month = F.col("pickup_month").eqNullSafe(F.col("source_month"))
    return monthly_df.withColumn("share_of_file", share).filter(~in_source_month)


def compute_distribution_drift(valid_df: DataFrame) -> DataFrame:
    """Compute the file-over-file population stability index (PSI) of fare, distance and duration."""
    measures = {
        "fare": F.col("fare_amount"),
        "distance": F.col("trip_distance"),
        "minutes": trip.duration(wallclock.MINUTE),
    }
    trips_df = valid_df.select(
        "source_month", *(expr.alias(name) for name, expr in measures.items())
    )
    counts_df = trips_df.groupBy(
        "source_month", *(_drift_bin(name).alias(name) for name in measures)
    ).count()
    bins_df = counts_df.unpivot(
        ["source_month", "count"], list(measures), "measure", "bin"
    )

    num_bins = len(DRIFT_SPLITS) + 1
    total = F.sum("count") + num_bins * _SMOOTHING
    shares = [
        (sum_if(F.col("bin") == i, "count") + _SMOOTHING) / total
        for i in range(num_bins)
    ]
    monthly_df = bins_df.groupBy("measure", "source_month").agg(
        F.array(*shares).alias("shares")
    )

    month_window = Window.partitionBy("measure").orderBy("source_month")
    prev_shares = F.lag("shares").over(month_window)
    terms = F.zip_with(
        "shares", prev_shares, lambda curr, prev: (curr - prev) * F.log(curr / prev)
    )
    return monthly_df.select(
        "measure",
        "source_month",
        F.lag("source_month").over(month_window).alias("previous_month"),
        F.aggregate(terms, F.lit(0.0), lambda psi, term: psi + term).alias("psi"),
    ).dropna(subset="previous_month")


def _conformance_status(actual_type: str | None, expected_type: str | None) -> str:
    if actual_type is None:
        return "absent"
    if expected_type is None:
        return "undeclared"
    return "as_declared" if actual_type == expected_type else "converted"


def _drift_bin(name: str) -> Column:
    return sum((F.col(name) >= split).cast("int") for split in DRIFT_SPLITS)
