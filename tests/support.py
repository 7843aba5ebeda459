"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tripmart.schema import DROPOFF, PICKUP, TRIP_COLUMNS

NAN = float("nan")
RAW_COLUMNS = {"source_month": "string", **TRIP_COLUMNS, "airport_fee": "double"}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "date": pa.date32(),
}


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def at(text: str | None) -> dt.datetime | None:
    return text and dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def trip(
    pickup: str | dt.datetime | None = "2023-01-05 08:00",
    seconds: float = 600,
    **values,
):
    """Build a synthetic trip record with valid defaults and optional column overrides."""
    pickup_time = at(pickup) if isinstance(pickup, str) else pickup
    return {
        "source_month": f"{pickup_time or at('2023-01-01'):%Y-%m}",
        "vendorid": 1,
        PICKUP: pickup_time,
        DROPOFF: pickup_time and pickup_time + dt.timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "pulocationid": 10,
        "dolocationid": 20,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
        **values,
    }


def create_arrow_table(
    records: Iterable[Mapping], columns: Mapping[str, str] = RAW_COLUMNS
) -> pa.Table:
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns.items())
    return pa.Table.from_pylist(list(records), schema)


def create_df(
    spark: SparkSession,
    records: Iterable[Mapping],
    columns: Mapping[str, str] = RAW_COLUMNS,
) -> DataFrame:
    schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    return spark.createDataFrame(create_arrow_table(records, columns), schema)


def create_df_from_tuples(
    spark: SparkSession, rows: Iterable[tuple], **columns: str
) -> DataFrame:
    return create_df(spark, (dict(zip(columns, row)) for row in rows), columns)


def write_file(
    path: Path, records: Iterable[Mapping], columns: Mapping[str, str]
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(records, columns), path)


def write_month(
    output_dir: Path, month: str, records: Iterable[Mapping], columns=TRIP_COLUMNS
) -> None:
    write_file(output_dir / f"yellow_tripdata_{month}.parquet", records, columns)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only `columns`."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert rows are equal in any order, tolerating floating-point error from summation order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = (
                pytest.approx(v, 1e-9, 1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_row)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert `df` has the same schema and rows as `sql` run in DuckDB on the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, with scan details untruncated."""
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
            "formatted"
        )
    )


def list_data_files(root_dir: str | Path) -> set[Path]:
    """Return the Parquet data files under a table or lake directory."""
    return set(Path(str(root_dir).removeprefix("file:")).rglob("part-*.parquet"))


def inject_failure(
    monkeypatch, target, name: str, after: bool = False, call: int = 1
) -> None:
    """Patch a function to raise `SimulatedJobFailure` on its nth call, before or after it runs."""
    original, calls = getattr(target, name), []

    def failing_wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedJobFailure

    monkeypatch.setattr(target, name, failing_wrapper)


def _sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort rows, nulls first. Doubles are rounded and compared last so float error is ignored."""
    records = list(records)
    double_mask = [
        any(isinstance(value, float) for value in column) for column in zip(*records)
    ]

    def sort_key(row: tuple) -> list:
        values = sorted(zip(double_mask, range(len(row)), row))
        return [
            () if v is None else (float(f"{v:.7g}") if is_double else v,)
            for is_double, _, v in values
        ]

    return sorted(records, key=sort_key)
