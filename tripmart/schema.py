"""The declared trip schema, and helpers that conform input with schema drift to it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    FractionalType,
    StructField,
    TimestampType,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
PICKUP_ZONE = "pulocationid"
DROPOFF_ZONE = "dolocationid"

# The 18 declared columns of a trip, in the order of the published files.
TRIP_COLUMNS = {
    "vendorid": "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    PICKUP_ZONE: "bigint",
    DROPOFF_ZONE: "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
}

# The declared charge columns that make up the billed total.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
)

# The source has no trip ID. This natural key identifies a trip in corrections and reconciliation.
TRIP_KEY = ("vendorid", PICKUP, PICKUP_ZONE, DROPOFF_ZONE)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())


def quoted(name: str) -> str:
    """Quote a Spark SQL identifier with backticks, escaping any that it contains."""
    return "`" + name.replace("`", "``") + "`"


def conform(df: DataFrame, columns: Mapping[str, str] = TRIP_COLUMNS) -> DataFrame:
    """Rename and cast columns to match the declared schema, and replace every NaN with null.

    Names are matched case-insensitively. A value that does not fit its declared type, such as
    1.5 passengers, becomes null instead of failing the load. Undeclared columns are preserved.
    """
    names = (name.lower() if name.lower() in columns else name for name in df.columns)
    exprs = (conform_column_sql(field, columns) for field in df.schema)
    return df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for expr, name in zip(exprs, names))
    )


def declared(
    df: DataFrame, *extra_columns: str, columns: Mapping[str, str] = TRIP_COLUMNS
) -> DataFrame:
    """Select `extra_columns`, then the conformed declared columns, with null for missing ones."""
    df = conform(df, columns)
    input_columns = set(df.columns)
    exprs = (
        name if name in input_columns else f"CAST(null AS {dtype}) AS {name}"
        for name, dtype in columns.items()
    )
    return df.selectExpr(*map(quoted, extra_columns), *exprs)


def nan_to_null_sql(field: StructField) -> str:
    """Return a SQL expression that replaces NaN with null in a column."""
    name = quoted(field.name)
    return (
        f"nanvl({name}, null)"
        if isinstance(field.dataType, (DoubleType, FloatType))
        else name
    )


def conform_column_sql(
    field: StructField, columns: Mapping[str, str] = TRIP_COLUMNS
) -> str:
    """Return the SQL expression that `conform` applies to a column."""
    expr = nan_to_null_sql(field)
    actual_type = field.dataType
    expected_type = columns.get(field.name.lower())
    if expected_type in (None, actual_type.simpleString()):
        return expr
    cast_expr = f"try_cast({expr} AS {expected_type})"
    if expected_type == "bigint" and isinstance(actual_type, FractionalType):
        # A plain cast would truncate fractions and clamp 2**63 to the maximum bigint.
        return f"if({expr} % 1 = 0 AND {expr} < {2**63}, {cast_expr}, null)"
    if expected_type == "timestamp_ntz" and isinstance(actual_type, TimestampType):
        # Convert the instant to UTC wall-clock time, regardless of the session time zone.
        return (
            f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * unix_micros({expr})"
        )
    return cast_expr
