"""Parser for the live feed, where each message payload is one trip encoded as a JSON object."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.schema import TRIP_COLUMNS, to_ddl, quoted

# A redelivered message is an exact duplicate of the original row.
MESSAGE_COLUMNS = {
    "message_id": "bigint",
    "published_at": "timestamp_ntz",
    "sender_id": "bigint",
    "payload": "string",
}

_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark coerces any JSON value to a string and accepts many timestamp formats, so these two
# types are parsed as more permissive types first and validated afterwards.
_PARSE_TYPE_OVERRIDES = {"timestamp_ntz": "string", "string": "variant"}
_END_SENTINEL = "end_of_payload"


def parse_messages(
    messages_df: DataFrame, columns: Iterable[str] = TRIP_COLUMNS
) -> DataFrame:
    """Parse a batch or stream of messages, adding `is_malformed` and the declared columns.

    A payload is malformed unless it is exactly one JSON object, and malformed payloads yield
    null in every parsed column. In a well-formed payload, a missing or mistyped field becomes
    null without affecting the others, and extra keys are ignored. Pass only the required
    `columns` to speed up parsing.
    """
    target_types = {name: TRIP_COLUMNS[name] for name in columns}
    parse_types = {
        name: _PARSE_TYPE_OVERRIDES.get(dtype, dtype)
        for name, dtype in target_types.items()
    }
    json_schema = f"array<struct<{to_ddl({**parse_types, _END_SENTINEL: 'string'})}>>"

    # from_json ignores trailing content after the first value. To detect it, wrap the payload in
    # an array ending in a sentinel object, which comes second only if the payload is exactly one
    # value. The sentinel contains the payload's digest so that a payload cannot spoof it.
    digest = "sha2(payload, 256)"
    wrapped_payload = F.expr(
        f"""'[' || payload || ',{{"{_END_SENTINEL}":"' || {digest} || '"}}]'"""
    )
    is_single_value = (
        f"array_size(items) = 2 AND get(items, 1).{_END_SENTINEL} = {digest}"
    )
    items = F.from_json(wrapped_payload, json_schema, _STRICT_JSON_OPTIONS)

    # Using explode prevents the optimizer from inlining from_json into every downstream filter.
    parsed_df = messages_df.select(
        "*", F.explode(F.array(items)).alias("items")
    ).withColumn("trip", F.expr(f"if({is_single_value}, get(items, 0), null)"))
    exprs = (
        f"{_validated_value_sql(f'trip.{name}', dtype)} AS {name}"
        for name, dtype in target_types.items()
    )
    envelope_columns = map(quoted, messages_df.columns)
    return parsed_df.selectExpr(
        *envelope_columns, "trip IS NULL AS is_malformed", *exprs
    )


def _validated_value_sql(expr: str, dtype: str) -> str:
    if dtype == "timestamp_ntz":
        return f"if({expr} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({expr} AS {dtype}), null)"
    if dtype == "string":
        return f"if(schema_of_variant({expr}) = 'STRING', string({expr}), null)"
    return expr
