"""Surrogate key (trip id) generation for the fact table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions import wallclock
from tripmart.functions.fingerprint import fingerprint
from tripmart.schema import DROPOFF_ZONE, PICKUP, PICKUP_ZONE


def trip_id_text() -> Column:
    """The text behind a trip id, such as '12023-01-01 00:00:50+00150'; null if a part is null.

    Vendor, pickup and both zones follow each other without a separator, so routes (1, 23) and
    (12, 3) spell the same text. Stored ids depend on this spelling, and the key checks report
    the collisions that it causes.
    """
    return F.expr(
        f"string(vendorid) || string({PICKUP}) || '+00'"
        f" || string({PICKUP_ZONE}) || string({DROPOFF_ZONE})"
    )


def trip_id() -> Column:
    """Concatenate the pickup (yyyyMMddHHmmss), '_' and the signed fingerprint of `trip_id_text`."""
    digest = fingerprint(trip_id_text()).cast("string")
    return F.concat(wallclock.second_key(PICKUP), F.lit("_"), digest)
