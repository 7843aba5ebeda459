"""Boroughs and labels for zone ids."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder boroughs by inclusive zone id range, with a default for all other ids.
# These are not real geography; the real boroughs come from a zone lookup table.
BOROUGH_RANGES = {
    "Manhattan": (1, 50),
    "Brooklyn": (51, 100),
    "Queens": (101, 150),
    "Bronx": (151, 200),
}
OTHER_BOROUGH = "Staten Island"

# Fallback for zones that have no borough in the zone lookup table.
UNKNOWN_BOROUGH = "Unknown"


def placeholder_borough(
    zone_col: str, ranges: Mapping[str, tuple[int, int]] = BOROUGH_RANGES
) -> Column:
    """Map a zone id to a borough by range. Unmatched and null ids map to `OTHER_BOROUGH`."""
    zone_id = F.col(zone_col)
    matches = (
        F.when(zone_id.between(*bounds), borough) for borough, bounds in ranges.items()
    )
    return F.coalesce(*matches, F.lit(OTHER_BOROUGH))


def zone_label(zone_col: str) -> Column:
    """Return a label such as 'Zone 42', or null for a null id."""
    return F.expr(f"'Zone ' || string({zone_col})")
