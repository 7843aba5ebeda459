"""Tests for imputing missing or invalid values in paid trips from valid trips on the same route."""

from tests.support import NAN, assert_same_rows, at, create_df, rows, trip
from tripmart.plans import repair
from tripmart.schema import DROPOFF


def test_imputes_lower_medians_and_preserves_original_values(spark, database):
    donor_values = ((1.0, 900), (2.0, 60), (3.0, 120.5), (50.0, 300))
    donors = [
        trip(seconds=seconds, trip_distance=miles) for miles, seconds in donor_values
    ]
    repairable = [trip(trip_distance=0.0), trip(seconds=-60, trip_distance=0.1)]
    repairable += [trip(trip_distance=NAN) | {DROPOFF: None}] * 2
    unrepairable = [trip(trip_distance=0.0, dolocationid=zone) for zone in (None, 99)]
    valid_without_route = trip(dolocationid=None)
    ineligible = [trip(total_amount=0.0), trip(fare_amount=NAN), trip(None)]
    trips_df = create_df(
        spark, [*donors, *repairable, *unrepairable, valid_without_route, *ineligible]
    )
    repair.repair_trips(database, trips_df.union(trips_df))
    repair.repair_trips(database, trips_df)

    repaired_df = database.read(repair.REPAIRED_TRIPS)
    imputed_df = repaired_df.filter("distance_estimated OR dropoff_estimated")
    imputed_dropoff = at("2023-01-05 08:02:00.500000")
    assert_same_rows(
        rows(
            imputed_df,
            "trip_distance",
            "recorded_distance",
            DROPOFF,
            "recorded_dropoff",
        ),
        [
            (2.0, 0.0, at("2023-01-05 08:10"), None),
            (0.1, None, imputed_dropoff, at("2023-01-05 07:59")),
        ]
        + [(2.0, None, imputed_dropoff, None)] * 2,
    )
    assert repaired_df.count() == len(donors) + len(repairable) + 1
    quarantined = rows(
        database.read(repair.UNREPAIRED_TRIPS), "dolocationid", "problem"
    )
    assert quarantined == [(None, "no_route"), (99, "no_donors")]
