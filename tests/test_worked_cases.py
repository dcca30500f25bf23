"""Boundary-condition tests for jobs, with hand-computed expected results."""

from gammatlas.cli import JOBS
from tests.support import NOON_EPOCH_S, Reading


def test_zone_assignment_excludes_readings_on_polygon_boundary(spark, tables):
    vertices = [(0, 0), (0, 4), (4, 4), (2, 2), (4, 0)]
    zone = 1, "notched", [{"lat": lat, "lon": lon} for lat, lon in vertices]
    inside = [(1, 2), (2, 1), (2, 3), (3, 0.5)]
    excluded = [*vertices, (0, 2), (2, 0), (2, 4), (3, 1), (3, 3), (3, 2), (2, -1)]
    folder = tables(
        survey_zones=[zone],
        readings=[Reading("A", *point) for point in inside + excluded],
    )
    assert (
        sorted(JOBS["zone_assignment"](spark, folder).select("lat", "lon").collect())
        == inside
    )


def test_baseline_window_covers_previous_sixty_seconds_and_excludes_current_second(
    spark, tables
):
    def build_track(detector: str, max_age_s: int) -> list[Reading]:
        history = [
            Reading(detector, epoch_s=NOON_EPOCH_S - age_s)
            for age_s in [*range(10), max_age_s]
        ]
        return [
            *history,
            Reading(detector, gamma_cps=58),
            Reading(detector, gamma_cps=59),
        ]

    folder = tables(readings=build_track("in time", 60) + build_track("too early", 61))
    (alarm,) = JOBS["rolling_baseline_alarms"](spark, folder).collect()
    assert (alarm.detector_id, *alarm[4:]) == ("in time", 59, 10, 40)


def test_sigma_clipping_iterates_until_no_reading_exceeds_threshold(spark, tables):
    counts_by_lat = {
        40.110: [10, 10, 10, 34],
        40.112: [12, 12, 12, 28],
        40.114: [10, 10, 10, 34, 900],
    }
    readings = [
        Reading(lat=lat, gamma_cps=n)
        for lat, counts in counts_by_lat.items()
        for n in counts
    ]
    clipped = sorted(
        JOBS["sigma_clipped_background"](spark, tables(readings=readings)).collect()
    )
    assert [row[2:] for row in clipped] == [(4, 3, 10, 1), (4, 4, 16, 0), (5, 3, 10, 2)]
