"""Tests for column expressions and geometry types, using small cases with known results."""

import math
import random
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from gammatlas import presets
from gammatlas.functions import clock
from gammatlas.functions.colours import (
    HEAT_RAMP,
    interpolate_colour,
    rgba,
    composite_source_over,
)
from gammatlas.functions.numeric import double_array, round_coordinate, to_double
from gammatlas.geometry import Canvas, Grid, Lattice, Plane
from tests.brute_force import round_as_printed


@pytest.fixture
def evaluate(spark):
    return lambda *columns: tuple(spark.range(1).select(*columns).first())


@pytest.mark.parametrize("places", [4, 5])
def test_round_coordinate_matches_decimal_rounding_at_and_near_midpoints(spark, places):
    rng = random.Random(places)
    decimals = [round(rng.uniform(-180, 180), places + 1) for _ in range(5000)]
    decimals += [40.111475, -88.227655, 0.0, 5e-6, -5e-6, 5e-5, 180.0]
    values = [
        math.nextafter(value, towards)
        for value in decimals
        for towards in (-999, value, 999)
    ]
    df = spark.createDataFrame(zip(values), "x double").select(
        "x", round_coordinate("x", places)
    )
    assert all(
        rounded == round_as_printed(value, places) for value, rounded in df.collect()
    )


def test_time_labels_use_utc_unless_time_zone_is_given(evaluate):
    epoch_s = lit(1457676000)
    day = clock.utc_day(epoch_s)
    kolkata_time = clock.time_of_day(epoch_s, "Asia/Kolkata")
    labels = day, clock.format_day_label(day), clock.time_of_day(epoch_s), kolkata_time
    assert evaluate(*labels) == (
        date(2016, 3, 11),
        "11-03-2016 ",
        "06:00:00",
        "11:30:00",
    )


def test_local_hours_follow_daylight_saving(evaluate):
    local_epochs = (
        clock.to_local_epoch(lit(epoch_s), "America/Chicago")
        for epoch_s in (1457676000, 1458432000)
    )
    assert evaluate(*map(clock.hour_of_day, local_epochs)) == (0, 19)


def test_nanoseconds_are_truncated_without_precision_loss(evaluate):
    epoch_ns = lit(1457676000999999999)
    assert evaluate(
        clock.to_epoch_seconds(epoch_ns), clock.infer_time_unit(epoch_ns)
    ) == (1457676000, "ns")


def test_to_double_raises_on_non_numeric_text_only_when_strict(evaluate):
    assert evaluate(to_double(lit("4.5")), to_double(lit("n/a"), strict=False)) == (
        4.5,
        None,
    )
    with pytest.raises(SparkRuntimeException, match="not a number: n/a"):
        evaluate(to_double(lit("n/a")))


def test_double_array_preserves_full_precision(evaluate):
    values = [0.1, -1 / 3, 5e-324, 1.7e308, 2]
    assert evaluate(double_array(values)) == (values,)


def test_colour_ramp_matches_stops_and_interpolates_between_them(evaluate):
    colours = evaluate(
        *(
            interpolate_colour(lit(fraction))
            for fraction in (0, 0.25, 0.5, 0.75, 1, 0.95)
        )
    )
    assert colours == (*map(list, HEAT_RAMP), [255, 51, 0, 255])


def test_composite_source_over_blends_by_alpha(evaluate):
    blue = rgba(0, 0, 255)
    transparent = lit(None).cast("array<int>")
    foregrounds = rgba(255, 0, 0), rgba(255, 0, 0, 51), transparent
    blended = evaluate(
        *(composite_source_over(foreground, blue) for foreground in foregrounds),
        composite_source_over(transparent, transparent)
    )
    assert blended == (
        [255, 0, 0, 255],
        [51, 0, 204, 255],
        [0, 0, 255, 255],
        [0, 0, 0, 0],
    )


def test_grid_cell_indices_use_double_arithmetic_and_can_be_negative(evaluate):
    grid = Grid(presets.CENTRAL_LAWN, 0.0005)
    assert evaluate(*grid.cell(lit(40.111971), lit(-88.227152)).values()) == (0, 1)
    assert evaluate(*grid.cell(lit(40.11147), lit(-88.2277)).values()) == (-1, -1)
    assert presets.COARSE_GRID.shape == (15, 16)


def test_mainland_canvas_projects_campus_to_expected_pixel(evaluate):
    canvas = Canvas(presets.MAINLAND, 1000, 600)
    assert evaluate(canvas.px(lit(-88.227)), canvas.py(lit(40.112))) == (620, 236)


def test_lattices_include_upper_bounds_and_have_exact_decimals(spark):
    central_lattice = Lattice.over(presets.CENTRAL_SITES, 0.0005)
    full_lattice = presets.lattice_for(presets.MAPPED_AREA, presets.MAP_STEP)
    lattices = (
        full_lattice,
        Lattice.over(presets.SOUTH_WEST_SITES, 0.001),
        central_lattice,
    )
    assert [(lattice.rows, lattice.columns) for lattice in lattices] == [
        (75, 66),
        (3, 3),
        (10, 10),
    ]
    assert max(central_lattice.sites(spark).collect()) == (9, 9, 40.11438, -88.22425)
    assert max(central_lattice.diagonal(spark).collect()) == (9, 40.11438, -88.22425)


def test_campus_plane_matches_tangent_plane_at_origin():
    plane = Plane.at(presets.MAP_ORIGIN[0])
    assert Plane(round(plane.lat_m), round(plane.lon_m)) == presets.CAMPUS_PLANE
