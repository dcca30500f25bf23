"""RGBA colours as `array<int>` columns, with each channel ranging from 0 to 255."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, floor, least, lit, rint, try_divide

from gammatlas.functions.numeric import ColumnOrName, as_column, clamp

Colour = tuple[int, int, int, int]

CHANNELS = ("red", "green", "blue", "alpha")

# Evenly spaced colour stops from low to high: translucent blue, cyan, green, yellow, red.
HEAT_RAMP: tuple[Colour, ...] = (
    (0, 0, 255, 96),
    (0, 255, 255, 255),
    (0, 255, 0, 255),
    (255, 255, 0, 255),
    (255, 0, 0, 255),
)


def rgba(
    red: Column | int,
    green: Column | int,
    blue: Column | int,
    alpha: Column | int = 255,
) -> Column:
    """Build a colour column from its channel values."""
    return array(*(lit(channel).cast("int") for channel in (red, green, blue, alpha)))


def interpolate_colour(
    fraction: ColumnOrName, ramp: Sequence[Colour] = HEAT_RAMP
) -> Column:
    """Linearly interpolate the colour at `fraction` (0 to 1) along `ramp`."""
    position = clamp(fraction, 0.0, 1.0) * (len(ramp) - 1)
    stop = least(floor(position), lit(len(ramp) - 2)).cast("int")

    def interpolate(values: Column) -> Column:
        return rint(
            values[stop] + (values[stop + 1] - values[stop]) * (position - stop)
        )

    return rgba(*(interpolate(lit(list(values))) for values in zip(*ramp)))


def composite_source_over(source: ColumnOrName, backdrop: ColumnOrName) -> Column:
    """Composite `source` over `backdrop` (Porter and Duff, 1984), treating null as transparent."""
    source, backdrop = (
        coalesce(as_column(colour), rgba(0, 0, 0, 0)) for colour in (source, backdrop)
    )
    backdrop_weight = backdrop[3] * (1 - source[3] / 255)
    alpha = source[3] + backdrop_weight
    blended = (
        try_divide(
            source[channel] * source[3] + backdrop[channel] * backdrop_weight, alpha
        )
        for channel in range(3)
    )
    return rgba(*(rint(coalesce(value, lit(0.0))) for value in blended), rint(alpha))
