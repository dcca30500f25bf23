"""Default areas, periods and resolutions of the campus study, used by the built-in jobs."""

from gammatlas.functions.clock import MIN_EPOCH_S, MAX_EPOCH_S
from gammatlas.geometry import Box, Grid, Lattice, Mesh, Period, Plane, Tiling
from gammatlas.operators.kriging.model import Spherical

# Bounding boxes of the study areas, as (south, north, west, east) in degrees.
CAMPUS = Box(40.109028, 40.116430, -88.230338, -88.222401)
WEST_CAMPUS = Box(40.109028, 40.116430, -88.230338, -88.223750)
MAPPED_AREA = Box(40.10902, 40.116430, -88.23033, -88.223750)
SOUTH_WEST_TILE = Box(40.10902, 40.111495, -88.23033, -88.228137)
CENTRAL_LAWN = Box(40.111471, 40.112206, -88.227652, -88.226517)
EXERCISE_AREA = Box(40.109630, 40.112900, -88.229000, -88.223800)
MAINLAND = Box(24.863836, 50.0, -126.790180, -64.630926)

# Study periods in 2016, in Unix seconds. 11 March is a local-time day; 20 March is a UTC day.
MARCH_11 = Period(1457676000, 1457762400)
MARCH_20 = Period(1458432000, 1458518399)
JANUARY_TO_APRIL = Period(1451606400, 1462060800)

# The full range of valid timestamps.
ALL_TIME = Period(MIN_EPOCH_S - 1, MAX_EPOCH_S)

CAMPUS_TIME_ZONE = "America/Chicago"

# Readings at or above this threshold, in counts per second, are not treated as background.
BACKGROUND_CAP = 91

# Metres per degree of latitude and longitude on campus, and the origin of local coordinates.
CAMPUS_PLANE = Plane(111195.0, 85044.0)
MAP_ORIGIN = (40.109028, -88.23033)

# Heat map grids with cell sizes of about 50, 10 and 2 metres.
COARSE_GRID = Grid(CAMPUS, 0.0005)
FINE_GRID = Grid(CAMPUS, 0.0001)
DETAIL_GRID = Grid(CAMPUS, 0.00002)

METRE_MESH = Mesh(5, CAMPUS_PLANE)
TEN_METRE_MESH = Mesh(4, CAMPUS_PLANE)

# Latitude and longitude boundaries that split the mapped area into 3x3 tiles.
NINE_TILES = Tiling(
    (40.109028, 40.111495, 40.113962, 40.116430),
    (-88.230330, -88.228137, -88.225944, -88.223751),
)

# Width of a tile's overlap with its neighbours, in degrees.
TILE_HALO = 0.0005

# Bounds of the prediction sites for the mapped area, its south-west tile and the central campus.
MAP_SITES = Box(40.109028, 40.116430, -88.23033, -88.223750)
SOUTH_WEST_SITES = Box(40.109028, 40.111495, -88.23033, -88.228137)
CENTRAL_SITES = Box(40.109880, 40.114380, -88.228750, -88.224250)
MAP_STEP = 0.0001

# Default semivariogram model for jobs that do not fit one, and the kriging search radius.
STANDARD_MODEL = Spherical(nugget=1.0, psill=4.0, range_m=30.0)
NEIGHBOURHOOD_M = 50

SAMPLING_SEED = 1234


def plane_for(area: Box) -> Plane:
    """Return a planar projection for `area`, reusing the campus one near the campus latitude."""
    mid_lat = (area.south + area.north) / 2
    return CAMPUS_PLANE if abs(mid_lat - MAP_ORIGIN[0]) < 0.1 else Plane.at(mid_lat)


def lattice_for(area: Box, step: float, mapped_area_bounds: Box = MAP_SITES) -> Lattice:
    """Return a lattice of prediction sites spaced `step` degrees apart over `area`.

    For `MAPPED_AREA`, the lattice covers `mapped_area_bounds` instead.
    """
    return Lattice.over(mapped_area_bounds if area == MAPPED_AREA else area, step)
