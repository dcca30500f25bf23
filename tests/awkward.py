"""Small test tables covering edge cases. All values and corrupt lines are synthetic."""

import random
from datetime import date, datetime, timedelta
from math import inf, nan

from tests.support import NOON_EPOCH_S, Reading

MARCH_20_EPOCH_S = 1458470000


def build_edge_case_tables() -> dict[str, list]:
    rng = random.Random(7)
    readings = _generate_readings(rng)
    return {
        "readings": readings,
        "spectral_readings": _generate_spectral_readings(rng),
        "upload_lines": _generate_upload_lines(readings),
        "map_points": _generate_map_points(rng),
        "map_boxes": _generate_map_boxes(rng),
        "target_sites": _generate_target_sites(rng, readings),
        "survey_zones": _generate_zones(),
        "daily_weather": _generate_weather(),
        "source_trials": _generate_trials(),
    }


def _generate_readings(rng: random.Random) -> list[Reading]:
    def sample_reading(
        lat: float, lon: float, stddev_deg: float, start_s: int, counts
    ) -> Reading:
        return Reading(
            rng.choice(["A", "A", "A", "B", "a", " A", "", None, "É", "𝒜", "ｚ"]),
            round(rng.gauss(lat, stddev_deg), 6),
            round(rng.gauss(lon, stddev_deg), 6),
            rng.choice(counts),
            rng.choice([0] * 12 + [1, None, -1]),
            start_s + rng.randrange(900),
        )

    background_counts = range(25, 60)
    midnight = NOON_EPOCH_S + 43200
    rows = [
        sample_reading(40.1118, -88.2271, 0.0003, NOON_EPOCH_S, background_counts)
        for _ in range(500)
    ]
    rows += [
        sample_reading(40.1115, -88.2281, 0.0002, midnight - 450, background_counts)
        for _ in range(400)
    ]
    rows += [
        sample_reading(40.1100, -88.2293, 0.0002, MARCH_20_EPOCH_S, background_counts)
        for _ in range(120)
    ]
    rows += [
        sample_reading(
            40.1118, -88.2271, 0.0003, NOON_EPOCH_S - 9 * 86400, background_counts
        )
        for _ in range(300)
    ]
    rows += [
        sample_reading(40.1119, -88.2270, 0.00005, NOON_EPOCH_S, range(80, 300))
        for _ in range(70)
    ]
    rows += [
        sample_reading(40.1135, -88.2250, 0.0004, midnight - 450, range(91, 400))
        for _ in range(40)
    ]
    rows += [
        Reading("B", 40.1120, -88.2273, 500, 4, NOON_EPOCH_S + 86400 * 3 + s)
        for s in range(6)
    ]
    rows += [Reading("A", 40.111900, -88.227100, 44, 0, NOON_EPOCH_S + 30)] * 700

    lats = [
        None,
        nan,
        inf,
        -inf,
        0.0,
        90.0,
        91.0,
        -1e300,
        40.109028,
        40.11643,
        40.111474,
    ]
    lats += [
        40.111475,
        40.112205,
        40.111495,
        40.111995,
        40.110995,
        40.108528,
        40.10963,
        40.11125,
    ]
    lons = [
        None,
        nan,
        inf,
        0.0,
        -180.0,
        1e300,
        -88.230338,
        -88.222401,
        -88.227655,
        -88.228137,
    ]
    times = [
        None,
        0,
        -5,
        10**9 - 1,
        10**9,
        2 * 10**9 - 1,
        2 * 10**9,
        2**63 - 1,
        -(2**63) + 1,
    ]
    times += [
        1457676000,
        1457762400,
        NOON_EPOCH_S * 10**3 + 999,
        NOON_EPOCH_S * 10**6,
        NOON_EPOCH_S * 10**9 + 999999999,
    ]
    rows += [Reading(lat=lat) for lat in lats] + [Reading(lon=lon) for lon in lons]
    rows += [Reading(gamma_cps=n, epoch_s=time) for time in times for n in (41, 200)]
    rows += [Reading(gamma_cps=count) for count in (None, 0, -999, 1, 90, 91, -(2**31))]
    rows += [Reading("C", 0.0, 0.0, 2**31 - 1, 2**31 - 1)] * 2 + [
        Reading(*[None] * 6)
    ] * 2
    rows += [
        Reading(lat=40.111828, lon=-88.22713, gamma_cps=count) for count in (30, 50, 50)
    ]
    rng.shuffle(rows)
    return rows


def _generate_spectral_readings(rng: random.Random) -> list[tuple]:
    def sample_record(detector: str | None, count: int, mean_channel: int) -> tuple:
        spectrum = [0] * 4097
        for _ in range(count):
            spectrum[min(int(rng.expovariate(1 / mean_channel)), 4096)] += 1
        return (*Reading(detector, gamma_cps=count), spectrum)

    rows = [
        sample_record(name, rng.randrange(25, 91), 900)
        for name in ["A", "a", None] * 14
    ]
    rows += [sample_record("B", count, 2500) for count in (91, 300, 800)]
    invalid_spectra = [
        None,
        [],
        [1] * 100,
        [1] * 4098,
        [None] + [1] * 4096,
        [0] * 4096 + [-1],
    ]
    rows += [
        (*Reading(detector), spectrum)
        for spectrum in invalid_spectra
        for detector in "AC"
    ]
    rows += [(*Reading(gamma_cps=count), [0] * 4097) for count in (None, 0, 40)]
    return (
        rows + rows[:2] + [(*Reading("D", gamma_cps=2**31 - 1), [2**31 - 1] * 4097)] * 2
    )


def _generate_upload_lines(readings: list[Reading]) -> list[tuple]:
    def to_csv_line(reading: Reading) -> str:
        return ",".join("" if value is None else str(value) for value in reading)

    valid_line = f"A,40.1119,-88.2271,120,0,{NOON_EPOCH_S + 30}"
    channels = ",0" * 4095
    raw_lines = [to_csv_line(reading) for reading in readings[:60]] + [
        valid_line,
        f" A , 40.1118 ,-88.227 , 007 , , {NOON_EPOCH_S + 1} ",
        f"N,40.116,-88.223,999999999,-0,{NOON_EPOCH_S}",
        f"N,999,-999.5,-3,1,{NOON_EPOCH_S + 86400}",
        f"{valid_line},3{channels}, 12 ",
        f"{valid_line},0{channels},0",
        f"{valid_line},999999999{channels.replace('0', '999999999')},1",
        "",
        " ",
        ",,,,,",
        f"{valid_line},",
        f"{valid_line}\n",
        f"{valid_line}\t",
        f"{valid_line}{valid_line}",
        "GPS lost, retrying",
        f"A,NaN,-88.2,40,0,{NOON_EPOCH_S}",
        f"A,40.1°,−88.2,40,0,{NOON_EPOCH_S}",
        f"A,40.,-88.2,4e1,0,{NOON_EPOCH_S}",
        f"A,40.1,-88.2,٤٠,0,{NOON_EPOCH_S}",
        f"A,40.1,-88.2,2147483648,-9223372036854775808,{NOON_EPOCH_S}",
        f"A,40.1,-88.2,40.5,9223372036854775808,{NOON_EPOCH_S}",
        f"A,40.1,-88.2,+40,n/a,{NOON_EPOCH_S}",
        f"A,40.1,-88.2,40,0,{NOON_EPOCH_S}000",
        f"A,40.1,-88.2,40,0,,1{channels},x",
        f"{valid_line},1{channels}",
        f"{valid_line},1{channels},",
        f"{valid_line},-1{channels},1",
        f"{valid_line},1 1{channels},1",
        f"{valid_line},1{channels},1234567890",
        f"{valid_line},1{channels},1,1",
    ]
    arrival_time = datetime(2016, 3, 12)
    rows = [
        ("b.csv", line_no, arrival_time, line)
        for line_no, line in enumerate(raw_lines, 1)
    ]
    rows += [
        (
            "a.csv",
            1,
            arrival_time + timedelta(days=2),
            valid_line.replace("40.1119", "40.1117"),
        )
    ]
    corrected_line = raw_lines[61].replace("7 ", "8")
    return rows + [
        ("c.csv", 1, arrival_time, valid_line),
        ("c.csv", 2, arrival_time, corrected_line),
    ]


def _generate_map_points(rng: random.Random) -> list[tuple]:
    clustered = [
        (round(rng.gauss(-88, 0.5), 1), round(rng.gauss(40, 0.5), 1))
        for _ in range(400)
    ]
    boundary = [
        (x, y) for x in (-126.79018, -64.630926, -64.6) for y in (24.863836, 50.0, 50.1)
    ]
    invalid = [
        (None, 40.0),
        (-88.0, nan),
        (inf, 40.0),
        (0.0, 0.0),
        (-0.0, 0.0),
        (1e300, -1e300),
    ]
    return clustered + boundary + invalid + [(-88.227, 40.112)] * 200


def _generate_map_boxes(rng: random.Random) -> list[tuple]:
    def sample_corner() -> tuple:
        return round(rng.gauss(-88, 0.6), 1), round(rng.gauss(40, 0.6), 1)

    clustered = [(*sample_corner(), *sample_corner()) for _ in range(120)]
    boundary = [
        (-127.5, 49.5, -126.0, 51.0),
        (-64.630926, 24.863836, -60.0, 20.0),
        (0.0, 0.0, 1.0, 1.0),
    ]
    invalid = [
        (None, 40.0, -88.0, 41.0),
        (nan, 40.0, -88.0, 41.0),
        (-inf, 40.0, inf, 41.0),
    ]
    edge_cases = [
        (-88.227, 40.112, -88.227, 40.112),
        (-1e300, 30.0, 1e300, 30.1),
        (-1.0, -1.0, 1.0, 1.0),
    ]
    return clustered + clustered[:5] + boundary + invalid + edge_cases


def _generate_target_sites(rng: random.Random, readings: list[Reading]) -> list[tuple]:
    nearby = [
        (rng.gauss(40.1117, 0.0005), rng.gauss(-88.2275, 0.0008)) for _ in range(60)
    ]
    on_readings = [(reading.lat, reading.lon) for reading in readings[:10]]
    edge_cases = [
        (None, -88.227),
        (40.112, nan),
        (inf, inf),
        (1e300, 0.0),
        (0.0, 0.0),
        (41.9, -87.6),
    ]
    on_samples = [(40.1119, -88.2271), (40.1119, -88.2271), (40.11185, -88.22715)]
    return [
        (i, *site)
        for i, site in enumerate(nearby + on_readings + edge_cases + on_samples)
    ]


def _generate_zones() -> list[tuple]:
    square = [
        (40.1115, -88.2275),
        (40.1115, -88.227),
        (40.112, -88.227),
        (40.112, -88.2275),
    ]
    concave = [
        (40.111, -88.229),
        (40.1119, -88.2278),
        (40.111, -88.226),
        (40.1126, -88.2272),
    ]
    rings = [
        square,
        square[::-1] + square[-1:],
        square + square,
        [square[0], square[2], square[1], square[3]],
        concave,
        [(40.1119, -88.2271), (40.1125, -88.2265), (40.1125, -88.2277)],
        [(-80.0, -170.0), (-80.0, 170.0), (500.0, 0.0)],
        [(40.0, -88.4), (40.0, -88.0), (40.3, -88.2)],
        [(10.0, 10.0), (10.0, 10.001), (10.001, 10.0)],
        [square[0]] * 3,
        square[:2],
        square + [None],
        square + [(None, -88.0)],
        square + [(nan, -88.0)],
        [],
        None,
    ]
    return [
        (i, ["Lawn", "Lawn ", None, "Café, rear"][i % 4], ring)
        for i, ring in enumerate(rings)
    ]


def _generate_weather() -> list[tuple]:
    labels_by_day = {
        11: ["Rain", " CLEAR ", None, ""],
        12: ["  ", None],
        20: ["Snow"] * 2,
        2: ["clear"],
    }
    march_rows = [
        (date(2016, 3, day), label)
        for day, labels in labels_by_day.items()
        for label in labels
    ]
    return march_rows + [(date(1970, 1, 1), "Rain"), (date(2016, 3, 14), "Unknown")]


def _generate_trials() -> list[tuple]:
    bounds = [
        (40.1116, 40.1122, -88.2274, -88.2267, NOON_EPOCH_S - 60, NOON_EPOCH_S + 900),
        (40.1119, 40.1124, -88.2271, -88.2262, NOON_EPOCH_S + 30, NOON_EPOCH_S + 500),
        (
            40.1097,
            40.1103,
            -88.2296,
            -88.2290,
            MARCH_20_EPOCH_S,
            MARCH_20_EPOCH_S + 900,
        ),
        (40.1150, 40.1155, -88.2296, -88.2290, NOON_EPOCH_S, NOON_EPOCH_S + 900),
        (40.113, 40.2, -88.3, -88.0, 0, 2**62),
        (40.1116, 40.1122, -88.2274, -88.2267, NOON_EPOCH_S, None),
        (40.1116, nan, -88.2274, -88.2267, NOON_EPOCH_S, NOON_EPOCH_S + 900),
        (None, 40.1122, nan, -88.2267, NOON_EPOCH_S, NOON_EPOCH_S + 900),
        (40.1122, 40.1116, -88.2274, -88.2267, NOON_EPOCH_S, NOON_EPOCH_S + 900),
    ]
    return [(i, *trial) for i, trial in enumerate(bounds)]
