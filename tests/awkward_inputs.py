"""Generator for a small dataset dense with edge cases. All rows, including the corrupt ones, are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np

from tests.builders import (
    HOUR,
    START,
    archive,
    make_observation_line,
    make_report,
    make_scan_name,
    make_file_row,
    make_tiles,
    write_inputs,
)

_WIND_VALUES = (
    *(
        0,
        33,
        34,
        63,
        64,
        82,
        83,
        95,
        96,
        112,
        113,
        136,
        137,
        -98,
        -99,
        -999,
        2147483647,
        2147483648,
    ),
    *(
        "",
        "+65",
        "065",
        "63.7",
        "-98.9",
        ".5",
        ".",
        "5.",
        "1.2.3",
        "1e2",
        "N/A",
        "\t70\t",
        "-",
        "６５",
    ),
)
_STATUS_VALUES = (
    *(
        "HU",
        "HU",
        "HU",
        "TS",
        "TS",
        "TD",
        "EX",
        "hu",
        "07",
        "T/S",
        "",
        "\tHU",
        "ALL",
        "null",
        "a=b%2F",
    ),
    *("__HIVE_DEFAULT_PARTITION__", "é", "..", "X" * 300),
)
_DATE_VALUES = (
    "20230801",
    "20230801",
    "20230802",
    "18510625",
    "20240229",
    "20230229",
    "00000101",
    "999999999",
)
_TIME_VALUES = (
    "0000",
    "0600",
    "1200",
    "0130",
    "2359",
    "2400",
    "0060",
    "600",
    "",
    "+600",
)
_POSITION_VALUES = (
    *(
        "20.0N, 60.1W",
        "0.0S, 0.0W",
        "90.0N, 180.0E",
        "5.5S, 180.0W",
        "90.1N, 10.0E",
        "020.0N, 179.9E",
    ),
    *(
        "20N, 60W",
        ", ",
        "20.0n, 60.0w",
        "-2.0N, 6.0W",
        "20.00N, 60.0W",
        "+2.0N, 6.0E",
        "20.0E, 60.0N",
    ),
)
_NON_OBSERVATION_LINES = (
    *(
        "AL012023, ANNA, 3,",
        "AL012023, Anna, 0,",
        "EP0220231,, x",
        "WP032023,",
        "al042023, LOWER, 2,",
    ),
    *("", "# comment", "20230801, 0000,  , TS", "20230801,,,HU,,,"),
    *(f" {make_observation_line()}", f"\ufeff{make_observation_line()}"),
)
_COORDINATES = (
    (90, 0),
    (-90, 10),
    (0, 0),
    (0, -180),
    (10, 20),
    (-10, -160),
    (88.5, 179.9),
    (20, 180),
)
_STORM_START_TIMES = (
    datetime(1, 1, 2),
    datetime(1969, 12, 29),
    datetime(2013, 12, 28),
    *(START,) * 4,
    datetime(2023, 11, 3),
)


def write_edge_case_inputs(output_dir: Path) -> str:
    """Write every input table to ``output_dir`` and return its path."""
    rng = random.Random(7)
    lines = _lines(rng, ("a.txt", "b c%20.txt", "é.txt"))
    reports = _random_reports(rng)
    scenes, tiles = _random_scenes_and_tiles(rng)
    files, objects = _random_stored_files(rng)
    return write_inputs(
        output_dir,
        track_lines=lines,
        track_updates=_random_revised_release(rng, lines),
        storms=[
            (
                n,
                n % 2,
                rng.choice(("AL",) * 6 + ("SH", None)),
                rng.choice((1999, 2001, 2023, None)),
                "é",
            )
            for n in range(2, 70)
        ],
        storm_reports=reports,
        sector_scenes=scenes,
        scene_tiles=tiles,
        scene_files=files,
        bucket_objects=objects,
        **_random_network_tables(rng),
    )


def _random_track_line(rng: random.Random) -> str:
    if rng.random() < 0.15:
        return rng.choice(_NON_OBSERVATION_LINES)
    field_choices = (
        _STATUS_VALUES,
        _WIND_VALUES,
        _DATE_VALUES,
        _TIME_VALUES,
        _POSITION_VALUES,
    )
    return make_observation_line(*map(rng.choice, field_choices))


def _lines(rng: random.Random, filenames) -> list[tuple]:
    """Generate track lines with sparse line numbers, so a storm's header and observations are far apart."""
    line_numbers = range(-200_000, 2_000_000)
    return [
        (name, line_no, _random_track_line(rng))
        for name in filenames
        for line_no in rng.sample(line_numbers, 250)
    ]


def _random_revised_release(rng: random.Random, lines: list[tuple]) -> list[tuple]:
    revised = [
        (name, line_no, value if rng.random() < 0.8 else _random_track_line(rng))
        for name, line_no, value in lines
        if name == "a.txt" and rng.random() < 0.9
    ]
    return [*revised, ("é.txt", 1, "# withdrawn"), *_lines(rng, ["new.txt"])]


def _random_reports(rng: random.Random) -> list[dict]:
    edge_case_values = {
        "storm_id": (None,),
        "date": (None, "", "20230231", "2023081", "00000801", "+2023081"),
        "time": (None, "2400", "12:0", "060"),
        "status": (None, "", "hu", "EX", "SS"),
        "latitude": (None, "91.0N", "20.0", " 20.0N"),
        "longitude": (None, "180.1W", "junk"),
        "max_wind_knots": (None, -99, -999, -98, 0, 201, 2147483647),
        "min_pressure_mb": (None, -999, 849, 850, 1009, 1010, 1051),
        "record_flag": ("L", "L", "l", None),
        "gale_radii": (None, {"ne": 900, "se": None, "sw": -1, "nw": 0}),
    }
    reports = []
    for storm_id in range(1, 61):
        observed_at = rng.choice(_STORM_START_TIMES)
        wind = rng.randrange(20, 90, 5)
        lat, lon = rng.choice(((15, 177), (15, 177), (-12, -178), (80, 0)))
        for _ in range(rng.choice((1, 12, 25))):
            position = (
                rng.choice(_COORDINATES)
                if rng.random() < 0.06
                else (lat, (lon + 180) % 360 - 180)
            )
            for _ in range(rng.choice((1, 1, 1, 2))):
                row = make_report(
                    len(reports),
                    storm_id,
                    observed_at,
                    *position,
                    status="HU" if wind >= 64 else "TS",
                )
                row["max_wind_knots"], row["min_pressure_mb"] = (
                    wind,
                    1010 - wind + rng.randrange(9),
                )
                row["gale_radii"] = {
                    quadrant: rng.randrange(0, 120, 30)
                    for quadrant in ("ne", "se", "sw", "nw")
                }
                row["received_at"] = (
                    observed_at + rng.choice((-24, 0, 1, 1, 1, 47, 48, 49, 4000)) * HOUR
                )
                if rng.random() < 0.2:
                    column = rng.choice(list(edge_case_values))
                    row[column] = rng.choice(edge_case_values[column])
                reports += [row] * rng.choice((1, 1, 1, 3))
            observed_at += rng.choice((6,) * 30 + (12, 18, 24 * 200)) * HOUR
            wind = max(wind + rng.choice((-10, -5, 0, 5, 10, 20)), 10)
            lat = min(lat + rng.choice((0, 0.3, 0.6)), 90)
            lon = lon + rng.choice((0, 0.5, 1.1))
    for storm_id in range(1, 6):
        for minutes in (1, 50, 90, 185, 600):
            observed_at = START + timedelta(minutes=minutes)
            reports.append(
                make_report(
                    len(reports), storm_id, observed_at, 15, 179.9, record_flag="L"
                )
            )
    rng.shuffle(reports)
    return reports


def _random_scenes_and_tiles(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    np_rng = np.random.default_rng(7)
    scenes, tiles = [], []
    for scene_id in range(160):
        scanned_at = START + rng.choice((0, 0.5, 1, 3, 6, 7, 13, 14, 21, 24)) * HOUR
        received_at = scanned_at + rng.choice((-30, 0, 1, 48, 49)) * HOUR
        band = rng.choice((13, 13, 13, 8, 2))
        if scene_id % 20:
            scenes.append(
                (
                    scene_id,
                    rng.choice((None, 99, *range(1, 9))),
                    band,
                    scanned_at,
                    received_at,
                )
            )
        cells = np_rng.choice(
            [205, 214.5, 220, 234.5, 235, 260, 261, 290.25, 291], (32, 32)
        )
        cells = cells / 256 - 0.9 if band == 2 else cells
        missing_mask = np_rng.random(cells.shape) < rng.choice((0, 0.1, 0.1, 1))
        cells[missing_mask] = np_rng.choice(
            [np.nan, np.inf, -np.inf], missing_mask.sum()
        )
        start_tile_row = rng.choice((18, 18, 18, 0, 44))
        start_tile_col = rng.choice((89, 89, 0))
        for *key, cmi in make_tiles(scene_id, cells, start_tile_row, start_tile_col):
            cmi = rng.choice(
                (*[cmi.tolist()] * 8, [None, *cmi[1:]], None, [], cmi[:255].tolist())
            )
            tiles += [(*key, cmi)] * rng.choice((0, 1, 1, 1, 1, 3))
    return scenes, tiles


def _random_scene_content(rng: random.Random) -> bytes:
    cells = np.array(
        [rng.choices((-2, -1, 100, 101, 102, 104), k=4) for _ in range(3)], np.int16
    )
    valid_content = archive(
        CMI=cells, _FillValue=np.int16(-1), scale_factor=0.125, add_offset=150.0
    )
    return rng.choice(
        (
            *(valid_content,) * 8,
            archive(CMI=cells, DQF=cells % 2, _Unsigned=True),
            archive(
                CMI=np.where(cells < 0, np.nan, cells).reshape(2, 2, 3), DQF=cells % 2
            ),
            archive(CMI=np.asfortranarray(cells.astype(">f4")), DQF=np.ones((3, 4))),
            archive(CMI=np.full(3, -1), _FillValue=-1),
            archive(CMI=np.zeros((2, 2))),
            archive(CMI=np.float64(7)),
            archive(CMI=np.empty((0, 4))),
            archive(CMI=np.array(["cold"])),
            archive(OTHER=cells),
            valid_content[:-30],
            valid_content.replace(cells.tobytes(), bytes(cells.nbytes)),
            b"",
            b"<html>Not Found</html>",
        )
    )


def _random_stored_files(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    def random_filename() -> str:
        start = START + timedelta(
            minutes=rng.choice((-185, -180, -25, -10, 5, 9, 80, 100, 355, 365, 1e6))
        )
        sector = rng.choice((1, 2))
        band = rng.choice((13, 13, 2))
        scan_name = make_scan_name(
            sector, band, start, created=start + rng.randrange(3) * HOUR
        )
        malformed_names = (
            scan_name.replace("2023213", "2023366"),
            scan_name.lower(),
            f"{scan_name}.md5",
            scan_name[:-2] + "NC",
        )
        return rng.choice(
            (
                *(scan_name,) * 16,
                *malformed_names,
                "a b%20+.nc",
                "_hidden.nc",
                ".nc",
                "",
            )
        )

    def random_file_rows(prefixes) -> list[tuple]:
        paths = sorted({rng.choice(prefixes) + random_filename() for _ in range(140)})
        return [
            make_file_row(
                path, _random_scene_content(rng), START + rng.randrange(3) * HOUR
            )
            for path in paths
        ]

    hour_prefixes = ("240/12/", "240/12/deep/", "240/13/", "24", "239/00/")
    return (
        random_file_rows(("raw/",) * 12 + ("raw/sub/", "other/")),
        random_file_rows(
            [f"IMG-L2-CMIPF/2023/{hour_prefix}" for hour_prefix in hour_prefixes]
        ),
    )


def _random_network_tables(rng: random.Random) -> dict[str, list[tuple]]:
    urls = [f"https://tracks.example/{n}" for n in range(30)]
    valid_body = "\r\n".join(
        make_observation_line(status) for status in ("TS", "HU", "SD")
    ).encode()
    bodies = (
        None,
        b"",
        valid_body,
        valid_body + b"\r" + make_observation_line("\xff").encode("latin-1"),
        b"<html></html>\n",
    )
    status_codes = (200, 200, 302, 399, 400, 599, 600, None)
    latencies = (None, 5, 10_000, 10_001)
    filenames = (
        None,
        "",
        "007",
        "a.txt",
        "A.TXT",
        "x/../y",
        *(f"{n}.txt" for n in range(20)),
    )
    return {
        "url_manifest": [
            (n, rng.choice((None, "", *urls)), rng.choice(filenames)) for n in range(80)
        ],
        "url_responses": [
            (url, attempt, *map(rng.choice, (status_codes, latencies, bodies)))
            for url in urls
            for attempt in rng.sample(range(5), 4)
        ],
    }
