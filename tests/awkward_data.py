"""Generate small synthetic snapshots with the edge cases that the table contracts allow.

Values are sampled from short lists, so ties, duplicates and conflicts are common. Some JSON and CSV records are
intentionally malformed.
"""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from airlake.schemas import POLLUTANTS
from airlake.sources.clean_csv import HEADER
from tests.builders import (
    HOUR,
    SNAPSHOT_SCHEMAS,
    make_arrow_table,
    at,
    make_dim_time_row,
    stored,
)

CITIES = [
    ("vessary_quay", "Vessary Quay", "Norland", 10.0, 179.95),
    ("vessary_east", "Vessary Quay", "Norland", 10.01, 179.95),
    ("vessary_2", "Vessary Quay", "Sudland, Union of", 10.05, -179.9),
    ("chain_end", "VESSARY QUAY", "Norland", 10.05, -179.7),
    ("vessary_quay_", "Vessary Quay ", "Norland", 10.0, 179.95),
    ("polar", 'Pole, "North"', "Norland ", 89.95, 0.0),
    ("polar_2", "Back\\slash\\", "*", 89.95, 180.0),
    ("#hash", "#Hash", "Norland", -33.0, 18.0),
    ("a b+c%20", " Two\nLines", "Norland", -33.1, 18.1),
    ("astral", "🌫" * 100, "Norland", 0.0, 0.0),
    ("ｗide", "Ｗide", "Norland", 0.0000005, -0.0000005),
    ("long", "L" * 101, "Norland", 1.0, 1.0),
    ("off_map", "Off Map", "Norland", 170.0, -0.05),
    ("far_off", "Far Off", "Norland", 1000.0, 1.0),
]
SLUGS = [city[0] for city in CITIES] + ["vessary_quay"] * 8 + ["Polar", "atlantis"]

MALFORMED_DOCUMENTS = [
    "",
    " ",
    "null",
    "[]",
    "[{}]",
    "{} and more",
    "{}{}",
    "{}]",
    "{},{}",
    '{}],"x":[',
    '{}],"x":[{}',
    '{}],"closed":true} <html>',
    '{}],"documents":[{}',
    "{'list': []}",
    "<html></html>",
    '{"list": [{"dt": 1709251200',
    '{"list": {}}',
    '{"list": [7]}',
    '{"coord": {"lat": "10"}}',
    '{"list": [{"dt": "1709251200", "main": {}, "components": {}}]}',
    '{"list": [{"dt": -1, "main": {}, "components": {}}]}',
    '{"list": [{"dt": 9000000000000000000, "main": {}, "components": {}}]}',
    '{"list": [{"dt": 1709251200, "main": {"aqi": 2.5}, "components": {}}]}',
    '{"list": [{"dt": 1709251200, "main": {}, "components": {"other": "high"}}]}',
]
EMPTY_DOCUMENTS = [
    "{}",
    ' {"list": null}\n',
    '{"list": [], "note": [1]}',
    '{"LIST": [{"dt": 1}]}',
]

STORABLE_VALUES = [
    0.0,
    0.715,
    1.0,
    1.005,
    12.5,
    12.5,
    80.0,
    250.0,
    -9999.0,
    999999.9999,
    None,
]
EDGE_CASE_VALUES = [
    100.00005,
    -0.00005,
    5e-05,
    -0.0,
    999999.99994,
    999999.99995,
    3e7,
    math.nan,
    math.inf,
]

AS_OF = 1709510400
SECONDS_PER_MONTH = 2592000


class _TestDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        hour_starts = [at("2023-12-30") + n * HOUR for n in range(1600) if n % 97 != 5]
        self.id_time = dict(
            zip(hour_starts, self.random.sample(range(-50, 2**34), len(hour_starts)))
        )
        coords_by_city = {
            (name, country): (lat, lon)
            for _, name, country, lat, lon in CITIES[:-3] + CITIES[-2:-1]
        }
        coords_by_city |= {
            ("Gone", "Norland"): (0.1, 0.1),
            ("Silent", "Norland"): (0.2, 0.3),
        }
        del coords_by_city["#Hash", "Norland"]
        self.cities = [
            ((i - 2) * 2**31, *key, stored(lat, 6), stored(lon, 6))
            for i, (key, (lat, lon)) in enumerate(coords_by_city.items())
        ]

    def rarely(self, rare_value, default, probability: float = 0.05):
        return rare_value if self.random.random() < probability else default

    def instant(self, whole: bool = False) -> datetime:
        base_time = self.pick([at("2024-03-01"), at("2024-03-01"), at("2024-01-01")])
        seconds = self.pick([0, 0, 1, 600, 601, 1800, 3599]) + (
            0 if whole else self.rarely(0.5, 0)
        )
        return (
            base_time + self.random.randint(-26, 26) * HOUR + timedelta(seconds=seconds)
        )

    def aqi(self) -> int | None:
        return self.rarely(40000, self.pick([1, 2, 3, 3, 4, 5, 5, 0, 6, None]), 0.02)

    def measures(self) -> list:
        values = [
            self.aqi(),
            *(
                self.rarely(self.pick(EDGE_CASE_VALUES), self.pick(STORABLE_VALUES))
                for _ in POLLUTANTS
            ),
        ]
        return self.rarely([None] * 9, values)

    def document(self) -> str:
        entries = []
        for _ in range(self.pick([1, 1, 2, 6])):
            aqi, *values = self.measures()
            pairs = zip((*POLLUTANTS, "PM10", "pm2.5"), (*values, 1, None))
            components = {
                k: v
                for k, v in pairs
                if (v is None or math.isfinite(v)) and self.rarely(False, True)
            }
            entry = {
                "main": {"aqi": aqi},
                "components": components,
                "dt": int(self.instant().timestamp()),
            }
            entries.append(
                self.rarely(
                    self.pick([None, entry | {self.pick(list(entry)): None}]),
                    entry,
                    0.1,
                )
            )
        *_, lat, lon = self.pick(CITIES)
        coord = self.rarely(
            None,
            {
                "lat": lat - self.pick([0, 0, 0.01, 0.2, 1]),
                "lon": self.rarely(None, lon),
            },
        )
        text = json.dumps(
            {"coord": coord, "list": entries}, indent=self.pick([None, 2])
        )
        return self.rarely(self.pick(MALFORMED_DOCUMENTS + EMPTY_DOCUMENTS), text, 0.2)

    def raw_files(self) -> list[tuple]:
        files = {}
        for _ in range(700):
            slug = self.pick(SLUGS)
            ts = f"{self.instant():%Y%m%dT%H%M%S}"
            ts = self.rarely(
                self.pick(["20240230T000000", "20240301T250000", f"{ts} (copy)"]), ts
            )
            invalid_paths = [
                f"raw/{slug}_{ts}.json",
                f"raw/{slug}/old/{ts}.json",
                f"raw/{slug}/{ts}.JSON",
            ]
            invalid_paths += [
                f"raw/{slug}/.json",
                f"raw//_{ts}.json",
                f"raw/{slug}/_{ts}.json\n",
            ]
            files[
                self.rarely(
                    self.pick(invalid_paths), f"raw/{slug}/{self.pick('ab')}_{ts}.json"
                )
            ] = self.document()
        return list(files.items())

    def calls(self) -> list[tuple]:
        bounds = [(None, None)] * 4 + [
            (0, AS_OF),
            (AS_OF, None),
            (AS_OF - SECONDS_PER_MONTH + 5, AS_OF + 5),
        ]
        bounds += [
            (AS_OF - SECONDS_PER_MONTH, AS_OF),
            (AS_OF - 12 * SECONDS_PER_MONTH, AS_OF - 11 * SECONDS_PER_MONTH),
        ]
        statuses = [200, 200, 200, 429, 503, None]
        return [
            (
                7 * n,
                self.pick(SLUGS),
                *self.pick(bounds),
                self.instant(),
                self.pick(statuses),
            )
            + (self.rarely(None, self.document()),)
            for n in range(700)
        ]

    def raw_readings(self) -> list[tuple]:
        rows = []
        for n in range(1500):
            observed_at = self.instant()
            lag = timedelta(
                seconds=self.pick(
                    [-1, 0, 0, 3599, 3600, 5400, 86400, SECONDS_PER_MONTH]
                )
            )
            ingestion_metadata = (
                self.rarely(None, observed_at + lag),
                f"{self.pick('aéＷ🌫')}{n // 3}",
                n % 3,
            )
            rows.append(
                (self.pick(SLUGS), observed_at, *self.measures(), *ingestion_metadata)
            )
        return rows + self.random.sample(rows, 100)

    def clean(self) -> list[tuple]:
        rows = {}
        for _ in range(600):
            (_, city, country, lat, lon), ts = self.pick(CITIES), self.instant()
            rows[city, country, ts] = (
                city,
                country,
                self.rarely(math.nan, lat),
                lon,
                ts,
                *self.measures(),
            )
        return list(rows.values())

    def csv_lines(self) -> list[tuple]:
        lines = [
            HEADER,
            "",
            " ",
            HEADER + ",",
            '"Open,Norland,1,1,2024-03-01 00:00:00+00:00' + ",1" * 9,
        ]
        edge_cases = [
            "",
            "3.0",
            "+.5",
            "5.",
            "1E2",
            " 1",
            "1d",
            "0x10",
            "1,5",
            "2024-02-30 00:00:00+00:00",
        ]
        edge_cases += [
            "0.00004999999999999999999",
            "2024-03-01 00:00:00+01:00",
            "2024-3-1 00:00:00+00:00",
        ]
        for _ in range(600):
            location = self.pick([city for city in CITIES if "\n" not in city[1]])[1:]
            fields = [*location, self.instant(whole=True), *self.measures()]
            fields = [
                self.rarely(self.pick(edge_cases), field, 0.02) for field in fields
            ]
            line = io.StringIO()
            writer = csv.writer(
                line,
                lineterminator="",
                quoting=self.rarely(csv.QUOTE_ALL, csv.QUOTE_MINIMAL),
            )
            writer.writerow(
                self.rarely(self.pick([fields[:-1], [*fields, None]]), fields)
            )
            lines.append(line.getvalue())
        return [(3 * n, line) for n, line in enumerate(lines)]

    def facts(self) -> list[tuple]:
        rows, hours = [], list(self.id_time.items())
        for n, (id_city, *_) in enumerate(self.cities[:-1]):
            city_hours = [
                hours,
                hours[:40] + hours[-120:],
                hours[-200:],
                hours[-2:],
                hours[-260:-60],
            ][n % 5]
            measures = [None] * 9
            for _, id_time in city_hours:
                new_measures = [
                    self.pick([1, 2, 3, 4, 5, 5, 0, 6, None]),
                    *(stored(self.pick(STORABLE_VALUES)) for _ in range(8)),
                ]
                measures = self.rarely(measures, new_measures, 0.5)
                if self.rarely(False, True):
                    aqi = None if n == 4 else measures[0]
                    rows.append(
                        (2**33 + 3 * len(rows), id_time, id_city, aqi, *measures[1:])
                    )
        return rows

    def staged(self, rows: list[tuple], edge_cases: list[list]) -> list[tuple]:
        """Add row numbers and randomly replace some values with null or an edge case for their column."""
        return [
            (
                n,
                *(
                    self.rarely(self.pick([None, *choices]), value)
                    for value, choices in zip(row, edge_cases)
                ),
            )
            for n, row in enumerate(rows)
        ]

    def tables(self) -> dict[str, tuple]:
        cities = [self.pick(CITIES)[1:] for _ in range(80)]
        hours = [
            make_dim_time_row(0, at("2024-03-04") + self.random.randrange(90) * HOUR)[
                1:
            ]
            for _ in range(200)
        ]
        time_ids = [*list(self.id_time.values())[::60], max(self.id_time.values()) + 1]
        city_ids = [city[0] for city in self.cities]
        facts = [
            (
                self.pick(time_ids),
                self.rarely(max(city_ids) + n % 40, self.pick(city_ids), 0.3),
                *self.measures(),
            )
            for n in range(700)
        ]
        city_edge_cases = [
            ["", "Fresh"],
            [" "],
            [math.nan, 999.9999994, 999.9999995],
            [-math.inf, 0.0000005],
        ]
        time_edge_cases = [
            [],
            [-1, 24, 40000],
            ["Wednesday !"],
            [],
            [0, 13],
            [-32768, 32768],
        ]
        return {
            "city_registry": CITIES,
            "api_responses": self.calls(),
            "raw_files": self.raw_files(),
            "raw_readings": self.raw_readings(),
            "clean_readings": self.clean(),
            "clean_csv_lines": self.csv_lines(),
            "staging_city": self.staged(cities, city_edge_cases),
            "staging_time": self.staged(hours, time_edge_cases),
            "staging_fact": self.staged(facts + facts[:50], [[]] * 11),
            "dim_city": self.cities,
            "dim_time": [
                make_dim_time_row(n, start) for start, n in self.id_time.items()
            ],
            "fact_aqi": self.facts(),
        }


def write_snapshots(output_dir: Path, seed: int = 1, empty: bool = False) -> Path:
    """Write all twelve tables to `output_dir` as Parquet. If `empty` is true, write only their schemas."""
    for name, rows in _TestDataGenerator(seed).tables().items():
        pq.write_table(
            make_arrow_table(SNAPSHOT_SCHEMAS[name], [] if empty else rows),
            output_dir / f"{name}.parquet",
        )
    return output_dir
