"""Generate seeded random tables from edge-case values.

All names, addresses, log lines and corrupt messages are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tonearm import schemas

NAMES = [
    *(
        "Ana",
        "ana",
        "ÁNA",
        "A\u0301na",
        "Anna",
        "Bo",
        " Bo",
        "",
        "Straße",
        "Strasse",
        "Øre",
        "Ore",
    ),
    *(
        "100% Pure",
        "100%",
        "a_b",
        "axb",
        "a\\b",
        "A.B (c)",
        "Line\nBreak",
        "🌙 Moon",
        "哊戍",
        "Йод",
    ),
    *(
        "Long" * 70,
        'The "Q", Jr',
        *(f"Band {number} Orchestra" for number in range(40)),
    ),
]
TITLES = [
    *(
        "Rain",
        " rain\u00a0",
        "RÁIN",
        "Sun",
        "Sun — Live",
        "",
        " ",
        None,
        "null",
        "\\N",
        "N/A",
    ),
    *(
        '"Quoted", she said',
        "tab\there",
        "two\nlines",
        "cr\r\nlf\r",
        "back\\",
        "🌙" * 31,
        "é" * 501,
    ),
]
GENRES = ["pop", "Pop", "café", "rock", " rock", "", "jazz" * 30, "unused"]
NUMBER_CELLS = [
    *("45", " 45\t", "12.7", "-1.9", "1e2", ".5", "5.", "+0.25", "101", "0,5", "3:45"),
    *("inf", "-Infinity", "NaN"),
    *(
        "",
        None,
        "#N/A",
        "99999999999",
        "2147483647.9",
        "1e39",
        "1e-50",
        "1f",
        "0x10",
        "1_0",
        "٣",
    ),
]
FLAG_CELLS = ["True", "False", " TRUE\u00a0", "1", "yes", "NULL", "", None]
INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        "2021",
        "2021-03-04Z",
        "2021-02-30T10:00:00Z",
        "2021-03-04T24:00:00Z",
        "soon",
    ),
    *(
        "2021-03-04T10:11Z",
        " 2021-03-04",
        "2021-03-04T10:11:60",
        "2021-03-04\n",
        "2021-3-4",
    ),
]
SEARCH_TERMS = [
    *(
        *NAMES[:26],
        None,
        " ",
        "\tan\u00a0",
        "%",
        "_",
        "___",
        "a%a",
        "\\",
        "100\\",
        "\\_",
        "\\a",
    ),
    *(
        "orchestra",
        "BAND 1_ ORCH",
        "band%7%tra",
        ".",
        "(",
        "_ moon",
        "Bnad 12 Orchestra",
        "e_b",
    ),
]
BAD_PAYLOADS = [
    *(
        None,
        "",
        "{}",
        " {} ",
        "null",
        "[]",
        "[{}]",
        '"text"',
        "7",
        "{}{}",
        "{},{}",
        "{}]",
        "{} x",
    ),
    *('{"ts": "2021-03-04", "ms_played": 5', "{'ts': 'x'}", '{"TS": "2021-03-04"}'),
]
REQUEST_TARGETS = [
    *(
        "/",
        "/artist/a/b?c=/d",
        "*",
        "http://host/x",
        "/a[1]",
        "/search",
        "/search?x=1&q=%20+",
    ),
    *("/search?q=Caf%C3%A9+x", "/search?aq=1&q=CAF%c3%89%20X&q=2"),
    *("/search?q=%zz", "/search?q=%+1"),
    *(
        "/search?q=%C3",
        "/search?q=%EF%BF%BD",
        "/search?q=é%",
        "/search?q=a%2Bb%26",
        "/Search?q=a",
    ),
]
MALFORMED_LOG_LINES = [
    "",
    " ",
    "cut 10.0.0.1 - - [09/Mar",
    "\ufeffmarked",
    "\tpadded é ",
    '[x] "a b" 2',
]

# Shortly before daylight saving time starts in New York, when clocks skip an hour.
DST_TRANSITION_TIME = datetime(2025, 3, 9, 1, 30)


class EdgeCaseRowGenerator:
    """Generate edge-case rows, with one method named after each table."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, values):
        """Return the first value with probability 1/3; otherwise choose uniformly from all."""
        return values[0] if self.random.random() < 1 / 3 else self.random.choice(values)

    def moments(self, count, start, gap_seconds):
        timestamps = [start]
        while len(timestamps) < count:
            timestamps.append(
                timestamps[-1] + timedelta(seconds=self.random.choice(gap_seconds))
            )
        return self.random.sample(timestamps, count)

    def recording(self):
        return self.pick(
            ["r0", "", "R1", "x" * 63, *(f"r{number}" for number in range(60))]
        )

    def feature(self):
        return self.pick([self.random.random(), 0.125, 0.0, 1.0, 0.335, None])

    def genres(self):
        return [
            {"genre_id": 3 * index, "genre_name": name}
            for index, name in enumerate(GENRES)
        ]

    def artists(self):
        ids = self.random.sample(range(-3, 90), len(NAMES))
        self.artist_ids = [*ids, 999]
        return [
            {"artist_id": artist_id, "artist_name": name}
            for artist_id, name in zip(ids, NAMES)
        ]

    def tracks(self):
        durations = [
            180000,
            179999,
            182000,
            184001,
            299999,
            300000,
            0,
            -61500,
            2**31 - 1,
            None,
        ]
        return [
            {
                "id": 7 * index - 14,
                "track_id": self.recording(),
                "track_name": self.pick(TITLES),
                "album_name": self.random.choice(TITLES),
                "popularity": self.pick([50, None, 0, -1, 100, 33, 47]),
                "duration_ms": self.pick(durations),
                "explicit": self.pick([False, True, None]),
                "genre_id": self.pick([0, None, 1, *range(3, 21, 3)]),
                **{name: self.feature() for name in schemas.FLOAT_MEASURES},
            }
            for index in range(150)
        ]

    def track_artists(self):
        random_links = {
            (7 * self.random.randrange(155), self.pick(self.artist_ids))
            for _ in range(170)
        }
        skewed_links = {
            (track, artist)
            for track in (0, 7)
            for artist in self.artist_ids[20 + track :]
        }
        links = sorted(random_links | skewed_links)
        return [
            {"track_id": track, "artist_id": artist}
            for track, artist in links + links[::9]
        ]

    def raw_catalog(self):
        artist_names = [*NAMES[:24], "Newcomer", "\tNEWCOMER ", "néwcomer", "NA", "Zed"]
        return [
            {
                **{name: self.pick(NUMBER_CELLS) for name in schemas.TRACK_MEASURES},
                "line_no": 2 * line_index,
                "id": self.pick([5000, None, -5, 2**40, *range(990, 1050)]),
                "track_id": self.pick([self.recording(), None, "None"]),
                "artists": ";".join(
                    self.pick(artist_names) for _ in range(self.random.randrange(4))
                ),
                "album_name": self.random.choice(TITLES),
                "track_name": self.random.choice(TITLES),
                "explicit": self.random.choice(FLAG_CELLS),
                "track_genre": self.pick(
                    ["POP", "cafe\u0301", "Polka", "polka", "ska ", "NA"]
                ),
            }
            for line_index in self.random.sample(range(160), 160)
        ]

    def legacy_track_lines(self):
        number_cells = [cell for cell in NUMBER_CELLS if cell is not None]
        field_values = [
            "7",
            "\\N",
            "null",
            "TRUE",
            "false",
            " true",
            '"open',
            "é\\",
            " -3 ",
            *number_cells,
        ]
        return [
            {
                "file_name": self.pick(["a.tsv", "b c+%41.tsv", "_c.tsv"]),
                "line": "\t".join(
                    self.pick(field_values)
                    for _ in range(self.pick([20, 0, 1, 19, 23]))
                ),
            }
            for _ in range(80)
        ]

    def events(self, count):
        gap_seconds = [0, 200, 200, 1800, 1800.000001, 900, 86400, 86400, 40 * 86400]
        return [
            {
                "ts": self.pick(
                    [
                        *(
                            f"{timestamp.isoformat()}{zone}"
                            for zone in ("Z", "", "-05:00", "+14:00")
                        ),
                        f"{timestamp:%Y-%m-%d %H:%M:%S.%f}999Z",
                        f"{timestamp:%Y-%m-%d}",
                        self.random.choice(INVALID_TIMESTAMPS),
                    ]
                ),
                "username": self.pick(
                    ["shared", "ann", "Ann", "bob", "cy", "di", "", None]
                ),
                "platform": self.pick(["ios", "unknown", "", None, *"abcdefg"]),
                "ms_played": self.pick([180000, 0, None, -1500, 499, 2500, 3600000]),
                schemas.TRACK_FIELD: self.pick(TITLES),
                schemas.ARTIST_FIELD: self.pick([*NAMES[:14], "Live — Ana", None]),
                "track_id": self.pick([self.recording(), None, "gone"]),
                "episode_name": self.pick([None, "", "Episode 1"]),
                "reason_start": self.pick(["picked", None]),
                "shuffle": self.pick([True, False, None]),
                "skipped": self.pick([True, False, None]),
            }
            for timestamp in self.moments(
                count, datetime(2021, 3, 14, 1, 45), gap_seconds
            )
        ]

    def plays(self):
        events = self.events(500)
        events_with_duplicates = [*events, *events[:40], {}, {}]
        return [
            {"seq": 3 * seq, **event}
            for seq, event in enumerate(events_with_duplicates)
        ]

    def loose_events(self, count):
        mistyped_values = [
            5,
            1.0,
            2**63,
            "12",
            "true",
            True,
            ["a"],
            {"ts": "2020-01-01"},
            "[x]",
            "{}",
        ]
        return [
            {
                **event,
                self.random.choice([*event, "extra"]): self.random.choice(
                    mistyped_values
                ),
            }
            for event in self.events(count)
        ]

    def play_messages(self):
        payloads = [*map(json.dumps, self.loose_events(150)), *BAD_PAYLOADS * 2]
        return [
            {
                "msg_offset": 2 * offset,
                "partition_id": self.pick([5, 0, 2]),
                "payload": payload,
            }
            for offset, payload in enumerate(
                self.random.sample(payloads, len(payloads))
            )
        ]

    def history_files(self):
        non_event_values = [
            None,
            1,
            "",
            "text",
            '{"ts": "no object"}',
            [{"ms_played": 1}],
            {},
        ]
        sizes = (60, 1, 2, 9, 12, 15)
        contents = [
            *(
                json.dumps(self.loose_events(size), indent=size % 2 or None)
                for size in sizes
            ),
            json.dumps([*self.loose_events(3), *non_event_values], ensure_ascii=False),
            *(
                "[]",
                " [ ]\n",
                "",
                " ",
                "{}",
                '[{"ts": "cut',
                "[{}] x",
                "[][]",
                "[],[]",
                '["{}"]',
            ),
        ]
        folders = ["ann/", "", "bob/2021/", "c y+%é/", "_hidden/", "k=v/", "a:b[1]/"]
        file_names = [
            f"Streaming_History_Audio_{index}.json" for index in range(len(contents))
        ]
        paths = [self.pick(folders) + name for name in file_names]
        files = {
            **dict(zip(paths, contents)),
            "again/Streaming_History_Audio_1.json": json.dumps(json.loads(contents[3])),
            "again/Streaming_History_Audio_2.json": contents[3],
            "quiet/Streaming_History_Audio_.json": "[]",
            "ann/Streaming_History_Video_1.json": contents[1],
            "ann/streaming_history_audio_1.json": contents[1],
            "ann/Streaming_History_Audio_1.json.bak": contents[1],
        }
        return [
            {"file_path": path, "modified_at": DST_TRANSITION_TIME, "content": content}
            for path, content in files.items()
        ]

    def address(self):
        return self.pick(["192.0.2.1", "192.0.2.2", "2001:db8::1"])

    def app_requests(self):
        gap_seconds = [0, 0, 0, 4, 10, 300, 300, 600, 600.000001, 1800, 9000]
        return [
            {
                "seq": seq,
                "requested_at": timestamp,
                "client_ip": self.address(),
                "kind": self.pick(
                    ["artist", "search", "search", "artist", "home", "Search"]
                ),
                "term": self.pick(SEARCH_TERMS),
            }
            for seq, timestamp in enumerate(
                self.moments(600, DST_TRANSITION_TIME, gap_seconds)
            )
        ]

    def log_line(self, timestamp):
        zone = self.pick(["+0000", "+0100", "-0330", "+2500", "UTC"])
        day = self.pick([f"{timestamp:%d/%b/%Y}"] * 6 + ["30/Feb/2025", "09/mar/2025"])
        request = self.pick(
            [f"GET {self.pick(REQUEST_TARGETS)} HTTP/1.1"] * 6
            + ["", "POST /search?q=a"]
        )
        user_agent = self.pick(
            ["Browser/1.0", 'Kiosk [x] "y z" 404', "Next\u2028Line\x85"]
        )
        status = self.pick([200, 304, 404, 500, 2])
        line = f'{self.address()} - - [{day}:{timestamp:%X} {zone}] "{request}" {status} 9 "-" "{user_agent}"'
        return self.pick([line] * 8 + [self.random.choice(MALFORMED_LOG_LINES)])

    def access_log(self):
        timestamps = self.moments(400, DST_TRANSITION_TIME, [0, 60, 600, 2400])
        rows = [
            {"ingest_ts": timestamp, "line": self.log_line(timestamp)}
            for timestamp in timestamps
        ]
        isolated_malformed_rows = [
            {"ingest_ts": datetime(2025, 4, day), "line": line}
            for day, line in enumerate(MALFORMED_LOG_LINES, start=1)
        ]
        return [*rows, *rows[:20], *isolated_malformed_rows]

    def log_files(self):
        def generate_log_text(line_count):
            return "".join(
                f"{self.log_line(DST_TRANSITION_TIME)}\n" for _ in range(line_count)
            )

        contents = [
            *(generate_log_text(line_count) for line_count in (70, 1, 19, 20, 21)),
            *("", "\n", " \n\u00a0", "a\n\n\nb", "crlf\r\nline\r\n", "\ufeffmarked\n"),
            *("x" * size for size in (1023, 1024, 1280)),
            *("y" * size + "🌙\n" for size in (4092, 4093, 4094, 4095)),
        ]
        days = [f"2025-02-{day}" for day in (28, 10, 11, 20, 21, 22, 27)]
        files = [
            (self.pick(days), f"access.{n + 1}.log", text)
            for n, text in enumerate(contents)
        ]
        files += [
            ("2025-02-26", "access.0.log.tmp", ""),
            (days[0], "access.0 [+%].log", generate_log_text(70)),
        ]
        return [dict(zip(("log_date", "file_name", "content"), file)) for file in files]


def write_table(
    folder: Path, name: str, rows: list[dict], part: str | None = None
) -> None:
    """Write a table as a single Parquet file, or add a part file to the table's directory."""
    path = folder / f"{name}.parquet" / (part or "")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(schemas.TABLES[name])), path
    )


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    generator = EdgeCaseRowGenerator(seed)
    for name in schemas.TABLES:
        write_table(folder, name, getattr(generator, name)())
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    for name in schemas.TABLES:
        write_table(folder, name, [])
    return str(folder)
