"""A small dataset of mostly edge-case rows with frequent key collisions.

All data is synthetic, including the malformed JSON and the error pages.
"""

import json
import random
from datetime import timedelta

from tests.support import at, make_document, make_response

ABSENT = object()

AIRPORTS = [
    (1, "AAA", "KAAA", "Alpha Field"),
    (2, "BBB", None, "Bêta 空港"),
    (5, "CCC", "KCCC", None),
    (6, "aaa", "", ""),
    (9, "DDD", "KDDD", "Alpha Field"),
]
AIRLINES = [
    (1, "QZ", "QZA", "Quartz AIR"),
    (2, "qz", None, "Élan 100%"),
    (4, "Z9", "ZZN", None),
    (7, " QZ", "", ""),
    (8, "Ø7", "OSE", "fly_o. (north)"),
]

# The first four values represent the same instant.
DEPARTURE_TIMES = [
    "2025-12-28 10:00",
    "2025-12-28T10:00:00Z",
    "2025-12-28 12:00+02:00",
    "2025-12-28T05:00:00.000-05:00",
    "2025-12-01 00:30+01:00",
    "2025-11-30 23:30",
    "2025-10-05",
]
INVALID_TIMES = [
    "",
    "2025",
    "14:30",
    "2025-02-30 10:00",
    "2025-12-28 24:00",
    "soon",
    20251228,
]
NUMERIC_VALUES = [
    0,
    5,
    30,
    59,
    60,
    61,
    240,
    -7,
    12.7,
    -12.7,
    "15",
    " 12 ",
    "+012",
    "12.7",
    "",
    "abc",
    True,
    False,
]
EDGE_CASE_NUMERIC_VALUES = [
    [1],
    {"min": 3},
    2**31,
    -(2**31),
    "-9999999999",
    10**25,
    1e30,
]

FAILED_RESPONSES = [
    (None, None),
    (500, {"response": [{"flight_iata": "QZ1"}]}),
    (429, {"code": "limit_exceeded"}),
    (200, None),
    (200, ""),
    (200, "<html>\n<h1>gone</h1></html>"),
    (200, '{"response":[{"flight_iata":"QZ'),
    (200, '{"response":[{"flight_iata":"QZ1"}]} and more'),
    (200, "null"),
    (200, '[{"status":"active"}]'),
    (200, {}),
    (203, {"response": {}}),
    (200, {"response": []}),
    (200, {"response": [None]}),
    (200, {"response": "none"}),
    (200, {"response": None, "error": {"code": "not_found"}}),
    (200, {"error": None, "code": 0, "message": ""}),
    (200, {"error": [], "code": False, "message": {}}),
    (200, {"error": "", "code": 17, "message": "try again"}),
    (200, {"error": {"message": "minute limit exceeded"}}),
    (200, {"message": ["limit exceeded"]}),
    (200, {"code": "LIMIT_EXCEEDED"}),
    (200, {"code": "day_limit_exceeded"}),
    (200, {"message": "You have EXCEEDED the Limit"}),
    (200, {"error": {"code": "month_limit_exceeded", "message": "No calls left"}}),
]


class EdgeCaseRowGenerator(random.Random):
    """Generates random rows for each table. Output is deterministic for a given seed."""

    def either(
        self, common_values: list, edge_cases: list, edge_case_rate: float = 0.15
    ):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else common_values
        )

    def present(self, fields: dict) -> dict:
        return {name: value for name, value in fields.items() if value is not ABSENT}

    def event(self) -> dict:
        missing = [None, ABSENT, ""]
        key_fields = {
            "flight_iata": self.either(
                ["QZ1", "QZ1", "QZ1", "QZ2", "Z93", "NW4", "qz1"], [*missing, 47]
            ),
            "dep_time_utc": self.either(
                DEPARTURE_TIMES, [None, ABSENT, *INVALID_TIMES], 0.08
            ),
        }
        attributes = {
            "flight_icao": self.either(
                ["QZA1", "QZA2", None, ABSENT], ["é" * 32, "x" * 33], 0.05
            ),
            "flight_number": self.choice(["1", 2, None, ABSENT]),
            "airline_iata": self.either(
                ["QZ", "qz", "Z9", "NW", "K4"],
                [*missing, " QZ", "ø7\xa0", "Q-", 47],
                0.3,
            ),
            "airline_icao": self.either(["QZA", "NWA", *missing], ["TOO-LONG!"], 0.02),
            "dep_iata": self.either(
                ["AAA", "AAA", "BBB", "CCC", "NEW"], [*missing, "aaa", "AAA-AAAAA"]
            ),
            "dep_icao": self.choice(["KAAA", "XAAA", "Ø" * 8, *missing]),
            "arr_iata": self.either(["BBB", "BBB", "AAA", "FAR"], missing),
            "arr_icao": self.choice(["KBBB", "XBBB", *missing]),
            "status": self.either(
                ["scheduled", "active", "landed"], [*missing, "Landed"]
            ),
            "aircraft": self.choice(
                [{"model": "T1", "seats": 9}, {"swapped": True}, None, ABSENT]
            ),
            "remarks": self.choice(['line\n"two" \\ 遅延', ABSENT]),
        }
        for name in ("dep_estimated_utc", "arr_time_utc", "arr_estimated_utc"):
            attributes[name] = self.either(
                ["2025-12-28 13:00:01.25", *DEPARTURE_TIMES, None, ABSENT],
                INVALID_TIMES,
                0.02,
            )
        for name in (
            "dep_delay",
            "arr_delay",
            "total_delay",
            "dep_delayed",
            "arr_delayed",
            "delayed",
            "duration",
        ):
            attributes[name] = self.either(
                NUMERIC_VALUES + [None, ABSENT] * 4, EDGE_CASE_NUMERIC_VALUES, 0.03
            )
        if self.random() < 0.4:
            attributes = dict(
                self.sample(sorted(attributes.items()), self.randrange(4))
            )
        return self.present(key_fields | attributes)

    def reference(self, codes: list[str]) -> dict:
        return self.present(
            {
                "iata_code": self.either(
                    codes, [None, ABSENT, "", "MUCH-TOO-LONG", 47], 0.25
                ),
                "icao_code": self.choice(
                    ["ICA1", "ICA2", "", None, ABSENT, "TOO-LONG!"]
                ),
                "name": self.choice(["Old Name", "Nouvé Name", "", None, ABSENT]),
                "position": self.choice([{"lat": 1.5}, {"lng": -2.25}, ABSENT]),
            }
        )

    def replies(self) -> list[dict]:
        codes = {
            "airports": ["AAA", "CCC", "NEW", "EEE"],
            "airlines": ["Z9", "NW", "qz", "XX"],
        }
        rows = []
        for run_id, start_minute in enumerate(
            [0, 29, 30, 60, 200, 1440, 1470, 4 * 1440 - 1, 4 * 1440], 1
        ):
            feeds = (
                ["flights"] * 4
                + ["delays"] * 7
                + ["airports"] * 4
                + ["airlines"] * 4
                + ["weather"]
            )
            for request_no, feed in enumerate(feeds, 1):
                make_record = (
                    (lambda: self.reference(codes[feed]))
                    if feed in codes
                    else self.event
                )
                items = [
                    self.either([make_record()], [None, 3, "{}", []], 0.08)
                    for _ in range(self.randrange(1, 7))
                ]
                body = {"response": self.either([items], items[:1])}
                body |= self.either([{}], [{"message": "limit nearly exceeded"}], 0.06)
                status, body = self.either([(200, body)], FAILED_RESPONSES, 0.3)
                key = self.choice(codes.get(feed, ["AAA", "BBB"]))
                minute = start_minute + self.choice([0, 0, 0.51, 1, 2])
                rows.append(
                    make_response(
                        request_no,
                        feed,
                        body,
                        run_id=run_id,
                        key=key,
                        status=status,
                        minute=minute,
                    )
                )
        rows += self.sample(rows, 25)
        self.shuffle(rows)
        return rows

    def documents(self, count: int, make_record, polled: bool) -> list[dict]:
        rows = []
        for doc_id in self.sample(range(1, 3 * count), count):
            doc = self.either(
                [json.dumps(make_record(), indent=self.choice([None, 1]))],
                ["[1]", "null", '{"a":', "{}"],
                0.05,
            )
            airport = self.choice(["AAA", "BBB", None]) if polled else None
            minute = self.choice([None, -1440, -1440.001, -3000, -60, 9000])
            rows.append(
                make_document(
                    doc_id,
                    doc,
                    minute,
                    airport=airport,
                    source=self.choice(["api", None]),
                )
            )
        return rows

    def flights(self) -> list[tuple]:
        return [
            (
                flight_id,
                self.choice(["QZ1", "QZ1", "QZ2", "Z93", "", None]),
                self.choice(["OLD1", None]),
                self.choice(["1", ""]),
                self.either([1, 1, 2, 4, 7, 8], [None, 3]),
                self.either([1, 1, 1, 2, 5, 6], [None, 4]),
                self.either([2, 2, 1, 9], [None, None, 3]),
            )
            for flight_id in range(2, 120, 2)
        ]

    def facts(self) -> list[tuple]:
        rows = []
        for delay_id in range(3, 1500, 3):
            days = self.choice([0, 0, 1, 2, 3, 7, 8, 40])
            hours = self.choice([0, 0, 3, 9, 10])
            dep_time = at(600) - timedelta(days=days, hours=hours)
            arr_time = dep_time + timedelta(
                minutes=self.choice([-180, -181, -1, 0, 780])
            )
            delays = [
                self.either([-5, 0, 10, 10, 25, 90, 400], [None]) for _ in range(3)
            ]
            rows.append(
                (
                    *(delay_id, self.either(list(range(2, 120, 2)), [2, 2, 2, 7], 0.3)),
                    *(
                        self.choice(["landed", "cancelled", "Cancelled", "", None]),
                        dep_time,
                        None,
                    ),
                    *(
                        self.either([arr_time], [None]),
                        None,
                        *delays,
                        self.either([45, 120], [0, None]),
                    ),
                    self.choice([None, at(0), at(1)]),
                )
            )
        return rows

    def filters(self) -> list[tuple]:
        airports = [
            "Alpha Field (AAA)",
            "Alpha Field (AAA)",
            "Bêta 空港 (BBB)",
            " (aaa)",
            "CCC",
            "",
            None,
        ]
        airlines = [
            "Quartz AIR (QZ)",
            "Élan 100% (qz)",
            " ( QZ)",
            "quartz air (qz)",
            None,
        ]
        searches = [None, "", "air", "AIR ", "élan", "elan", "%", "_", ".", "(q", "ø7)"]
        return [
            (0, None, None, None, None, None),
            (1, [], None, None, None, None),
            (2, None, [], None, None, None),
            (3, [""], [None], None, None, None),
            (4, None, None, None, 90.0, 10.0),
            (5, None, None, None, 10.0, 90.0),
            *(
                (10 + n, None, None, search, None, None)
                for n, search in enumerate(searches)
            ),
            *(
                (
                    30 + n,
                    self.sample(airports, 4),
                    self.sample(airlines, 3),
                    None,
                    25.0,
                    None,
                )
                for n in range(5)
            ),
        ]

    def requests(self) -> list[tuple]:
        rows = [
            (
                *(request_id, at(self.choice([-5, 10, 1095, 1096, 3000, 9000]))),
                self.either(["QZ", " qz\t", "ø7", "Z9", "??"], [None, "", "\xa0"], 0.1),
                *(
                    self.either(["AAA", "aaa\n", "BBB", "XXX"], [None, " "], 0.05)
                    for _ in range(2)
                ),
                self.either([0, 10, 23, None], [-1, 24], 0.05),
                self.either([0, 6, None], [7], 0.05),
                self.either([1, 12, None], [0, 13], 0.05),
                self.either([1, 45, 2000, None], [0, 2001], 0.05),
            )
            for request_id in range(120)
        ]
        return rows + self.sample(rows, 15)

    def tables(self) -> dict[str, list]:
        return {
            "api_responses": self.replies(),
            "watch_list": [("AAA",), ("BBB",), ("CCC",), ("ZZZ",), ("47",)],
            "flights_raw": self.documents(30, self.event, polled=True),
            "delays_raw": self.documents(120, self.event, polled=True),
            "airports_raw": self.documents(
                14, lambda: self.reference(["AAA", "BBB", "CCC", "FAR"]), polled=False
            ),
            "airlines_raw": self.documents(
                14, lambda: self.reference(["QZ", "qz", "Z9", "k4"]), polled=False
            ),
            "airports": AIRPORTS,
            "airlines": AIRLINES,
            "flights": self.flights(),
            "flight_delays": self.facts(),
            "dashboard_filters": self.filters(),
            "prediction_requests": self.requests(),
        }
