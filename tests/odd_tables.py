"""Small input tables covering the edge cases their schemas allow. All data, including corrupt records, is synthetic."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.samples import (
    ABSENT,
    make_batch,
    encoded,
    feed_award,
    make_message,
    page,
    payload,
    make_raw_award,
    write_parquet,
)

AGENCIES = ["Harbors"] * 5 + [
    "Roads",
    "Forests",
    "harbors",
    "Bureau d'Études/Nord",
    "港湾局",
    "a" * 256,
    "",
    None,
]
VENDORS = (
    ["Velnor Tooling Inc"] * 5
    + [
        "VELNOR TOOLING, INC.",
        "Vélnor Tooling Inc",
        "Velnor Toling Inc",
        "Oskmir Optics LLC",
        "Oskmir Optic LLC",
    ]
    + [
        "Straße Bau AG",
        "STRASSE BAU AG",
        "𠮷野家",
        '"quoted"',
        "v" * 255,
        "v" * 256,
        " ",
        "",
        None,
    ]
)
IDS = ["HOT"] * 12 + [f"C{i}" for i in range(40)] + ["i" * 50, "i" * 51, "", None]
TYPES = ["ORDER", "ORDER", "CALL", "t" * 101, "", None]
CODES = ["123456", "123456", "654321", "111111", "None", "12345", "c" * 21, "", None]
VALID_AMOUNTS = [
    "100",
    "100",
    "300",
    " 12.0 ",
    "7e3",
    "+.5",
    "1.005",
    "0.005",
    "150000",
    "1000000",
    "22400000000",
]
INVALID_AMOUNTS = [
    "0",
    "-5",
    "0.004",
    "1e16",
    "NaN",
    "inf",
    "true",
    "1_000",
    "12d",
    "$1,200.00",
    "",
    None,
]
VALID_DATES = [
    "2025-12-29",
    "2026-01-01",
    "2026-01-04",
    "2026-01-05",
    "2026-04-01",
    "2026-04-02",
    "2026-5-5",
]
EDGE_CASE_DATES = [
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "0000-01-01",
    "2026-02-30",
    "05/05/2026",
    " 2026-5-5",
    "",
    None,
]
# 02:30 on 8 March 2026 does not exist in the session time zone (DST gap).
TIMESTAMPS = [
    "2026-03-08T02:30:00",
    "2026-03-08T02:30:01.5",
    "2026-03-08T23:59:59.999999",
    "2026-03-09T00:00:00",
]
EDGE_CASE_TIMESTAMPS = [
    "2026-03-08T04:30:00+02:00",
    "2026-03-08T02:30:02Z",
    "2026-03-08 02:30:00",
    "pending",
    "",
    None,
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "7",
    "<html>",
    '{"results": [{"Award ID": "cut',
    "{} {}",
    "{'a': 1}",
]


def write(output_dir):
    """Write all tables to ``output_dir`` as Parquet and return the directory path."""
    builders = (
        raw_awards,
        raw_objects,
        feed_pages,
        award_listings,
        stream_batches,
        metric_points,
        run_events,
    )
    for builder in (*builders, catalog_columns, catalog_partitions):
        write_parquet(
            output_dir / f"{builder.__name__}.parquet",
            list(builder(Random(7).choice)),
            builder.__name__,
        )
    return str(output_dir)


def raw_awards(pick):
    for i in range(500):
        yield make_raw_award(
            f"key{i}",
            pick(AGENCIES),
            pick(VENDORS),
            pick(VALID_DATES * 4 + EDGE_CASE_DATES),
            pick(VALID_AMOUNTS * 4 + INVALID_AMOUNTS),
            contract_id=pick(IDS),
            contract_type=pick(TYPES),
            naics_code=pick(CODES),
            ingestion_timestamp=pick(TIMESTAMPS * 2 + EDGE_CASE_TIMESTAMPS),
            processing_timestamp=pick(TIMESTAMPS * 2 + EDGE_CASE_TIMESTAMPS),
            landed_on=pick(
                [
                    date(2026, 4, 1),
                    date(2026, 4, 2),
                    date(2026, 5, 31),
                    date(2026, 6, 1),
                    date(2026, 7, 9),
                ]
            ),
            shard=pick(["s1", "s2"]),
        )
    yield make_raw_award(
        "largest", "Harbors", "Velnor Tooling Inc", amount="9999999999999999.99"
    )
    for key, amount in (
        ("split 1", 125_000),
        ("split 2", 125_000),
        ("not split", 250_000),
    ):
        yield make_raw_award(key, "Roads", "Halves Ltd", amount=amount)
    yield {"object_key": "all null", "landed_on": date(2020, 1, 1), "shard": ""}


def _generate_award_fields(pick):
    return {
        "contract_id": pick([*IDS, ABSENT]),
        "vendor_name": pick([*VENDORS, ABSENT]),
        "agency_name": pick(AGENCIES * 2 + [ABSENT]),
        "award_amount": pick(
            [100, 250.75, 9e10, " 12.0 ", "7e3"] * 8
            + [True, -1, ABSENT, *INVALID_AMOUNTS]
        ),
        "award_date": pick(VALID_DATES * 6 + [20260505, ABSENT, *EDGE_CASE_DATES]),
        "naics_code": pick([*CODES, 541330, ABSENT]),
        "extra": pick([ABSENT, None, 7]),
        "ratio": pick([ABSENT, 1, 1.5]),
        "mixed": pick([ABSENT, "7", 7]),
        "nested": pick([ABSENT, {"contract_id": "inner"}]),
        "listed": pick([ABSENT, [1, "}"]]),
        "urgent": pick([ABSENT, True]),
    }


def raw_objects(pick):
    written_at = datetime(2026, 3, 8, 2, 30)
    for i in range(200):
        partition_path = f"year=2026/month=03/day={pick(['07', '08'])}/shard={pick(['s1', 'S1', '007', 'a b+c%20:é'])}"
        text = payload(**_generate_award_fields(pick))
        body = pick(
            [text] * 30
            + [json.dumps(json.loads(text), indent=1) + "\n", "{ }", *MALFORMED_BODIES]
        )
        yield f"{partition_path}/seq={i}.json", written_at + timedelta(minutes=i), body
    yield "year=2026/month=13/day=40/shard=s1/only-corrupt.json", written_at, "<html>"
    for invalid_key in (
        "uploads/a.json",
        "year=2026/month=3/day=07/shard=s1/a.json",
        "year=2026/month=03/day=07/shard=/a",
    ):
        yield invalid_key, written_at, payload(stray=True)


def feed_pages(pick):
    def generate_award():
        return feed_award(
            {
                "Award ID": pick([*IDS, 17, ABSENT]),
                "Recipient Name": pick([*VENDORS, ABSENT]),
                "Award Amount": pick(
                    [100, 250.75, 9e10, " 12.0 ", "7e3"] * 6
                    + [True, -1, ABSENT, *INVALID_AMOUNTS]
                ),
                "Awarding Agency": pick([*AGENCIES, ABSENT]),
                "Award Date": pick([*VALID_DATES * 2, *EDGE_CASE_DATES, " ", ABSENT]),
                "NAICS Code": pick([*CODES, 541330, ABSENT]),
                "period_of_performance_start_date": pick(
                    ["2026-02-02", "", None, ABSENT]
                ),
                "action_date": pick(["2026-03-03", "", None, ABSENT]),
            }
        )

    malformed_totals = (
        {"results": [generate_award()], "page_metadata": meta}
        for meta in ({"total": "3"}, {"total": 2.5}, None, 3)
    )
    malformed_results = (
        {"results": results} for results in (None, "none", {"a": 1}, 3)
    )
    bodies = [[generate_award() for _ in range(8)] for _ in range(30)]
    bodies += [
        [],
        [None],
        [generate_award(), None, 7, "{}", [generate_award()], generate_award()],
        "{}",
        *MALFORMED_BODIES,
    ]
    bodies += [
        json.dumps(body, indent=1) for body in (*malformed_totals, *malformed_results)
    ]
    for i, body in enumerate(bodies):
        status = pick([200] * 8 + [399, 199, 400, 503, None]) if i < 30 else 200
        yield page(
            i - 3, body, pick([1, 2, 3]), status, pick([1, 1, 2]), pick(TIMESTAMPS)
        )


def award_listings(pick):
    action_dates = [date(2026, 5, 31), date(2026, 6, 30)] * 4 + [
        date(2026, 5, 30),
        date(2026, 7, 1),
        None,
    ]
    for _ in range(200):
        row = {
            "award_id": pick(IDS),
            "recipient_name": pick(VENDORS),
            "award_amount": pick(
                [
                    Decimal(100),
                    Decimal(100),
                    Decimal("1.01"),
                    Decimal(0),
                    Decimal(-5),
                    None,
                ]
            ),
            "awarding_agency": pick(AGENCIES),
            "award_date": pick([date(2026, 5, 5), None]),
            "award_type_code": pick([*"ABCD" * 3, "a", "A ", "07", None]),
            "action_date": pick(action_dates),
        }
        yield from [row] * pick([1, 1, 3])


def stream_batches(pick):
    corrupt_payloads = [
        None,
        "%%%",
        encoded(b"\xff\xfe"),
        encoded("{}")[:-1],
        *map(encoded, filter(None, MALFORMED_BODIES)),
    ]
    incomplete_messages = [
        None,
        {"event_id": "s1:1", "kinesis": None},
        make_message(1) | {"event_id": None},
    ]

    def generate_message():
        sequence_number = pick(range(1, 120))
        shard = pick(["s1", "s1", "s2", "", "a/b c"])
        return pick(
            [
                make_message(
                    sequence_number, ABSENT, shard, **_generate_award_fields(pick)
                )
            ]
            * 9
            + [make_message(sequence_number, pick(corrupt_payloads))]
        )

    for batch_id in range(30):
        yield make_batch(
            batch_id,
            pick([*TIMESTAMPS, "2026-03-09T02:30:00"]),
            *(generate_message() for _ in range(12)),
        )
    yield make_batch(
        30,
        TIMESTAMPS[0],
        *incomplete_messages,
        make_message(5) | {"event_id": "no colon"},
        make_message(7),
        make_message(7),
    )
    yield make_batch(31, "2026-01-01T00:00:00")
    yield make_batch(32, "2026-01-01T00:00:00") | {"records": None}


def metric_points(pick):
    for _ in range(150):
        ts = datetime(2026, 3, 8, 1, 30) + timedelta(
            seconds=150 * pick(range(50)), microseconds=pick([0, -1])
        )
        name = pick(["Errors"] * 6 + ["errors", "Errors ", "Duration"])
        row = (
            ts,
            pick(["f", "f", "f", "F", None]),
            name,
            pick([0, 1, 5, 6, 6, -2, None]),
            pick(["Count", None]),
        )
        yield from [row] * pick([1, 1, 2])


def run_events(pick):
    states = [
        "CRAWLING",
        "RUNNING",
        "SUCCEEDED",
        "SUCCEEDED",
        "FAILED",
        "TIMEOUT",
        "STOPPED",
        "failed",
        None,
    ]
    for _ in range(120):
        yield pick(range(40)), datetime.fromisoformat(pick(TIMESTAMPS)), pick(
            states
        ), None


def catalog_columns(_):
    yield from [
        ("contract_id", "string", None),
        ("extra", "double", False),
        ("ratio", None, False),
    ]
    yield from [
        ("urgent", "boolean", True),
        ("gone", "string", None),
        ("long_gone", None, True),
    ]


def catalog_partitions(_):
    for day, deprecated in (("05", None), ("06", True), ("07", True), ("08", False)):
        yield f"year=2026/month=03/day={day}/shard=s1", None, deprecated
