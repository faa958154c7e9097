"""Generate synthetic test rows by sampling small sets of common and edge-case values."""

from __future__ import annotations

import json
import random

from echolake.functions.epoch import MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS
from echolake.layers.bronze import SOURCE_FIELDS
from echolake.sources import datasets
from echolake.sources.datasets import Dataset
from tests.support import DAY, HOUR, INF, NAN, NEW_YEAR_EPOCH, epoch_to_utc

MAX_INT = 2**31 - 1
MAX_BIGINT = 2**63 - 1

ROUTERS = [f"198.51.100.{number}" for number in range(1, 9)] + ["", "ü", "192.0.2.1"]

# Maps each column to (common values, rare values). Null is also a rare value of every column.
FIELD_VALUES = {
    "fw": ([4000, 4000, 4000, 4010], [0, -1]),
    "mver": (["2.0"], ["", "2.10", "ä", "\U0001f600", "～"]),
    "lts": ([5, 6], [-1, MAX_INT]),
    "dst_name": (
        ["a.example", "A.Example."],
        ["É.example", "é.example", "a.example..", "."],
    ),
    "af": ([4, 4, 6], [0, 10]),
    "dst_addr": (["192.0.2.1", "192.0.2.1", "2001:db8::1"], ["", "2001:DB8::1", "x y"]),
    "src_addr": (["10.0.0.1"], ["10.0.0.2", ""]),
    "proto": (["ICMP"], ["UDP", "icmp"]),
    "ttl": ([54, 54, 54, 55], [0, -MAX_INT]),
    "size": ([48, 64], [MAX_INT]),
    "dup": ([0], [1]),
    "rcvd": ([3, 3, 2, 0], [-1, 7, MAX_INT, -MAX_INT - 1]),
    "sent": ([3], [0, -3, 7, MAX_INT]),
    "min_value": ([1.0], [-1.0, NAN, INF, 500.0]),
    "max_value": ([400.0], [-1.0, NAN, INF, 0.0]),
    "avg_value": (
        [10.0, 10.5, 11.0],
        [-1.0, NAN, INF, -INF, 0.0, 0.5, 64.0, 300.0, 4096.0, 9e4],
    ),
    "msm_id": ([100, 100, 101], [MAX_BIGINT, -1]),
    "prb_id": ([1, 1, 2, 3, 4], [-7, MAX_BIGINT]),
    "msm_name": (["Ping"], ["", "x" * 3000]),
    "src_public_ip": (
        ["203.0.113.5"],
        ["", "3FFF::7", "3fff:0:0::8", "203.0.113.05", "::"],
    ),
    "measurement_type": (
        ["ping"] * 6 + ["traceroute", "dns"],
        ["Ping", "ping ", "", "http"],
    ),
    "step": ([240, 900], [0, -60, 1]),
}
EDGE_CASE_TIMESTAMPS = [
    None,
    -1,
    0,
    MIN_EPOCH_SECONDS,
    MIN_EPOCH_SECONDS - 1,
    MAX_EPOCH_SECONDS,
    MAX_EPOCH_SECONDS + 1,
    MAX_BIGINT,
    -MAX_BIGINT - 1,
]
EDGE_CASE_JSON_VALUES = [
    "64",
    "64.7",
    64.7,
    -0.5,
    True,
    "n/a",
    "",
    "NaN",
    [1],
    {"id": 4},
    None,
    3 * 10**9,
]
INVALID_JSON_OBJECTS = [
    None,
    "",
    "  ",
    "null",
    "[]",
    '[{"fw":1}]',
    '"x"',
    "7",
    '{"fw":1',
    "{'fw':1}",
    "a b",
]
INVALID_FRAMES = [
    *(
        None,
        "",
        " \n",
        "null",
        "{}",
        "[]",
        '["a"]',
        '["a",{},1]',
        '["a",null]',
        '["a",[{}]]',
    ),
    *('["a",{}] x', '["a",{}]]', '["a",{"fw":', "plain text"),
]


def generate_datasets(seed: int) -> dict[Dataset, list[dict]]:
    rng = random.Random(seed)
    message_rows = messages(rng, 700)
    return {
        datasets.MEASUREMENTS: (bronze_rows := results(rng, 2500)),
        datasets.COMMITS: generate_commits(
            rng, results(rng, 400) + rng.sample(bronze_rows, 100)
        ),
        datasets.MESSAGES: message_rows,
        datasets.DELIVERY_REPORTS: reports(rng, message_rows),
        datasets.FRAMES: frames(rng, 300),
    }


def results(rng: random.Random, count: int) -> list[dict]:
    """Generate ``count`` bronze rows, plus 10% duplicates and a few all-null rows."""
    rows = [_generate_result(rng) for _ in range(count)] + [{}, {}]
    rows += rng.sample(rows, count // 10)
    rng.shuffle(rows)
    return rows


def generate_commits(rng: random.Random, rows: list[dict]) -> list[dict]:
    return [
        row | {"committed_at": epoch_to_utc(NEW_YEAR_EPOCH + 10 * rng.randrange(6))}
        for row in rows
    ]


def messages(rng: random.Random, count: int) -> list[dict]:
    payloads = [
        rng.choice(INVALID_JSON_OBJECTS) if rng.random() < 0.05 else _payload(rng, row)
        for row in results(rng, count)
    ]
    payloads += rng.sample(payloads, count // 10)
    offsets = [
        *range(-70, count // 2),
        2**40,
        MAX_BIGINT - 1,
        MAX_BIGINT,
        -MAX_BIGINT - 1,
    ]
    positions = rng.sample(
        [(partition, offset) for partition in range(4) for offset in offsets],
        len(payloads),
    )
    return [
        {
            "log_partition": partition,
            "log_offset": offset,
            "published_at": epoch_to_utc(
                _sample_value(
                    rng, [NEW_YEAR_EPOCH + rng.uniform(0, 3 * HOUR)], [-0.5, 0]
                )
            ),
            "msg_key": _sample_value(
                rng, [str(partition), f"{partition}0"], [None, "", "unknown"]
            ),
            "msg_value": payload,
        }
        for (partition, offset), payload in zip(positions, payloads, strict=True)
    ]


def reports(rng: random.Random, message_rows: list[dict]) -> list[dict]:
    return [
        {
            "reported_at": epoch_to_utc(NEW_YEAR_EPOCH),
            "log_partition": _sample_value(rng, [message["log_partition"]], [None, 9]),
            "log_offset": _sample_value(rng, [message["log_offset"]], [None, 10**6]),
            "error_text": _sample_value(rng, [None], ["timed out", ""]),
        }
        for message in rng.choices(message_rows, k=len(message_rows))
    ]


def frames(rng: random.Random, count: int) -> list[dict]:
    def generate_frame_text(row: dict) -> str | None:
        event_type = _sample_value(
            rng, ['"result"'], ["7", "null", '"a,\\"{b"', '[1,{"a":"}"}]', "{}"]
        )
        frame = f"[{event_type},{_payload(rng, row)}]"
        return _sample_value(rng, [frame, f" {frame}\r\n"], INVALID_FRAMES)

    return [
        {
            "frame_id": frame_id,
            "received_at": epoch_to_utc(NEW_YEAR_EPOCH + rng.uniform(-HOUR, HOUR)),
            "frame_text": generate_frame_text(row),
        }
        for frame_id, row in enumerate(results(rng, count), start=-5)
    ]


def _sample_value(rng: random.Random, common: list, rare: list) -> object:
    return rng.choice(rare if rng.random() < 0.1 else common)


def _generate_result(rng: random.Random) -> dict:
    row = {
        name: _sample_value(rng, common, [None, *rare])
        for name, (common, rare) in FIELD_VALUES.items()
    }
    # Common timestamps span day and week boundaries, in five-minute steps to produce ties.
    ts = NEW_YEAR_EPOCH + 300 * rng.randrange(-100, 340)
    row["event_timestamp"] = _sample_value(
        rng, [ts], [*EDGE_CASE_TIMESTAMPS, ts + 1, ts + 9 * DAY, ts - 30 * DAY]
    )
    if 5 * HOUR <= ts - NEW_YEAR_EPOCH < 9 * HOUR:
        row["rcvd"] = 0
    if (
        ts > NEW_YEAR_EPOCH + 15 * HOUR
        and row["prb_id"] == 1
        and row["avg_value"] in (10.0, 10.5, 11.0)
    ):
        row["avg_value"] += 50
    return row


def _payload(rng: random.Random, row: dict) -> str:
    fields = {SOURCE_FIELDS[name]: value for name, value in row.items()}
    for name, value in fields.items():
        if isinstance(value, float) and not -INF < value < INF:
            fields[name] = json.dumps(value)
    if fields:
        fields["type"] = _sample_value(
            rng, ["ping", "traceroute"] * 2 + [fields["type"]], [None, 5]
        )
        if rng.random() < 0.25:
            fields["type"] = rng.choice(["dns", "http", "sslcert", "ntp"])
        fields |= _generate_details(rng, fields["type"])
    pairs = [
        pair for pair in fields.items() if pair[1] is not None or rng.random() < 0.5
    ]
    while rng.random() < 0.2:
        edge_case_field = (
            rng.choice([*SOURCE_FIELDS.values(), "Type", "extra"]),
            rng.choice(EDGE_CASE_JSON_VALUES),
        )
        pairs.insert(rng.randint(0, len(pairs)), edge_case_field)
    text = rng.choice([",", ",\n "]).join(
        f'"{name}":{json.dumps(value)}' for name, value in pairs
    )
    return (
        "{" + _sample_value(rng, [text], [text.replace('"ping"', '"p\\u0069ng"')]) + "}"
    )


def _generate_details(rng: random.Random, measurement_type: object) -> dict:
    def generate_rtt() -> object:
        return _sample_value(
            rng, [rng.randrange(1, 40) / 4, 7], [-1, 0, "3.5", True, None, [2]]
        )

    def generate_array(factory) -> object:
        elements = [
            _sample_value(rng, [factory()], [None, 5, "x", [], {}])
            for _ in range(rng.randrange(5))
        ]
        return _sample_value(rng, [elements], [None, "text", {"rt": 1}])

    def generate_packet() -> dict:
        edge_cases = [
            {"x": "*"},
            {"x": 1},
            {"rtt": generate_rtt(), "dup": 1},
            {"rtt": 2, "dup": None, "x": "*"},
        ]
        return rng.choice([{"rtt": generate_rtt()}] * 6 + edge_cases)

    def generate_hop(number: int) -> dict:
        def generate_attempt() -> dict:
            return {
                "from": _sample_value(rng, ROUTERS[number : number + 2], [*ROUTERS, 5]),
                "rtt": generate_rtt(),
            }

        reported_hop = _sample_value(
            rng, [number], [0, 1, 255, 256, float(number), str(number)]
        )
        return {"hop": reported_hop, "result": generate_array(generate_attempt)}

    if measurement_type == "traceroute":
        hops = [
            _sample_value(rng, [generate_hop(number)], [None, {"hop": number}])
            for number in range(1, 8)
        ]
        return {"result": _sample_value(rng, [hops], ["text", []])}
    if measurement_type == "dns":
        return {
            "result": _sample_value(
                rng, [{"rt": generate_rtt()}], [[{"rt": 1}], "text"]
            )
        }
    if measurement_type == "http":
        status = _sample_value(rng, [200, 301, 404, 503], [None, "200", 0, 600])
        uri = _sample_value(rng, ["http://a.example/"], [None, ""])
        return {
            "uri": uri,
            "result": generate_array(lambda: {"rt": generate_rtt(), "res": status}),
        }
    if measurement_type == "sslcert":
        expiry = _sample_value(
            rng,
            [NEW_YEAR_EPOCH + days * DAY for days in (-1, 30, 31)],
            [MAX_BIGINT, "0", None],
        )
        return {
            "rt": generate_rtt(),
            "cert": generate_array(
                lambda: {"subject": "a.example", "not_after": expiry}
            ),
        }
    return {"result": generate_array(generate_packet)}
