"""Test decoding messages into bronze rows. The malformed payloads are synthetic."""

import pytest

from echolake import schemas
from echolake.layers import bronze, details
from tests.support import NAN, assert_rows_equal, make_message_rows, to_frame


def messages(spark, payloads):
    return to_frame(spark, make_message_rows(payloads), schemas.MESSAGES)


DECODING_CASES = {
    "ttl": {
        "64": 64,
        '"64"': 64,
        '"-64"': -64,
        "64.7": 64,
        "-64.7": -64,
        "1e2": 100,
        "2147483647": 2147483647,
        "2147483648": None,
        '"64.7"': None,
        '"n/a"': None,
        '""': None,
        "true": None,
        "[1]": None,
        "{}": None,
        "null": None,
    },
    "prb_id": {
        "3000000000": 3_000_000_000,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "9.223372036854775808e18": None,
        "false": None,
    },
    "avg_value": {
        "1.5": 1.5,
        "3": 3.0,
        '"2.5"': 2.5,
        '"1e3"': 1000.0,
        '"NaN"': NAN,
        '"1d"': None,
        '"0x1p3"': None,
        '""': None,
        "true": None,
        "[2.5]": None,
    },
    "mver": {
        '" 2.1 "': " 2.1 ",
        '"\\u00fc\\n"': "ü\n",
        '""': "",
        "7": "7",
        "1234567" * 6: "1234567" * 6,
        '{"b": 1, "a": 2}': '{"b":1,"a":2}',
        "true": "true",
        '{"id": [4, "x"]}': '{"id":[4,"x"]}',
        "null": None,
    },
}


@pytest.mark.parametrize("column", DECODING_CASES)
@pytest.mark.parametrize("neighbour", ["1", '"1"'], ids=["typed_pass", "second_pass"])
def test_fields_are_decoded_independently(spark, column, neighbour):
    field = bronze.SOURCE_FIELDS[column]
    cases = DECODING_CASES[column]
    payloads = [f'{{"{field}": {value}, "step": {neighbour}}}' for value in cases]
    decoded_df = bronze.decode(messages(spark, payloads)).select(
        "log_offset", column, "step"
    )
    assert_rows_equal(
        decoded_df, [(offset, value, 1) for offset, value in enumerate(cases.values())]
    )


def test_only_valid_json_objects_produce_rows(spark):
    non_objects = [
        None,
        "",
        " ",
        "null",
        "7",
        '"x"',
        "[]",
        '[{"fw":1}]',
        '{"fw":1',
        "not json",
    ]
    nonstandard_json = [
        "{'fw':1}",
        '{"avg":NaN}',
        '{"other":NaN}',
        '{"fw":1,}',
        '{"fw":01}',
        "{fw:1}",
    ]
    assert_rows_equal(
        bronze.to_bronze(messages(spark, [*non_objects, *nonstandard_json, "{}"])),
        [(None,) * 23],
    )


def test_field_names_match_exactly_and_last_duplicate_key_wins(spark):
    payloads = [
        '{"Type": "ping", "measurement_type": "ping", "inner": {"ttl": 1}}',
        '{"ttl": 1, "type": "dns", "ttl": 2, "type": null}',
        '{"ttl": 1, "ttl": "n/a"}',
        '{"ttl": "n/a", "ttl": 3, "_misfit": "x", "inner": {"a": 1, "a": 2}}',
    ]
    decoded_df = bronze.decode(messages(spark, payloads)).select(
        "log_offset", "ttl", "measurement_type"
    )
    assert_rows_equal(
        decoded_df, [(0, None, None), (1, 2, None), (2, None, None), (3, 3, None)]
    )


def test_type_filter_matches_unicode_escaped_values(spark):
    payloads = [
        '{"type": "d\\u006es"}',
        '{"type": "dns"}',
        '{"type": "ping", "msm_name": "dns"}',
    ]
    decoded_df = bronze.decode_types(messages(spark, payloads), ["dns"], [])
    assert_rows_equal(decoded_df.select("log_offset"), [(0,), (1,)])


def test_hop_address_is_most_frequent_reply_address(spark):
    def make_reply(address, rtt):
        return {"from": address, "rtt": rtt}

    hops = [
        {
            "hop": 1,
            "result": [
                make_reply("b", 5),
                make_reply("a", 1),
                make_reply("b", 4),
                {"x": "*"},
            ],
        },
        {"hop": 2, "result": [make_reply("d", 1), make_reply("c", 9)]},
        "junk",
        {"hop": 3.0, "result": [make_reply("e", 1)]},
        {
            "hop": 4,
            "result": [
                make_reply(7, 1),
                make_reply("f", "1"),
                make_reply("f", -1),
                None,
            ],
        },
        {"hop": 255, "error": "unreachable"},
    ]
    hops_df = details.traceroute_hops(
        messages(spark, [{"type": "traceroute", "result": hops}])
    )
    assert_rows_equal(
        hops_df.select(
            "position", "hop", "attempts", "replies", "hop_addr", "min_rtt_ms"
        ),
        [
            (1, 1, 4, 3, "b", 4.0),
            (2, 2, 2, 2, "c", 9.0),
            (5, 4, 4, 0, None, None),
            (6, 255, 0, 0, None, None),
        ],
    )


def test_jitter_skips_timeouts_and_duplicates(spark):
    packets = [{"rtt": 10}, {"x": "*"}, {"rtt": 99, "dup": 1}, {"rtt": 14}, {"rtt": 12}]
    payloads = [{"type": "ping", "result": result} for result in (packets, [], "text")]
    stats_df = details.packet_statistics(messages(spark, payloads))
    assert_rows_equal(
        stats_df.select("replies", "duplicates", "timeouts", "jitter_ms"),
        [(3, 1, 1, 3.0), (0, 0, 0, None)],
    )
