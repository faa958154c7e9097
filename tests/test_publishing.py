"""Tests for publishing feed frames to the message log. Malformed frames are synthetic."""

import datetime as dt
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from echolake import schemas
from echolake.audits.delivery import reconcile_sends
from echolake.layers import feed
from echolake.layers.queries import feed_messages
from echolake.plans import medallion
from echolake.plans.settings import Settings
from echolake.sources.datasets import FRAMES, read_frame_lines
from echolake.sources.message_log import FileLog, KafkaLog
from echolake.sources.warehouse import scratch_database
from echolake.streaming import receipts
from echolake.streaming.publisher import Publisher, PublishReport
from echolake.streaming.queries import feed_publish
from echolake.streaming.runtime import DRAIN
from tests import odd_data
from tests.support import (
    NEW_YEAR_EPOCH,
    assert_rows_equal,
    make_frame_rows,
    write_source_file,
    run_sql,
    to_frame,
    epoch_to_utc,
)


def inspect_raw_frames(spark, frames):
    return feed.validate_frames(
        to_frame(spark, make_frame_rows(frames), schemas.FRAMES)
    )


def expected_messages(data_dir):
    expected = {}
    frames = run_sql(
        "SELECT frame_id, frame_text FROM feed_frames", data_dir
    ).fetchall()
    for frame_id, text in frames:
        try:
            frame = json.loads(text or "")
        except ValueError:
            continue
        if isinstance(frame, list) and len(frame) == 2 and isinstance(frame[1], dict):
            key = f"{frame[1]['prb_id']}" if "prb_id" in frame[1] else "unknown"
            is_comparable_key = type(frame[1].get("prb_id")) in (int, str, type(None))
            expected[frame_id] = (key if is_comparable_key else None, frame[1])
    return expected


@pytest.mark.parametrize("query", [feed_publish, feed_messages])
@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_messages_match_stdlib_json_parser(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    expected = expected_messages(data_dir)
    actual = query(spark, data_dir).collect()
    assert sorted(message.frame_id for message in actual) == sorted(expected)
    for message in actual:
        key, payload = expected[message.frame_id]
        assert json.loads(message.msg_value) == payload
        assert key in (message.msg_key, None)


def test_each_key_maps_to_one_of_four_partitions(spark, sample_dir):
    key_partitions = (
        feed_publish(spark, sample_dir)
        .select("msg_key", "log_partition")
        .distinct()
        .collect()
    )
    assert len(key_partitions) == len(dict(key_partitions))
    assert set(dict(key_partitions).values()) == {0, 1, 2, 3}


def test_rejection_reason_is_first_failed_check(spark):
    expected_reasons = {
        None: "empty",
        " \t\r\n": "empty",
        " ": "not_json",
        '["a", {}] x': "not_json",
        '["a", {}]]': "not_json",
        '["a", {}], ["a", {}]': "not_json",
        '["a", {"avg": NaN}]': "not_json",
        "['a', {}]": "not_json",
        "null": "not_array",
        '"ab"': "not_array",
        '{"a": 1, "b": {}}': "not_array",
        "[]": "wrong_length",
        '["a", {}, null]': "wrong_length",
        '["a", null]': "payload_not_object",
        '["a", "{}"]': "payload_not_object",
        ' [{"a": 1}, {}] ': None,
    }
    assert_rows_equal(
        inspect_raw_frames(spark, expected_reasons).select("frame_text", "reason"),
        expected_reasons.items(),
    )


def test_message_key_is_derived_from_probe_id(spark):
    expected_keys = {
        '{"prb_id": 7}': "7",
        '{"prb_id": 18446744073709551616}': "18446744073709551616",
        '{"prb_id": "p9"}': "p9",
        '{"prb_id": 1, "prb_id": null}': "None",
        '{"PRB_ID": 7, "inner": {"prb_id": 7}}': "unknown",
    }
    actual_df = inspect_raw_frames(
        spark, [f'["result", {payload}]' for payload in expected_keys]
    )
    assert_rows_equal(actual_df.select("msg_value", "msg_key"), expected_keys.items())


def test_publish_report_counts_each_frame_once(spark, tmp_path):
    log = FileLog(spark, str(tmp_path / "log"), max_frame_bytes=50)
    write_source_file(
        tmp_path,
        FRAMES,
        make_frame_rows([["r", {"prb_id": 1}], ["r", {"a": "x" * 50}], "", "[", "["]),
    )
    report = Publisher(FRAMES.stream(spark, str(tmp_path)), log, DRAIN).finish()
    assert report == PublishReport(1, 1, Counter(empty=1, not_json=2))

    write_source_file(tmp_path, FRAMES, make_frame_rows([["r", {}]], first_id=9))
    assert Publisher(
        FRAMES.stream(spark, str(tmp_path)), log, DRAIN
    ).finish() == PublishReport(1)
    assert_rows_equal(
        log.read().select("log_offset", "msg_key"), [(0, "1"), (9, "unknown")]
    )


def test_input_lines_are_recorded_exactly_once_across_restart(spark, tmp_path):
    landing_dir = tmp_path / "lines"
    landing_dir.mkdir()
    settings = Settings(
        str(tmp_path),
        feed_lines=str(landing_dir),
        max_frame_bytes=40,
        database=scratch_database(),
    )
    valid_frame = '["r", {"prb_id": 1}]'
    oversized_frame = json.dumps(["r", {"prb_id": 2, "a": "x" * 40}])
    (landing_dir / "first.txt").write_text(
        f"{valid_frame}\n\n{valid_frame}\n{oversized_frame}\n"
    )
    medallion.publish(spark, settings)
    # Simulate all streams crashing after the batch write but before the checkpoint commit.
    for commit_file in tmp_path.glob("**/commits/*0*"):
        commit_file.unlink()
    (landing_dir / "second.txt").write_text(f"[1]\n{valid_frame}")
    medallion.ingest(spark, settings)

    warehouse = settings.warehouse(spark)
    assert_rows_equal(
        receipts.build_delivery_ledger(
            read_frame_lines(spark, str(landing_dir)), warehouse
        ).select("line_text", "status", "reason", "msg_key"),
        [(valid_frame, "delivered", None, "1")] * 3
        + [(oversized_frame, "failed", "too_large", "2")]
        + [("", "rejected", "empty", None), ("[1]", "rejected", "wrong_length", None)],
    )
    sends_df = reconcile_sends(
        settings.log(spark).read(), warehouse.table(receipts.REPORTS).read()
    )
    assert_rows_equal(
        sends_df.select("status", "sends"), [("confirmed", 3), ("failed", 1)]
    )


def test_partition_count_cannot_change(spark, tmp_path):
    write_source_file(tmp_path, FRAMES, odd_data.frames(random.Random(0), 5))
    location = str(tmp_path / "log")
    Publisher(
        FRAMES.stream(spark, str(tmp_path)), FileLog(spark, location), DRAIN
    ).finish()
    with pytest.raises(ValueError, match="4 partitions"):
        FileLog(spark, location, partitions=8).create_if_absent()


def test_messages_round_trip_through_kafka_records(spark):
    sent_df = feed.messages(inspect_raw_frames(spark, ['["r", {"prb_id": "ü"}]']))
    stored_at = dt.datetime.fromtimestamp(NEW_YEAR_EPOCH, dt.timezone.utc)
    kafka_df = KafkaLog.to_records(sent_df).withColumns(
        {
            "partition": F.lit(2),
            "offset": F.lit(5).cast("bigint"),
            "timestamp": F.lit(stored_at),
        }
    )
    assert kafka_df.first().key == "ü".encode()
    received_df = KafkaLog.from_records(kafka_df)
    assert received_df.schema.toNullable() == schemas.MESSAGES
    assert_rows_equal(
        received_df, [(5, epoch_to_utc(NEW_YEAR_EPOCH), "ü", '{"prb_id": "ü"}', 2)]
    )
