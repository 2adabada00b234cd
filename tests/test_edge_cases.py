"""Inputs at the edge: empty logs, missing record lists, a trailing line feed."""

import json

import pytest
from pyspark.sql import functions as F

from sluice.operators.decode import decode_strict, lenient_verdict
from sluice.operators.headers import co_changed_facility_groups
from sluice.plans import catalog
from sluice.schemas import PAYLOAD_FIELDS
from sluice.sources.log import instant_from_text


@pytest.mark.parametrize("name", ["validate_and_route", "write_messages", "write_dead_letters", "redrive_dead_letters",
                                  "filter_and_rekey", "lenient_ingest"])
def test_empty_logs_give_no_rows(spark, sf001, tmp_path, name):
    for table in ("change_log", "text_log", "dead_letters"):
        spark.read.parquet(f"{sf001}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert getattr(catalog, name)(spark, str(tmp_path)).collect() == []


def test_integers_given_as_text_are_trimmed_and_may_have_a_sign(spark):
    payload = dict.fromkeys(PAYLOAD_FIELDS, "x")
    texts = [json.dumps({"data": {"schema": "s", "payload": payload, "event": {"replayId": r}}, "channel": "c"})
             for r in ("5", " 5\n", "-007", "+7", "", " ", "5 5", "- 5", "1.5", "2147483648")]
    df = spark.createDataFrame([(t,) for t in texts], "original string")
    got = [r.replayId if r.error is None else r.error.message for r in decode_strict(df).collect()]
    assert got == [5, 5, -7, 7, None, None, *["TYPE_MISMATCH"] * 4]
    assert [r.lenient_kept for r in lenient_verdict(df.limit(3)).collect()] == [True, False, True]


def test_start_time_with_a_line_feed_is_no_time(spark):
    df = spark.createDataFrame([("2026-03-15T00:00:00Z",), ("2026-03-15T00:00:00Z\n",)], "t string")
    assert [r[0] is None for r in df.select(instant_from_text(F.col("t"))).collect()] == [False, True]


def test_facility_without_record_ids_is_a_group_of_one(spark):
    df = spark.createDataFrame([("a", None), ("b", ["b", "c"])], "FacilityID string, recordIds array<string>")
    got = {r.facility_id: (r.group_id, r.group_size) for r in co_changed_facility_groups(df).collect()}
    assert got == {"a": ("a", 1), "b": ("b", 2), "c": ("b", 2)}


def test_lenient_verdict_decodes_each_message_once(spark):
    df = spark.createDataFrame([("{}",)], "original string")
    plan = lenient_verdict(df).filter("lenient_kept")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") <= 2
