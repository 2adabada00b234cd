"""Plan checks: the message jobs stay narrow, parse once and run no Python per row."""

from sluice.plans import jobs
from sluice.sources.log import read_log


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validate_and_route_plan(spark, sf001):
    routed = jobs.validate_and_route(read_log(spark, f"{sf001}/change_log.parquet"))
    plan = _plan(routed)
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # one parse of every message, plus the second parse only for rows with bare numbers in text fields
    assert plan.count("VariantExpressionEvalUtils.parseJson(") == 2
    assert plan.count("CASE WHEN") > 0


def test_filter_pushed_to_scan(spark, sf001):
    kept, _ = jobs.filter_and_rekey(read_log(spark, f"{sf001}/text_log.parquet"))
    plan = _plan(kept)
    assert "Exchange" not in plan
    assert "ReadSchema: struct<value:binary>" in plan


def test_valid_filter_does_not_parse_again(spark, sf001):
    from pyspark.sql import functions as F
    from sluice.operators.decode import decode_strict
    from sluice.sources.log import with_message_text
    d = decode_strict(with_message_text(read_log(spark, f"{sf001}/change_log.parquet")))
    plan = _plan(d.filter(F.col("error").isNull()).filter(F.col("replayId") > 5))
    assert plan.count("VariantExpressionEvalUtils.parseJson(") == 2


def test_lenient_ingest_plan(spark, sf001):
    flat, audit = jobs.lenient_ingest(read_log(spark, f"{sf001}/change_log.parquet"))
    plan = _plan(flat)
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # one relaxed parse of every message, plus the second parse only for bare numbers in text fields
    assert plan.count("from_json(") + plan.count("JsonToStructs") == 2
    assert "Exchange" not in _plan(audit)


def test_per_facility_results_combine_map_side(spark, sf001):
    """A facility holding many events is reduced before the shuffle (partial aggregation)."""
    from sluice.plans import catalog
    plan = _plan(catalog.latest_facility_state(spark, sf001))
    assert "partial_max_by" in plan and "partial_count" in plan


def test_state_queries_shuffle_no_full_rows_to_remove_repeats(spark, sf001):
    from sluice.plans import catalog
    for query in (catalog.latest_facility_state, catalog.exposure_by_currency, catalog.snapshot_drift):
        keys = [line for line in _plan(query(spark, sf001)).splitlines() if "hashpartitioning(topic" in line]
        assert not keys
    assert "SourceSystem" not in _plan(catalog.exposure_by_currency(spark, sf001))
