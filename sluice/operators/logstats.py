"""Operational statistics over message logs: volume, offsets, keys, sizes, lateness, replays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.text import simple_lower, strip_space, utf8_text
from sluice.operators.facility import utc_hour
from sluice.operators.sequence import ordered_scan
from sluice.sources.log import dedupe_redelivered, instant_from_text


def union_logs(*logs: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), logs)


def hourly_volume(log: DataFrame) -> DataFrame:
    """Records, distinct records and bytes per topic and UTC hour."""
    return log.groupBy("topic", utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("partition", "offset").alias("n_distinct"),
        F.coalesce(F.sum(F.coalesce(F.octet_length("value"), F.lit(0))), F.lit(0)).cast("bigint").alias("bytes"))


def partition_offset_ranges(log: DataFrame) -> DataFrame:
    """Offset range, holes, repeats and time range per topic partition."""
    agg = log.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("n_distinct"), F.count(F.lit(1)).alias("_rows"),
        F.min("timestamp").alias("min_ts"), F.max("timestamp").alias("max_ts"))
    return agg.select(
        "topic", "partition", "min_offset", "max_offset", "n_distinct",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_distinct")).alias("n_missing"),
        (F.col("_rows") - F.col("n_distinct")).alias("n_repeated"), "min_ts", "max_ts")


def hot_keys(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent keys (null is a key) with their share of all rows."""
    keyed = log.select(utf8_text("key").alias("key"))
    counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    total = log.agg(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("n").desc(), F.col("key").asc_nulls_first()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("key").asc_nulls_first())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "key", "n",
                      (F.col("n") / total).alias("share"))


def approx_hot_keys(log: DataFrame, support: float = 0.01, max_items: int = 100_000) -> DataFrame:
    """Heavy-hitter keys in one pass with a bounded-size frequent-items sketch.

    ``approx_top_k`` keeps a frequent-items sketch per partition and merges
    them.  With ``max_items`` tracked the count error is far below 0.1 % of
    the non-null keys, so keys at or above ``support`` are always returned
    and keys below 0.9 of it never are (the cut is at 0.95 of it).
    """
    keys = log.select(utf8_text("key").alias("key")).filter(F.col("key").isNotNull())
    limit = int(1.0 / (0.9 * support)) + 1
    sketch = keys.agg(F.expr(f"approx_top_k(key, {limit}, {max_items})").alias("top"),
                      F.count(F.lit(1)).alias("n"))
    items = sketch.select(F.explode("top").alias("t"), "n")
    return items.filter(F.col("t.count") >= F.lit(0.95 * support) * F.col("n")).select(
        F.col("t.item").alias("key"), F.col("t.count").cast("bigint").alias("n_approx"))


def value_size_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Value size distribution per topic: exact count and max, approximate p50/p90/p99.

    ``percentile_approx`` returns sizes present in the data whose rank is
    within ``1/accuracy`` of n of the exact rank.
    """
    sized = log.filter(F.col("value").isNotNull()).select("topic", F.octet_length("value").cast("bigint").alias("size"))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    agg = sized.groupBy("topic").agg(F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("size").alias("max_bytes"))
    return agg.select("topic", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"), "max_bytes")


def late_message_report(log: DataFrame) -> DataFrame:
    """Records stamped earlier than a record written before them in the same partition."""
    once = dedupe_redelivered(log).select("topic", "partition", "offset", "timestamp")
    scanned = ordered_scan(once, group=["topic", "partition"], order=["offset"], running_max="timestamp")
    late = scanned.filter(F.col("timestamp") < F.col("prior_max"))
    lag_ms = (F.unix_micros(F.col("prior_max")) - F.unix_micros(F.col("timestamp"))) / 1000
    return late.select("partition", "offset", "timestamp", F.col("prior_max").alias("max_prior_timestamp"),
                       F.floor(lag_ms).cast("bigint").alias("lag_ms"))


def replay_window_counts(requests: DataFrame, log: DataFrame) -> DataFrame:
    """For each replay request: is its start time valid, and how much would it read?

    Per partition of the requested topic, the replay starts at the least offset
    stamped at or after the start time and reads every row from there.

    Only a record stamped later than all before it can be such a start.  One
    scan by offset finds these records and how many rows precede each; a second
    one, by time, puts the requests among them, each next to its start.
    """
    req = requests.select("request_id", F.col("input_topic").alias("topic"),
                          instant_from_text(F.col("read_start_time")).alias("start_time"))
    group = ["topic", "partition"]
    placed = log.filter(F.col("topic").isNotNull() & F.col("partition").isNotNull() & F.col("offset").isNotNull())
    once = placed.groupBy(*group, "offset").agg(F.max("timestamp").alias("at"), F.count(F.lit(1)).alias("n"))
    scanned = ordered_scan(once, group, ["offset"], running_max="at", running_sum="n")
    starts = (scanned.filter(F.col("at").isNotNull() & (F.col("prior_max").isNull() | (F.col("at") > F.col("prior_max"))))
              .select(*group, "at", F.col("prior_sum").alias("skipped"), F.lit(None).cast("bigint").alias("total")))
    asked = (req.filter(F.col("start_time").isNotNull()).select("topic", F.col("start_time").alias("at")).distinct()
             .join(scanned.groupBy(*group).agg(F.sum("n").alias("total")), "topic")
             .select(*group, "at", F.lit(None).cast("bigint").alias("skipped"), "total"))
    newest_first = starts.unionByName(asked).withColumns({"age": -F.unix_micros("at"), "asks": F.col("total").isNotNull()})
    read = (ordered_scan(newest_first, group, ["age", "asks"], latest=["skipped"])
            .filter(F.col("asks") & F.col("latest_skipped").isNotNull())
            .groupBy("topic", F.col("at").alias("start_time"))
            .agg(F.sum(F.col("total") - F.col("latest_skipped")).alias("n_records"), F.count(F.lit(1)).alias("n_partitions")))
    out = req.join(read, ["topic", "start_time"], "left")
    is_valid = F.col("start_time").isNotNull()
    return out.select("request_id", is_valid.alias("valid"), "start_time",
                      F.when(is_valid, F.coalesce("n_records", F.lit(0))).cast("bigint").alias("n_records"),
                      F.when(is_valid, F.coalesce("n_partitions", F.lit(0))).cast("bigint").alias("n_partitions"))


def country_tag(text: Column) -> Column:
    """The lower-cased, trimmed text before the first ':'; null when there is none."""
    tag = simple_lower(strip_space(F.substring_index(text, ":", 1)))
    return F.when(F.contains(text, F.lit(":")) & (tag != ""), tag)


def country_counts(log: DataFrame) -> DataFrame:
    """Text messages per country tag, each broker record once."""
    tagged = log.select("topic", "partition", "offset", country_tag(utf8_text("value")).alias("country"))
    return (dedupe_redelivered(tagged).groupBy("country").agg(F.count(F.lit(1)).alias("n_messages")))


def route_by_rules(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per (message, active rule whose needle the text contains).

    Each message is tested against each rule, which is the work substring
    routing needs; Spark broadcasts the rules if their size in bytes allows it.
    """
    active = rules.filter(F.col("active") & F.col("needle").isNotNull() & (F.col("needle") != "")).select(
        "rule_id", "needle", F.col("out_key").alias("key"), F.col("output_topic").alias("topic"))
    j = messages.join(active, F.contains(F.col("value"), F.col("needle")))
    return j.select("rule_id", "topic", "key", "value")
