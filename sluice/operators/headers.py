"""Analytics over change-event headers: transactions, users, record ids, change types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.decode import valid_records
from sluice.operators.facility import BROKER_KEY, utc_day
from sluice.operators.graph import connected_components
from sluice.schemas import HEADER_FIELDS


def header_events(decoded: DataFrame) -> DataFrame:
    """Valid events that carry a ChangeEventHeader, once per broker record."""
    return (valid_records(decoded).filter(F.col("has_header"))
            .select(*BROKER_KEY, "timestamp", "FacilityID", *[n for n, _ in HEADER_FIELDS])
            .dropDuplicates(BROKER_KEY))


def transaction_consistency(headers: DataFrame) -> DataFrame:
    """Per transaction key: do its events agree on commit number and commit time?"""
    keyed = headers.filter(F.col("transactionKey").isNotNull() & (F.col("transactionKey") != ""))
    agg = keyed.groupBy(F.col("transactionKey").alias("transaction_key")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("commitNumber").alias("n_commit_numbers"),
        F.count_distinct("commitTimestamp").alias("n_commit_timestamps"),
        F.count_distinct("FacilityID").alias("n_facilities"))
    return agg.withColumn("consistent", (F.col("n_commit_numbers") <= 1) & (F.col("n_commit_timestamps") <= 1))


def commit_user_activity(headers: DataFrame) -> DataFrame:
    """Events, facilities and commit-time range per committing user (null is a group)."""
    return headers.groupBy(F.col("commitUser").alias("commit_user")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("FacilityID").alias("n_facilities"),
        F.timestamp_millis(F.min("commitTimestamp")).alias("first_commit"),
        F.timestamp_millis(F.max("commitTimestamp")).alias("last_commit"))


def header_record_mismatch(headers: DataFrame) -> DataFrame:
    """Events whose header record ids do not include the payload's facility."""
    has_it = F.coalesce(F.exists("recordIds", lambda x: x == F.col("FacilityID")), F.lit(False))
    return headers.filter(~has_it).select("partition", "offset", F.col("FacilityID").alias("facility_id"),
                                          F.col("recordIds").alias("record_ids"))


def change_type_daily(headers: DataFrame) -> DataFrame:
    """Events per UTC day of commit time and change type."""
    day = utc_day(F.timestamp_millis(F.col("commitTimestamp")))
    return headers.groupBy(day.alias("day"), F.col("changeType").alias("change_type")).agg(
        F.count(F.lit(1)).alias("n"))


def changed_field_counts(headers: DataFrame) -> DataFrame:
    """How many events list each field name as changed."""
    names = F.array_distinct(F.filter("changeFields", lambda x: x.isNotNull()))
    return (headers.select(F.explode(names).alias("field"))
            .groupBy("field").agg(F.count(F.lit(1)).alias("n_events")))


def co_change_links(headers: DataFrame) -> DataFrame:
    """Edges linking each event's facility to the other ids in its record list."""
    others = F.coalesce(F.col("recordIds"), F.array().cast("array<string>"))
    ids = F.array_distinct(F.filter(F.concat(F.array(F.col("FacilityID")), others),
                                    lambda x: x.isNotNull() & (x != "")))
    sets = headers.select(ids.alias("ids")).filter(F.size("ids") > 0)
    anchor = sets.select(F.col("ids")[0].alias("src"), F.explode("ids").alias("dst"))
    return anchor


def co_changed_facility_groups(headers: DataFrame) -> DataFrame:
    """Facilities connected by shared events: each id with its group's least id and size."""
    groups = connected_components(co_change_links(headers))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select(F.col("id").alias("facility_id"), "group_id", "group_size")
