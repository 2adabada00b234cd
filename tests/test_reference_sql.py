"""Log queries against their reference SQL in DuckDB over the same tables."""

from collections import Counter
from datetime import datetime, timezone

import duckdb
import pytest

from sluice.plans import catalog, reference_sql


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


def _duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("change_log", "text_log", "dead_letters", "replay_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    got = Counter(tuple(_norm(v) for v in r) for r in getattr(catalog, name)(spark, data_dir).collect())
    assert got == _duck(data_dir, reference_sql.QUERIES[name])


def test_replay_is_a_seek(spark, sf001):
    got = Counter((r.partition, r.offset) for r in catalog.replay_from_time(spark, sf001).collect())
    assert got == _duck(sf001, reference_sql.REPLAY_FROM_TIME_OFFSETS)
    # late records after a partition's start offset are read although stamped before the start time
    log = spark.read.parquet(f"{sf001}/change_log.parquet")
    stamp = {(r.partition, r.offset): r.timestamp for r in log.collect()}
    start = datetime(2026, 3, 15)
    assert any(stamp[k] < start for k in got)
