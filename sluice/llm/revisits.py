"""Not-modified revisits of web archives, resolved to the response they stand for.

A crawler that asks for a page again may get "304 Not Modified": headers
without content.  Such a record stands for the latest earlier full response of
the same URL, if its validators (ETag, Last-Modified) agree, with some headers
brought up to date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.sequence import ordered_scan
from sluice.session import work_dir

# Headers of a 304 that never replace stored ones: they describe its own connection or content.
OWN_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
               "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te",
               "trailer", "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """One form for the spellings of a URL.

    Scheme, the scheme's default port and fragment go, the host is in lower case, an empty
    path is ``/`` and the query's parameters are sorted.
    """
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.lower(F.regexp_extract(plain, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?]*)", 1))
    rest = F.regexp_replace(plain, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*", "")
    path = F.regexp_extract(rest, r"^[^?]*", 0)
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")), "&")
    port = F.when(plain.rlike("(?i)^http:"), ":80$").when(plain.rlike("(?i)^https:"), ":443$").otherwise("$")
    return F.concat(F.regexp_replace(host, port, F.lit("")), F.when(path == "", "/").otherwise(path),
                    F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _named(headers: str) -> Column:
    """A header map with names in lower case; of names that then agree the last one counts."""
    low = f"transform(map_entries({headers}), e -> struct(lower(e.key) as key, e.value as value))"
    last = f"filter({low}, (e, i) -> not exists(slice({low}, i + 2, size({low})), f -> f.key = e.key))"
    return F.coalesce(F.expr(f"map_from_entries({last})"), F.expr("cast(map() as map<string, string>)"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """``captures(record_id, url, captured_at, status, headers)`` -> one row per 304 record.

    Returns ``record_id, url_key, captured_at, response_id, outcome, headers``.
    The response is the latest one with status 200 for the same canonical URL
    that was captured before, or at the same time; of equal times the greatest
    record_id counts.  ``outcome`` is ``resolved``, ``no_response``,
    ``etag_differs`` or ``last_modified_differs``.  ETags compare weakly, and a
    validator that either side lacks is not compared.  ``headers`` are those of
    the response with the permitted ones of the 304 put in, null unless
    resolved.  A response without record_id counts like any other.  Records without URL or time find no response.  Repeated records
    are resolved each.
    """
    work_dir(captures.sparkSession)
    key = F.coalesce(canonical_url(F.col("url")), F.lit(""))
    usable = F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    row = F.monotonically_increasing_id()
    visits = captures.filter("status in (200, 304)").select(
        "record_id", key.alias("url_key"), "captured_at", (F.col("status") == 304).alias("revisit"),
        _named("headers").alias("sent"), usable.alias("usable"), row.alias("row")).checkpoint()
    full = F.when(F.col("usable") & ~F.col("revisit"), F.struct("captured_at", "record_id", "row"))
    placed = ordered_scan(visits.withColumn("full", full), ["url_key"], ["captured_at", "revisit", "record_id", "row"], running_max="full")
    found = placed.filter("revisit").select(
        "record_id", "url_key", "captured_at", "sent", F.when(F.col("usable"), F.col("prior_max")).alias("response"))
    stored = visits.filter("not revisit").select(F.col("row").alias("response_row"), F.col("sent").alias("stored"))
    both = (found.select("*", F.col("response.record_id").alias("response_id"), F.col("response.row").alias("response_row"))
            .join(stored, "response_row", "left"))

    def validator(side: str, name: str) -> str:
        return f"regexp_replace(trim({side}['{name}']), '^W/', '')"

    differs = {name: F.expr(f"coalesce({validator('stored', name)} != {validator('sent', name)}, false)")
               for name in ("etag", "last-modified")}
    outcome = (F.when(F.col("response").isNull(), "no_response").when(differs["etag"], "etag_differs")
               .when(differs["last-modified"], "last_modified_differs").otherwise("resolved"))
    hop = F.split(F.lower(F.coalesce(F.expr("sent['connection']"), F.lit(""))), r"\s*,\s*")
    new = F.map_filter("sent", lambda k, _: ~k.isin(OWN_HEADERS) & ~F.array_contains(hop, k))
    merged = both.withColumn("new", new).withColumn("outcome", outcome)
    kept = F.map_filter("stored", lambda k, _: ~F.array_contains(F.map_keys("new"), k))
    return merged.select("record_id", "url_key", "captured_at", "response_id", "outcome",
                         F.when(F.col("outcome") == "resolved", F.map_concat(kept, "new")).alias("headers"))
