"""Connected components of an id graph by alternating star contraction.

Every round ties each id's neighbours to the least id around it: first the
greater ones, then the smaller ones.  Long chains shrink to stars within a few
rounds, and no link leaves its component.  It ends when nothing changes: then
every id is tied to the least one of its component.

The centre of a large star has a share of all links.  Ids with more than a
thousandth of them are fewer than two thousand however large the graph is, so
what is known about them is broadcast, and their links stay where they are.
Each round is checkpointed to the shared checkpoint folder: the lineage stays
short and a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import work_dir

SHARE = 1000


def _with_least(links: DataFrame, most: int) -> DataFrame:
    """``links(u, v)`` with ``least``, the least of ``u`` and all its ``v``; ids with over ``most`` links are broadcast."""
    found = links.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("v"), F.count("*").alias("n"))
    found = found.select("id", F.least("id", "v").alias("least"), "n")
    frequent = F.broadcast(found.filter(F.col("n") > most).select("id", F.col("least").alias("frequent_least")))
    marked = links.join(frequent, F.col("u") == F.col("id"), "left").drop("id")
    rest = marked.filter("frequent_least is null").select("u", "v").join(
        found.filter(F.col("n") <= most).select("id", "least"), F.col("u") == F.col("id"))
    return (marked.filter("frequent_least is not null").select("u", "v", F.col("frequent_least").alias("least"))
            .union(rest.select("u", "v", "least")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges(src, dst)`` -> ``(id, group_id)``, group_id being the least id of the component.

    Self-edges make an id without neighbours a group of one.  Edges with a null end are left out.
    """
    work_dir(edges.sparkSession)
    edges = edges.filter("src is not null and dst is not null").select("src", "dst").checkpoint()
    sign = [F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))]
    links = (edges.filter("src != dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
             .distinct().checkpoint())
    before, now = None, links.agg(*sign).first()
    while now != before:
        most = 2 * now[0] // SHARE
        both = links.union(links.select("v", "u"))
        greater = _with_least(both, most).filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct().checkpoint()
        near = _with_least(greater, most)
        links = near.select("u", F.col("least").alias("v")).union(near.filter("v != least").select("v", "least")).distinct().checkpoint()
        before, now = now, links.agg(*sign).first()
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return ids.join(links, F.col("id") == F.col("u"), "left").select("id", F.coalesce("v", "id").alias("group_id"))
