"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words.  Its documents are laid out by
size, their expected copies are added up along that order, and a document is
emitted once for every whole number that its stretch of the running sum (moved
by one random offset per source) crosses.  Copies thus differ from the
expectation by less than one, and since neighbours have like sizes, a source
misses its target by at most about one largest document.  Of several offsets
drawn for a source, the one that comes nearest to its target is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.sequence import ordered_scan
from sluice.session import work_dir

WEIGHTS = (3, 1, 2)
OFFSETS = 16
WORD = r"[^\x20\x09-\x0D]+"
SALTS = 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``sizes(source, size)`` -> ``source, source_size, target``, one row per source.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words by weight.  No target exceeds ``most`` times its
    source's size; the excess goes to the others by weight.  The targets are
    ``min(weight * level, most * size)`` for the one level that spends it all:
    sources fill up in the order of size over weight.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((rank - 1) % len(weights) + 1).cast("int"))
    per = per.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    filled = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    level = ((F.sum("source_size").over(every) * float(share) - F.coalesce(F.sum("cap").over(filled), F.lit(0.0)))
             / F.sum("weight").over(rest))
    # a source is full if the level at its turn reaches its cap; the first that isn't sets the level of the rest
    per = per.withColumn("level", level).withColumn(
        "open_level", F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level")))
    final = F.first("open_level", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return per.select("source", "source_size",
                      F.least("cap", F.coalesce(F.col("weight") * final, F.col("cap"))).alias("target"))


def _join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add what ``sources`` has for each ``key``; rows of one source are spread over many tasks."""
    copies = sources.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(SALTS)).cast("int")).join(copies, ["key", "salt"]).drop("salt")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                seed: int = 0) -> DataFrame:
    """``docs(doc_id, text, source, ...)`` -> ``doc_id, source, size, source_size, target, copies, taken``.

    ``size`` counts the words between white space, 0 for a null text;
    ``taken = copies * size``.  Texts without words are not taken.  Null is a
    source of its own.  Repeated rows are sampled each.  The same seed gives
    the same copies.
    """
    work_dir(docs.sparkSession)
    # one letter for each word, then without the space between them: no array of all words of a long text
    size = F.length(F.translate(F.regexp_replace("text", WORD, "w"), " \t\n\x0b\x0c\r", ""))
    size = F.coalesce(size, F.lit(0)).cast("long")
    sizes = docs.select("doc_id", "source", size.alias("size"))
    # one key for null and none of the real sources
    keyed = sizes.select("*", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
                         F.xxhash64("doc_id", F.lit(seed)).alias("shuffled"),
                         F.monotonically_increasing_id().alias("row")).checkpoint()
    placed = ordered_scan(keyed, ["key"], ["size", "shuffled", "row"])
    targets = source_targets(placed.select("source", "size"), weights, share, most).select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"), "source_size", "target")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    placed = _join_sources(placed, targets).withColumn("expected", expected)

    def copies(offset: Column) -> Column:
        upto = F.floor(F.col("seq") * F.col("expected") + offset)
        before = F.floor((F.col("seq") - 1) * F.col("expected") + offset)
        return F.when(F.col("size") > 0, F.least(upto - before, F.ceil(F.lit(float(most))))).otherwise(0).cast("long")

    drawn = [F.pmod(F.xxhash64("key", F.lit(seed), F.lit(k)), F.lit(1 << 20)) / F.lit(float(1 << 20))
             for k in range(OFFSETS)]
    missed = placed.groupBy("key").agg(*[F.abs(F.sum(copies(o) * F.col("size")) - F.first("target")).alias(f"m{k}")
                                         for k, o in enumerate(drawn)])
    offsets = missed.select("key", F.array_min(F.array(*[
        F.struct(F.col(f"m{k}").alias("missed"), o.alias("offset")) for k, o in enumerate(drawn)])).offset.alias("offset"))
    return (_join_sources(placed, offsets).withColumn("copies", copies(F.col("offset")))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each repeated as often as the mix takes it."""
    taken = mix_sources(docs, **options).filter("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    times = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"))  # so that no names clash
    return rows.join(taken, F.col("row.doc_id").eqNullSafe(F.col("doc_id"))).select("row", times.alias("time")).select("row.*")
