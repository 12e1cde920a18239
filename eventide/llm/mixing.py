"""Mixing of sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventide.llm.storage import settle

BLANK = r"[^\x20\x09-\x0D]+"
SLICE_ROWS = 1 << 14  # documents of one source that a task orders at a time, about


def word_count(text: str | Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(BLANK)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], budget_share: float, max_repeats: int) -> DataFrame:
    """``sizes`` (source, source_size) with the words each source should give.

    Sources ordered by code point, null last, take the ``weights`` in turn.
    They share ``budget_share`` times all words by weight; what would take a
    source above ``max_repeats`` times its size goes to the others by weight.
    The level at which the sources' caps stop it is found in one pass over the
    sources in the order in which they reach their caps.
    """
    by_name = W.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    every = W.partitionBy(F.lit(0))
    rows = sizes.withColumn("weight", F.lit(list(weights))[F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))].cast("double"))
    rows = rows.withColumn("cap", F.col("source_size") * F.lit(float(max_repeats))).withColumn("full_at", F.col("cap") / F.col("weight"))
    by_cap = every.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(W.unboundedPreceding, -1)
    budget = F.sum("source_size").over(every) * F.lit(budget_share)
    level = (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    rows = rows.withColumn("level", level).withColumn("place", F.row_number().over(by_cap))
    share = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("place", "level"))).over(every)["level"]
    target = F.least("cap", F.col("weight") * F.coalesce(share, F.lit(float("inf"))))
    return rows.select("source", "source_size", target.alias("target"))


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: tuple[int, ...] = (5, 2, 1),
    budget_share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """One row for each row of ``docs``: how often the mix takes it, and when.

    Each source queues its documents in a random but fixed order, the whole
    queue again for each repeat.  A copy's virtual finish time is the number of
    its source's words up to its end, divided by the source's target.  Read by
    finish time, the queues advance in proportion to their targets, and the
    budget, which is the targets' sum, is spent at time 1.  There the order is
    cut.  The words that a source then still lacks are made up by the one
    further copy of a document that fits the gap best, if that helps.

    Columns: id, source, ``size`` (words), ``source_size``, ``target``,
    ``copies`` (0 to ``max_repeats``), ``taken`` (size times copies) and
    ``finish`` (of the first copy).  Null is a source of its own, after all
    others.  Texts without words have size 0 and are taken with the queue.
    Rows that are equal in id and size are told apart by nothing and may finish
    together, so they are taken or left together.
    """
    queue = settle(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
            F.xxhash64(F.lit(seed), F.col(id_col).cast("string")).alias("turn"),
        ),
        "queue",
    )
    sums = queue.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    targets = source_targets(sums.select("source", "source_size"), weights, budget_share, max_repeats)
    sources = settle(targets.join(sums.select(F.col("source").alias("s"), "docs"), F.col("source").eqNullSafe(F.col("s"))).drop("s"), "sources")

    # The turn is spread evenly, so equal ranges of it hold like numbers of documents.
    slices = F.ceil(F.col("docs") / SLICE_ROWS)
    place = F.floor((F.shiftrightunsigned("turn", 1) / F.lit(float(1 << 63))) * slices)
    placed = _with_source(queue, sources).withColumn("slice", place)
    ahead = (
        placed.groupBy("source", "slice").agg(F.sum("size").alias("words"))
        .withColumn("ahead", F.sum("words").over(W.partitionBy("source").orderBy("slice")) - F.col("words"))
        .select(F.col("source").alias("s"), F.col("slice").alias("p"), "ahead")
    )
    inside = F.sum("size").over(W.partitionBy("source", "slice").orderBy("turn", "id", "size"))
    queued = (
        placed.withColumn("inside", inside)
        .join(ahead, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("p")))
        .withColumn("end", F.col("inside") + F.col("ahead"))
    )
    copies = sum(
        (F.when(F.col("end") + F.lit(k) * F.col("source_size") <= F.col("target"), 1).otherwise(0) for k in range(max_repeats)), F.lit(0)
    )
    taken = settle(queued.select("id", "source", "size", "turn", "source_size", "target", "end", copies.alias("copies")), "taken")

    gap = (
        taken.groupBy("source").agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap"))
        .select(F.col("source").alias("s"), "gap")
    )
    spare = taken.where((F.col("copies") < max_repeats) & (F.col("size") > 0)).join(gap, F.col("source").eqNullSafe(F.col("s")))
    miss = F.abs(F.col("gap") - F.col("size"))
    best = (
        spare.where(miss < F.col("gap"))
        .groupBy("source").agg(F.min(F.struct(miss.alias("miss"), "turn", "id", "size")).alias("best"))
        .select(F.col("source").alias("s"), "best")
    )
    extra = (F.col("id").eqNullSafe(F.col("best.id")) & (F.col("size") == F.col("best.size"))).cast("int")
    final = F.col("copies") + F.when(F.col("copies") < max_repeats, F.coalesce(extra, F.lit(0))).otherwise(0)
    return taken.join(best, F.col("source").eqNullSafe(F.col("s")), "left").select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        final.alias("copies"), (F.col("size") * final).alias("taken"), F.coalesce(F.try_divide("end", "target"), F.lit(0.0)).alias("finish"),
    )


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    named = sources.withColumnRenamed("source", "s")
    return rows.join(named, F.col("source").eqNullSafe(F.col("s"))).drop("s")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", **settings) -> DataFrame:
    """The rows of ``docs`` that the mix takes, as often as it takes them, in the mix's order.

    The order is global: the finish time rises from one partition to the next
    and within each.  Of a document taken twice, the second copy follows the
    source's whole queue.  Rows without an id are known by a digest of all their
    columns, so that equal ones are taken or left together.  Rows beyond the
    budget are left out.
    """
    digest = F.concat(F.lit("\x01"), F.sha2(F.to_json(F.struct(*docs.columns)), 256))
    keyed = docs.withColumn("__key", F.coalesce(F.col(id_col).cast("string"), digest))
    chosen = mix(keyed, "__key", source_col, text_col, **settings).where(F.col("copies") > 0)
    chosen = chosen.groupBy(F.col("__key")).agg(
        F.max("copies").alias("__copies"), F.min("finish").alias("__finish"), F.coalesce(F.min(F.try_divide("source_size", "target")), F.lit(0.0)).alias("__lap")
    )
    turns = F.explode(F.sequence(F.lit(0), F.col("__copies") - 1)).alias("__turn")
    rows = keyed.join(chosen, "__key").select("*", turns)
    order = (F.col("__finish") + F.col("__turn") * F.col("__lap")).alias("__order")
    rows = rows.select(*docs.columns, order)
    return rows.repartitionByRange("__order").sortWithinPartitions("__order", id_col).select(*docs.columns)
