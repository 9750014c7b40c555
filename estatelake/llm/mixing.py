"""Mixing sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies: the
source's target size divided by its size. The expected copies are summed
along the source, one random offset is added, and a document is emitted once
for every integer boundary that its stretch of the sum crosses. So a document
gets the expected number rounded down or up, never more.

Documents stand in the order of their size, so that every stretch of the sum
takes small and large documents in their true proportion and the taken size
stays near the target. No task sums a whole source: the order is cut into
pieces (size class, then a hash of the key), each piece is summed by itself,
and what the pieces before it hold comes from a table of one row a piece.

The sums are integers, so that reruns give the same copies whatever the order
in which tasks end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# One whole copy in the integer sums.
COPY = 10_000_000
# Documents in one piece, about.
PIECE_ROWS = 1_000


def cycled_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Give the sources (column ``source``), in code point order with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))


def source_targets(totals: DataFrame, share: float, stop: float) -> DataFrame:
    """(source, source_size, weight) -> the same with ``target``.

    The targets add up to ``share`` of all sizes, divided by weight. A target
    stops at ``stop`` times its source's size, and what it leaves goes to the
    others by weight, until none is above. That is the one level L at which
    the targets least(stop * size, L * weight) reach the sum: sources are
    taken in the order in which a rising level fills them. Sources without a
    positive weight get nothing. One row a source, so one task holds them.
    """
    full = F.col("source_size") * F.lit(float(stop))
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(0.0)
    rows = totals.withColumns({"weight": weight, "_full": F.when(weight > 0, full).otherwise(0.0),
                               "_fills_at": F.when(weight > 0, full / weight)})
    order = Window.orderBy(F.col("_fills_at").asc_nulls_last(), F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(1))
    rows = rows.withColumn("_rank", F.row_number().over(order))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    wanted = F.sum("source_size").over(every) * F.lit(float(share))
    left = wanted - F.coalesce(F.sum("_full").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(after)
    rows = rows.withColumn("_level", F.when(open_weight > 0, left / open_weight))
    level = F.min(F.when(F.col("_level") <= F.col("_fills_at"), F.struct("_rank", "_level"))).over(every)["_level"]
    target = F.when(F.col("weight") > 0, F.least(F.col("_full"), F.coalesce(level * F.col("weight"), F.col("_full"))))
    return rows.withColumn("target", F.coalesce(target, F.lit(0.0))).select("source", "source_size", "weight", "target")


def mix(docs: DataFrame, size: Column, weights: list[float], share: float = 1.0, stop: float = 2.0,
        key: str = "doc_id", source: str = "source", seed: int = 17) -> DataFrame:
    """Add to every row ``size``, ``source_size``, ``target`` (both of its source) and ``copies``.

    ``size`` gives what the sources are measured in (null counts as 0). The
    weights go to the sources in turn, in code point order, null last; the
    targets add up to ``share`` of all sizes. Rows of a null source form one
    source. Rows of size 0 may be emitted, which changes no sum; a source
    whose rows all have size 0 gets no copies. Equal rows count one by one.
    Input columns named as an added one are replaced. An empty table stays
    empty.
    """
    kept = [c for c in docs.columns if c.lower() not in {"size", "source_size", "target", "copies"}]
    size = F.coalesce(size.cast("long"), F.lit(0))
    rows = docs.select(F.struct(*kept).alias("row"), size.alias("size"), F.col(source).alias("source"),
                       F.xxhash64(F.lit(seed), F.col(key)).alias("tie"),
                       F.floor(F.log2(size + 1) * 4).alias("size_class"))
    classes = rows.groupBy("source", "size_class").agg(F.sum("size").alias("class_size"), F.count("*").alias("n_docs"))
    totals = classes.groupBy("source").agg(F.sum("class_size").alias("source_size"))
    targets = source_targets(cycled_weights(totals, weights), share, stop)
    expected = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * COPY)).otherwise(0)
    classes = (classes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
               .select(F.col("source").alias("of"), F.col("size_class").alias("in_class"), "source_size", "target",
                       expected.cast("long").alias("expected"), F.ceil(F.col("n_docs") / PIECE_ROWS).alias("pieces")))
    rows = (rows.join(classes, F.col("source").eqNullSafe(F.col("of")) & (F.col("size_class") == F.col("in_class")))
            .drop("of", "in_class")
            .withColumn("piece", F.struct("size_class", F.pmod("tie", "pieces").alias("part"))))
    pieces = rows.groupBy("source", "piece").agg(F.sum("expected").alias("held"))
    ahead = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(COPY))
    pieces = pieces.select(F.col("source").alias("of"), F.col("piece").alias("in_piece"),
                           (offset + F.coalesce(F.sum("held").over(ahead), F.lit(0))).alias("start"))
    within = (Window.partitionBy("source", "piece").orderBy("size", "tie")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    end = F.col("start") + F.sum("expected").over(within)
    copies = F.floor(end / COPY) - F.floor((end - F.col("expected")) / COPY)
    return (rows.join(pieces, F.col("source").eqNullSafe(F.col("of")) & (F.col("piece") == F.col("in_piece")))
            .withColumn("copies", copies.cast("int"))
            .select("row.*", "size", "source_size", "target", "copies"))


def emit_copies(mixed: DataFrame) -> DataFrame:
    """Each mixed row as often as its ``copies`` say, without the columns that ``mix`` added."""
    return (mixed.filter(F.col("copies") > 0)
            .withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .drop("size", "source_size", "target", "copies"))
