"""Interleaving document sources so that every stretch of the corpus has the target mix.

Each source is cut into blocks of equal text length. A source with weight w is due its k-th
block not before slot (k-1)/w and not after slot k/w, the windows of proportionate-fair
scheduling. Filling each slot with the released block of the earliest deadline meets them all,
so at no point is a source a whole block ahead of or behind its share.

Weights are parts of a fixed number of slots, after which the schedule repeats. It is therefore
computed once for one period, whatever the size of the corpus, and joined to the blocks.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitefit.sources.tables import materialize, new_work_dir

#: Slots in a period at least: weights are multiples of one thousandth or less.
PERIOD = 1000
#: Slots a period has for each source at least, so that a slot for each hardly shifts the weights.
SOURCE_SLOTS = 10
BLOCK_CHARS = 100_000
#: Running lengths within a source are summed in this many parts, so that no task holds a source.
PARTS = 1024


def tempered_weights(totals: DataFrame, power: float) -> DataFrame:
    """Weight each source by its text length to ``power``: under 1, small sources gain."""
    return totals.select("source", F.pow(F.col("chars").cast("double"), F.lit(power)).alias("weight"))


def slot_parts(weights: DataFrame, period: int) -> DataFrame:
    """Whole slots per period for each source, at least one each, ``period`` in all."""
    every = Window.partitionBy()
    order = Window.orderBy(F.desc("rest"), F.col("source").asc_nulls_first())
    exact = weights.where("weight > 0").select(
        "source", (F.col("weight") / F.sum("weight").over(every)
                   * (F.lit(period) - F.count(F.lit(1)).over(every))).alias("exact"))
    return exact.select("source", (F.floor("exact") + 1).alias("whole"), (F.col("exact") - F.floor("exact")).alias("rest")).select(
        "source", (F.col("whole") + (F.row_number().over(order) <= F.lit(period) - F.sum("whole").over(every)).cast("int")).cast("int").alias("parts"))


def schedule(parts: DataFrame, period: int) -> DataFrame:
    """``source``, ``nth`` (its block within the period), ``slot`` and ``parts``: ``period`` rows.

    Each slot looks at every source, so the work grows with the square of their number.
    """
    step = f"""
      aggregate(sequence(0, {period - 1}),
        named_struct('done', transform(sources, s -> 0L), 'slots', cast(array() AS array<int>)),
        (state, t) -> transform(array(array_min(transform(
            filter(sequence(0, size(sources) - 1), i ->
              state.done[i] < sources[i].parts
              AND state.done[i] * {period} div sources[i].parts <= t),
            i -> struct(((state.done[i] + 1) * {period} + sources[i].parts - 1) div sources[i].parts AS deadline, i AS i)))),
          next -> named_struct(
            'done', transform(state.done, (d, i) -> d + if(i = next.i, 1, 0)),
            'slots', concat(state.slots, array(next.i))))[0],
        state -> state.slots)"""
    one = parts.agg(F.sort_array(F.collect_list(F.struct("source", "parts"))).alias("sources")).where("size(sources) > 0")
    slots = one.select("sources", F.posexplode(F.expr(step)).alias("slot", "i")).select(
        "slot", F.expr("sources[i].source").alias("source"), F.expr("sources[i].parts").alias("parts"))
    turn = Window.partitionBy("source").orderBy("slot")
    return slots.withColumn("nth", F.row_number().over(turn) - 1)


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, power: float = 0.5,
                block_chars: int = BLOCK_CHARS, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """``doc_id``, ``source``, ``slot`` and ``place``: reading by slot, then place, gives the mix.

    ``weights`` holds ``source`` and ``weight``; without it, weights follow each source's text
    length to ``power``. Every document of a weighted source gets a slot and none is repeated:
    once a source has run out, its slots stay empty and the others keep their proportions. A
    null source is a source; a null text has length 0. Sources that ``weights`` leaves out or
    gives no positive weight are not part of the mix. Ties and repeated rows take neighbouring
    places. There can be any number of sources; extra columns are ignored, an empty table stays
    empty, and only the length of a text matters, however long it is.
    """
    spark = docs.sparkSession
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    sized = materialize(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).alias("source"),
                    F.coalesce(F.char_length(text_col), F.lit(0)).cast("long").alias("chars"))
        .withColumn("part", part), new_work_dir(spark, "source-sizes"))
    sums = sized.groupBy("source", "part").agg(F.sum("chars").alias("chars"))
    if weights is None:
        totals = sums.groupBy("source").agg(F.greatest(F.sum("chars"), F.lit(1)).alias("chars"))
        weights = tempered_weights(totals, power)
    weights = materialize(weights, new_work_dir(spark, "weights"))
    period = max(PERIOD, SOURCE_SLOTS * weights.where("weight > 0").count())
    plan = materialize(schedule(slot_parts(weights, period), period), new_work_dir(spark, "schedule"))

    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source", "part", F.coalesce(F.sum("chars").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("source", "part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("inside", F.coalesce(F.sum("chars").over(inside), F.lit(0))).alias("d").join(
        starts.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.part") == F.col("s.part"))
    ).select("doc_id", "d.source", (F.col("start") + F.col("inside")).alias("place"))
    placed = placed.withColumn("block", F.floor(F.col("place") / block_chars))
    parts = plan.select("source", "parts").distinct()
    turns = placed.alias("d").join(F.broadcast(parts).alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))).select(
        "doc_id", "d.source", "place", F.floor(F.col("block") / F.col("parts")).alias("period"),
        (F.col("block") % F.col("parts")).alias("nth"))
    return turns.alias("d").join(
        F.broadcast(plan).alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.nth") == F.col("p.nth"))
    ).select("doc_id", "d.source", (F.col("period") * period + F.col("slot")).alias("slot"), "place")
