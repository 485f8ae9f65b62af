"""Mixing sources to target weights by a low-discrepancy schedule of equal blocks of words.

Each source's documents are shuffled and laid end to end into a stream of words, cut into blocks. The
schedule's slots are points of the van der Corput sequence; a point falls into one source's share of
the unit interval, and the slot's rank among that source's slots says which block of its stream it
takes. Any stretch of the schedule therefore holds the sources close to their shares. A stream that is
used up starts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelfill.llm.common import shuffle_partitions, stored, sum_before

BLOCK_WORDS = 2_048


def cyclic_weights(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, .. ``cycle``, repeating, over the sources in code point order, NULL last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sizes.withColumn("weight", ((F.row_number().over(order) - 1) % cycle + 1).cast("double"))


def capped_targets(weighted: DataFrame, most: float = 3.0) -> DataFrame:
    """Adds ``target``: words per source, in proportion to weight and adding up to all words.

    No source gets over ``most`` times its own size; what it can't take is shared out again among the
    others. ``weighted`` has one row per source: ``source, source_size, weight``.
    """
    level, full = 0.0, F.col("source_size") * most
    while True:
        at_limit = full <= F.col("weight") * F.lit(level)
        total, taken, weight = weighted.agg(
            F.sum("source_size"), F.sum(F.when(at_limit, full).otherwise(0.0)),
            F.sum(F.when(at_limit, 0.0).otherwise(F.col("weight")))).first()
        if not total or not weight or (higher := (total - taken) / weight) <= level * (1 + 1e-12):
            break
        level = higher
    return weighted.withColumn("target", F.least(full, F.col("weight") * F.lit(level)).cast("double"))


def van_der_corput(number: Column) -> Column:
    """The number's binary digits mirrored at the point: 1, 2, 3 become 1/2, 1/4, 3/4."""
    digits = F.bin(number)
    return F.conv(F.reverse(digits), 2, 10).cast("double") / F.pow(F.lit(2.0), F.length(digits))


def _shares(sources: DataFrame, cells: int) -> DataFrame:
    """Each source's interval of the unit interval, one row for each of ``cells`` equal cells it meets."""
    order = Window.orderBy("source_key")
    slots = F.sum("slots").over(order.rowsBetween(Window.unboundedPreceding, 0))
    whole = F.sum("slots").over(Window.partitionBy())
    return (sources.where("slots > 0")
            .withColumn("high", slots / whole).withColumn("low", (slots - F.col("slots")) / whole)
            .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * cells), F.floor(F.col("high") * cells)))))


def schedule(sources: DataFrame, seed: int = 0) -> DataFrame:
    """``slot, source_key, rank``: which block of its stream each source gives at each slot.

    ``sources`` has ``source_key, slots``. The ranks of a source are 0 to slots-1 exactly: ranks that
    the sequence gives beyond are left out, and the few that it falls short of follow at the end.
    """
    spark = sources.sparkSession
    total, count = sources.agg(F.sum("slots"), F.count(F.lit(1))).first()
    total, cells = int(total or 0), 4 * max(count, shuffle_partitions(spark))
    points = (spark.range(1, total + 1).withColumnRenamed("id", "slot").withColumn("point", van_der_corput(F.col("slot")))
              .withColumn("cell", F.floor(F.col("point") * cells)))
    chosen = (points.join(_shares(sources, cells), "cell").where("point >= low and point < high")
              .select("slot", "source_key", "slots", F.lit(1).cast("long").alias("one"),
                      # The order of slots as a 64-bit number from least to greatest.
                      ((F.col("slot") / F.lit(total + 1.0) - 0.5) * F.lit(1.99 * 2.0**63)).cast("long").alias("slot_order")))
    ranked = sum_before(chosen, ["source_key"], "slot_order", ["slot"], "one", "rank")
    given = ranked.groupBy("source_key").agg(F.count(F.lit(1)).alias("given"))
    late = (sources.join(given, "source_key", "left").where("slots > coalesce(given, 0)")
            .withColumn("rank", F.explode(F.sequence(F.coalesce("given", F.lit(0)), F.col("slots") - 1)))
            .select((F.col("rank") + total + 1).alias("slot"), "source_key", "rank"))
    return ranked.where("rank < slots").select("slot", "source_key", "rank").unionByName(late)


def mix(docs: DataFrame, weights=cyclic_weights, block_words: int = BLOCK_WORDS, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Mixes ``docs`` (``doc_id, source, size``) and returns two tables.

    The first has a row per document: ``doc_id, source, size, source_size, target, stream_start``. The
    second is the mixture: ``slot, source_key, doc_id, stream_start, piece_start, piece_size``, the
    words of each document that each slot takes; a source's pieces add up to its target rounded down.

    ``weights`` adds ``weight`` to a table of ``source, source_size``. NULL is a source like others.
    Documents without words have no pieces. Repeated rows each count. Reruns give the same mixture.
    """
    # Sizes come from texts: they are counted once, and every later step reads three narrow columns.
    rows = stored(docs.select("doc_id", "source", F.col("size").cast("long").alias("size")), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(capped_targets(weights(sizes))
                     .withColumn("source_key", F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name")))
                     .withColumn("words", F.floor("target")), "sources")
    length = F.greatest("source_size", F.lit(1))
    sources = (sources.withColumn("blocks", F.ceil(F.col("source_size") / block_words))
               .withColumn("slots", F.floor(F.col("words") / length) * F.col("blocks")
                           + F.ceil((F.col("words") % length) / block_words)))
    placed = rows.withColumn("shuffled", F.xxhash64("doc_id", "size", F.lit(seed)))
    streams = stored(sum_before(placed, ["source"], "shuffled", ["doc_id"], "size", "stream_start")
                     .drop("shuffled").join(sources.select(F.col("source").alias("of"), "source_key", "source_size", "target"),
                                            F.col("source").eqNullSafe(F.col("of"))).drop("of"), "streams")
    pieces = (streams.where("size > 0")
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("stream_start") / block_words),
                                                        F.floor((F.col("stream_start") + F.col("size") - 1) / block_words))))
              .withColumn("from", F.greatest("stream_start", F.col("block") * block_words))
              .withColumn("to", F.least(F.col("stream_start") + F.col("size"), (F.col("block") + 1) * block_words)))
    plan = (schedule(sources.select("source_key", "slots"), seed)
            .join(sources.select("source_key", "blocks", "words", F.col("source_size").alias("stream_size")), "source_key")
            .withColumn("block", F.col("rank") % F.col("blocks"))
            # Words that the source still has to give when this round of its stream begins.
            .withColumn("left", F.col("words") - F.floor(F.col("rank") / F.col("blocks")) * F.col("stream_size"))
            .select("slot", "source_key", "block", "left"))
    mixture = (pieces.join(plan, ["source_key", "block"])
               .withColumn("piece_size", F.least("to", "left") - F.col("from")).where("piece_size > 0")
               .select("slot", "source_key", "doc_id", "stream_start",
                       (F.col("from") - F.col("stream_start")).alias("piece_start"), "piece_size"))
    return streams, mixture


def words_taken(streams: DataFrame, mixture: DataFrame) -> DataFrame:
    """``streams`` with ``taken``: the words the mixture takes of each document, repeats counted."""
    taken = mixture.groupBy("source_key", "stream_start").agg(F.sum("piece_size").alias("taken"))
    used = streams.where("size > 0").join(taken, ["source_key", "stream_start"], "left")
    unused = streams.where("size = 0").withColumn("taken", F.lit(0).cast("long"))
    return used.withColumn("taken", F.coalesce("taken", F.lit(0))).unionByName(unused).drop("source_key")
