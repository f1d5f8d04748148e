"""Mixing sources to target weights by capped water-filling.

Each source wants a share of the total that its weight sets, but takes at most
``max_epochs`` times its own size. What capped sources leave is shared among
the others by weight until no target is above its cap. With sources ordered by
cap / weight the capped ones come first, so one running sum finds them all.

A target is met by whole repetitions of every document and one partial
repetition: the documents whose seeded hash is smallest are taken once more,
and the document where the target is reached gives only its first words.
All steps are DataFrame operations, and a rerun with the same seed agrees.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.runtime import fresh_folder

WORD = r"[^\x20\x09-\x0D]+"
# Parts that each source's hash range is cut into; only the part in which the target is reached gets sorted.
PARTS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_epochs: float) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``.

    The sources get the weights in turn, in code point order with a null source
    last. A source of size 0 has target 0.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(everything) - 1) % len(weights) + 1)
    sized = sizes.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
    by_ratio = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, whole = by_ratio.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(1))
    free = F.sum("source_size").over(whole) * F.lit(float(total_share)) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    weight_left = F.sum("_weight").over(whole) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    levels = sized.withColumn("_level", free / weight_left)
    # The final level is that of the first source which stays under its cap.
    under = F.min(F.when(F.col("_level") * F.col("_weight") < F.col("_cap"), F.struct(F.col("_cap") / F.col("_weight"), "_level"))).over(whole)["_level"]
    target = F.least("_cap", F.coalesce(under * F.col("_weight"), F.col("_cap")))
    return levels.withColumn("target", target).select("source", "source_size", "target")


def mix_plan(docs: DataFrame, weights: Sequence[float], total_share: float = 1.5, max_epochs: float = 2.0, seed: int = 17,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """Sized rows ``(id, source, size, draw)`` and, per source, what it takes:
    ``(source, source_size, target, copies, cut, cut_words, cut_size)``.

    A row is taken ``copies`` times, once more if its ``draw`` is below ``cut``;
    rows at ``cut`` share ``cut_words`` in proportion to their size.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("draw"),
    )
    path = fresh_folder(spark, "document-sizes")
    rows.write.parquet(path)
    rows = spark.read.parquet(path)
    part = F.shiftright("draw", 64 - PARTS.bit_length() + 1)
    parts = rows.groupBy("source", part.alias("part")).agg(F.sum("size").alias("size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total_share, max_epochs)
    targets = targets.withColumn("copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long"))
    targets = targets.withColumn("extra", F.floor(F.col("target") - F.col("copies") * F.col("source_size")).cast("long"))
    running = Window.partitionBy("source").orderBy("part")
    reached = parts.withColumn("upto", F.sum("size").over(running)).join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    reached = reached.where("upto > extra AND upto - size <= extra").select("source", "part", (F.col("extra") - F.col("upto") + F.col("size")).alias("left"))
    inner = rows.withColumn("part", part).join(reached.withColumnRenamed("source", "_source").withColumnRenamed("part", "_part"),
                                                (F.col("part") == F.col("_part")) & F.col("source").eqNullSafe(F.col("_source")))
    draws = inner.groupBy("source", "draw").agg(F.sum("size").alias("size"), F.first("left").alias("left"))
    draws = draws.withColumn("upto", F.sum("size").over(Window.partitionBy("source").orderBy("draw")))
    cuts = draws.where("upto > left AND upto - size <= left").select(
        F.col("source").alias("_source"), F.col("draw").alias("cut"), (F.col("left") - F.col("upto") + F.col("size")).alias("cut_words"), F.col("size").alias("cut_size"))
    plan = targets.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source", "extra")
    path = fresh_folder(spark, "source-plan")
    plan.write.parquet(path)
    return rows, spark.read.parquet(path)


def _part_words() -> Column:
    """Words that a row gives to the partial repetition."""
    return (
        F.when(F.col("draw") < F.col("cut"), F.col("size"))
        .when(F.col("draw") == F.col("cut"), F.floor(F.col("size") * F.col("cut_words") / F.col("cut_size")))
        .otherwise(0).cast("long")
    )


def mixed_sizes(docs: DataFrame, weights: Sequence[float], **options) -> DataFrame:
    """``(id, size, source, source_size, target, taken)`` for every row: ``taken``
    is how many of its words the mix takes, repeats counted.

    A null or blank text has size 0 and gives nothing; a null source is a source
    of its own. ``options`` are those of ``mix_plan``.
    """
    rows, plan = mix_plan(docs, weights, **options)
    planned = rows.join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    taken = F.col("copies") * F.col("size") + _part_words()
    return planned.select("id", "size", "source", "source_size", "target", taken.alias("taken"))


def mix_documents(docs: DataFrame, weights: Sequence[float], **options) -> DataFrame:
    """The mixed rows themselves, with the columns of ``docs``: each row as often
    as the mix takes it, and the last words short where a target is reached.

    A null or blank text has no words and counts for nothing; it stays as often as
    whole repetitions are taken of its source. Repeated rows are each taken as often
    as the others, and an empty table gives an empty mix."""
    id_col, text_col, source_col = (options.get(k, v) for k, v in (("id_col", "doc_id"), ("text_col", "text"), ("source_col", "source")))
    _, plan = mix_plan(docs, weights, **options)
    # The columns of docs stay in a struct, so none of them can clash with those used here.
    drawn = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("own_source"), F.xxhash64(F.lit(options.get("seed", 17)), F.col(id_col), F.col(text_col)).alias("draw"))
    drawn = drawn.join(plan, F.col("own_source").eqNullSafe(F.col("source")))
    text = F.col("row")[text_col]
    partial = F.when(F.col("draw") == F.col("cut"), F.floor(word_count(text) * F.col("cut_words") / F.col("cut_size"))).otherwise(0)
    whole = F.col("copies") + F.when(F.col("draw") < F.col("cut"), 1).otherwise(0)
    counts = F.concat(F.array_repeat(F.lit(-1).cast("long"), whole.cast("int")), F.when(partial > 0, F.array(partial.cast("long"))).otherwise(F.array().cast("array<long>")))
    copies = drawn.select("row", F.explode(counts).alias("words"))
    # Cut between words: each piece is a word with the white space before it.
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    first = F.array_join(F.slice(pieces, 1, F.greatest(F.col("words"), F.lit(0)).cast("int")), "")
    mixed = F.when(F.col("words") < 0, text).otherwise(first)
    return copies.select(*[(mixed if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
