"""Mixing document sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents that may be served several times.
A document's virtual finish time is the source's cumulative word count divided
by the source's weight, so that serving documents in the order of that time
gives each source words in proportion to its weight for as long as it has any.
The mix ends where the words served reach the budget: the size of all sources.
Documents are served whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.llm.common import WORD, read

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: How often a document may be served.
MAX_EPOCHS = 3
#: Slices of the shuffled order; each holds its share of even the largest source.
SLICES = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``queue, source_size, weight, target`` from ``queue, source_size``, one row per source.

    The budget, the sum of all sizes, is reached at one virtual time. A source is exhausted by then if its ``max_epochs`` servings end
    earlier; its unused share goes to the others by weight. The windows see one
    row per source, a table as small as the list of weights.
    """
    by_name = Window.orderBy("queue")
    everything = Window.partitionBy()
    ends = Window.orderBy("ends_at", "nth")
    cap = F.col("source_size") * max_epochs
    placed = (
        sizes.withColumn("nth", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("nth") % len(weights) + 1).cast("int")))
        .withColumn("ends_at", cap / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything))
        .withColumn("left_before", F.col("budget") - F.sum(cap).over(ends) + cap)
        .withColumn("weight_from", F.sum("weight").over(everything) - F.sum("weight").over(ends) + F.col("weight"))
    )
    # The first source, by end time, that the budget does not exhaust sets the cut.
    exhausted = F.col("ends_at") * F.col("weight_from") <= F.col("left_before")
    cut = F.min(F.when(~exhausted, F.struct("ends_at", "nth", (F.col("left_before") / F.col("weight_from")).alias("at")))).over(everything)["at"]
    return placed.withColumn("cut_at", F.coalesce(cut, F.lit(0.0))).select(
        "queue", "source_size", "weight", F.least(cap.cast("double"), F.col("weight") * F.col("cut_at")).alias("target"))


def fair_mix(docs: DataFrame, seed: int = 7, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
             keep: list[str] | None = None) -> DataFrame:
    """The schedule of the mix: the rows of ``docs`` (``doc_id, source, text``) as the struct ``row``, all columns or those to ``keep``.

    Beside it stand ``size, source_size, target`` and ``servings``: an array with
    ``epoch``, ``virtual_finish`` and ``words`` of each time the document is
    served. A document in service when the budget is reached is served if at least
    half of it belongs to the mix, so each source ends within half a document of
    its target.

    The order within a source is a hash of seed, id and text: reruns agree, and
    equal rows follow one another, each served for itself. A null text has no
    words and is never served; a null source is a source of its own, last in
    order. Running totals are summed per slice of the shuffled order first, so
    that no task sees a whole source.
    """
    shuffled = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("~")).alias("queue"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        shuffled.alias("shuffled"),
        F.shiftrightunsigned(shuffled, 65 - SLICES.bit_length()).cast("int").alias("slice"),
    )
    slices = rows.groupBy("queue", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("queue").agg(F.sum("slice_size").alias("source_size")), weights, max_epochs)
    upto = Window.partitionBy("queue").orderBy("slice")
    starts = slices.select("queue", "slice", (F.sum("slice_size").over(upto) - F.col("slice_size")).alias("slice_start"))
    inside = Window.partitionBy("queue", "slice").orderBy("shuffled").rowsBetween(Window.unboundedPreceding, 0)
    queued = rows.withColumn("through", F.sum("size").over(inside)).join(starts.join(targets, "queue"), ["queue", "slice"])
    return queued.select(
        "row", "size", "source_size", "target",
        _servings(F.col("slice_start") + F.col("through"), max_epochs).alias("servings"))


def _servings(through: Column, max_epochs: int) -> Column:
    """When each epoch serves a document whose last word is the source's ``through``-th, while the source's share lasts."""

    def serve(epoch: int) -> Column:
        finish = through + epoch * F.col("source_size")
        return F.struct(
            F.lit(epoch).alias("epoch"), (finish / F.col("weight")).alias("virtual_finish"),
            F.when(finish - F.col("size") / 2 <= F.col("target"), F.col("size")).otherwise(0).alias("words"))

    return F.filter(F.array(*[serve(e) for e in range(max_epochs)]), lambda s: s["words"] > 0)


def mixed_documents(docs: DataFrame, seed: int = 7, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mixed corpus in training order: the columns of ``docs`` plus ``epoch`` and ``virtual_finish``.

    Range-sorted by virtual finish time. Columns of ``docs`` named like the added
    ones give way to them.
    """
    docs = docs.drop("epoch", "virtual_finish")
    served = fair_mix(docs, seed, weights, max_epochs).select("row", F.explode("servings").alias("serving"))
    return served.select("row.*", "serving.epoch", "serving.virtual_finish").orderBy("virtual_finish", "doc_id", "epoch")


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, in the order of first service."""
    taken = F.aggregate("servings", F.lit(0).cast("long"), lambda total, s: total + s["words"])
    mix = fair_mix(read(spark, folder, "documents"), keep=["doc_id"])
    return mix.select(
        "row.doc_id", "size", "source_size", "target", taken.alias("taken"),
        F.try_element_at("servings", F.lit(1))["virtual_finish"].alias("virtual_finish"),
    ).orderBy("virtual_finish", "doc_id")
