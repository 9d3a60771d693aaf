"""Finds benchmark passages in a training corpus through a positional inverted index.

Each run of ``window`` benchmark words is looked up by its rarest word, counted
over the whole corpus. The index stores where those words stand in the training
texts, with the words beside them; a posting is a match where the neighbouring
words of both sides agree at the same offsets. Neighbouring windows mostly share
their rarest word, so a passage costs a few lookups instead of one per window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.common import nested, read, stored, text_key

#: A word is a run of ASCII letters and digits and anything beyond ASCII. All other characters separate; A-Z count as a-z.
SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Words in a row that count as a leaked passage; a shorter item must occur as a whole.
WINDOW = 10
#: Share of the words around a rare word that must stand near it for a proximity match.
NEAR_SHARE = 0.8
#: Lookup words held in memory at a time (a few tens of MB). More words are looked up in several passes.
TERMS_PER_PASS = 500_000


def terms(text: Column) -> Column:
    """The words of a text in order; none for null."""
    plain = F.translate(text, UPPER + SEPARATORS, UPPER.lower() + " " * len(SEPARATORS))
    return F.coalesce(F.array_remove(F.split(plain, " "), ""), F.array().cast("array<string>"))


def _occurrences(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``key, words, pos, term`` for every place in ``docs`` where a ``wanted`` term stands."""
    wanted = stored(wanted.select("term").distinct())
    passes = max(1, -(-wanted.count() // TERMS_PER_PASS))
    placed = docs.select(text_key(F.col("text")).alias("key"), terms(F.col("text")).alias("words")).select(
        "key", "words", F.posexplode_outer("words").alias("pos", "term"))
    parts = [F.pmod(F.xxhash64("term"), F.lit(passes)) == n for n in range(passes)]
    return reduce(DataFrame.unionAll, [placed.join(F.broadcast(wanted.filter(part)), "term") for part in parts])


def lookups(items: DataFrame, docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``term, item_id, before, after, need``: the rare words by which to find each item's windows.

    ``before`` holds the item's words left of the term, nearest first, ``after``
    those right of it; ``need`` is the length of a full match. Windows with a
    word that no training text has are left out, as they cannot occur.
    """
    items = stored(items.select("item_id", terms(F.col("text")).alias("words")).distinct().filter(F.size("words") > 0))
    placed = items.select("item_id", "words", F.posexplode("words").alias("pos", "term"))
    counts = _occurrences(docs, placed).groupBy("term").agg(F.count("*").alias("uses"))
    ranked = placed.join(counts, "term", "left").groupBy("item_id", "words").agg(
        F.array_sort(F.collect_list(F.struct("pos", F.coalesce("uses", F.lit(0)).alias("uses")))).alias("ranks"))
    by_use = F.transform("ranks", lambda r: F.struct(r["uses"].alias("uses"), r["pos"].alias("pos")))
    need = F.least(F.size("words"), F.lit(window))
    rarest = F.transform(F.sequence(F.lit(1), F.size("words") - F.col("need") + 1), lambda s: F.array_min(F.slice("by_use", s, F.lit(window))))
    chosen = ranked.withColumns({"by_use": by_use, "need": need}).select(
        "item_id", "words", "need", F.explode(F.array_distinct(rarest)).alias("pick")).filter("pick.uses > 0")
    at = F.col("pick.pos")
    return chosen.select(
        F.element_at("words", at + 1).alias("term"), "item_id", *_beside(at, window), "need")


def _beside(at: Column, window: int) -> list[Column]:
    """The up to ``window - 1`` words on either side of position ``at``, nearest first."""
    left = F.greatest(at - window + 1, F.lit(0))
    return [F.reverse(F.slice("words", left + 1, at - left)).alias("before"), F.slice("words", at + 2, F.lit(window - 1)).alias("after")]


def _agreeing(one: str, other: str) -> Column:
    """How many leading elements two arrays share."""
    same = F.zip_with(one, other, lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, F.lit(False))
    return F.when(differs > 0, differs - 1).otherwise(F.size(same)).cast("int")


def passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Matches of benchmark ``items`` (``item_id, text``) in ``docs`` (``text``).

    Returns ``key`` (of the text, see ``text_key``), ``item_id``, ``start`` and
    ``end`` (word positions, end exclusive) and ``exact``. Exact matches are runs
    of equal words that hold whole windows, and together cover every such word.
    The others are proximity matches: most of the words around a rare word stand
    near it, in any order. Null texts and texts without words match nothing.
    """
    wanted = stored(lookups(items, docs, window))
    index = stored(_occurrences(docs, wanted).select("term", "key", "pos", *_beside(F.col("pos"), window)))
    met = index.alias("d").join(wanted.alias("i"), "term").select(
        "key", "item_id", "pos", "need", _agreeing("d.before", "i.before").alias("left"), _agreeing("d.after", "i.after").alias("right"),
        F.array_distinct(F.concat("i.before", "i.after")).alias("around"), F.concat("d.before", "d.after").alias("found"))
    exact = F.col("left") + 1 + F.col("right") >= F.col("need")
    near = F.size(F.array_intersect("around", "found")) >= F.greatest(F.lit(NEAR_SHARE) * F.size("around"), F.lit(1))
    return met.filter(exact | near).select(
        "key", "item_id", (F.col("pos") - F.col("left")).alias("start"), (F.col("pos") + F.col("right") + 1).alias("end"), exact.alias("exact"))


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per distinct text with a match: ``key, n_hit, item_ids, near_ids``.

    ``n_hit`` counts the words inside exact matches, each once. An item without
    an id takes part in it but has no id to list.
    """
    found = passages(docs, items, window)
    item = F.col("item_id").cast("string")
    merged = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda a, s: F.struct(
            F.greatest(a["end"], s["end"]).alias("end"),
            (a["total"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"]))).alias("total")))
    return found.groupBy("key").agg(
        F.collect_set(F.when(F.col("exact"), F.struct("start", "end"))).alias("spans"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), item))).alias("item_ids"),
        F.array_sort(F.collect_set(F.when(~F.col("exact"), item))).alias("near_ids"),
    ).select("key", merged["total"].cast("long").alias("n_hit"), "item_ids", F.array_except("near_ids", "item_ids").alias("near_ids"))


def without_benchmark(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` whose text holds no exact benchmark passage; rows without text stay."""
    leaks = contamination(docs, items, window).filter("n_hit > 0").select("key")
    return nested(docs).join(leaks, "key", "left_anti").select("row.*")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words and benchmark items found in every document."""
    docs = read(spark, folder, "documents")
    found = contamination(docs, read(spark, folder, "benchmark"))
    none = F.array().cast("array<string>")
    rows = docs.select("doc_id", text_key(F.col("text")).alias("key"), F.size(terms(F.col("text"))).cast("long").alias("n_words"))
    ids = F.coalesce("item_ids", none)
    hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return rows.join(found, "key", "left").select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
        F.size(F.coalesce("near_ids", none)).cast("long").alias("n_near_items"))
