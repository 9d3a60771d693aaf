"""Removes personal data and the words that give it away.

Patterns find the protected entities: e-mail and IP addresses, card and phone
numbers. What stands in a text with an entity can still reveal it after it is gone,
such as the name of an address's owner. The corpus tells which words do: a word
discloses an entity by their pointwise mutual information, as a share of the
entity's own information. At 1 the word never occurs without the entity. Most
addresses and numbers occur once, so words are also held against each kind of
entity as a whole. Words above a threshold are generalised to a placeholder, words
above a higher one removed, wherever they stand in the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.common import nested, read, stored, text_key

#: Kinds of entity in order. The runs are possessive and begin where a run begins, so that long texts are read once.
EMAIL_CHARS = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{EMAIL_CHARS})){EMAIL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain at least to be searched for a kind.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][0-9\x20-]{11}", "phone": r"\+[0-9]"}
SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"
OCTET = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: A whole word stands between white space; closing punctuation may follow it.
BEFORE, AFTER = r"(?<=\s)", r"(?=[.,;:!?)]*\s)"
TERM = rf"{BEFORE}\p{{L}}+{AFTER}"
#: A word counts if it would meet an entity so often by chance with at most this probability.
BY_CHANCE = 0.01
#: Shares of an entity's information from which a word is generalised, and from which it is removed.
GENERALISE_AT, REMOVE_AT = 0.8, 0.95
#: Elements of a long array that are worked on at a time.
BLOCK = 256


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
        "card": F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column) -> Column:
    """An array in runs of ``BLOCK`` elements; one empty run if it has none."""
    return _once(items, lambda all_items: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(all_items), F.lit(1)), F.lit(BLOCK)), lambda at: F.slice(all_items, at, F.lit(BLOCK))))


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array of integers, from 0, under ``combine`` (such as a sum or a maximum).

    Totals are collected per block, as appending to an array copies it.
    """
    none = F.array().cast("array<int>")

    def totals(block: Column, before: Column) -> Column:
        return F.aggregate(block, none, lambda done, n: F.concat(done, F.array(combine(F.coalesce(F.try_element_at(done, F.lit(-1)), before), n))))

    begin = F.struct(F.lit(0).alias("last"), F.array().cast("array<array<int>>").alias("done"))
    return F.aggregate(_blocks(numbers), begin, lambda state, block: F.struct(
        F.aggregate(block, state["last"], combine).alias("last"),
        F.concat(state["done"], F.array(totals(block, state["last"]))).alias("done")), lambda state: F.flatten(state["done"]))


def matches(text: Column, pattern: str | Column) -> Column:
    """All matches of a pattern as an array of ``start, end, value``; ``end`` is exclusive, both count code points."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def placed(pieces: Column) -> Column:
        ends = running(F.transform(pieces, lambda p: F.length(p["gap"]) + F.length(p["value"])), lambda a, b: a + b)
        return F.zip_with(pieces, ends, lambda p, end: F.struct(
            (end - F.length(p["value"])).alias("start"), end.alias("end"), p["value"].alias("value")))

    found = _once(values, lambda v: F.arrays_zip(F.slice(gaps, F.lit(1), F.size(v)).alias("gap"), v.alias("value")))
    return _once(found, placed)


def _entities_of(kind: str, text: Column) -> Column:
    spans = F.transform(
        F.filter(matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"])),
        lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value")))
    return F.when(text.rlike(HINTS[kind]), spans).otherwise(F.array().cast(SPANS))


def entities(text: Column) -> Column:
    """The protected entities of a text as an array of ``kind, start, end, value``, by kind, then start. None for null."""
    return F.coalesce(F.concat(*[_entities_of(kind, text) for kind in PATTERNS]), F.array().cast(SPANS))


def _sure(texts: Column, share: Column, chance: Column) -> Column:
    """Whether a word that meets an entity in ``texts`` texts, a share of all it stands in, does so by more than chance (Chernoff's bound).

    The first of the texts says nothing: any word of a text meets its entities once.
    """
    n = texts / share - 1
    p = (texts - 1) / n
    rest = F.greatest(1 - p, F.lit(1e-12))
    return (p > chance) & (n * (p * F.log(p / chance) + rest * F.log(rest / (1 - chance))) >= -F.log(F.lit(BY_CHANCE)))


def disclosing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``key, told``: the words of each text that give away an entity in it, as an array of ``form, disclosure``.

    ``found`` holds ``key, entities, searched`` per row of ``docs`` with entities,
    ``searched`` being the text. Document frequencies count all documents; for the
    confidence in them copies of one text count once, so that a copied page alone
    discloses nothing.
    """
    texts = found.groupBy("key").agg(F.count("*").alias("copies"), F.first("entities").alias("entities"), F.first("searched").alias("searched"))
    names = F.array_distinct(F.concat(F.transform("entities", lambda e: F.concat_ws(":", e["kind"], F.lower(e["value"]))), F.transform("entities", lambda e: e["kind"])))
    held = texts.select("key", "copies", F.explode(names).alias("entity"))
    entity_use = held.groupBy("entity").agg(F.sum("copies").alias("n_entity"), F.count("*").alias("texts")).filter("texts > 1").drop("texts")
    held = held.join(entity_use, "entity").groupBy("key").agg(F.collect_list(F.struct("entity", "n_entity")).alias("held"))
    forms = F.array_distinct(F.regexp_extract_all(_padded("searched"), F.lit(TERM), F.lit(0)))
    texts = stored(texts.select("key", "copies", forms.alias("forms")).join(held, "key"))
    terms = F.array_distinct(F.transform("forms", lambda form: F.lower(form)))
    pairs = texts.select("copies", "held", F.explode(terms).alias("term")).select("copies", "term", F.explode("held").alias("e")).groupBy(
        F.col("e.entity").alias("entity"), "term").agg(
        F.sum("copies").alias("n_both"), F.count("*").alias("texts"), F.first("e.n_entity").alias("n_entity")).filter("texts > 1")
    words = F.array_distinct(F.split(F.translate(F.lower("text"), "\t\n\r.,;:!?()", " " * 11), " "))
    term_use = docs.select(F.explode_outer(words).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    total = docs.agg(F.count("*").alias("n"))
    chance = F.col("n_entity") / F.col("n")
    share = F.col("n_both") / F.greatest("n_term", "n_both")
    scored = pairs.join(term_use, "term").crossJoin(F.broadcast(total)).filter(chance < 1).filter(_sure(F.col("texts"), share, chance)).select(
        "entity", "term", (F.log(share / chance) / -F.log(chance)).alias("disclosure")).filter(F.col("disclosure") >= GENERALISE_AT)
    told = texts.select("key", F.explode("forms").alias("form")).withColumn("term", F.lower("form")).join(scored, "term")
    return told.join(texts.select("key", F.explode("held.entity").alias("entity")), ["key", "entity"]).groupBy("key", "form").agg(
        F.max("disclosure").alias("disclosure")).groupBy("key").agg(F.collect_list(F.struct("form", "disclosure")).alias("told"))


def _padded(text: str) -> Column:
    return F.concat(F.lit(" "), text, F.lit(" "))


def personal_data(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``key, entities, terms`` per row of ``docs`` (``text``), with the columns named in ``keep``.

    ``entities`` are the pattern matches, ``terms`` all places of the words that
    disclose one of them (``start, end, disclosure``). A null text counts as empty.
    """
    entity_list = entities(F.coalesce("text", F.lit("")))
    slim = docs.select(*keep, text_key(F.col("text")).alias("key"), F.col("text").alias("searched"), entity_list.alias("entities"))
    found = stored(slim.withColumn("searched", F.when(F.size("entities") > 0, F.col("searched"))))
    told = disclosing_terms(docs, found.filter(F.size("entities") > 0))
    pattern = F.concat(F.lit(f"{BEFORE}(?:"), F.array_join(F.col("told.form"), "|"), F.lit(f"){AFTER}"))
    terms = F.transform(matches(_padded("searched"), pattern), lambda m: F.struct(
        (m["start"] - 1).alias("start"), (m["end"] - 1).alias("end"), F.try_element_at(F.map_from_entries("told"), m["value"]).alias("disclosure")))
    none = F.array().cast("array<struct<start:int,end:int,disclosure:double>>")
    return found.join(told, "key", "left").select(*keep, "key", "entities", F.when(F.col("told").isNull(), none).otherwise(terms).alias("terms"))


def replaced(text: Column, spans: Column) -> Column:
    """A text with each of its ``spans`` (``start, end, label``, sorted) replaced by its label.

    Of overlapping spans the first one is named and all are removed.
    """
    def cut(span: Column, at: Column) -> Column:
        return F.struct(at.alias("at"), span["start"].alias("start"), span["label"].alias("label"))

    def joined(cuts: Column) -> Column:
        # The part of the text around a block is taken out first: finding a position means reading up to it.
        first = F.get(cuts, F.lit(0))["at"]
        part = F.substring(text, first + 1, F.element_at(cuts, -1)["start"] - first)
        return _once(part, lambda p: F.array_join(F.transform(
            cuts, lambda c: F.concat(F.substring(p, c["at"] - first + 1, c["start"] - c["at"]), c["label"])), ""))

    def rebuilt(ends: Column) -> Column:
        cuts = F.filter(F.zip_with(spans, F.slice(ends, F.lit(1), F.size(spans)), cut), lambda c: c["start"] >= c["at"])
        return F.concat(F.array_join(F.transform(_blocks(cuts), joined), ""), F.substring(text, F.element_at(ends, -1) + 1, F.length(text)))

    ends = running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
    return F.when(F.size(spans) > 0, _once(F.concat(F.array(F.lit(0)), ends), rebuilt)).otherwise(text)


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with every entity and disclosing word replaced in ``text``; an ``n_chars`` column follows the new text.

    Entities become their kind in brackets. Null texts stay null.
    """
    spans = personal_data(docs).filter(F.size("entities") > 0).dropDuplicates(["key"]).select("key", F.array_sort(F.concat(
        F.transform("entities", lambda e: F.struct(e["start"].alias("start"), e["end"].alias("end"), F.concat(F.lit("["), F.upper(e["kind"]), F.lit("]")).alias("label"))),
        F.transform("terms", lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.when(t["disclosure"] >= REMOVE_AT, "").otherwise("[TERM]").alias("label"))),
    )).alias("spans"))
    rows = nested(docs).join(spans, "key", "left")
    row = F.col("row").withField("text", replaced(F.col("row.text"), F.col("spans")))
    clean = rows.select(F.when(F.col("spans").isNull(), F.col("row")).otherwise(row).alias("row"), F.col("spans").isNotNull().alias("changed"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("changed"), F.length("row.text")).otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)
        clean = clean.withColumn("row", F.col("row").withField("n_chars", length))
    return clean.select("row.*")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data and words that disclose it."""
    found = personal_data(read(spark, folder, "documents").select("doc_id", "text"), keep=("doc_id",))

    def place(kind: Column, span: Column) -> Column:
        return F.concat_ws(":", kind, span["start"].cast("string"), span["end"].cast("string"))

    base = F.transform("entities", lambda e: place(e["kind"], e))
    every = F.concat(base, F.transform("terms", lambda t: place(F.lit("term"), t)))

    def count(kind: str) -> Column:
        return F.size(F.filter("entities", lambda e: e["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(kind) for kind in PATTERNS], F.sha2(F.concat_ws(",", base), 256).alias("base_sha256"), F.concat_ws(",", every).alias("spans"),
        F.size("terms").cast("long").alias("n_terms"))
