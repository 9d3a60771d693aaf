"""Held-out accuracy of the classifiers, page text, WARC round trips, the mix, and the pipeline."""

from __future__ import annotations

import collections
import hashlib

import corpus_pipeline
from conftest import sf_dir
import pytest
from llm.corpus import documents, words
from pyspark.sql import functions as F

from plantpulse.llm import html_text, mixing, quality, toxicity, warc
from plantpulse.llm.labels import held_out


def held_out_accuracy(spark, report, label: str) -> float:
    folder = sf_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = report(spark, folder).filter("held_out and score between 0 and 1").join(labels, "doc_id")
    return scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


def test_quality_and_toxicity_on_held_out_labels(spark):
    assert held_out_accuracy(spark, quality.quality_report, "quality") > 0.98
    assert held_out_accuracy(spark, toxicity.toxicity_report, "toxic") > 0.96


def test_quality_rests_on_the_size_difference(spark):
    folder = sf_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.fit_quality(docs, labels)
    known = docs.filter("text is not null").join(labels.filter("quality is not null"), "doc_id").filter(
        held_out(quality.FOLDS, quality.HELD_OUT)).select("text", "quality").toPandas()
    features, bad = model.features(known.text), known.quality == 0
    assert ((features @ model.weights < 0) & bad).sum() > 0.9 * bad.sum()
    features[:, [1, 3]] = features[:, [1, 3]].mean(axis=0)
    assert ((features @ model.weights < 0) & bad).sum() < 0.5 * bad.sum()


def test_classifiers_without_labels(spark):
    docs, none = documents(spark, ["a b", "c", None, ""]), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.good_documents(docs, none).count() == docs.count()
    assert toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, none)).filter("score < 0.5").count() == docs.count()


PAGE = """<html><head><title>no</title></head><body><nav><a href=x>Home</a></nav><div class="cookie-notice">We use cookies to make this page work better</div>
<article><header><h1>A &amp; B</h1></header><p>One <b>bold</b>
 word.<p>Two.<div class="ad">Buy one and get another one for free today</div><script>var a = "</p>";</script></article>
<section id="comments"><p>I have read this with interest and want to say so</p></section><footer>&copy; us</footer>"""


def test_page_text(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p"), (5, "<!-- open"), (6, "x" * 10)], "page_id long, html string")
    text = {r["page_id"]: r["text"] for r in html_text.with_article_text(pages).collect()}
    assert text[1] == "A & B\nOne bold word.\nTwo." and text[2] == text[3] == text[5] == ""


PARAGRAPH = "A sentence of the article that goes on for a while, as sentences in articles do, with no link in it."


@pytest.mark.parametrize("page, text", [
    (f"<head><title>no</title><body><article><h1>Head</h1><p>{PARAGRAPH}</article>", f"Head\n{PARAGRAPH}"),
    (f'<div class="content has-sidebar"><article><p>{PARAGRAPH}</p></article></div>', PARAGRAPH),
    (f'<div class="sidebar left"><article><p>{PARAGRAPH}</p></article></div>', PARAGRAPH),
    (f'<article><p>{PARAGRAPH}<p class="ad">Buy one and get another one for free today<p>{PARAGRAPH}</article>', f"{PARAGRAPH}\n{PARAGRAPH}"),
    (f'<article><p>{PARAGRAPH}</article><div id="comments"><article><p>{PARAGRAPH}</article></div>', PARAGRAPH),
])
def test_articles_in_unusual_markup(spark, page, text):
    assert html_text.article_text(page, html_text.fit_block_tree(spark)) == text


def test_warc_round_trip(spark, tmp_path):
    long = "é" * 60
    rows = [(3, "u", long), (1, None, long), (2, "a\r\nb", long), (None, "n", long), (5, "s", "short"), (6, "s", "short"), (7, "e", None), (2 ** 60 + 1, "c", "x\r\n\r\nWARC/1.1\r\n" * 200)]
    records = warc.page_records(spark.createDataFrame(rows, "page_id long, url string, html string"))
    streams = warc.write_archives(records.coalesce(2), f"{tmp_path}/streams")
    archives = warc.normalise_archives(spark.createDataFrame(streams.toPandas()), f"{tmp_path}/archives").toPandas()
    assert archives["records"].sum() == len(rows)
    read = {r["page_id"]: r for r in warc.read_archives(spark.createDataFrame(archives[["archive"]])).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in read.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("revisit", 1), None: ("revisit", 1), **{i: ("response", None) for i in (5, 6, 7, 2 ** 60 + 1)}}
    for page, _, html in rows:
        payload = (html or "").encode()
        assert (read[page]["payload_bytes"], read[page]["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Shares the total by weight; sources that would exceed three times their size stop there and the others share the rest."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full: dict[str | None, float] = {}
    while True:
        rest = sum(sizes.values()) - sum(full.values())
        open_weight = sum(weight[s] for s in names if s not in full)
        share = {s: rest * weight[s] / open_weight for s in names if s not in full}
        over = {s: 3.0 * sizes[s] for s in share if share[s] > 3 * sizes[s]}
        if not over:
            return full | share
        full |= over


def test_mix_meets_its_targets(spark):
    docs = documents(spark, [" ".join(words(i, 5 + i % 60 if i % 4 else 2)) for i in range(400)] + [None, ""])
    mix = mixing.fair_mix(docs).select("row.source", "size", "source_size", "target", F.aggregate(
        "servings", F.lit(0).cast("long"), lambda total, s: total + s["words"]).alias("taken")).collect()
    sizes, taken, targets = collections.Counter(), collections.Counter(), {}
    for r in mix:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
        assert r["taken"] in [r["size"] * times for times in range(4)]
    assert targets == pytest.approx(plain_targets(sizes)) and any(targets[s] == 3 * sizes[s] for s in sizes)
    assert all(abs(taken[s] - targets[s]) <= 65 for s in sizes)


def test_mixed_texts_are_whole(spark):
    docs = documents(spark, [f"{i}\n  two   spaces " + " ".join(words(i, i % 9)) for i in range(50)])
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == [*docs.columns, "epoch", "virtual_finish"]
    assert mixed.select("doc_id", "text").exceptAll(docs.select("doc_id", "text").union(docs.select("doc_id", "text")).union(docs.select("doc_id", "text"))).isEmpty()
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_pipeline_stages_keep_columns(spark):
    folder = sf_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert kept.count() > 0.9 * docs.count() or name == "quality"
    assert corpus_pipeline.run(spark, folder).count() > 500
