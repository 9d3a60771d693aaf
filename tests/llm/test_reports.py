"""The reports over a folder of tables, digests included, against plain implementations; columns with awkward names."""

from __future__ import annotations

import hashlib
import re

import pytest
from llm.corpus import words
from llm.test_text_search import PERSONAL, plain_entities, plain_repeats
from pyspark.sql import functions as F

from plantpulse.llm import decontamination, minhash, pii, quality, repeats

ITEMS = [(7, " ".join(words(1, 30))), (12, "Solo Item"), (31, " ".join(words(1, 30)[5:25])), (None, "only here"), (3, None), (4, "")]
TEXTS = PERSONAL + [
    " ".join(words(2, 20) + words(1, 30)[3:17] + words(3, 9)), " ".join(words(1, 30)[:9]), "the SOLO, item; solo item only here",
    *[" ".join(words(40 + i, 11 * i) + words(8, 90)[i:70 + 4 * i] + words(60 + i, 30)) for i in range(5)], "again " * 120]


def digest(parts: list[str], by: str = ",") -> str:
    return hashlib.sha256(by.join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_personal_data_report(spark, folder):
    rows = {r["doc_id"]: r for r in pii.personal_data_report(spark, folder).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        found = plain_entities(text)
        spans = [f"{kind}:{start}:{end}" for kind, start, end in found]
        assert rows[i]["base_sha256"] == digest(spans)
        assert rows[i]["spans"].split(",")[:len(spans)] == spans
        assert [rows[i][f"n_{k}"] for k in pii.PATTERNS] == [sum(f[0] == k for f in found) for k in pii.PATTERNS]


def plain_hits(text: str | None) -> tuple[int, int, list[str]]:
    def split(t: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))

    have, hit, ids = split(text), set(), set()
    for item_id, item in ITEMS:
        want = split(item)
        size = min(len(want), decontamination.WINDOW)
        windows = {tuple(want[i:i + size]) for i in range(len(want) - size + 1)} if want else set()
        at = [i for i in range(len(have) - size + 1) if tuple(have[i:i + size]) in windows]
        hit.update(p for i in at for p in range(i, i + size))
        ids.update([str(item_id)] if at and item_id is not None else [])
    return len(have), len(hit), sorted(ids)


def test_contamination_report(spark, folder):
    rows = {r["doc_id"]: r for r in decontamination.contamination_report(spark, folder).collect()}
    for i, text in enumerate(TEXTS):
        n_words, n_hit, ids = plain_hits(text)
        row = rows[i]
        assert (row["n_words"], row["n_hit"], row["n_items"], row["items_sha256"], row["contaminated"]) == (
            n_words, n_hit, len(ids), digest(ids), n_hit > 0)


def test_repeat_report(spark, folder):
    rows = {r["doc_id"]: r for r in repeats.repeat_report(spark, folder).collect()}
    for i, kept in plain_repeats(list(enumerate(TEXTS))).items():
        n_words = len((TEXTS[i] or "").split())
        assert (rows[i]["n_words"], rows[i]["n_removed"], rows[i]["kept_sha256"]) == (n_words, n_words - len(kept.split()), digest([kept]))


def test_many_overlapping_spans_are_replaced(spark):
    text = "".join(words(5, 2000))
    spans = sorted((start, start + 1 + start % 9, f"<{start % 10}>") for start in range(3, len(text) - 10, 6))
    plain, at = "", 0
    for start, end, label in spans:
        plain += text[at:start] + label if start >= at else ""
        at = max(at, end)
    docs = spark.createDataFrame([(text, spans), ("untouched", [])], "text string, spans array<struct<start:int,end:int,label:string>>")
    new = docs.select(pii.replaced(F.col("text"), F.col("spans"))).collect()
    assert [r[0] for r in new] == [plain + text[at:], "untouched"]


def test_short_names_beside_an_address(spark):
    # Names and addresses are made up for the test.
    told = [f"{' '.join(words(i, 40))} Qi Wuz, qi.wuz@mail.example.org {' '.join(words(i + 50, 40))}" for i in range(6)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(told + [" ".join(words(i, 60)) for i in range(100, 190)])], "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in pii.sanitised(docs).collect()}
    assert not any(re.search(r"\b(Qi|Wuz)\b", clean[i]) for i in range(6))


def test_stages_keep_columns_of_any_name(spark):
    schema = "doc_id long, text string, n_chars int, row string, key string, spans int, component int, group_id int, `a.b` int, score int, _key int"
    texts = ["write to a@b.org now", "write to a@b.org now", " ".join(words(1, 30)), None, ""]
    docs = spark.createDataFrame([(i, t, len(t or ""), "r", "k", i, i, i, i, i, i) for i, t in enumerate(texts)], schema)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    for kept, ids in (
        (quality.good_documents(docs, labels), [0, 1, 2, 3, 4]), (minhash.without_near_duplicates(docs), [0, 2, 3, 4]),
        (decontamination.without_benchmark(docs, items), [0, 1, 3, 4]), (pii.sanitised(docs), [0, 1, 2, 3, 4]),
    ):
        assert kept.columns == docs.columns
        rows = kept.orderBy("doc_id").collect()
        assert [r["doc_id"] for r in rows] == [r["a.b"] for r in rows] == [r["_key"] for r in rows] == ids
    first = pii.sanitised(docs).filter("doc_id = 0").first()
    assert (first["text"], first["n_chars"]) == ("write to [EMAIL] now", len("write to [EMAIL] now"))
