"""Benchmark passages, personal data and repeated passages against plain implementations."""

from __future__ import annotations

import re

from llm.corpus import DOC_SCHEMA, documents, words

from plantpulse.llm import decontamination, pii, repeats
from plantpulse.llm.common import text_key


def test_benchmark_passages(spark):
    item, short = words(1, 30), ["Solo", "Item"]
    texts = [
        " ".join(words(2, 20) + item[5:16] + words(3, 9)), " ".join(item[:9]), ", ".join(w.upper() for w in item), "solo item", "item solo",
        "", None, "... --", " ".join(item[:12] * 2), " ".join(words(4, 3000)) + " " + " ".join(item[20:]),
    ]
    docs = documents(spark, texts)
    items = spark.createDataFrame([(7, " ".join(item)), (12, " ".join(short)), (None, " ".join(item)), (3, None), (4, "")], "item_id long, text string")
    found = decontamination.contamination(docs, items)
    by_key = {bytes(r["key"]): (r["n_hit"], r["item_ids"]) for r in found.collect() if r["n_hit"]}
    keys = {r["doc_id"]: r["k"] and bytes(r["k"]) for r in docs.select("doc_id", text_key(docs["text"]).alias("k")).collect()}
    assert {i: by_key[k] for i, k in keys.items() if k in by_key} == {
        0: (11, ["7"]), 2: (30, ["7"]), 3: (2, ["12"]), 8: (24, ["7"]), 9: (10, ["7"])}
    assert sorted(r["doc_id"] for r in decontamination.without_benchmark(docs, items).collect()) == [1, 1, 4, 5, 6, 7]


def test_no_benchmark_and_no_documents(spark):
    docs, none = documents(spark, ["some words here", "more"]), spark.createDataFrame([], "item_id long, text string")
    assert decontamination.without_benchmark(docs, none).count() == docs.count()
    assert decontamination.contamination(docs.limit(0), none).count() == 0


# Addresses and numbers are made up for the test.
PERSONAL = [
    "mail a.b@c.example.org or x@y, also q@w@e.de.", "1.2.3.4.5.6.7.8 300.1.1.1 001.02.3.255", "4111 1111 1111 1111, 4111-1111-1111-1112",
    "+49 (30) 123-4567 8 +1 ++12345678901", "é@b.c ü+491234567890é", "", None, "1 " * 30000, "a.b@" * 5000 + "c.d", "4111111111111111" * 2,
]


def plain_entities(text: str | None) -> list[tuple[str, int, int]]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind: str, value: str) -> bool:
        digits = [int(c) for c in value if c.isdigit()]
        if kind == "ip":
            return all(int(part) <= 255 for part in value.split("."))
        if kind == "card":
            doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text or "") if valid(k, m.group())]


def test_personal_data_positions(spark):
    docs = documents(spark, PERSONAL)
    for row in pii.personal_data(docs, keep=("doc_id", "text")).collect():
        assert [(e["kind"], e["start"], e["end"]) for e in row["entities"]] == plain_entities(row["text"])


def test_words_beside_an_entity_disclose_it(spark):
    told = [f"{' '.join(words(i, 40))} Zorblat, zorb@mail.example.org {' '.join(words(i + 50, 40))}" for i in range(4)]
    docs = documents(spark, told + [" ".join(words(i, 60)) for i in range(100, 140)])
    clean = {r["doc_id"]: r["text"] for r in pii.sanitised(docs).collect()}
    assert all("[EMAIL]" in clean[i] and "Zorblat" not in clean[i] and "zorb" not in clean[i] for i in range(4))
    assert all(clean[i] == " ".join(words(i + 96, 60)) for i in range(4, 44))
    assert pii.sanitised(docs).columns == docs.columns


def test_words_far_from_an_entity_and_beside_unique_ones(spark):
    # Names and addresses are made up for the test.
    far = [f"Zorblat {' '.join(words(i, 60))} zorb@mail.example.org {' '.join(words(i + 50, 40))} Zorblat." for i in range(4)]
    unique = [f"{' '.join(words(i + 200, 40))} Quuxley, q{i}@mail{i}.example.org {' '.join(words(i + 250, 40))}" for i in range(6)]
    docs = documents(spark, far + unique + [" ".join(words(i, 60)) for i in range(300, 400)])
    clean = {r["doc_id"]: r["text"] for r in pii.sanitised(docs).collect()}
    assert not any("Zorblat" in clean[i] for i in range(4))
    assert not any("Quuxley" in clean[i] for i in range(4, 10))


def plain_repeats(rows: list[tuple[int, str | None]]) -> dict[int, str]:
    first: dict[tuple, int] = {}
    split = {i: (t or "").split() for i, t in rows}
    for i, w in split.items():
        for k in range(len(w) - repeats.WINDOW + 1):
            first.setdefault(tuple(w[k:k + repeats.WINDOW]), i)
    kept = {}
    for i, w in split.items():
        gone = {p for k in range(len(w) - repeats.WINDOW + 1) if first[tuple(w[k:k + repeats.WINDOW])] < i for p in range(k, k + repeats.WINDOW)}
        kept[i] = " ".join(x for p, x in enumerate(w) if p not in gone)
    return kept


def test_repeated_passages(spark):
    passage, other = words(1, 90), words(2, 49)
    texts = [" ".join(words(10 + i, 13 * i) + passage[i:70 + 3 * i] + words(30 + i, 40)) for i in range(7)]
    texts += [" ".join(other), " ".join(other + ["x"]), " ".join(["x"] + other), texts[0], "again " * 300, "again " * 55, None, "", "  \t"]
    docs = documents(spark, texts)
    cut = {r["doc_id"]: r["kept"] for r in repeats.without_repeats(docs).collect()}
    for i, kept in plain_repeats(list(enumerate(texts))).items():
        assert cut.get(i, " ".join((texts[i] or "").split())) == kept
    assert repeats.without_repeats(spark.createDataFrame([], DOC_SCHEMA)).count() == 0


def test_a_short_text_with_the_id_of_a_repeating_one(spark):
    passage = " ".join(words(1, 60))
    docs = spark.createDataFrame([(1, passage), (2, f"then {passage} end"), (2, "a few words"), (2, "")], "doc_id long, text string")
    cut = {(r["doc_id"], r["kept"]): r["n_removed"] for r in repeats.without_repeats(docs).collect() if r["n_removed"]}
    assert cut == {(2, "then end"): 60}
