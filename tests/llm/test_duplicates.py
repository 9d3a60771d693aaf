"""Near duplicates among vectors and texts, and the components they form."""

from __future__ import annotations

import numpy as np
from llm.corpus import documents, groups, words
from pyspark.sql import functions as F

from plantpulse.llm import embeddings, minhash
from plantpulse.llm.graph import connected_components


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(30, i) for i in range(31, 60)] + [(70, 71), (71, 72), (72, 70), (80, 80)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    low = groups(81, links)
    assert found == {i: low[i] for i in {x for link in links for x in link} - {80}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_vectors_against_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((12, 16))
    vectors = [list(map(float, centres[i % 12] + draw.standard_normal(16) * 0.25)) for i in range(300)]
    vectors[7] = vectors[19] = vectors[3]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0, None] + [0.0] * 14, [float("inf")] * 16, []]
    rows = [(i, v, None if i % 40 == 39 else i % 3) for i, v in enumerate(vectors + odd)]
    found = {r["vec_id"]: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = [(a, b) for a in range(300) for b in range(a) if rows[a][2] is not None and rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= embeddings.MIN_COSINE]
    assert len(links) > 100
    low = groups(len(rows), links)
    assert [found[i]["component_id"] for i in range(len(rows))] == low
    assert [found[i]["n_links"] for i in range(len(rows))] == [sum(i in link for link in links) for i in range(len(rows))]


def test_signatures_estimate_weighted_similarity():
    base = words(1, 400)
    bags = [minhash.shingles(" ".join(base[:300] + ["again"] * n + base[300:300 + m])) for n, m in ((0, 0), (100, 0), (300, 90), (3000, 0))]
    signed = np.concatenate([minhash.signatures([bag]) for bag in bags])
    for i in range(4):
        for j in range(i):
            assert abs((signed[i] == signed[j]).mean() - minhash.similarity(bags[i], bags[j])) < 0.17


def test_text_groups(spark):
    base = words(3, 200)
    edited = [" ".join(base[:10 * i] + ["edit"] + base[10 * i + 1:]) for i in range(1, 12)]
    texts = [" ".join(base), *edited, " ".join(base[:100] + words(4, 100)), "two words", "two words", "two", "", "", None, " ".join(words(5, 6000))]
    docs = documents(spark, texts)
    kept = sorted(r["doc_id"] for r in minhash.without_near_duplicates(docs).collect())
    assert kept == [0, 12, 13, 15, 16, 18, 19]
    assert minhash.without_near_duplicates(docs.limit(0)).count() == 0


def test_pairs_in_a_crowd_of_similar_texts(spark):
    common, texts = words(7, 300), []
    for i in range(300):
        own = words(100 + i, 40)
        texts += [" ".join(common + own), " ".join(common + own[:10] + words(5000 + i, 30))]
    bags = [minhash.shingles(t) for t in texts[:4]]
    assert minhash.similarity(bags[0], bags[1]) > minhash.MIN_SIMILARITY > minhash.similarity(bags[0], bags[2]) > 0.75
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.join(minhash.near_duplicate_groups(docs), minhash.text_key(docs["text"]) == F.col("key")).collect()
    assert {r["doc_id"]: r["group_id"] for r in found} == {i: i - i % 2 for i in range(600)}


def test_groups_without_an_id_or_with_the_same_one(spark):
    one, two, three, four = (" ".join(words(i, 50)) for i in range(20, 24))
    docs = spark.createDataFrame([(None, one), (None, two), (None, two), (7, three), (7, four), (8, four), (None, None), (None, None)], "doc_id long, text string")
    kept = [(r["doc_id"], r["text"]) for r in minhash.without_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(None, one), (None, two), (7, three), (7, four), (None, None), (None, None)], key=str)
