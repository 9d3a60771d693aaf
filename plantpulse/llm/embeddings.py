"""Near duplicates among embedding vectors.

Random hyperplanes cut the space; the signs of a vector's products with them form
its bucket key in each of several tables. Vectors of one label that share a
bucket are compared by exact cosine in double precision, as matrix products of
blocks. A pair that meets in several tables counts in the first of them, which
the keys tell, so no list of pairs is ever gathered. Each block reports how many
links every vector has and a few links that hold its groups together, from which
connected components follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.common import read, stored
from plantpulse.llm.graph import connected_components

MIN_COSINE = 0.93
#: The chance that a pair just at the threshold meets in no table, and so goes unseen.
MISSED = 0.0003
#: Vectors that a bucket holds on average; more vectors get more planes, and with them more tables.
BUCKET = 128
SEED = 17
#: Vectors in a block. A larger bucket is compared block against block.
BLOCK = 2048


def table_shape(vectors_per_label: float) -> tuple[int, int]:
    """Tables and planes per table for so many vectors of one label."""
    planes = min(30, max(4, round(np.log2(max(vectors_per_label, 1) / BUCKET))))
    meet = (1 - np.arccos(MIN_COSINE) / np.pi) ** planes
    return int(np.ceil(np.log(MISSED) / np.log(1 - meet))), planes


def bucket_keys(vectors: np.ndarray, tables: int, planes: int) -> np.ndarray:
    """One key per vector and table."""
    normals = np.random.default_rng(SEED).standard_normal((vectors.shape[1], tables * planes))
    signs = (vectors @ normals > 0).reshape(len(vectors), tables, planes)
    return signs @ (1 << np.arange(planes))


def _distinct_vectors(vectors: DataFrame) -> DataFrame:
    """One row per distinct usable vector and label: ``id`` (the smallest), ``copies``, ``label, embedding``."""
    numbers = F.col("embedding").cast("array<double>")
    usable = F.col("label").isNotNull() & F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(numbers, lambda x: x != 0)
    return vectors.filter(usable).groupBy("label", F.transform(numbers, lambda x: x + 0.0).alias("embedding")).agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"))


def _hashed(distinct: DataFrame) -> DataFrame:
    """A row per vector and table with its unit vector and all its keys."""
    size = distinct.agg(F.count("*").alias("vectors"), F.greatest(F.count_distinct("label"), F.lit(1)).alias("labels")).first()
    tables, planes = table_shape(size.vectors / size.labels)

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, rows in batch.groupby(batch.embedding.map(len)):
                vectors = np.stack(rows.embedding.to_numpy()).astype(float)
                vectors /= np.abs(vectors).max(axis=1, keepdims=True)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                keys = bucket_keys(vectors, tables, planes).astype("<i4")
                common = pd.DataFrame({
                    "id": rows.id.to_numpy(), "copies": rows.copies.to_numpy(), "label": rows.label.to_numpy(), "width": width,
                    "unit": [v.tobytes() for v in vectors], "keys": [k.tobytes() for k in keys]})
                for table in range(tables):
                    yield common.assign(bucket=keys[:, table].astype("int32"), table=table)

    return distinct.mapInPandas(
        expand, "id long, copies long, label long, width int, unit binary, keys binary, bucket int, table int")


def _paired_blocks(hashed: DataFrame) -> DataFrame:
    """Adds ``left`` and ``right``, the two blocks of a bucket to compare; a vector goes to every pairing of its block."""
    place = ["label", "width", "table", "bucket"]
    blocks = hashed.groupBy(place).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n")).filter("n > 1").drop("n")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    rows = hashed.join(blocks, place).withColumn("own", own)
    return rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *hashed.columns, "own", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between two blocks of a bucket: ``id, links, root``, the root being a linked vector of smaller id, or the vector itself."""
    rows = rows.sort_values("id", ignore_index=True)
    table, left, right = (int(rows[c].iloc[0]) for c in ("table", "left", "right"))
    unit = np.frombuffer(b"".join(rows.unit), dtype=float).reshape(len(rows), -1)
    keys = np.frombuffer(b"".join(rows["keys"]), dtype="<i4").reshape(len(rows), -1)
    first, second = (np.flatnonzero(rows.own.to_numpy() == block) for block in (left, right))
    links, copies, ids = np.zeros(len(rows), dtype=np.int64), rows.copies.to_numpy(), rows.id.to_numpy()
    found: list[np.ndarray] = []
    for start in range(0, len(first), 256):
        some = first[start:start + 256]
        a, b = np.nonzero(unit[some] @ unit[second].T >= MIN_COSINE)
        a, b = some[a], second[b]
        met_before = (keys[a, :table] == keys[b, :table]).any(axis=1)
        fresh = ~met_before & ((a < b) if left == right else np.full(len(a), True))
        a, b = a[fresh], b[fresh]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        found.append(_forest(a, b))
    pairs = _forest(*np.concatenate(found).T) if found else np.empty((0, 2), dtype=np.int64)
    return pd.concat([
        pd.DataFrame({"id": ids, "links": links, "root": ids})[links > 0],
        pd.DataFrame({"id": ids[pairs[:, 0]], "links": 0, "root": ids[pairs[:, 1]]})])


def _forest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Links that join the same groups as the pairs ``a, b`` do, at most one per element."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        x, y = top(x), top(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
    return np.array([(x, top(x)) for x in parent], dtype=np.int64).reshape(-1, 2)


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` per row of ``vectors`` (``vec_id, embedding, label``).

    Vectors link when their labels are equal and their cosine is at least
    ``MIN_COSINE``. Vectors without label, zero vectors and vectors with null or
    non-finite components link with nothing. Equal vectors are compared once and
    count as often as they occur. Rows that repeat an id each count as a vector.
    """
    distinct = stored(_distinct_vectors(vectors))
    place = ["label", "width", "table", "bucket", "left", "right"]
    compared = stored(_paired_blocks(stored(_hashed(distinct))).groupBy(place).applyInPandas(
        lambda rows: _compare(rows), "id long, links long, root long"))
    components = connected_components(compared.filter("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    groups = distinct.join(compared.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(components, "id", "left").select(
        F.col("label").alias("_label"), F.col("embedding").alias("_embedding"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    same = (F.col("label") == F.col("_label")) & (F.transform(F.col("embedding").cast("array<double>"), lambda x: x + 0.0) == F.col("_embedding"))
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id", "embedding", "label").join(groups, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding vector."""
    return near_duplicates(read(spark, folder, "embeddings"))
