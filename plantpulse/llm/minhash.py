"""Near-duplicate documents by weighted MinHash over word shingles.

A document is a bag of five-word shingles, each weighted by how often it occurs.
Its signature comes from Poisson processes as in BagMinHash: every shingle has
one random process over time and weight, the same in all documents. A document
sees the points below its own weight of the shingle. The first point that falls
to a component of the signature fills it, so two signatures agree in a component
with the probability of the documents' weighted Jaccard similarity. The weight
axis is laid out in levels of doubling width: a shingle that occurs a thousand
times costs ten processes, and few points of any process are ever generated.

Signatures are banded. All documents that share a bucket are compared by the exact
overlap of their bags, unless they are known to be in one group by then. In a large
bucket they first meet a few leaders, drawn anew for every band, which joins most of
each group at little cost. Where several groups are left in such a bucket, their
documents are compared across the groups, block against block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.common import nested, read, stored, text_key
from plantpulse.llm.graph import connected_components

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Documents at the threshold share a bucket in some band with probability 0.9996.
BANDS, ROWS = 20, 5
COMPONENTS = BANDS * ROWS
#: In buckets of up to so many texts all pairs are listed.
FEW = 8
#: Leaders drawn in larger buckets.
LEADERS = 4
#: Bytes of packed bags in a block. A larger bucket is compared block against block.
BLOCK_BYTES = 4 << 20
#: Shingles hashed at a time; bounds memory whatever the length of the documents.
SHINGLES_AT_ONCE = 400_000
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes and their counts. A text of one to four words is one shingle, one without words has none."""
    words = text.encode("utf-8", "replace").split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return hashes, np.empty(0, dtype=np.int64)
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for place in range(width):
        total = total * GOLDEN + hashes[place:place + len(total)]
    return np.unique(mix(total), return_counts=True)


def signatures(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The signature of each non-empty bag, one row of 64-bit values per bag."""
    result = np.zeros((len(bags), COMPONENTS), dtype=np.uint64)
    missing = np.arange(len(bags))
    patience = np.log(COMPONENTS) + 4
    while len(missing):
        result[missing], full = _first_points([bags[i] for i in missing], patience)
        missing, patience = missing[~full], 2 * patience
    return result


def _first_points(bags: list[tuple[np.ndarray, np.ndarray]], patience: float) -> tuple[np.ndarray, np.ndarray]:
    """First point per component up to the time by which each has ``patience`` points on average, and whether all have one."""
    sizes = [len(h) for h, _ in bags]
    owner = np.repeat(np.arange(len(bags)), sizes)
    shingle, count = (np.concatenate(parts) for parts in zip(*bags))
    until = patience * COMPONENTS / np.bincount(owner, weights=count, minlength=len(bags))
    times, cells, marks = [], [], []
    low, width = 0, 1
    while True:
        reached = np.flatnonzero(count > low)
        if not len(reached):
            break
        state = mix(shingle[reached] ^ mix(np.array([low + 1], dtype=np.uint64)))
        time = np.zeros(len(reached))
        while len(reached):
            state = mix(state + GOLDEN)
            time = time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / width
            early = time <= until[owner[reached]]
            reached, state, time = reached[early], state[early], time[early]
            place = mix(state ^ GOLDEN)
            height = low + width * ((place >> np.uint64(32)).astype(float) * 2.0**-32)
            seen = height < count[reached]
            times.append(time[seen])
            cells.append(owner[reached[seen]] * COMPONENTS + (place[seen] & np.uint64(0xFFFFFFFF)).astype(np.int64) % COMPONENTS)
            marks.append(state[seen])
        low, width = low + width, max(low + width, 1)
    time, cell, mark = map(np.concatenate, (times, cells, marks))
    latest_first = np.argsort(-time, kind="stable")
    result, full = np.zeros(len(bags) * COMPONENTS, dtype=np.uint64), np.zeros(len(bags) * COMPONENTS, dtype=bool)
    result[cell[latest_first]] = mark[latest_first]
    full[cell] = True
    return result.reshape(-1, COMPONENTS), full.reshape(-1, COMPONENTS).all(axis=1)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per document and band."""
    rows = signature.reshape(len(signature), BANDS, ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) * GOLDEN, rows.shape[:2])
    for row in range(ROWS):
        key = mix(key * GOLDEN + rows[:, :, row])
    return np.ascontiguousarray(key).view(np.int64)


def similarity(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags: shared over combined shingles, repeats counted."""
    _, a, b = np.intersect1d(one[0], other[0], assume_unique=True, return_indices=True)
    shared = np.minimum(one[1][a], other[1][b]).sum()
    return float(shared / max(one[1].sum() + other[1].sum() - shared, 1))


def _banded(texts: DataFrame) -> DataFrame:
    """``key, bands`` for every text with words."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, bags, size = [], [], 0
            for key, text in zip(batch.key, batch.text):
                bag = shingles(text)
                if len(bag[0]):
                    keys.append(key)
                    bags.append(bag)
                    size += len(bag[0])
                if size >= SHINGLES_AT_ONCE:
                    yield pd.DataFrame({"key": keys, "bands": list(band_keys(signatures(bags)))})
                    keys, bags, size = [], [], 0
            if bags:
                yield pd.DataFrame({"key": keys, "bands": list(band_keys(signatures(bags)))})

    return texts.mapInPandas(hashed, "key binary, bands array<long>")


def _members(banded: DataFrame) -> DataFrame:
    """``band, key, n`` for every bucket of ``n > 1`` texts."""
    members = banded.select("key", F.explode("bands").alias("band"))
    filled = members.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    return members.join(filled.hint("merge"), "band")


def _candidates(members: DataFrame) -> DataFrame:
    """``key, leader`` pairs to compare first, each once: all pairs of small buckets, the leaders' pairs of large ones."""
    draws = [pick(F.struct(F.xxhash64("key", "band", F.lit(lot)).alias("lot"), "key"))["key"] for lot in range(LEADERS // 2) for pick in (F.min, F.max)]
    everyone = F.collect_set(F.when(F.col("n") <= FEW, F.col("key")))
    leaders = members.groupBy("band").agg(F.array_union(everyone, F.array(*draws)).alias("leaders"))
    pairs = members.join(leaders, "band").select("key", F.explode("leaders").alias("leader")).filter("key <> leader")
    return pairs.select(F.greatest("key", "leader").alias("key"), F.least("key", "leader").alias("leader")).distinct()


def _bags(texts: DataFrame) -> DataFrame:
    """``key, bag``: the shingle hashes of each text, then their counts, as bytes."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"key": batch.key, "bag": [h.tobytes() + c.astype("<u4").tobytes() for h, c in map(shingles, batch.text)]})

    return texts.mapInPandas(packed, "key binary, bag binary")


def _unpack(bag: bytes) -> tuple[np.ndarray, np.ndarray]:
    size = len(bag) // 12
    return np.frombuffer(bag, dtype=np.uint64, count=size), np.frombuffer(bag, dtype="<u4", offset=8 * size).astype(np.int64)


def _paired_blocks(members: DataFrame, components: DataFrame, banded: DataFrame, bags: DataFrame) -> DataFrame:
    """The texts of large buckets that hold several groups, once for every pairing of their block: ``left`` with ``right``."""
    placed = members.filter(F.col("n") > FEW).join(components, F.col("key") == F.col("id"), "left").select(
        "band", "key", F.coalesce("component", "key").alias("component"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("band")
    placed = stored(placed.join(mixed, "band"))
    texts = stored(bags.join(banded, "key").join(placed.select("key").distinct(), "key", "left_semi"))
    sizes = placed.join(texts.select("key", F.length("bag").alias("size")), "key")
    blocks = sizes.groupBy("band").agg(F.ceil(F.sum("size") / BLOCK_BYTES).cast("int").alias("blocks"))
    paired = placed.join(blocks, "band").withColumn("own", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return paired.select("band", "key", "component", "own", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right")).join(texts, "key")


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """``a, b``: links that join the groups of two blocks of a bucket. A pair that shares an earlier band is compared there."""
    band, left, right = (int(rows[c].iloc[0]) for c in ("band", "left", "right"))
    keys, own = rows.key.to_numpy(), rows.own.to_numpy()
    bands = np.stack(rows.bands.to_numpy())
    bands = bands[:, :int(np.flatnonzero(bands[0] == band)[0])]
    group = np.unique(rows.component.to_numpy(), return_inverse=True)[1]
    bags = [_unpack(bag) for bag in rows.bag]
    total = np.array([count.sum() for _, count in bags])
    starts = np.cumsum([0] + [len(count) for _, count in bags])
    count = np.concatenate([count for _, count in bags])
    distinct, shingle = np.unique(np.concatenate([hashes for hashes, _ in bags]), return_inverse=True)
    weight = np.zeros(len(distinct), dtype=np.int64)
    second = own == right
    links = []
    for i in np.flatnonzero(own == left):
        if left == right:
            second[i] = False
        others = np.flatnonzero(second & (group != group[i]))
        others = others[~(bands[others] == bands[i]).any(axis=1)]
        if not len(others):
            continue
        mine = slice(starts[i], starts[i + 1])
        weight[shingle[mine]] = count[mine]
        shared = np.add.reduceat(np.minimum(weight[shingle], count), starts[:-1])[others]
        weight[shingle[mine]] = 0
        for j in others[shared / (total[i] + total[others] - shared) >= MIN_SIMILARITY]:
            if group[j] != group[i]:
                links.append((keys[i], keys[j]))
                group[group == group[j]] = group[i]
    return pd.DataFrame(links, columns=["a", "b"])


def near_duplicate_links(docs: DataFrame) -> DataFrame:
    """``a, b``: keys of texts (see ``text_key``) in one group. The links join all texts whose bags overlap by at least ``MIN_SIMILARITY``."""
    texts = docs.filter(F.col("text").isNotNull()).select(text_key(F.col("text")).alias("key"), "text")
    banded = stored(_banded(texts).groupBy("key").agg(F.first("bands").alias("bands")))
    members = stored(_members(banded))
    pairs = stored(_candidates(members))
    wanted = pairs.select(F.explode(F.array("key", "leader")).alias("key")).distinct()
    bags = stored(_bags(texts.join(wanted.hint("merge"), "key", "left_semi")).groupBy("key").agg(F.first("bag").alias("bag")))

    @F.pandas_udf("boolean")
    def alike(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([similarity(_unpack(a), _unpack(b)) >= MIN_SIMILARITY for a, b in zip(one, other)], dtype=bool)

    both = pairs.join(bags, "key").withColumnRenamed("bag", "one").join(bags.select(F.col("key").alias("leader"), F.col("bag").alias("other")), "leader")
    components = stored(connected_components(both.filter(alike("one", "other")).select(F.col("key").alias("a"), F.col("leader").alias("b"))))
    across = _paired_blocks(members, components, banded, bags).groupBy("band", "left", "right").applyInPandas(_compare, "a binary, b binary")
    return components.select(F.col("id").alias("a"), F.col("component").alias("b")).union(across)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``key, component, group_id`` for every distinct text of ``docs`` (``doc_id, text``).

    ``component`` is the group of near duplicates, ``group_id`` the smallest id
    in it: null where no row has one, and equal for groups that share that id.
    Exact copies share a key. Null texts have none; texts without words are
    alike only to their exact copies.
    """
    texts = docs.filter(F.col("text").isNotNull()).groupBy(text_key(F.col("text")).alias("key")).agg(F.min("doc_id").alias("first_id"))
    components = connected_components(near_duplicate_links(docs))
    placed = stored(texts.join(components, texts["key"] == components["id"], "left").select("key", "first_id", F.coalesce("component", "key").alias("component")))
    return placed.join(placed.groupBy("component").agg(F.min("first_id").alias("group_id")), "component").select("key", "component", "group_id")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document; the document with the smallest id stays. Null texts stand alone."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    groups = near_duplicate_groups(docs)
    group = F.coalesce("group_id", "doc_id")
    return docs.select("doc_id", text_key(F.col("text")).alias("key")).join(groups, "key", "left").select(
        "doc_id", group.alias("group_id"), F.col("doc_id").eqNullSafe(group).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates in ``docs``, that with the smallest id; rows with null texts stay.

    Of several rows with that id one stays, as where no row of a group has an id.
    """
    rows = nested(docs).join(near_duplicate_groups(docs), "key", "left")
    lone = rows.filter(F.col("row.text").isNull())
    first = rows.filter(F.col("row.text").isNotNull() & F.col("row.doc_id").eqNullSafe(F.col("group_id")))
    return first.dropDuplicates(["component"]).unionByName(lone).select("row.*")
