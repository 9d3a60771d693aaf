"""Removes passages that repeat across documents, whatever text surrounds them.

The first pass finds where to look. Each document is cut into fixed blocks that
do not overlap; any window of ``WINDOW`` words holds a whole one. The blocks are
the index, and every rolling window of a block's length probes it. Both are known
by the least hash of the short word runs inside, so that neighbouring windows
mostly share one probe. The second pass extends the hits: around them, and only
there, it compares full windows, whose union are the maximal exact repeats.

Hashes travel with a document id only, so a passage that a third of all documents
share is reduced to its smallest document before it is joined back. What is
joined grows with the corpus and is never broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.common import WORD, read, stored, text_key

#: Words in a row that count as a repeat.
WINDOW = 50
#: Words in a block: a window holds a whole block wherever the blocks begin.
BLOCK = WINDOW // 2
#: Words in the runs by which blocks are known.
RUN = 10
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str) -> tuple[list[bytes], np.ndarray]:
    """The words of a text, between ASCII white space, and their 64-bit hashes."""
    words = text.encode("utf-8", "replace").split()
    return words, np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words, none for fewer words; doubles the width it covers until it is there."""
    if len(hashes) < width:
        return np.empty(0, dtype=np.int64)
    total, have, factor = hashes, 1, int(FACTOR)
    for bit in bin(width)[3:]:
        total = total[:-have] * np.uint64(pow(factor, have, 1 << 64)) + total[have:]
        have *= 2
        if bit == "1":
            total = total[:-1] * FACTOR + hashes[have:]
            have += 1
    total = (total ^ (total >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (total ^ (total >> np.uint64(32))).view(np.int64)


def block_keys(hashes: np.ndarray) -> np.ndarray:
    """For every position the key of the block that begins there: the least hash of its word runs."""
    return np.lib.stride_tricks.sliding_window_view(rolling(hashes, RUN), BLOCK - RUN + 1).min(axis=1)


def anchors(docs: DataFrame) -> DataFrame:
    """``hash, doc_id, indexed`` for the blocks and rolling probes of every document (``doc_id, text``), each key once."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc, text in zip(batch.doc_id, batch.text):
                hashes = word_hashes(text)[1]
                if len(hashes) >= WINDOW:
                    probes = block_keys(hashes)
                    keys = np.unique(probes)
                    parts.append((np.full(len(keys), doc), keys, np.isin(keys, probes[::BLOCK])))
            if parts:
                ids, keys, indexed = map(np.concatenate, zip(*parts))
                yield pd.DataFrame({"hash": keys, "doc_id": ids, "indexed": indexed})

    return docs.mapInPandas(find, "hash long, doc_id long, indexed boolean")


def _windows(marked: DataFrame) -> DataFrame:
    """``hash, doc_id`` of the full windows around the hits of each document (``doc_id, text, hits``)."""

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc, text, hits in zip(batch.doc_id, batch.text, batch.hits):
                hashes = word_hashes(text)[1]
                if len(hashes) < WINDOW:
                    continue
                hit = np.isin(block_keys(hashes), hits)
                holds = np.lib.stride_tricks.sliding_window_view(hit, WINDOW - BLOCK + 1).any(axis=1)
                found = np.unique(rolling(hashes, WINDOW)[holds])
                parts.append((np.full(len(found), doc), found))
            if parts:
                ids, found = map(np.concatenate, zip(*parts))
                yield pd.DataFrame({"hash": found, "doc_id": ids})

    return marked.mapInPandas(extend, "hash long, doc_id long")


def _cut(marked: DataFrame) -> DataFrame:
    """Removes the words inside repeated windows (``repeats``) from each text; returns what is left and the number removed."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept, removed = [], []
            for text, repeats in zip(batch.text, batch.repeats):
                words, hashes = word_hashes(text)
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                starts = np.flatnonzero(np.isin(rolling(hashes, WINDOW), repeats))
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + WINDOW, -1)
                covered = np.cumsum(edges[:-1]) > 0
                kept.append(b" ".join(w for w, gone in zip(words, covered) if not gone).decode("utf-8"))
                removed.append(int(covered.sum()))
            yield pd.DataFrame({"doc_id": batch.doc_id, "key": batch.key, "kept": kept, "n_removed": removed})

    return marked.mapInPandas(cut, "doc_id long, key binary, kept string, n_removed long")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, key, kept, n_removed`` for the texts of ``docs`` (``doc_id, text``) that hold a repeat.

    A word goes when a window of ``WINDOW`` words over it also begins in a
    document with a smaller id, as the texts were given. ``key`` is the text's
    key; ``kept`` the words left, joined by single spaces. Rows with null id or
    text take no part, and rows that share an id repeat nothing of one another.
    """
    texts = docs.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text")
    found = stored(anchors(texts))
    shared = found.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.max("indexed").alias("indexed")).filter("low < high and indexed").select("hash")
    hits = found.select("hash", "doc_id").join(shared.hint("merge"), "hash").groupBy("doc_id").agg(F.collect_set("hash").alias("hits"))
    marked = stored(texts.join(hits.hint("merge"), "doc_id"))
    windows = stored(_windows(marked))
    least = windows.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high").select("hash", "low")
    repeats = windows.join(least.hint("merge"), "hash").filter("low < doc_id").groupBy("doc_id").agg(F.collect_set("hash").alias("repeats"))
    return _cut(marked.select("doc_id", text_key(F.col("text")).alias("key"), "text").join(repeats.hint("merge"), "doc_id"))


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many of them repeat earlier documents, and a digest of the rest."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    whole = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    rows = docs.select("doc_id", text_key(F.col("text")).alias("key"), words.alias("n_words"), F.sha2(whole, 256).alias("whole"))
    cut = without_repeats(docs).select("doc_id", "key", "n_removed", F.sha2("kept", 256).alias("rest")).dropDuplicates(["doc_id", "key"])
    return rows.join(cut, ["doc_id", "key"], "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("rest", "whole").alias("kept_sha256"))
