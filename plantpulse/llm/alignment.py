"""Aligns the tokens of two tokenizers and counts how often the corpus links each pair.

Both tokenizers cut the same bytes, so tokens are linked where their byte ranges
overlap, and groups end where tokens of both end. What a document's links are worth
depends on the whole corpus: on the count of each pair, and on whether that is the
highest of its second token. There are many more links than documents, so links never
become table rows. Tasks collect the records of many documents, sort them, deal them
out by the second token and compress each part: a run. A part's runs are merged into
its pair counts, in several passes if there are many, and are then read once more
beside the counts. These are ordered by second token, so each one's highest count shows
in passing.

Pair counts are limited by the vocabularies, not by the corpus, and a frequent token's
records are spread over many runs, so a task holds a bounded number of bounded runs.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from plantpulse.llm.common import read, stored

#: Parts that second tokens are dealt out to, links in a run, and runs that one task reads at a time.
PARTS, RUN_LINKS, FAN_IN = 64, 8_000_000, 64
#: Bits of a link record that hold the document's place in its run.
SLOT_BITS = 23
#: Characters in work at a time, and distinct words whose tokens a task remembers.
CHUNK_CHARS, KNOWN_WORDS = 2_000_000, 400_000

#: A word with the white space before it. No token of either kind reaches over a space that follows a word.
#: A single space at the end of the text stays with its word, as SentencePiece gives no token for an empty one.
SEGMENT = re.compile(r"\s*\S+(?:[^\S ]\s*\S*)*(?: \Z)?|\s+")


def byte_level_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every token of a byte-level vocabulary, which writes printable bytes as themselves and others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    table = [b""] * (tokenizer.get_vocab_size(with_added_tokens=True) + 1)
    for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
        table[i] = bytes(byte[c] for c in token)
    return table


def piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes of every piece; none for control and unknown pieces."""
    def one(i: int) -> bytes:
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return b"" if model.is_control(i) or model.is_unknown(i) else piece.replace("▁", " ").encode("utf-8")

    return [one(i) for i in range(len(model))]


class _Numbered(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


class Aligner:
    """Tokens, groups and links of words; each distinct word is encoded once."""

    def __init__(self, first: str, second: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first, self.second = Tokenizer.from_str(first), SentencePieceProcessor(model_proto=second)
        self.first.encode_special_tokens = True
        self.bytes = byte_level_bytes(self.first), piece_bytes(self.second)
        self.lengths = [np.fromiter(map(len, table), dtype=np.int64) for table in self.bytes]
        self.width = -(-len(self.bytes[1]) // PARTS)
        self.part_codes = self.width * len(self.bytes[0])
        #: How a token is written inside a group and at the end of its group's half.
        self.names = [[np.array([b"%d%s" % (i, mark) for i in range(len(table))], dtype=object) for mark in marks]
                      for table, marks in zip(self.bytes, ((b",", b"|"), (b",", b";")))]
        self.forget()

    def forget(self) -> None:
        self.words = _Numbered()
        self.counts = np.zeros((0, 5), dtype=np.int64)
        self.links = np.zeros(0, dtype=np.int64)
        self.groups: list[bytes] = []

    def codes(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """One number per pair of tokens. They are ordered by part, then second token, then first."""
        return ((second % PARTS) * self.width + second // PARTS) * len(self.bytes[0]) + first

    def learn(self) -> None:
        """Aligns the words that were numbered since the last call.

        ``counts`` holds whether both tokenizers keep the word's bytes, its tokens of
        both kinds, groups and links; ``links`` the codes of all links, word by word.
        """
        fresh = list(self.words)[len(self.counts):]
        if not fresh:
            return
        tokens = [[e.ids for e in self.first.encode_batch_fast(fresh, add_special_tokens=False)], self.second.encode([w[1:] for w in fresh], num_threads=1)]
        whole = [w.encode("utf-8") for w in fresh]
        same = np.ones(len(fresh), dtype=bool)
        for table, lists in zip(self.bytes, tokens):
            if b"".join(map(table.__getitem__, chain.from_iterable(lists))) != b"".join(whole):
                same &= [b"".join(map(table.__getitem__, ids)) == w for w, ids in zip(whole, lists)]
        if not same.all():
            tokens = [[ids if ok else [] for ids, ok in zip(lists, same)] for lists in tokens]
        ids = [np.fromiter(chain.from_iterable(lists), dtype=np.int64) for lists in tokens]
        ends = [np.cumsum(lengths[i]) for lengths, i in zip(self.lengths, ids)]
        last = [np.cumsum(np.fromiter(map(len, lists), dtype=np.int64, count=len(fresh))) for lists in tokens]
        at = np.searchsorted(ends[0], ends[1]), np.searchsorted(ends[1], ends[0])
        shared = [(e[np.minimum(i, len(e) - 1)] == other) for e, i, other in ((ends[1], at[1], ends[0]), (ends[0], at[0], ends[1]))]
        edges = np.sort(np.concatenate([ends[0], ends[1][~shared[1]]]))
        at = [np.searchsorted(e, edges) for e in ends]
        word_ends = np.cumsum(np.fromiter(map(len, whole), dtype=np.int64, count=len(fresh)) * same)
        groups = ends[0][shared[0]]
        # A group's tokens of the first kind come before those of the second kind.
        order = [np.arange(len(i)) for i in ids]
        group_of = [np.searchsorted(groups, e) for e in ends]
        before = [np.concatenate([[0], np.flatnonzero(s) + 1]) for s in shared]
        order[0] += before[1][group_of[0]]
        order[1] += before[0][group_of[1] + 1]
        names = np.empty(len(ids[0]) + len(ids[1]), dtype=object)
        for i, o, s, (inside, final) in zip(ids, order, shared, self.names):
            names[o] = np.where(s, final[i], inside[i])
        names, stops = names.tolist(), (last[0] + last[1]).tolist()
        self.groups += [b"".join(names[a:b])[:-1] for a, b in zip([0, *stops], stops)]
        per_word = [np.diff(total, prepend=0) for total in (*last, np.searchsorted(groups, word_ends, "right"), np.searchsorted(edges, word_ends, "right"))]
        self.counts = np.concatenate([self.counts, np.column_stack([same, *per_word])])
        self.links = np.concatenate([self.links, self.codes(ids[0][at[0]], ids[1][at[1]])])


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of equal length as compressed bytes; each takes the smallest type that holds it."""
    small = [c.astype(np.min_scalar_type(int(c.max(initial=0)))) for c in columns]
    types = "".join(c.dtype.char for c in small).encode()
    return types + zstandard.ZstdCompressor(level=1).compress(b"".join(c.tobytes() for c in small))


def _unpacked(data: bytes, columns: int) -> list[np.ndarray]:
    types, raw = data[:columns].decode(), zstandard.ZstdDecompressor().decompress(data[columns:])
    sizes = [np.dtype(t).itemsize for t in types]
    rows, at, out = len(raw) // sum(sizes), 0, []
    for t, size in zip(types, sizes):
        out.append(np.frombuffer(raw, t, rows, at).astype(np.int64))
        at += rows * size
    return out


def _runs(records: list[np.ndarray], run: int, part_codes: int) -> pd.DataFrame:
    """The records of one run by part: ``totals`` of each pair, and ``records`` of each pair and document."""
    links = np.sort(np.concatenate(records))
    starts = np.flatnonzero(np.diff(links, prepend=-1))
    times, links = np.diff(starts, append=len(links)), links[starts]
    codes, slots = links >> SLOT_BITS, links & ((1 << SLOT_BITS) - 1)
    rows = []
    bounds = np.searchsorted(codes, np.arange(PARTS + 1) * part_codes)
    for part, (a, b) in enumerate(zip(bounds, bounds[1:])):
        if a < b:
            steps = np.diff(codes[a:b], prepend=part * part_codes)
            first = np.flatnonzero(np.diff(codes[a:b], prepend=-1))
            totals = _packed(np.diff(codes[a:b][first], prepend=part * part_codes), np.add.reduceat(times[a:b], first))
            rows.append((run, part, totals, _packed(steps, slots[a:b], times[a:b])))
    return pd.DataFrame(rows, columns=["run", "part", "totals", "records"])


RESULT = "run long, slot int, doc_id string, n_a long, n_b long, n_groups long, n_links long, groups string"
ROWS = f"{RESULT}, part int, totals binary, records binary"


def _row(**columns: object) -> pd.DataFrame:
    """A frame with all columns of ``ROWS``, null where not given."""
    names = [c.split()[0] for c in ROWS.split(", ")]
    return pd.DataFrame({**columns, **{n: None for n in names if n not in columns}})[names]


def _chunks(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[list[str | None], list[str | None]]]:
    """Ids and texts, a bounded number of characters at a time unless one text has more."""
    for batch in batches:
        piece = batch.text.str.len().fillna(0).cumsum() // CHUNK_CHARS
        for _, rows in batch.groupby(piece.to_numpy()):
            yield rows.doc_id.tolist(), rows.text.tolist()


def _encoded(docs: DataFrame, first: str, second: bytes, digest: bool) -> DataFrame:
    """One row per document (``RESULT``) and one per run and part (``run, part, totals, records``)."""

    def align(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(first, second)
        run, slot, held, records = TaskContext.get().partitionId() << 32, 0, 0, []
        for ids, texts in _chunks(batches):
            words = [list(map(aligner.words.__getitem__, SEGMENT.findall(" " + t))) if t else [] for t in texts]
            aligner.learn()
            many = np.array([len(w) for w in words])
            flat, owner = np.fromiter(chain.from_iterable(words), dtype=np.int64), np.repeat(np.arange(len(words)), many)
            broken = np.bincount(owner[aligner.counts[flat, 0] == 0], minlength=len(words)) > 0
            flat, owner = flat[~broken[owner]], owner[~broken[owner]]
            sums = [np.bincount(owner, aligner.counts[flat, k], len(words)).astype(np.int64) for k in range(1, 5)]
            groups = [b"" if bad else b";".join(map(aligner.groups.__getitem__, w)) for w, bad in zip(words, broken)]
            shown = [(hashlib.sha256(g).hexdigest() if digest else g.decode()) if g else "" for g in groups]
            yield _row(run=run, slot=np.arange(slot, slot + len(words)), doc_id=ids, groups=shown, **dict(zip(("n_a", "n_b", "n_groups", "n_links"), sums)))
            each = aligner.counts[flat, 4]
            begin = np.concatenate([[0], np.cumsum(aligner.counts[:, 4])])[flat]
            where = np.arange(each.sum()) + np.repeat(begin - np.cumsum(each) + each, each)
            records.append((aligner.links[where] << SLOT_BITS) | np.repeat(owner + slot, each))
            held, slot = held + len(where), slot + len(words)
            if held >= RUN_LINKS or slot >= 1 << (SLOT_BITS - 1):
                yield _runs(records, run, aligner.part_codes)
                run, slot, held, records = run + 1, 0, 0, []
            if len(aligner.words) > KNOWN_WORDS:
                aligner.forget()
        if held:
            yield _runs(records, run, aligner.part_codes)

    # Neither tokenizer keeps bytes that are not UTF-8, and such a text can't become a Python string: it counts as null.
    text = F.try_validate_utf8("text").alias("text")
    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), text).mapInPandas(align, ROWS)


def _runs(records: list[np.ndarray], run: int, part_codes: int) -> pd.DataFrame:
    """One run, a row for each part: ``totals`` of its pairs, and ``records`` of its pairs in each document, both in order."""
    links = np.sort(np.concatenate(records))
    starts = np.flatnonzero(np.diff(links, prepend=-1))
    times, links = np.diff(starts, append=len(links)), links[starts]
    codes, slots = links >> SLOT_BITS, links & ((1 << SLOT_BITS) - 1)
    bounds = np.searchsorted(codes, np.arange(PARTS + 1) * part_codes)
    parts, totals, packed = [], [], []
    for part, (a, b) in enumerate(zip(bounds, bounds[1:])):
        if a < b:
            inside = codes[a:b] - part * part_codes
            first = np.flatnonzero(np.diff(inside, prepend=-1))
            parts.append(part)
            totals.append(_packed(np.diff(inside[first], prepend=0), np.add.reduceat(times[a:b], first)))
            packed.append(_packed(np.diff(inside, prepend=0), slots[a:b], times[a:b]))
    return _row(run=run, part=parts, totals=totals, records=packed)


def _pair_counts(runs: DataFrame, most: int) -> DataFrame:
    """``part, totals``: how often the corpus links each pair, merged from the runs (``part, run, totals``), ``most`` in a part.

    Each pass merges up to about ``FAN_IN`` runs into one, so no task reads more.
    """

    def merge(key: tuple[int, int], group: pd.DataFrame) -> pd.DataFrame:
        sorted_runs = []
        for data in group.totals:
            steps, times = _unpacked(data, 2)
            sorted_runs.append(zip(np.cumsum(steps).tolist(), times.tolist()))
        codes, times = np.fromiter(chain.from_iterable(heapq.merge(*sorted_runs)), dtype=np.int64).reshape(-1, 2).T
        first = np.flatnonzero(np.diff(codes, prepend=-1))
        total = _packed(np.diff(codes[first], prepend=0), np.add.reduceat(times, first))
        return pd.DataFrame({"part": [key[0]], "run": [key[1]], "totals": [total]})

    while True:
        most = -(-most // FAN_IN)
        runs = runs.groupBy("part", F.pmod(F.hash("run"), F.lit(most)).cast("long").alias("to")).applyInPandas(merge, "part int, run long, totals binary")
        runs = stored(runs)
        if most <= 1:
            return runs.select("part", "totals")


def _worth(runs: DataFrame, counts: DataFrame, most: int, first_tokens: int) -> DataFrame:
    """``run, sums``: what the links of each document of a run are worth, summed over one part's pairs."""
    slices = max(1, -(-most // FAN_IN))

    def look_up(group: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        if group.empty:
            return pd.DataFrame({"run": [], "sums": []})
        steps, totals = _unpacked(counted.totals[0], 2)
        known = np.cumsum(steps)
        starts = np.flatnonzero(np.diff(known // first_tokens, prepend=-1))
        best = totals == np.repeat(np.maximum.reduceat(totals, starts), np.diff(starts, append=len(known)))
        sums = []
        for data in group.records:
            steps, slots, times = _unpacked(data, 3)
            at = np.searchsorted(known, np.cumsum(steps))
            of_slot = np.zeros((2, slots.max() + 1), dtype=np.int64)
            np.add.at(of_slot[0], slots, best[at] * times)
            np.add.at(of_slot[1], slots, totals[at] * times)
            sums.append(_packed(*of_slot))
        return pd.DataFrame({"run": group.run, "sums": sums})

    left = runs.select("run", "part", "records", F.pmod(F.hash("run"), F.lit(slices)).alias("slice"))
    right = counts.select("part", "totals", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    return left.groupBy("part", "slice").cogroup(right.groupBy("part", "slice")).applyInPandas(look_up, "run long, sums binary")


def aligned_tokens(docs: DataFrame, first: str, second: bytes, digest: bool = False) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups`` for every row of ``docs`` (``doc_id, text``).

    ``first`` is the JSON text of a byte-level tokenizer, ``second`` a SentencePiece
    model that adds a space in front; the first gets the text with that space. ``n_a``
    and ``n_b`` count their tokens. ``n_best`` counts the links whose pair is as
    frequent in the corpus as any pair of its second token; ``count_sum`` adds up the
    pairs' counts over all links. ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``, or
    their SHA-256 with ``digest``, as the lists are much longer than the texts. Texts
    that are null, empty or not valid UTF-8, or that a tokenizer does not keep byte for
    byte, have no tokens: zeros and an empty string.
    """
    first_tokens = Tokenizer.from_str(first).get_vocab_size() + 1
    encoded = stored(_encoded(docs, first, second, digest))
    texts, runs = encoded.filter("part is null").select([c.split()[0] for c in RESULT.split(", ")]), encoded.filter("part is not null")
    most = runs.groupBy("part").count().agg(F.max("count")).first()[0] or 0
    worth = _worth(runs, _pair_counts(runs.select("part", "run", "totals"), most), most, first_tokens)

    def add_up(rows: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros((2, int(rows.slot.max()) + 1), dtype=np.int64)
        for data in parts.sums:
            sums = np.array(_unpacked(data, 2))
            total[:, :sums.shape[1]] += sums
        return rows.drop(columns=["run", "slot"]).assign(n_best=total[0][rows.slot], count_sum=total[1][rows.slot])

    columns = "doc_id string, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"
    summed = texts.groupBy("run").cogroup(worth.groupBy("run")).applyInPandas(add_up, columns)
    return summed.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


def alignment_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary meet in every document.

    ``tokenizers`` is the driver's folder with ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model``; by default the one that ``TOKENIZER_DIR`` names.
    """
    home = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    first, second = (home / "byte_bpe_50k.json").read_text("utf-8"), (home / "piece_bpe_32k.model").read_bytes()
    return aligned_tokens(read(spark, folder, "documents"), first, second, digest=True).withColumnRenamed("groups", "groups_sha256")
