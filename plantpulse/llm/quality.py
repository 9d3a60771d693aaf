"""Text quality from compression: a text is like the labelled texts whose dictionary compresses it better.

Two zstandard dictionaries are built, from texts labelled good and from texts
labelled bad. A text is compressed in short pieces, so that the dictionaries do the
work and not the text's own repeats. The difference of its compressed sizes under
both, relative to their sum, says which side it resembles. A logistic curve turns it
into a probability; it knows the text's length only because the same difference
means more in a long text.
"""

from __future__ import annotations

import random
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.common import read
from plantpulse.llm.labels import TRAINING_ROWS, fit_logistic, held_out, sigmoid, training_sample

#: A third of the labelled documents is held out to measure the classifier.
FOLDS, HELD_OUT = 3, 1
#: Bytes of labelled text that each dictionary holds at most.
DICTIONARY_BYTES = 1_000_000
#: Bytes that are compressed on their own, and that a labelled text adds to a dictionary at a time.
PIECE, SHARE = 150, 2_000
#: Every so many labelled texts, one calibrates the score and the others build the dictionaries.
CALIBRATE_EVERY = 2
LEVEL = 9


def _pieces(data: bytes, size: int) -> list[bytes]:
    return [data[i:i + size] for i in range(0, len(data), size)]


@dataclass
class QualityModel:
    """The dictionaries of good and bad texts and the calibration of their size difference; without it every score is one half."""

    good: bytes
    bad: bytes
    weights: np.ndarray | None = None

    def features(self, texts: pd.Series) -> np.ndarray:
        good, bad = (
            zstandard.ZstdCompressor(
                level=LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False,
                dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for content in (self.good, self.bad))
        rows = []
        for text in texts:
            data = text.encode("utf-8", "replace")
            pieces = _pieces(data, PIECE) or [b""]
            as_good, as_bad = (sum(len(side.compress(piece)) for piece in pieces) for side in (good, bad))
            rows.append((10 * (as_bad - as_good) / (as_bad + as_good), np.log(len(data) + 20) / 5))
        difference, length = np.array(rows, dtype=float).reshape(-1, 2).T
        return np.column_stack([np.ones(len(rows)), difference, length, difference * length])

    def score(self, texts: pd.Series) -> np.ndarray:
        return np.full(len(texts), 0.5) if self.weights is None else sigmoid(self.features(texts) @ self.weights)


def _dictionary(texts: pd.Series) -> bytes:
    """Raw dictionary content from labelled texts. They take turns with a share each, so that a few long ones don't fill it."""
    draw = random.Random(1)
    shares = [_pieces(text.encode("utf-8", "replace"), SHARE) for text in sorted(set(texts))]
    for pieces in (shares, *shares):
        draw.shuffle(pieces)
    turns = (piece for turn in zip_longest(*shares) for piece in turn if piece)
    content, size = [], 0
    while size < DICTIONARY_BYTES and (piece := next(turns, None)):
        content.append(piece)
        size += len(piece)
    return b"\n".join(content)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fits on at most ``rows`` labelled texts outside the held-out fold. Without texts of both labels every score is one half."""
    sample = training_sample(docs, labels, "quality", FOLDS, HELD_OUT, rows).reset_index(drop=True)
    calibrating = sample.index % CALIBRATE_EVERY == 0
    building, check = sample[~calibrating], sample[calibrating]
    model = QualityModel(*(_dictionary(building.text[building.label == label]) for label in (1, 0)))
    if model.good and model.bad:
        model.weights = fit_logistic(model.features(check.text), check.label.to_numpy(float), penalty=0.001)
    return model


def quality_score(model: QualityModel) -> Column:
    """The probability, from 0 to 1, that the column ``text`` is good. A null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return score(F.coalesce("text", F.lit("")))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier does not reject, with their columns."""
    return docs.filter(quality_score(fit_quality(docs, labels)) >= 0.5)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; ``held_out`` marks those whose label took no part in the fit."""
    docs = read(spark, folder, "documents")
    scored = docs.select("doc_id", quality_score(fit_quality(docs, read(spark, folder, "labels"))).alias("score"))
    return scored.select("doc_id", held_out(FOLDS, HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
