"""Scores how good a text is by how well it compresses with dictionaries of good and bad text.

Two Zstandard dictionaries are trained, one on texts labelled good and one on texts labelled
bad. A text is compressed with both, in blocks short enough for the dictionary to matter all
the way through. The difference in compressed size per byte becomes a probability by logistic
regression on labelled texts that no dictionary has seen.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from orderwatch.llm.labelled import labelled_texts

PER_CLASS = 4000
BLOCKS = 12_000
_BLOCK = 1024
_DICTIONARY = 1 << 16


class QualityModel(NamedTuple):
    """Dictionaries of good and bad text, and a logistic curve over the size difference."""

    good: bytes
    bad: bytes
    slope: float
    middle: float


def _blocks(text: str) -> list[bytes]:
    raw = text.encode()
    return [raw[i:i + _BLOCK] for i in range(0, len(raw), _BLOCK)]


def _dictionary(texts: list[str]) -> bytes:
    """A trained dictionary; where there is too little text to train one, the text itself."""
    blocks = [b for t in texts for b in _blocks(t)]
    random.Random(5).shuffle(blocks)
    try:
        return zstandard.train_dictionary(_DICTIONARY, blocks[:BLOCKS], k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(blocks)[:_DICTIONARY] or b"\n" * 8


class Scorer:
    """Applies a model to texts."""

    def __init__(self, model: QualityModel) -> None:
        self.model = model
        self.press = [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False,
                                               write_dict_id=False).compress for d in (model.good, model.bad)]

    def difference(self, text: str) -> float:
        """Bytes saved by the dictionary of good text rather than the other, for each byte of text."""
        good, bad = self.press
        blocks = _blocks(text)
        return sum(len(bad(b)) - len(good(b)) for b in blocks) / (sum(map(len, blocks)) + 1)

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(np.clip(-self.model.slope * (self.difference(text) - self.model.middle), -500, 500))))


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and middle of a logistic curve, by damped Newton steps with a little shrinkage."""
    scale = x.std() or 1.0
    a = np.stack([(x - x.mean()) / scale, np.ones_like(x)], axis=1)
    w = np.array([1.0, 0.0])
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + np.eye(2) * 1e-2, a.T @ (y - p) - 1e-2 * w)
        w += step / max(1.0, float(np.abs(step).max()))
    slope = max(w[0], 1e-3)
    return float(slope / scale), float(x.mean() - w[1] * scale / slope)


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column, per_class: int = PER_CLASS) -> QualityModel:
    """Learns from up to ``per_class`` good and as many bad texts whose doc_id is ``usable``.

    Every other one trains a dictionary, on up to BLOCKS blocks drawn from these texts, the rest the curve. Without texts of both labels the
    scores are those of two nearly equal dictionaries, around one half.
    """
    texts = labelled_texts(docs, labels, "quality", usable, per_class)
    model = QualityModel(_dictionary(texts[1][::2]), _dictionary(texts[0][::2]), 1.0, 0.0)
    rest = [(t, y) for y in (0, 1) for t in texts[y][1::2]]
    if len({y for _, y in rest}) < 2:
        return model
    scorer = Scorer(model)
    slope, middle = _fit_curve(np.array([scorer.difference(t) for t, _ in rest]), np.array([y for _, y in rest], dtype=float))
    return model._replace(slope=slope, middle=middle)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per row: doc_id and score, from 0 (bad) to 1 (good). Null and empty texts score as a difference of zero."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(QualityModel(*shared.value))
        for batch in batches:
            scores = [scorer.score(t.as_py() or "") for t in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(scores, pa.float64())})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
