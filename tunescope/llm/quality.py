"""Text quality from compressed sizes with two zstandard dictionaries."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Texts are compressed in pieces of this many bytes, so that the dictionaries count to their end.
PIECE = 4096
DICTIONARY, LEVEL = 1 << 16, 3
#: Bounds of the labelled sample that the model is fitted on: rows, and bytes of a text.
SAMPLE_ROWS, SAMPLE_BYTES = 8000, 1 << 15


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the logistic curve from size difference to score."""

    good: bytes
    bad: bytes
    slope: float
    offset: float


@lru_cache(maxsize=4)
def _compressors(good: bytes, bad: bytes) -> tuple[zstandard.ZstdCompressor, ...]:
    made = []
    for content in (good, bad):
        known = zstandard.ZstdCompressionDict(content)
        known.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(
            level=LEVEL, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False
        ))
    return tuple(made)


def size_difference(text: bytes, good: bytes, bad: bytes) -> float:
    """How much smaller ``text`` gets with the dictionary of good text, as a share of both sizes."""
    sizes = [
        sum(len(c.compress(text[i : i + PIECE])) for i in range(0, len(text) or 1, PIECE))
        for c in _compressors(good, bad)
    ]
    return (sizes[1] - sizes[0]) / (sizes[1] + sizes[0])


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression of ``y`` on ``x``, by Newton's method."""
    inputs, weights = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (p - y) + 1e-6 * weights
        bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-6 * np.eye(2)
        weights -= np.linalg.solve(bend, slope)
    if weights[0] > 0:
        return float(weights[0]), float(weights[1])
    good = y.sum()  # sizes tell nothing, for example if all labels are equal: every score is the share of 1
    return 0.0, float(np.log((good + 0.5) / (len(y) - good + 0.5)))


def _dictionary(texts: list[bytes]) -> bytes:
    pieces = [t[i : i + PIECE] for t in texts for i in range(0, len(t), PIECE)]
    try:
        return zstandard.train_dictionary(DICTIONARY, pieces).as_bytes()
    except zstandard.ZstdError:  # too little text to find common strings in
        return b"".join(pieces)[-DICTIONARY:] or b"\n"


def fit_quality(texts: list[bytes], labels: list[int]) -> QualityModel:
    """Build the dictionaries from even rows and fit the curve to odd ones.

    With labels of one class only, every score is near that class, and without labels it is 0.5.
    """
    marks = np.array(labels, float)
    parts = [[t for t, m in zip(texts[::2], labels[::2]) if m == wanted] for wanted in (1, 0)]
    good, bad = (_dictionary(p) for p in parts)
    x = np.array([size_difference(t, good, bad) for t in texts[1::2]])
    slope, offset = _fit_curve(100 * x, marks[1::2]) if len(x) else (0.0, 0.0)
    return QualityModel(good, bad, 100 * slope, offset)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality",
) -> tuple[list[bytes], list[int]]:
    """Texts and labels of at most ``rows`` labelled documents, in the order of a hash of their id.

    Texts over ``SAMPLE_BYTES`` are left out of the sample, which bounds what reaches the driver.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    chosen = marks.orderBy(F.xxhash64("id"), "label").limit(rows)
    text = F.col(f"`{text_col}`").cast("binary")
    found = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text")).where(
        F.octet_length("text") <= SAMPLE_BYTES
    ).join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id"), "label", "text").limit(rows).collect()
    found.sort(key=lambda r: (hash((r["id"], 7)), r["label"], bytes(r["text"])))
    return [bytes(r["text"]) for r in found], [r["label"] for r in found]


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``document``, a struct of all columns of ``docs``, and its ``score`` from 0 to 1.

    A higher score means that label 1 is likelier. Whole texts count; null and empty texts get
    the score of equal sizes.
    """
    field = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).field(field).cast(pa.binary())
            x = np.array([size_difference(t.as_py() or b"", model.good, model.bad) for t in texts])
            scores = 1 / (1 + np.exp(-np.clip(model.slope * x + model.offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["document", "score"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    return rows.mapInArrow(run, T.StructType().add(rows.schema["document"]).add("score", "double"))
