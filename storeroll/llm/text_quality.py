"""Quality of texts, told by how well they compress with dictionaries of good and of bad texts.

A text is cut into short pieces, and each piece is compressed twice: with a
zstandard dictionary trained on texts labelled good and with one trained on
texts labelled bad. The difference of the two sizes as a share of their sum
says which kind the text resembles. A logistic curve, fitted to labelled texts
that the dictionaries have not seen, turns it into the chance that the text is
good; it also weighs how far the text shrinks, since repetition hides the difference.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroll.llm.text import slices
from storeroll.sources.fs import stored

PIECE_BYTES = 512
DICTIONARY_BYTES = 64 << 10
#: Pieces that a dictionary is trained on, at most: 8 MB of text.
TRAINING_PIECES = 16_000
#: Labelled texts that the model is trained on, at most.
TRAINING_ROWS = 20_000
LEVEL = 3


def pieces(text: bytes) -> list[bytes]:
    return [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]


def build_dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


class Sizer:
    """Compressed sizes with one dictionary, without what every frame has."""

    def __init__(self, dictionary: bytes):
        known = zstandard.ZstdCompressionDict(dictionary)
        known.precompute_compress(LEVEL)
        self._compress = zstandard.ZstdCompressor(LEVEL, dict_data=known, write_content_size=False, write_dict_id=False).compress
        self._frame = len(self._compress(b""))

    def size(self, parts: list[bytes]) -> int:
        return sum(len(self._compress(part)) - self._frame for part in parts)


@dataclass(frozen=True)
class QualityModel:
    """``good`` and ``bad`` are dictionaries; the chance is a logistic function of both measures. Without dictionaries it is constant."""

    good: bytes | None
    bad: bytes | None
    weights: tuple[float, float]
    offset: float


def measure(docs: DataFrame, good: bytes, bad: bytes) -> DataFrame:
    """The rows of ``docs`` without ``text``, with ``difference`` (above 0 where the good dictionary helps more) and ``left`` (the share of bytes left)."""
    shared = docs.sparkSession.sparkContext.broadcast((good, bad))
    others = [name for name in docs.columns if name != "text"]

    def sized(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizers = [Sizer(dictionary) for dictionary in shared.value]
        for batch in slices(batches):
            texts = _texts(batch)
            cut = [pieces(text) for text in texts]
            with_good, with_bad = (np.array([sizer.size(parts) for parts in cut], float) for sizer in sizers)
            difference = (with_bad - with_good) / np.maximum(with_good + with_bad, 1)
            left = np.minimum(with_good, with_bad) / np.maximum([len(text) for text in texts], 1)
            columns = [*(batch.column(name) for name in others), pa.array(difference), pa.array(left)]
            yield pa.RecordBatch.from_arrays(columns, [*others, "difference", "left"])

    schema = docs.select(*others, F.lit(0.0).alias("difference"), F.lit(0.0).alias("left")).schema
    return docs.mapInArrow(sized, schema)


def _samples(texts: DataFrame) -> list[bytes]:
    """At most TRAINING_PIECES pieces of ``texts``, the same ones on every run."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array([x for text in _texts(batch) for x in pieces(text)], pa.binary())], ["piece"])

    found = texts.select("text").mapInArrow(cut, "piece binary")
    return [bytes(row.piece) for row in found.orderBy(F.xxhash64("piece"), "piece").limit(TRAINING_PIECES).collect()]


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from at most ``rows`` labelled documents, the same ones on every run.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows with nulls there are
    not used. Half of the documents make the dictionaries, the others the curve.
    Where one of these lacks good or bad texts, every chance is the share of good labels, drawn towards one half.
    """
    chosen = labels.select("doc_id", "quality").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)).alias("half")
    table = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality", half), "labelled-texts")
    counts = {(row.half, row.quality): row["count"] for row in table.groupBy("half", "quality").count().collect()}
    good = sum(n for (_, quality), n in counts.items() if quality == 1)
    constant = QualityModel(None, None, (0.0, 0.0), float(np.log((good + 1) / (sum(counts.values()) - good + 1))))
    if len(counts) < 4:
        return constant
    samples = [_samples(table.where(f"half = 0 AND quality = {quality}")) for quality in (1, 0)]
    if not all(samples):
        return constant
    dictionaries = [build_dictionary(x) for x in samples]
    measured = measure(table.where("half = 1").select("text", F.col("quality").cast("double").alias("label")), *dictionaries)
    inputs = stored(measured, "compressed-sizes")
    curve = LogisticRegression(regParam=1e-4).fit(VectorAssembler(inputCols=["difference", "left"], outputCol="features").transform(inputs))
    return QualityModel(*dictionaries, tuple(map(float, curve.coefficients)), float(curve.intercept))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score, difference, left) for every row of ``docs`` (doc_id, text); ``score`` is the chance that the text is good.

    Null texts count as empty, and empty ones have both measures 0. Repeated rows are scored row by row; other columns are ignored.
    """
    if model.good is None:
        measured = docs.select("doc_id", F.lit(0.0).alias("difference"), F.lit(0.0).alias("left"))
    else:
        measured = measure(docs.select("doc_id", "text"), model.good, model.bad)
    total = F.col("difference") * model.weights[0] + F.col("left") * model.weights[1] + model.offset
    return measured.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"), "difference", "left")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The chance that each document is good, learned from four fifths of the labels; ``held_out`` marks the documents of the last fifth."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    scored = score(docs, train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "difference", "left")
