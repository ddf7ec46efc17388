"""Severity of toxic language by cumulative-link ordinal regression on sparse word features.

The model gives P(grade >= k) = sigmoid(w . x - t_k): one weight per feature,
shared by all grades, and one threshold per grade. The expected severity of a
text is the sum of these probabilities. Features are words and beginnings of
words, so that inflected forms count together.

The weights are fitted on a bounded sample of labelled rows; scoring reads
every text whole, where it lies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroll.llm.text import alphanumeric_table, mapped, slices, split_words

#: Lengths of the word beginnings that are features; 0 stands for the whole word.
BEGINNINGS = (0, 3, 4, 5, 6)
#: By how many standard deviations a feature's link with toxicity must exceed chance.
TELLING = 5
#: Labelled rows that the model is fitted on, at most.
TRAINING_ROWS = 10_000
STEPS = 2000
RATE = 0.02


def _word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, word, marks): each word's text and distinct number, and the fingerprints of each distinct word's features.

    A fingerprint is 0 where a word is no longer than the beginning.
    """
    words, bounds = split_words(mapped(texts, alphanumeric_table()))
    coded = words.dictionary_encode()
    marks = (
        xxhash.xxh3_64_intdigest(word[:n] if n else word, n) if len(word) > n else 0
        for word in coded.dictionary.to_pylist()
        for n in BEGINNINGS
    )
    marks = np.fromiter(marks, np.uint64, len(coded.dictionary) * len(BEGINNINGS)).reshape(-1, len(BEGINNINGS))
    return np.repeat(np.arange(len(texts)), np.diff(bounds)), coded.indices.to_numpy(), marks


def _values(texts: pa.Array, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, feature, value) for the features, given as sorted fingerprints, that each text has; a value is 1 + log(count)."""
    text, word, marks = _word_features(texts)
    place = np.searchsorted(features[:-1], marks)
    held = features[place] == marks
    used = held.any(1)[word]
    text, word = text[used], word[used]
    keys, counts = np.unique((text[:, None] * len(features) + place[word])[held[word]], return_counts=True)
    return keys // len(features), keys % len(features), 1 + np.log(counts)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class SeverityModel:
    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def grade_chances(self, texts: pa.Array) -> np.ndarray:
        """P(grade >= k) for each text (rows) and k = 1, 2, ... (columns)."""
        text, feature, value = _values(texts, self.features)
        scores = np.bincount(text, self.weights[feature] * value, minlength=len(texts))
        return _sigmoid(scores[:, None] - self.thresholds)


def telling_features(rows: pa.RecordBatch) -> np.ndarray:
    """Sorted fingerprints of the features that toxic texts of ``rows`` (text, toxic) have more often than chance explains."""
    rate = rows.column("toxic").to_numpy().mean() if rows.num_rows else 0.0
    marks, excess, texts = [np.zeros(0, np.uint64)], [np.zeros(0)], [np.zeros(0)]
    for part in slices([rows]):
        text, word, features = _word_features(part.column("text"))
        found, place = np.unique(features, return_inverse=True)
        pairs = np.unique(text[:, None] * len(found) + place.reshape(features.shape)[word])
        toxic = part.column("toxic").to_numpy()[pairs // len(found)]
        marks.append(found)
        excess.append(np.bincount(pairs % len(found), toxic - rate, minlength=len(found)))
        texts.append(np.bincount(pairs % len(found), minlength=len(found)))
    found, place = np.unique(np.concatenate(marks), return_inverse=True)
    excess, texts = np.bincount(place, np.concatenate(excess)), np.bincount(place, np.concatenate(texts))
    return found[(found != 0) & (excess > TELLING * np.sqrt(np.maximum(texts, 1) * rate * (1 - rate)))]


def fit(rows: pa.RecordBatch) -> SeverityModel:
    """Fit the model to ``rows`` with text and toxic (0 or 1).

    The grades 1 to 3 of toxic texts are the thirds of these texts by how many
    telling features they have. Weights and thresholds minimise the summed
    logistic loss of all grades, by gradient steps with momentum and a rate for each.
    """
    features = np.append(telling_features(rows), np.uint64(0))  # a last one that no text has
    parts, start = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))], 0
    for part in slices([rows]):
        text, feature, value = _values(part.column("text"), features)
        parts.append((text + start, feature, value))
        start += part.num_rows
    text, feature, value = map(np.concatenate, zip(*parts, strict=True))
    toxic, n = rows.column("toxic").to_numpy().astype(bool), max(rows.num_rows, 1)
    uses = np.bincount(text, np.exp(value - 1), minlength=rows.num_rows)
    low, high = np.quantile(uses[toxic], [1 / 3, 2 / 3]) if toxic.any() else (0, 0)
    above = np.stack([toxic, toxic & (uses > low), toxic & (uses > high)], 1)

    rate = np.clip(above.sum(0) / n, 1e-4, 1 - 1e-4)
    fitted = np.r_[np.zeros(len(features)), np.log(1 / rate - 1)]
    mean, square = np.zeros(len(fitted)), np.zeros(len(fitted))
    for step in range(1, STEPS + 1 if rows.num_rows else 1):
        weights, thresholds = fitted[:-3], fitted[-3:]
        scores = np.bincount(text, weights[feature] * value, minlength=n)
        errors = (_sigmoid(scores[:, None] - thresholds) - above) / n
        slope = np.r_[np.bincount(feature, errors.sum(1)[text] * value, minlength=len(features)), -errors.sum(0)]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        fitted -= RATE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return SeverityModel(features, fitted[:-3], np.sort(fitted[-3:]))


def _one_batch(batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
    """All rows (text, toxic) in one batch, which is empty if there are none."""
    batches = list(batches)
    kinds = {"text": pa.string(), "toxic": pa.int64()}
    return pa.record_batch(
        [pa.concat_arrays([pa.array([], kind), *(x.column(name).cast(kind) for x in batches)]) for name, kind in kinds.items()],
        names=list(kinds),
    )


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> SeverityModel:
    """Fit the model on at most ``rows`` labelled documents, the same ones on every run.

    One task fits it, so the sample's texts never reach the Spark driver.
    ``labels`` has doc_id and toxic (0 or 1); rows with nulls there are not used.
    Without labelled documents every text scores near 0.
    """
    sample = (
        labels.select("doc_id", "toxic").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows)
    )
    table = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")

    def fitted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit(_one_batch(batches))
        columns = [model.features.view(np.int64), model.weights, model.thresholds]
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in columns], ["features", "weights", "thresholds"])

    columns = "features array<bigint>, weights array<double>, thresholds array<double>"
    found = table.repartition(1).sortWithinPartitions("toxic", "text").mapInArrow(fitted, columns).collect()
    if not found:  # no task runs for an empty table
        return fit(_one_batch([]))
    return SeverityModel(np.array(found[0].features, np.int64).view(np.uint64), *map(np.array, found[0][1:]))


def score(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """(doc_id, severity, grade, toxic) for every row of ``docs`` (doc_id, text).

    ``severity`` is the expected grade, ``grade`` the highest one with a
    chance of at least one half, and ``toxic`` tells a grade above 0. A null
    text counts as empty and is not toxic. Repeated rows are scored row by
    row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            chances = shared.value.grade_chances(batch.column("text"))
            grades = (chances >= 0.5).sum(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(chances.sum(1)), pa.array(grades), pa.array(grades > 0)],
                ["doc_id", "severity", "grade", "toxic"],
            )

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id bigint, severity double, grade bigint, toxic boolean")


def without_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The rows of ``docs`` that the model doesn't find toxic, with all columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array((shared.value.grade_chances(batch.column("text")) < 0.5).all(1)))

    return docs.mapInArrow(scan, docs.schema)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document, learned from the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score(docs, train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
