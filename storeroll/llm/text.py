"""Words and fingerprints of whole texts, computed batch-wise inside Spark tasks.

Every function here works on one Arrow column slice, so a task holds a few
megabytes of text at a time however large its partition is. A single text
longer than a slice is handled alone and whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut where the texts of a piece reach SLICE_BYTES."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, side="right")))
            yield batch.slice(start, end - start)
            start = end


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words (runs of anything but ASCII white space) of all texts, and where each text's words start.

    The second result has one entry more than there are texts. A null text has no words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten()
    bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    filled = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    places = np.concatenate([[0], np.cumsum(filled)])
    return flat.filter(pa.array(filled)), places[bounds]


def mapped(texts: pa.Array, table: np.ndarray) -> pa.Array:
    """Each text with its bytes replaced by way of a 256-entry table; null becomes empty.

    The table must map bytes from 128 on to themselves, so that the result is UTF-8.
    """
    texts = pc.fill_null(texts, "")
    _, places, data = texts.buffers()
    bounds = np.frombuffer(places, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(bounds - bounds[0]), pa.py_buffer(table[held]))


def alphanumeric_table() -> np.ndarray:
    """Lower-cases A-Z and turns every ASCII character that is neither letter nor digit into a space."""
    table = np.arange(256, dtype=np.uint8)
    for byte in range(128):
        table[byte] = ord(chr(byte).lower()) if chr(byte).isalnum() else ord(" ")
    return table


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit fingerprint for each word; each distinct word is hashed once."""
    coded = words.dictionary_encode()
    distinct = np.fromiter(
        (xxhash.xxh3_64_intdigest(word) for word in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary)
    )
    return distinct[coded.indices.to_numpy()] if len(words) else distinct


def scramble(values: np.ndarray) -> np.ndarray:
    """A fixed one-to-one mixing of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Grams:
    """Fingerprints of runs of consecutive words, of any length, in constant time per run."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        powers = np.full(n + 1, _ODD, np.uint64)
        powers[0] = 1
        inverse = np.full(n + 1, _ODD_INVERSE, np.uint64)
        inverse[0] = 1
        self._inverse = np.cumprod(inverse)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.cumprod(powers)[:n])])

    def starting_at(self, starts: np.ndarray, length: int) -> np.ndarray:
        return scramble((self._sums[starts + length] - self._sums[starts]) * self._inverse[starts])

    def all(self, length: int) -> np.ndarray:
        """One fingerprint per start, also for runs that cross from one text into the next."""
        last = len(self._sums) - length
        if last <= 0:
            return np.zeros(0, np.uint64)
        return scramble((self._sums[length:] - self._sums[:last]) * self._inverse[:last])


def starts_within(bounds: np.ndarray, length: int) -> np.ndarray:
    """The starts of all runs of so many words that end within their own text."""
    n = int(bounds[-1])
    inside = np.zeros(n + 1, np.int64)
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    np.add.at(inside, bounds[:-1], counts > 0)
    np.add.at(inside, bounds[:-1] + counts, -(counts > 0).astype(np.int64))
    return np.flatnonzero(np.cumsum(inside)[:n])
