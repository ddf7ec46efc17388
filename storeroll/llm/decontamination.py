"""Benchmark items inside documents, found with up to a given number of edits.

An item with a budget of k edits is cut into k + 1 pieces. By the pigeonhole
principle any place within k edits of the item holds at least one piece
unchanged, so an exact multi-pattern search for all pieces misses nothing.
Each hit is verified with Myers' bit-parallel edit distance.

Benchmarks are short lists next to a corpus. They are taken in blocks of
bounded size; each block travels with the tasks and is held against all
documents where they are read, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from storeroll.llm.text import alphanumeric_table, mapped, slices

#: Edits allowed for each character of an item.
EDIT_RATE = 0.05
BLOCK_CHARS = 8 << 20
#: Two characters with no word boundary between them; some scripts don't part words by spaces, so any place there is a boundary.
_INSIDE_WORD = regex.compile(
    r"(?V1)[[\p{L}\p{M}\p{N}]--[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]]{2}"
)


def plain(texts: pa.Array) -> pa.Array:
    """Lower-case texts in which anything but letters and digits is one space; null becomes empty."""
    lists = pc.ascii_split_whitespace(mapped(pc.utf8_lower(pc.fill_null(texts, "")), alphanumeric_table()))
    return pc.utf8_trim(pc.binary_join(lists, " "), " ")


def _whole_words(text: str, start: int, end: int) -> bool:
    """Whether this part of ``text`` starts and ends at word boundaries."""
    return not any(place and _INSIDE_WORD.match(text, place - 1) for place in (start, end))


class Pattern:
    """An item prepared for Myers' algorithm; Python's integers serve as bit vectors of any length."""

    def __init__(self, text: str):
        self.length = len(text)
        self._masks: dict[str, int] = {}
        for i, char in enumerate(text):
            self._masks[char] = self._masks.get(char, 0) | 1 << i

    def closest(self, text: str) -> tuple[int, int]:
        """The smallest edit distance to any part of ``text``, and where the first such part ends."""
        full, last = (1 << self.length) - 1, 1 << (self.length - 1)
        plus, minus, distance = full, 0, self.length
        best, end = self.length, 0
        for i, char in enumerate(text):
            same = self._masks.get(char, 0)
            diagonal = (((same & plus) + plus) ^ plus) | same | minus
            up = minus | (~(diagonal | plus) & full)
            down = plus & diagonal
            distance += bool(up & last) - bool(down & last)
            up, down = up << 1 & full, down << 1 & full
            plus = down | (~(diagonal | up) & full)
            minus = up & diagonal
            if distance < best:
                best, end = distance, i + 1
        return best, end


class Items:
    """A block of benchmark items with the search automaton of their pieces."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float):
        self._patterns = []
        self._pieces = ahocorasick.Automaton()
        places: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            budget = int(edit_rate * len(text))
            cuts = np.linspace(0, len(text), budget + 2).astype(int).tolist()
            for start, end in zip(cuts, cuts[1:]):
                places.setdefault(text[start:end], []).append((len(self._patterns), start))
            self._patterns.append((item_id, budget, Pattern(text)))
        for piece, at in places.items():
            self._pieces.add_word(piece, (len(piece), at))
        self._pieces.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[int, int, str]]:
        """(item_id, edits, passage) for each item, at the first place with the fewest edits within its budget."""
        best: dict[int, tuple[int, str]] = {}
        seen: set[tuple[int, int]] = set()
        for end, (length, places) in self._pieces.iter(text):
            for k, offset in places:
                item_id, budget, pattern = self._patterns[k]
                start = end + 1 - length - offset
                if (k, start) in seen or best.get(k, (1,))[0] == 0:
                    continue
                if not budget:
                    if _whole_words(text, start, end + 1):
                        best[k] = 0, text[start : end + 1]
                    continue
                seen.add((k, start))
                low = max(0, start - budget)
                window = text[low : start + pattern.length + budget]
                edits, stop = pattern.closest(window)
                if edits < best.get(k, (budget + 1,))[0]:
                    best[k] = edits, window[max(0, stop - pattern.length) : stop]
        for k, (edits, passage) in best.items():
            yield self._patterns[k][0], edits, passage


def _item_blocks(items: DataFrame, edit_rate: float) -> Iterator[Items]:
    """The items in blocks of about BLOCK_CHARS characters, one at a time on the Spark driver."""

    def prepare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), plain(batch.column("text"))], ["item_id", "text"])

    texts = items.select("item_id", "text").mapInArrow(prepare, "item_id bigint, text string")
    texts = texts.where("text != ''").distinct()
    block, chars = [], 0
    for row in texts.toLocalIterator():
        block.append((row.item_id, row.text))
        chars += len(row.text)
        if chars >= BLOCK_CHARS:
            yield Items(sorted(block, key=str), edit_rate)
            block, chars = [], 0
    if block:
        yield Items(sorted(block, key=str), edit_rate)


def _searcher(spark: SparkSession, items: Items):
    shared = spark.sparkContext.broadcast(items)

    def search(texts: pa.Array) -> list[list[tuple[int, int, str]]]:
        return [list(shared.value.matches(text)) for text in plain(texts).to_pylist()]

    return search


def find_items(docs: DataFrame, items: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """(doc_id, item_id, edits, passage) for each benchmark item that a document holds.

    ``docs`` has doc_id and text, ``items`` has item_id and text. Texts are
    compared in lower case with everything but letters and digits read as one
    space, and an item may differ by ``edit_rate`` times its length in single
    character edits. The place with the fewest edits is reported. Items too
    short for a single edit must occur unchanged, as whole words.

    Null and empty texts hold nothing, and such items are in no text. Repeated documents are answered row by
    row, items repeated under one id once. Without items the result is empty.
    """
    schema = "doc_id bigint, item_id bigint, edits bigint, passage string"
    found = docs.sparkSession.sql(
        "SELECT 0L AS doc_id, 0L AS item_id, 0L AS edits, '' AS passage WHERE false"
    )
    for block in _item_blocks(items, edit_rate):
        search = _searcher(docs.sparkSession, block)

        def scan(batches: Iterable[pa.RecordBatch], search=search) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                rows = [
                    (doc_id, *match)
                    for doc_id, matches in zip(batch.column("doc_id").to_pylist(), search(batch.column("text")), strict=True)
                    for match in matches
                ]
                columns = list(zip(*rows, strict=True)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                    ["doc_id", "item_id", "edits", "passage"],
                )

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(scan, schema))
    return found


def without_items(docs: DataFrame, items: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item in the sense of :func:`find_items`, with all columns."""
    for block in _item_blocks(items, edit_rate):
        search = _searcher(docs.sparkSession, block)

        def scan(batches: Iterable[pa.RecordBatch], search=search) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                yield batch.filter(pa.array([not matches for matches in search(batch.column("text"))], pa.bool_()))

        docs = docs.mapInArrow(scan, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, and with how many edits."""
    return find_items(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
