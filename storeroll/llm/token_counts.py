"""Token counts of whole texts, looked up in two tiers inside the tasks that read them.

A byte-level BPE tokenizer splits a text into pre-tokens and encodes each on
its own, so the token count of a text is the sum of the lengths of its
pre-tokens. The first tier is a compact table with the lengths of frequent
pre-tokens: the entries of the tokenizer's own vocabulary, which its merges
were chosen for. It has at most one row per vocabulary entry and is
broadcast. What misses it is encoded once per worker and kept in that
worker's bounded cache. Pre-tokens are never shuffled.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from storeroll.llm.text import slices

#: How byte-level BPE separates a text before merging.
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: Letters, numbers and white space of recent Unicode versions, which the tokenizer library may not know as such.
RECENT = frozenset(
    char
    for char in regex.findall(r"[\p{L}\p{N}\s]", "".join(map(chr, range(0x80, sys.maxunicode + 1))))
    if unicodedata.category(char) == "Cn"
)

CACHE_ENTRIES = 400_000


def frequent_lengths(tokenizer: Tokenizer) -> dict[str, int]:
    """Token counts of all vocabulary entries that can stand as a pre-token."""
    texts = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size(with_added_tokens=False))])
    whole = [text for text in texts if "�" not in text and PRE_TOKEN.fullmatch(text)]
    return {text: len(code.ids) for text, code in zip(whole, tokenizer.encode_batch_fast(whole, add_special_tokens=False), strict=True)}


class PreTokenLengths(dict):
    """Lengths by pre-token: the frequent ones, then whatever this worker has met."""

    def __init__(self, frequent: dict[str, int], tokenizer: Tokenizer):
        super().__init__(frequent)
        self._frequent, self.tokenizer = frequent, tokenizer

    def learn(self, pre_tokens: set[str]) -> None:
        """Encode those that are not known yet; start the cache anew when it is full."""
        if len(self) > len(self._frequent) + CACHE_ENTRIES:
            self.clear()
            self.update(self._frequent)
        new = [x for x in pre_tokens if x not in self]
        codes = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.update((text, len(code.ids)) for text, code in zip(new, codes, strict=True))


_kept: dict[str, PreTokenLengths] = {}


def worker_lengths(described: str, frequent: dict[str, int]) -> PreTokenLengths:
    """What this worker process knows of the tokenizer, from earlier tasks too; only the latest tokenizer is kept."""
    if described not in _kept:
        _kept.clear()
        _kept[described] = PreTokenLengths(frequent, Tokenizer.from_str(described))
    return _kept[described]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs`` (doc_id, text).

    ``tokenizer_file`` is a byte-level BPE tokenizer in the JSON format of the
    ``tokenizers`` library, read on the Spark driver only. Counts equal the
    library's for the whole text without added begin or end tokens. A text that
    contains the string of one of the tokenizer's added tokens is encoded by
    the library as one piece, since such a string cuts through pre-tokens; so
    is a text with characters in RECENT.
    ``over_limit`` tells texts of more than ``limit`` tokens.

    A null or empty text has 0 bytes and 0 tokens. Repeated rows are counted
    row by row; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        described = file.read()
    kind = json.loads(described)
    if (kind["pre_tokenizer"] or {}).get("type") != "ByteLevel" or kind["normalizer"] is not None:
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    added = [token["content"] for token in kind["added_tokens"]]
    frequent = frequent_lengths(Tokenizer.from_str(described))
    shared = docs.sparkSession.sparkContext.broadcast((described, frequent))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        lengths = worker_lengths(*shared.value)
        for batch in slices(batches):
            texts = pc.fill_null(batch.column("text"), "")
            counts = np.zeros(len(texts), np.int64)
            found: list[list[str]] = []
            for i, text in enumerate(texts.to_pylist()):
                if any(token in text for token in added) or not (text.isascii() or RECENT.isdisjoint(text)):
                    counts[i] = len(lengths.tokenizer.encode(text, add_special_tokens=False).ids)
                    found.append([])
                else:
                    found.append(PRE_TOKEN.findall(text))
            lengths.learn(set().union(*found))
            counts += [sum(map(lengths.__getitem__, pre_tokens)) for pre_tokens in found]
            size = pc.cast(pc.binary_length(texts), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), size, pa.array(counts), pa.array(counts > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents under the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    return count_tokens(
        spark.read.parquet(f"{sf_dir}/documents.parquet"),
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
    )
