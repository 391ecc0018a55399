"""Token counts of texts under a byte-level BPE vocabulary, without producing token ids.

A text is cut into pieces (words with their leading blank, numbers, punctuation, white space).
Within a piece, adjacent symbols are merged in order of merge rank: a heap holds the mergeable
pairs and a linked list the symbols that remain. The piece's count is its number of bytes minus
the number of merges. Counts of short pieces are remembered by each Python worker.

Defined results: a NULL text counts as empty and has no tokens; repeated rows are counted each on
its own; an empty table gives an empty result; other columns are ignored. Texts of any length are
counted whole.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import load_table

VOCABULARY = "byte_bpe_50k.json"
# Documents with more tokens don't fit into one training sequence.
TOKEN_LIMIT = 1024
# Pieces that a worker remembers, and the longest that it does.
REMEMBERED, REMEMBERED_LENGTH = 400_000, 40
# How the vocabulary's texts are cut into pieces.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in the vocabulary file: printable Latin-1 characters
    for themselves, those from U+0100 on for the other bytes in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class MergeCounter(dict):
    """Token counts by piece, filled as pieces are asked for."""

    def __init__(self, vocabulary: str):
        """``vocabulary``: the text of the vocabulary file (JSON with merges in rank order)."""
        spec = json.loads(vocabulary)
        to_byte = byte_characters()
        plain = lambda s: bytes(to_byte[c] for c in s)
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(plain(a), plain(b)): rank for rank, (a, b) in enumerate(merges)}
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def __missing__(self, piece: str) -> int:
        n = self.count_piece(piece.encode("utf-8", "surrogatepass"))
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = n
        return n

    def count_piece(self, piece: bytes) -> int:
        """Bytes minus merges."""
        size, ranks = len(piece), self.ranks
        symbols = [piece[i:i + 1] for i in range(size)]
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:]))
                if pair in ranks]
        heapq.heapify(heap)
        left = size
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            # The pair may have gone since it was pushed.
            if j >= size or symbols[i] is None or ranks.get((symbols[i], symbols[j])) != rank:
                continue
            symbols[i], symbols[j] = symbols[i] + symbols[j], None
            left -= 1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (new := ranks.get((symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, (new, i))
            if (h := before[i]) >= 0 and (new := ranks.get((symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, (new, h))
        return left

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special token's string counts as one token."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, PIECES.findall(p))) for p in parts)


_counters: dict[str, MergeCounter] = {}


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = TOKEN_LIMIT,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row the id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    The vocabulary file is read where the job is built and sent to the workers once.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if vocabulary_path not in _counters:
            _counters[vocabulary_path] = MergeCounter(shared.value)
        counter = _counters[vocabulary_path]
        for texts in batches:
            yield pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    n_tokens = F.pandas_udf(counts, "long")(F.col(text_col))
    counted = docs.select(
        F.col(id_col), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the tokens of every document with the vocabulary in the folder ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return count_tokens(load_table(spark, input_dir, "documents"), path)
