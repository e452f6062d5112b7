"""Token counts of whole texts, with huge documents encoded in overlapping chunks.

A chunk is encoded with the offsets of its tokens.  Two neighbouring chunks share an overlap;
the last place in it where a token ends in both encodings, and which is a boundary in every
encoding of the text (see ``pieces``), is where the count passes from one chunk to the next.
Where the overlap holds no such place (a very long run without white space), it is widened.
Texts that fit into one chunk are counted by their pieces, whose counts are remembered.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climastay.llm.common import small_batches, text_or_empty
from climastay.llm.pieces import cut

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 256
# Pieces whose token count a task remembers; beyond that it starts afresh.
REMEMBERED = 500_000


class PieceCounter:
    """Counts the tokens of pieces with the ``tokenizers`` library and remembers the counts."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}

    def __call__(self, pieces: list[str]) -> list[int]:
        new = list({p for p in pieces if p not in self.known})
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, list(set(pieces))
        for encoded, piece in zip(self.tokenizer.encode_batch_fast(new, add_special_tokens=False), new, strict=True):
            self.known[piece] = len(encoded)
        return list(map(self.known.__getitem__, pieces))

    def token_ends(self, text: str) -> np.ndarray:
        """The character offset at which each token of a text ends."""
        offsets = self.tokenizer.encode(text, add_special_tokens=False).offsets
        return np.fromiter((end for _, end in offsets), np.int64, len(offsets))


def count_tokens(text: str, count: PieceCounter, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of one text, holding the encoding of no more than one chunk and its overlap at a time."""
    if len(text) <= chunk:
        return sum(count(cut(text)))
    total = begin = counted = 0
    ahead = overlap
    while True:
        end, stop = begin + chunk, begin + chunk + ahead
        ends = begin + count.token_ends(text[begin:stop])
        before = np.searchsorted(ends, counted, "right")
        if stop >= len(text):
            return total + len(ends) - int(before)
        shared = text[end:stop]
        # The last piece may go on behind the overlap.
        stable = end + np.cumsum([len(piece) for piece in cut(shared)[:-1]], dtype=np.int64)
        common = np.intersect1d(np.intersect1d(stable, ends), end + count.token_ends(shared))
        if not len(common):
            ahead *= 2
            continue
        counted = int(common[-1])
        total += int(np.searchsorted(ends, counted, "right") - before)
        begin, ahead = max(end, counted - overlap), overlap


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 1024, chunk: int = CHUNK_CHARS,
                 overlap: int = OVERLAP_CHARS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document.

    Counts are those of the library for ``tokenizer_file`` over the whole text, without added
    begin or end tokens.  A null text counts as empty: 0 bytes and 0 tokens.  Each input row gives
    one output row, repeated rows too, and an empty table gives none; other columns play no part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokenizer_file)
        for batch in small_batches(batches):
            sizes = [count_tokens(text, count, chunk, overlap) for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = text_or_empty()
    rows = docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)


_counters: dict[str, PieceCounter] = {}


def _counter(tokenizer_file: str) -> PieceCounter:
    """The counter of this Python worker, kept from task to task."""
    if tokenizer_file not in _counters:
        _counters[tokenizer_file] = PieceCounter(tokenizer_file)
    return _counters[tokenizer_file]
