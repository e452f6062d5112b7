"""Removing passages that already stand earlier in the corpus, byte by byte.

A byte goes if it lies in a string of 100 bytes that also starts earlier.  Comparing all strings of
100 bytes would shuffle the corpus many times over, so each of them is filed under an anchor: the
shingle of 32 bytes in it with the smallest hash.  Equal strings have the same anchor, and about 35
neighbouring strings share one; together they form a segment.

1. Each chunk of documents sends the digests of its segments to the tasks that own a range of anchors.
   It gets back which of them stand earlier elsewhere: those are repeated as a whole.
2. Where different segments share an anchor, their strings are compared one by one in the same way.

A chunk sends each digest once, so a passage in a third of all documents costs no more than any
other, and digests travel packed.  They have 64 bits: among a billion segments, the chance that any two
different ones are taken for equal is about 1 in 40.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climastay.llm.common import text_or_empty, written
from climastay.llm.shared_keys import among, joined_keys, key_ranges, mixed

LENGTH, SHINGLE = 100, 32
# Bytes of whole documents that are handled together, and strings that are hashed at a time.
CHUNK_BYTES, SLICE = 4 << 20, 1 << 20
# Bytes of text for each range of anchors.
RANGE_BYTES = 32 << 20
LAST = (1 << 63) - 1
FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                                  0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3)]


def _hashes(text: np.ndarray, seed: int) -> list[np.ndarray]:
    """Hashes of the 1, 2, 4 ... 64 bytes that start at each byte."""
    out = [mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(2 * seed + 1))[text]]
    for step, factor in enumerate(FACTORS[:6]):
        last, ahead = out[-1], 1 << step
        out.append(last[:-ahead] * factor + last[ahead:] if len(last) > ahead else last[:0])
    return out


def segments(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Digests of all strings of a text; and anchor, first start and number of strings of each segment.

    ``text`` holds documents that end at ``ends``; strings across an end belong to no segment.
    """
    digests, found = [], []
    for begin in range(0, len(text) - LENGTH + 1, SLICE):
        by = _hashes(text[begin:begin + SLICE + LENGTH - 1], 1)
        n = len(by[0]) - LENGTH + 1
        # A string has 64 + 32 + 4 bytes.
        digests.append(mixed(by[6][:n] * FACTORS[5] + by[5][64:64 + n] * FACTORS[6] + by[2][96:96 + n]))
        hashes = mixed(by[5])
        # The place in the low bits makes the first of equal hashes the smallest.
        least = (hashes & np.uint64(0xFFFFFFFFFF000000)) | np.arange(len(hashes), dtype=np.uint64)
        for ahead in (1, 2, 4, 8, 16, 32, 5):
            least = np.minimum(least[:-ahead], least[ahead:])
        anchor = (least & np.uint64(0xFFFFFF)).astype(np.int64)
        starts = np.arange(begin, begin + n)
        inside = starts + LENGTH <= ends[np.searchsorted(ends, starts, "right")]
        first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | ~inside[:-1]]) & inside)
        if len(first):
            found.append((mixed(hashes[anchor[first]]), starts[first], np.add.reduceat(inside, first, dtype=np.int64)))
    if not found:
        return (np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    return np.concatenate(digests), *map(np.concatenate, zip(*found))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole documents, packed together."""
    ids, sizes, body, held = [], [], [], 0

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([ids], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())),
             pa.array([zstandard.compress(b"".join(body))], pa.binary())], ["ids", "sizes", "body"])

    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc_id.as_py())
            body.append(text.as_py())
            sizes.append(len(body[-1]))
            held += sizes[-1]
            if held >= CHUNK_BYTES:
                yield packed()
                ids, sizes, body, held = [], [], [], 0
    if ids:
        yield packed()


def _first(keys: np.ndarray, *order: np.ndarray) -> np.ndarray:
    """Whether each entry is the first of its key, by ``order``."""
    places = np.lexsort((*reversed(order), keys))
    sorted_keys = keys[places]
    first = np.zeros(len(keys), bool)
    first[places[np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])[:len(keys)]]] = True
    return first


class Chunk:
    """The documents of a chunk with their segments, and which of these are repeated."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        self.number = batch["chunk"][row].as_py()
        self.ids = batch["ids"][row].as_py()
        self.text = np.frombuffer(zstandard.decompress(batch["body"][row].as_py()), np.uint8)
        self.ends = np.cumsum(np.array(batch["sizes"][row].as_py(), np.int64))
        self.digests, self.anchors, self.starts, self.strings = segments(self.text, self.ends)
        # The first and the last string of a segment hold all its bytes.
        last = self.digests[self.starts + self.strings - 1]
        self.segments = mixed(self.digests[self.starts] * FACTORS[0] + last) ^ self.strings.astype(np.uint64)
        self.documents = self.owners(self.starts)
        self.first = _first(self.segments, self.documents, self.starts)

    def owners(self, starts: np.ndarray) -> np.ndarray:
        """The ids of the documents in which strings start; null ids come last."""
        ids = np.array([LAST if i is None else i for i in self.ids], np.int64)
        return ids[np.searchsorted(self.ends, starts, "right")]

    def compared(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, digest and document of each string of the ``shared`` segments, and whether it is the first here."""
        chosen = self.first & among(self.segments, shared)
        starts, strings = self.starts[chosen], self.strings[chosen]
        starts = np.repeat(starts - np.cumsum(strings) + strings, strings) + np.arange(strings.sum())
        documents = self.owners(starts)
        return starts, self.digests[starts], documents, _first(self.digests[starts], documents, starts)

    def sent(self, ranges: int, keys: np.ndarray, values: np.ndarray | None, documents: np.ndarray) -> pa.RecordBatch:
        """One row for each range of keys that the chunk has entries in."""
        order = np.argsort(keys)
        keys, documents = keys[order], documents[order]
        values = keys[:0] if values is None else values[order]
        ends = np.searchsorted(keys >> np.uint64(64 - (ranges.bit_length() - 1)), np.arange(ranges + 1, dtype=np.uint64))
        spans = [(part, a, b) for part, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
        packed = lambda array: pa.array([array[a:b].tobytes() for _, a, b in spans], pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array([part for part, _, _ in spans], pa.int32()), pa.array([self.number] * len(spans), pa.int64()),
             packed(keys), packed(values), packed(documents)], ["part", "chunk", "keys", "values", "documents"])


SENT = "part int, chunk long, keys binary, values binary, documents binary"


def _segments_sent(ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                chunk = Chunk(batch, row)
                yield chunk.sent(ranges, chunk.anchors[chunk.first], chunk.segments[chunk.first], chunk.documents[chunk.first])

    return run


def _strings_sent(ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                chunk = Chunk(batch, row)
                _, digests, documents, first = chunk.compared(joined_keys(batch["shared"][row].as_py()))
                yield chunk.sent(ranges, digests[first], None, documents[first])

    return run


def _answers(table: pa.Table) -> pa.Table:
    """For each chunk, which of the values that it sent stand earlier elsewhere, and which share their key with others.

    Without values, the keys themselves are looked for.
    """
    joined = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    keys, documents = joined("keys", np.uint64), joined("documents", np.int64)
    values = joined("values", np.uint64)
    chunks = np.repeat(table["chunk"].to_numpy(), [len(k) // 8 for k in table["keys"].to_pylist()])
    values = values if len(values) else keys
    first = _first(values, documents, chunks)
    found, times = np.unique(keys[first], return_counts=True)
    shared = first & among(keys, found[times > 1])
    rows = []
    for chunk in np.unique(chunks[~first | shared]):
        own = chunks == chunk
        rows.append((int(chunk), values[own & ~first].tobytes(), values[own & shared].tobytes()))
    return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.binary(), pa.binary()))],
                    names=["chunk", "earlier", "shared"])


def _answered(sent: DataFrame) -> DataFrame:
    """``chunk, earlier, shared``: the answers of all ranges to each chunk."""
    return sent.groupBy("part").applyInArrow(_answers, "chunk long, earlier binary, shared binary").groupBy("chunk").agg(
        F.collect_list("earlier").alias("earlier"), F.collect_list("shared").alias("shared"))


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document without the bytes of its repeated strings."""
    for batch in batches:
        for row in range(len(batch)):
            chunk = Chunk(batch, row)
            earlier, shared, strings = (joined_keys(batch[name][row].as_py()) for name in ("earlier", "shared", "strings"))
            whole = ~chunk.first | among(chunk.segments, earlier)
            starts, digests, _, first = chunk.compared(shared)
            single = starts[~first | among(digests, strings)]
            steps = np.zeros(len(chunk.text) + 1, np.int32)
            np.add.at(steps, np.concatenate([chunk.starts[whole], single]), 1)
            np.add.at(steps, np.concatenate([(chunk.starts + chunk.strings)[whole], single + 1]) + LENGTH - 1, -1)
            gone = np.cumsum(steps[:-1], dtype=np.int32) > 0
            begin = 0
            for doc_id, end in zip(chunk.ids, chunk.ends.tolist()):
                out = gone[begin:end]
                spans = int(np.count_nonzero(out[1:] & ~out[:-1])) + int(out[:1].sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id], pa.int64()), pa.array([end - begin], pa.int64()), pa.array([int(out.sum())], pa.int64()),
                     pa.array([spans], pa.int64()), pa.array([chunk.text[begin:end][~out].tobytes()], pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
                begin = end


def remove_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: each text without what stands earlier, as bytes.

    Earlier means in a document with a smaller ``doc_id``, or before in the same document; overlapping
    strings count, and strings are compared as they stand in the input.  ``n_spans`` counts the
    stretches that were cut out.

    A null text counts as empty.  Each input row gives one output row.  Rows that share a ``doc_id`` are
    ordered among themselves as they are read, and rows without one come last.  Other columns play no part.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text"))
    chunks = written(spark, texts.mapInArrow(_chunks, "ids array<long>, sizes array<long>, body binary").withColumn(
        "chunk", F.monotonically_increasing_id()), "document-chunks")
    # A range has to fit into the memory of a task: about a million segments.
    size = chunks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    ranges = max(key_ranges(spark), 1 << (size // RANGE_BYTES).bit_length())
    segments_found = written(spark, _answered(chunks.mapInArrow(_segments_sent(ranges), SENT)), "repeated-segments")
    known = chunks.join(segments_found, "chunk", "left")
    strings = _answered(known.where(F.exists("shared", lambda keys: F.length(keys) > 0)).mapInArrow(_strings_sent(ranges), SENT))
    return known.join(strings.select("chunk", F.col("earlier").alias("strings")), "chunk", "left").mapInArrow(
        _kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
