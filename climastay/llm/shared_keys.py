"""Which keys of many text chunks are frequent in the whole corpus, told back to each chunk.

A chunk of text has too many different keys (hashes of phrases or of byte windows) to hold those
of the whole corpus in one place.  So each chunk sends its keys with their counts to the tasks
that own a range of all keys.  There the counts are merged in a Misra-Gries summary, whose
capacity exceeds the range's mass divided by the threshold: every key that reaches the threshold
survives.  Each chunk then gets back the keys of its own that survived, so that a second pass
over the text looks only at those.  No key set is ever gathered whole, and the number of ranges
grows with the corpus, so that a range stays small.

Keys that are sent have 40 bits and travel as packed differences, in about 3 bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = np.dtype("<u8")
# Bits of the keys that are sent.  Two phrases may share one; that can only let a rare one survive.
KEY_BITS = 40
# Columns of the key counts that a chunk sends out, one row per range of keys.
SUMMARY_SCHEMA = "chunk long, part int, mass long, keys binary, counts binary"
# Entries that are collected before they are merged into a summary.
MERGE_AT = 1 << 20


def key_ranges(spark: SparkSession) -> int:
    """Into how many ranges keys are cut: a power of two, at least twice the cluster's cores."""
    return 1 << max(4, (2 * spark.sparkContext.defaultParallelism - 1).bit_length())


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes whose high bits depend on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def packed(numbers: np.ndarray) -> bytes:
    """Numbers byte by byte, so that the high bytes of small ones take no room."""
    planes = numbers.astype(KEYS).view(np.uint8).reshape(-1, KEYS.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(KEYS.itemsize, -1)
    return np.frombuffer(planes.T.tobytes(), KEYS)


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys by their differences."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(arrays: list[bytes] | None) -> np.ndarray:
    """The keys of several packed arrays, sorted."""
    return np.sort(np.concatenate([np.empty(0, KEYS), *(np.cumsum(unpacked(a), dtype=KEYS) for a in arrays or ())]))


def range_ends(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each range begins among sorted keys, and where the last one ends."""
    return np.searchsorted(keys >> np.uint64(KEY_BITS - (ranges.bit_length() - 1)), np.arange(ranges + 1, dtype=np.uint64))


def summarize(chunk: int, keys: np.ndarray, ranges: int, threshold: int) -> pa.RecordBatch:
    """The keys of one chunk with their counts, as one row per range.

    Counts above the threshold are cut to it: a key that reaches it in one chunk is frequent anyway.
    """
    found, counts = np.unique(keys, return_counts=True)
    counts = np.minimum(counts, threshold)
    ends = range_ends(found, ranges)
    rows = [(p, a, b) for p, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
    return pa.RecordBatch.from_arrays([
        pa.array([chunk] * len(rows), pa.int64()), pa.array([p for p, _, _ in rows], pa.int32()),
        pa.array([int(counts[a:b].sum()) for _, a, b in rows], pa.int64()),
        pa.array([packed_keys(found[a:b]) for _, a, b in rows], pa.binary()),
        pa.array([packed(counts[a:b]) for _, a, b in rows], pa.binary()),
    ], ["chunk", "part", "mass", "keys", "counts"])


class Summary:
    """A mergeable Misra-Gries summary: at most ``capacity`` keys, each counted at most ``missed`` too low."""

    def __init__(self, capacity: int):
        self.capacity, self.missed = capacity, 0
        self.keys, self.counts = np.empty(0, KEYS), np.empty(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size >= max(MERGE_AT, len(self.keys)):
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        self.waiting, self.size = [], 0
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)
        keys, counts = keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts
        if len(keys) > self.capacity:
            # Taking the count of the first key beyond the capacity from all frees its place.
            least = int(np.partition(counts, len(counts) - self.capacity - 1)[len(counts) - self.capacity - 1])
            self.missed += least
            stay = counts > least
            keys, counts = keys[stay], counts[stay] - least
        self.keys, self.counts = keys, counts

    def reaching(self, threshold: int) -> np.ndarray:
        """All keys that may have been counted ``threshold`` times, sorted; none that was is missing."""
        self.merge()
        return self.keys[self.counts + self.missed >= threshold]


def _survivors(rows: list[tuple[int, int, bytes, bytes]], threshold: int) -> Iterator[pa.RecordBatch]:
    """What survives of one range, for each chunk that has some of it."""
    summary = Summary(sum(mass for _, mass, _, _ in rows) // threshold + 1)
    for _, _, keys, counts in rows:
        summary.add(unpacked_keys([keys]), unpacked(counts).astype(np.int64))
    surviving = summary.reaching(threshold)
    for chunk, _, keys, _ in rows:
        own = unpacked_keys([keys])
        kept = own[among(own, surviving)]
        if len(kept):
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int64()), pa.array([packed_keys(kept)], pa.binary())],
                                             ["chunk", "kept"])


def _by_range(threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows = None, []
        for batch in batches:
            for i in range(len(batch)):
                if batch["part"][i].as_py() != part:
                    yield from _survivors(rows, threshold)
                    part, rows = batch["part"][i].as_py(), []
                rows.append(tuple(batch[name][i].as_py() for name in ("chunk", "mass", "keys", "counts")))
        yield from _survivors(rows, threshold)

    return run


def among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each key is one of the sorted ``known`` ones."""
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def frequent_keys(summaries: DataFrame, threshold: int) -> DataFrame:
    """``chunk, kept``: for each chunk its keys that reach ``threshold`` in all chunks together, in several packed arrays.

    A few keys below the threshold may stay, none above it is lost.  A chunk without frequent keys
    has no row.
    """
    own = summaries.repartition("part").sortWithinPartitions("part").mapInArrow(_by_range(threshold), "chunk long, kept binary")
    return own.groupBy("chunk").agg(F.collect_list("kept").alias("kept"))


def joined_keys(arrays: list[bytes] | None) -> np.ndarray:
    """The keys of several arrays, sorted."""
    return np.sort(np.frombuffer(b"".join(arrays or ()), KEYS))
