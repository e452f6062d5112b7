"""Phrases whose words stand together far more often than chance, per language.

A phrase of n words can only be frequent if all shorter phrases in it are.  So frequent words and
pairs are found first, and longer phrases are counted only where all their pairs are frequent.
Both steps use Misra-Gries summaries per range of phrase hashes (see ``shared_keys``), which
lose no frequent phrase but may keep others; a last pass counts the survivors exactly, by their
words instead of hashes.  Its counts are sent per chunk and range, not per phrase, and added up there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climastay.llm.common import text_or_empty, written
from climastay.llm.shared_keys import (
    KEY_BITS, SUMMARY_SCHEMA, among, frequent_keys, key_ranges, mixed, packed, range_ends, summarize, unpacked, unpacked_keys,
)

LONGEST = 4
# Bytes of text that are counted together before their counts are sent out.
CHUNK_BYTES = 4 << 20
# Bytes that are split into words at a time.
SLICE_BYTES = 1 << 20
# Words of text for each range of phrase hashes.
RANGE_WORDS = 8 << 20
ENDS = b".,;:!?\n\x0b\x0c\r"
# Lower-cases A-Z and writes every end of a piece as a full stop and a tab as a blank.
PLAIN = bytes(ord(".") if b in ENDS else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def _packed(lang: str, text: bytes) -> pa.RecordBatch:
    words = len(text.replace(b".", b" ").split())
    return pa.RecordBatch.from_arrays(
        [pa.array([lang]), pa.array([words], pa.int64()), pa.array([zstandard.compress(text)], pa.binary())],
        ["lang", "words", "body"])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of one language after another in chunks; a text is cut only between pieces."""
    waiting: dict[str, bytearray] = {}
    held = 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            lang, text = lang.as_py(), text.as_py().translate(PLAIN)
            body = waiting.setdefault(lang, bytearray())
            body += text + b"."
            held += len(text) + 1
            while len(body) > CHUNK_BYTES:
                cut = body.rfind(b".", 0, CHUNK_BYTES) + 1 or body.find(b".") + 1
                yield _packed(lang, bytes(body[:cut]))
                del body[:cut]
                held -= cut
            if held > 4 * CHUNK_BYTES:
                longest = max(waiting, key=lambda name: len(waiting[name]))
                held -= len(waiting[longest])
                yield _packed(longest, bytes(waiting.pop(longest)))
    for lang, body in waiting.items():
        if body:
            yield _packed(lang, bytes(body))


def _slices(text: bytes) -> Iterator[bytes]:
    begin = 0
    while begin < len(text):
        end = text.find(b".", begin + SLICE_BYTES) + 1 or len(text)
        yield text[begin:end]
        begin = end


class Grams:
    """Words of a chunk as numbers, and hashes of the phrases that start at each word."""

    def __init__(self, lang: str, body: bytes, longest: int = LONGEST):
        number: dict[bytes, int] = {}
        ids = []
        for piece in _slices(zstandard.decompress(body)):
            words = piece.replace(b".", b" . ").split()
            for word in dict.fromkeys(words):
                number.setdefault(word, len(number))
            ids.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
        self.vocabulary = list(number)
        self.ids = np.concatenate(ids)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.vocabulary), np.uint64, len(self.vocabulary))
        self.inside = self.ids != number.get(b".", -1)
        self.words = hashes[self.ids]
        whole_hash = mixed(self.words ^ np.uint64(xxhash.xxh64_intdigest(lang.encode())))
        self.keys = [whole_hash >> np.uint64(64 - KEY_BITS)]
        self.whole = [self.inside]
        for n in range(1, longest):
            whole_hash = mixed(whole_hash[:-1] * np.uint64(0x9E3779B97F4A7C15) + self.words[n:])
            self.keys.append(whole_hash >> np.uint64(64 - KEY_BITS))
            self.whole.append(self.whole[-1][:-1] & self.inside[n:])

    def short(self) -> np.ndarray:
        """Hashes of all words and pairs."""
        return np.concatenate([self.keys[n][self.whole[n]] for n in (0, 1)])

    def long(self, frequent: np.ndarray) -> np.ndarray:
        """Hashes of phrases of three words and more whose pairs are all ``frequent``."""
        pairs = [self.whole[1] & among(self.keys[1], frequent)]
        for _ in range(2, LONGEST):
            pairs.append(pairs[-1][:-1] & pairs[0][len(pairs):])
        return np.concatenate([self.keys[n][pairs[n - 1]] for n in range(2, LONGEST)])

    def counted(self, frequent: np.ndarray) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray]]:
        """Hashes, phrases and exact counts, of those phrases that are ``frequent`` by hash; one size after another."""
        at = np.flatnonzero(self.whole[0] & among(self.keys[0], frequent))
        codes = self.ids[at]
        for n in range(1, LONGEST + 1):
            found, first, inverse, counts = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
            starts = at[first]
            spelled = [[self.vocabulary[i] for i in self.ids[starts + k]] for k in range(n)]
            yield self.keys[n - 1][starts], list(map(b" ".join, zip(*spelled))), counts
            if n == LONGEST:
                return
            # A phrase is known by the number of its beginning and that of its last word.
            on = at < len(self.keys[n])
            on[on] = self.whole[n][at[on]] & among(self.keys[n][at[on]], frequent)
            at, codes = at[on], inverse[on] * np.int64(len(self.vocabulary)) + self.ids[at[on] + n]


def _short_counts(ranges: int, threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                yield summarize(row["chunk"], Grams(row["lang"], row["body"], 2).short(), ranges, threshold)

    return run


def _long_counts(ranges: int, threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                grams = Grams(row["lang"], row["body"])
                yield summarize(row["chunk"], grams.long(unpacked_keys(row["kept"])), ranges, threshold)

    return run


def _exact_counts(ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                frequent = unpacked_keys((row["kept"] or []) + (row["kept_long"] or []))
                keys, phrases, counts = zip(*Grams(row["lang"], row["body"]).counted(frequent))
                keys, phrases, counts = np.concatenate(keys), list(chain.from_iterable(phrases)), np.concatenate(counts)
                order = np.argsort(keys)
                ends = range_ends(keys[order], ranges)
                for part, (a, b) in enumerate(zip(ends, ends[1:])):
                    if a < b:
                        text = b"\n".join([phrases[i] for i in order[a:b]])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([part], pa.int32()), pa.array([row["lang"]]), pa.array([zstandard.compress(text, 1)], pa.binary()),
                             pa.array([packed(counts[order[a:b]])], pa.binary())], ["part", "lang", "phrases", "counts"])

    return run


def _summed_counts(threshold: int):
    """Adds up the counts of one range and language after another; gives the phrases that reach the threshold."""
    def result(lang: str, total: dict[bytes, int]) -> pa.RecordBatch:
        found = [(phrase, n) for phrase, n in total.items() if n >= threshold]
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(found), pa.string()), pa.array([p for p, _ in found], pa.binary()).cast(pa.string()),
             pa.array([p.count(b" ") + 1 for p, _ in found], pa.int32()), pa.array([n for _, n in found], pa.int64())],
            ["lang", "phrase", "size", "f"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, total = (None, None), {}
        for batch in batches:
            for row in _rows(batch):
                if (row["part"], row["lang"]) != group:
                    yield result(group[1], total)
                    group, total = (row["part"], row["lang"]), {}
                for phrase, n in zip(zstandard.decompress(row["phrases"]).split(b"\n"), unpacked(row["counts"]).tolist()):
                    total[phrase] = total.get(phrase, 0) + n
        yield result(group[1], total)

    return run


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for i in range(len(batch)):
        yield batch.slice(i, 1).to_pylist()[0]


def frequent_phrases(spark: SparkSession, docs: DataFrame, threshold: int) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, size, f`` of every phrase of up to four words that stands ``threshold`` times, and ``lang, n``.

    ``n`` counts all words of a language.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        text_or_empty().cast("binary").alias("text"))
    chunks = written(spark, texts.mapInArrow(_chunks, "lang string, words long, body binary").withColumn(
        "chunk", F.monotonically_increasing_id()), "phrase-chunks")
    words = chunks.agg(F.sum("words")).first()[0] or 0
    ranges = max(key_ranges(spark), 1 << (words // RANGE_WORDS).bit_length())
    short = written(spark, frequent_keys(
        chunks.select("chunk", "lang", "body").mapInArrow(_short_counts(ranges, threshold), SUMMARY_SCHEMA), threshold),
        "frequent-short-phrases")
    with_short = chunks.drop("words").join(short, "chunk", "left")
    long = frequent_keys(with_short.mapInArrow(_long_counts(ranges, threshold), SUMMARY_SCHEMA), threshold).withColumnRenamed(
        "kept", "kept_long")
    counted = with_short.join(long, "chunk", "left").mapInArrow(
        _exact_counts(ranges), "part int, lang string, phrases binary, counts binary")
    phrases = counted.repartition("part").sortWithinPartitions("part", "lang").mapInArrow(
        _summed_counts(threshold), "lang string, phrase string, size int, f long")
    return written(spark, phrases, "frequent-phrases"), chunks.groupBy("lang").agg(F.sum("words").alias("n"))


def _part(start, length) -> F.Column:
    return F.array_join(F.slice("words", start, length), " ")


def collocations(spark: SparkSession, docs: DataFrame, threshold: int = 30, top: int = 2000,
                 absorbed_percent: int = 80) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of two to four words per language.

    Texts are lower-cased (A-Z) and cut at ``. , ; : ! ?`` and line ends; words are separated by blanks
    and tabs.  A phrase that stands ``a`` times is cut in two where this lowers its score
    ``2000000 a / (l + r)``, ``l`` and ``r`` being how often its two parts stand anywhere.  A phrase is left
    out if a longer one contains it and stands at least ``absorbed_percent`` of its times.

    A null ``lang`` reads ``und``, a null text counts as empty; repeated rows count each time, other
    columns play no part, and an empty table gives no rows.
    """
    found, totals = frequent_phrases(spark, docs, threshold)
    candidates = found.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"),
                                                F.split("phrase", " ").alias("words"))
    cuts = candidates.select("lang", "phrase", "a", "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("first"),
                       _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    sized = lambda part, name: found.select("lang", F.col("phrase").alias(part), F.col("f").alias(name))
    scored = cuts.join(sized("first", "l"), ["lang", "first"]).join(sized("rest", "r"), ["lang", "rest"]).withColumn(
        "score", F.expr("cast(a as decimal(38, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = candidates.where("size > 2").select(
        "lang", "a", "size", "words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    inner = inner.select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("at"))
    longer = inner.groupBy("lang", _part(F.col("at"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    own = weakest.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * F.lit(100).cast("decimal(3, 0)") < F.col("a") * F.lit(absorbed_percent).cast("decimal(3, 0)")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
