"""How the tokens of two tokenizers lie over each other, and which of them correspond.

Texts are cut before blanks that follow a visible character: there, both tokenizers always end a
token (byte-level BPE by its split pattern, the piece model because no piece of its vocabulary runs
on into a blank).  A text's new stretches are encoded by both in one go, with the character spans
that the libraries give.  The spans say where tokens end in plain ASCII; where a character has several bytes, tokens
may end inside it, so there the ends are refined with the bytes that the tokens decode to.

Where tokens of both end together, the two are linked.  One of them is then a suffix of the other, so
the vocabularies bound the number of different pairs, however large the corpus is.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climastay.llm.bpe import byte_alphabet
from climastay.llm.common import small_batches, text_or_empty, written

# Before a blank that follows a visible character; a single blank at the end of a text stays with what is before it.
CUT = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
# Characters of a text that are cut into stretches at a time.
SLICE_CHARS = 1 << 20
# Stretches that a task remembers; longer ones than REMEMBERED_CHARS are encoded each time.
REMEMBERED, REMEMBERED_CHARS = 400_000, 40


class Vocabularies:
    """The bytes of each token, and every pair of tokens of which one is a suffix of the other."""

    def __init__(self, bpe_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.bpe = Tokenizer.from_file(bpe_file)
        self.bpe.encode_special_tokens = True
        self.bpe.no_truncation()
        self.bpe.no_padding()
        self.pieces = SentencePieceProcessor(model_file=piece_file)
        as_byte = byte_alphabet()
        names = [self.bpe.id_to_token(i) or "" for i in range(self.bpe.get_vocab_size())]
        self.a = [bytes(as_byte[c] for c in name) if all(c in as_byte for c in name) else name.encode() for name in names]
        spelled = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.b = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in enumerate(spelled)]
        self.cuts = not any(re.search("[^▁]▁", p) for p in spelled)
        ids_a, ids_b = _by_bytes(self.a), _by_bytes(self.b)
        pairs = {(i, j) for i, token in enumerate(self.a) for s in range(len(token)) for j in ids_b.get(token[s:], ())}
        pairs |= {(i, j) for j, token in enumerate(self.b) for s in range(1, len(token)) for i in ids_a.get(token[s:], ())}
        self.pairs = np.sort(np.fromiter((i * len(self.b) + j for i, j in pairs), np.int64, len(pairs)))


def _by_bytes(tokens: list[bytes]) -> dict[bytes, list[int]]:
    ids: dict[bytes, list[int]] = {}
    for i, token in enumerate(tokens):
        ids.setdefault(token, []).append(i)
    return ids


def _token_ends(ids: np.ndarray, spans: np.ndarray, spelling: pa.BinaryArray, text: str, whole: bytes) -> np.ndarray | None:
    """The byte of a text at which each of its tokens ends; None if the tokens do not spell it."""
    tokens = spelling.take(pa.array(ids))
    if not len(ids) or tokens.buffers()[2].to_pybytes() != whole:
        return None
    return spans if len(text) == len(whole) else np.frombuffer(tokens.buffers()[1], np.int32)[1:len(ids) + 1].astype(np.int64)


class Aligner(Vocabularies):
    """Aligns texts and remembers the alignment of short stretches."""

    def __init__(self, bpe_file: str, piece_file: str):
        super().__init__(bpe_file, piece_file)
        self.a_bytes, self.b_bytes = pa.array(self.a, pa.binary()), pa.array(self.b, pa.binary())
        # Each id as groups spell it: inside its kind's part of a group, and at the end of that part.
        self.signs = pa.array([f"{i}{mark}" for ids, end in ((self.a, "|"), (self.b, ";")) for i in range(len(ids))
                               for mark in (",", end)], pa.string())
        self.known: dict[str, tuple] = {}

    def stretches(self, text: str) -> Iterator[list[str]]:
        """A text in stretches that can be encoded by themselves, some at a time."""
        if not self.cuts:
            yield [text]
            return
        begin = 0
        while begin < len(text):
            end = CUT.search(text, begin + SLICE_CHARS)
            end = end.start() if end else len(text)
            yield CUT.split(text[begin:end])
            begin = end

    def _encode(self, stretches: list[str]) -> dict[str, tuple[int, int, str, bytes]] | None:
        """Token counts, groups as text, and links of each stretch; None if tokens do not spell them.

        The stretches are encoded as one text, as tokens end where stretches do.  Only the last may end with a
        blank.  The text starts with a blank, which the piece model adds by itself.
        """
        text = "".join(stretches)
        whole = text.encode()
        ours = self.bpe.encode(text, add_special_tokens=False)
        theirs = self.pieces.encode(text[1:], return_type="offset_mapping")
        a, b = np.array(ours.ids, np.int64), np.array(theirs["ids"], np.int64)
        a_ends = _token_ends(a, np.array(ours.offsets, np.int64).reshape(-1, 2)[:, 1], self.a_bytes, text, whole)
        b_ends = _token_ends(b, np.array(theirs["offsets"], np.int64).reshape(-1, 2)[:, 1] + 1, self.b_bytes, text, whole)
        if a_ends is None or b_ends is None:
            return None
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
        a_last, b_last = common[a_group] == a_ends, common[b_group] == b_ends
        # Each group has its tokens of the first kind, then those of the second; the last of a kind has its own mark.
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        signs = self.signs.take(pa.array(np.concatenate([2 * a + a_last, 2 * (len(self.a) + b) + b_last])[order]))
        groups = signs.buffers()[2].to_pybytes().decode()
        places = np.searchsorted(self.pairs, a[a_last] * len(self.b) + b[b_last]).astype("<i4").tobytes()
        # Where the stretches end: in bytes, in tokens of each kind, in the text of the groups and in the links.
        stops = np.cumsum(np.fromiter((len(s.encode()) for s in stretches), np.int64, len(stretches)))
        a_stops, b_stops = np.searchsorted(a_ends, stops, "right"), np.searchsorted(b_ends, stops, "right")
        spelled = np.frombuffer(signs.buffers()[1], np.int32)[a_stops + b_stops].tolist()
        linked = (4 * np.searchsorted(common, stops, "right")).tolist()
        return {s: (n_a, n_b, groups[i:j], places[p:q]) for s, n_a, n_b, i, j, p, q in zip(
            stretches, np.diff(a_stops, prepend=0).tolist(), np.diff(b_stops, prepend=0).tolist(),
            [0, *spelled], spelled, [0, *linked], linked, strict=False)}

    def __call__(self, text: str) -> tuple[int, int, int, str, bytes]:
        """Tokens of each tokenizer, number of groups, groups, and links as places in ``pairs``."""
        n_a, n_b, groups, links = 0, 0, [], []
        for stretches in self.stretches(" " + text if text else ""):
            found = list(map(self.known.get, stretches))
            if None in found:
                new = self._encode(list(dict.fromkeys(s for s, f in zip(stretches, found, strict=True) if f is None)))
                if new is None:
                    return 0, 0, 0, "", b""
                found = [f or new[s] for s, f in zip(stretches, found, strict=True)]
                if len(self.known) + len(new) > REMEMBERED:
                    self.known = {}
                self.known |= {s: v for s, v in new.items() if len(s) <= REMEMBERED_CHARS}
            more_a, more_b, spelled, places = zip(*found, strict=True)
            n_a, n_b = n_a + sum(more_a), n_b + sum(more_b)
            groups.append("".join(spelled))
            links.append(b"".join(places))
        linked = b"".join(links)
        return n_a, n_b, len(linked) // 4, "".join(groups)[:-1], linked


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligner(*files: str) -> Aligner:
    """The aligner of this Python worker, kept from task to task."""
    if files not in _aligners:
        _aligners[files] = Aligner(*files)
    return _aligners[files]


def align(docs: DataFrame, bpe_file: str, piece_file: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, groups, links`` of every document.

    ``groups`` spells the tokens between common ends as ``a1,a2|b1;a3|b2,b3``; ``links`` has a place in
    ``Vocabularies.pairs`` (four bytes) for each pair of tokens that end together.  Texts that are null
    or empty, or that one of the tokenizers does not give back byte by byte, have no tokens.
    Each input row gives one output row, repeated rows too; other columns play no part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligned = _aligner(bpe_file, piece_file)
        for batch in small_batches(batches, 100):
            n_a, n_b, n_groups, groups, links = zip(*[aligned(text.as_py()) for text in batch.column(1)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups)), pa.array(groups, pa.string()),
                 pa.array(links, pa.binary())], ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary")


def pair_counts(aligned: DataFrame, pairs: int) -> np.ndarray:
    """How often each of the ``pairs`` possible pairs is linked in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(pairs, np.int64)
        for batch in batches:
            for links in batch.column(0):
                places, times = np.unique(np.frombuffer(links.as_buffer(), "<i4"), return_counts=True)
                counts[places] += times
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(counts[found])], ["pair", "n"])

    # At most one row for each possible pair.
    total = aligned.select("links").where("length(links) > 0").mapInArrow(run, "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n")).toArrow()
    counts = np.zeros(pairs, np.int64)
    counts[total["pair"].to_numpy()] = total["n"].to_numpy()
    return counts


def score_links(spark: SparkSession, docs: DataFrame, bpe_file: str, piece_file: str) -> DataFrame:
    """The aligned documents with a digest of their groups, and how their links stand in the whole corpus.

    ``n_best`` counts the links whose pair no other partner of the same piece exceeds in number, and
    ``count_sum`` adds up how often the pair of each link is linked in all documents.  An empty table
    gives no rows.
    """
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = written(spark, align(docs, bpe_file, piece_file).select("doc_id", "n_a", "n_b", "n_groups", digest, "links"),
                      "aligned-tokens")
    vocabularies = Vocabularies(bpe_file, piece_file)
    counts = pair_counts(aligned, len(vocabularies.pairs))
    partner = vocabularies.pairs % len(vocabularies.b)
    highest = np.zeros(len(vocabularies.b), np.int64)
    np.maximum.at(highest, partner, counts)
    shared = spark.sparkContext.broadcast((counts, counts == highest[partner]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shared.value
        for batch in batches:
            linked = [np.frombuffer(links.as_buffer(), "<i4") for links in batch["links"]]
            columns = {name: batch[name] for name in ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256")} | {
                "n_links": pa.array([len(places) for places in linked], pa.int64()),
                "n_best": pa.array([int(best[places].sum()) for places in linked], pa.int64()),
                "count_sum": pa.array([int(counts[places].sum()) for places in linked], pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)

    return aligned.mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
                                   "n_links long, n_best long, count_sum long")
