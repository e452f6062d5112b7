"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

Merging pairs in order of rank gives every byte string exactly one encoding, and a token
sequence is that encoding exactly if each two neighbouring tokens are the encoding of their
joined bytes.  So each prefix of a word has one last token: the one among the tokens that end
there which is compatible with the last token of the prefix before it.  A suffix automaton
over the vocabulary finds the tokens that end at each byte; following the stored last tokens
back from the end of the word gives its ids.
"""

from __future__ import annotations

import gc
import json
from array import array
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climastay.llm.common import small_batches, text_or_empty
from climastay.llm.pieces import cut
from climastay.llm.suffix_automaton import SuffixAutomaton

# How byte-level BPE cuts a text into words; merges never cross these cuts.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Pieces of text and pairs of tokens that a task remembers, each; beyond that it starts afresh.
REMEMBERED = 400_000
NEVER = 1 << 60


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file.

    Visible Latin-1 characters stand for themselves; the other bytes, in order, for the
    characters from code point 256 on.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(path: str) -> tuple[dict[bytes, int], list[tuple[bytes, bytes]], dict[str, int]]:
    """Ids of the tokens, merges in order of rank and ids of the special tokens of a byte-level BPE file."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    alphabet = byte_alphabet()
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    as_bytes = lambda token: bytes(alphabet[c] for c in token)
    vocabulary = {as_bytes(t): i for t, i in content["model"]["vocab"].items() if t not in special}
    pairs = (m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"])
    return vocabulary, [(as_bytes(a), as_bytes(b)) for a, b in pairs], special


class BytePairCodec:
    """Encodes with the vocabulary and merges of a byte-level BPE file."""

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]], special: dict[str, int]):
        import regex

        self.words = regex.compile(WORDS).findall
        self.ids = vocabulary
        self.rank = {pair: rank for rank, pair in enumerate(merges)}
        self.special = special
        self.specials = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        # The parts that stand at the right and left edge of a token while it is merged, each
        # with the rank of the merge that takes it up; the token itself comes last.
        self.right_edge = {bytes([b]): ((bytes([b]), NEVER),) for b in range(256)}
        self.left_edge = dict(self.right_edge)
        for rank, (a, b) in enumerate(merges):
            self.right_edge[a + b] = (*self.right_edge[b][:-1], (b, rank), (a + b, NEVER))
            self.left_edge[a + b] = (*self.left_edge[a][:-1], (a, rank), (a + b, NEVER))
        tokens = sorted(self.right_edge)
        self.automaton = SuffixAutomaton(tokens)
        self.ending = self._tokens_by_state(tokens)
        self.compatible: dict[tuple[bytes, bytes], bool] = {}
        # Packed ids of pieces and of the words in them; a piece that is a single word stands here once.
        self.known: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        vocabulary, merges, special = read_vocabulary(path)
        return cls(vocabulary, merges, special)

    def _tokens_by_state(self, tokens: list[bytes]) -> list[tuple[tuple[int, bytes], ...]]:
        """For each state the tokens (with their sizes) that end its longest substring, the longest first."""
        whole: dict[int, list[tuple[int, bytes]]] = {}
        for token in tokens:
            state = 0
            for byte in token:
                state = self.automaton.step[state][byte]
            whole.setdefault(state, []).append((len(token), token))
        out: list[tuple[tuple[int, bytes], ...]] = [()] * len(self.automaton.step)
        for state in sorted(range(1, len(out)), key=self.automaton.length.__getitem__):
            out[state] = (*sorted(whole.get(state, ()), reverse=True), *out[self.automaton.link[state]])
        return out

    def follows(self, left: bytes, right: bytes) -> bool:
        """Whether the bytes of two tokens, merged afresh, give just these two tokens again.

        They do unless, at some moment of merging, the two parts that meet at the border
        would be merged before either of them is taken up on its own side.  Of equal ranks the
        leftmost pair is merged first.
        """
        lefts, rights, i, j = self.right_edge[left], self.left_edge[right], 0, 0
        while True:
            (a, left_rank), (b, right_rank) = lefts[i], rights[j]
            across = self.rank.get((a, b), NEVER)
            if across < left_rank and across <= right_rank:
                return False
            if left_rank == right_rank == NEVER:
                return True
            if left_rank <= right_rank:
                i += 1
            else:
                j += 1

    def encode_word(self, word: bytes) -> list[int]:
        """The ids of one word, which no merge crosses."""
        step, link, lengths = self.automaton.step, self.automaton.link, self.automaton.length
        ending, compatible = self.ending, self.compatible
        last: list[bytes] = [b""]
        state = length = 0
        for end, byte in enumerate(word, 1):
            moves = step[state]
            while byte not in moves:
                state = link[state]
                length = lengths[state]
                moves = step[state]
            state = moves[byte]
            length += 1
            for size, token in ending[state]:
                if size > length:
                    continue
                if size == end:
                    break
                pair = (last[end - size], token)
                fits = compatible.get(pair)
                if fits is None:
                    fits = compatible[pair] = self.follows(*pair)
                if fits:
                    break
            last.append(token)
        out, end = [], len(word)
        while end:
            out.append(self.ids[last[end]])
            end -= len(last[end])
        return out[::-1]

    def _plain(self, text: str) -> bytes:
        """The packed ids of a piece without special tokens."""
        words, known = self.words(text), self.known
        for word in words:
            if word not in known:
                known[word] = array("i", self.encode_word(word.encode())).tobytes()
        return known[text] if len(words) == 1 else b"".join(map(known.__getitem__, words))

    def _piece(self, piece: str) -> bytes:
        """The ids of one piece of text as packed 32-bit integers."""
        if self.specials is None or not self.specials.search(piece):
            return self._plain(piece)
        return b"".join(array("i", [self.special[part]]).tobytes() if part in self.special else self._plain(part)
                        for part in self.specials.split(piece))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as packed 32-bit integers."""
        pieces = cut(text)
        known = self.known
        for piece in set(pieces).difference(known):
            known[piece] = self._piece(piece)
        packed = b"".join(map(known.__getitem__, pieces))
        for memory in (known, self.compatible):
            if len(memory) > REMEMBERED:
                memory.clear()
        return packed


def decode_ids(ids: list[int], texts: dict[int, bytes]) -> str:
    """The text of ids, given the bytes of each; bytes that are no UTF-8 become replacement characters."""
    return b"".join(map(texts.__getitem__, ids)).decode("utf-8", "replace")


class CodecOfJob:
    """An encoder that every Python worker builds when it first needs it.

    As a broadcast variable it serves all tasks of a job in a worker, and its memory is free
    again when the worker turns to other work.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer_file = tokenizer_file

    @cached_property
    def codec(self) -> BytePairCodec:
        codec = BytePairCodec.from_file(self.tokenizer_file)
        # The garbage collector need not visit the large automaton again and again.
        gc.freeze()
        return codec

    @cached_property
    def texts(self) -> dict[int, bytes]:
        """The bytes that each id stands for."""
        return {i: token for token, i in self.codec.ids.items()} | {i: t.encode() for t, i in self.codec.special.items()}


@cache
def token_texts(tokenizer_file: str) -> dict[int, bytes]:
    """The bytes that each id stands for."""
    vocabulary, _, special = read_vocabulary(tokenizer_file)
    return {i: token for token, i in vocabulary.items()} | {i: text.encode() for text, i in special.items()}


def _encoded(texts: pa.Array, codec: BytePairCodec) -> pa.ListArray:
    packed = [codec.encode(text.as_py()) for text in texts]
    ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))


def _decoded(ids: pa.ListArray, known: dict[int, bytes]) -> pa.Array:
    flat, sizes = ids.flatten().to_numpy(), ids.value_lengths().fill_null(0).to_numpy()
    return pa.array([decode_ids(own.tolist(), known) for own in np.split(flat, np.cumsum(sizes)[:-1])], pa.string())


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids``: the token ids of every whole text.

    No begin or end tokens are added; special tokens written out in a text get their own id.
    A null or empty text gives an empty array.  Each input row gives one output row, an empty
    table none; other columns play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(CodecOfJob(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids = _encoded(batch.column(1), shared.value.codec)
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids, text``: the texts of token ids; a null or empty array gives an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = token_texts(tokenizer_file)
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, _decoded(batch.column(1), known)], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids, text``: the token ids of every whole text and the text that they decode to.

    The same as ``decode_documents`` of ``encode_documents``, in one pass of one Python worker per task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(CodecOfJob(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids = _encoded(batch.column(1), shared.value.codec)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), ids, _decoded(ids, shared.value.texts)], ["doc_id", "ids", "text"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>, text string")
