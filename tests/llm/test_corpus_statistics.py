"""Token alignment, repeated passages and phrases, each against a plain count over small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from climastay.llm import alignment, phrases, repeats
from climastay.llm.shared_keys import Summary, packed_keys


def texts(spark, rows):
    """Documents with a column whose name clashes with one that the operators use."""
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("chunk", F.lit("x"))


def test_summary_loses_no_key_that_reaches_the_threshold():
    import numpy as np

    rng = np.random.default_rng(1)
    stream = rng.zipf(1.3, 20_000) % 3000
    summary = Summary(len(stream) // 30 + 1)
    for part in np.array_split(stream, 40):
        keys, counts = np.unique(part.astype("<u8"), return_counts=True)
        summary.add(keys, counts)
        summary.merge()
    frequent = {k for k, n in Counter(stream.tolist()).items() if n >= 30}
    assert frequent <= set(summary.reaching(30).tolist())
    assert len(summary.keys) <= summary.capacity


def plain_repeats(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        body = (text or "").encode()
        gone = bytearray(len(body))
        for at in range(len(body) - 99):
            if body[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(body[at:at + 100])
        kept = bytes(b for b, g in zip(body, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[doc_id] = len(body), sum(gone), spans, kept
    return out


def test_repeated_passages_equal_a_plain_search(spark):
    rng = random.Random(2)
    passages = ["".join(rng.choice("abc de") for _ in range(n)) for n in (40, 90, 99, 100, 101, 130, 400) * 2]
    rows = [(1, None), (2, ""), (3, "a" * 99), (4, "a" * 100), (5, "a" * 101), (6, "ab" * 300), (7, "é" * 250)]
    rows += [(100 + i, "".join(rng.choice(passages) if rng.random() < .6 else str(rng.random()) for _ in range(rng.randint(1, 8))))
             for i in range(150)]
    got = repeats.remove_repeats(spark, texts(spark, rows).repartition(5)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == plain_repeats(rows)


def test_repeated_rows_and_an_empty_table(spark):
    same = [(1, "x1" * 80), (1, "x1" * 80), (None, "x1" * 80)]
    left = sorted(r.n_bytes - r.n_removed for r in repeats.remove_repeats(spark, texts(spark, same)).collect())
    assert left == [0, 0, 2]  # the first one repeats its own first two bytes
    for operator in (repeats.remove_repeats, lambda s, d: phrases.collocations(s, d.withColumn("lang", F.lit("en")))):
        assert operator(spark, texts(spark, [])).count() == 0


def plain_phrases(rows, threshold, top):
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").lower()):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            found[lang or "und"].update(" ".join(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if a >= threshold and " " in p}
        rows = []
        for p, a in frequent.items():
            if any(f" {p} " in f" {q} " and q != p and 100 * b >= 80 * a for q, b in frequent.items()):
                continue
            w = p.split(" ")
            cuts = [(f[" ".join(w[:k])], f[" ".join(w[k:])]) for k in range(1, len(w))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            rows.append((-score, -a, p.encode(), left, right))
        out += [(lang, i, p.decode(), -a, x, y, total[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def test_phrases_equal_a_plain_count(spark):
    rng = random.Random(3)
    words = ["New", "york", "city", "of", "the", "é", "a-b", "x"]
    rows = [(rng.choice(["en", None, "fr"]), "".join(rng.choice(words) + rng.choice([" ", " ", "\t ", ". ", "\n"]) for _ in range(60)))
            for _ in range(60)] + [("en", None), ("de", "")]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    got = sorted(tuple(r) for r in phrases.collocations(spark, docs, threshold=5, top=50).collect())
    assert got == plain_phrases(rows, 5, 50)


def test_numbers_of_phrases_are_long(spark):
    found = phrases.collocations(spark, spark.createDataFrame([("en", "a b " * 40)], "lang string, text string"))
    assert {kind for name, kind in found.dtypes if name not in ("lang", "phrase")} == {"bigint"}


def test_phrase_counts_travel_packed():
    import numpy as np
    import pyarrow as pa

    text = b" ".join(b"w%d" % (i % 5000) for i in range(20_000)) + b"."
    grams = phrases.Grams("en", phrases._packed("en", text)["body"][0].as_py())
    keys = np.unique(np.concatenate([k[w] for k, w in zip(grams.keys, grams.whole)]))
    sent = phrases.summarize(0, grams.short(), 16, 30)
    assert sent.num_rows == 16 and sum(len(k.as_py()) for k in sent["keys"]) < 5 * len(np.unique(grams.short()))
    chunk = pa.RecordBatch.from_pylist([{"lang": "en", "body": phrases._packed("en", text)["body"][0].as_py(),
                                         "kept": [packed_keys(keys)], "kept_long": None}])
    # 20,000 different phrases, but one row per range.
    assert sum(b.num_rows for b in phrases._exact_counts(16)(iter([chunk]))) == 16


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_new_stretches_are_encoded_in_one_call(files):
    aligner, encoded = alignment.Aligner(*files), []
    encode = aligner.bpe.encode
    aligner.bpe = SimpleNamespace(encode=lambda text, **how: encoded.append(text) or encode(text, **how))
    first = aligner("the cat and the dog ")
    assert aligner("the cat and the dog ") == first
    assert aligner("the dog saw the cat")[2] > 0
    assert encoded == [" the cat and dog ", " dog saw"]


def test_alignment_equals_one_of_whole_texts(spark, files):
    rng = random.Random(4)
    parts = ["a", "the", " ", "  ", "\n", "é", "\U0001f9ff", "'s", "9", "!", "\t", "　", "ꙮ", "Ж", "\x1d", "ing", "▁"]
    rows = [(1, None), (2, ""), (3, " "), (4, "<|endoftext|> <s> "), (5, "a" * 3000 + " b")]
    rows += [(10 + i, "".join(rng.choices(parts, [9] * 16 + [1], k=rng.randint(1, 40)))) for i in range(400)]
    known = alignment.Vocabularies(*files)
    pairs, linked, expected = Counter(), {}, {}
    for doc_id, text in rows:
        a = known.bpe.encode(" " + text, add_special_tokens=False).ids if text else []
        b = known.pieces.encode(text) if text else []
        if any(b"".join(table[i] for i in ids) != (" " + (text or "")).encode() for table, ids in ((known.a, a), (known.b, b))):
            a, b = [], []
        ends = []
        for table, ids in ((known.a, a), (known.b, b)):
            size, at = 0, {}
            for place, i in enumerate(ids, 1):
                size += len(table[i])
                at[size] = place
            ends.append(at)
        groups, i, j, linked[doc_id] = [], 0, 0, []
        for end in sorted(ends[0].keys() & ends[1].keys()):
            p, q = ends[0][end], ends[1][end]
            groups.append(",".join(map(str, a[i:p])) + "|" + ",".join(map(str, b[j:q])))
            linked[doc_id].append((a[p - 1], b[q - 1]))
            i, j = p, q
        pairs.update(linked[doc_id])
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        expected[doc_id] = len(a), len(b), len(groups), digest
    highest = defaultdict(int)
    for (_, b), n in pairs.items():
        highest[b] = max(highest[b], n)
    got = alignment.score_links(spark, texts(spark, rows), *files).collect()
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.groups_sha256) for r in got} == expected
    assert {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in got} == {
        d: (len(l), sum(pairs[p] == highest[p[1]] for p in l), sum(pairs[p] for p in l)) for d, l in linked.items()}
    assert alignment.score_links(spark, texts(spark, []), *files).count() == 0
