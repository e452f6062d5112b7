"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, pages and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from climastay.llm import bpe, exact_dedup, html_text, licenses, mixing, neighbours, sharding, simhash, toxicity
from climastay.llm.components import connected_components
from climastay.llm.html_blocks import read_blocks
from climastay.llm.token_counts import PieceCounter, count_tokens, token_counts

SCHEMA = "doc_id long, text string, source string, h string, size string, kept string, row string, shard string"


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts(count: int = 300) -> list[str]:
    draw = random.Random(1)
    letters = " \n\t'sabAé日🎉1,.　\x1c\x85"
    return ["", " ", " a  b\n\n c   ", "<|endoftext|>x <|endoftext|>", "don't I'll", "a" * 300, "x" * 900 + " " * 900,
            *("".join(draw.choice(letters) for _ in range(draw.randrange(1, 60))) for _ in range(count))]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with copies, a hot text and source, nulls, a long text and columns whose names operators use themselves."""
    draw = random.Random(2)
    words = "der the la und of que and en is".split() + [f"w{i}" for i in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randrange(0, 60))) for _ in range(120)]
    texts += ["the same text"] * 60 + [texts[3], texts[3], None, "", " ".join(words * 60)]
    rows = [(i, text, None if i % 31 == 0 else ("big" if i % 3 else f"s{i % 5}"), *"hskrx") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_against_grouping(spark, docs, no_docs):
    rows = docs.collect()
    groups = defaultdict(list)
    for row in rows:
        groups[row["text"] or ""].append(row["doc_id"])
    got = {r["doc_id"]: r for r in exact_dedup.mark_copies(spark, docs, slice_bits=64).collect()}
    assert len(got) == len(rows)
    for text, ids in groups.items():
        for i in ids:
            assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(ids), len(ids), i == max(ids))
            assert got[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.drop_copies(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(max(ids) for ids in groups.values())
    assert exact_dedup.mark_copies(spark, no_docs).count() == exact_dedup.drop_copies(spark, no_docs).count() == 0


def test_repeated_rows_keep_one(spark):
    twice = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    assert Counter(r["kept"] for r in exact_dedup.mark_copies(spark, twice).collect()) == {True: 2, False: 2}
    assert exact_dedup.drop_copies(spark, twice).count() == 2


def test_encoding_and_decoding_equal_the_library(spark, tokenizer_file):
    library, texts = Tokenizer.from_file(tokenizer_file), odd_texts()
    rows = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in bpe.decode_documents(bpe.encode_documents(rows, tokenizer_file), tokenizer_file).collect()}
    assert (got[-1]["ids"], got[-1]["text"]) == ([], "")
    for i, text in enumerate(texts):
        ids = library.encode(text, add_special_tokens=False).ids
        assert got[i]["ids"] == ids
        assert got[i]["text"] == library.decode(ids, skip_special_tokens=False) == text


def test_one_pass_round_trip_equals_both_steps(spark, docs, no_docs, tokenizer_file):
    steps = bpe.decode_documents(bpe.encode_documents(docs, tokenizer_file), tokenizer_file)
    once = bpe.round_trip(docs, tokenizer_file)
    assert once.schema == steps.schema
    assert sorted(once.collect()) == sorted(steps.collect())
    assert bpe.round_trip(no_docs, tokenizer_file).count() == 0


@pytest.mark.parametrize(("chunk", "overlap"), [(65_536, 256), (16, 4), (7, 3)])
def test_token_counts_do_not_depend_on_chunks(tokenizer_file, chunk, overlap):
    library, count = Tokenizer.from_file(tokenizer_file), PieceCounter(tokenizer_file)
    for text in odd_texts():
        assert count_tokens(text, count, chunk, overlap) == len(library.encode(text, add_special_tokens=False).ids)


def test_token_counts_of_null_and_no_rows(spark, docs, no_docs, tokenizer_file):
    null = token_counts(docs.where("text is null"), tokenizer_file).first()
    assert (null["n_bytes"], null["n_tokens"], null["over_limit"]) == (0, 0, False)
    assert token_counts(no_docs, tokenizer_file).count() == 0


def test_mix_reaches_targets_by_whole_epochs_first(spark, docs, no_docs):
    rows = {r["doc_id"]: r for r in mixing.mix_table(spark, docs).collect()}
    sources = {r["doc_id"]: r["source"] for r in docs.collect()}
    total, by_source = sum(r["size"] for r in rows.values()), defaultdict(list)
    for i, row in rows.items():
        by_source[sources[i]].append(row)
    targets = {}
    for source, own in by_source.items():
        size, target = own[0]["source_size"], own[0]["target"]
        targets[source] = target
        assert size == sum(r["size"] for r in own) and target <= 2 * size
        assert abs(sum(r["taken"] for r in own) - target) <= max(r["size"] for r in own)
        assert all(r["taken"] in {target // size * r["size"], (target // size + 1) * r["size"]} for r in own)
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    # Sources below their bound share by weight: 5, 2, 1 in order of names, null last.
    order = sorted(targets, key=lambda s: (s is None, s or ""))
    level = {s: targets[s] / (5, 2, 1)[i % 3] for i, s in enumerate(order) if targets[s] < 2 * by_source[s][0]["source_size"]}
    assert len({round(x, 6) for x in level.values()}) <= 1
    mixed = Counter(r["doc_id"] for r in mixing.mix(spark, docs).collect())
    assert all(mixed[i] * r["size"] == r["taken"] for i, r in rows.items())
    assert mixing.mix_table(spark, no_docs).count() == 0


def test_shards_are_even_and_most_rows_stay_home(spark, docs, no_docs):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    for table, count in ((many, 3000), (docs, docs.count())):
        rows, slots = sharding.shard(spark, table, shards=7).collect(), defaultdict(list)
        for row in rows:
            slots[row["shard"]].append(row["slot"])
        assert len(rows) == count and len(slots) == 7
        assert all(sorted(own) == list(range(len(own))) for own in slots.values())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    home = Counter(r["home"] for r in sharding.shard(spark, many, shards=7).collect())
    moved = sum(r["home"] != r["shard"] for r in sharding.shard(spark, many, shards=7).collect())
    assert moved == sum(max(0, n - 429 + (s >= 4)) for s, n in home.items())
    assert sharding.shard(spark, no_docs).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


@pytest.mark.parametrize("slice_bytes", [1, 7, 1 << 18])
@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_against_counting_each_bit(monkeypatch, slice_bytes, size):
    monkeypatch.setattr(simhash, "SLICE_BYTES", slice_bytes)
    for text in [*odd_texts(60), "One two", "one TWO three four\x0bfive six  seven\ttwo three four"]:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text))
        shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
        expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text.encode(), size) % 2 ** 64 == expected


def test_near_duplicates_against_all_pairs(spark, docs, no_docs):
    rows = simhash.near_duplicates(spark, docs).collect()
    prints = {r["doc_id"]: r["fingerprint"] & (2 ** 64 - 1) for r in rows}
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 2 and root(a) != root(b):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: root(i) for i in prints}
    kept = simhash.drop_near_duplicates(spark, docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({root(i) for i in prints})
    assert simhash.near_duplicates(spark, no_docs).count() == 0


def test_texts_that_share_an_id_are_judged_by_themselves(spark):
    one, two, three = "one text with a few words", "quite another text about rivers", "some third text on old towns"
    rows = [(1, one), (5, one), (5, two), (7, two), (8, three), (None, one)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    groups = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(spark, table).collect()}
    assert groups == {(1, 1), (5, 1), (5, 5), (7, 5), (8, 8), (None, 1)}
    kept = Counter(map(tuple, simhash.drop_near_duplicates(spark, table).collect()))
    assert kept == Counter([(1, one), (5, two), (8, three), (None, one)])


def test_links_join_all_fingerprints_within_two_bits(spark):
    base = 0x0123456789ABCDEF
    near = [(0, base), (1, base ^ 1), (2, base ^ (1 << 40)), (3, base ^ (1 << 40) ^ (3 << 60)), (4, base ^ 0b111000)]
    signed = [(i, p - 2 ** 64 if p >= 2 ** 63 else p) for i, p in near]
    links = simhash.near_links(spark.createDataFrame(signed, "id long, fingerprint long"))
    assert dict(connected_components(spark, links).collect()) == {1: 0, 2: 0, 3: 0}


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_links_of_each_distance_against_all_pairs(spark, distance):
    # The third and the fourth are 1 bit apart, and each has a smaller neighbour on its far side.
    prints = [0b0001, 0b0110, 0b0000, 0b0010, 0b11110000, 0b1100110000, 1 << 20, 7 << 20]
    groups = {i: i for i in range(len(prints))}
    for _ in prints:
        for a, x in enumerate(prints):
            for b, y in enumerate(prints):
                if (x ^ y).bit_count() <= distance:
                    groups[a] = groups[b] = min(groups[a], groups[b])
    links = simhash.near_links(spark.createDataFrame([*enumerate(prints)], "id long, fingerprint long"), distance=distance)
    found = dict(connected_components(spark, links).collect())
    assert {i: found.get(i, i) for i in groups} == groups


def test_licence_phrases_and_changed_notices():
    scanner = licenses.LicenseScanner()
    words = licenses.words_of(b"CC BY-NC cc by nc; under the MIT license. No licence here.")
    assert scanner.places(words) == [(0, "cc-by-nc"), (3, "cc-by-nc"), (6, "mit")]
    changed = licenses.words_of(b"This file is licensed under the well-known Apache License, Version 2.0, as is.")
    assert [(s.label, s.first_word) for s in scanner.spans(changed)] == [("apache-2", 3)]
    assert scanner.spans(licenses.words_of(b"the software is under the table of the license office")) == []


@pytest.mark.parametrize(("notice", "labels"), [
    ("Licensed under the GNU General Public License, version 2", {"gpl-2"}),
    ("Licensed under the GNU General Public License v3.0", {"gpl-3"}),
    ("Licensed under the GNU General Public License (GPL), version 3", {"gpl-3"}),
    ("Licensed under the GNU General Public License. Copyright 2020", {"gpl"}),
    ("Licensed under the GNU Lesser General Public License, version 2.1", {"lgpl-2.1"}),
    ("Licensed under the GNU Lesser General Public License v2.1", {"lgpl-2.1"}),
    ("Licensed under the GNU GPL License version 3", {"gpl-3"}),
    ("Licensed under the GNU Affero General Public License version 3", {"agpl-3"}),
    *((f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}General "
       "Public License as published by the Free Software Foundation, either version 3 of the License", {label})
      for name, label in (("", "gpl"), ("Affero ", "agpl"), ("Lesser ", "lgpl"), ("Library ", "lgpl"))),
    ("Licensed under the Apache License, Version 1.1", {"apache-1.1"}),
    ("Licensed under the Apache License, Version 2.0", {"apache-2"}),
    ("Licensed under the Apache License, Version 1.1. Some parts are under the Apache License, Version 2.0",
     {"apache-1.1", "apache-2"}),
    ("Licensed under the Eclipse Public License, Version 2.0", set()),
    ("You may not use this file except in compliance with the License. You may obtain a copy of the License at "
     "http://www.apache.org/licenses/LICENSE-2.0", {"apache-2"}),
    ("The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may not use this "
     "file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/",
     {"mpl-1.1"}),
    ("Licensed under the GNU General Public License or the Apache License, Version 2.0", {"gpl", "apache-2"}),
    *((f"Licensed under a Creative Commons Attribution{name} 4.0 International License", {label}) for name, label in (
        ("", "cc-by"), ("-NonCommercial", "cc-by-nc"), ("-ShareAlike", "cc-by-sa"), ("-NoDerivatives", "cc-by-nd"),
        ("-NonCommercial-ShareAlike", "cc-by-nc-sa"), ("-Non-Commercial-NoDerivs", "cc-by-nc-nd"))),
    ("Licensed under CC BY-SA 4.0", {"cc-by-sa"}), ("Licensed under CC BY-NC 4.0", {"cc-by-nc"})])
def test_sibling_licences_are_told_apart(notice, labels):
    scanner = licenses.LicenseScanner()
    assert {s.label for s in scanner.spans(licenses.words_of(notice.encode()))} == labels


def test_licence_scan_of_null_and_no_rows(spark, docs, no_docs):
    null = licenses.scan_licenses(docs.where("text is null")).first()
    assert (null["n_words"], null["places"], null["spans"]) == (0, [], [])
    assert licenses.scan_licenses(no_docs).count() == 0


def test_vector_search_finds_nine_of_ten_and_orders_ties(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (2060, [None] * 24), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in neighbours.nearest_vectors(spark, table).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    assert set(got) == set(range(0, 1500, 20))
    hits = 0
    for query, found in got.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:20]
        hits += len({i for i, _ in found} & set(best))
        assert len(found) == 20 and found == sorted(found, key=lambda x: (-x[1], x[0]))
        assert all(score == pytest.approx(scores[i], rel=1e-12) for i, score in found)
    assert hits >= 0.9 * 20 * len(got)
    assert neighbours.nearest_vectors(spark, table.where("vec_id >= 2000")).count() == 0


@pytest.mark.parametrize("lengths", ["one long", "spread", "tiny and huge"])
def test_vector_search_with_very_uneven_lengths(spark, lengths):
    rng, count = np.random.default_rng(8), neighbours.VECTOR_BLOCK
    centres = rng.standard_normal((200, 32))
    vectors = centres[rng.integers(200, size=count)] + 0.5 * rng.standard_normal((count, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if lengths == "one long":
        vectors[7] *= 100
    elif lengths == "spread":
        vectors *= np.exp(1.5 * rng.standard_normal((count, 1)))
    else:
        vectors *= np.where(np.arange(count) % 2, 1e-170, 1e100)[:, None]
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(count), "embedding": list(vectors)}))
    got = defaultdict(set)
    for r in neighbours.nearest_vectors(spark, table, every=200).collect():
        got[r["query_id"]].add(r["vec_id"])
    assert set(got) == set(range(0, count, 200))
    hits = 0
    for query, found in got.items():
        scores = vectors @ (vectors[query] / np.abs(vectors[query]).max())
        scores[query] = -np.inf
        hits += len(found & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.9 * 20 * len(got)


def test_severity_on_held_out_texts(spark):
    draw = random.Random(5)
    plain = [f"word{i}" for i in range(400)]

    def text(toxic: bool) -> str:
        words = draw.choices(plain, k=draw.randrange(20, 200))
        for _ in range(draw.randrange(2, 9) if toxic else 0):
            words.insert(draw.randrange(len(words)), draw.choice(["grumpfish", "snarlbeast", f"vexo{draw.choice(plain)}"]))
        return " ".join(words)

    rows = [(i, text(i % 6 == 0), int(i % 6 == 0)) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.drop("toxic"), table.where("doc_id < 600").select("doc_id", "toxic"))
    assert (np.diff(model.thresholds) >= 0).all()
    held_out = table.where("doc_id >= 600")
    found = {r["doc_id"]: r["toxic"] for r in toxicity.grade_documents(spark, held_out, model).collect()}
    wrong = sum(found[i] != bool(label) for i, _, label in rows[600:])
    assert wrong <= 6
    kept = toxicity.drop_toxic(spark, held_out, model)
    assert kept.columns == held_out.columns and {r["doc_id"] for r in kept.collect()} == {i for i, x in found.items() if not x}


def test_severity_without_labels_finds_nothing_toxic(spark, docs, no_docs):
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.grade_documents(spark, docs, model).where("toxic").count() == 0
    assert toxicity.grade_documents(spark, no_docs, model).count() == 0


def test_blocks_of_broken_markup():
    page = "<div class=ad>Buy</div><p>A&amp;B <b>c\n d<br>e<p>f <!-- x --><script>g</script><ul><li><a href=/>h</a>"
    assert [(b.text, b.path[:2]) for b in read_blocks(page)] == [
        ("Buy", ("div", "ad")), ("A&B c d e", ("p",)), ("f", ("p",)), ("h", ("p", "ul"))]


@pytest.mark.parametrize(("before", "after"), [
    ("<svg-icon></svg-icon>", ""), ("<template-card>", "</template-card>"), ("<object-list/>", ""), ("<style-guide>", ""),
    ("<a-icon/>", ""), ("<svg><path>", ""), ("<noscript>", "<noscript>x</noscript>"), ("<svg>", "<svg>x</svg>"),
    ("<object><svg></object>", "<p></svg>"), ("<svg><style></svg>", ""), ("<noscript><!-- x</noscript>", ""),
    ("<svg>x<svg>x</svg>x</svg>", ""), ("<OBJECT data=x>x</Object >", ""), ("<svg/>", "<svg>x</svg>"),
    ("<script>'<svg>'</script>", "<script>'</svg>'</script>"), ("", "<script>x<p>x"), ("", "<textarea>x<p>x")])
def test_text_beside_hidden_elements_stays(before, after):
    assert [(b.text, b.linked) for b in read_blocks(f"<nav>{before}</nav><p>The article</p>{after}")] == [("The article", 0)]


@pytest.mark.parametrize(("page", "texts"), [
    ('<p data-x="a > b">Hello</p>', ["Hello"]), ("<p title=it's>Hello</p>", ["Hello"]), ("<p a = '>' b>Hello", ["Hello"]),
    ("<script src=https://x.org/>code</script>Hello", ["Hello"]), ('<script src="x" />code</script>Hello', ["Hello"]),
    ('<iframe src="x"/>Hello', ["Hello"]), ('<script src="x"/><p>Hello</p><script>code</script>', ["Hello"]),
    ("<!-->Hello", ["Hello"]), ("<!--->Hello", ["Hello"]), ("<!-- x --!>Hello<!-- x", ["Hello"]),
    ("&not<b>in;</b>", ["¬in;"]), ("1 < 2 &lt;b&gt;<p", ["1 < 2 <b>"])])
def test_markup_ends_where_a_browser_ends_it(page, texts):
    assert [b.text for b in read_blocks(page)] == texts


def test_many_unclosed_elements_are_read_in_one_go():
    assert [b.text for b in read_blocks("<svg><object>" * 100_000 + "<p>The article")] == ["The article"]


@pytest.fixture(scope="module")
def made_up_line():
    draw = random.Random(6)
    words = [f"word{i}" for i in range(300)]
    return lambda most=40: " ".join(draw.choices(words, k=draw.randrange(3, most))) + "."


@pytest.fixture(scope="module")
def labeller(spark, made_up_line):
    pages = [(i, "".join(f"<p>{made_up_line()}</p>" for _ in range(8))) for i in range(60)]
    return html_text.train(spark.createDataFrame(pages, "page_id long, html string"))


@pytest.mark.parametrize(("within", "after"), [
    ("", "<div class=comments><p>#</p></div>"),
    ("<table><tr><td>*</td><td>*</td></tr><tr><td>*</td><td>*</td></tr></table>", ""),
    ("<ul><li><a href=/>*</a></li><li><a href=/>*</a></li></ul>", ""),
    ("", "<ol class=commentlist><li><p>#</p></li><li><p>#</p></li></ol>"),
    ("", "<section class=responses><p>#</p><p>#</p></section>")])
def test_main_text_of_unseen_pages(spark, made_up_line, labeller, within, after):
    pages, wanted = [], {}
    for i in range(60):
        body = [made_up_line() for _ in range(2 + i % 7)]
        cells = [made_up_line(6) for _ in range(within.count("*"))]
        filled = within
        for cell in cells:
            filled = filled.replace("*", cell, 1)
        wanted[i] = "\n".join([*body[:-1], *cells, body[-1]])
        pages.append((i, f"u{i}", f"<html><title>{made_up_line()}</title><body><nav><ul><li><a href=/>{made_up_line()}</a></ul></nav>"
                      "<article>" + "".join(f"<p>{x}</p>" for x in body[:-1]) + filled + f"<p>{body[-1]}</p></article>"
                      + after.replace("#", made_up_line()) + f"<footer>{made_up_line()}</footer>"))
    table = spark.createDataFrame([*pages, (90, None, None), (91, "u", "")], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(spark, table, labeller).collect()}
    assert got[90] == got[91] == ""
    assert sum(got[i] == text for i, text in wanted.items()) >= 57
    assert html_text.extract_text(spark, table.limit(0), labeller).count() == 0
