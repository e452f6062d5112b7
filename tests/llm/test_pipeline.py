"""The corpus pipeline, stage by stage, on a small table.

All texts are made up for the test.
"""

from __future__ import annotations

import random

import corpus_pipeline
from tokenizers import Tokenizer

from climastay.llm.jobs import byte_bpe_file


def test_stages_keep_clean_documents_and_one_of_each_group_of_copies(spark, tmp_path):
    draw = random.Random(4)
    words = [f"word{i}" for i in range(400)]
    clean = [" ".join(draw.choices(words, k=60)) for _ in range(120)]
    toxic = [" ".join([*draw.choices(words, k=40), *["grubblesnark"] * 5]) for _ in range(40)]
    texts = [*clean, *toxic, clean[5], clean[5].upper(), clean[6], None, ""]
    rows = [(i, text, f"s{i % 2}", i * 10) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, size long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(120 <= i < 160)) for i in range(160)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        kept[name] = {row["doc_id"] for row in docs.collect()}
    everything = set(range(len(texts)))
    assert kept["toxicity"] == everything - set(range(120, 160))
    assert kept["exact dedup"] == kept["toxicity"] - {5, 6, 163}
    # The copy in capitals has the same fingerprint, and the largest id of equal texts stayed before.
    assert kept["near dedup"] == kept["exact dedup"] - {161}

    library = Tokenizer.from_file(byte_bpe_file())
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row["doc_id"] for row in result} <= kept["near dedup"]
    for row in result:
        assert row["text"] == (texts[row["doc_id"]] or "")
        assert row["ids"] == library.encode(row["text"], add_special_tokens=False).ids
