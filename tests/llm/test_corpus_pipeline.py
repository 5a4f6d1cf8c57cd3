"""The whole pipeline over a small corpus made up for these tests."""

import os

import numpy as np
from sentencepiece import SentencePieceProcessor

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string, lang string"


def ran(spark, folder, rows):
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_pipeline_keeps_one_of_each_text_and_mixes_sources(spark, tmp_path):
    rng = np.random.default_rng(4)
    words = {"en": "the house and that people were where from their would about".split(), "de": "das haus und dass leute waren wo von ihre würde über".split()}
    rows = [(i, " ".join([*rng.choice(words[lang], 60), f"n{i}"]), f"s{i % 2}", lang) for i, lang in enumerate(["en", "de"] * 20)]
    near = rows[0][1].replace("n0", "m0")
    rows += [(100, rows[1][1] + "\n", None, "de"), (101, near, "s0", None), (102, None, "s0", "en"), (103, "", "s1", "de"), (104, "12 !", "s1", None)]
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts, found = {r[0]: r[1] for r in rows}, ran(spark, tmp_path, rows)
    # White space makes document 100 the longer of two equal texts; 101 is a near copy of 0; the rest have no letters.
    assert {r["doc_id"] for r in found} <= {0, *range(2, 40), 100}
    assert all(r["ids"] == model.encode(texts[r["doc_id"]], add_bos=True, add_eos=True) for r in found)
    # Half as many words again as there are, in whole documents.
    assert sum(len(texts[r["doc_id"]].split()) for r in found) == 61 * len(found) and 58 <= len(found) <= 62


def test_pipeline_over_an_empty_table(spark, tmp_path):
    assert ran(spark, tmp_path, []) == []
