"""The digest columns of the whole-table jobs, and the pipeline's stages on odd rows. All texts here are
made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from feedpulse.llm import byte_bpe, line_dedup, token_files, window_dedup

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeghilmnorstu", k=rng.randint(2, 8))) for _ in range(words))


def _sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


TEXTS = {
    1: _prose(1, 40), 2: f"{_prose(2, 5)}\t{_prose(1, 40)}  {_prose(3, 5)}", 3: "", 4: None, 5: " \n ",
    6: "Größe naïve 日本 🙂 don't 12345", 7: _prose(4, 9_000), 12: _prose(1, 40),
}


@pytest.fixture(scope="module")
def folder(spark):
    from feedpulse.session import work_dir

    path = work_dir(spark, "digests")
    rows = [(i, t, "en", None, len(t or "")) for i, t in TEXTS.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def test_bpe_digests(spark, folder):
    encoding = byte_bpe._encoding(byte_bpe.read_ranks(f"{TOKENIZERS}/{byte_bpe.RANKS_FILE}"))
    found = {r["doc_id"]: tuple(r)[1:] for r in byte_bpe.bpe_round_trip(spark, folder).collect()}
    assert set(found) == set(TEXTS)
    for doc_id, text in TEXTS.items():
        ids = encoding.encode_ordinary(text or "")
        assert found[doc_id] == (len(ids), _sha(",".join(map(str, ids)).encode()), _sha((text or "").encode()))


def test_window_digests(spark, folder):
    left = {i: (t or "").encode().split() for i, t in TEXTS.items()}
    total = {i: len(words) for i, words in left.items()}
    left[2] = left[2][:5] + left[2][-5:]  # the forty words between are those of the first document
    left[12] = []
    found = {r["doc_id"]: tuple(r)[1:] for r in window_dedup.window_dedup(spark, folder).collect()}
    assert found == {i: (total[i], total[i] - len(words), _sha(b" ".join(words))) for i, words in left.items()}


def test_token_file_digests(spark, folder):
    tokenizer = tokenizers.Tokenizer.from_file(f"{TOKENIZERS}/{token_files.TOKENIZER_FILE}")
    expected, start = {}, 0
    for doc_id, text in sorted(TEXTS.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        expected[doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    found = token_files.token_file_round_trip(spark, folder).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected


def test_columns_with_the_names_of_helpers_stay(spark):
    docs = spark.createDataFrame([(i, TEXTS[i], "mine") for i in (1, 7, 12)], "doc_id long, text string, name string")
    for name in ("text_sha", "key", "i"):
        encoded = byte_bpe.encode_texts(docs.withColumnRenamed("name", name), f"{TOKENIZERS}/{byte_bpe.RANKS_FILE}", 2_000, 200)
        assert [r[name] for r in encoded.where(F.size("tokens") > 0).collect()] == ["mine"] * 3
    for name in ("gone_id", "gone_key", "gone_lines", "key"):
        cut = line_dedup.drop_repeated_lines(docs.withColumnRenamed("name", name))
        assert {r["doc_id"]: (r[name], r["text"]) for r in cut.collect()} == {
            1: ("mine", TEXTS[1]), 7: ("mine", TEXTS[7]), 12: ("mine", ""),
        }


@pytest.fixture(scope="module")
def side_tables(spark):
    """Labels of no document, and one benchmark item."""
    from feedpulse.session import work_dir

    path = work_dir(spark, "side-tables")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, _prose(9, 40)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


A, B, LEAK = _prose(1, 40), _prose(5, 40), _prose(9, 40)
ODD = [(None, A), (None, None), (1, A), (1, A), (1, B), (2, None), (2, None), (3, ""), (4, LEAK), (None, LEAK), (5, A), (5, _prose(6, 40))]
GONE = {
    "toxicity": [],
    "line dedup": [(5, A)],
    "near duplicates": [(5, A)],
    "decontamination": [(4, LEAK)],
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_on_odd_rows(spark, side_tables, name, stage):
    """Null ids and texts, repeated rows and repeated ids: only what the stage is for goes."""
    docs = spark.createDataFrame([(i, t, None, None, len(t or "")) for i, t in ODD], SCHEMA)
    kept = stage(spark, docs, side_tables)
    expected = list(ODD)
    for row in GONE[name]:
        expected.remove(row)
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=repr) == sorted(expected, key=repr)
    assert stage(spark, docs.limit(0), side_tables).count() == 0


def test_encoding_stage_on_odd_rows(spark, side_tables):
    docs = spark.createDataFrame([(i, t, None, None, len(t or "")) for i, t in ODD], SCHEMA)
    encoded = corpus_pipeline.encode(spark, docs, side_tables)
    assert encoded.count() == len(ODD)
    assert encoded.where(F.size("tokens") == 0).count() == 4
    assert corpus_pipeline.encode(spark, docs.limit(0), side_tables).count() == 0
