"""The corpus pipeline: from raw documents to encoded training text.

Each stage takes the session, the documents that the stage before kept, and the folder with the
other tables. Its result is written as Parquet in the shared checkpoint folder and read again as
the next stage's documents. All but the last return the columns of ``documents``.

Every stage takes null texts, null and repeated ids, repeated rows and empty tables; each docstring
says what becomes of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm import byte_bpe, decontaminate, jaccard_join, line_dedup, toxicity
from feedpulse.llm.inputs import stored, table, text_key


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose toxicity score reaches the threshold.

    Each row is judged by its text alone, whatever its id. Null and empty texts stay, and without
    labels everything does."""
    lexicon = toxicity.lexicon_from_labels(docs, table(spark, data_dir, "labels"))
    score = toxicity.toxicity_score(F.col("text"), lexicon)
    return docs.where(score < toxicity.THRESHOLD)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut blocks of lines that an earlier document holds; drop documents that held nothing else.

    Texts that were null or empty before stay. Rows without an id stay whole and are no source, and
    rows that repeat an id are no sources for each other."""
    cut = line_dedup.drop_repeated_lines(docs)
    left = cut.where((F.col("lines_removed") == 0) | (F.col("text") != ""))
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id.

    Rows that repeat that id and belong to the group all stay. Where an id is repeated with another
    text, only the text that is a copy goes. Rows without an id or without words stay."""
    groups = jaccard_join.similar_groups(docs)
    copies = groups.where("component_id < doc_id").select(F.col("text_id").alias("copy_id"))
    return docs.join(copies, jaccard_join.text_ids(docs) == copies["copy_id"], "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark.

    Where an id is repeated, only the texts with a passage go. Rows without an id or text stay."""
    leaks = decontaminate.find_leaks(docs, table(spark, data_dir, "benchmark"))
    leaks = leaks.select(F.col("doc_id").alias("leak_id"), F.col("key").alias("leak_key")).distinct()
    found = (docs["doc_id"] == leaks["leak_id"]) & (text_key(docs) == leaks["leak_key"])
    return docs.join(leaks, found, "left_anti")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every row left; a null or empty text has none."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    return byte_bpe.encode_texts(docs, path).select("doc_id", "lang", "source", "tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
