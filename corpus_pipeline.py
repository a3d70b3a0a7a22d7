"""From raw documents to packed training sequences, one written table per stage.

Each stage is a function of (spark, docs, folder) and works on what the one before it
kept; ``folder`` holds the tables that stages read besides, such as the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalstream.llm.importance import selected
from vitalstream.llm.near_duplicates import near_duplicates
from vitalstream.llm.packing import pack
from vitalstream.llm.personal_data import masked
from vitalstream.llm.queries import tokenizer_file
from vitalstream.llm.repeated_passages import without_repeats
from vitalstream.llm.tables import documents, stored
from vitalstream.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that resemble text labelled as good."""
    return selected(docs, read_table(spark, folder, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    others = stored(near_duplicates(docs).where("not kept").select("doc_id"), "near-duplicates")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has."""
    return without_repeats(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return masked(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token pieces of all documents and their places in training sequences."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each stage's result written and read again."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
