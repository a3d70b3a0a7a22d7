"""Named queries over the corpus tables: functions of ``(spark, folder)``.

``folder`` holds one Parquet dataset per table: documents (doc_id, text, ...), labels
(doc_id, quality, toxic), pages (page_id, url, html), embeddings (vec_id, embedding,
label), benchmark (item_id, text) and conversations (conv_id, turn, role, text).  Tokenizer files lie in the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.llm.extraction import extract_text
from vitalstream.llm.importance import resample
from vitalstream.llm.near_duplicates import near_duplicates
from vitalstream.llm.packing import pack
from vitalstream.llm.personal_data import personal_data, written
from vitalstream.llm.ranked_search import rank_documents
from vitalstream.llm.repeated_passages import repeated_passages
from vitalstream.llm.tables import documents
from vitalstream.llm.token_files import read_token_files, write_token_files
from vitalstream.llm.tokens import decode_ids, encode_texts
from vitalstream.llm.transcripts import format_chats
from vitalstream.llm.vector_codes import books_digest, compress_vectors, whole_vectors, with_label_error
from vitalstream.llm.vector_search import quantized, top_k
from vitalstream.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def passages_that_repeat(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words and more that stand in an earlier document or place too."""
    return repeated_passages(documents(spark, folder))


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn for their likeness to text labelled as good."""
    return resample(documents(spark, folder), read_table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into training sequences of 1024."""
    return pack(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, by integer inner product."""
    vectors = quantized(read_table(spark, folder, "embeddings"))
    return top_k(vectors.where("vec_id % 50 = 0"), vectors)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = decode_ids(encode_texts(documents(spark, folder), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates by two-word shingles, and whether it stands for the group."""
    return near_duplicates(documents(spark, folder), width=2)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data: counts by kind, a digest of the fixed kinds, and all spans."""
    found = personal_data(documents(spark, folder).select("doc_id", "text"))
    ranks = F.col("fixed.rank")
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, i))).cast("bigint").alias(f"n_{kind}") for i, kind in enumerate(("email", "ip", "card", "phone"))]
    everything = F.array_sort(F.concat("fixed", "learned"))
    return found.select("doc_id", *counts, F.sha2(written(F.col("fixed")), 256).alias("base_sha256"), written(everything).alias("spans"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    return extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def chat_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as canonical turns, roles recovered where they are missing."""
    return format_chats(read_table(spark, folder, "conversations"))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens written to searchable files and read back: its place among all tokens, length and checksum."""
    files = write_token_files(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
    n_tokens = F.floor(F.length("ids") / 4).cast("bigint").alias("n_tokens")
    return read_token_files(files).select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-byte codes of all embeddings, their errors alone and by label, and a digest of the codebooks."""
    codes, books = compress_vectors(whole_vectors(read_table(spark, folder, "embeddings")))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code")
    return with_label_error(codes).select("vec_id", code, "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by its words."""
    return rank_documents(documents(spark, folder), read_table(spark, folder, "benchmark"))
