"""Token ids of a corpus in compressed files that can be searched without unpacking them.

A file holds some four million ids as a wavelet matrix: one plane of bits per binary
digit of the ids, highest digit first, each plane ordered by the digits above it
(zeros before ones, otherwise in order).  Planes are cut into compressed blocks, and a
directory at the end of the file says how many ones stand before each block.  With it,
the id at a place, the number of times that an id occurs, and the places where it does
take one block per plane.

Layout: the blocks, then the directory (a compressed archive of arrays), then its
length as eight little-endian bytes.
"""

from __future__ import annotations

import io
import os
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalstream.llm.packing import encoding
from vitalstream.llm.tables import give_back_memory, stored
from vitalstream.session import new_work_dir

END_OF_DOCUMENT = 0
# Ids after which a file is closed; a document stays whole, so a longer one makes a longer file.
IDS_PER_FILE = 1 << 22
# Beyond as many ranges of documents, each task writes several files.
MOST_RANGES = 20_000
BYTES_PER_ID = 3
BLOCK_BITS = 1 << 16
FILES = "range int, file int, path string, documents bigint, ids bigint"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Where ``path`` lies: a local path, a ``file:`` address or that of a store that Arrow knows."""
    if "://" in path:
        return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))


def written_matrix(ids: np.ndarray, doc_ids: list[int | None], ends: np.ndarray) -> Iterator[bytes]:
    """The bytes of one file: ``ids`` of several documents end to end, and where each document ends."""
    levels = max(int(ids.max(initial=0)).bit_length(), 1)
    order = ids.astype(np.uint16 if levels <= 16 else np.uint32)
    compress = zstandard.ZstdCompressor(level=1).compress
    per_level = -(-len(ids) // BLOCK_BITS)
    sizes, ones = np.zeros((levels, per_level), np.int64), np.zeros((levels, per_level + 1), np.int64)
    for level in range(levels):
        bits = (order & (1 << (levels - 1 - level))) != 0
        for block in range(per_level):
            part = bits[block * BLOCK_BITS:(block + 1) * BLOCK_BITS]
            data = compress(np.packbits(part, bitorder="little").tobytes())
            sizes[level, block], ones[level, block + 1] = len(data), np.count_nonzero(part)
            yield data
        order = np.concatenate([np.compress(~bits, order), np.compress(bits, order)])
    known = np.array([d is not None for d in doc_ids], bool)
    directory = io.BytesIO()
    np.savez_compressed(
        directory, length=np.int64(len(ids)), sizes=sizes, ones=ones.cumsum(axis=1), ends=np.asarray(ends, np.int64),
        doc_ids=np.array([d or 0 for d in doc_ids], np.int64), known=known)
    yield directory.getvalue()
    yield len(directory.getvalue()).to_bytes(8, "little")


class TokenFile:
    """One file, read a block at a time."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        end = source.size()
        source.seek(end - 8)
        length = int.from_bytes(source.read(8), "little")
        source.seek(end - 8 - length)
        with np.load(io.BytesIO(source.read(length))) as directory:
            self.length, sizes, self.ones = int(directory["length"]), directory["sizes"], directory["ones"]
            self.ends = directory["ends"]
            self.doc_ids = [int(d) if known else None for d, known in zip(directory["doc_ids"], directory["known"])]
        self.levels, self.blocks = sizes.shape
        self.starts = np.concatenate([[0], sizes.ravel().cumsum()])
        self.zeros = self.length - self.ones[:, -1]
        self.unpack = zstandard.ZstdDecompressor().decompress
        self.held: dict[tuple[int, int], np.ndarray] = {}

    def bits(self, level: int, block: int) -> np.ndarray:
        """The bits of one block as truth values; the last sixty-four blocks are held."""
        if (level, block) not in self.held:
            if len(self.held) >= 64:
                self.held.pop(next(iter(self.held)))
            place = level * self.blocks + block
            self.source.seek(int(self.starts[place]))
            data = self.unpack(self.source.read(int(self.starts[place + 1] - self.starts[place])))
            count = min(BLOCK_BITS, self.length - block * BLOCK_BITS)
            self.held[level, block] = np.unpackbits(np.frombuffer(data, np.uint8), count=count, bitorder="little").view(bool)
        return self.held[level, block]

    def ones_before(self, level: int, place: int) -> int:
        block, rest = divmod(place, BLOCK_BITS)
        return int(self.ones[level, block]) + (int(np.count_nonzero(self.bits(level, block)[:rest])) if rest else 0)

    def token(self, place: int) -> int:
        """The id at ``place``."""
        if not 0 <= place < self.length:
            raise IndexError(place)
        token = 0
        for level in range(self.levels):
            one = bool(self.bits(level, place // BLOCK_BITS)[place % BLOCK_BITS])
            before = self.ones_before(level, place)
            place = int(self.zeros[level]) + before if one else place - before
            token = token << 1 | one
        return token

    def span(self, token: int, start: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` within places ``start`` to ``stop`` stand below the last plane."""
        if token < 0 or token >> self.levels:
            return 0, 0
        for level in range(self.levels):
            first, last = self.ones_before(level, start), self.ones_before(level, stop)
            if token >> (self.levels - 1 - level) & 1:
                start, stop = int(self.zeros[level]) + first, int(self.zeros[level]) + last
            else:
                start, stop = start - first, stop - last
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often ``token`` occurs within the places from ``start`` up to ``stop``."""
        first, last = self.span(token, start, self.length if stop is None else stop)
        return last - first

    def places(self, token: int) -> np.ndarray:
        """All places of ``token``, ascending."""
        found = np.arange(*self.span(token, 0, self.length))
        for level in reversed(range(self.levels)):
            one = bool(token >> (self.levels - 1 - level) & 1)
            wanted = found - int(self.zeros[level]) if one else found
            before = self.ones[level] if one else np.minimum(np.arange(self.blocks + 1) * BLOCK_BITS, self.length) - self.ones[level]
            block = np.searchsorted(before, wanted, side="right") - 1
            found = np.empty_like(wanted)
            for b in np.unique(block):
                here = block == b
                found[here] = b * BLOCK_BITS + np.flatnonzero(self.bits(level, b) == one)[wanted[here] - before[b]]
        return found

    def tokens(self) -> np.ndarray:
        """All ids in their order."""
        kind = np.uint16 if self.levels <= 16 else np.uint32
        ids = np.zeros(self.length, kind)
        for level in reversed(range(self.levels)):
            bits = np.concatenate([self.bits(level, b) for b in range(self.blocks)]) if self.blocks else np.zeros(0, bool)
            above, zeros = np.empty_like(ids), int(self.zeros[level])
            # Copying to places takes a third of the time of copying to a mask.
            above[np.flatnonzero(~bits)] = ids[:zeros]
            above[np.flatnonzero(bits)] = ids[zeros:]
            ids = above | bits.astype(kind) << (self.levels - 1 - level)
        return ids


def write_token_files(docs: DataFrame, tokenizer_path: str, ids_per_file: int = IDS_PER_FILE) -> DataFrame:
    """Encodes all texts and writes them in ascending doc_id order; returns the list of files (range, file, path, documents, ids).

    Each document's ids are followed by an end mark.  A null text counts as an empty one,
    and text that looks like a special token is ordinary text.  Documents are dealt out by
    ranges of doc_id, a range to a task, which encodes them and closes a file after
    ``ids_per_file`` ids.  A task that runs twice writes new files, and only those in the
    returned list count.  A null doc_id comes first; rows with equal doc_id are ordered by
    their texts.  An empty table gives an empty list.
    """
    folder = new_work_dir(docs.sparkSession, "token-files")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = min(total // (BYTES_PER_ID * ids_per_file) + 1, MOST_RANGES)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange(ranges, "doc_id").sortWithinPartitions("doc_id", "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(tokenizer_path).encode_to_numpy
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        held: list[np.ndarray] = []
        doc_ids: list[int | None] = []
        number = size = at = 0

        def close() -> pa.RecordBatch:
            path = f"tokens-{uuid.uuid4().hex}.wm"
            with system.open_output_stream(f"{root}/{path}") as out:
                for part in written_matrix(np.concatenate(held), doc_ids, np.cumsum([len(x) for x in held])):
                    out.write(part)
            columns = [pa.array([x], kind) for x, kind in zip((at, number, f"{folder}/{path}", len(held), size), (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()))]
            return pa.RecordBatch.from_arrays(columns, ["range", "file", "path", "documents", "ids"])

        for batch in batches:
            for doc_id, text, at in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                held.append(np.append(encode(text.as_py(), disallowed_special=()), np.uint32(END_OF_DOCUMENT)))
                doc_ids.append(doc_id)
                size += len(held[-1])
                if size >= ids_per_file:
                    yield close()
                    held, doc_ids, number, size = [], [], number + 1, 0
        if held:
            yield close()
        give_back_memory()

    return stored(ordered.withColumn("range", F.spark_partition_id()).mapInArrow(run, FILES), "token-file-list")


def with_starts(files: DataFrame) -> DataFrame:
    """The list of files with ``start``: how many ids all files before hold."""
    def before(window: Window) -> F.Column:
        return F.coalesce(F.sum("ids").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    # At most MOST_RANGES rows meet in the one window without a key.
    ranges = files.groupBy("range").agg(F.sum("ids").alias("ids")).select("range", before(Window.orderBy("range")).alias("base"))
    return files.join(ranges, "range").withColumn("start", F.col("base") + before(Window.partitionBy("range").orderBy("file"))).drop("base")


def each_file(files: DataFrame, function, schema: str) -> DataFrame:
    """Applies ``function(file, start)`` to every file of the list; it yields record batches."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                system, place = file_system(path)
                with system.open_input_file(place) as source:
                    yield from function(TokenFile(source), start)
        give_back_memory()

    count = files.count()
    spread = with_starts(files).select("path", "start").repartition(min(count, MOST_RANGES) or 1, "path")
    return spread.mapInArrow(run, schema)


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every document in the files.

    ``start`` counts the ids of all documents before it; ``ids`` holds little-endian unsigned 32-bit numbers.
    """

    def run(file: TokenFile, start: int) -> Iterator[pa.RecordBatch]:
        data = file.tokens().astype("<u4")
        firsts = np.concatenate([[0], file.ends[:-1]])
        for low in range(0, len(file.ends), 1000):
            part = slice(low, low + 1000)
            ids = [data[a:b].tobytes() for a, b in zip(firsts[part], file.ends[part])]
            columns = [pa.array(file.doc_ids[part], pa.int64()), pa.array(firsts[part] + start), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    return each_file(files, run, "doc_id bigint, start bigint, ids binary")


def token_places(files: DataFrame, token: int) -> DataFrame:
    """(doc_id, place): every occurrence of ``token``, ``place`` counted from its document's first id."""

    def run(file: TokenFile, start: int) -> Iterator[pa.RecordBatch]:
        places = file.places(token)
        for low in range(0, len(places), 10_000):
            part = places[low:low + 10_000]
            document = np.searchsorted(file.ends, part, side="right")
            first = np.concatenate([[0], file.ends])[document]
            yield pa.RecordBatch.from_arrays([pa.array([file.doc_ids[d] for d in document], pa.int64()), pa.array(part - first)], ["doc_id", "place"])

    return each_file(files, run, "doc_id bigint, place bigint")
