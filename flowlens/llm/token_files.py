"""Files of token ids that give quick access to short documents.

Every document is compressed on its own with one shared zstandard dictionary,
trained on serialized ids.  A file holds the compressed documents one after
another, then an index of their ends and lengths with the hash of the
dictionary, so a reader fetches one document without touching the others.

Layout: frames; the index as an Arrow stream (doc_id, end, n_tokens), whose
metadata names the dictionary; the size of the index as 8 bytes; MAGIC.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.tokens import WORDS, piece_encoder
from flowlens.session import materialize, new_folder
from flowlens.sources.tables import read_table

MAGIC = b"TOKFILE1"
#: Documents, and characters of each, from which the dictionary is trained; its size in bytes.
SAMPLE_DOCS, SAMPLE_CHARS, DICTIONARY_BYTES = 2_000, 4_000, 64 << 10


class TokenFile:
    """A token file opened for reading; `ids(row)` reads one document."""

    def __init__(self, path: str):
        self.files, inner = pa.fs.FileSystem.from_uri(path)
        self.source = self.files.open_input_file(inner)
        size = self.source.size()
        tail = self.source.read_at(16, size - 16)
        if tail[8:] != MAGIC:
            raise ValueError(f"{path} is no token file")
        length = int.from_bytes(tail[:8], "little")
        self.index = pa.ipc.open_stream(self.source.read_at(length, size - 16 - length)).read_all()
        self.ends = self.index["end"].to_numpy()
        digest = self.index.schema.metadata[b"dictionary"].decode()
        with self.files.open_input_file(f"{os.path.dirname(inner)}/{digest}.dict") as shared:
            content = shared.read()
        if hashlib.sha256(content).hexdigest() != digest:
            raise ValueError(f"the dictionary of {path} has changed")
        self.unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))

    def ids(self, row: int) -> np.ndarray:
        start = int(self.ends[row - 1]) if row else 0
        frame = self.source.read_at(int(self.ends[row]) - start, start)
        return np.frombuffer(self.unpack.decompress(frame), "<u2").astype("<u4")


def train_dictionary(docs: DataFrame, tokenizer: str, folder: str) -> str:
    """Store a dictionary trained on a sample of documents in `folder`; returns its SHA-256.

    The sample has about `SAMPLE_DOCS` documents, chosen by hash, of which it
    takes the first `SAMPLE_CHARS` characters.  It affects file size only.
    """
    keep = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, docs.select("doc_id").count() // SAMPLE_DOCS))) == 0
    rows = docs.where(keep).select(F.substring("text", 1, SAMPLE_CHARS)).limit(2 * SAMPLE_DOCS).collect()
    encoder = piece_encoder(tokenizer, WORDS)
    samples = [x for x in (np.frombuffer(encoder.encode(r[0]), "<u4").astype("<u2").tobytes() for r in rows) if len(x) >= 64]
    if len(samples) >= 100:
        content = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    else:  # too few to train on: frequent content serves as it is
        content = b"".join(samples)[:DICTIONARY_BYTES].ljust(64, b"\0")
    digest = hashlib.sha256(content).hexdigest()
    files, inner = pa.fs.FileSystem.from_uri(folder)
    files.create_dir(inner)
    with files.open_output_stream(f"{inner}/{digest}.dict") as out:
        out.write(content)
    return digest


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write the ids of `docs` (doc_id, text) to token files in `folder`, in order of doc_id.

    Each document ends with `end_id`; a null text has that id only; null
    doc_ids come first.  Returns the stored list of files: file, start (ids in
    all files before it), n_docs, n_tokens.  A task that runs twice writes two
    files, and the list names one of them.  Ids take two bytes, so a vocabulary
    of more than 65,536 ids is refused.
    """
    if max(end_id + 1, piece_encoder(tokenizer, WORDS).tokenizer.get_vocab_size()) > 1 << 16:
        raise ValueError(f"{tokenizer} has more ids than two bytes can hold")
    digest = train_dictionary(docs, tokenizer, folder)
    schema = pa.schema([("doc_id", pa.int64()), ("end", pa.int64()), ("n_tokens", pa.int64())], {"dictionary": digest})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, inner = pa.fs.FileSystem.from_uri(folder)
        with files.open_input_file(f"{inner}/{digest}.dict") as shared:
            pack = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(shared.read()))
        encoder, part = piece_encoder(tokenizer, WORDS), TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}.tokens"
        doc_ids, ends, sizes, end = [], [], [], 0
        with files.open_output_stream(f"{inner}/{name}") as out:
            for batch in batches:
                for text in batch["text"]:
                    ids = np.frombuffer(encoder.encode(text.as_py()), "<u4")
                    frame = pack.compress(np.append(ids, end_id).astype("<u2").tobytes())
                    out.write(frame)
                    end += len(frame)
                    ends.append(end)
                    sizes.append(len(ids) + 1)
                doc_ids += batch["doc_id"].to_pylist()
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, schema) as index:
                index.write_table(pa.table([doc_ids, ends, sizes], schema=schema))
            index = sink.getvalue()
            out.write(index)
            out.write(len(index).to_bytes(8, "little") + MAGIC)
        if ends:
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [f"{folder}/{name}"], "n_docs": [len(ends)], "n_tokens": [sum(sizes)]})

    order = [F.col("doc_id"), F.xxhash64("text")]
    sorted_docs = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    parts = materialize(sorted_docs.mapInArrow(write, "part long, file string, n_docs long, n_tokens long"), "token-files")
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return parts.select("file", F.coalesce(before, F.lit(0)).alias("start"), "n_docs", "n_tokens")


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents of listed token files: doc_id, start, n_tokens, ids (little-endian unsigned 32-bit)."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            stored = TokenFile(row["file"])
            doc_ids, sizes = stored.index["doc_id"], stored.index["n_tokens"].to_numpy()
            starts = row["start"] + np.cumsum(sizes) - sizes
            first = 0
            while first < len(sizes):  # batches of about a million ids
                last = first + max(1, int(np.searchsorted(np.cumsum(sizes[first:]), 1 << 20)))
                ids = [stored.ids(i).tobytes() for i in range(first, min(last, len(sizes)))]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids[first:last].combine_chunks(), pa.array(starts[first:last]), pa.array(sizes[first:last]), pa.array(ids, pa.binary())],
                    schema=schema,
                )
                first = last

    spread = files.select("file", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def stored_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Position, length and checksum of each document's ids, as read back from token files."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    stored = read_token_files(write_token_files(docs, new_folder(spark, "tokens"), tokenizer, end_id=2))
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
