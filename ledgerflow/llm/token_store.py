"""Token ids of whole documents in compressed files with random access.

A store is a folder with

* ``dictionary``: a zstandard dictionary trained on serialized id arrays and
  shared by all documents, since most are too short to compress well alone;
* ``tokens-*.zst``: the documents of one range of ids, one frame each, holding
  little-endian unsigned 32-bit integers;
* ``index``: a Parquet table with each document's file, byte offset and size,
  its number of tokens and the SHA-256 of the dictionary it needs.

Files get a fresh name in every task attempt and count only once the index,
committed by Spark, names them; a lost executor therefore leaves at most files
that nothing refers to.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.sampling import hashed_sample
from ledgerflow.llm.storage import open_shared
from ledgerflow.llm.tokens import ID, tokenizer_path, word_tokenizer
from ledgerflow.session import scratch_location
from ledgerflow.sources.tables import read_table

DICTIONARY_BYTES = 112_640
# The dictionary is trained on about this many documents and this much of each; every document is stored whole.
SAMPLE_DOCUMENTS = 2_000
SAMPLE_CHARACTERS = 20_000


def _train(samples: list[bytes]) -> bytes:
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstd.ZstdError:  # too few samples: their plain content serves as the dictionary
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _train_dictionary(docs: DataFrame, tokenizer_file: str) -> bytes:
    """A dictionary for the ids of ``docs``, trained in one task on a bounded sample."""
    sample = hashed_sample(docs, "doc_id", SAMPLE_DOCUMENTS).select(
        F.substring("text", 1, SAMPLE_CHARACTERS).alias("text")).where("text != ''")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer_file).encode
        samples = [encode(text) for batch in batches for text in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array([_train(samples)], pa.binary())], ["dictionary"])

    rows = sample.repartition(1).mapInArrow(train, "dictionary binary").collect()
    return bytes(rows[0][0]) if rows else b""


def write_token_store(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Tokenize every document of ``docs`` and store its ids in ascending order of ``id_col``.

    A null text counts as empty and is stored as the end id alone; documents
    with the same id are kept side by side.  ``folder`` must be new and on
    storage that all executors share.  An empty table gives an empty index.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = docs.schema["doc_id"].dataType
    dictionary = _train_dictionary(docs, tokenizer_file)
    key = hashlib.sha256(dictionary).hexdigest()
    files, root = open_shared(folder)
    files.create_dir(root)
    with files.open_output_stream(f"{root}/dictionary", compression=None) as out:
        out.write(dictionary)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer_file).encode
        compress = zstd.ZstdCompressor(level=3, dict_data=zstd.ZstdCompressionDict(dictionary)).compress
        end = np.array([end_id], ID).tobytes()
        name = f"tokens-{uuid.uuid4().hex}.zst"
        part = TaskContext.get().partitionId()
        files, root = open_shared(folder)
        out, offset, start = None, 0, 0
        for batch in batches:
            rows = []
            for text in batch.column(1):
                out = out or files.open_output_stream(f"{root}/{name}", compression=None)
                ids = encode(text.as_py() or "") + end
                frame = compress(ids)
                out.write(frame)
                rows.append((part, start, len(ids) // ID.itemsize, name, offset, len(frame), key))
                offset += len(frame)
                start += len(ids) // ID.itemsize
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *map(pa.array, zip(*rows))],
                    ["doc_id", "part", "start", "n_tokens", "file", "offset", "bytes", "dictionary"])
        if out:
            out.close()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id").mapInArrow(
        store,
        f"doc_id {id_type.simpleString()}, part bigint, start bigint, n_tokens bigint, file string, "
        "offset bigint, bytes bigint, dictionary string",
    ).write.parquet(f"{folder}/index")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of every stored document.

    Filter the result on ``doc_id`` to read single documents: only their
    frames are fetched.  A dictionary that is not the one a document was
    compressed with raises an error.
    """
    index = spark.read.parquet(f"{folder}/index")
    sizes = dict(sorted(index.groupBy("part").agg(F.sum("n_tokens")).collect()))
    before = dict(zip(sizes, accumulate(sizes.values(), initial=0)))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_shared(folder)
        with files.open_input_stream(f"{root}/dictionary", compression=None) as source:
            dictionary = source.read()
        key = hashlib.sha256(dictionary).hexdigest()
        expand = zstd.ZstdDecompressor(dict_data=zstd.ZstdCompressionDict(dictionary)).decompress
        name, source = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part, ids = batch.slice(at, 512), []
                for row in part.select(["file", "offset", "bytes", "dictionary"]).to_pylist():
                    if row["dictionary"] != key:
                        raise ValueError(f"{row['file']} needs the dictionary {row['dictionary']}")
                    if row["file"] != name:
                        if source:
                            source.close()
                        name, source = row["file"], files.open_input_file(f"{root}/{row['file']}")
                    ids.append(expand(source.read_at(row["bytes"], row["offset"])))
                starts = [before[p] + s for p, s in zip(*(part.column(c).to_pylist() for c in ("part", "start")))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(starts, pa.int64()), part.column("n_tokens"), pa.array(ids)],
                    ["doc_id", "start", "n_tokens", "ids"])
        if source:
            source.close()

    id_type = index.schema["doc_id"].dataType.simpleString()
    return index.mapInArrow(fetch, f"doc_id {id_type}, start bigint, n_tokens bigint, ids binary")


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' byte-level ids to a token store and list what the store returns."""
    folder = scratch_location(spark, "token-store")
    write_token_store(read_table(spark, tables_dir, "documents"), folder, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return read_token_store(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
