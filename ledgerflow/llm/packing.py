"""Packing tokenized documents into fixed-length training sequences.

Each document is tokenized, ended by an end id and cut into pieces: whole
sequences first, then the rest in near-equal parts.  The parts are spread over
groups of bounded size.  In each group Karmarkar-Karp differencing deals the
parts into near-equal sequences: every part starts as a partial partition, and
the two partitions with the largest imbalance are merged, largest sum against
smallest, until one is left.  If a sum exceeds the capacity, the group is dealt
again into one more sequence.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.storage import materialise
from ledgerflow.llm.tokens import ID, tokenizer_path, word_tokenizer
from ledgerflow.sources.tables import read_table

CAPACITY = 2048
# Parts of a document's rest; several to a sequence let the sums come out even.
LONGEST_PART = 512
GROUP_SEQUENCES = 128
# Differencing holds as many numbers as a group has pieces times sequences.
GROUP_PIECES = 20_000
PIECES = "start bigint, length bigint, doc_tokens bigint, ids binary"


def cuts(tokens: int, capacity: int, longest_part: int) -> list[int]:
    """Where the pieces of a document of ``tokens`` ids begin, and its end."""
    whole = tokens // capacity * capacity
    parts = -(-(tokens - whole) // longest_part)
    return [*range(0, whole, capacity), *(whole + (tokens - whole) * i // parts for i in range(parts)), tokens]


def tokenized_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY,
    longest_part: int = LONGEST_PART, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Every document as pieces of ids (little-endian unsigned 32-bit integers).

    A null text counts as empty and gives one piece with the end id alone.
    Other columns of ``docs`` are not read, so their names cannot clash.
    """
    id_type = docs.schema[id_col].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer_file).encode
        end = np.array([end_id], ID).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                keys, rows = [], []
                part = batch.slice(at, 256)
                for key, text in zip(part.column(0), part.column(1)):
                    ids = encode(text.as_py() or "") + end
                    size = len(ids) // ID.itemsize
                    bounds = cuts(size, capacity, longest_part)
                    for a, b in zip(bounds, bounds[1:]):
                        keys.append(key.as_py())
                        rows.append((a, b - a, size, ids[a * ID.itemsize : b * ID.itemsize]))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys, part.schema.field(0).type), *map(pa.array, zip(*rows))],
                        ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        cut, f"doc_id {id_type.simpleString()}, {PIECES}")


def difference(lengths: np.ndarray, bins: int) -> np.ndarray:
    """The bin of each length, by multiway differencing.

    A partial partition has its sums in ascending order and, for each sum, one
    of the lengths in it (-1: none); ``leader`` ties the others to that one.
    """
    leader = np.arange(len(lengths))
    heap = []
    for i, length in enumerate(lengths.tolist()):
        sums, first = np.zeros(bins, np.int64), np.full(bins, -1)
        sums[-1], first[-1] = length, i
        heap.append((-length, i, sums, first))
    heapq.heapify(heap)
    fresh = len(heap)
    while len(heap) > 1:
        _, _, sums, first = heapq.heappop(heap)
        _, _, other_sums, other = heapq.heappop(heap)
        sums, other = sums + other_sums[::-1], other[::-1]
        both = (first >= 0) & (other >= 0)
        leader[other[both]] = first[both]
        first = np.maximum(first, np.where(both, -1, other))
        order = sums.argsort(kind="stable")
        sums = sums[order]
        heapq.heappush(heap, (int(sums[0] - sums[-1]), fresh, sums, first[order]))
        fresh += 1
    while (leader != leader[leader]).any():
        leader = leader[leader]
    place = np.zeros(len(lengths), np.int64)
    for *_, first in heap:
        place[first[first >= 0]] = np.flatnonzero(first >= 0)
    return place[leader]


def deal(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each piece, numbered from 0; no sequence holds more than ``capacity``."""
    out = np.zeros(len(lengths), np.int64)
    parts = np.flatnonzero(lengths < capacity)
    used = 0
    if len(parts):
        used = max(1, -(-int(lengths[parts].sum()) // capacity))
        while True:
            out[parts] = difference(lengths[parts], used)
            if np.bincount(out[parts], lengths[parts]).max() <= capacity:
                break
            used += 1
    whole = np.flatnonzero(lengths >= capacity)
    out[whole] = used + np.arange(len(whole))
    return out


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_sequences: int = GROUP_SEQUENCES) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the piece's place in its sequence.

    ``pieces`` needs ``doc_id``, ``start`` and ``length`` (at most
    ``capacity``); other columns, such as the ids, go along.  Groups hold
    about ``group_sequences`` sequences, or fewer if pieces are tiny, and a
    piece's group comes from a hash, so no document or source fills one.
    """
    pieces = materialise(pieces, "pieces")
    total, count = pieces.agg(F.coalesce(F.sum("length"), F.lit(0)), F.count("*")).first()
    groups = max(1, round(total / (capacity * group_sequences)), -(-count // GROUP_PIECES))
    columns, stride = pieces.columns, 1 << 32

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
        rows["sequence_id"] = deal(rows["length"].to_numpy(), capacity)
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        rows["sequence_id"] += key[0] * stride
        return rows[[*columns, "sequence_id", "offset"]]

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups))
    return pieces.groupBy(group.alias("_group")).applyInPandas(
        place, f"{schema}, sequence_id bigint, offset bigint")


def packed_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """Pieces of all documents with their checksums, sequences and offsets; the ids themselves are left out."""
    pieces = tokenized_pieces(docs, tokenizer_file, end_id)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids of the lower-casing word tokenizer."""
    return packed_documents(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
