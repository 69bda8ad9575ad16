"""Finding benchmark questions in documents, also where their numbers, names or units were changed.

Texts become templates: numbers, units after numbers, and names (capitalised
words) turn into typed placeholders, and other words are lower-cased.  A
capitalised word that starts a sentence may be either, so windows that hold one
have two forms, and a match of either counts.  Windows of five template words are joined by their hashes.  Along
each alignment of a document with a question, names must then map one to one:
"Ann" may have become "Tom", but everywhere.  Windows whose names do not are left
out.  Numbers and units may change freely, as different ones often become equal.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.storage import materialise
from ledgerflow.sources.tables import read_table

WINDOW = 5
# A window needs this many words that are no placeholders; tables of numbers would match anything otherwise.
PLAIN_WORDS = 2
COVERAGE = 0.8
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound "
    "pounds ton tons ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days "
    "week weeks month months year years percent cent cents dollar dollars euro euros degree degrees".split())
# Bits of the filter that spares most document windows the join: 2 MB at any benchmark size.
FILTER_BITS = 24
BUCKET = 32_768
MAX_WORDS = 300_000
_TOKEN = re.compile(r"\d+(?:[.,]\d+)*|[^\W\d_]+|[.!?:\n]")
END, PLAIN, CAPITAL, NUMBER, UNIT = range(5)
PLACEHOLDERS = {CAPITAL: 101, NUMBER: 103, UNIT: 107}


class Templates:
    """Turns texts into hashes of template windows."""

    def __init__(self):
        self.known: dict[str, int] = {}

    def _code(self, token: str) -> int:
        """A hash of the token with its kind in the lowest three bits."""
        if token[0].isdigit():
            kind = NUMBER
        elif not token[0].isalpha():
            kind = END
        elif token[0].isupper() and token[1:].islower():
            kind = CAPITAL
        else:
            kind = UNIT if token.lower() in UNITS else PLAIN
        code = xxhash.xxh64_intdigest(token.lower()) & ~7 | kind
        if len(self.known) < MAX_WORDS:
            self.known[token] = code
        return code

    def of(self, text: str | None) -> tuple[list[str], list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
        """The words, and two forms of the windows: with words that start sentences as plain words, and as names.

        Each form has the window hashes, which windows to use, and which words
        are names.  The second form uses only windows that hold such a word.
        """
        tokens = _TOKEN.findall(text or "")
        codes = list(map(self.known.get, tokens))
        if None in codes:
            codes = [self._code(token) if code is None else code for token, code in zip(tokens, codes)]
        codes = np.array(codes, np.uint64)
        kinds = (codes & np.uint64(7)).astype(np.int8)
        words = kinds != END
        before = np.concatenate([[END], kinds[:-1]])[words]
        codes, kinds = codes[words] & ~np.uint64(7), kinds[words]
        first = (kinds == CAPITAL) & (before == END)
        kinds[first] = PLAIN
        kinds[(kinds == UNIT) & (before != NUMBER)] = PLAIN
        for kind, code in PLACEHOLDERS.items():
            codes[kinds == kind] = code
        forms = [(*_hashed(codes, kinds), kinds == CAPITAL)]
        if first.any():
            codes[first], kinds[first] = PLACEHOLDERS[CAPITAL], CAPITAL
            hashes, useful = _hashed(codes, kinds)
            holds = np.zeros(len(hashes), bool)
            for i in range(WINDOW):
                holds |= first[i : i + len(hashes)]
            forms.append((hashes, useful & holds, kinds == CAPITAL))
        at = np.flatnonzero(words)
        return [tokens[i] for i in at] if (kinds == CAPITAL).any() else [], forms


def _hashed(codes: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each window, and whether it has enough plain words."""
    count = max(0, len(codes) - WINDOW + 1)
    hashes, plain = np.zeros(count, np.uint64), np.zeros(count, np.int8)
    for i in range(WINDOW):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + count]
        plain += kinds[i : i + count] == PLAIN
    return (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9), plain >= PLAIN_WORDS


def windows(texts: DataFrame, id_col: str, text_col: str = "text", present: bytes | None = None) -> DataFrame:
    """``id``, ``place``, ``window``, ``form`` (hashes) and ``slots`` (lower-cased names) of template windows.

    ``form`` is what texts are compared by.  A window that holds the start of a
    sentence can have two forms; ``window`` is the same for both.
    With ``present``, a bitmap of leading hash bits, only forms that it holds
    are returned.
    """
    shift = np.uint64(64 - FILTER_BITS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates()
        bits = None if present is None else np.unpackbits(np.frombuffer(present, np.uint8), bitorder="little").view(bool)
        for batch in batches:
            ids, places, found, compared, slots = [], [], [], [], []
            for key, text in zip(batch.column(0), batch.column(1)):
                words, forms = templates.of(text.as_py())
                for hashes, useful, names in forms:
                    if bits is not None:
                        useful &= bits[(hashes >> shift).astype(np.int64)]
                    at = np.flatnonzero(useful)
                    ids += [key.as_py()] * len(at)
                    places += at.tolist()
                    found.append(forms[0][0][at].view(np.int64))
                    compared.append(hashes[at].view(np.int64))
                    slots += [[words[i].lower() for i in range(p, p + WINDOW) if names[i]] if words else [] for p in at.tolist()]
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, batch.schema.field(0).type), pa.array(places, pa.int64()), pa.array(np.concatenate(found)),
                     pa.array(np.concatenate(compared)), pa.array(slots, pa.list_(pa.string()))],
                    ["id", "place", "window", "form", "slots"])

    kind = texts.schema[id_col].dataType.simpleString()
    return texts.select(id_col, text_col).mapInArrow(cut, f"id {kind}, place bigint, window bigint, form bigint, slots array<string>")


def _bitmap(questions: DataFrame) -> bytes:
    """One bit for each value of the leading hash bits, set where a question has such a form of a window."""
    leading = F.shiftrightunsigned("form", 64 - FILTER_BITS)
    rows = questions.groupBy(F.floor(leading / BUCKET).alias("bucket")).agg(
        F.bitmap_construct_agg(leading % BUCKET).alias("bits")).collect()
    out = bytearray((1 << FILTER_BITS) // 8)
    for bucket, bits in rows:
        out[bucket * BUCKET // 8 : (bucket + 1) * BUCKET // 8] = bits
    return bytes(out)


def leaked_questions(
    docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``item_id``, ``windows`` and ``coverage`` for each document that holds a benchmark question.

    A document holds a question if at least ``coverage`` of the question's
    windows occur in it with consistent names.  Questions of
    fewer than five words, or of placeholders almost alone, have no windows
    and are never found.  Null texts hold nothing; repeated rows count once.
    """
    questions = materialise(windows(benchmark, item_col, item_text_col), "question-windows")
    own = windows(docs, id_col, text_col, _bitmap(questions))
    sizes = questions.groupBy("id").agg(F.count_distinct("window").alias("size"))
    q, d = questions.alias("q"), own.alias("d")
    met = d.join(q, "form").select(
        F.col("d.id").alias("doc_id"), F.col("q.id").alias("item_id"), F.col("q.window").alias("window"),
        (F.col("d.place") - F.col("q.place")).alias("shift"),
        F.arrays_zip(F.col("q.slots").alias("asked"), F.col("d.slots").alias("held")).alias("slots"))
    met = materialise(met, "shared-windows")
    aligned = ["doc_id", "item_id", "shift"]
    names = met.select(*aligned, F.explode("slots").alias("slot")).groupBy(*aligned).agg(F.collect_set("slot").alias("names"))
    unlike = lambda one, other: (one["asked"] == other["asked"]) != (one["held"] == other["held"])
    clash = names.select(*aligned, F.filter(
        "names", lambda one: F.exists("names", lambda other: unlike(one, other))).alias("clashing")).where(F.size("clashing") > 0)
    consistent = ~F.coalesce(F.arrays_overlap("slots", "clashing"), F.lit(False))
    shared = met.join(clash, aligned, "left").where(consistent).groupBy("doc_id", "item_id").agg(F.count_distinct("window").alias("windows"))
    share = F.col("windows") / F.col("size")
    return shared.join(sizes.withColumnRenamed("id", "item_id"), "item_id").select(
        "doc_id", "item_id", "windows", share.alias("coverage")).where(share >= coverage)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a question of the benchmark, with the share of it that was found."""
    return leaked_questions(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
