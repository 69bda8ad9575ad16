"""Finding each language's strongest phrases by best-first growth.

A phrase's score compares how often it occurs with how often its two parts do,
at the cut that flatters it least.  A part occurs at least as often as the
phrase, so no phrase that begins with word ``w`` can score above
``1000 * n / f(w)``.  Branches, one for each first word, are therefore grown in
the order of that bound, rarest first words first, until a language's last
wanted score lies above the bound of all branches that are left.

Phrases grow from *windows*: every place where a frequent pair of words starts,
with the words after it for as long as all runs of three words are frequent.  A
pass over the texts each finds frequent words, pairs and runs of three, and a last
one writes the windows.  Tasks know what is frequent from bitmaps of fixed size;
their collisions only make a few windows longer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import materialise
from ledgerflow.sources.tables import read_table

LEAST = 100
MOST_WORDS = 5
KEEP = 2000
# First words of one ring have counts within this factor of each other and are grown together.
RING = 8.0
# Bits of the hash that place a run of words in a bitmap: 16 MB at any size of the input.
BITS = 27
BUCKET = 32_768
BLOCK = 4 << 20
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
_SPACE, _BREAK = b" \n"


class Words:
    """The words of one block of text: distinct ones, each place's code, and the piece it lies in."""

    def __init__(self, block: bytes):
        data = np.frombuffer(block, np.uint8)
        inside = (data != _SPACE) & (data != _BREAK)
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        at = np.flatnonzero(starts)
        ends = np.append((np.cumsum(inside, dtype=np.int32) - 1)[at], np.count_nonzero(inside)).astype(np.int32)
        text = pa.StringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(data[inside]))
        coded = text.dictionary_encode()
        self.distinct = coded.dictionary
        self.codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        self.pieces = np.cumsum(data == _BREAK, dtype=np.int32)[at]

    def runs(self, lang: str, size: int) -> np.ndarray:
        """The bitmap place of each run of ``size`` words by its start; -1 where a piece ends inside.

        That of one word is the start of Spark's ``xxhash64(lang, word)``.
        """
        seed = xxhash.xxh64_intdigest(lang, 42)
        hashed = np.array([xxhash.xxh64_intdigest(word, seed) for word in self.distinct.to_pylist()], np.uint64)[self.codes]
        starts = max(0, len(hashed) - size + 1)
        run = hashed[:starts]
        for step in range(1, size):
            run = run * np.uint64(3) + hashed[step : step + starts]
        whole = self.pieces[:starts] == self.pieces[size - 1 : size - 1 + starts]
        return np.append(np.where(whole, (run >> np.uint64(64 - BITS)).astype(np.int64), -1), np.full(len(hashed) - starts, -1))


def blocks(texts: Iterable[bytes | None], size: int = BLOCK) -> Iterator[bytes]:
    """Lower-cased texts of ``size`` to twice as many bytes, with line feeds between pieces and cut only there.

    Only the texts of one block are held at a time.
    """
    held, length = [], 0
    for text in texts:
        held.append(text or b"")
        length += len(held[-1]) + 1
        if length >= size:
            yield from _cut(held, size)
            # The next block starts with a line feed.
            held, length = [b""], 0
    if held != [b""]:
        yield from _cut(held, size)


def _cut(texts: list[bytes], size: int) -> Iterator[bytes]:
    data = b"\n".join(texts).translate(_LOWER)
    start = 0
    while start < len(data):
        end = data.find(b"\n", start + size) if len(data) - start > 2 * size else -1
        end = len(data) if end < 0 else end
        yield data[start:end]
        start = end


def _each_block(docs: DataFrame, rows: Callable[[str, Words], dict], schema: str) -> DataFrame:
    """What ``rows`` makes of every block of words in one language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = batch.column(0), batch.column(1)
            for lang in langs.unique().to_pylist():
                for block in blocks(text.as_py() for text in texts.filter(pc.equal(langs, lang)).cast(pa.binary())):
                    words = Words(block)
                    if len(words.codes):
                        found = rows(lang, words)
                        size = len(next(iter(found.values())))
                        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * size, pa.string()), **found})

    return docs.select("lang", "text").mapInArrow(run, f"lang string, {schema}")


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``n``, the number of places where it stands."""
    counted = _each_block(
        docs, lambda lang, words: {"word": words.distinct, "n": pa.array(np.bincount(words.codes))}, "word string, n bigint")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _bitmap(places: DataFrame) -> np.ndarray:
    """A bit for every possible ``place``, set for those in the table."""
    rows = places.groupBy(F.floor(F.col("place") / BUCKET).alias("bucket")).agg(
        F.bitmap_construct_agg(F.col("place") % BUCKET).alias("bits")).collect()
    bits = np.zeros((1 << BITS) // 8, np.uint8)
    for bucket, part in rows:
        bits[bucket * BUCKET // 8 : (bucket + 1) * BUCKET // 8] = np.frombuffer(part, np.uint8)
    return bits


def _holds(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (places >= 0) & ((bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1).astype(bool)


def frequent_runs(docs: DataFrame, size: int, shorter: np.ndarray, least: int) -> np.ndarray:
    """The bitmap of runs of ``size`` words that occur ``least`` times or more, and of few others.

    Only runs whose two parts of one word less are in the bitmap ``shorter`` are counted.
    """

    def rows(lang: str, words: Words) -> dict:
        parts, places = _holds(shorter, words.runs(lang, size - 1)), words.runs(lang, size)
        places, n = np.unique(places[(places >= 0) & parts & np.append(parts[1:], False)], return_counts=True)
        return {"place": pa.array(places), "n": pa.array(n)}

    counted = _each_block(docs, rows, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n"))
    return _bitmap(counted.where(F.col("n") >= least))


def _one_word(neighbour: str) -> Column:
    """Whether the same word is next to all occurrences: a longer phrase is then as frequent."""
    return (F.count(neighbour) == F.count("*")) & (F.min(neighbour) == F.max(neighbour))


def windows(docs: DataFrame, pairs: np.ndarray, threes: np.ndarray, most_words: int) -> DataFrame:
    """``lang``, ``window``, ``size`` in words, ``before`` and ``n`` for every start of a frequent pair.

    A window goes on for up to ``most_words`` while its runs of three words are
    frequent.  ``before`` is the word in front of it, if that is the same at all
    ``n`` places, else null.
    """

    def rows(lang: str, words: Words) -> dict:
        at = np.flatnonzero(_holds(pairs, words.runs(lang, 2)))
        goes_on = _holds(threes, words.runs(lang, 3))
        width, last = len(words.distinct) + 1, len(words.codes) - 1
        size, growing, key = np.full(len(at), 2), np.ones(len(at), bool), words.codes[at] * width + words.codes[at + 1]
        for step in range(2, most_words):
            growing &= goes_on[np.minimum(at + step - 2, last)]
            size += growing
            following = np.where(growing, words.codes[np.minimum(at + step, last)] + 1, 0)
            key = np.unique(key, return_inverse=True)[1] * width + following
        _, first, group, n = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
        within = (at > 0) & (words.pieces[at] == words.pieces[at - 1])
        before = np.where(within, words.codes[at - 1], -1)
        same = np.bincount(group, before == before[first][group], len(n)) == n
        before, size = before[first], size[first]
        ends = np.append(0, np.cumsum(size))
        places = np.repeat(at[first] - ends[:-1], size) + np.arange(ends[-1])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.distinct.take(pa.array(words.codes[places])))
        return {
            "window": pc.binary_join(lists, " "), "size": pa.array(size, pa.int32()),
            "before": words.distinct.take(pa.array(before, mask=~same | (before < 0))), "n": pa.array(n)}

    found = _each_block(docs, rows, "window string, size int, before string, n bigint")
    return found.groupBy("lang", "window", "size").agg(
        F.when(_one_word("before"), F.min("before")).alias("before"), F.sum("n").alias("n"))


def _first(phrase: str | Column, words: int | Column) -> Column:
    """The first ``words`` words of a phrase, or its last ones if negative."""
    return F.call_function("substring_index", F.col(phrase) if isinstance(phrase, str) else phrase, F.lit(" "),
                           words if isinstance(words, Column) else F.lit(words))


def _beginnings(found: DataFrame) -> DataFrame:
    """Every phrase of two words or more that begins a window, with the word ``after`` it."""
    after = _first(_first("window", F.col("words") + 1), -1)
    return found.withColumn("words", F.explode(F.sequence(F.lit(2), "size"))).select(
        "lang", _first("window", F.col("words")).alias("phrase"), "words", "before",
        F.when(F.col("words") < F.col("size"), after).alias("after"), "n")


def _score_phrases(grown: DataFrame, found: DataFrame, words: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``l``, ``r``, ``n`` and ``score`` at the lowest-scoring cut of each phrase."""
    cuts = grown.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "cut", _first("phrase", F.col("cut")).alias("left"),
        _first("phrase", F.col("cut") - F.col("words")).alias("right"))
    parts = cuts.select("lang", F.explode(F.array("left", "right")).alias("phrase")).distinct()
    longer = _beginnings(found).join(parts, ["lang", "phrase"], "left_semi").groupBy("lang", "phrase").agg(F.sum("n").alias("f"))
    counts = materialise(longer.unionByName(words.select("lang", F.col("word").alias("phrase"), F.col("n").alias("f"))), "parts")
    both = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"]).join(
        counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"]).join(totals, "lang")
    wide = lambda number: F.col(number).cast("decimal(18,0)")
    exact = both.withColumns({"_over": F.lit(1000).cast("decimal(4,0)") * F.col("a").cast("decimal(15,0)") * wide("n"),
                              "_under": wide("l") * wide("r")})
    lowest = F.min(F.struct(F.expr("_over div _under").alias("score"), "cut", "l", "r", "n")).alias("low")
    return exact.groupBy("lang", "phrase", "a").agg(lowest).select(
        "lang", "phrase", "a", "low.l", "low.r", "low.n", "low.score")


def _ranked(scored: DataFrame, keep: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def strongest_phrases(docs: DataFrame, least: int = LEAST, most_words: int = MOST_WORDS, keep: int = KEEP) -> DataFrame:
    """The ``keep`` phrases of each language that most exceed what their parts would make by chance.

    Texts are lower-cased (A to Z), cut into pieces at ``. , ; : ! ?`` and line
    ends, and into words at blanks and tabs.  Phrases have two to
    ``most_words`` words and occur ``least`` times or more.  Cut in two, a
    phrase scores ``floor(1000 * a * n / (l * r))``: ``a``, ``l`` and ``r``
    count the phrase and its parts, ``n`` all words of the language; the
    lowest-scoring cut counts.  A phrase inside a longer one of equal count is
    left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and
    ``score``.  Null texts are empty, a null ``lang`` is ``und``, and repeated
    rows count each time.  Raise ``least`` in proportion to very large inputs:
    where most pairs of words are frequent, windows take more room than texts.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    every = materialise(count_words(docs), "words")
    totals = materialise(every.groupBy("lang").agg(F.sum("n").alias("n")), "totals")
    words = every.where(F.col("n") >= least).withColumn("ring", F.floor(F.log(F.col("n") / least) / np.log(RING)).cast("int"))
    known = _bitmap(words.select(F.shiftrightunsigned(F.xxhash64("lang", "word"), 64 - BITS).alias("place")))
    pairs = frequent_runs(docs, 2, known, least)
    threes = frequent_runs(docs, 3, pairs, least)
    heads = words.select("lang", F.col("word").alias("head"), "ring")
    found = materialise(
        windows(docs, pairs, threes, most_words).withColumn("head", _first("window", 1)).join(heads, ["lang", "head"]).drop("head"), "windows")

    # What the phrases of a branch can score at most; one row for each language and ring.
    bounds = materialise(
        words.groupBy("lang", "ring").agg(F.min("n").alias("f")).join(totals, "lang")
        .select("lang", "ring", F.expr("cast(1000 as decimal(4,0)) * n div f").alias("bound")), "bounds")
    unsettled = bounds.select("lang").distinct()
    last = bounds.agg(F.max("ring")).first()[0]
    best = None
    for ring in range(0 if last is None else last + 1):
        grown = _beginnings(found.where(F.col("ring") == ring).join(unsettled, "lang", "left_semi"))
        grown = materialise(
            grown.groupBy("lang", "phrase", "words").agg(
                F.sum("n").alias("a"), (_one_word("before") | _one_word("after")).alias("inside"))
            .where(F.col("a") >= least), "grown-phrases")
        whole = grown.where(~F.col("inside") | (F.col("words") == most_words))
        scored = _score_phrases(whole, found, words, totals)
        best = materialise(_ranked(scored if best is None else best.drop("rank").unionByName(scored), keep), "best-phrases")
        settled = best.where(F.col("rank") == keep).select("lang", "score")
        left = bounds.where(F.col("ring") > ring).groupBy("lang").agg(F.max("bound").alias("bound"))
        unsettled = materialise(
            left.join(settled, "lang", "left").where("score is null or score <= bound").select("lang"), "unsettled-languages")
        if unsettled.isEmpty():
            break
    if best is None:
        return docs.sparkSession.createDataFrame(
            [], "lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint")
    return best.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the whole document table."""
    return strongest_phrases(read_table(spark, tables_dir, "documents"))
