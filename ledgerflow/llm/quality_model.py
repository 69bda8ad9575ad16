"""Text quality by perplexity under an n-gram model trained on trusted documents.

The model is an interpolated modified Kneser-Ney model of characters, whose
history starts anew at each word; a mark at the start of each sentence counts as
the first character of the word after it.  A text's perplexity therefore depends
only on how often each word occurs in it, and a word is scored once however
often it is met.  All counts and probabilities are computed by Spark over the whole of the
trusted text, so the model grows with it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.storage import materialise
from ledgerflow.operators.joins import fits_broadcast, maybe_broadcast
from ledgerflow.sources.tables import read_table

ORDER = 4
# Up to this many n-grams, about 100 MB, each task holds the model; a larger one is joined to the words instead.
BROADCAST_NGRAMS = 1_000_000
TRUSTED_SHARE = 0.99
MARGIN = 1.5
MAX_WORDS = 300_000
START = "^"
SENTENCE_ENDS = ("\n", ". ")


def ngrams(word: str) -> list[str]:
    """The n-gram that ends at each character of ``word`` and at the space after it."""
    padded = " " * (ORDER - 1) + word + " "
    return [padded[i : i + ORDER] for i in range(len(word) + 1)]


def words_of(text: Column) -> Column:
    """The words of a text, which end at spaces and line ends; those after a line end or full stop get a mark."""
    for end in SENTENCE_ENDS:
        text = F.replace(text, F.lit(end), F.lit(end + START))
    return F.filter(F.split(F.concat(F.lit(START), text), "[ \n]+"), lambda word: word != "")


def split_words(text: str) -> list[str]:
    """The same words as :func:`words_of`, in a task."""
    for end in SENTENCE_ENDS:
        text = text.replace(end, end + START)
    return [word for word in (START + text).replace("\n", " ").split(" ") if word]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter()
        for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for gram in ngrams(word):
                counts[gram] += n
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["gram", "n"])


def _discount(level: DataFrame) -> Column:
    """The modified discount of a count: one value each for 1, 2, and 3 or more."""
    row = level.agg(*(F.count(F.when(F.col("n") == i, 1)) for i in range(1, 5))).first()
    one, two, three, four = (max(1, x) for x in row)
    y = one / (one + 2 * two)
    first, second, more = (
        min(max(i - (i + 1) * y * b / a, 0.1), i - 0.1) for i, a, b in ((1, one, two), (2, two, three), (3, three, four)))
    return F.when(F.col("n") == 1, first).when(F.col("n") == 2, second).otherwise(more)


def train(texts: DataFrame) -> DataFrame:
    """The model of the column ``text``: ``gram``, ``probability`` and ``backoff``.

    ``probability`` is that of a gram's last character after the others, and
    ``backoff`` the weight of shorter histories after the whole gram; either is
    null where the gram was never seen in that role.  The row with an empty
    gram has the probability of a character that was never seen.
    """
    words = texts.select(F.explode(words_of(F.col("text"))).alias("word")).groupBy("word").count()
    level = materialise(
        words.mapInArrow(_count_ngrams, "gram string, n bigint").groupBy("gram").agg(F.sum("n").alias("n")), "ngrams")
    levels = [level]
    for _ in range(ORDER - 1):
        level = level.groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(F.count("*").alias("n"))
        levels.append(level)
    unseen = 1.0 / (levels[-1].count() + 1)
    model = texts.sparkSession.createDataFrame([("", unseen)], "gram string, probability double")
    lower, backoffs = None, None
    for length, level in enumerate(reversed(levels), start=1):
        counted = level.withColumns({"history": F.substring("gram", 1, length - 1), "discount": _discount(level)})
        held = counted.groupBy("history").agg(F.sum("n").alias("total"), F.sum("discount").alias("kept_back"))
        held = held.select("history", "total", (F.col("kept_back") / F.col("total")).alias("backoff"))
        counted = counted.join(held, "history").withColumn("below", F.lit(unseen))
        if lower is not None:
            shorter = lower.select(F.col("gram").alias("shorter"), F.col("probability").alias("below"))
            counted = counted.drop("below").withColumn("shorter", F.expr("substring(gram, 2)")).join(shorter, "shorter")
        probability = (F.col("n") - F.col("discount")) / F.col("total") + F.col("backoff") * F.col("below")
        lower = materialise(counted.select("gram", probability.alias("probability")), f"probabilities-{length}")
        model = model.unionByName(lower)
        own = held.select(F.col("history").alias("gram"), "backoff")
        backoffs = own if backoffs is None else backoffs.unionByName(own)
    return materialise(model.join(backoffs, "gram", "full"), "language-model")


def _scored_in_tasks(model: DataFrame) -> Column:
    """The perplexity of the column ``text``, with the whole model in every task."""
    rows = model.toPandas()
    log = lambda column: {g: math.log(x) for g, x in zip(rows["gram"], rows[column]) if x == x}
    shared = model.sparkSession.sparkContext.broadcast((log("probability"), log("backoff")))

    @F.pandas_udf("double")
    def perplexity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen, backoff = shared.value
        known: dict[str, float] = {}

        def score(word: str) -> float:
            total = 0.0
            for gram in ngrams(word):
                while gram not in seen:
                    total += backoff.get(gram[:-1], 0.0)
                    gram = gram[1:]
                total += seen[gram]
            return total

        def of(text: str | None) -> float | None:
            if not text:
                return None
            words = split_words(text)
            scores = list(map(known.get, words))
            if None in scores:
                for i, value in enumerate(scores):
                    if value is None:
                        scores[i] = score(words[i])
                        if len(known) < MAX_WORDS:
                            known[words[i]] = scores[i]
            return math.exp(-sum(scores) / (sum(map(len, words)) + len(words)))

        for texts in batches:
            yield pd.Series([of(text) for text in texts], dtype="float64")

    return perplexity("text")


def _scored_by_joins(docs: DataFrame, model: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``perplexity``, with words and model both divided by their keys."""
    rows = docs.where("text != ''").select("doc_id", "text").distinct()
    counted = rows.select("doc_id", F.xxhash64("text").alias("key"), F.explode(words_of(F.col("text"))).alias("word")).groupBy(
        "doc_id", "key", "word").count()
    open_ = counted.select("word").distinct().select("word", F.posexplode(
        F.pandas_udf(lambda words: words.map(ngrams), "array<string>")("word")).alias("place", "gram")).withColumn("score", F.lit(0.0))
    probabilities = model.where("probability is not null").select("gram", F.log("probability").alias("p"))
    backoffs = model.where("backoff is not null").select(F.col("gram").alias("history"), F.log("backoff").alias("b"))
    done = None
    for length in range(ORDER, -1, -1):
        met = materialise(open_.join(probabilities, "gram", "left"), "word-scores")
        found = met.where("p is not null").select("word", (F.col("score") + F.col("p")).alias("score"))
        done = found if done is None else done.unionByName(found)
        history = F.substring("gram", 1, max(length - 1, 0))
        open_ = met.where("p is null").withColumn("history", history).join(backoffs, "history", "left").select(
            "word", "place", F.expr("substring(gram, 2)").alias("gram"), (F.col("score") + F.coalesce("b", F.lit(0.0))).alias("score"))
    words = done.groupBy("word").agg(F.sum("score").alias("score"))
    texts = counted.join(words, "word").groupBy("doc_id", "key").agg(
        F.exp(-F.sum(F.col("score") * F.col("count")) / F.sum((F.length("word") + 1) * F.col("count"))).alias("perplexity"))
    return texts


def with_perplexity(docs: DataFrame, model: DataFrame, most_ngrams: int = BROADCAST_NGRAMS) -> DataFrame:
    """``docs`` with the column ``perplexity``; null for null and empty texts.

    ``docs`` needs ``doc_id`` and ``text``.  The size of the model decides how
    it meets the words, not what comes out.
    """
    if fits_broadcast(model, most_ngrams):
        return docs.withColumn("perplexity", _scored_in_tasks(model))
    scored = _scored_by_joins(docs, model).select(
        F.col("doc_id").alias("_doc"), F.col("key").alias("_key"), "perplexity")
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_key"))
    return docs.join(scored, same, "left").drop("_doc", "_key")


def judge_quality(
    docs: DataFrame, labels: DataFrame, share: float = TRUSTED_SHARE, margin: float = MARGIN,
) -> DataFrame:
    """``docs`` with ``perplexity``, ``limit`` and ``kept``.

    Documents with quality 1 in ``labels`` are trusted: they train the model,
    and in each language the perplexity that ``share`` of them stay below,
    times ``margin``, is the limit.  A language without trusted documents, or
    a null one, takes the limit of all trusted documents.  Null and empty texts
    have no perplexity and are kept, as is everything if nothing is trusted.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    trusted = docs.join(maybe_broadcast(good, fits_broadcast(good)), "doc_id", "left_semi")
    model = train(trusted.select("text"))
    known = materialise(with_perplexity(trusted.select("doc_id", "text", "lang"), model).select("lang", "perplexity"), "trusted")
    quantile = F.percentile_approx("perplexity", share, 10_000) * margin
    overall = known.agg(quantile).first()[0]
    by_language = known.where("lang is not null").groupBy("lang").agg(quantile.alias("limit"))
    scored = with_perplexity(docs, model)
    limits = by_language.select(F.col("lang").alias("_lang"), "limit")
    judged = scored.join(maybe_broadcast(limits, fits_broadcast(limits)), F.col("lang") == F.col("_lang"), "left").drop("_lang")
    judged = judged.withColumn("limit", F.coalesce("limit", F.lit(overall).cast("double")))
    return judged.withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's perplexity, its language's limit, and whether it is kept as training text."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return judge_quality(docs, labels).select("doc_id", "lang", "perplexity", "limit", "kept")
