"""The language model against a plain Python version, and both ways of scoring against each other."""

import math
from collections import Counter, defaultdict

import pytest

from ledgerflow.llm import quality_model as model

# Invented sentences; the odd ones are made up for the test.
TRUSTED = ["The cat sat on the mat. The dog ran.", "A cat and a dog ran on.\nThe mat sat there.", "Then the other cat came. It sat."]
OTHERS = [None, "", " ", "The cat ran.", "XQZ!! ###  %%", "The the the.\n\nCat", "mat" * 500]


def plain_model(texts):
    """Interpolated modified Kneser-Ney probabilities of the n-gram ending at each character."""
    counts = Counter(g for t in texts for w in model.split_words(t) for g in model.ngrams(w))
    levels = [counts]
    for _ in range(model.ORDER - 1):
        levels.append(Counter(g[1:] for g in levels[-1]))
    unseen = 1 / (len(levels[-1]) + 1)

    def discounts(level):
        n = [max(1, sum(c == i for c in level.values())) for i in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        return [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.1), i - 0.1) for i in (1, 2, 3)]

    sums = []
    for level in levels:
        cut, total, held = discounts(level), Counter(), defaultdict(float)
        for gram, n in level.items():
            total[gram[:-1]] += n
            held[gram[:-1]] += cut[min(n, 3) - 1]
        sums.append((level, cut, total, held))

    def probability(gram, depth=0):
        if depth == model.ORDER:
            return unseen
        level, cut, total, held = sums[depth]
        below = probability(gram[1:], depth + 1)
        history = gram[:-1]
        if not total[history]:
            return below
        n = level[gram]
        return (n - cut[min(n, 3) - 1] if n else 0) / total[history] + held[history] / total[history] * below

    return probability


@pytest.fixture(scope="module")
def trained(spark):
    return model.train(spark.createDataFrame([(t,) for t in TRUSTED], "text string"))


def test_perplexity_equals_plain_version(spark, trained):
    docs = spark.createDataFrame(list(enumerate(OTHERS)), "doc_id long, text string")
    found = dict(model.with_perplexity(docs, trained).select("doc_id", "perplexity").collect())
    probability = plain_model(TRUSTED)
    for i, text in enumerate(OTHERS):
        if not text:
            assert found[i] is None
            continue
        logs = [math.log(probability(g)) for w in model.split_words(text) for g in model.ngrams(w)]
        assert found[i] == pytest.approx(math.exp(-sum(logs) / len(logs)), rel=1e-9)


def test_joined_scores_equal_scores_in_tasks(spark, trained):
    docs = spark.createDataFrame([*enumerate(OTHERS), (3, "The cat ran."), (None, "A cat.")], "doc_id long, text string")
    near = lambda rows: sorted((r.doc_id or -1, r.text or "", round(r.perplexity or 0, 6)) for r in rows)
    assert near(model.with_perplexity(docs, trained).collect()) == near(model.with_perplexity(docs, trained, 0).collect())


def test_judging_keeps_clean_and_unknown_rows(spark):
    rows = [(i, f"The cat {w} on the mat. The dog ran.", "en", "x") for i, w in enumerate(["sat", "ran", "came", "was"] * 5)]
    rows += [(50, "@@##!! %%$$ ^^&& **((", "en", "x"), (51, None, None, "x"), (52, "The dog sat.", "zz", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, count string")
    labels = spark.createDataFrame([(i, 1) for i in range(15)] + [(50, 0), (99, 1)], "doc_id long, quality int")
    judged = {r.doc_id: r.kept for r in model.judge_quality(docs, labels).collect()}
    assert len(judged) == 23 and [i for i, kept in judged.items() if not kept] == [50]
    nothing = model.judge_quality(docs, labels.where("false"))
    assert nothing.where("kept").count() == 23 and model.judge_quality(docs.where("false"), labels).count() == 0
