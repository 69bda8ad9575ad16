"""Strongest phrases against a plain Python version that counts everything."""

import re
from collections import Counter, defaultdict

import pytest

from ledgerflow.llm import phrases

# Invented texts.
LINES = [
    "New York is big. I like New York, and new york likes me!",
    "the cat sat on the mat; the cat sat on the mat\nthe dog sat on the cat",
    "A b a b a b a b. a a a a a a a",
    "to be or not to be: that is the question\tto be or not",
    "Äpfel und ÄPFEL und Birnen? Äpfel und Birnen",
]


def plain_phrases(rows, least, most_words, keep):
    pieces = defaultdict(list)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
        pieces[lang or "und"] += [re.findall(r"[^ \t]+", piece) for piece in re.split(r"[.,;:!?\n-\r]", lowered)]
    out = []
    for lang, parts in pieces.items():
        counts = Counter(
            tuple(part[i : i + size]) for part in parts for size in range(1, most_words + 1) for i in range(len(part) - size + 1))
        total = sum(n for phrase, n in counts.items() if len(phrase) == 1)
        frequent = {phrase: n for phrase, n in counts.items() if len(phrase) > 1 and n >= least}
        inside = {
            longer[i : i + size] for longer, n in frequent.items() for size in range(2, len(longer))
            for i in range(len(longer) - size + 1) if counts[longer[i : i + size]] == n}
        found = []
        for phrase, a in frequent.items():
            if phrase not in inside:
                score, _, l, r = min(
                    (1000 * a * total // (counts[phrase[:k]] * counts[phrase[k:]]), k, counts[phrase[:k]], counts[phrase[k:]])
                    for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, rank, phrase.decode(), -a, l, r, total, -score)
                for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:keep], 1)]
    return sorted(out)


@pytest.mark.parametrize("keep", [3, 1000])
def test_phrases_equal_a_full_count(spark, keep):
    rows = [("en", line) for line in LINES for _ in range(3)] + [(None, LINES[1]), ("und", LINES[1]), ("de", None), ("fr", " \t.. ")]
    # Frequent words give the search several rings of branches.
    rows += [("en", "a " * 300 + ". the " * 40 + "zig zag. " * 3 + "x y z w v u t. " * 2), ("en", "")] * 2
    docs = spark.createDataFrame([(lang, text, i) for i, (lang, text) in enumerate(rows)], "lang string, text string, n int")
    found = phrases.strongest_phrases(docs, least=2, keep=keep)
    assert sorted(map(tuple, found.collect())) == plain_phrases(rows, 2, 5, keep)


def test_whole_table_with_odd_rows_equals_a_full_count(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    rows = [tuple(row) for row in docs.select("lang", "text").collect()]
    found = phrases.strongest_phrases(docs, least=20, keep=50)
    assert sorted(map(tuple, found.collect())) == plain_phrases(rows, 20, 5, 50)


def test_no_documents_give_no_phrases(spark):
    assert phrases.strongest_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_blocks_are_cut_between_pieces_only():
    texts = [b"One two. Three four", None, b"", b"five, six" * 20]
    whole = b"".join(phrases.blocks(texts, 1 << 20))
    cut = list(phrases.blocks(texts, 5))
    assert b"".join(cut) == whole and len(cut) > 10
    assert all(block.startswith(b"\n") for block in cut[1:])


def test_blocks_hold_few_texts_at_a_time():
    taken = []
    texts = (taken.append(i) or b"five, six" for i in range(1000))
    next(phrases.blocks(texts, 100))
    assert len(taken) < 20
