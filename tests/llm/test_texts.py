"""Text operators on small made-up rows, against plain Python versions."""

import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm import decontamination, packing, personal_data, sharding, simhash_dedup, token_store, toxicity
from ledgerflow.llm.tokens import WordTokenizer, tokenizer_path
from ledgerflow.session import scratch_location

# Made-up texts with unusual white space, scripts and lengths.
TEXTS = [
    None, "", " ", "a  b", "a   b ", "x\n\n y \n", "I'll don't 's", "é é x ́y 日本語 テキスト", "😀 ok 12 345 6,7", "a\x1cb c",
    "ab " * 3000, "z" * 5000, "One two three four five six seven.", "One two three four five six seven.",
    "a <|endoftext|> b <|ENDOFTEXT|>c  <|startoftext|>",
]
DOCS = "doc_id long, text string, start string, size string, component_id string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 7, text, "x", "y", "z") for i, text in enumerate(TEXTS)], DOCS)


def ids_of(name, text, end):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_kept_words_give_the_same_ids(name):
    own = WordTokenizer(tokenizer_path(name))
    for text in [*TEXTS, *TEXTS]:
        assert own.encode(text or "") == ids_of(name, text, 0)[:-1].tobytes()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_at_line_ends_are_kept_apart(name):
    own = WordTokenizer(tokenizer_path(name))
    for text in ["one two\nthree one\ntwo one\nthree", "\none\n'll two\n", "\n", " \none", "one\u0301\n\u0301two\n!\n12\x85a\tb\nĠĊ Ġ \u00a0x", "a\r\nb\nc"]:
        assert own.encode(text) == ids_of(name, text, 0)[:-1].tobytes()
    assert {"two", "\nthree"} <= set(own.words) and "two\nthree" not in own.words


def test_packing_places_every_id_once(docs):
    rows = packing.packed_documents(docs, tokenizer_path("word_bpe_49k.json")).toPandas()
    for i, text in enumerate(TEXTS):
        ids, at = ids_of("word_bpe_49k.json", text, 1), 0
        for row in rows[rows.doc_id == i * 7].sort_values("start").itertuples():
            assert (row.start, row.doc_tokens) == (at, len(ids))
            at += row.length
            assert row.ids_crc32 == zlib.crc32(ids[row.start : at].tobytes())
        assert at == len(ids)
    for _, group in rows.sort_values("offset").groupby("sequence_id"):
        assert group.length.sum() <= 2048
        assert group.offset.tolist() == [0, *group.length.cumsum()[:-1]]
    assert packing.packed_documents(docs.where("false"), tokenizer_path("word_bpe_49k.json")).count() == 0


def test_many_tiny_documents_fill_several_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 1000)
    pieces = spark.range(5000).selectExpr("id as doc_id", "0L as start", "1L as length")
    rows = packing.pack(pieces).toPandas()
    assert len(rows) == 5000 and rows.groupby("sequence_id").size().max() <= 2048
    assert rows.sequence_id.floordiv(1 << 32).nunique() == 5


def test_differencing_is_even_and_adds_sequences_when_full():
    lengths = np.random.default_rng(3).integers(1, 500, 700)
    sums = np.bincount(packing.difference(lengths, 64), lengths)
    assert len(sums) == 64 and sums.sum() == lengths.sum() and sums.max() - sums.min() < 0.01 * sums.mean()
    assert np.bincount(packing.deal(np.array([6, 6, 6]), 10), [6, 6, 6]).tolist() == [6, 6, 6]


def test_token_store_round_trip(spark, docs):
    for rows in (docs, docs.where("false")):
        folder = scratch_location(spark, "store")
        token_store.write_token_store(rows, folder, tokenizer_path("byte_bpe_50k.json"), 2)
        found = token_store.read_token_store(spark, folder).orderBy("doc_id").collect()
        assert len(found) == rows.count()
    folder_start = 0
    token_store.write_token_store(docs, folder := scratch_location(spark, "store"), tokenizer_path("byte_bpe_50k.json"), 2)
    for row, text in zip(token_store.read_token_store(spark, folder).orderBy("doc_id").collect(), TEXTS):
        ids = ids_of("byte_bpe_50k.json", text, 2)
        assert (row.start, row.n_tokens, bytes(row.ids)) == (folder_start, len(ids), ids.tobytes())
        folder_start += len(ids)


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark, docs):
    rows = simhash_dedup.near_duplicates(docs).collect()
    prints = {row.doc_id: row.fingerprint & (1 << 64) - 1 for row in rows}
    assert prints == {i * 7: plain_fingerprint(text) for i, text in enumerate(TEXTS)}
    groups = {row.doc_id: row.component_id for row in rows}
    assert groups[7] == groups[14] == groups[0] == 0 and groups[91] == 84
    assert simhash_dedup.near_duplicates(docs.where("false")).count() == 0


def test_fingerprint_links_miss_nothing(spark):
    random = np.random.default_rng(5)
    base = random.integers(0, 1 << 63, 40)
    values = sorted({int(x) ^ (1 << int(a)) ^ (1 << int(b)) for x in base for a, b in random.integers(0, 63, (12, 2))})
    prints = spark.createDataFrame(list(zip(values, range(len(values)))), "fingerprint long, node long")
    found = {tuple(sorted(pair)) for pair in simhash_dedup.fingerprint_links(prints).collect()}
    assert found == {(i, j) for i, x in enumerate(values) for j, y in enumerate(values[:]) if i < j and (x ^ y).bit_count() <= 2}


def test_postings_are_never_broadcast(spark):
    prints = spark.range(2000).selectExpr("xxhash64(id) as fingerprint", "id as node")
    plan = simhash_dedup.fingerprint_links(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_shards_are_even_and_gapless(spark):
    # A third of the rows repeat one text and another part is null.
    text = F.when(F.col("id") % 3 == 0, "same text").when(F.col("id") % 7 == 0, None).otherwise(
        F.repeat(F.lit("ä"), (F.col("id") % 50).cast("int")))
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit(1).alias("key"), F.lit(2).alias("shard"))
    rows = sharding.shard_documents(docs).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == rows.doc_id.nunique() == 6000 and len(sizes) == 24 and sizes.max() - sizes.min() <= 2 * 106
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in rows.groupby("shard").slot)
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    assert all(row.text_crc32 == zlib.crc32(texts[row.doc_id].encode()) for row in rows.head(500).itertuples())
    assert sharding.shard_documents(docs.where("false")).count() == 0
    assert sharding.shard_documents(docs.limit(1)).first().shard in range(24)


# Invented questions, one of them asked again with other names and numbers.
QUESTIONS = [
    (1, "If the trader Ann buys 12 kg of rice and Ann sells 5 kg to Bob then how much rice is left for her at noon"),
    (2, "The capital of the northern province was moved to the coast after the long winter war had ended"), (3, None), (4, "Too short"),
]


def test_reparameterised_questions_are_found(spark):
    bench = spark.createDataFrame(QUESTIONS, "item_id long, text string")
    asked = "Some words. If the trader {} buys {} miles of rice and {} sells 7 miles to Eve then how much rice is left for her at noon. More."
    docs = spark.createDataFrame([
        (1, asked.format("Tom", "31", "Tom")), (2, asked.format("Tom", "31", "Jim")), (3, QUESTIONS[1][1].upper()), (4, None),
        (5, "The capital of the northern province was moved but nothing else here is the same as in that text"), (6, "1 2 3 4 5 6 7"),
    ], "doc_id long, text string")
    found = {(row.doc_id, row.item_id) for row in decontamination.leaked_questions(docs, bench).collect()}
    assert found == {(1, 1), (3, 2)}
    assert decontamination.leaked_questions(docs, bench.where("false")).count() == 0
    assert decontamination.leaked_questions(docs.where("false"), bench).count() == 0


def test_numbers_change_freely_and_a_clash_costs_its_windows_only(spark):
    # An invented problem, asked again with numbers that become equal or differ, and with one name out of line.
    asked = ("If the trader {} buys {} boxes and then {} more boxes and loses {} boxes on the way how many boxes are left "
             "for the people of the small town who wait at the old market until {} comes back from the long way home")
    bench = spark.createDataFrame([(1, asked.format("Ann", 12, 5, 5, "Ann"))], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, asked.format("Ann", 4, 4, 4, "Ann")), (2, asked.format("Tom", 20, 3, 9, "Tom")), (3, asked.format("Tom", 12, 5, 5, "Jim")),
    ], "doc_id long, text string")
    found = {row.doc_id: row.coverage for row in decontamination.leaked_questions(docs, bench, 0.7).collect()}
    assert found[1] == found[2] == 1.0 and 0.7 <= found[3] < 1.0


def test_names_that_start_sentences_may_change(spark):
    # An invented problem about Tom, asked again about Jim.
    asked = ("{0} has 12 apples and buys 5 more at the market. {0} gives 3 of them to a friend. "
             "How many apples does he have now?")
    bench = spark.createDataFrame([(1, asked.format("Tom"))], "item_id long, text string")
    docs = spark.createDataFrame([(1, asked.format("Jim")), (2, asked.format("Tom")), (3, asked.format("Jim").lower())], "doc_id long, text string")
    found = {row.doc_id: row.coverage for row in decontamination.leaked_questions(docs, bench).collect()}
    assert found == {1: 1.0, 2: 1.0}


# Invented addresses and numbers, valid and not.
PRIVATE = [
    "Write to a.b+c@mail-1.example.com, or x@y", "é 10.0.0.255 and 1.2.3.256 and 1.2.3.4.5", "4111 1111 1111 1111 or 4111111111111112",
    "+1 (212) 555-0100. +12", "@" * 50 + "a" * 3000 + "@b.c" + ".d" * 3000, "9" * 9000, None, "", "😀 q@w.io 😀 00001.02.3.4",
]


def plain_spans(text):
    def luhn(found):
        digits = [int(c) for c in reversed(re.sub("[^0-9]", "", found))]
        return 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in found.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 8 <= len(re.sub("[^0-9]", "", found)) <= 15),
    }
    return {kind: [m.span() for m in re.finditer(p, text or "") if valid(m.group())] for kind, (p, valid) in kinds.items()}


def test_personal_data_matches_plain_patterns(spark):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(PRIVATE)], "doc_id long, text string, email string")
    for row in personal_data.personal_data(docs).collect():
        assert {kind: [tuple(s) for s in row[kind]] for kind in personal_data.PATTERNS} == plain_spans(PRIVATE[row.doc_id])
    masked = {row.doc_id: row.text for row in personal_data.mask_personal_data(docs).collect()}
    assert masked[0] == "Write to [email], or x@y" and masked[8] == "😀 [email] 😀 [ip]" and masked[6] is None and masked[7] == ""
    assert personal_data.personal_data(docs.where("false")).count() == 0


def test_contexts_reveal_unseen_identifiers(spark):
    # Invented numbers: valid cards after the same words as one that has no known form.
    cards = ["4111111111111111", "4012888888881881", "4222222222222220", "5555555555554444", "5105105105105100", "4000056655665556"]
    valid = [c for c in cards if plain_spans(c)["card"]]
    rows = [(i, f"please charge card number {c} today") for i, c in enumerate(valid)]
    rows += [(90, "please charge card number 77-001122 today"), (91, "the year 20240101 was long")]
    found = {row.doc_id: row.identifier for row in personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(valid) >= 5 and [tuple(s) for s in found[90]] == [(26, 35)]
    assert all(not spans for doc, spans in found.items() if doc != 90)


def test_whole_values_are_seeds_and_grouped_numbers_are_found(spark):
    # Invented phone numbers, cards and addresses; the last of each kind has no known form.
    rows = [(i, f"Please reach me at +1 (974) 555-{3420 + i} today") for i in range(12)]
    rows += [(20 + i, f"then write to <{name}@example.com> soon") for i, name in enumerate(["ann", "bob", "eve", "kim", "lee", "max"])]
    rows += [(90, "Please reach me at (974) 555-3436, or later"), (91, "then write to 55 10 20 30 soon"), (92, "it was at (974) 555-3436, once"),
             (93, "Please reach me at 974 555 9999 +1 (974) 555-3421")]
    found = {row.doc_id: [tuple(s) for s in row.identifier] for row in personal_data.personal_data(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[90] == [(19, 34)] and found[91] == [(14, 25)] and found[93] == [(19, 31)]
    assert all(not spans for doc, spans in found.items() if doc < 90)


def test_toxicity_learns_held_out_words(spark):
    random = np.random.default_rng(2)
    words = np.array([f"word{i}" for i in range(300)])
    rows = [(i, " ".join(random.choice(words, 30)) + (" you utter fool" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(1200)]
    docs = spark.createDataFrame([(i, text) for i, text, _ in rows] + [(5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 900], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in docs.withColumn("score", toxicity.toxicity_score(toxicity.train(docs, labels))).collect()}
    assert len(scores) == 1202 and 0 <= scores[5000] == scores[5001] < 0.5
    assert np.mean([(scores[i] >= 0.5) == bool(y) for i, _, y in rows if i >= 900]) > 0.98
    blank = toxicity.train(docs, labels.where("false"))
    assert docs.limit(3).withColumn("score", toxicity.toxicity_score(blank)).where("score = 0.5").count() == 3


def test_texts_with_very_many_matches_are_scanned_and_masked_whole(spark):
    """Made-up addresses; positions and masks far into a text, and across its parts."""
    pieces = [f"ü{i} host 10.{i % 250}.{i // 250}.7 or a{i}@x.org," for i in range(3000)]
    text = " ".join(pieces)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = personal_data.personal_data(docs).first()
    assert {kind: [tuple(s) for s in found[kind]] for kind in personal_data.PATTERNS} == plain_spans(text)
    masked = personal_data.mask_personal_data(docs).first().text
    assert masked == " ".join(f"ü{i} host [ip] or [email]," for i in range(3000))
