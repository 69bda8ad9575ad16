"""Finding personal data by fixed patterns and by the contexts those matches induce.

E-mail and IP addresses, card and phone numbers are matched by patterns and
checks.  They also serve as seeds: the two words before a seed form a lexical
pattern, and patterns and the instances that occur after them form a graph.
Scores pass along it for a few rounds: a pattern is as good as the share of its
distinct instances that are known, an instance as its best pattern.  Numbers with a
high score are reported as identifiers, whatever their form.

Everything is built-in column functions; texts are read once and only spans and
contexts move between tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.storage import materialise
from ledgerflow.sources.tables import read_table

# Possessive loops keep the matcher from recursing on very long runs, and a match starts only where
# a run does or the last match ended, so that such runs are read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Neighbouring groups of digits are one number; any other word with a digit stands alone.
_GROUP = r"[+(]?+[0-9][0-9()./-]*+"
CANDIDATE = (
    rf"(?<!\S)(?:{_GROUP}(?!\S)(?:\x20{_GROUP}(?!\S))*+(?:\x20{_GROUP}[^\sA-Za-z0-9]*+(?!\S))?+|[^\s0-9]*+[0-9]\S*+)")
# Stands for each character of a known value while candidates are sought.
COVER = "\ufffc"
IDENTIFIER = "identifier"
LEAST_DIGITS = 6
LEAST_INSTANCES = 5
LEAST_SCORE = 0.8
ROUNDS = 3
_SPAN = "struct<start:int,end:int,found:string,before:string>"
# Array items that are put together at a time, and characters of a text's parts.
GROUP, PART = 256, 4096


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    size = F.length(digits)

    def add(total: Column, place: Column) -> Column:
        digit = digits.substr(size - place, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(place % 2 == 0, digit).otherwise(twice - F.when(twice > 9, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = _digits(found)
    if kind == "ip":
        return found.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def running(items: Column, kind: str, step: Callable[[Column, Column], Column]) -> Column:
    """The structs of type ``kind`` that ``step`` makes of each item and the ``end`` of the struct before it.

    Arrays are copied when they grow, so they grow in groups: the work stays
    near to proportional even with very many items.
    """
    last_end = lambda found: F.coalesce(F.try_element_at(found, F.lit(-1))["end"], F.lit(0))
    none = lambda of: F.array().cast(of)

    def fold(items: Column) -> Column:
        def add_group(done: Column, start: Column) -> Column:
            before = last_end(F.coalesce(F.try_element_at(done, F.lit(-1)), none(f"array<{kind}>")))
            add = lambda found, item: F.concat(found, F.array(step(F.greatest(before, last_end(found)), item)))
            return F.concat(done, F.array(F.aggregate(F.slice(items, start, GROUP), none(f"array<{kind}>"), add)))

        starts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(GROUP))).otherwise(none("array<int>"))
        return F.flatten(F.aggregate(starts, none(f"array<array<{kind}>>"), add_group))

    # As the variable of a function, the items are made once and not for each group.
    return F.transform(F.array(items), fold)[0]


def _steps(text: Column, pattern: str) -> Column:
    """The text cut at each match: the ``gap`` before it and what was ``found``, null after the last one."""
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))


def matches(text: Column, pattern: str) -> Column:
    """All leftmost matches with their code points and the text just before them.

    The pieces between matches give the positions, as they come from the same
    scan of the text.
    """
    def place(at: Column, step: Column) -> Column:
        start = at + F.length(step["gap"])
        return F.struct(start.alias("start"), (start + F.length(step["found"])).alias("end"), step["found"].alias("found"),
                        F.right(step["gap"], F.lit(80)).alias("before"))

    return F.filter(running(_steps(text, pattern), _SPAN, place), lambda span: span["found"].isNotNull())


def _may_hold(kind: str, text: Column) -> Column:
    """Whether the text has a kind's mark; others are not scanned for it."""
    marks = {"email": text.contains("@"), "phone": text.contains("+"), "ip": text.rlike("[0-9]"), "card": text.rlike("[0-9]{2}|[0-9][ -][0-9]")}
    return marks[kind]


def find_spans(text: Column) -> dict[str, Column]:
    """The valid matches of each kind in a text."""
    return {
        kind: F.when(_may_hold(kind, text), F.filter(matches(text, pattern), lambda span: _valid(kind, span["found"]))).otherwise(
            F.array().cast(f"array<{_SPAN}>"))
        for kind, pattern in PATTERNS.items()}


def _context(before: Column) -> Column:
    """The two words before a value, which may follow a bracket or quote."""
    return F.lower(F.regexp_extract(before, r"(\S+\s+\S+)\s+[^\s\w]*$", 1)).alias("context")


def _covered(rows: DataFrame) -> DataFrame:
    """Cover the valid matches of all kinds in ``text``, so that no candidate runs into one."""
    def cover(kind: str) -> Callable[[Column], Column]:
        def one(step: Column) -> Column:
            found = F.coalesce(step["found"], F.lit(""))
            return F.concat(step["gap"], F.when(_valid(kind, found), F.repeat(F.lit(COVER), F.length(found))).otherwise(found))
        return one

    text = F.col("text")
    for kind, pattern in PATTERNS.items():
        covered = F.array_join(F.transform(_steps(text, pattern), cover(kind)), "")
        rows = rows.withColumn("text", F.when(F.size(kind) > 0, covered).otherwise(text))
    return rows


def discover(mentions: DataFrame) -> DataFrame:
    """Instances that contexts reveal: ``instance`` for each unknown one with a high score.

    ``mentions`` has ``context``, ``instance`` and ``known``.  Each round joins
    aggregated edges only, so a frequent context costs no more than its
    distinct instances.
    """
    edges = materialise(
        mentions.where("context != ''").groupBy("context", "instance").agg(F.max("known").alias("known")), "context-graph")
    scores = edges.groupBy("instance").agg(F.max("known").cast("double").alias("score"))
    for _ in range(ROUNDS):
        patterns = edges.join(scores, "instance").groupBy("context").agg(
            F.avg("score").alias("trust"), F.sum("score").alias("support")
        ).where((F.col("support") >= LEAST_INSTANCES) & (F.col("trust") >= LEAST_SCORE))
        scores = edges.join(patterns, "context", "left").groupBy("instance").agg(
            F.greatest(F.max("known").cast("double"), F.coalesce(F.max("trust"), F.lit(0.0))).alias("score"))
        scores = materialise(scores, "context-scores")
    known = edges.groupBy("instance").agg(F.max("known").alias("known"))
    return scores.join(known, "instance").where((F.col("known") == 0) & (F.col("score") >= LEAST_SCORE)).select("instance")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and the spans found in every row of ``docs``.

    There is an array of ``start``, ``end`` (code points, end exclusive) for
    each of ``email``, ``ip``, ``card`` and ``phone``, and one for
    ``identifier``: numbers of six or more digits, also in groups, that share their context
    with at least five known values and overlap none.  A null text counts as
    empty; repeated rows each get their spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    rows = _covered(rows.withColumns(find_spans(F.col("text")))).withColumn(
        IDENTIFIER, F.when(F.col("text").rlike("[0-9]"), matches(F.col("text"), CANDIDATE)))
    rows = materialise(rows.drop("text"), "personal-data")

    def seeds(kind: str) -> Column:
        value = F.lower if kind == "email" else _digits
        return F.transform(kind, lambda s: F.struct(_context(s["before"]), value(s["found"]).alias("instance")))

    seen = rows.select(F.explode(F.concat(*map(seeds, PATTERNS))).alias("seed")).select("seed.*", F.lit(1).alias("known"))
    candidates = rows.select("doc_id", "text_key", F.explode(IDENTIFIER).alias("span")).where(
        ~F.contains("span.found", F.lit(COVER))).select(
        "doc_id", "text_key", "span.start", "span.end", _digits(F.col("span.found")).alias("instance"), _context(F.col("span.before"))
    ).where(F.length("instance") >= LEAST_DIGITS)
    mentions = seen.unionByName(candidates.select("context", "instance", F.lit(0).alias("known")))
    found = candidates.join(discover(mentions), "instance").distinct().groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias(IDENTIFIER))
    bare = lambda kind: F.transform(kind, lambda s: F.struct(s["start"], s["end"])).alias(kind)
    spans = rows.select("doc_id", "text_key", *(bare(kind) for kind in PATTERNS))
    return spans.join(found, ["doc_id", "text_key"], "left").withColumn(
        IDENTIFIER, F.coalesce(IDENTIFIER, F.array().cast("array<struct<start:int,end:int>>")))


def _listed(*kinds: str) -> Column:
    named = lambda kind: F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
    return F.array_join(F.concat(*map(named, kinds)), ",")


def _between(parts: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end`` of a text in parts, without reading it from its beginning."""
    first = F.floor(start / PART).cast("int")
    near = F.array_join(F.slice(parts, first + 1, F.floor(end / PART).cast("int") - first + 1), "")
    return near.substr(start - first * PART + 1, end - start)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets, such as ``[email]``.

    Overlapping spans become one mask, named by the one that starts first.
    Other columns, null texts and texts without personal data stay as they are.
    """
    spans = personal_data(docs).dropDuplicates(["doc_id", "text_key"])
    kinds = [*PATTERNS, IDENTIFIER]
    tagged = F.array_sort(F.concat(*(
        F.transform(kind, lambda s: F.struct(s["start"], s["end"], F.lit(kind).alias("kind"))) for kind in kinds)))
    spans = spans.select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), tagged.alias("_spans")).where(F.size("_spans") > 0)
    text = F.col("text")

    def mark(at: Column, span: Column) -> Column:
        return F.struct(at.alias("start"), F.greatest(at, span["end"]).alias("end"),
                        F.when(span["start"] >= at, span["start"]).alias("until"), span["kind"].alias("kind"))

    marks = running(F.col("_spans"), "struct<start:int,end:int,until:int,kind:string>", mark)
    cut = lambda start, end: _between(F.col("_parts"), start, end)
    pieces = F.transform("_marks", lambda m: F.when(m["until"].isNull(), "").otherwise(
        F.concat(cut(m["start"], m["until"]), F.lit("["), m["kind"], F.lit("]"))))
    rest = cut(F.element_at("_marks", -1)["end"], F.length(text))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_key"))
    parts = F.when(F.col("_spans").isNotNull(), F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0)))
    found = docs.join(spans, same, "left").withColumns({"_parts": parts, "_marks": marks})
    return found.withColumn("text", F.when(F.col("_spans").isNull(), text).otherwise(
        F.concat(F.array_join(pieces, ""), rest))).select(*docs.columns)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    base = _listed(*PATTERNS)
    return personal_data(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *(F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(base.cast("binary"), 256).alias("base_sha256"), _listed(*PATTERNS, IDENTIFIER).alias("spans"))
