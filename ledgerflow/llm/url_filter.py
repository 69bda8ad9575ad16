"""Judging web addresses by written rules, and by what the rules' own matches look like.

A rule allows or blocks a host with all its subdomains, from a path on.  Where no
rule fits, a logistic regression decides.  It sees hashed character n-grams of
host and path, and learns from the addresses that the rules have decided.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.sampling import hashed_sample
from ledgerflow.llm.storage import materialise
from ledgerflow.sources.tables import read_table

# Different addresses to learn from, at most (about).
TRAINING_URLS = 20_000
GRAMS = (2, 3, 4)
FEATURES = 1 << 18
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = F.col("host")
        return ((host == self.host) | host.endswith(f".{self.host}")) & F.col("path").startswith(self.path)


WEB_RULES = (
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))


def _choose(rules: tuple[Rule, ...], field: str) -> Column:
    """That field of the longest rule that fits, or null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule.name), len(rule.host))):
        chosen = F.when(rule.fits(), getattr(rule, field)).otherwise(chosen)
    return chosen


def with_features(urls: DataFrame) -> DataFrame:
    """Add ``features``, the hashed n-grams of characters in ``host`` and ``path``."""
    named = lambda part: lambda gram: F.concat(F.lit(part), gram)
    grams = []
    for part, text in {"host": F.concat(F.lit("."), "host"), "path": F.col("path")}.items():
        urls = urls.withColumn("letters", F.split(text, ""))
        for n in GRAMS:
            urls = NGram(n=n, inputCol="letters", outputCol=f"{part}_{n}").transform(urls)
            grams.append(F.transform(f"{part}_{n}", named(part)))
    urls = urls.withColumn("grams", F.concat(*grams))
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(urls)
    return hashed.drop("letters", "grams", *(f"{part}_{n}" for part in ("host", "path") for n in GRAMS))


def judge_urls(
    rows: DataFrame, rules: tuple[Rule, ...] = WEB_RULES, url_col: str = "url", limit: int = TRAINING_URLS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to every row.

    The longest rule that fits decides, of equally long ones that with the
    longer host; ``rule`` names it.  Elsewhere ``rule`` is null and the model
    decides.  It learns from about ``limit`` different addresses with a rule,
    chosen by a hash; if these have one verdict only, it gives that one, and
    ``allow`` if there are none.  Nulls and texts without ``://`` have an empty
    host and path and are judged like any other.  Columns of the new names are
    replaced.  Rules become one expression: use some hundred at most.
    """
    part = lambda group: F.coalesce(F.regexp_extract(url_col, _PARTS, group), F.lit(""))
    kept = [c for c in rows.columns if c not in ("host", "path", "rule", "verdict")]
    urls = rows.select(
        F.struct(*kept).alias("row"), F.translate(part(1), UPPER, LOWER).alias("host"), part(2).alias("path")).withColumns(
        {"rule": _choose(rules, "name"), "verdict": _choose(rules, "verdict")})

    known = materialise(urls.where("rule is not null").select("host", "path", "verdict").distinct(), "known-urls")
    verdicts = [row.verdict for row in known.select("verdict").distinct().limit(2).collect()]
    if len(verdicts) < 2:
        otherwise = F.lit(verdicts[0] if verdicts else "allow")
    else:
        # In one ordered partition, sums and so the weights are the same at every run.
        chosen = hashed_sample(known.withColumn("url", F.concat("host", "path")), "url", limit).repartition(1)
        label = (F.col("verdict") == "block").cast("double").alias("label")
        learnt = with_features(chosen.sortWithinPartitions("host", "path").select("host", "path", label))
        model = LogisticRegression(regParam=1e-3, maxIter=50, standardization=False).fit(learnt)
        urls = model.transform(with_features(urls))
        otherwise = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return urls.select("row.*", "host", "path", "rule", F.coalesce("verdict", otherwise).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page's address is allowed, and by which rule."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url")).drop("url")
