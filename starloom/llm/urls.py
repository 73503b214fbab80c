"""Allow or block web pages by their URL: stated rules first, then rules mined from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import runtime

ALLOW, BLOCK = "allow", "block"
#: Rules of the crawl: host, then the beginning of the path.
RULES = (("org/", ALLOW), ("example.org/es/", BLOCK), ("example.org/en/1", BLOCK), ("com/fr/", ALLOW), ("com/de/", BLOCK))
#: Shares of the labelled pages that a mined combination must occur in, and that must agree with it.
SUPPORT, CONFIDENCE = 0.01, 0.8


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def stated_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits ``host`` (or a domain above it) and the start of ``path``, with its verdict."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(url: str) -> Column:
    """The distinct words of a URL: those of the host, and those of the rest marked with a slash."""
    host = F.regexp_extract_all("host", F.lit(r"[^.:@]+"), F.lit(0))
    rest = F.regexp_extract_all(F.lower(F.substring_index(F.coalesce(F.col(url), F.lit("")), "://", -1)),
                                F.lit(r"(?<=[/?#&=._-])[a-z]+"), F.lit(0))
    rest = F.filter(F.transform(rest, lambda w: F.concat(F.lit("/"), w)), lambda w: ~F.array_contains(host, F.substring(w, 2, 1 << 20)))
    return F.array_sort(F.array_distinct(F.concat(host, rest)))


def merge_tokens(parsed: DataFrame, labelled: int) -> DataFrame:
    """Replace each set of ``tokens`` in ``parsed`` by ``units``, where tokens that occur on the same labelled
    pages (those with a ``verdict``, ``labelled`` in number) are one unit, named after the first of them.

    Such tokens foretell the same, and each would double the number of combinations. Tokens too rare for a rule are
    left out, so that the units are few."""
    sets = parsed.groupBy("tokens").agg(F.count("verdict").alias("pages"))
    words = sets.withColumn("token", F.explode("tokens"))
    # Equal sums over all distinct sets that hold a token stand for equal sets of pages.
    where = [F.bit_xor(F.xxhash64(F.lit(seed), "tokens")).alias(f"where{seed}") for seed in (0, 1)]
    units = (words.where("pages > 0").groupBy("token").agg(F.sum("pages").alias("n"), *where)
             .where(F.col("n") >= SUPPORT * labelled).groupBy("n", "where0", "where1")
             .agg(F.min("token").alias("unit"), F.collect_list("token").alias("same"))
             .select("unit", F.explode("same").alias("token")))
    return words.join(units, "token").groupBy("tokens").agg(F.array_sort(F.collect_set("unit")).alias("units"))


def mine_rules(labelled: DataFrame) -> DataFrame:
    """Combinations of units that foretell a verdict, from ``labelled`` (``units``, ``verdict``).

    FP-growth finds the frequent combinations of units and verdict. Returns ``antecedent``, ``verdict``,
    ``confidence``, ``support`` and ``posted``: the combination's rarest unit, under which the index lists it."""
    mark = F.concat(F.lit("."), F.col("verdict"))  # no token holds a dot
    model = FPGrowth(minSupport=SUPPORT, minConfidence=CONFIDENCE, itemsCol="items").fit(
        labelled.select(F.concat("units", F.array(mark)).alias("items")))
    rules = model.associationRules.where(F.col("consequent")[0].startswith(".")).select(
        "antecedent", F.substring(F.col("consequent")[0], 2, 99).alias("verdict"), "confidence", "support")
    frequency = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("unit"), "freq")
    return (rules.withColumn("unit", F.explode("antecedent")).join(frequency, "unit")
            .groupBy("antecedent", "verdict", "confidence", "support")
            .agg(F.min_by("unit", F.struct("freq", "unit")).alias("posted")))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Give every row of ``pages`` (``page_id``, ``url``) a verdict.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest stated rule that fits, else NULL), ``verdict``
    and ``confidence`` (of the mined rule that decided, else NULL). A stated rule decides where one fits. Those
    pages serve as labels, from which token combinations are mined; the most confident one that a page's URL
    holds decides the other pages. Tokens that labelled pages only hold together count as one, so any of them
    stands for all. Where no combination fits, as for NULL URLs, the commoner label decides, or ``allow``
    without any labels. Each distinct set of tokens is matched once, however many pages share it."""
    parsed = (pages.select("page_id", "url").withColumns({"host": host_of("url"), "path": path_of("url")})
              .withColumn("stated", stated_rule(rules)).withColumn("tokens", url_tokens("url"))
              .select("page_id", "host", "path", "stated.rule", "stated.verdict", "tokens"))
    parsed = runtime.materialize(parsed, "urls")
    labelled = parsed.where("verdict is not null")
    counts = {r["verdict"]: r["count"] for r in labelled.groupBy("verdict").count().collect()}
    common = BLOCK if counts.get(BLOCK, 0) > counts.get(ALLOW, 0) else ALLOW
    if not counts:
        return parsed.select("page_id", "host", "path", "rule", F.lit(common).alias("verdict"), F.lit(None).cast("double").alias("confidence"))

    merged = runtime.materialize(merge_tokens(parsed, sum(counts.values())), "units")
    mined = runtime.materialize(mine_rules(labelled.join(merged, "tokens", "left").select(
        "verdict", F.coalesce("units", F.array().cast("array<string>")).alias("units"))), "rules")
    best = F.max_by(F.struct(F.col("verdict").alias("mined"), "confidence"),
                    F.struct("confidence", "support", F.size("antecedent"), "antecedent"))
    matched = (merged.withColumn("posted", F.explode("units")).join(mined, "posted")
               .where(F.size(F.array_except("antecedent", "units")) == 0)
               .groupBy(F.col("tokens").alias("set")).agg(best.alias("best")))
    return parsed.join(matched, F.col("verdict").isNull() & (F.col("tokens") == F.col("set")), "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "best.mined", F.lit(common)).alias("verdict"),
        "best.confidence")


def judge_urls_job(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every crawled page."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"))
