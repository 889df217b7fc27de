"""Judge URLs by rules, and where no rule fits by two character language models.

One model is fitted to the URLs that the rules accept, one to those they
reject.  Both are Markov models of variable order: the chance of a character
after two others is mixed with its chance after one and after none, the more
so the less a context says.  A URL is judged by the mean difference of the two
log-likelihoods per character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmflow.llm.texts import named
from crmflow.session import read_table

#: Verdict, host and start of the path.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"),
         ("block", "com", "/de/"))

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: URLs are spelt with 32 symbols, at the code points from "@": start, letters, digit, slash, dot, hyphen, other.
SYMBOLS = 32
SPELLING = (LOWER + "0/.-_", UPPER + "[\\]^_")
GRAMS = SYMBOLS**3


def host_of(url: Column) -> Column:
    """Lower-cased part between "://" and the next "/", "?" or "#"; empty without "://" or for null."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to "?" or "#"."""
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: tuple[tuple[str, str, str], ...]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits ``host`` and ``path``; both null if none does.

    A rule fits its host and all subdomains.  Of equally long rules the first
    in order of their text wins.
    """
    text = verdict = F.lit(None).cast("string")
    for action, host, path in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        text, verdict = F.when(fits, host + path).otherwise(text), F.when(fits, action).otherwise(verdict)
    return text, verdict


def grams_of(text: Column) -> Column:
    """Numbers of all three-symbol sequences of a text, after two start symbols."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), "[0-9]", "0"), r"[^a-z0/.-]", "_")
    symbols = F.transform(F.filter(F.split(F.concat(F.lit("@@"), F.translate(plain, *SPELLING)), ""), lambda c: c != ""),
                          lambda c: F.ascii(c) - 64)
    n = F.length(text)
    pairs = F.zip_with(F.slice(symbols, 1, n), F.slice(symbols, 2, n), lambda a, b: a * SYMBOLS + b)
    return F.zip_with(pairs, F.slice(symbols, 3, n), lambda ab, c: ab * SYMBOLS + c)


def log_ratios(known: DataFrame) -> list[float]:
    """For each three-symbol sequence, how much likelier its last symbol is among accepted URLs (log).

    ``known`` has ``accepted`` and ``grams``.  All rows count.  The table has
    ``GRAMS`` rows for each model, whatever the input's size.
    """
    counts = known.select("accepted", F.explode("grams").alias("gram")).groupBy("accepted", "gram").agg(F.count("*").alias("n"))
    every = known.sparkSession.range(2 * GRAMS).select((F.col("id") >= GRAMS).alias("accepted"), (F.col("id") % GRAMS).cast("int").alias("gram"))
    table = every.join(counts, ["accepted", "gram"], "left").select(
        "accepted", "gram", F.coalesce("n", F.lit(0)).alias("n3"), F.floor(F.col("gram") / SYMBOLS**2).alias("a"),
        F.floor(F.col("gram") / SYMBOLS % SYMBOLS).alias("b"), (F.col("gram") % SYMBOLS).alias("c"))

    def total(column: Column, *by: str) -> Column:
        return F.sum(column).over(Window.partitionBy("accepted", *by))

    table = table.withColumn("n2", total(F.col("n3"), "b", "c")).withColumn("n1", total(F.col("n3"), "c"))
    chance = F.lit(1 / SYMBOLS)
    for n, repeats, context in (("n1", SYMBOLS**2, ()), ("n2", SYMBOLS, ("b",)), ("n3", 1, ("a", "b"))):
        kinds = total((F.col(n) > 0).cast("long"), *context) / repeats  # different symbols seen after the context
        seen = total(F.col(n), *context) / repeats
        chance = F.when(seen > 0, (F.col(n) + kinds * chance) / (seen + kinds)).otherwise(chance)
    signed = F.when(F.col("accepted"), F.log(chance)).otherwise(-F.log(chance))
    ratios = table.select("gram", signed.alias("part")).groupBy("gram").agg(F.sum("part").alias("ratio"))
    return [r.ratio for r in ratios.orderBy("gram").collect()]


def mean_ratio(ratios: list[float], grams: str = "grams") -> Column:
    """Mean log ratio per character of a URL; 0 for an empty one."""
    model = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    total = F.aggregate(grams, F.lit(0.0), lambda sum_, gram: sum_ + F.get(model, gram))
    return F.when(F.size(grams) > 0, total / F.size(grams)).otherwise(0.0)


def cut_between(known: DataFrame) -> float:
    """The score that lies as many standard deviations below the accepted mean as above the rejected one.

    Without URLs of both kinds there is nothing to tell apart; then every URL passes.
    """
    stats = {r.accepted: r for r in known.groupBy("accepted").agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    if len(stats) < 2:
        return float("-inf")
    yes, no = stats[True], stats[False]
    spread = yes.spread + no.spread
    return (yes.mean * no.spread + no.mean * yes.spread) / spread if spread else (yes.mean + no.mean) / 2


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Judge the ``url`` of every row of ``pages``.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` ("allow" or
    "block") and ``score``, the mean log ratio.  A null URL, or one without
    "://", has an empty host and path and a score of 0.  Rows are never
    shuffled or merged, so repeated rows are judged alike.
    """
    url = named("url").cast("string")
    rule, verdict = fitting_rule(rules)
    parts = (pages.select(named("page_id").alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
             .select("*", rule.alias("rule"), verdict.alias("ruled"), grams_of(F.concat("host", "path")).alias("grams")))
    known = parts.filter("ruled is not null").withColumn("accepted", F.col("ruled") == "allow")
    scored = parts.withColumn("score", mean_ratio(log_ratios(known)))
    cut = cut_between(scored.filter("ruled is not null").select((F.col("ruled") == "allow").alias("accepted"), "score"))
    judged = F.coalesce("ruled", F.when(F.col("score") >= cut, "allow").otherwise("block"))
    return scored.select("page_id", "host", "path", "rule", judged.alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    return judge_urls(read_table(spark, tables_dir, "pages", ["page_id", "url"]))
