"""URL filter: explicit rules first, a character language model for the rest.

The urls that rules judge teach two Markov models, one of accepted and one of
rejected urls.  Every other url is judged by the difference of its
log-likelihoods under the two, divided by its length, against a threshold
calibrated on the rule-judged urls.  Everything runs as DataFrame operations:
each url's character n-grams are counted once, and the models of lower order
are sums of the counts of the highest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plancast.llm.storage import written

#: Characters of context in the highest-order model.
ORDER = 4
#: Weight of the next lower order, in observations.
SMOOTHING = 2.0
#: Probability of any character before anything is observed.
FLOOR = 1 / 256
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A host and the start of a path, such as ``example.org/docs/``, to allow or block."""

    rule: str
    allow: bool


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of a url; both empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits the url, or null."""
    found = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.rule)):
        name, _, start = r.rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(r.rule)).otherwise(found)
    return found


def grams(df: DataFrame, text: str) -> DataFrame:
    """One row per character of column ``text``: the character after its ORDER predecessors.

    One pass over a text gives all its n-grams; the text itself is not carried along.
    """
    padded = F.concat(F.lit("\u0002" * ORDER), text)
    every = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{ORDER + 1}}}))."), F.lit(1))
    return df.select(*[c for c in df.columns if c != text], F.explode(every).alias("gram"))


def log_ratios(counts: DataFrame) -> DataFrame:
    """For each n-gram the log of its last character's probability among accepted over rejected urls.

    ``counts`` has every ``gram`` once, with its numbers ``yes`` and ``no``.
    The probability given k characters is smoothed with that given k - 1.
    """
    sums = [F.sum(c).alias(c) for c in ("yes", "no")]
    smaller = None
    for k in range(ORDER + 1):
        tail = F.substring("gram", ORDER - k + 1, k + 1)
        own = counts.groupBy(tail.alias("tail")).agg(*sums) if k < ORDER else counts.withColumnRenamed("gram", "tail")
        context = own.groupBy(F.substring("tail", 1, k).alias("context")).agg(
            F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no")
        )
        own = own.withColumn("context", F.substring("tail", 1, k)).join(context, "context")
        if smaller is None:
            own = own.withColumns({"low_yes": F.lit(FLOOR), "low_no": F.lit(FLOOR)})
        else:
            own = own.withColumn("shorter", F.substring("tail", 2, k)).join(
                smaller.select(F.col("tail").alias("shorter"), F.col("p_yes").alias("low_yes"), F.col("p_no").alias("low_no")), "shorter"
            )
        smaller = own.select("tail", *[
            ((F.col(c) + SMOOTHING * F.col(f"low_{c}")) / (F.col(f"all_{c}") + SMOOTHING)).alias(f"p_{c}") for c in ("yes", "no")
        ])
    return smaller.select(F.col("tail").alias("gram"), F.log(F.col("p_yes") / F.col("p_no")).alias("ratio"))


def threshold(scored: DataFrame) -> float:
    """The score that best parts accepted from rejected urls, both classes weighing the same.

    Scores are counted in at most 2,001 bins, so one row per bin is all that meets.
    """
    bins = scored.where(F.col("allow").isNotNull()).groupBy(
        F.round(F.greatest(F.least("score", F.lit(10.0)), F.lit(-10.0)), 2).alias("bin")
    ).agg(F.count_if("allow").alias("yes"), F.count_if(~F.col("allow")).alias("no")).collect()
    yes, no = sum(b["yes"] for b in bins), sum(b["no"] for b in bins)
    if not yes or not no:
        return 0.0
    best, at, below_yes, below_no, last = -1.0, 0.0, 0, 0, None
    for b in sorted(bins, key=lambda b: b["bin"]):
        gain = (yes - below_yes) / yes + below_no / no
        if gain > best:
            best, at = gain, b["bin"] if last is None else (b["bin"] + last) / 2
        below_yes, below_no, last = below_yes + b["yes"], below_no + b["no"], b["bin"]
    return at


def judge(df: DataFrame, rules: list[UrlRule], url: str = "url") -> DataFrame:
    """``df`` with columns host, path, rule, score and verdict (allow or block).

    A url that a rule fits gets the longest such rule's verdict, any other the
    language model's: allow from the threshold on.  A null or empty url has
    score 0.  Without accepted or without rejected urls to learn from, the
    threshold is 0.  Repeated rows are kept, other columns pass through, and old
    columns with the new names are replaced.
    """
    host, path = host_and_path(F.col(url))
    allowed = F.create_map(*[F.lit(x) for r in rules for x in (r.rule, r.allow)]) if rules else F.create_map().cast("map<string,boolean>")
    known = df.withColumns({"host": host, "path": path})
    known = known.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    text = F.coalesce(F.col(url), F.lit(""))
    texts = written(
        known.groupBy(text.alias("text")).agg(F.count("*").alias("n"), F.first(allowed[F.col("rule")]).alias("allow")), "urls"
    )
    counts = written(
        grams(texts, "text").groupBy("gram").agg(
            F.sum(F.when(F.col("allow"), F.col("n")).otherwise(0)).alias("yes"),
            F.sum(F.when(~F.col("allow"), F.col("n")).otherwise(0)).alias("no"),
        ), "url-grams")
    parts = grams(texts.select("text", F.xxhash64("text").alias("id")), "text")
    means = parts.join(log_ratios(counts), "gram").groupBy("id").agg(F.avg("ratio").alias("score"))
    scored = written(
        texts.withColumn("id", F.xxhash64("text")).join(means, "id", "left")
        .select(F.col("text").alias("_text"), "allow", F.coalesce("score", F.lit(0.0)).alias("score")), "url-scores")
    verdict = F.coalesce(allowed[F.col("rule")], F.col("score") >= threshold(scored))
    kept = [c for c in known.columns if c.lower() != "score"]
    return (
        known.select(*kept, text.alias("_url")).join(scored.drop("allow"), F.col("_url") == F.col("_text"), "left")
        .withColumn("verdict", F.when(verdict, "allow").otherwise("block"))
        .select(*[c for c in kept if c.lower() != "verdict"], "score", "verdict")
    )
