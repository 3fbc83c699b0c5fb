"""Filters URLs by rules and, where none fits, by how the URL is spelt.

Two character models are learnt, one from accepted and one from rejected
URLs.  Each gives a character's probability after the characters before it,
mixing contexts of up to four characters: the longer one counts more the more
often it was seen.  A URL is judged by the mean difference of its
log-probabilities, against a threshold set on URLs that the models haven't seen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetscope.llm.storage import written

CONTEXT = 4
SMOOTHING = 2.0  # how many observations the shorter context is worth
CHARACTERS = 256  # over which an unseen character is spread
HELD_OUT = 5  # one URL in so many sets the threshold


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule is a host and a path, such as ``example.com/en/``.  It fits the host
    and its subdomains, if the URL's path starts with the rule's.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _grams(urls: DataFrame, keep: list[str]) -> DataFrame:
    """Every character of a URL with the four before it; signs that stand for none fill up the start."""
    padded = F.concat(F.lit("\x02" * CONTEXT), F.col("url"), F.lit("\x03"))
    places = F.sequence(F.lit(1), F.char_length("url") + 1)
    return urls.select(*keep, F.explode(F.transform(places, lambda i: F.substring(padded, i, F.lit(CONTEXT + 1)))).alias("gram"))


@dataclass
class UrlModel:
    counts: DataFrame  # context, character, and how often they were seen in accepted and rejected URLs
    totals: DataFrame  # context, and how often any character followed
    threshold: float = 0.0


def _log_ratios(grams: DataFrame, model: UrlModel) -> DataFrame:
    """For each different gram, log P(character | accepted) - log P(character | rejected)."""
    orders = F.explode(F.sequence(F.lit(0), F.lit(CONTEXT))).alias("order")
    seen = grams.select("gram").distinct().select("gram", orders) \
        .withColumn("context", F.expr(f"substring(gram, {CONTEXT + 1} - order, order)")).withColumn("character", F.substring("gram", CONTEXT + 1, 1)) \
        .join(model.totals, "context", "left").join(model.counts, ["context", "character"], "left")
    number = lambda name: F.coalesce(name, F.lit(0)).cast("double").alias(name)
    levels = seen.groupBy("gram").agg(F.array_sort(F.collect_list(F.struct("order", *map(number, ("accepted", "rejected", "all_accepted", "all_rejected"))))).alias("levels"))
    mixed = lambda kind: F.aggregate("levels", F.lit(1 / CHARACTERS), lambda p, level:
                                     (level[kind] + p * SMOOTHING) / (level["all_" + kind] + SMOOTHING))
    return levels.select("gram", (F.log(mixed("accepted")) - F.log(mixed("rejected"))).alias("ratio"))


def score_urls(urls: DataFrame, model: UrlModel) -> DataFrame:
    """``url`` and ``score`` for each different URL: the mean log-ratio of its characters less the threshold."""
    grams = _grams(urls.select("url").where("url is not null").distinct(), ["url"])
    return grams.join(_log_ratios(grams, model), "gram").groupBy("url").agg((F.avg("ratio") - model.threshold).alias("score"))


def learn_urls(labelled: DataFrame) -> UrlModel:
    """Learns from all rows of ``url`` and ``accepted`` (boolean); nulls are left out, and each URL counts once.

    The threshold lies half way between the median scores of accepted and
    rejected URLs that were held out by their hash.  Without held-out URLs of both
    kinds it is 0.
    """
    known = labelled.select("url", "accepted").where("url is not null and accepted is not null").distinct()
    held_out = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    counted = [F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected")]
    grams = _grams(known.where(~held_out), ["accepted"]).groupBy("gram").agg(*counted)
    counts = grams.select("gram", F.explode(F.sequence(F.lit(0), F.lit(CONTEXT))).alias("order"), "accepted", "rejected") \
        .groupBy(F.expr(f"substring(gram, {CONTEXT + 1} - order, order)").alias("context"), F.substring("gram", CONTEXT + 1, 1).alias("character")) \
        .agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
    counts = written(counts, "url-characters")
    totals = written(counts.groupBy("context").agg(F.sum("accepted").alias("all_accepted"), F.sum("rejected").alias("all_rejected")), "url-contexts")
    model = UrlModel(counts, totals)
    tested = known.where(held_out)
    medians = {r["accepted"]: r["score"] for r in score_urls(tested, model).join(tested, "url").groupBy("accepted").agg(F.percentile_approx("score", 0.5).alias("score")).collect()}
    if len(medians) == 2:
        model.threshold = (medians[True] + medians[False]) / 2
    return model


def filter_urls(pages: DataFrame, rules: dict[str, str], page_id: str = "page_id", url: str = "url") -> DataFrame:
    """For each row ``page_id``, ``host``, ``path``, ``rule``, ``score`` and ``verdict``, ``allow`` or ``block``.

    ``rules`` maps rules to verdicts.  URLs that a rule decides also teach the
    character models, which decide the others by their whole spelling; a URL that is null or has no
    host is blocked unless a rule fits.
    """
    judged = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"), F.col(url).alias("_spelt")) \
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))[F.col("rule")] if rules else F.lit(None).cast("string")
    judged = judged.withColumns({"_spelt": F.when(F.col("host") != "", F.col("_spelt")), "_given": verdict})
    model = learn_urls(judged.select(F.col("_spelt").alias("url"), (F.col("_given") == "allow").alias("accepted")))
    scores = score_urls(judged.select(F.col("_spelt").alias("url")), model).withColumnRenamed("url", "_spelt")
    learnt = F.when(F.col("score") >= 0, "allow").otherwise("block")
    return judged.join(scores, "_spelt", "left").withColumn("verdict", F.coalesce("_given", learnt)).drop("_spelt", "_given")
