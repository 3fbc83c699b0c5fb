"""Analyses that set states, months and items side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetscope.functions.expressions import cents, from_cents, log_spending, utc_date
from budgetscope.operators import basket
from budgetscope.operators.lookups import collect_small
from budgetscope.operators.population import attach_weights
from budgetscope.plans.analysis import GROUP_KEYS, WelfareAnalysis


def inequality_by_item(a: WelfareAnalysis) -> DataFrame:
    """What each item adds to the Gini coefficient of the kept households' spending.

    An item adds much if it is bought mainly by those who spend most; one
    bought mainly by the poorer takes away.  Households that spend the same
    share the mean of their ranks.  The parts sum to the coefficient.
    """
    # Twice the mean rank is a whole number, which keeps the sums exact.
    equal = a.ranked.groupBy(*GROUP_KEYS, "nominal").agg((F.min("position") + F.max("position")).alias("_rank"))
    ranks = a.ranked.join(equal, [*GROUP_KEYS, "nominal"]).select(*GROUP_KEYS, "household_id", (F.col("_rank") - F.col("n") - 1).alias("_above"), "n")
    bought = a.tagged.where("household_id is not null").groupBy(*GROUP_KEYS, "household_id", "item_code", "group_name") \
        .agg(F.coalesce(F.sum(cents("amount")), F.lit(0)).alias("_cents"))
    items = bought.join(ranks, [*GROUP_KEYS, "household_id"]).groupBy(*GROUP_KEYS, "item_code", "group_name").agg(
        F.count(F.lit(1)).alias("households"), F.sum("_cents").alias("_cents"), F.first("n").alias("_n"),
        F.sum(F.col("_cents").cast("decimal(38,0)") * F.col("_above")).cast("double").alias("_weighted"))
    # One row for each item of a group.
    total = F.sum("_cents").over(Window.partitionBy(*GROUP_KEYS))
    positive = lambda part: F.when(total > 0, part)
    return items.select(*GROUP_KEYS, "item_code", "group_name", "households", from_cents("_cents").alias("amount"),
                        positive(F.col("_cents") / total).alias("share"), positive(F.col("_weighted") / (F.col("_n") * total)).alias("gini_part"))


def poverty_at_national_line(states: WelfareAnalysis, weights: DataFrame) -> DataFrame:
    """Poverty of each state's population at the line of all states together.

    ``states`` covers every state.  Outliers, too, are those of the whole country.
    """
    households = states.households.select("basket", F.lit(0).alias("region"), F.col("region").alias("state"), "household_id", "nominal", "real", "log_real")
    country = WelfareAnalysis.from_households(households, None, states.config)
    rows = attach_weights(country.kept, weights).join(F.broadcast(country.lines.select("basket", "line")), "basket")
    states.hold(country)
    poor = F.col("real") <= F.col("line")
    people = lambda who: F.coalesce(F.sum(F.when(who, F.col("weight"))), F.lit(0.0))
    sums = rows.groupBy(F.col("state").alias("region"), "basket", "line").agg(
        F.count(F.lit(1)).alias("households"), F.count_if(poor).alias("poor"),
        people(F.lit(True)).alias("population"), people(poor).alias("poor_population"))
    return sums.withColumns({"headcount_pct": F.try_divide(F.lit(100.0) * F.col("poor_population"), F.col("population")),
                             "share_of_poor": F.try_divide("poor_population", F.sum("poor_population").over(Window.partitionBy("basket")))})


def poverty_line_revisions(a: WelfareAnalysis) -> DataFrame:
    """The line as of the end of each month in which records arrived, and how far it is from the final one.

    The records of ``a``, which covers one state, must say when they were received.
    Records are summed once by household and month; each month's analysis adds
    up the sums so far.
    """
    month = F.trunc(utc_date("received_at"), "month")
    received = basket.region_records(a.records, a.config.region).select("household_id", "item_code", "amount", month.alias("month"))
    tagged = basket.tag_baskets(basket.classify(received, a.prefixes), a.codes)
    sums = tagged.groupBy("basket", "household_id", "month").agg(F.count(F.lit(1)).alias("records"), F.coalesce(F.sum(cents("amount")), F.lit(0)).alias("cents"))
    sums = a.keep(sums)
    months = sorted(r["month"] for r in collect_small(sums.select("month").distinct()))
    numbered = F.array(*(F.lit(m) for m in months)).cast("array<date>")

    # Months take the place of regions: each is analysed by itself.
    so_far = F.explode(F.filter(F.sequence(F.lit(1), F.lit(max(1, len(months)))), lambda i: numbered[i - 1] >= F.col("first"))).alias("region")
    parts = sums.where("household_id is not null").groupBy("basket", "household_id") \
        .agg(F.min("month").alias("first"), F.collect_list(F.struct("month", "cents")).alias("parts"))
    until = F.aggregate(F.filter("parts", lambda p: p["month"] <= numbered[F.col("region") - 1]), F.lit(0).cast("bigint"), lambda s, p: s + p["cents"])
    nominal = from_cents("nominal_cents")
    households = parts.select("basket", "household_id", "parts", so_far).select("basket", "region", "household_id", until.alias("nominal_cents")) \
        .withColumns({"nominal": nominal, "real": nominal / F.lit(float(a.config.deflator))}).withColumn("log_real", log_spending("real"))
    counts = sums.groupBy("basket", F.col("month").alias("first")).agg(F.sum("records").alias("records")) \
        .select("basket", "records", so_far).groupBy("region", "basket").agg(F.sum("records").alias("records"))

    each = WelfareAnalysis.from_households(a.keep(households), counts, a.config)
    final = each.lines.where(F.col("region") == len(months)).select("basket", F.col("line").alias("final_line"))
    rows = each.household_counts.join(counts, GROUP_KEYS).join(each.lines.select(*GROUP_KEYS, "line"), GROUP_KEYS).join(final, "basket", "left")
    a.hold(each)
    return rows.select(numbered[F.col("region") - 1].alias("month"), "basket", "records", "households", "kept", "line", "final_line",
                       F.try_divide("line", "final_line").alias("ratio_to_final"))
