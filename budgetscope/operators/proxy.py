"""A proxy-means test: who is poor, judged from budget shares alone.

Targeting programmes rarely observe a household's full spending, but the
composition of what it buys (the share going to food, housing, transport,
...) is cheap to survey and strongly tied to welfare.  The model here is a
logistic regression of the poverty flag (real spending at or under the
line, refined basket) on the household's group budget shares, fitted with
Spark ML, which aggregates gradients across partitions, so the household
table is never gathered in one place.

Households are split into folds by a hash of their key; one fold is held
out for evaluation, so the split is the same in every run and after any
task is retried.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetscope.operators.distribution import global_positions
from budgetscope.operators.lookups import collect_small

# Households are split into this many folds; fold 0 is held out.
FOLDS = 5
# Ridge penalty: the shares sum to one, so without it the coefficients are
# not identified next to the intercept.
REGULARIZATION = 1e-3
MAX_ITERATIONS = 100


def share_features(kept_refined: DataFrame, line: DataFrame, groups: list[str]) -> DataFrame:
    """One row per kept household: region, household_id, fold, poor flag and
    the share of each group in its nominal spending (0 for groups it did not
    buy, and all 0 when its spending is not positive)."""
    joined = kept_refined.join(F.broadcast(line.select("region", "line")), "region")
    total = F.col("nominal_cents").cast("double")
    shares = [F.when(total > 0, F.coalesce(F.try_element_at(F.col("groups"), F.lit(g)),
                                           F.lit(0)).cast("double") / total)
              .otherwise(F.lit(0.0)).alias(f"share_{i}") for i, g in enumerate(groups)]
    fold = F.pmod(F.xxhash64("region", "household_id", F.lit(29)), F.lit(FOLDS))
    return joined.select(
        "region", "household_id",
        F.when(fold == 0, F.lit("test")).otherwise(F.lit("train")).alias("fold"),
        (F.col("real") <= F.col("line")).alias("poor"), *shares)


def fit_and_score(features: DataFrame, groups: list[str]) -> tuple[DataFrame, DataFrame]:
    """Fit on the training fold; return (scored households, weights).

    Scored households: region, household_id, fold, poor, probability,
    predicted.  Weights: one row per group share (coefficient) and one for
    the intercept.
    """
    cols = [f"share_{i}" for i in range(len(groups))]
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(features) \
        .withColumn("label", F.col("poor").cast("double")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    model = LogisticRegression(regParam=REGULARIZATION, maxIter=MAX_ITERATIONS,
                               standardization=True) \
        .fit(assembled.where(F.col("fold") == "train"))
    scored = model.transform(assembled).select(
        "region", "household_id", "fold", "poor",
        vector_to_array("probability")[1].alias("probability"),
        (F.col("prediction") == 1.0).alias("predicted"))
    spark = features.sparkSession
    coefficients = model.coefficients.toArray().tolist()
    weights = spark.createDataFrame(
        [(g, float(c)) for g, c in zip(groups, coefficients)]
        + [("(intercept)", float(model.intercept))], "term string, coefficient double")
    return scored, weights


def quality(scored: DataFrame) -> DataFrame:
    """Per fold: households, poor share, accuracy, precision, recall and the
    area under the ROC curve.

    The AUC is the Mann-Whitney statistic: the ranks of the poor among all
    households by predicted probability, equal ones sharing their mean rank.
    The ranks come from a distributed sort.
    """
    p, y = F.col("predicted"), F.col("poor")
    counts = scored.groupBy("fold").agg(
        F.count(F.lit(1)).alias("households"),
        F.count_if(y).alias("_pos"),
        F.count_if(p == y).alias("_correct"),
        F.count_if(p & y).alias("_tp"),
        F.count_if(p).alias("_pp"))
    ranked = global_positions(scored.select("fold", "probability", "household_id", "poor"),
                              ["fold"], ["probability", "household_id"])
    per_value = ranked.groupBy("fold", "probability").agg(
        F.count_if(y).alias("_npos"), F.avg("position").alias("_rank"))
    positives = F.sum("_npos")
    u = per_value.groupBy("fold").agg(
        (F.sum(F.col("_npos") * F.col("_rank")) - positives * (positives + 1) / 2).alias("_u"))
    out = counts.join(u, "fold")
    neg_total = F.col("households") - F.col("_pos")
    return out.select(
        "fold", "households",
        (F.col("_pos") / F.col("households")).alias("poor_share"),
        (F.col("_correct") / F.col("households")).alias("accuracy"),
        F.when(F.col("_pp") > 0, F.col("_tp") / F.col("_pp")).alias("precision"),
        F.when(F.col("_pos") > 0, F.col("_tp") / F.col("_pos")).alias("recall"),
        F.when((F.col("_pos") > 0) & (neg_total > 0),
               F.col("_u") / (F.col("_pos") * neg_total)).alias("auc"))


def group_list(groups: DataFrame) -> list[str]:
    """Sorted group names of a small (group_name) table."""
    return sorted({r["group_name"] for r in collect_small(groups.select("group_name").distinct())})
