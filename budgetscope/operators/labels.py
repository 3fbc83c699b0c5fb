"""Consumption groups from item labels, for records whose code says nothing.

A record's group normally comes from its item code.  Records with a null
code, a code that is not seven digits, or a code whose prefix no rule
covers would all land in the catch-all group.  Their labels usually name
the item, so a classifier learnt from the labels of well-coded records
assigns them a group instead.

The classifier is a naive Bayes model over the distinct tokens of a label
(binarised multinomial naive Bayes with add-one smoothing).  Everything is
DataFrame work:

* training rows are first combined per distinct (label, group), so a label
  carried by millions of records is tokenised once; token counts are one
  aggregate over (token, group) with map-side combining, so a token that
  occurs in most labels costs one shuffled row per task;
* the model is one row per token with the log-probability of the token in
  every group, joined to labels on the token (broadcast only after a size
  check);
* labels repeat across records, so each distinct label is scored once and
  the scores are joined back to its records.
"""

from __future__ import annotations

import math
import unicodedata
from dataclasses import dataclass

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetscope.config import CATCH_ALL_GROUP
from budgetscope.functions.expressions import code_prefix
from budgetscope.operators.lookups import collect_small, join_small

# Accented lower-case letters of Portuguese and Spanish labels and the
# letters they are folded to, position by position.
ACCENTED = "áàâãäåéèêëíìîïóòôõöúùûüçñý"
FOLDED = "aaaaaaeeeeiiiiooooouuuucny"
# Smallest and largest valid item codes (seven digits).
FIRST_CODE = 1_000_000
LAST_CODE = 9_999_999


def normalize_label(label: Column | str) -> Column:
    """Lower case, accents removed (composed or decomposed), words joined by
    single spaces."""
    text = F.lower(label if isinstance(label, Column) else F.col(label))
    text = F.regexp_replace(text, r"\p{M}+", "")
    text = F.translate(text, ACCENTED, FOLDED)
    return F.trim(F.regexp_replace(text, r"[^a-z0-9]+", " "))


def label_tokens(label: Column | str) -> Column:
    """The distinct words of a label, in first-seen order."""
    words = F.split(normalize_label(label), " ")
    return F.array_distinct(F.filter(words, lambda w: w != ""))


def rule_groups(records: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``rule_group``: the group of the rule covering a valid seven-digit
    code's prefix, null when the code is missing, malformed or uncovered.

    ``prefixes`` is the small (prefix, group_name) table of the rules.
    """
    valid = F.col("item_code").between(FIRST_CODE, LAST_CODE)
    with_prefix = records.withColumn(
        "_prefix", F.when(valid, code_prefix("item_code").cast("bigint")))
    rules = prefixes.select(F.col("prefix").alias("_prefix"),
                            F.col("group_name").alias("rule_group"))
    return with_prefix.join(F.broadcast(rules), "_prefix", "left").drop("_prefix")


@dataclass
class LabelModel:
    """Groups in score order, their log priors, and per-token log-likelihoods."""

    groups: list[str]
    log_priors: list[float]
    token_scores: DataFrame  # token, scores array<double> in group order
    unseen_scores: list[float]  # log-likelihood of a token absent from a group


def fit_label_model(train: DataFrame, label: str = "item_name", group: str = "group_name",
                    weight: str | None = None) -> LabelModel:
    """Learn the token model from rows with a label and a known group.

    ``weight`` names a column counting how many records a row stands for
    (rows already aggregated by label); without it every row is one record.
    Rows are first combined per distinct (label, group), so each distinct
    label is tokenised once however many records carry it.
    """
    w = F.col(weight) if weight else F.lit(1)
    docs = train.where(F.col(label).isNotNull() & F.col(group).isNotNull()) \
        .groupBy(F.col(label).alias("_label"), F.col(group).alias("group")) \
        .agg(F.sum(w).alias("_w"))
    counts = docs.select("group", "_w", F.explode(label_tokens("_label")).alias("token")) \
        .groupBy("token", "group").agg(F.sum("_w").alias("n")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    # One row per group: the rules name at most a few dozen groups.
    per_group = collect_small(
        docs.groupBy("group").agg(F.sum("_w").alias("docs"))
        .join(counts.groupBy("group").agg(F.sum("n").alias("tokens")), "group", "left"))
    vocabulary = counts.select("token").distinct().count()
    per_group = sorted(per_group, key=lambda r: r["group"])
    groups = [r["group"] for r in per_group]
    total_docs = sum(r["docs"] for r in per_group)
    log_priors = [math.log(r["docs"] / total_docs) for r in per_group]
    denominators = [float((r["tokens"] or 0) + vocabulary) for r in per_group]
    by_token = counts.groupBy("token").agg(
        F.map_from_entries(F.collect_list(F.struct("group", "n"))).alias("_n"))
    scores = F.array(*[
        F.log((F.coalesce(F.col("_n")[g], F.lit(0)) + F.lit(1)).cast("double")
              / F.lit(d)) for g, d in zip(groups, denominators)])
    token_scores = by_token.select("token", scores.alias("scores"))
    unseen = [math.log(1.0 / d) for d in denominators]
    return LabelModel(groups, log_priors, token_scores, unseen)


def score_labels(model: LabelModel, labels: DataFrame, label: str = "item_name") -> DataFrame:
    """Best group per distinct label: (label, predicted_group, confidence,
    matched_tokens).  Labels with no known token get no prediction.

    A token that is in the vocabulary but never seen with a group scores
    that group with the smoothed unseen probability, already folded into
    the token's score array.
    """
    distinct = labels.where(F.col(label).isNotNull()).select(label).distinct()
    tokens = distinct.select(label, F.explode(label_tokens(label)).alias("token"))
    joined = join_small(tokens, model.token_scores, "token")
    g = len(model.groups)
    sums = joined.groupBy(label).agg(
        F.count(F.lit(1)).alias("matched_tokens"),
        *[F.sum(F.col("scores")[i]).alias(f"_s{i}") for i in range(g)])
    totals = [F.col(f"_s{i}") + F.lit(model.log_priors[i]) for i in range(g)]
    best = F.greatest(*totals) if g > 1 else totals[0]
    # Posterior of the best group: 1 / sum(exp(score - best)).
    spread = sum((F.exp(t - best) for t in totals), F.lit(0.0))
    predicted = F.coalesce(*[F.when(t == best, F.lit(name))
                             for t, name in zip(totals, model.groups)])
    return sums.select(label, predicted.alias("predicted_group"),
                       (F.lit(1.0) / spread).alias("confidence"), "matched_tokens")


def assign_groups_from_labels(records: DataFrame, prefixes: DataFrame,
                              label: str = "item_name") -> DataFrame:
    """Records without a rule group, with a group learnt from their label.

    Columns: the record columns, ``group_name`` (predicted, or the catch-all
    group when the label is missing or has no known word), ``source``
    ('label' or 'default') and ``confidence`` (posterior of the chosen
    group; null for the default).
    """
    tagged = rule_groups(records, prefixes)
    model = fit_label_model(
        tagged.where(F.col("rule_group").isNotNull())
        .select(label, F.col("rule_group").alias("group_name")), label)
    unknown = tagged.where(F.col("rule_group").isNull()).drop("rule_group")
    scored = score_labels(model, unknown.select(label), label)
    # One row per distinct label of the unknown records: broadcast behind a count.
    out = join_small(unknown, scored, label, "left")
    found = F.col("predicted_group").isNotNull()
    return out.select(
        *records.columns,
        F.coalesce(F.col("predicted_group"), F.lit(CATCH_ALL_GROUP)).alias("group_name"),
        F.when(found, F.lit("label")).otherwise(F.lit("default")).alias("source"),
        F.col("confidence"))


def held_out_accuracy(records: DataFrame, prefixes: DataFrame, folds: int = 5,
                      label: str = "item_name") -> DataFrame:
    """Accuracy of the label classifier on well-coded records it did not see.

    Two splits, each holding out one fold in ``folds`` by a hash:
    ``record`` holds out records (their item codes are seen with other
    records), ``item`` holds out whole item codes (the labels are new to
    the model, as for an unknown code).  Columns: split, test_records,
    predicted, correct, accuracy (over all test records; a record with no
    known word counts as wrong).
    """
    folds_of = [("record", "record_id"), ("item", "item_code")]
    # Records combined per (label, group, folds): each distinct label is
    # tokenised and scored once per split, weighted by its record count.
    coded = rule_groups(records, prefixes).where(
        F.col("rule_group").isNotNull() & F.col(label).isNotNull()) \
        .groupBy(F.col(label), F.col("rule_group").alias("group_name"),
                 *[F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(folds)).alias(f"_{split}")
                   for split, key in folds_of]) \
        .agg(F.count(F.lit(1)).alias("_w")).persist(StorageLevel.MEMORY_AND_DISK)
    results = []
    for split, _ in folds_of:
        held = F.col(f"_{split}") == 0
        model = fit_label_model(coded.where(~held), label, weight="_w")
        test = coded.where(held)
        scored = score_labels(model, test.select(label), label)
        joined = join_small(test, scored, label, "left")
        w = F.col("_w")
        results.append(joined.agg(
            F.sum(w).alias("test_records"),
            F.sum(F.when(F.col("predicted_group").isNotNull(), w).otherwise(0)).alias("predicted"),
            F.sum(F.when(F.col("predicted_group") == F.col("group_name"), w).otherwise(0))
            .alias("correct"))
            .select(F.lit(split).alias("split"), "*"))
    out = results[0].unionByName(results[1])
    return out.withColumn("accuracy", F.col("correct") / F.col("test_records"))


def reviewed_agreement(assigned: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per group named by reviewers: records reviewed into it and those that were assigned the same group.

    Reviews without a group and reviews of records that aren't in ``assigned`` don't count.
    """
    named = reviews.where("group_name is not null").select("record_id", F.col("group_name").alias("reviewed_group"))
    agreed = F.count_if(F.col("group_name") == F.col("reviewed_group"))
    return assigned.select("record_id", "group_name").join(named, "record_id").groupBy("reviewed_group") \
        .agg(F.count(F.lit(1)).alias("reviewed"), agreed.alias("agreed")) \
        .select(F.col("reviewed_group").alias("group_name"), "reviewed", "agreed", (F.col("agreed") / F.col("reviewed")).alias("agreement"))


def clean_label(label: Column | str) -> Column:
    """Composed characters, lower case, no white space around; inner white space stays."""

    @F.pandas_udf("string")
    def cleaned(labels: pd.Series) -> pd.Series:
        return labels.map(lambda t: unicodedata.normalize("NFC", t).strip().lower(), na_action="ignore")

    return cleaned(label)


def item_dictionary(records: DataFrame) -> DataFrame:
    """The most frequent clean label of each item code (of equals the first), and how its records are spelt.

    Records are counted by code and label first, so each spelling is cleaned once.
    """
    typed = records.where("item_code is not null and item_name is not null").groupBy("item_code", "item_name").agg(F.count(F.lit(1)).alias("n"))
    clean = typed.select("item_code", "n", clean_label("item_name").alias("label")).where("label != ''") \
        .groupBy("item_code", "label").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("spellings"))
    first = F.min(F.struct((-F.col("n")).alias("order"), "label")).alias("first")
    return clean.groupBy("item_code").agg(first, F.sum("n").alias("records"), F.count(F.lit(1)).alias("clean_labels"), F.sum("spellings").alias("spellings")) \
        .select("item_code", "first.label", "records", (-F.col("first.order")).alias("label_records"), "clean_labels", "spellings")
