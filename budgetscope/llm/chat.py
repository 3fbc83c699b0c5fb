"""Conversations as training texts of limited length.

A conversation is cut between turns into windows.  Each window begins with
the conversation's system turns, goes on with a few turns of the window
before, so that it doesn't start out of context, and ends with new turns.
Only the new assistant turns count for the loss, so each is learnt once.

A turn is written ``<|role|>text<|end|>``.  Texts and roles that contain such
signs themselves have them escaped: ``&`` becomes ``&amp;``, ``<|`` becomes
``&lt;|`` and ``|>`` becomes ``|&gt;``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "<|end|>"
TARGET_ROLE, SYSTEM_ROLE = "assistant", "system"


def escape(text: Column) -> Column:
    for sign, safe in (("&", "&amp;"), ("<|", "&lt;|"), ("|>", "|&gt;")):
        text = F.replace(text, F.lit(sign), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    for sign, safe in (("|>", "|&gt;"), ("<|", "&lt;|"), ("&", "&amp;")):
        text = F.replace(text, F.lit(safe), F.lit(sign))
    return text


def word_tokens(text: Column) -> Column:
    """A token count that needs no vocabulary: letters in fours, digits in threes, other signs one by one."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,4}|\p{N}{1,3}|[^\s\p{L}\p{N}]"))


def budgeted_windows(turns: DataFrame, budget: int = 1024, history_turns: int = 2, tokens=word_tokens) -> DataFrame:
    """Windows of conversations: ``conv_id``, ``window`` (from 0), ``text``, ``n_tokens``, ``n_repeated``
    (how many turns at its start belong to earlier windows) and ``loss``, the places
    (``start``, counted from 0, and ``length`` in code points) of the texts to learn.

    ``turns`` has a row for each ``turn`` of a ``conv_id``, with ``role`` and
    ``text``; ``tokens`` counts a text's tokens.  A quarter of the budget is for
    history: up to ``history_turns`` turns, fewer if they don't fit.  What system
    turns and history leave is for new turns.  No turn is cut: one that is longer than its
    part gets a window of its own, which may exceed the budget, as may one
    whose system turns are long.

    Null roles and texts are like empty ones.  Turns without a number come first;
    turns that share one are ordered by role and text.  System turns are those
    before the first turn of another role; later ones are turns like any other.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("conv_id")
    body = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("tokens", (tokens(F.col("text")) + 2).cast("long")) \
        .withColumn("place", F.row_number().over(order)) \
        .withColumn("leads", F.max(F.col("role") != SYSTEM_ROLE).over(so_far) == F.lit(False)) \
        .withColumn("system_tokens", F.sum(F.when(F.col("leads"), F.col("tokens")).otherwise(0)).over(whole)) \
        .withColumn("end", F.sum(F.when(F.col("leads"), 0).otherwise(F.col("tokens"))).over(so_far))

    # New turns go by the running sum: cells of half the room hold turns of up to
    # half the room, so no window of short turns exceeds it.
    history = budget // 4
    half = F.greatest((F.lit(budget - history) - F.col("system_tokens")) / 2, F.lit(1)).cast("long")
    long = (F.col("tokens") > half) & ~F.col("leads")
    cells = body.withColumn("cell", F.struct(
        F.sum(long.cast("int")).over(so_far).alias("long_turns"), long.alias("long"),
        F.floor((F.col("end") - F.col("tokens")) / half).alias("cell")))
    opens = ~F.col("leads") & (F.lag("leads", 1, True).over(order) | (F.col("cell") != F.lag("cell").over(order)))
    cut = cells.withColumn("opens", opens).withColumn("window", F.sum(F.col("opens").cast("int")).over(so_far) - 1)

    # A turn also goes to the windows that open within the next few turns.
    later = [F.when(F.lead("opens", k).over(order) & (F.lead("end", k).over(order) - F.lead("tokens", k).over(order) - F.col("end") + F.col("tokens") <= history),
                    F.lead("window", k).over(order)) for k in range(1, history_turns + 1)]
    last = F.greatest(F.max("window").over(whole), F.lit(0))
    placed = cut.withColumn("own", F.greatest("window", F.lit(0))).withColumn("windows", F.when(F.col("leads"), F.sequence(F.lit(0).cast("long"), last.cast("long")))
        .otherwise(F.array_compact(F.array(F.col("window"), *later)).cast("array<long>")))
    copies = placed.select("conv_id", "place", "role", "text", "tokens", "own", F.explode("windows").alias("window")) \
        .withColumn("new", F.col("own") == F.col("window"))

    head = F.concat(F.lit("<|"), escape(F.col("role")), F.lit("|>"))
    written = copies.select("conv_id", "window", "new", "tokens", F.struct(
        "place", F.concat(head, escape(F.col("text")), F.lit(END)).alias("text"), F.char_length(head).alias("head"),
        (F.col("new") & (F.col("role") == TARGET_ROLE)).alias("learnt")).alias("part"))
    windows = written.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list("part")).alias("parts"), F.sum("tokens").alias("n_tokens"), F.sum((~F.col("new")).cast("int")).alias("n_repeated"))
    learnt = F.aggregate("parts", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")), lambda done, p: F.struct(
        (done["at"] + F.char_length(p["text"])).alias("at"),
        F.when(p["learnt"], F.concat(done["spans"], F.array(F.struct(
            (done["at"] + p["head"]).alias("start"), (F.char_length(p["text"]) - p["head"] - len(END)).alias("length"))))).otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    return windows.select("conv_id", "window", F.array_join("parts.text", "").alias("text"), "n_tokens", "n_repeated", learnt.alias("loss"))


def read_turns(text: Column) -> Column:
    """The turns of a window's text, as structs of ``role`` and ``text``."""
    pattern = r"(?s)<\|(.*?)\|>(.*?)<\|end\|>"
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)).alias("role"), F.regexp_extract_all(text, F.lit(pattern), F.lit(2)).alias("text"))
    return F.transform(pairs, lambda p: F.struct(unescape(p["role"]).alias("role"), unescape(p["text"]).alias("text")))


def read_loss(text: Column, loss: Column) -> Column:
    """The texts under the loss mask of a window."""
    return F.transform(loss, lambda s: unescape(F.substring(text, s["start"] + 1, s["length"])))
