"""Groups learnt from labels: normalisation, which records are assigned,
and held-out accuracy on built rows."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from budgetscope.operators import basket, labels
from budgetscope.sources import tables

SCHEMA = "record_id bigint, household_id bigint, region int, item_code bigint, " \
         "item_name string, amount double"


def _prefixes(spark):
    return basket.prefix_lookup(tables.read_group_rules(spark))


def test_normalize_label_folds_spellings(spark):
    variants = ["Feijão Preto", "  FEIJÃO   PRETO ", unicodedata.normalize("NFD", "feijão preto"),
                "feijão, preto!"]
    df = spark.createDataFrame([(v,) for v in variants], "item_name string")
    got = {r[0] for r in df.select(labels.normalize_label("item_name")).collect()}
    assert got == {"feijao preto"}
    toks = df.select(labels.label_tokens(F.lit("a pão pão de  queijo"))).first()[0]
    assert toks == ["a", "pao", "de", "queijo"]


def _coded_rows():
    rows, rid = [], 1
    food = ["arroz tipo 1", "feijão preto", "pão francês", "arroz integral", "café em pó"]
    housing = ["aluguel mensal", "conta de luz", "gás de botijão", "aluguel novo"]
    transport = ["ônibus urbano", "gasolina comum", "passagem de ônibus", "pneu novo"]
    for names, prefix in ((food, 11), (housing, 21), (transport, 51)):
        for j, name in enumerate(names):
            for k in range(3):
                rows.append((rid, 100 + k, 26, prefix * 100000 + j + 1, name, 10.0))
                rid += 1
    return rows, rid


def test_only_codeless_records_are_assigned(spark):
    rows, rid = _coded_rows()
    odd = [(rid, 1, 26, None, "ARROZ tipo 2", 5.0),          # null code
           (rid + 1, 1, 26, 110201, "gasolina aditivada", 5.0),  # six digits
           (rid + 2, 1, 26, 2401001, "aluguel de garagem", 5.0),  # uncovered prefix 24
           (rid + 3, 1, 26, None, None, 5.0),                   # nothing to learn from
           (rid + 4, 1, 26, None, "zzz qqq", 5.0),              # no known word
           (rid + 5, 1, 26, 1101001, "aluguel", 5.0)]           # coded: keeps its rule
    df = spark.createDataFrame(rows + odd, SCHEMA)
    got = {r["record_id"]: r for r in labels.assign_groups_from_labels(df, _prefixes(spark))
           .collect()}
    assert set(got) == {rid, rid + 1, rid + 2, rid + 3, rid + 4}
    assert got[rid]["group_name"] == "Alimentação"
    assert got[rid + 1]["group_name"] == "Transporte"
    assert got[rid + 2]["group_name"] == "Habitação"
    for r in (got[rid], got[rid + 1], got[rid + 2]):
        assert r["source"] == "label" and 0.5 < r["confidence"] <= 1.0
    for k in (rid + 3, rid + 4):
        assert got[k]["source"] == "default" and got[k]["group_name"] == "Outras Despesas"
        assert got[k]["confidence"] is None


def test_model_scores_match_hand_count(spark):
    train = spark.createDataFrame(
        [("arroz", "A"), ("arroz feijao", "A"), ("luz", "B")], "item_name string, group_name string")
    model = labels.fit_label_model(train)
    assert model.groups == ["A", "B"]
    scores = {r["token"]: r["scores"] for r in model.token_scores.collect()}
    # Vocabulary of 3 words; group A has 3 token occurrences, B has 1.
    import math
    assert scores["arroz"][0] == math.log(3 / 6)
    assert scores["arroz"][1] == math.log(1 / 4)
    assert model.log_priors == [math.log(2 / 3), math.log(1 / 3)]
    got = labels.score_labels(model, spark.createDataFrame([("Arroz luz",)], "item_name string"))
    row = got.first()
    a = math.log(2 / 3) + math.log(3 / 6) + math.log(1 / 6)
    b = math.log(1 / 3) + math.log(1 / 4) + math.log(2 / 4)
    assert row["predicted_group"] == ("A" if a > b else "B")
    assert abs(row["confidence"] - 1 / (1 + math.exp(min(a, b) - max(a, b)))) < 1e-12


def test_held_out_accuracy_on_built_rows(spark):
    rows, _ = _coded_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["split"]: r for r in labels.held_out_accuracy(df, _prefixes(spark)).collect()}
    assert set(got) == {"record", "item"}
    rec = got["record"]
    assert rec["test_records"] > 0 and rec["accuracy"] == 1.0
