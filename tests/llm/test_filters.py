"""Toxicity, language, URL and benchmark filters on made-up texts, and on held-out ones."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from budgetscope.llm import decontamination, languages, toxicity, urls
from tests.llm.odd import no_documents, odd_documents

INSULTS = ["blockhead", "nitwit", "dimwit"]  # made up as what the labels call toxic


def invented(chosen: random.Random, syllables: str, n: int) -> list[str]:
    return ["".join(chosen.choices(syllables.split(), k=chosen.randint(2, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def judged(spark):
    chosen = random.Random(2)
    rows = []
    for i in range(600):
        words = invented(chosen, "ta re mi sol ka ne", 60)
        toxic = i % 4 == 0
        if toxic:
            words[chosen.randrange(60)] = chosen.choice(INSULTS)
        rows.append((i, " ".join(w + "." * (k % 9 == 8) for k, w in enumerate(words)), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    return docs, model


def test_toxicity_of_held_out_texts(judged):
    docs, model = judged
    rows = docs.where("doc_id >= 400").select("toxic", toxicity.toxicity(F.col("text"), model).alias("p")).collect()
    assert np.mean([(r["p"] >= 0.5) == r["toxic"] for r in rows]) > 0.98


def test_insults_far_rarer_than_the_commonest_are_learnt(spark):
    chosen, rare = random.Random(3), ["zwurgel", "quopfix", "vlaffhu", "jyddobb"]  # made up as what the labels call toxic
    rows = []
    for i in range(2000):
        words = invented(chosen, "ta re mi sol ka ne", 30)
        if i % 5 == 0:
            words[chosen.randrange(30)] = chosen.choice(rare) if i % 25 == 0 else "blockhead"
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    fresh = spark.createDataFrame([(" ".join(["sol kata", w, "rene mi"]),) for w in [*rare, "blockhead", "solkata"]], "text string")
    assert [r["p"] >= 0.5 for r in fresh.select(toxicity.toxicity(F.col("text"), model).alias("p")).collect()] == [True] * 5 + [False]


def test_very_short_and_very_long_insults_are_learnt(spark):
    chosen, insults = random.Random(12), ["qx", "zwurgelquopfixvlaffhujyddobbgrumpfelwitz"]  # made up as what the labels call toxic
    rows = []
    for i in range(1000):
        words = invented(chosen, "ta re mi sol ka ne", 30)
        if i % 4 == 0:
            words[chosen.randrange(30)] = insults[i % 8 // 4]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    fresh = [" ".join(["sol kata", w, "rene mi"]) for w in (*insults, "qa", "solkata" * 6)]
    found = spark.createDataFrame([(t,) for t in fresh], "text string").select(toxicity.toxicity(F.col("text"), model).alias("p")).collect()
    assert [r["p"] >= 0.5 for r in found] == [True, True, False, False]


def test_words_ruled_out_have_no_similarity():
    chosen = random.Random(13)
    words = sorted(set(invented(chosen, "a ab bca cab dd e fgh i", 4000)))
    words = [w for w in words if len(w) >= 3]
    landmarks = toxicity.Landmarks(words[::97])
    every, near = toxicity.similarity(words, landmarks), toxicity.similarity(words, landmarks, 0.025)
    assert np.array_equal(np.where(every < 0.025, 0, every), np.where(near < 0.025, 0, near))


def test_insults_with_gaps_are_closer_than_other_words(judged, spark):
    model = judged[1]
    margins = toxicity.worst_margins(["sol blockxhead ta", "sol b l o c k h e a d ta", "sol solkata ta", ""], model)
    assert min(margins[:2]) > max(margins[2:])


def test_kernel_equals_its_definition():
    word, other = "idixot", "idiot"
    total = sum(toxicity.GAP ** (c - a - 2 + f - d - 2)
                for a in range(6) for b in range(a + 1, 6) for c in range(b + 1, 6)
                for d in range(5) for e in range(d + 1, 5) for f in range(e + 1, 5)
                if (word[a], word[b], word[c]) == (other[d], other[e], other[f]))
    assert toxicity.Landmarks([other, "longer-word"]).common_runs([word])[0, 0] == pytest.approx(total, rel=1e-5)


def test_toxicity_of_odd_rows(judged, spark):
    scores = odd_documents(spark).select(toxicity.toxicity(F.col("text"), judged[1]).alias("p")).collect()
    assert len(scores) == 11 and all(0 <= r["p"] <= 1 for r in scores)
    labels = spark.createDataFrame([(1, 0), (None, 1), (3, None)], "doc_id long, toxic int")
    for docs in (odd_documents(spark), no_documents(spark)):
        model = toxicity.learn_toxicity(docs, labels)
        assert all(r["p"] < 0.6 for r in odd_documents(spark).select(toxicity.toxicity(F.col("text"), model).alias("p")).collect())


def test_languages_of_held_out_texts(spark):
    chosen, sounds = random.Random(4), {"xa": "ta re mi sol", "xb": "Öl über tz ei", "xc": "ção nh lh ão"}
    rows = [(i, " ".join(invented(chosen, sounds[k], 30)), k) for i in range(300) for k in sounds]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.learn_languages(docs.where("doc_id < 200"))
    found = docs.where("doc_id >= 200").select("lang", languages.language(F.col("text"), model).alias("l")).collect()
    assert np.mean([r["lang"] == r["l"]["lang"] for r in found]) > 0.98 and all(r["l"]["accepted"] for r in found)
    other = languages.language(F.col("text"), model)
    assert not spark.createDataFrame([("漢字仮名交じり文の文章",)], "text string").select(other.alias("l")).first()["l"]["accepted"]


def test_languages_of_many_copies_are_learnt(spark):
    texts = spark.createDataFrame([(f"{w} {k}", lang) for lang, w in (("xa", "tare misol"), ("xb", "über einung")) for k in range(5)], "text string, lang string")
    copies = texts.crossJoin(spark.range(20_000)).select("text", "lang")
    assert set(languages.learn_languages(copies).languages) == {"xa", "xb"}


def test_languages_are_learnt_without_collecting_texts(spark):
    texts = spark.range(4000).selectExpr("concat(sha2(cast(id as string), 256), repeat(' tare misol', 50)) as text", "concat('x', id % 4) as lang")
    tracemalloc.start()
    try:
        model = languages.learn_languages(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert set(model.languages) == {"x0", "x1", "x2", "x3"}
    assert peak < 10_000_000


def test_a_language_left_out_of_training_is_rejected(spark):
    chosen, sounds = random.Random(5), {"xa": "ta re mi sol", "xb": "der ung ein ver", "xc": "que ou tion les"}
    rows = [(" ".join(invented(chosen, sounds[k], 30)), k) for _ in range(600) for k in sounds]
    rows += [(junk * 9, "xa") for junk in ("qqjj ", "wwxx ", "yybb ", "ffhh ", "ззжж ")]  # made up as texts with a wrong label
    model = languages.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    other = [" ".join(invented(chosen, "szcz kow prze nia rzy", 30)) for _ in range(50)]
    assert not any(model.nearest(t)[2] for t in other)
    assert all(model.nearest(t)[2] for t in ("tare misol", "derung einver", "queou tionles"))


def test_language_of_odd_rows(spark):
    model = languages.learn_languages(odd_documents(spark))
    found = {r["doc_id"]: r["l"] for r in odd_documents(spark).select("doc_id", languages.language(F.col("text"), model).alias("l")).collect()}
    assert [found[i]["lang"] for i in (0, 1, 2)] == ["und"] * 3 and found[5]["lang"] == "de"
    nothing = languages.learn_languages(no_documents(spark))
    assert odd_documents(spark).select(languages.language(F.col("text"), nothing)["lang"]).distinct().collect() == [("und",)]


def test_url_parts_and_rules(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    cases = {"https://A.Example.com/en/x?q": ("a.example.com", "/en/x", "example.com/en/"), "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/"),
             "http://notexample.com/en/": ("notexample.com", "/en/", "com/"), "http://example.com": ("example.com", "", None), "no host": ("", "", None),
             "x://É.org#a://b/c": ("É.org", "", None), None: ("", "", None)}
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(cases)], "page_id long, url string, rule string")
    found = sorted(urls.filter_urls(pages, rules).collect())
    assert [(r["host"], r["path"], r["rule"]) for r in found] == list(cases.values())
    assert all(r["verdict"] in ("allow", "block") for r in found)
    assert urls.filter_urls(pages.limit(0), rules).count() == 0


def test_urls_that_differ_in_their_query_are_told_apart(spark):
    known = [(f"http://{k}.com/{'good' if k % 2 else 'bad'}/?{'page' if k % 2 else 'zzqx'}={k}",) for k in range(200)]
    pages = spark.createDataFrame([(i, u) for i, (u,) in enumerate([*known, ("http://a.org/x?page=12",), ("http://a.org/x?zzqx=12",)])], "page_id long, url string")
    rules = {f"{k}.com/": "allow" if k % 2 else "block" for k in range(200)}
    found = {r["page_id"]: r["verdict"] for r in urls.filter_urls(pages, rules).where("page_id >= 200").collect()}
    assert found == {200: "allow", 201: "block"}


def test_url_model_tells_held_out_urls(spark):
    chosen = random.Random(6)
    name = lambda good: "".join(chosen.choices("ta re mi".split() if good else "xx win zz9".split(), k=4)) + ".org/" + str(chosen.randrange(999))
    known = [(name(k % 2 == 0), k % 2 == 0) for k in range(400)]
    model = urls.learn_urls(spark.createDataFrame(known, "url string, accepted boolean"))
    fresh = dict((name(k % 2 == 0), k % 2 == 0) for k in range(100))
    scores = urls.score_urls(spark.createDataFrame([(u,) for u in fresh], "url string"), model).collect()
    assert len(scores) == len(fresh) and np.mean([(r["score"] >= 0) == fresh[r["url"]] for r in scores]) > 0.97


def test_items_in_documents(spark):
    chosen = random.Random(7)
    words = lambda n: invented(chosen, "ta re mi sol ka ne lu po", n)
    items = {i: words(n) for i, n in enumerate([3, 5, 9, 15, 30, 59] * 3)}
    docs = {100 + i: words(chosen.choice([0, 40, 3000])) + w + words(50) for i, w in items.items() if len(w) >= 5}
    docs[1] = items[0]
    docs[2] = words(300) + items[4][:15] + words(300)  # half of an item
    docs[3] = words(300) + items[5][:56] + words(300)  # most of an item
    pairs = decontamination.contained_items(
        spark.createDataFrame([(k, ", ".join(w).upper(), "clash") for k, w in docs.items()], "doc_id long, text string, shingle string"),
        spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string")).collect()
    found = {(r["doc_id"], r["item_id"]): r["containment"] for r in pairs}
    assert found.keys() == {(100 + i, i) for i, w in items.items() if len(w) >= 5} | {(1, 0), (3, 5)}
    assert found[3, 5] == pytest.approx(52 / 55)


def test_short_items_in_long_documents(spark):
    chosen = random.Random(8)
    words = lambda n: [f"w{chosen.randrange(10 ** 6)}" for _ in range(n)]
    items = {i: words(5 + i % 11) for i in range(400)}
    docs = [(i, " ".join(words(200) + w + words(200))) for i, w in items.items()]
    pairs = decontamination.contained_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                            spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in pairs.collect()} == {(i, i) for i in items}


def test_items_in_odd_rows(spark):
    items = odd_documents(spark).select(F.col("doc_id").alias("item_id"), "text")
    found = {tuple(r)[:2] for r in decontamination.contained_items(odd_documents(spark), items).collect()}
    assert {(3, 3), (5, 5), (6, 6), (6, 7), (7, 6), (8, 8)} <= found and not {a for a, _ in found} & {0, 1, 2}
    assert decontamination.contained_items(no_documents(spark), items).count() == 0
    assert decontamination.contained_items(odd_documents(spark), items.limit(0)).count() == 0
