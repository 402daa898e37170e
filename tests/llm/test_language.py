"""Held-out accuracy on invented prose of four word stocks, and odd rows."""

import random

from gridcast.llm.language import GRAM, LEAST_SHARE, document_languages, predict_language, train_filters

STOCKS = {"aa": ["kanto", "mirel", "dosta", "un"], "bb": ["schrag", "weyth", "gonk", "un"], "cc": ["éluço", "nâvri", "pùli", "un"]}


def made_up():
    pick = random.Random(6)
    docs = []
    for k in range(400):
        lang = pick.choice(sorted(STOCKS))
        docs.append((k, " ".join(pick.choice(STOCKS[lang]) for _ in range(pick.randrange(5, 60))), lang))
    return docs


def test_query_recovers_held_out_languages(spark, tmp_path):
    docs = made_up()
    odd = [(1000, None, "aa"), (1001, "", "bb"), (1002, "12 .. ²", "aa"), (1003, "é", None), (1004, "kanto " * 50000, None)]
    rows = [(*d, 1.0) for d in docs + odd]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, score double").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in document_languages(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    held = [(got[d].lang_pred, lang) for d, _, lang in docs if got[d].held_out]
    assert len(held) > 40 and all(a == b for a, b in held)
    assert [got[d].lang_pred for d in (1000, 1001, 1002)] == ["und"] * 3
    assert got[1003].lang_pred in STOCKS and got[1004].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in got.values())


def test_more_languages_than_a_word_has_bits(spark):
    """70 made-up languages of five words each."""
    pick = random.Random(8)
    word = lambda: "".join(pick.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(7))
    stocks = [[word() for _ in range(5)] for _ in range(70)]
    prose = lambda k: " ".join(pick.choice(stocks[k]) for _ in range(20))
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = train_filters(table([(k, prose(k % 70), f"l{k % 70:02}") for k in range(700)]), "doc_id", "text", "lang")
    found = predict_language(table([(k, prose(k), f"l{k:02}") for k in range(70)]), filters).collect()
    assert len(filters.languages) == 70 and all(r._lang == r.lang and r._score > 0.9 for r in found)


def test_filters_hold_all_common_sequences_and_few_others(spark):
    docs = [(k, text, lang) for k, (_, text, lang) in enumerate(made_up())]
    filters = train_filters(spark.createDataFrame(docs, "doc_id long, text string, lang string"), "doc_id", "text", "lang")
    grams = lambda text: {text.encode()[i:i + GRAM] for i in range(len(text.encode()) - GRAM + 1)}
    texts = {lang: [grams(t) for _, t, x in docs if x == lang] for lang in STOCKS}
    every = sorted(set().union(*(g for own in texts.values() for g in own)))
    rows = spark.createDataFrame([(k, g.decode("latin-1"), None) for k, g in enumerate(every) if g.isascii()], "doc_id long, text string, lang string")
    # A text of one sequence fits a language fully if its filter has the sequence, else not at all.
    missed = wrong = 0
    for r in predict_language(rows, filters).where("_lang <> 'und'").collect():
        own = {lang for lang, found in texts.items() if sum(r.text.encode() in g for g in found) >= LEAST_SHARE * len(found)}
        missed += bool(own) and r._score < 1
        wrong += bool(own) and r._lang not in own
    assert missed == 0 and wrong <= 0.02 * len(every)


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    filters = train_filters(docs, "doc_id", "text", "lang")
    assert predict_language(docs, filters).first()._lang == "und"
    assert predict_language(docs.limit(0), filters).count() == 0


def test_filters_learn_from_every_document(spark):
    """20 made-up words stand in just the least share of 8,000 documents each."""
    word = "concat('word', substr('abcdefghijklmnopqrst', id % 20 + 1, 1))"
    docs = spark.range(8000).selectExpr("id as doc_id", f"if(id < {int(20 * 8000 * LEAST_SHARE)}, {word}, 'other') as text", "'aa' as lang")
    found = predict_language(spark.range(20).selectExpr(f"{word} as text"), train_filters(docs, "doc_id", "text", "lang")).collect()
    assert [r._score for r in found] == [1.0] * 20
