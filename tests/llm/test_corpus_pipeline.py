"""The whole pipeline on a small corpus; its secret is made up for the test."""

import random
import string

from corpus_pipeline import STAGES, identify_language, run


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    pick = random.Random(1)
    prose = lambda n: " ".join(pick.choice(["the", "river", "runs", "over", "old", "stones", f"q{pick.randrange(999)}"]) for _ in range(n))
    passage = " ".join(f"item{k}" for k in range(15))
    clean = {k: prose(80) for k in range(40)}
    docs = [*clean.items(), (100, clean[3]), (101, None), (102, "12 34"), (103, f"{prose(40)} {passage} {prose(40)}"), (104, prose(60) + " token=abcdef0123456789")]
    spark.createDataFrame([(d, t, "en", "ab"[d % 2], len(t or "")) for d, t in docs], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = kept.columns
    for _, stage in STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert {d: texts.get(d) for d in clean} == clean and set(texts) == {*clean, 103, 104}
    assert "item3" not in texts[103] and texts[104].endswith("[secret]")
    mixed = run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in mixed} <= set(texts) and all(r.text == texts[r.doc_id] for r in mixed)
    words = lambda rows: sum(len(t.split()) for t in rows)
    assert abs(words(r.text for r in mixed) - words(texts.values())) <= 80


def test_only_texts_in_labelled_languages_stay(spark):
    """All texts are made up; the noise is letters drawn at random."""
    pick = random.Random(4)
    stocks = {"aa": ["kanto", "mirel", "dosta", "un"], "bb": ["schrag", "weyth", "gonk", "un"], None: ["pluvik", "ezzor", "thamy", "un"]}
    prose = lambda lang, n: " ".join(pick.choice(stocks[lang]) for _ in range(n))
    noise = lambda: "".join(pick.choice(string.ascii_lowercase + " ") for _ in range(400))
    clean = [(k, prose(lang, pick.randrange(1, 60)), lang) for k in range(300) for lang in [pick.choice(["aa", "bb"])]]
    short = [(400, "é", None), (401, "ok", None), (402, "gonk", None)]
    foreign = [(500 + k, prose(None, 80).replace(" un", ""), None) for k in range(5)] + [(600 + k, noise(), None) for k in range(5)]
    kept = lambda rows: {r.doc_id for r in identify_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "").collect()}
    assert kept([*clean, *short, *foreign, (700, None, "aa"), (701, "12", "bb")]) == {d for d, _, _ in clean + short}
    # Without labels there is nothing to judge by.
    assert kept([(1, "some text", None), (2, None, None), (3, "12", None)]) == {1}


def test_documents_may_have_columns_named_as_those_of_the_stages(spark, tmp_path):
    names = ["_letters", "_copy", "_copies", "_lang", "_score", "_spans", "_items", "_n_words", "_secrets", "_key", "_row", "copy", "a b"]
    pick = random.Random(5)
    rows = [(k, " ".join(pick.choice(["old", "stone", "river", f"x{pick.randrange(99)}"]) for _ in range(30)), "en", "a", *[f"{k} {c}" for c in names]) for k in range(12)]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{c}` string" for c in names)
    spark.createDataFrame([(1, "none of it")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, schema)
    for name, stage in STAGES:
        kept = stage(spark, docs, str(tmp_path))
        own = [c for c in names if name != "mix sources" or c != "copy"]
        assert sorted(kept.columns) == sorted(docs.columns)
        assert {r.doc_id for r in kept.select("doc_id").collect()} == set(range(12))
        assert all(r[c] == f"{r.doc_id} {c}" for r in kept.collect() for c in own)
