"""Passages found in small invented texts, against a plain word-by-word search."""

import hashlib
import random
import re

from gridcast.llm import decontamination
from gridcast.llm.decontamination import benchmark_leaks, cut_passages, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(doc, items):
    w, hit, found = words(doc), set(), set()
    for item, text in items:
        v = words(text)
        n = min(10, len(v))
        grams = {tuple(v[i:i + n]) for i in range(len(v) - n + 1)} if n else set()
        for i in range(len(w) - n + 1):
            if n and tuple(w[i:i + n]) in grams:
                hit |= set(range(i, i + n))
                found |= {str(item)} if item is not None else set()
    ids = ",".join(sorted(found))
    return len(w), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit)


def made_up(seed=1):
    pick = random.Random(seed)
    vocabulary = ["aa", "Bb", "cc", "été", "日本", "d4", "ÀB"]
    text = lambda n: "".join(pick.choice(vocabulary) + pick.choice([" ", ", ", "\n", "--", "_"]) for _ in range(n))
    items = [(k, text(pick.choice([4, 10, 14, 25]))) for k in range(12)] + [(90, None), (91, ""), (92, "?!"), (None, text(12))]
    docs = [(k, text(pick.randrange(40)) + (items[k % 12][1] or "").upper() + text(pick.randrange(9))) for k in range(60)]
    return docs + [(100, None), (101, ""), (102, " .. "), (103, docs[3][1]), (104, docs[5][1] * 3000)], items


def test_query_equals_plain_search(spark, tmp_path, monkeypatch):
    docs, items = made_up()
    spark.createDataFrame(docs, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    want = {d: expected(t, items) for d, t in docs if d != 104}
    for block in (decontamination.BLOCK_WINDOWS, 40):
        monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", block)
        got = {r[0]: tuple(r)[1:] for r in benchmark_leaks(spark, str(tmp_path)).collect()}
        assert got.pop(104)[0] == 3000 * len(words(docs[5][1]))
        assert got == want


def test_cut_leaves_clean_text_and_no_passage(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = [(1, f"Über alles, {passage} ende.", "x", 1), (2, "clean text", None, 2), (3, passage, "y", 3), (4, None, None, 4),
            (5, f"{passage} mid {passage}", "z", 5)]
    df = spark.createDataFrame(docs, "doc_id long, text string, item_id string, _h int")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    out = cut_passages(df, items)
    assert out.columns == df.columns
    kept = {r.doc_id: r.text for r in out.collect()}
    assert set(kept) == {1, 2, 4, 5}
    assert kept[1].split() == ["Über", "alles,", "ende."] and kept[2] == "clean text" and kept[5].split() == ["mid"]
    assert find_passages(out, items).where("size(_spans) > 0").count() == 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(docs, items).first()._n_words == 2
    assert find_passages(docs.limit(0), items).count() == 0
