"""Removed words against a direct comparison of all runs."""

import hashlib
import random
import re

from gridcast.llm import repeats


def expected(docs):
    seen, out = {}, {}
    for d, text in sorted(docs, key=lambda r: r[0]):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(w[i:i + 50]) for i in range(len(w) - 49)]
        gone = {k for i, r in enumerate(runs) if seen.get(r, d) < d for k in range(i, i + 50)}
        for r in runs:
            seen.setdefault(r, d)
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out[d] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_query_equals_direct_comparison(spark, tmp_path, monkeypatch):
    pick = random.Random(2)
    text = lambda n: " ".join(pick.choice(["aa", "b", "Été", "d,", "e\te", "日本"]) for _ in range(n))
    shared = [text(n) for n in (49, 50, 51, 90, 200)]
    docs = [(k, text(pick.randrange(70)) + "\n" + pick.choice(shared) + " " + text(pick.randrange(70))) for k in range(80)]
    docs += [(200, None), (201, ""), (202, docs[3][1]), (203, docs[3][1]), (199, f"{shared[4]} {shared[4]} {text(3000)}")]
    spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, places int").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    want = expected(docs)
    assert sum(n > 0 for _, n, _ in want.values()) > 40
    for size in (repeats.SHARD_PHRASES, 5):
        monkeypatch.setattr(repeats, "SHARD_PHRASES", size)
        got = {r[0]: tuple(r)[1:] for r in repeats.repeated_passages(spark, str(tmp_path)).collect()}
        assert got == want


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "w " * 60), (None, "w " * 60)], "doc_id long, text string")
    assert [r.n_removed for r in repeats.cut_repeats(docs).collect()] == [0, 0]
    assert repeats.cut_repeats(docs.limit(0)).count() == 0


def test_documents_without_common_phrases(spark, monkeypatch):
    text = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    result = lambda docs: {r.id: (r.n_words, r.n_removed, r.text) for r in repeats.cut_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    apart = [(1, text("a", 60)), (2, text("b", 60))]
    assert result(apart) == {d: (60, 0, t) for d, t in apart}
    # With a shard for each phrase, some shards stay empty.
    monkeypatch.setattr(repeats, "SHARD_PHRASES", 1)
    shared = text("c", 150)
    assert result([*apart, (3, shared), (4, f"{shared} end")]) == {d: (60, 0, t) for d, t in apart} | {3: (150, 0, shared), 4: (151, 150, "end")}


def test_documents_are_searched_once_however_many_passages_recur(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_PHRASES", 1)
    passes, locate = [], repeats.locate_runs
    monkeypatch.setattr(repeats, "locate_runs", lambda *args: passes.append(1) or locate(*args))
    docs = [(2 * k + twice, " ".join(f"{k}.{i}" for i in range(120))) for k in range(12) for twice in (0, 1)]
    found = {r.id: r.n_removed for r in repeats.cut_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == {d: 120 * (d % 2) for d, _ in docs}
    assert len(passes) == 1
