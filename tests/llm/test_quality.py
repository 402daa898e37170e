"""Text counts against plain code, and robust estimates against a search of all subsets."""

import random
import re
from itertools import combinations

import numpy as np

from gridcast.llm import quality


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    again = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_query_counts_and_verdicts(spark, tmp_path):
    pick = random.Random(1)
    words = ["the", "house", "Été", "of", "river", "日本", "stone", "a"]
    plain = lambda n: " ".join(pick.choice(words) + str(pick.randrange(50)) for _ in range(n))
    texts = [None, "", "\n", " \n\n x\n x\nx", "a " * 40, "One line here\n" * 3 + plain(60), "a b c d e f g h " * 2 + plain(90)]
    texts += [plain(pick.randrange(25, 200)).replace(" ", "\n" if k % 9 == 0 else " ") for k in range(150)]
    odd = [" ".join(f"{w}###" for w in plain(50).split()), plain(50).upper().replace(" ", "!! ")]
    rows = [(k, t, pick.choice(["en", None]), pick.choice(["s1", "s1", None]), 5) for k, t in enumerate(texts + odd)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, distance int").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in quality.document_quality(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for k, text, *_ in rows:
        n, chars, symbols, lines, again = want = plain_counts(text)
        assert tuple(got[k])[1:6] == want, (k, want)
        assert got[k].base_failed == (n < 20 or 100 * again > 30 * n)
        assert not (got[k].base_failed and got[k].kept)
    assert all(got[k].kept for k in range(7, len(texts)))
    assert not any(got[k].kept for k in range(len(texts), len(rows)))


def test_core_has_the_least_determinant(spark):
    draw = np.random.default_rng(2)
    points = np.concatenate([draw.normal(0, 1, (12, 2)) @ [[1, 0.8], [0, 0.5]], draw.normal(9, 0.1, (4, 2))])
    def spread(rows):
        x = points[list(rows)]
        return np.linalg.slogdet(np.cov(x.T, bias=True) + np.eye(2) * quality.TOLERANCE**2)[1]
    best = min(combinations(range(16), 12), key=spread)
    table = spark.createDataFrame([("g", *map(float, x)) for x in points], "group string, x0 double, x1 double")
    found = quality.robust_estimates(table, 2).collect()
    assert len(found) == 1
    assert np.allclose(found[0].mean, points[list(best)].mean(axis=0), atol=0.3) and found[0].spread < spread(best) + 0.5


def test_few_documents_are_kept_and_empty_table(spark):
    docs = spark.createDataFrame([(k, "word " + " ".join(map(str, range(k, k + 30))), "en", "s") for k in range(5)], "doc_id long, text string, lang string, source string")
    assert [(r.kept, r.distance) for r in quality.judge_documents(docs).collect()] == [(True, None)] * 5
    assert quality.judge_documents(docs.limit(0)).count() == 0
