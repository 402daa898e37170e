"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter
from zlib import crc32

from gridcast.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(docs):
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{doc_id}:{run}".encode())
            if h % 31 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_query_equals_all_pairs(spark, tmp_path):
    pick = random.Random(3)
    docs = [(1, None), (2, ""), (3, "short " * 9), (4, "Écolier×s ECOLIERS ecoliers " * 4), (5, "x" * 50_000 + " " + "y" * 50_000)]
    base = ["".join(pick.choice("abçd") for _ in range(pick.randrange(7, 12))) for _ in range(12)]
    for k in range(6, 260):
        words = []
        for _ in range(60):
            w = base[min(int(pick.expovariate(0.6)), 11)]
            for _ in range(pick.choice([0, 0, 0, 0, 1, 1, 2])):
                at = pick.randrange(len(w))
                w = w[:at] + pick.choice(["", "e", w[at] + "d", "Ç"]) + w[at + 1:]
            words.append(w if pick.random() < 0.8 else w.upper())
        docs.append((k, pick.choice([" ", ", ", "\n", "-"]).join(words)))
    rows = [(d, t, "x", 1) for d, t in docs]
    spark.createDataFrame(rows, "doc_id long, text string, word string, n int").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    want = expected(docs)
    assert len(want) > 300 and any(r[1] and r[2] != r[1] for r in want)
    assert {tuple(r) for r in spelling.word_variants(spark, str(tmp_path)).collect()} == want


def test_near_words_share_a_signature():
    pick = random.Random(4)
    for _ in range(3000):
        w = "".join(pick.choice("abcdeé") for _ in range(pick.randrange(8, 14)))
        at = pick.randrange(len(w) + 1)
        v = pick.choice([w[:at] + "f" + w[at:], w[:at] + "f" + w[at + 1:], w[:max(at - 1, 0)] + w[max(at, 1):]])
        (keys, letters, pairs), (others, other_letters, other_pairs) = map(spelling.signatures, (w, v))
        assert set(keys) & set(others)
        assert (letters ^ other_letters).bit_count() <= 2 and (pairs ^ other_pairs).bit_count() <= 4


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(spelling.count_words(docs)).count() == 0
