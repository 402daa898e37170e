"""Collocations against counts of all phrases."""

import random
import re
from collections import Counter

from gridcast.llm import phrases


def expected(docs, top, least):
    counts, total = {}, Counter()
    for lang, text in docs:
        lang = lang or "und"
        seen = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            seen.update(tuple(w[i:i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    rows = set()
    for lang, seen in counts.items():
        inner = {p[i:i + k] for p in seen for k in range(2, len(p)) for i in range(len(p) - k + 1) if seen[p] == seen[p[i:i + k]]}
        found = []
        for p, a in seen.items():
            if len(p) > 1 and a >= least and p not in inner:
                score, _, l, r = min((1000 * a * total[lang] // (seen[p[:k]] * seen[p[k:]]), k, seen[p[:k]], seen[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        rows |= {(lang, k + 1, p.decode(), -a, l, r, total[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(found)[:top])}
    return rows


def made_up(seed, n):
    pick = random.Random(seed)
    words = ["the", "of", "Été", "ab", "cd", "ef", "gh", "ij", "kl", "mn", "日本", "x1"]
    fixed = ["new york city hall", "Ab cd ef gh ij kl", "of the mn", "x1 x1 x1 x1", "日本 ab"]
    docs = [("en", None), ("en", ""), (None, "a b. c"), ("fr", " \t\n"), ("en", "w " * 9000)]
    for _ in range(n):
        parts = [pick.choice(fixed) if pick.random() < 0.2 else words[min(int(pick.expovariate(0.4)), 11)] for _ in range(pick.randrange(60))]
        docs.append((pick.choice(["en", "en", "de", None]), "".join(p + pick.choice([" ", " ", " ", "  ", "\t", ", ", "\n"]) for p in parts)))
    return docs


def test_equals_all_phrases(spark, monkeypatch):
    docs = made_up(6, 500)
    table = spark.createDataFrame([(*d, "x", 7) for d in docs], "lang string, text string, phrase string, n int").repartition(4)
    for top, rarity in ((12, phrases.FIRST_RARITY), (60, 20), (10_000, 50)):
        monkeypatch.setattr(phrases, "FIRST_RARITY", rarity)
        want = expected(docs, top, 8)
        assert len(want) > 30
        assert {tuple(r) for r in phrases.collocations(table, top, 8).collect()} == want


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
