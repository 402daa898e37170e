"""Groups of near copies against a comparison of all pairs."""

import random
import re

import numpy as np
import xxhash

from gridcast.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def components(prints, radius):
    parent = {d: d for d in prints}
    def top(d):
        return d if parent[d] == d else top(parent[d])
    ids = sorted(prints)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= radius:
                x, y = top(a), top(b)
                parent[max(x, y)] = min(x, y)
    return {d: top(d) for d in ids}


def test_query_equals_all_pairs(spark, tmp_path):
    pick = random.Random(5)
    base = [" ".join(pick.choice(["Ab", "çd", "ef", "x y", "GH"]) for _ in range(300)) for _ in range(4)]
    texts = [None, "", " \n", "one", "One two", "one\ttwo"]
    for b in base:
        for _ in range(25):
            w = b.split(" ")
            w[pick.randrange(len(w))] = "new"
            texts.append(" ".join(w))
    rows = [(k * 7 % 1009, t, "x") for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    prints = {d: plain_fingerprint(t) for d, t, _ in rows}
    roots = components(prints, 2)
    got = {tuple(r) for r in simhash.document_groups(spark, str(tmp_path)).collect()}
    assert got == {(d, f"{prints[d]:016x}", roots[d]) for d in prints}
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(roots.values())


def test_large_shard_is_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_SIZE", 8)
    pick = random.Random(8)
    values = {0, 1 << 63, *(sum(1 << b for b in pick.sample(range(64), pick.randrange(1, 5))) for _ in range(300))}
    rows = [(v - (v >> 63 << 64),) for v in values]
    links = simhash.near_links(spark.createDataFrame(rows, "fingerprint long"), 2)
    found = simhash.component_roots(links).collect()
    want = components({v: v for v in values}, 2)
    groups = {}
    for r in found:
        groups.setdefault(r.root, set()).add(r.node % (1 << 64))
    expected = {}
    for v, root in want.items():
        expected.setdefault(root, set()).add(v)
    assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in expected.values() if len(g) > 1)


def test_long_chain_is_one_component(spark):
    edges = spark.range(500).selectExpr("id as a", "id + 1 as b")
    assert {r.root for r in simhash.component_roots(edges).select("root").distinct().collect()}.__len__() == 1


def test_trees_find_exactly_the_close_pairs():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 12, 500).astype(np.uint64))
    shard = np.sort(np.arange(len(values)) % 3)
    a, b = simhash.bk_links(values, shard, 2)
    want = {(i, j) for i in range(len(values)) for j in range(i + 1, len(values))
            if shard[i] == shard[j] and int(values[i] ^ values[j]).bit_count() <= 2}
    assert set(zip(a.tolist(), b.tolist())) == want and len(a) == len(want)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
