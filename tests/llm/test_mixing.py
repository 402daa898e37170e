"""Targets against repeated sharing, and the words that a mix takes against its targets."""

import random
import re
from collections import defaultdict

import pytest

from gridcast.llm.mixing import mix_sources, mixed_documents, source_mix


def shared_targets(sizes):
    """Shares what is left by weight again and again until no source is above its bound."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, fixed = sum(sizes.values()), {}
    while True:
        rest = (total - sum(fixed.values())) / max(1, sum(w for s, w in weight.items() if s not in fixed))
        above = [s for s in names if s not in fixed and weight[s] * rest > 3 * sizes[s]]
        if not above:
            return {s: fixed.get(s, weight[s] * rest) for s in names}
        fixed |= {s: 3 * sizes[s] for s in above}


def test_query_meets_targets(spark, tmp_path):
    pick = random.Random(12)
    sources = ["b", "é", "a", "😀", "￿", None, "tiny", "empty"]
    docs = [(k, " ".join("w" for _ in range(int(pick.paretovariate(0.8) * 5) % 4000)), pick.choices(sources, [40, 5, 9, 4, 3, 3, 0.2, 0])[0]) for k in range(3000)]
    docs += [(5000, None, "empty"), (5001, " \n", "a"), (5002, "x " * 90000, "b")] + [(6000 + k, "one two three", "b") for k in range(2500)]
    spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, size int").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    rows = source_mix(spark, str(tmp_path)).collect()
    size = {d: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t, _ in docs}
    source, of, smallest = {d: s for d, _, s in docs}, defaultdict(int), {}
    for d, n in size.items():
        of[source[d]] += n
    targets, taken = shared_targets(of), defaultdict(int)
    assert len(rows) == len(docs)
    for r in rows:
        assert (r["size"], r.source_size) == (size[r.doc_id], of[source[r.doc_id]])
        assert r.target == pytest.approx(targets[source[r.doc_id]])
        assert r.taken in [k * r["size"] for k in range(4)]
        taken[source[r.doc_id]] += r.taken
    for s, target in targets.items():
        assert abs(taken[s] - target) <= max(20, 0.002 * target), s
    assert {tuple(r) for r in source_mix(spark, str(tmp_path)).collect()} == {tuple(r) for r in rows}


def test_mix_repeats_documents(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", "u"), (2, "d", "y", None), (3, None, "y", "v")], "doc_id long, text string, source string, id string")
    out = mixed_documents(docs)
    assert out.columns == [*docs.columns, "copy"]
    want = {r.id: r.copies for r in mix_sources(docs).collect()}
    assert {r.doc_id: r["count"] for r in out.groupBy("doc_id").count().collect()} == {d: n for d, n in want.items() if n}
    assert mixed_documents(docs.limit(0)).count() == 0


def test_rows_without_id_are_mixed_too(spark):
    rows = [(1, "a b c", "s"), (None, "d e", "s"), (None, "d e", "s"), (None, "f", "s"), (2, "g h", "s")]
    mixed = mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted(map(str, mixed.collect())) == sorted(f"Row(doc_id={d}, text={t!r}, source={s!r}, copy=1)" for d, t, s in rows)
