"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

Equal fingerprints are merged first. Two fingerprints within the radius agree on at least two
of radius + 2 blocks of their bits, so each pair of blocks deals all fingerprints into shards
that no link leaves. A shard that many fingerprints share is dealt on into parts, and every
two parts meet in a shard of their own: no task gets more than a bounded tree, and no link is
lost. Within a shard a BK-tree (children keyed by the distance to their parent) is searched
along the edges that the radius allows. Shards yield a spanning forest of their links, never
all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.components import component_roots
from gridcast.llm.text import text_chunks
from gridcast.session import cut_lineage, prepare
from gridcast.sources.tables import table_path

#: Fingerprints of one part of a shard, on average.
PART_SIZE = 400
SEED = 42


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a text as a signed 64-bit number; zero without words."""
    words = (text or b"").lower().split()
    if len(words) > shingle:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
    else:
        shingles = iter([b" ".join(words)] if words else [])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], dtype=">u8")
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(id, fingerprint) of every row."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            found = [fingerprint(t, shingle) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64())], ["id", "fingerprint"])

    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return slim.mapInArrow(scan, "id long, fingerprint long")


def bk_links(values: np.ndarray, shard: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (a < b) of distinct values of the same shard at most ``radius`` bits apart.

    ``shard`` is sorted. The trees of all shards grow level by level at once: the first value
    of each group becomes a node, the others part by their distance to it.
    """
    n = len(values)
    parent, edge, root = np.full(n, -1), np.zeros(n, np.int64), np.zeros(n, np.int64)
    rest, group, level = np.arange(n), shard, 0
    while len(rest):
        head = np.r_[True, group[1:] != group[:-1]]
        node = rest[head][np.cumsum(head) - 1]
        if level == 0:
            root = node
        node, rest = node[~head], rest[~head]
        distance = np.bitwise_count(values[rest] ^ values[node]).astype(np.int64)
        parent[rest], edge[rest] = node, distance  # the last level at which a value is dealt counts
        order = np.lexsort((rest, distance, node))
        rest, group, level = rest[order], (node * 65 + distance)[order], level + 1
    children = np.argsort(parent, kind="stable")
    begin = np.searchsorted(parent[children], np.arange(n + 1))
    query, node, links = np.arange(n), root, []
    while len(query):
        distance = np.bitwise_count(values[query] ^ values[node]).astype(np.int64)
        near = (distance <= radius) & (query < node)
        links.append((query[near], node[near]))
        counts = begin[node + 1] - begin[node]
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        child = children[np.repeat(begin[node], counts) + place]
        keep = np.abs(edge[child] - np.repeat(distance, counts)) <= radius
        query, node = np.repeat(query, counts)[keep], child[keep]
    return np.concatenate([x for x, _ in links]), np.concatenate([x for _, x in links])


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of n nodes is linked to, over any number of links."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        if (label[a] == low).all() and (label[b] == low).all():
            return label
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """(a, b): links that connect all fingerprints within ``radius`` bits of each other, a
    spanning forest for each shard. ``prints`` has distinct values in column fingerprint."""
    bounds = [64 * k // (radius + 2) for k in range(radius + 3)]
    blocks = [((1 << hi) - (1 << lo)) for lo, hi in zip(bounds, bounds[1:])]
    masks = [(a | b) - (((a | b) >> 63) << 64) for a, b in combinations(blocks, 2)]
    shards = F.array(*[F.struct(F.lit(k).alias("k"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(masks)])
    dealt = prints.select("fingerprint", F.explode(shards).alias("shard"))
    parts = F.ceil(F.col("n") / PART_SIZE).cast("int")
    shared = dealt.groupBy("shard").agg(F.count("*").alias("n")).where("n > 1").select("shard", parts.alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint"), "parts").cast("int")
    met = (dealt.join(shared, "shard").withColumn("part", part)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .groupBy("shard", F.least("part", "other").alias("lo"), F.greatest("part", "other").alias("hi"))
           .agg(F.collect_list("fingerprint").alias("values")).where("size(values) > 1").select("values"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("values")
            sizes = np.diff(column.offsets.to_numpy())
            flat = column.flatten().to_numpy().astype(np.int64).view(np.uint64)
            ends = np.cumsum(sizes)
            run = np.cumsum(sizes.astype(np.int64) ** 2) // 2_000_000  # bounds the pairs looked at together
            edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(sizes)]
            for lo, hi in zip(edges, edges[1:]):
                if hi > lo:
                    values = flat[ends[lo] - sizes[lo]:ends[hi - 1]]
                    a, b = bk_links(values, np.repeat(np.arange(hi - lo), sizes[lo:hi]), radius)
                    label = _forest(len(values), a, b)
                    linked = np.flatnonzero(label != np.arange(len(values)))
                    pair = values.view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(pair[linked]), pa.array(pair[label[linked]])], ["a", "b"])

    return met.mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, radius: int = 2) -> DataFrame:
    """(id, fingerprint, component): each row's SimHash and the smallest id that it is linked to.

    Texts are lower-cased (A-Z) and cut at white space; null and empty texts have fingerprint
    zero and are linked like others. Rows whose id is null get a component only from others.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("id").alias("first")))
    roots = component_roots(near_links(distinct.select("fingerprint"), radius)).toDF("fingerprint", "root")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component"))
    return prints.join(rooted.join(smallest, "root").select("fingerprint", "component"), "fingerprint").select("id", "fingerprint", "component")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with the row of smallest id of each group of near copies. Rows without id stay."""
    found = near_duplicates(docs, id_col, text_col, shingle, radius)
    copies = found.where("id <> component").select(F.col("id").alias("_copy")).distinct()
    return docs.join(copies.hint("shuffle_hash"), F.col(id_col).cast("long") == F.col("_copy"), "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies that it belongs to."""
    prepare(spark)
    found = near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
