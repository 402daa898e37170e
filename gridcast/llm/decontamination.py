"""Benchmark decontamination: find and cut passages of test items in training documents.

The items' word windows form a hash set that is broadcast in blocks of bounded size. One scan
of the documents per block looks up every window of theirs, compares the words of each hit
with the item's, and yields the word spans and items found. Almost always one block holds all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import text as T
from gridcast.session import cut_lineage, prepare
from gridcast.sources.tables import table_path

#: Windows broadcast at once; each takes about 100 bytes.
BLOCK_WINDOWS = 500_000
SPANS = "array<struct<first:int,last:int,from:int,to:int>>"
#: Bits of the table that sorts out almost all windows before the hash set is searched.
FILTER_BITS = 22


def item_windows(items: DataFrame, item_col: str, text_col: str, length: int) -> DataFrame:
    """(item, n, h, words): every window of ``length`` words of each item; the whole item if it
    has fewer. An item without words, or null, has none. Windows of an item without id are
    searched like others but can't be reported by name."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.text_chunks(batches, "text"):
            data, offsets = T.text_bytes(batch.column("text"))
            data = T.LOWER[data]
            starts, ends, first = T.word_spans(data, offsets, T.LETTERED)
            codes = T.word_hashes(data, starts, ends)
            rows: list[tuple] = []
            for i, item in enumerate(batch.column("item").to_pylist()):
                words = [data[s:e].tobytes() for s, e in zip(starts[first[i]:first[i + 1]], ends[first[i]:first[i + 1]])]
                n = min(length, len(words))
                at = np.arange(len(words) - n + 1 if n else 0)
                hashes = T.span_hashes(codes[first[i]:first[i + 1]], at, at + n).astype(np.int64)
                rows += [(item, n, h, b" ".join(words[k:k + n])) for k, h in zip(at.tolist(), hashes.tolist())]
            columns = list(zip(*rows)) or [[]] * 4
            kinds = (pa.string(), pa.int32(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["item", "n", "h", "words"])

    slim = items.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    return slim.mapInArrow(cut, "item string, n int, h long, words binary").distinct()


def _hits(data: np.ndarray, offsets: np.ndarray, block: dict) -> tuple[np.ndarray, list[list[tuple]], list[set]]:
    """Words per text, merged spans of hit words with their bytes, and the items found."""
    data = T.LOWER[data]
    starts, ends, first = T.word_spans(data, offsets, T.LETTERED)
    codes = T.word_hashes(data, starts, ends)
    spans: list[list[tuple]] = [[] for _ in offsets[1:]]
    items: list[set] = [set() for _ in offsets[1:]]
    for n, (maybe, known) in block.items():
        at, text = T.windows(first, n)
        h = T.span_hashes(codes, at, at + n)
        found = np.flatnonzero(maybe[h >> np.uint64(64 - FILTER_BITS)])
        for k, key in zip(found.tolist(), h[found].astype(np.int64).tolist()):
            if key in known:
                a, t = int(at[k]), int(text[k])
                words = b" ".join(data[starts[w]:ends[w]].tobytes() for w in range(a, a + n))
                if owners := known[key].get(words):
                    spans[t].append((a - int(first[t]), a - int(first[t]) + n))
                    items[t] |= owners - {None}
    merged: list[list[tuple]] = []
    for t, found_here in enumerate(spans):
        out: list[list[int]] = []
        for lo, hi in sorted(found_here):
            if out and lo <= out[-1][1]:
                out[-1][1] = max(hi, out[-1][1])
            else:
                out.append([lo, hi])
        base = int(first[t])
        merged.append([(lo, hi, int(starts[base + lo] - offsets[t]), int(ends[base + hi - 1] - offsets[t])) for lo, hi in out])
    return np.diff(first), merged, items


def find_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", length: int = 10) -> DataFrame:
    """``docs`` with the columns ``_n_words`` long, ``_spans`` (runs of hit words: first word,
    word after the last, and their bytes in the text) and ``_items`` (items with a hit).

    Windows that overlap or touch make one span. A null or empty text has no words; repeated
    rows are judged each on its own. Without items nothing is hit.
    """
    spark = docs.sparkSession
    table = cut_lineage(item_windows(items, item_col, item_text_col, length))
    blocks = max(1, -(-table.count() // BLOCK_WINDOWS))
    out = docs.withColumns({"_n_words": F.lit(0).cast("long"), "_spans": F.lit(None).cast(f"array<{SPANS}>"),
                            "_items": F.lit(None).cast("array<array<string>>")})
    for k in range(blocks):
        rows = table.where(F.pmod("h", F.lit(blocks)) == k).collect()
        shared = spark.sparkContext.broadcast([(r.item, r.n, r.h, bytes(r.words)) for r in rows])

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            block: dict = {}
            for item, n, h, words in shared.value:
                maybe, known = block.setdefault(n, (np.zeros(1 << FILTER_BITS, bool), {}))
                maybe[(h % (1 << 64)) >> (64 - FILTER_BITS)] = True
                known.setdefault(h, {}).setdefault(words, set()).add(item)
            for batch in T.text_chunks(batches, text_col):
                n_words, spans, found = _hits(*T.text_bytes(batch.column(text_col)), block)
                old = {c: batch.column(c).to_pylist() for c in ("_spans", "_items")}
                new = {"_n_words": n_words, "_spans": [[*(o or []), [dict(zip(("first", "last", "from", "to"), s)) for s in x]] for o, x in zip(old["_spans"], spans)],
                       "_items": [[*(o or []), sorted(x)] for o, x in zip(old["_items"], found)]}
                columns = [pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name) for f in batch.schema]
                yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

        out = out.mapInArrow(scan, out.schema)
        if k + 1 < blocks:  # so that one task never holds two blocks
            out = cut_lineage(out)
    return out.withColumns({"_spans": F.array_sort(F.flatten("_spans")), "_items": F.array_sort(F.array_distinct(F.flatten("_items")))})


def hit_words(spans: str) -> F.Column:
    """Number of words in the union of sorted spans."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("reach"))
    step = lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0), s["last"] - F.greatest(s["first"], a["reach"]))).cast("long").alias("n"),
                                 F.greatest(a["reach"], s["last"]).alias("reach"))
    return F.aggregate(spans, start, step, lambda a: a["n"])


def cut_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", length: int = 10) -> DataFrame:
    """``docs`` without the passages of ``items``: hit spans leave the text (white space stands
    in their place), and a document of which no word is left goes. Others stay as they are."""
    found = find_passages(docs, items, text_col, length=length)
    # Spans count bytes of UTF-8, so the text is cut as binary.
    data = F.encode(text_col, "UTF-8")
    start = F.struct(F.lit("").cast("binary").alias("kept"), F.lit(0).alias("at"))
    piece = lambda a, to: F.substring(data, a["at"] + 1, F.greatest(F.lit(0), to - a["at"]))
    step = lambda a, s: F.struct(F.concat(a["kept"], piece(a, s["from"]), F.lit("\n").cast("binary")).alias("kept"),
                                 F.greatest(a["at"], s["to"]).alias("at"))
    rest = lambda a: F.decode(F.concat(a["kept"], piece(a, F.octet_length(text_col))), "UTF-8")
    kept = found.where((F.size("_spans") == 0) | (hit_words("_spans") < F.col("_n_words")))
    clean = F.when(F.size("_spans") == 0, F.col(text_col)).otherwise(F.aggregate("_spans", start, step, rest))
    return kept.withColumn(text_col, clean).select(*docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    prepare(spark)
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return found.select("doc_id", F.col("_n_words").alias("n_words"), hit_words("_spans").alias("n_hit"),
                        F.size("_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("_items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("_spans") > 0).alias("contaminated"))
