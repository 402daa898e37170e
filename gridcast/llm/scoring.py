"""Language-model scores of documents: prediction by partial matching, and a unigram base.

The model predicts each byte from the five bytes before it. Counts of all six-byte sequences in
the training texts form a trie of contexts. A byte that its longest known context has not seen
costs an escape (as likely as the context has distinct followers), and the next shorter context
then predicts it without the bytes that the longer one has ruled out.

The trie is kept as sorted arrays of the sequences that occur, so it grows with the corpus. It is
broadcast in blocks by the last two context bytes. Each block scores the bytes that follow its own
contexts, and the scores of a text are added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import text as T
from gridcast.session import cut_lineage, prepare
from gridcast.sources.tables import table_path

#: Bytes of context. Sequences of one byte more are counted, as numbers of 64 bits: 7 at most.
ORDER = 5
#: Sequences broadcast at once, about 30 bytes each, unless two last context bytes alone have more.
BLOCK_SEQUENCES = 3_000_000
#: Words whose counts are broadcast; the occurrences of rarer ones are joined with theirs.
FREQUENT_WORDS = 1_000_000
#: Stands for the end of a text among the hashes of words.
END = 0


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the ORDER bytes before it (zero before the text) as one number."""
    grams = data.astype(np.uint64)
    for back in range(1, ORDER + 1):
        earlier = np.zeros(len(data), np.uint64)
        earlier[back:] = data[:-back]
        begin = (offsets[:-1, None] + np.arange(back)).ravel()
        earlier[begin[begin < len(data)]] = 0
        grams |= earlier << np.uint64(8 * back)
    return grams


def _counted(docs: DataFrame, keys) -> DataFrame:
    """(key, n): how often each of the numbers that ``keys`` finds in a chunk of texts occurs."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.text_chunks(batches, "text"):
            data, offsets = T.text_bytes(batch.column("text"))
            key, n = np.unique(keys(T.LOWER[data], offsets), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key.astype(np.int64)), pa.array(n)], ["key", "n"])

    return docs.mapInArrow(scan, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


@dataclass
class Contexts:
    """All known contexts of one length, sorted, and the sequences of a context and its next byte.

    The other arrays are logarithms to base 10. ``count`` belongs to ``sequences``, the rest to
    ``known``: a byte costs ``count - whole`` after its context, an unseen one ``escape``. After an
    escape, ``next_whole`` and ``next_escape`` hold for the context shorter by one byte, without the
    bytes ruled out."""

    sequences: np.ndarray
    count: np.ndarray
    known: np.ndarray
    whole: np.ndarray
    escape: np.ndarray
    next_whole: np.ndarray
    next_escape: np.ndarray


def _find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``values``, and which of them are there."""
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return at, values[at] == wanted


def _shares(n: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithms of the whole and of an escape's share of it; nothing left costs nothing."""
    whole = np.log10(np.maximum(n + kinds, 1))
    return whole.astype(np.float32), np.where(kinds > 0, np.log10(np.maximum(kinds, 1)) - whole, 0).astype(np.float32)


def context_trie(pairs: np.ndarray, pair_n: np.ndarray, grams: np.ndarray, n: np.ndarray) -> list[Contexts]:
    """Contexts of 0 to ORDER bytes. ``pairs`` are all sequences of two bytes in the training
    texts, ``grams`` those of ORDER + 1 bytes, complete for each two last context bytes in them."""
    trie: list[Contexts] = []
    for order in range(ORDER + 1):
        source, source_n = (pairs, pair_n) if order < 2 else (grams, n)
        keep = np.uint64((1 << 8 * (order + 1)) - 1)
        sequences, at = np.unique(source & keep, return_inverse=True)
        count = np.bincount(at, source_n, len(sequences))
        known, first, kinds = np.unique(sequences >> np.uint64(8), return_index=True, return_counts=True)
        total = np.add.reduceat(count, first) if len(first) else count
        left, left_kinds = np.zeros((2, len(known)))
        if order and len(known):
            shorter, _ = _find(trie[-1].known, known & (keep >> np.uint64(16)))
            ruled_out = np.add.reduceat(below[_find(trie[-1].sequences, sequences & (keep >> np.uint64(8)))[0]], first)
            left, left_kinds = below_total[shorter] - ruled_out, below_kinds[shorter] - kinds
        trie.append(Contexts(sequences, np.log10(count).astype(np.float32), known, *_shares(total, kinds), *_shares(left, left_kinds)))
        below, below_total, below_kinds = count, total, kinds
    return trie


def byte_costs(grams: np.ndarray, trie: list[Contexts]) -> np.ndarray:
    """log10 probability of the last byte of each of ``grams`` after the bytes before it."""
    cost, rest = np.zeros(len(grams)), np.arange(len(grams))
    whole, escape = np.zeros((2, len(grams)))
    escaped = np.zeros(len(grams), bool)
    for order in reversed(range(len(trie))):
        level = trie[order]
        if not len(level.known):
            continue
        own = grams[rest] & np.uint64((1 << 8 * (order + 1)) - 1)
        context, known = _find(level.known, own >> np.uint64(8))
        place, seen = _find(level.sequences, own)
        before = escaped[rest]
        cost[rest] += np.where(seen, level.count[place] - np.where(before, whole[rest], level.whole[context]),
                               np.where(known, np.where(before, escape[rest], level.escape[context]), 0))
        whole[rest], escape[rest] = level.next_whole[context], level.next_escape[context]
        escaped[rest] = known
        rest = rest[~seen]
    # Bytes that no training text has are as likely as each other.
    cost[rest] -= np.log10(256 - len(trie[0].sequences)) if len(rest) else 0
    return cost


def _blocks(grams: DataFrame, pair: Column) -> list[tuple[int, int]]:
    """(lo, hi) of each block: it has each ``pair`` of last context bytes from lo to hi - 1. These have
    BLOCK_SEQUENCES sequences together at most, unless it is one pair."""
    sizes = grams.groupBy(pair.alias("pair")).agg(F.count("*").alias("n")).collect()
    edges, free = [0], BLOCK_SEQUENCES
    for r in sorted(sizes):
        if r.n > free and free < BLOCK_SEQUENCES:
            edges.append(r.pair)
            free = BLOCK_SEQUENCES
        free -= r.n
    return list(zip(edges, [*edges[1:], 1 << 16]))


def _numbers(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    rows = counts.select("key", "n").toArrow()
    return rows["key"].to_numpy().astype(np.uint64), rows["n"].to_numpy()


def byte_scores(docs: DataFrame, train: DataFrame) -> DataFrame:
    """(id, score): log10 probability of each text of ``docs`` by a model of ``train``, both
    (id, text); in several rows to be added up if the model takes several blocks."""
    counts = cut_lineage(_counted(train, _grams))
    pairs = _numbers(counts.groupBy(F.col("key").bitwiseAND(0xFFFF).alias("key")).agg(F.sum("n").alias("n")))
    pair, parts = F.shiftright("key", 8).bitwiseAND(0xFFFF), []
    for lo, hi in _blocks(counts, pair):
        trie = context_trie(*pairs, *_numbers(counts.where((pair >= lo) & (pair < hi))))
        shared = docs.sparkSession.sparkContext.broadcast((lo, hi, trie))

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            lo, hi, trie = shared.value
            for batch in T.text_chunks(batches, "text"):
                data, offsets = T.text_bytes(batch.column("text"))
                grams = _grams(T.LOWER[data], offsets)
                last = grams >> np.uint64(8) & np.uint64(0xFFFF)
                here = (last >= lo) & (last < hi)
                # Most sequences of a chunk occur in it many times.
                distinct, at = np.unique(grams[here], return_inverse=True)
                sums = np.zeros(len(data) + 1)
                sums[1:][here] = byte_costs(distinct, trie)[at]
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(np.cumsum(sums)[offsets]))], ["id", "score"])

        parts.append(docs.mapInArrow(scan, "id long, score double"))
    return reduce(DataFrame.union, parts)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = T.word_spans(data, offsets, T.SPACED)
    return T.word_hashes(data, starts, ends), first


def _words_and_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.append(_words(data, offsets)[0].astype(np.int64), np.full(len(offsets) - 1, END))


def unigram_scores(docs: DataFrame, train: DataFrame) -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base): rows to be added up by id, except
    train_tokens, which all have. A token is a word or the end of a text; its probability is
    (count in ``train`` + 1) / (tokens of train + distinct tokens of train + 1)."""
    counts = cut_lineage(_counted(train, _words_and_ends))
    levels = counts.groupBy(F.floor(F.log2("n")).alias("level")).agg(F.count("*").alias("kinds"), F.sum("n").alias("n")).collect()
    total, kinds = sum(r.n for r in levels), sum(r.kinds for r in levels)
    least = 2 ** min((k for k in range(65) if sum(r.kinds for r in levels if r.level >= k) <= FREQUENT_WORDS))
    often = counts.where(F.col("n") >= least).toArrow().sort_by("key")
    shared = docs.sparkSession.sparkContext.broadcast((often["key"].to_numpy(), often["n"].to_numpy()))
    whole = float(total + kinds + 1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = shared.value
        keys, n = np.append(keys, np.iinfo(np.int64).max), np.append(n, 0)
        for batch in T.text_chunks(batches, "text"):
            data, offsets = T.text_bytes(batch.column("text"))
            words, first = _words(T.LOWER[data], offsets)
            words = np.insert(words.astype(np.int64), first[1:], END)
            first = first + np.arange(len(first))
            at = np.searchsorted(keys[:-1], words)
            often = keys[at] == words
            known = np.r_[0, np.cumsum(often)][first]
            base = np.r_[0, np.cumsum(np.where(often, np.log10((n[at] + 1) / whole), 0))][first]
            rare = pa.ListArray.from_arrays(pa.array(first - known, pa.int32()), pa.array(words[~often]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, (np.diff(first), np.diff(known), np.diff(base))), rare],
                                             ["id", "n_tokens", "n_known", "base", "rare"])

    found = cut_lineage(docs.mapInArrow(scan, "id long, n_tokens long, n_known long, base double, rare array<long>"))
    rare = found.select("id", F.explode("rare").alias("key")).join(counts.where(F.col("n") < least), "key", "left")
    n = F.coalesce("n", F.lit(0))
    rest = rare.select("id", F.lit(0).alias("n_tokens"), (n > 0).cast("long").alias("n_known"), F.log10((n + 1) / whole).alias("base"))
    return found.drop("rare").union(rest).withColumn("train_tokens", F.lit(total).cast("long"))


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) of all ``docs``, by models of
    those that are not ``held_out``. A null text is scored as an empty one, which has an end
    but no bytes. Rows that share an id are scored together, as one sum."""
    slim = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    every, train = slim(docs), slim(docs.where(~held_out))
    base = unigram_scores(every, train).withColumn("score", F.lit(0.0))
    rows = base.unionByName(byte_scores(every, train), allowMissingColumns=True)
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_known")]
    return rows.groupBy("id").agg(*sums, F.max("train_tokens").alias("train_tokens"), F.sum("base").alias("base_score"), F.sum("score").alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is to models of six sevenths of the corpus."""
    prepare(spark)
    held_out = lambda c: F.coalesce(F.crc32(F.col(c).cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scores = score_documents(spark.read.parquet(table_path(data_dir, "documents")), held_out("doc_id"))
    return scores.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
