"""Substring dedup: cut passages that an earlier document has already.

A passage counts as repeated from 50 words on. Every run of 50 words has an anchor: the phrase
of 16 words in it whose hash is lowest, so equal runs have equal anchors. Anchors that occur in
two documents or more go to the documents that have them. Each chunk of documents streams through
an Aho-Corasick automaton of its own anchors, which locates every run that may recur, so the work
for a document does not depend on how much the rest of the corpus repeats. The hashes of these runs
alone are then compared between documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm import text as T
from gridcast.operators.broadcast import MAX_BROADCAST_ROWS
from gridcast.session import cut_lineage, prepare
from gridcast.sources.tables import table_path

#: Words of a run and of its anchor.
RUN, PHRASE = 50, 16
#: Phrases of one automaton, which takes about 700 bytes for each. Only a very long text has more.
SHARD_PHRASES = 200_000


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the first lowest value among values[i:i + width], for every i."""
    best, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        reach += step
    return best


def _runs(column: pa.Array) -> tuple[np.ndarray, ...]:
    """For a chunk of texts: first word of each text, hashes of all words, a letter for each
    word, and every run with its text and the place of its anchor."""
    data, offsets = T.text_bytes(column)
    starts, ends, first = T.word_spans(data, offsets, T.SPACED)
    codes = T.word_hashes(data, starts, ends)
    letters = (codes >> np.uint64(59)).astype(np.uint8) + 64
    run, text = T.windows(first, RUN)
    if len(run):
        place = np.arange(len(codes) - PHRASE + 1)
        anchor = _lowest(T.span_hashes(codes, place, place + PHRASE), RUN - PHRASE + 1)[run]
    else:
        anchor = run
    return first, codes, letters, run, text, anchor


def recurring_phrases(docs: DataFrame) -> DataFrame:
    """(id, phrases): anchors of the runs of each document that occur in one of another ``id`` too."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.text_chunks(batches, "text"):
            _, _, letters, _, text, anchor = _runs(batch.column("text"))
            anchor, once = np.unique(anchor, return_index=True)
            flat = letters[anchor[:, None] + np.arange(PHRASE)].tobytes()
            bounds = np.arange(len(anchor) + 1, dtype=np.int32) * PHRASE
            phrase = pa.StringArray.from_buffers(len(anchor), pa.py_buffer(bounds), pa.py_buffer(flat))
            yield pa.RecordBatch.from_arrays([phrase, batch.column("id").take(pa.array(text[once]))], ["phrase", "id"])

    same = Window.partitionBy("phrase")
    spread = docs.mapInArrow(scan, "phrase string, id long").withColumns({"lo": F.min("id").over(same), "hi": F.max("id").over(same)})
    return spread.where("lo < hi").groupBy("id").agg(F.collect_set("phrase").alias("phrases"))


def _automata(phrases: list[str]) -> Iterator[ahocorasick.Automaton]:
    for k in range(0, len(phrases), SHARD_PHRASES):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for phrase in phrases[k:k + SHARD_PHRASES]:
            automaton.add_word(phrase)
        automaton.make_automaton()
        yield automaton


def locate_runs(docs: DataFrame) -> DataFrame:
    """(id, places, hashes): runs of each document whose anchor is one of the ``phrases`` that come
    with it or with a document beside it."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.text_chunks(batches, "text"):
            first, codes, letters, run, text, anchor = _runs(batch.column("text"))
            located = np.zeros(len(codes) + 1, bool)
            # A phrase across the border of two texts is no run's anchor.
            stream = letters.tobytes().decode("ascii")
            for automaton in _automata(batch.column("phrases").flatten().unique().to_pylist()):
                ends = np.fromiter((end for end, _ in automaton.iter(stream)), np.int64)
                located[ends + 1 - PHRASE] = True
            found = located[anchor]
            run, text = run[found], text[found]
            hashes = T.span_hashes(codes, run, run + RUN).astype(np.int64)
            rows, begin = np.unique(text, return_index=True)
            lists = [pa.ListArray.from_arrays(pa.array(np.append(begin, len(run)), pa.int32()), pa.array(x))
                     for x in ((run - first[text]).astype(np.int32), hashes)]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)), *lists], ["id", "places", "hashes"])

    return docs.mapInArrow(scan, "id long, places array<int>, hashes array<long>")


def split_by_id(docs: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents whose id is among those of ``keys``, and the others, so that a join with ``keys``
    moves no more texts than it has to. With too many ids to broadcast, all count as the first."""
    if keys.count() > MAX_BROADCAST_ROWS:
        return docs, docs.limit(0)
    ids = F.broadcast(keys.select("id"))
    return docs.join(ids, "id", "left_semi"), docs.join(ids, "id", "left_anti")


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_removed, text): each text without the words of runs that occur in a
    document of smaller id too; the words kept are joined by single spaces.

    Runs are judged on the texts as given, so a passage stays in the first document that has it,
    also if it occurs there twice. Null and short texts lose nothing, nor do rows without id.
    """
    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    named = slim.where("id is not null")
    phrases = cut_lineage(recurring_phrases(named))
    runs = cut_lineage(locate_runs(split_by_id(named, phrases)[0].join(phrases.hint("shuffle_hash"), "id")))
    first = runs.select("id", F.explode("hashes").alias("hash")).groupBy("hash").agg(F.min("id").alias("lo"))
    each = runs.select("id", F.explode(F.arrays_zip("places", "hashes")).alias("run")).select("id", "run.places", F.col("run.hashes").alias("hash"))
    repeated = each.join(first, "hash").where("id > lo")
    places = cut_lineage(repeated.groupBy("id").agg(F.collect_set("places").alias("places")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.text_chunks(batches, "text"):
            rows = []
            for text, places in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("places")):
                words = (text or b"").split()
                n = len(words)
                if places.is_valid:
                    edge = np.zeros(n + 1, np.int64)
                    at = places.values.to_numpy()
                    edge[at] += 1
                    edge[at + RUN] -= 1
                    words = [w for w, covered in zip(words, np.cumsum(edge).tolist()) if not covered]
                rows.append((n, n - len(words), b" ".join(words)))
            n_words, n_removed, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "text"])

    touched, whole = split_by_id(slim, places)
    marked = touched.join(places.hint("shuffle_hash"), "id", "left").unionByName(whole, allowMissingColumns=True)
    return marked.mapInArrow(cut, "id long, n_words long, n_removed long, text string")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in passages of earlier ones, and a digest of the rest."""
    prepare(spark)
    kept = cut_repeats(spark.read.parquet(table_path(data_dir, "documents")))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
