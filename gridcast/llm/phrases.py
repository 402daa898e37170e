"""Phrase collocation mining: phrases whose words occur together more often than apart.

A phrase is cut into a first and a second part; its score compares how often it occurs with what
its parts would give by chance, and the worst cut counts. No phrase scores more than the inverse
frequency of its first word. So phrases grow from the rarest first words on (best first), one
word in each pass over the texts, and stop where that bound is below the last score that still
makes the list. Only phrases that grow, or that a listed one must be compared with, are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridcast.llm import text as T
from gridcast.operators.broadcast import broadcast_if_bounded
from gridcast.session import cut_lineage, prepare
from gridcast.sources.tables import table_path

#: Words of the longest phrases, least number of occurrences, and phrases listed per language.
LONGEST, LEAST, TOP = 5, 100, 2000
SCALE = 1000
#: The first pass grows phrases whose first word is at most one in so many.
FIRST_RARITY = 10_000
UNLABELLED = "und"

#: Bytes that end a piece of text, and bytes that are part of words.
BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
INSIDE = ~BREAKS & ~np.isin(np.arange(256), [*b" \t"])

#: Why a phrase is counted: it starts with a phrase that grows, ends with one whose left
#: neighbours are wanted, or is wanted itself. Only frequent words form phrases at all.
ROLES = {"grow": 1, "precede": 2, "count": 4, "frequent": 8}
#: Most cells of a filter, as a power of two: 32 MB at any size of the corpus. Smaller ones have
#: SPARE cells for each phrase.
FILTER_BITS, SPARE = 25, 32


class Words:
    """Words of a chunk of lower-cased texts in languages, and hashes of the phrases they form."""

    def __init__(self, langs: pa.Array, texts: pa.Array) -> None:
        data, offsets = T.text_bytes(texts)
        self.data = T.LOWER[data]
        self.starts, self.ends, first = T.word_spans(self.data, offsets, INSIDE)
        self.codes = T.word_hashes(self.data, self.starts, self.ends)
        self.text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        distinct = pc.fill_null(langs, UNLABELLED).dictionary_encode()
        self.langs, self.lang = distinct.dictionary, distinct.indices.to_numpy()[self.text]
        self.salt = np.array([xxh64_intdigest(x) for x in self.langs.to_pylist()] or [0], np.uint64)[self.lang]
        #: Where the run of words ends that each word can form phrases with.
        self.reach = self._next(np.concatenate([first[1:], np.searchsorted(self.starts, np.flatnonzero(BREAKS[data]))]))

    def _next(self, stops: np.ndarray) -> np.ndarray:
        """The first of ``stops`` after each word."""
        stop = np.zeros(len(self.codes) + 1, bool)
        stop[stops] = True
        places = np.flatnonzero(stop[1:]) + 1
        return np.repeat(places, np.diff(np.concatenate([[0], places])))

    def only(self, frequent: np.ndarray) -> None:
        """Let no phrase hold other words than ``frequent`` ones."""
        rare = np.flatnonzero(~frequent)
        self.reach = np.where(frequent, np.minimum(self.reach, self._next(np.append(rare, len(self.codes)))), 0)

    def phrases(self, size: int) -> np.ndarray:
        """First words of all phrases of ``size`` words."""
        return np.flatnonzero(np.arange(size, len(self.codes) + size) <= self.reach)

    def keys(self, at: np.ndarray, size: int) -> np.ndarray:
        return T.span_hashes(self.codes, at, at + size) ^ self.salt[at]

    def strings(self, at: np.ndarray, size: int) -> pa.Array:
        """The phrases, their words joined by single spaces."""
        found = T.take_spans(self.data, self.starts[at], self.ends[at + size - 1])
        between = [(self.starts[at + k], self.ends[at + k - 1]) for k in range(1, size)]
        other = pa.array(np.any([(lo - hi > 1) | (self.data[hi] != 0x20) for lo, hi in between] or [np.zeros(len(at), bool)], axis=0))
        return pc.replace_with_mask(found, other, pc.replace_substring_regex(found.filter(other), "[ \t]+", " "))


def phrase_filter(wanted: DataFrame) -> np.ndarray:
    """The ROLES of every row of ``wanted`` (role, lang, phrase), in cells by hash: a Bloom filter of
    bounded size. The more it holds, the more phrases are counted in vain, but never too few."""
    n_bits = min(FILTER_BITS, max(3, (SPARE * wanted.count()).bit_length()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words = Words(batch.column("lang"), batch.column("phrase"))
                at = np.searchsorted(words.text, np.arange(batch.num_rows + 1))
                cell = (T.span_hashes(words.codes, at[:-1], at[1:]) ^ words.salt[at[:-1]]) >> np.uint64(64 - n_bits)
                roles = np.array([ROLES[r] for r in batch.column("role").to_pylist()], np.uint64)
                packed = roles << (cell % np.uint64(8) * np.uint64(8))
                yield pa.RecordBatch.from_arrays([pa.array((cell // np.uint64(8)).astype(np.int64)), pa.array(packed.view(np.int64))], ["slot", "cells"])

    slots = wanted.select("role", "lang", "phrase").mapInArrow(scan, "slot long, cells long").groupBy("slot").agg(F.expr("bit_or(cells)").alias("cells")).toArrow()
    cells = np.zeros(1 << (n_bits - 3), "<i8")
    cells[slots.column("slot").to_numpy()] = slots.column("cells").to_numpy()
    return cells.view(np.uint8)


def count_phrases(docs: DataFrame, wanted: np.ndarray | None = None, least: int = LEAST) -> DataFrame:
    """(lang, phrase, size, n) of the phrases in ``docs`` (lang, text) that ``wanted`` asks for and
    that occur ``least`` times or more. Without ``wanted``: all such words, and for each language a
    row without phrase that counts all its words."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def rows(words: Words, at: np.ndarray, size: int) -> pa.RecordBatch:
        _, once, n = np.unique(words.keys(at, size), return_index=True, return_counts=True)
        at = at[once]
        return pa.RecordBatch.from_arrays([words.langs.take(pa.array(words.lang[at])), words.strings(at, size), pa.array(np.full(len(at), size, np.int32)), pa.array(n)],
                                          ["lang", "phrase", "size", "n"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.text_chunks(batches, "text"):
            words = Words(batch.column("lang"), batch.column("text"))
            bits = shared.value
            if bits is None:
                yield rows(words, words.phrases(1), 1)
                n = np.bincount(words.lang, minlength=len(words.langs))
                yield pa.RecordBatch.from_arrays([words.langs, pa.nulls(len(n), pa.string()), pa.array(np.zeros(len(n), np.int32)), pa.array(n, pa.int64())], ["lang", "phrase", "size", "n"])
                continue
            roles = lambda at, size: bits[words.keys(at, size) >> np.uint64(65 - len(bits).bit_length())]
            # Roles of the phrases of the last size that start at each word.
            last = roles(words.phrases(1), 1)
            words.only(last & ROLES["frequent"] > 0)
            for size in range(2, LONGEST + 1):
                at = words.phrases(size)
                own = roles(at, size)
                asked = (last[at] & ROLES["grow"]) | (last[at + 1] & ROLES["precede"]) | (own & ROLES["count"]) > 0
                if asked.any():
                    yield rows(words, at[asked], size)
                last = np.zeros_like(last)
                last[at] = own

    found = docs.select("lang", "text").mapInArrow(scan, "lang string, phrase string, size int, n long")
    return found.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("phrase").isNull() | (F.col("n") >= least))


def _parts(first: str, length: str) -> str:
    return f"array_join(slice(split(phrase, ' '), {first}, {length}), ' ')"


def judge(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """``phrases`` (lang, phrase, size, n, grown, preceded) with what their counts say so far.

    best: least score over all cuts, with the cut and the counts of its parts. Where the count of a
    part is not known yet, its place takes the least that it can be, so that no score is too low.
    unknown: parts without count. bound: what a phrase with the same first word can score at most.
    longer: the most occurrences of any known phrase with one word more.
    """
    counts = phrases.select("lang", "phrase", "n")
    cuts = phrases.where("size > 1").join(totals, "lang").withColumn("cut", F.explode(F.expr("sequence(1, size - 1)")))
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "total", "cut", F.expr(_parts("1", "cut")).alias("first"), F.expr(_parts("cut + 1", "size")).alias("rest"))
    cuts = cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"], "left").join(counts.toDF("lang", "rest", "r"), ["lang", "rest"], "left")
    exact = lambda c: f"cast(coalesce({c}, a) as decimal(38, 0))"
    score = F.expr(f"{SCALE} * {exact('a')} * {exact('total')} div ({exact('l')} * {exact('r')})").alias("score")
    scored = cuts.groupBy("lang", "phrase").agg(
        F.min(F.struct(score, "cut", "l", "r")).alias("best"), F.max(F.when(F.col("cut") == 1, F.col("l"))).alias("lead"),
        F.flatten(F.collect_list(F.expr("filter(array(if(l is null, first, null), if(r is null, rest, null)), x -> x is not null)"))).alias("unknown"))
    inner = F.explode(F.expr(f"array({_parts('1', 'size - 1')}, {_parts('2', 'size')})"))
    longer = phrases.where("size > 2").select("lang", inner.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    known = phrases.join(totals, "lang").join(scored, ["lang", "phrase"], "left").join(longer, ["lang", "phrase"], "left")
    return known.withColumn("bound", F.expr(f"{SCALE} * total div coalesce(lead, n)"))


#: A phrase that never occurs but within one longer phrase is left out in favour of that one.
STANDS_ALONE = f"(size > 1 and (size = {LONGEST} or coalesce(longer, 0) < n))"
SETTLED = f"(size(unknown) = 0 and (size = {LONGEST} or (grown and preceded)))"


def _ranked(judged: DataFrame, top: int) -> DataFrame:
    """The first ``top`` settled phrases of each language, with their rank."""
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("n"), "phrase")
    return judged.where(f"{STANDS_ALONE} and {SETTLED}").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of two to five words of each
    language by score, then by occurrences, then by the bytes of the phrase.

    A phrase occurs ``a`` times, ``least`` or more; l and r count the parts of its worst cut, n all
    words of the language. Phrases do not cross punctuation or line ends; A-Z are lower-cased.
    Phrases that always stand within the same longer phrase are left out. Null texts are empty,
    and documents without language form one of their own.
    """
    slim = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNLABELLED)).alias("lang"), F.col(text_col).alias("text"))
    words = cut_lineage(count_phrases(slim, least=least))
    totals = broadcast_if_bounded(words.where("phrase is null").select("lang", F.col("n").alias("total")))
    phrases = words.where("phrase is not null").selectExpr("*", "false as grown", "false as preceded")
    # Nothing is settled before the third pass; until then only the likeliest phrases grow.
    floors = [SCALE * FIRST_RARITY] * 2
    while True:
        judged = cut_lineage(judge(phrases, totals))
        floor = floors.pop() if floors else 0
        last = _ranked(judged, top).where(F.col("rank") == top).select("lang", F.col("best.score").alias("last"))
        judged = judged.join(broadcast_if_bounded(last), "lang", "left").withColumn("last", F.coalesce("last", F.lit(0)))
        judged = cut_lineage(judged.selectExpr(
            "*", f"not grown and size < {LONGEST} and bound >= greatest(last, {floor}) as grow",
            f"coalesce({STANDS_ALONE} and best.score >= last, false) as listed").withColumn("precede", F.expr(f"listed and not preceded and size < {LONGEST}")))
        asked = [judged.where(role).select(F.lit(role).alias("role"), "lang", "phrase") for role in ("grow", "precede")]
        asked.append(judged.where("listed").select(F.lit("count").alias("role"), "lang", F.explode("unknown").alias("phrase")))
        asked.append(judged.where("size = 1").select(F.lit("frequent").alias("role"), "lang", "phrase"))
        wanted = phrase_filter(reduce(DataFrame.union, asked))
        if not (wanted & ~np.uint8(ROLES["frequent"])).any():
            if floors or floor:
                floors = []
                continue
            break
        known = judged.selectExpr("lang", "phrase", "size", "n", "grown or grow as grown", "preceded or precede as preceded")
        new = count_phrases(slim, wanted, least).join(known.select("lang", "phrase"), ["lang", "phrase"], "left_anti")
        phrases = cut_lineage(known.union(new.selectExpr("lang", "phrase", "size", "n", "false", "false")))
    return _ranked(judged, top).selectExpr("lang", "rank", "phrase", "n as a", "best.l", "best.r", "total as n", "best.score")


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of every language in the documents."""
    prepare(spark)
    return collocations(spark.read.parquet(table_path(data_dir, "documents")))
