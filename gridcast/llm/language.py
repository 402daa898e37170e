"""Language identification with one Bloom filter of byte sequences per language.

The filters are bit-sliced: they share their slots, and bit l of a slot belongs to language l.
One look-up per hash function thus tells all languages that have a sequence; beyond 64 languages
a slot takes several words, and it is one look-up for each. For each language
the share of a text's sequences that its filter holds, less what chance alone would give,
decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import text as T
from gridcast.session import prepare
from gridcast.sources.tables import table_path

#: Bytes of a sequence; hash functions of the filters; bits that a sequence gets on average.
GRAM, HASHES, BITS = 5, 3, 12
#: A sequence belongs to a language if it occurs in this share of its documents.
LEAST_SHARE = 0.01
UNKNOWN = "und"
#: A text fits a language if it scores this share of what the language's documents mostly do. Texts
#: in other languages score about a tenth, as related ones have some sequences in common.
LEAST_FIT = 0.25


@dataclass
class LanguageFilters:
    """Language l has bit l % 64 of every slot in ``slots[l // 64]``; ``chance`` is how often a
    sequence that a language does not have is found in its filter."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray


def _gram_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all byte sequences, and the text of each. White space counts as one kind."""
    data = np.where(T.SPACED[data], T.LOWER[data], 32).astype(np.uint64)
    at, text = T.windows(offsets, GRAM)
    packed = np.zeros(max(len(data) - GRAM + 1, 0), np.uint64)
    for k in range(GRAM):
        packed |= data[k:k + len(packed)] << np.uint64(8 * k)
    return T.mix(packed[at] + np.uint64(1)), text


def _slots(hashes: np.ndarray, size: int) -> list[np.ndarray]:
    step = hashes >> np.uint64(32) | np.uint64(1)
    return [((hashes + np.uint64(k) * step) & np.uint64(size - 1)).astype(np.int64) for k in range(HASHES)]


def _bit(words: np.ndarray, language: int) -> np.ndarray:
    return words[language // 64] >> np.uint64(language % 64) & np.uint64(1)


def train_filters(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> LanguageFilters:
    """Filters of the languages in ``docs``, from all documents that have an id and a language."""
    labelled = docs.where(F.col(id_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.text_chunks(batches, "text"):
            hashes, text = _gram_hashes(*T.text_bytes(batch.column("text")))
            order = np.lexsort((hashes, text))
            hashes, text = hashes[order], text[order]
            once = np.r_[True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])][:len(hashes)]
            lang = np.array([languages.index(x) for x in batch.column("lang").to_pylist()])[text[once]]
            for k in np.unique(lang):
                gram, n = np.unique(hashes[once][lang == k], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(gram), k, np.int32)), pa.array(gram.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    counts = labelled.mapInArrow(scan, "lang int, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    least = F.array(*[F.lit(LEAST_SHARE * sizes[x]) for x in languages] or [F.lit(0.0)])
    # The share bounds how many sequences are kept, by the length of texts and not their number.
    kept = counts.where(F.col("n") >= F.get(least, F.col("lang"))).select("lang", "gram").toArrow()
    lang, gram = kept["lang"].to_numpy(), kept["gram"].to_numpy().view(np.uint64)
    most = max(np.bincount(lang, minlength=1))
    slots = np.zeros((-(-len(languages) // 64), 1 << max(10, int(BITS * most).bit_length())), np.uint64)
    for at in _slots(gram, slots.shape[1]):
        np.bitwise_or.at(slots, (lang // 64, at), np.uint64(1) << (lang % 64).astype(np.uint64))
    filled = np.array([np.mean(_bit(slots, k)) for k in range(len(languages))])
    return LanguageFilters(languages, slots, filled**HASHES)


def predict_language(docs: DataFrame, filters: LanguageFilters, text_col: str = "text") -> DataFrame:
    """``docs`` with ``_lang`` and ``_score``, the share of the text that fits the language (0 to 1).

    A null text or one without letters is ``und`` with score 0. Languages that fit equally well
    are taken in the order of their names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in T.text_chunks(batches, text_col):
            hashes, text = _gram_hashes(*T.text_bytes(batch.column(text_col)))
            first, second, third = _slots(hashes, own.slots.shape[1])
            found = [word[first] & word[second] & word[third] for word in own.slots]
            n = np.maximum(np.bincount(text, minlength=batch.num_rows), 1)
            held = [np.bincount(text, _bit(found, k), batch.num_rows) / n for k in range(len(own.languages))]
            fit = np.clip([(h - c) / (1 - c) for h, c in zip(held, own.chance)], 0, 1)
            names = pa.array(own.languages).take(pa.array(fit.argmax(axis=0)))
            letters = batch.column("_letters").to_numpy(zero_copy_only=False)
            new = {"_lang": pc.if_else(pa.array(letters), names, UNKNOWN), "_score": pa.array(np.where(letters, fit.max(axis=0), 0))}
            columns = [new[f.name] if f.name in new else batch.column(f.name) for f in batch.schema]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)) if filters.languages else F.lit(False)
    marked = docs.withColumns({"_letters": letters, "_lang": F.lit(None).cast("string"), "_score": F.lit(None).cast("double")})
    return marked.mapInArrow(scan, marked.schema).drop("_letters") if filters.languages else marked.drop("_letters").fillna({"_lang": UNKNOWN, "_score": 0.0})


def _held_out(doc_id: str) -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_filters(docs: DataFrame) -> LanguageFilters:
    """Filters learnt from four fifths of ``docs``; the rest can check them."""
    return train_filters(docs.where(~_held_out("doc_id")), "doc_id", "text", "lang")


def documents_in_language(docs: DataFrame) -> DataFrame:
    """``docs`` without those that have no text or letter or that fit none of the labelled languages.

    What a language's documents mostly score is measured on labelled ones that its filter was not
    learnt from. The score of a short text says little, so it may lie one standard error lower,
    which a text of a few words always does. Where a language has no such documents, or no
    document has a label, nothing is known to judge by, and texts with letters stay.
    """
    filters = document_filters(docs)
    if not filters.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    held_out = docs.where(_held_out("doc_id") & F.col("lang").isNotNull()).select("text", "lang")
    scored = predict_language(held_out, filters).where(f"_lang <> '{UNKNOWN}'")
    usual = scored.groupBy("lang").agg(F.percentile_approx("_score", 0.5).alias("score")).collect()
    least = F.coalesce(*[F.when(F.col("_lang") == r.lang, F.lit(LEAST_FIT * r.score)) for r in usual], F.lit(0.0))
    # Neighbouring sequences overlap, so only every GRAM-th counts as one more observation.
    seen = F.greatest(F.octet_length("text") - GRAM + 1, F.lit(1)) / GRAM
    fits = F.col("_score") >= least - F.sqrt(least * (1 - least) / seen)
    return predict_language(docs, filters).where(F.col("_lang") != UNKNOWN).where(fits).select(*docs.columns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by filters learnt from four fifths of them."""
    prepare(spark)
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = predict_language(docs.select("doc_id", "text"), document_filters(docs))
    return found.select("doc_id", _held_out("doc_id").alias("held_out"), F.col("_lang").alias("lang_pred"), F.col("_score").alias("score"))
