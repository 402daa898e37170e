"""Spelling variants: words that one edit parts, grouped under their most common form.

One inserted, deleted or replaced letter changes at most two elements of a word's letter multiset.
Taken as a binary vector (the k-th occurrence of a letter is one dimension), the multiset is cut
into parts, and every choice of parts that two changes can leave alone gives an exact signature
(PartEnum). One edit also leaves the head or the tail of a word alone, which keeps the groups of
equal signatures small. An equi-join on both finds all pairs of words that may be near, and the
edit distance settles them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridcast.llm.text import text_chunks
from gridcast.operators.broadcast import broadcast_if_bounded
from gridcast.session import cut_lineage, prepare
from gridcast.sources.tables import table_path

#: Least length of a word in code points, and least number of its occurrences.
LEAST_LETTERS, LEAST_COUNT = 7, 2
#: How many times as common as a word its form has to be.
FORM_RATIO = 10
#: Parts of the binary vectors; two changes leave all but two of them alone.
PARTS, CHANGED = 4, 2
#: Letters at the start and at the end of which one edit changes at most one.
HEAD = LEAST_LETTERS // 2
TAIL = LEAST_LETTERS - HEAD
#: One occurrence in so many loses a letter, to have misspellings with known forms.
TYPO_RATE = 31
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 500_000


def with_typo(word: str, seed: int, rate: int) -> str:
    """The word as it stands in a document, whose id gives the seed: one in ``rate`` loses a letter."""
    h = crc32(word.encode(), seed)
    at = h % len(word)
    return word if h % rate else word[:at] + word[at + 1:]


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                typo_rate: int | None = None, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """(word, n) of all runs of Latin letters with ``least_letters`` or more; A-Z are lower-cased.

    With ``typo_rate``, words lose letters as in with_typo first. Null texts have no words; a null
    id counts as an empty one.
    """
    runs = re.compile(f"[a-zÀ-ÿ]{{{least_letters},}}")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        as_batch = lambda: pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
        for batch in text_chunks(batches, "text"):
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                words = runs.findall((text or b"").lower().decode())
                if typo_rate:
                    seed = crc32(f"{doc_id or ''}:".encode())
                    words = [w for w in (with_typo(w, seed, typo_rate) for w in words) if len(w) >= least_letters]
                seen.update(words)
            if len(seen) > COUNTED_WORDS:
                yield as_batch()
                seen.clear()
        yield as_batch()

    slim = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    return slim.mapInArrow(scan, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@lru_cache(maxsize=100_000)
def _element(letters: str, k: int = 0) -> int:
    return xxh64_intdigest(letters, k)


def signatures(word: str) -> tuple[list[int], int, int]:
    """Keys of which near words share one, and sketches of the letters and of the pairs of
    neighbouring letters: XORed, those of near words have at most two and four bits."""
    seen: Counter[str] = Counter()
    parts, letters, pairs = [0] * PARTS, 0, 0
    for c in word:
        h = _element(c, seen[c])
        seen[c] += 1
        parts[h % PARTS] += h
        letters ^= 1 << (h >> 58)
    for pair in map("".join, zip(word, word[1:])):
        pairs ^= 1 << (_element(pair) >> 58)
    kept = [",".join(f"{i}:{parts[i]}" for i in c) for c in combinations(range(PARTS), PARTS - CHANGED)]
    keys = [xxh64_intdigest(f"{part} {affix}") for part in kept for affix in (f"{word[:HEAD]}-", f"-{word[-TAIL:]}")]
    return keys, letters, pairs


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all ordered pairs of distinct ``words`` (word, n) that exactly one
    inserted, deleted or replaced code point parts. Words have LEAST_LETTERS code points or more."""
    signed = lambda values: pa.array([v - (v >> 63 << 64) for v in values], pa.int64())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [signatures(w) for w in batch.column("word").to_pylist()]
            each = len(found[0][0]) if found else 0
            row = pa.array([i for i in range(len(found)) for _ in range(each)], pa.int64())
            sketches = [signed(f[k] for f in found).take(row) for k in (1, 2)]
            yield pa.RecordBatch.from_arrays([signed(k for f in found for k in f[0]), *(batch.column(c).take(row) for c in ("word", "n")), *sketches],
                                             ["key", "word", "n", "letters", "pairs"])

    keyed = words.select("word", "n").mapInArrow(scan, "key long, word string, n long, letters long, pairs long")
    one, other = keyed.alias("a"), keyed.alias("b")
    close = F.expr("a.key = b.key and bit_count(a.letters ^ b.letters) <= 2 and bit_count(a.pairs ^ b.pairs) <= 4 and a.word < b.word and levenshtein(a.word, b.word, 1) = 1")
    pairs = one.join(other, close).selectExpr("a.word", "a.n", "b.word as near", "b.n as near_n").distinct()
    both = F.explode(F.expr("array(struct(word, n, near, near_n), struct(near as word, near_n as n, word as near, n as near_n))"))
    return pairs.select(both.alias("p")).select("p.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): follows ``forms`` (word, form) from every word to the last form.

    Each round doubles the steps taken. A form is many times as common as its word, so there are
    no circles, and the number of rounds grows with the logarithm of that of the digits of n.
    """
    roots = cut_lineage(forms.toDF("word", "root"))
    while True:
        further = roots.join(broadcast_if_bounded(roots.toDF("root", "next")), "root", "left")
        if further.where("next is not null").isEmpty():
            return roots
        roots = cut_lineage(further.select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for each of ``words`` (word, n), which are distinct.

    The form of a word is the most common of the words near it (of equal ones the first by code
    points), if that is ``ratio`` times as common as the word; the root is the last form that
    forms lead to, or the word itself.
    """
    words = cut_lineage(words)
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best"))
    found = words.join(best.selectExpr("word", "n_near", "best.near as form", "-best.col1 as form_n"), "word", "left")
    kept = lambda c: F.when(F.col("form_n") >= ratio * F.col("n"), F.col(c)).alias(c)
    found = cut_lineage(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), kept("form"), kept("form_n")))
    roots = last_forms(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the longer words of all documents, some of which lose a letter first."""
    prepare(spark)
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    words = count_words(docs, typo_rate=TYPO_RATE).where(F.col("n") >= LEAST_COUNT)
    return spelling_variants(words).select("word", "form", "root", "n", "n_near", "form_n")
