"""Quality rules: documents whose statistics lie far from those of their language and source.

Fixed rules turn down short and repetitive texts. The others are judged by a vector of transformed
statistics: for each language and source, the minimum covariance determinant gives the mean and
the covariance of the closest three quarters of its documents, so that junk cannot widen what
counts as usual. A document is turned down for its Mahalanobis distance from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import text as T
from gridcast.operators.broadcast import broadcast_if_bounded
from gridcast.session import cut_lineage, prepare
from gridcast.sources.tables import table_path

#: The fixed rules: least number of words, and the largest share of words in repeated windows.
LEAST_WORDS, WINDOW, REPEATED_SHARE = 20, 8, 0.3
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]

#: Statistics of a document. Roots of shares spread about evenly at any share.
FEATURES = ["ln(word_chars / n_words)", "sqrt(n_symbols / n_words)", "sqrt(n_capitals / word_chars)", "sqrt(n_repeat_words / n_words)"]
#: Differences about this small are never unusual, however alike the documents of a source are.
TOLERANCE = 0.1
#: Share of a group whose covariance has the least determinant, and the squared distances within
#: which that share, and 99.99 % of all, lie if four statistics are normally distributed.
CORE, CORE_DISTANCE, FAR_DISTANCE = 0.75, 5.385, 23.513
#: Documents that a group needs for an estimate; smaller ones are put together.
LEAST_GROUP = 50
#: Squared distances are counted in steps of 2 ** (1 / 16), up to 2 ** 32.
STEPS = 16

SYMBOLS = np.isin(np.arange(256), [*b"#*$%&|<>"])
CAPITALS = np.isin(np.arange(256), np.arange(0x41, 0x5B))


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of ``flags`` are set between each two offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def text_counts(texts: pa.Array) -> list[np.ndarray]:
    """COUNTS of every text of a chunk."""
    data, offsets = T.text_bytes(texts)
    starts, ends, first = T.word_spans(data, offsets, T.SPACED)
    n = len(texts)
    salt = T.mix(np.arange(1, n + 1, dtype=np.uint64))
    letters = T.SPACED[data] & (data & 0xC0 != 0x80)

    breaks = np.flatnonzero(data == 0x0A)
    lo, hi = np.sort(np.concatenate([offsets[:-1], breaks + 1])), np.sort(np.concatenate([offsets[1:], breaks]))
    line_text = np.repeat(np.arange(n), 1 + _per_text(data == 0x0A, offsets))
    filled = np.searchsorted(starts, hi) > np.searchsorted(starts, lo)
    lo, hi, line_text = lo[filled], hi[filled], line_text[filled]
    _, once = np.unique(T.span_hashes(T.BYTE_CODES[data], lo, hi) ^ salt[line_text], return_index=True)
    n_dup_lines = np.bincount(line_text, minlength=n) - np.bincount(line_text[once], minlength=n)

    run, run_text = T.windows(first, WINDOW)
    _, which, times = np.unique(T.span_hashes(T.word_hashes(data, starts, ends), run, run + WINDOW) ^ salt[run_text], return_inverse=True, return_counts=True)
    again = run[times[which] > 1]
    edges = np.bincount(again, minlength=len(starts) + 1) - np.bincount(again + WINDOW, minlength=len(starts) + 1)
    covered = np.cumsum(edges)[:-1] > 0
    return [np.diff(first), _per_text(letters, offsets), _per_text(SYMBOLS[data], offsets), n_dup_lines, _per_text(covered, first),
            _per_text(CAPITALS[data], offsets)]


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with COUNTS in place of ``text_col``: words and their characters, symbols, lines
    equal to an earlier one, words in windows that the text repeats, and capitals (A-Z).
    Null texts count as empty."""
    kept = [f for f in docs.schema if f.name != text_col]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.text_chunks(batches, text_col):
            counts = [pa.array(c.astype(np.int64)) for c in text_counts(batch.column(text_col))]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *counts], [*(f.name for f in kept), *COUNTS])

    schema = docs.drop(text_col).withColumns({c: F.lit(0).cast("long") for c in COUNTS}).schema
    return docs.mapInArrow(scan, schema)


def _terms(p: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(p) for j in range(i, p)]


def _estimate(n: float, sums: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance from sums of p values and of their products."""
    p = len(sums)
    mean, cov = sums / n, np.zeros((p, p))
    for (i, j), s in zip(_terms(p), products):
        cov[i, j] = cov[j, i] = s / n - mean[i] * mean[j]
    return mean, cov + np.eye(p) * TOLERANCE**2


def _core(bins: list) -> dict:
    """The estimate from the closest CORE of a group, whose sums come by distance."""
    bins = sorted(bins, key=lambda b: b["step"])
    n = np.cumsum([b["n"] for b in bins])
    last = int(np.searchsorted(n, CORE * n[-1]))
    mean, cov = _estimate(n[last], *(np.sum([b[k] for b in bins[:last + 1]], axis=0) for k in ("sums", "products")))
    inverse = np.linalg.inv(cov)
    return {"mean": mean, "weights": [inverse[i, j] * (1 if i == j else 2) for i, j in _terms(len(mean))], "spread": np.linalg.slogdet(cov)[1],
            "reach": 2.0 ** ((bins[last]["step"] + 1) / STEPS)}


ESTIMATE = "mean array<double>, weights array<double>, spread double, reach double"


def _distance(p: int) -> str:
    """Squared Mahalanobis distance of the columns x0, x1 ... by an estimate."""
    return " + ".join(f"weights[{k}] * (x{i} - mean[{i}]) * (x{j} - mean[{j}])" for k, (i, j) in enumerate(_terms(p)))


def _closest(points: DataFrame, by: DataFrame, p: int) -> DataFrame:
    """(group, start, ESTIMATE) from the closest CORE of every group, by the distances of ``by``."""
    step = F.expr(f"cast(floor({STEPS} * log2(greatest(least({_distance(p)}, {2.0**32}D), {2.0**-16}D))) as int)").alias("step")
    near = points.join(broadcast_if_bounded(by), "group").select("group", "start", step, *(f"x{i}" for i in range(p)))
    sums = F.array(*[F.sum(f"x{i}") for i in range(p)]).alias("sums")
    products = F.array(*[F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i, j in _terms(p)]).alias("products")
    bins = near.groupBy("group", "start", "step").agg(F.count("*").alias("n"), sums, products)
    bins = bins.groupBy("group", "start").agg(F.collect_list(F.struct("step", "n", "sums", "products")).alias("bins"))

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = pd.DataFrame([_core(b) for b in frame["bins"]], columns=["mean", "weights", "spread", "reach"])
            yield pd.concat([frame[["group", "start"]].reset_index(drop=True), found], axis=1)

    return bins.mapInPandas(fit, f"group string, start string, {ESTIMATE}")


def robust_estimates(points: DataFrame, p: int) -> DataFrame:
    """(group, start, ESTIMATE): mean and inverse covariance of the core of each group of
    ``points`` (group, x0 ... x<p-1>).

    Steps to the closest CORE of a group never widen its covariance. They run from two starts,
    the medians and the mean, until no determinant falls by a thousandth; the smaller one counts.
    ``reach`` is the squared distance within which the core lies.
    """
    # Medians to a tenth of the tolerance, from counts of rounded values.
    cells = points.select("group", F.posexplode(F.array(*[F.round(F.col(f"x{i}") * 10 / TOLERANCE) for i in range(p)])).alias("k", "cell")).groupBy("group", "k", "cell").count()
    middle = cells.groupBy("group", "k").agg(F.expr("percentile(cell, 0.5, count)").alias("x")).groupBy("group").agg(F.sort_array(F.collect_list(F.struct("k", "x"))).alias("x"))
    unit = F.array(*[F.lit(float(i == j)) for i, j in _terms(p)])
    medians = middle.select("group", F.lit("median").alias("start"), F.transform("x", lambda v: v["x"] * TOLERANCE / 10).alias("mean"), unit.alias("weights"))
    means = points.groupBy("group").agg(F.lit("mean").alias("start"), F.array(*[F.avg(f"x{i}") for i in range(p)]).alias("mean"), unit.alias("weights"))
    best = cut_lineage(_closest(points, medians.union(means), p))
    moving = best
    while not moving.isEmpty():
        new = _closest(points, moving, p).alias("new").join(best.select("group", "start", F.col("spread").alias("before")), ["group", "start"])
        moving = cut_lineage(new.where("spread < before - 0.001").drop("before"))
        best = cut_lineage(best.join(moving, ["group", "start"], "left_anti").unionByName(moving))
    return best.groupBy("group").agg(F.min_by(F.struct("start", "mean", "weights", "spread", "reach"), F.struct("spread", "start")).alias("e")).select("group", "e.*")


def judge_documents(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``docs`` without its text, with COUNTS, base_failed, distance and kept.

    base_failed: the text is short or repeats itself. distance: squared Mahalanobis distance of
    the others from the core of their language and source. Sources with few documents are put
    together by language, and languages with few in one group; with too few even there, distance
    is null and the document is kept. Null languages and sources are values like others. The
    columns of ``docs`` must not have the names of the new ones.
    """
    failed = F.expr(f"n_words < {LEAST_WORDS} or n_repeat_words > {REPEATED_SHARE} * n_words").alias("base_failed")
    key = F.struct(F.col(lang_col).alias("l"), F.col(source_col).alias("s"))
    stats = text_statistics(docs, text_col).select("*", failed, F.to_json(key).alias("class"), F.to_json(F.struct(key["l"])).alias("wider"))
    stats = cut_lineage(stats)
    sizes = stats.where("not base_failed").groupBy("class", "wider").count()
    small = F.col("count") < LEAST_GROUP
    pools = sizes.where(small).groupBy("wider").agg(F.sum("count").alias("pool"))
    group = F.when(~small, F.concat(F.lit("source "), "class")).when(F.col("pool") >= LEAST_GROUP, F.concat(F.lit("language "), "wider")).otherwise("rest")
    groups = cut_lineage(sizes.join(pools, "wider", "left").select("class", group.alias("group")))
    p = len(FEATURES)
    placed = stats.where("not base_failed").join(broadcast_if_bounded(groups), "class").selectExpr("group", *(f"{f} as x{i}" for i, f in enumerate(FEATURES)))
    estimates = robust_estimates(cut_lineage(placed), p)
    enough = sizes.join(groups, "class").groupBy("group").agg(F.sum("count").alias("n")).where(F.col("n") >= LEAST_GROUP)
    usual = cut_lineage(groups.join(estimates.join(enough, "group"), "group").select("class", "mean", "weights", "reach"))
    far = F.expr(f"({_distance(p)}) / greatest(1, reach / {CORE_DISTANCE})").alias("distance")
    vectors = stats.join(broadcast_if_bounded(usual), "class", "left").selectExpr("*", *(f"if(base_failed, null, {f}) as x{i}" for i, f in enumerate(FEATURES)))
    kept = F.expr(f"not base_failed and coalesce(distance <= {FAR_DISTANCE}, true)").alias("kept")
    return vectors.select("*", far).select(*(c for c in docs.columns if c != text_col), *COUNTS, "base_failed", "distance", kept)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are worth keeping, with the counts that the fixed rules use."""
    prepare(spark)
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "lang", "source", "text")
    return judge_documents(docs).select("doc_id", *COUNTS[:5], "base_failed", "kept", "distance")
