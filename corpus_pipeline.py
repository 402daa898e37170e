"""Prepares a training corpus from the documents table in five stages.

Each stage gets what its predecessor kept and calls one operator of gridcast.llm. Between stages
the documents are written as Parquet and read again, so a stage can be rerun by itself and a lost
executor never reaches back over a stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.decontamination import cut_passages
from gridcast.llm.language import documents_in_language
from gridcast.llm.mixing import mixed_documents
from gridcast.llm.secrets import random_ratio, scan_secrets
from gridcast.llm.simhash import drop_near_duplicates
from gridcast.session import prepare, scratch_path
from gridcast.sources.tables import table_path

#: Columns that the stages work with. Documents may have more, under any names.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _apart(docs: DataFrame, operate: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``operate`` makes of ``docs``. It sees all columns beyond COLUMNS under neutral names, so
    they never clash with its own. A column that it adds replaces one of the same name."""
    neutral = [c if c in COLUMNS else f"extra {k}" for k, c in enumerate(docs.columns)]
    names = dict(zip(neutral, docs.columns))
    done = operate(docs.toDF(*neutral))
    added = set(done.columns) - set(neutral)
    return done.select(*[F.col(c).alias(names.get(c, c)) for c in done.columns if names.get(c) not in added])


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; noise and those without text or letters go."""
    prepare(spark)
    return _apart(docs, documents_in_language)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    prepare(spark)
    return _apart(docs, drop_near_duplicates)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that benchmark items have."""
    prepare(spark)
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return _apart(docs, lambda d: _measured(cut_passages(d, benchmark), d))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their secrets masked."""
    prepare(spark)
    return _apart(docs, lambda d: _measured(scan_secrets(d, random_ratio(d)), d))


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of all sources by weight: documents as often as it takes them, with ``copy``."""
    prepare(spark)
    return _apart(docs, mixed_documents)


def _measured(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with n_chars as long as the changed texts are."""
    if "n_chars" in docs.columns:
        changed = changed.selectExpr("* except (n_chars)", f"cast(length(text) as {docs.schema['n_chars'].dataType.simpleString()}) as n_chars")
    return changed.select(*docs.columns)


STAGES = [("identify language", identify_language), ("remove near duplicates", remove_near_duplicates), ("remove benchmark passages", remove_benchmark_passages),
          ("mask secrets", mask_secrets), ("mix sources", mix_by_weight)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus made of the documents in ``sf_dir``. The tables between stages stay in the
    checkpoint folder, in a folder of this run."""
    prepare(spark)
    folder = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
