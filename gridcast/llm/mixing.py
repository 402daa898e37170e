"""Mix sources to target weights by entropy balancing.

Each document gets a rate, the number of times that the mix takes it on average. Among all rates
that give every source its target of words, those that stay closest to taking each word once (by
relative entropy over words) are exponentials of one multiplier per source. Newton iterations find
the multipliers from the dual, whose gradient and curvature are sums over the documents, here
over their sizes. The rates are then rounded into whole copies so that the errors cancel out
within a source. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.operators.broadcast import broadcast_if_bounded
from gridcast.session import cut_lineage, prepare
from gridcast.sources.tables import table_path

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Times that a document is taken at most.
MOST_COPIES = 3
#: Largest relative gap between a source's words and its target that ends the iterations.
TOLERANCE = 1e-9
#: Documents of equal source and size that are numbered together, on average.
NUMBERED = 500


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, source_no, source_size, target) from (source, size, docs).

    The targets share the size of all sources by weight. None exceeds MOST_COPIES times its
    source's size; what that leaves goes to the others by weight.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    numbered = sources.withColumn("source_no", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod("source_no", F.lit(len(weights))) + 1)
    # Sources fill up in the order of their room per weight. The first that has room for its
    # share of what those before it leave sets the share of all after it.
    order = Window.orderBy("room", "source_no")
    full = F.col("source_size") * MOST_COPIES
    filled = F.coalesce(F.sum(full).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    share = (F.sum("source_size").over(every) - filled) / open_weight
    shared = numbered.withColumn("weight", weight).withColumn("room", full / F.col("weight")).withColumn("share", share)
    level = F.min_by(F.when(F.col("room") >= F.col("share"), F.col("share")),
                     F.when(F.col("room") >= F.col("share"), F.struct("room", "source_no"))).over(every)
    target = F.least(full.cast("double"), F.col("weight") * level)
    return shared.select("source", "source_no", "source_size", target.alias("target"))


def balanced_rates(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the multiplier ``tilt``: documents of the source are taken exp(tilt) times.

    ``sizes`` is (source_no, size, docs). A source without words or target keeps tilt 0.
    """
    state = cut_lineage(targets.withColumn("tilt", F.lit(0.0)))
    while True:
        words = F.sum(F.col("docs") * F.col("size") * F.exp("tilt"))
        slope = sizes.join(state.select("source_no", "tilt"), "source_no").groupBy("source_no").agg(words.alias("words"))
        gap = (F.col("target") - F.col("words")) / F.col("words")
        # The sum of rates times sizes is the gradient's variable part and the curvature too.
        step = F.when((F.col("words") > 0) & (F.col("target") > 0), gap).otherwise(0.0)
        state = cut_lineage(state.join(slope, "source_no").withColumn("step", step)
                            .select(*targets.columns, (F.col("tilt") + F.col("step")).alias("tilt"), "step"))
        if (state.agg(F.max(F.abs("step"))).first()[0] or 0) <= TOLERANCE:
            return state.drop("step")
        state = state.drop("step")


def copies_by_size(sizes: DataFrame, rates: DataFrame) -> DataFrame:
    """(source_no, size, docs, copies): copies of all documents of a source and size together.

    Sizes are rounded from the largest down, and each hands its error on to the next, so that a
    source misses its target by about the size of its smallest document.
    """
    listed = sizes.where("size > 0").groupBy("source_no").agg(F.sort_array(F.collect_list(F.struct("size", "docs")), False).alias("sizes"))
    empty = F.array().cast("array<struct<size:bigint,docs:bigint,copies:bigint>>")

    def take(state: Column, one: Column) -> Column:
        wanted = F.exp("tilt") * one["size"] * one["docs"] + state["owed"]
        copies = F.least(one["docs"] * MOST_COPIES, F.greatest(F.lit(0), F.round(wanted / one["size"]))).cast("long")
        done = F.array(F.struct(one["size"].alias("size"), one["docs"].alias("docs"), copies.alias("copies")))
        return F.struct((wanted - copies * one["size"]).alias("owed"), F.concat(state["done"], done).alias("done"))

    taken = F.aggregate("sizes", F.struct(F.lit(0.0).alias("owed"), empty.alias("done")), take, lambda s: s["done"])
    return listed.join(rates.select("source_no", "tilt"), "source_no").select("source_no", F.inline(taken))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(id, size, source_size, target, copies) of each row of ``docs``.

    Sizes count words parted by white space; a null text has none, and documents without words
    get no copies. A null source is a source of its own, the last. Documents of equal source and
    size that do not all get the same number of copies are told apart by a hash of their ids.
    """
    words = F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    slim = cut_lineage(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.alias("size")))
    sizes = slim.groupBy("source", "size").agg(F.count("*").alias("docs"))
    targets = cut_lineage(source_targets(sizes, weights))
    numbers = targets.withColumnRenamed("source", "name")
    by_number = cut_lineage(sizes.join(numbers, F.col("source").eqNullSafe(F.col("name"))).select("source_no", "size", "docs"))
    # One row per source and size: mostly small enough to leave the documents where they are.
    copies = broadcast_if_bounded(cut_lineage(copies_by_size(by_number, balanced_rates(by_number, targets))))
    dealt = slim.join(numbers, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name").join(copies, ["source_no", "size"], "left")
    # The first documents of a class, in the order of part and place, get one copy more.
    part = F.pmod(F.xxhash64("id"), F.ceil(F.coalesce("docs", F.lit(1)) / NUMBERED))
    keys = ["source_no", "size", "part"]
    # Dealt by part, so that a class which many documents share spreads over many tasks.
    some = dealt.where("copies % docs > 0").withColumn("part", part).repartition(*keys)
    before = Window.partitionBy("source_no", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = some.groupBy(*keys).agg(F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64("id", F.lit(1)), "id"))
    extra = (F.col("place") + F.col("before") <= F.col("copies") % F.col("docs")).cast("long")
    ranked = some.withColumn("place", place).join(offsets, keys).withColumn("extra", extra).select(*dealt.columns, "extra")
    rest = dealt.where("coalesce(copies % docs, 0) = 0").withColumn("extra", F.lit(0).cast("long"))
    each = F.coalesce(F.floor(F.col("copies") / F.col("docs")) + F.col("extra"), F.lit(0))
    return ranked.union(rest).select("id", "size", "source_size", "target", each.alias("copies"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix has them: each row as many times as it is taken, with ``copy`` from 1.
    Rows without ``doc_id`` are documents of their own."""
    # They get a number instead, which has to stay the same, so they are stored with it.
    unnamed = cut_lineage(docs.where("doc_id is null").withColumn("_row", F.monotonically_increasing_id()))
    rows = docs.where("doc_id is not null").withColumn("_row", F.lit(None).cast("long")).union(unnamed)
    keyed = rows.withColumn("_key", F.struct("doc_id", "_row"))
    taken = mix_sources(keyed, "_key").where("copies > 0").groupBy("id").agg(F.max("copies").alias("_copies")).withColumnRenamed("id", "_id")
    mixed = keyed.join(taken.hint("shuffle_hash"), keyed["_key"] == taken["_id"])
    return mixed.select(*[keyed[c] for c in docs.columns if c != "copy"], F.explode(F.sequence(F.lit(1).cast("long"), "_copies")).alias("copy"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    prepare(spark)
    mix = mix_sources(spark.read.parquet(table_path(data_dir, "documents")))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
