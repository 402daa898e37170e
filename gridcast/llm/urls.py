"""Judge page urls by rules, and hosts without a rule by their place in the link graph.

Trust starts from pages that rules allow and follows links; distrust starts from pages that rules
block and runs against links, to those who point there. Both are personalised PageRanks over
edges between hosts. Besides hyperlinks, a host is tied to the closest host above it in its
domain, whose owner grants the name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.broadcast import broadcast_if_bounded
from gridcast.session import cut_lineage, prepare
from gridcast.sources.tables import table_path

#: (verdict, host, path): a rule holds for its host with all subdomains, on paths that begin so.
RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/")]
#: Share of a host's score that it passes on along its edges in each round.
DAMPING = 0.85
#: Scores are final once no host gains this share of its score, or of a page, in STRIDE rounds.
TOLERANCE, STRIDE = 0.01, 4
#: A host is blocked from so much distrust on, in blocked pages per page of its own.
DISTRUST = 0.5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: str) -> tuple[Column, Column]:
    """(host, path) of a url column; both empty if it is null or has no ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _above(host: str) -> Column:
    """The host and the domains above it, closest first."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` (with host and path) with ``rule`` and ``verdict`` of the longest rule that fits;
    null if none does. ``rules`` has verdict, host and path; a rule given twice counts once."""
    hosts = pages.select("host").distinct().withColumn("domain", F.explode(_above("host")))
    told = rules.select(F.col("host").alias("domain"), F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"),
                                                                F.concat("host", "path").alias("rule"), "path", "verdict").alias("fit"))
    fits = hosts.join(told, "domain").groupBy("host").agg(F.collect_set("fit").alias("fits"))
    best = F.array_max(F.filter("fits", lambda r: F.startswith(F.col("path"), r["path"])))
    return (pages.join(broadcast_if_bounded(cut_lineage(fits)), "host", "left").withColumn("fit", best)
            .withColumns({"rule": F.col("fit.rule"), "verdict": F.col("fit.verdict")}).drop("fits", "fit"))


def host_edges(pages: DataFrame, html: str = "html") -> DataFrame:
    """(src, dst, weight): links between different hosts and ties to the closest host above."""
    link = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/"'?#>\s]+)"""
    linked = pages.select("host", F.explode(F.regexp_extract_all(html, F.lit(link), F.lit(1))).alias("to"))
    links = linked.select(F.col("host").alias("src"), F.translate("to", UPPER, LOWER).alias("dst")).groupBy("src", "dst").agg(F.count("*").alias("weight"))
    hosts = pages.select("host").distinct()
    above = hosts.select("host", F.posexplode(_above("host")).alias("steps", "domain")).where("steps > 0")
    closest = above.join(hosts.withColumnRenamed("host", "domain"), "domain").groupBy("host").agg(F.min_by("domain", "steps").alias("domain"))
    ties = closest.select(F.explode(F.array(F.struct(F.col("host").alias("src"), F.col("domain").alias("dst")),
                                            F.struct(F.col("domain").alias("src"), F.col("host").alias("dst")))).alias("e")).select("e.*", F.lit(1).alias("weight"))
    return links.union(ties).where("src <> dst and src <> '' and dst <> ''").groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def spread(edges: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """(kind, host, score): personalised PageRank of each kind of seeds over its own edges.

    ``edges`` is (kind, src, dst, weight), ``seeds`` (kind, host, mass). What a host passes on is
    shared by weight; what a host without edges would pass on is lost. Scores only grow from round
    to round. They are final when no host gains more than ``tolerance`` of its score, or of 1, any more.
    """
    out = edges.groupBy("kind", "src").agg(F.sum("weight").alias("whole"))
    flow = cut_lineage(edges.join(out, ["kind", "src"]).select("kind", F.col("src").alias("host"), "dst", (F.col("weight") / F.col("whole")).alias("share")))
    start = cut_lineage(seeds.select("kind", "host", (F.col("mass") * (1 - damping)).alias("score")))
    score = start
    while True:
        before = score.withColumnRenamed("score", "was")
        for _ in range(STRIDE):
            passed = flow.join(score, ["kind", "host"]).select("kind", F.col("dst").alias("host"), (F.col("score") * F.col("share") * damping).alias("score"))
            score = start.union(passed).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        score = cut_lineage(score)
        gain = F.col("score") - F.coalesce("was", F.lit(0.0))
        if score.join(before, ["kind", "host"], "left").where(gain > tolerance * F.greatest("score", F.lit(1.0))).isEmpty():
            return score


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with host, path, rule and verdict (allow or block); columns of these names are
    replaced. A url without host is allowed unless a rule says otherwise, as nothing is known."""
    host, path = url_parts(url)
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*kept, host.alias("host"), path.alias("path"))
    judged = apply_rules(parts.drop(html), rules)
    links = cut_lineage(host_edges(parts, html))
    kinds = {"allow": ("src", "dst"), "block": ("dst", "src")}
    edges = [links.select(F.lit(kind).alias("kind"), F.col(a).alias("src"), F.col(b).alias("dst"), "weight") for kind, (a, b) in kinds.items()]
    counts = cut_lineage(judged.groupBy("host", "verdict").agg(F.count("*").alias("mass")))
    scores = spread(edges[0].union(edges[1]), counts.where("verdict is not null").withColumnRenamed("verdict", "kind"))
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    size = counts.groupBy("host").agg(F.sum("mass").alias("pages"))
    bad = (F.col("block") > F.col("allow")) & (F.col("block") >= DISTRUST * (1 - DAMPING) * F.col("pages"))
    blocked = scores.groupBy("host").agg(of("allow"), of("block")).join(size, "host").where(bad & (F.col("host") != "")).select("host", F.lit("block").alias("_standing"))
    return judged.join(broadcast_if_bounded(cut_lineage(blocked)), "host", "left").withColumn("verdict", F.coalesce("verdict", "_standing", F.lit("allow"))).drop("_standing")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may enter the corpus, by rule or by the standing of its host."""
    prepare(spark)
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    judged = judge_urls(spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")
