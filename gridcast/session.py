"""Session helpers: UTC time zone, adaptive execution and a lineage-cutting directory."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on. Time zone matters for calendar features and date strings.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Feature tables carry hundreds of derived columns; inferring constraints across them
    # costs the optimizer more than it ever saves.
    "spark.sql.constraintPropagation.enabled": "false",
    # Rows go to Python workers in batches of this size. With the default, a batch of 10,000 long
    # texts takes many times the memory of what is worked on at once.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8388608",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on (idempotent)."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "gridcast",
                  shuffle_partitions: int = 8, extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """Create a session for command-line runs and tests (no web UI)."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", driver_memory)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               # Recording the Python line behind every column expression takes longer than
               # building it. Only a new session can turn it off.
               .config("spark.python.sql.dataFrameDebugging.enabled", "false"))
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    On a cluster this is the folder named in ``spark.checkpoint.dir`` and it is never
    replaced; a cluster without one is an error. A local session without the setting gets a
    fresh private folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    local = tempfile.mkdtemp(prefix="gridcast-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder so lost executors can be
    recovered from the checkpoint rather than by recomputing a long plan."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the checkpoint folder for intermediate tables written by a job."""
    return checkpoint_dir(spark).rstrip("/") + "/" + name


def output_folder(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """Where a job writes its tables: ``output_dir``, or else a new folder of this run beside
    the checkpoints."""
    return (output_dir or scratch_path(spark, f"{job}-{uuid.uuid4().hex}")).rstrip("/")


def save_table(table: DataFrame, path: str, *order: str) -> DataFrame:
    """Write ``table``, sorted by ``order`` if given, and return it as written. What ``path``
    holds already is never replaced; that is an error."""
    (table.orderBy(*order) if order else table).write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
