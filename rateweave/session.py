"""Session construction and shared scratch locations."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every session of this package benefits from.  AQE re-plans joins
# from runtime sizes (broadcast only when the measured side is small, split
# skewed partitions) and coalesces small shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Delete checkpoint files of materialized tables once they are unused.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming de-duplication state grows with the review ids; RocksDB keeps
    # it on local disk with incremental checkpoints instead of in the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Whether Spark deletes a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str = "local[*]",
    app_name: str = "rateweave",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    On a cluster this must be the folder named by ``spark.checkpoint.dir``
    (or set on the SparkContext), which every executor can reach.  Only a
    local-mode session, whose executors share one machine, falls back to a
    fresh temporary folder, and registers it as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="rateweave-ckpt-")
        sc.setCheckpointDir(folder)
        return sc._jsc.sc().getCheckpointDir().get()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder shared by all executors"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint root for one run's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries planned in here delete their shuffle files when they end.

    Otherwise the files stay until the driver happens to collect its garbage,
    so a job of many steps holds the shuffles of all of them on disk at once.
    Meant for steps whose result is written, and is not computed again.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, and read from there."""
    checkpoint_root(df.sparkSession)
    with brief_shuffles(df.sparkSession):
        # The setting holds for plans made from now on, so this makes a new one.
        return df.select("*").checkpoint(eager=True)
