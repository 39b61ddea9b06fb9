"""Steps that are written once leave no shuffle files behind."""

import time

from pyspark.sql import functions as F

from rateweave.llm.common import write_and_read
from rateweave.session import SHUFFLE_CLEANUP, checkpointed


def _shuffle_files(spark) -> set[str]:
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = manager.getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_written_steps_delete_their_shuffles(spark):
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    for write in (checkpointed, lambda df: write_and_read(df, "counts")):
        before, setting = _shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
        written = write(counts)
        left = _shuffle_files(spark) - before
        for _ in range(50):  # Spark deletes them in the background
            if not left:
                break
            time.sleep(0.2)
            left = _shuffle_files(spark) - before
        assert not left
        assert spark.conf.get(SHUFFLE_CLEANUP) == setting
        assert {r["k"]: r["count"] for r in written.collect()} == {r["k"]: r["count"] for r in counts.collect()}
