"""Session settings suited to these jobs.

On a cluster the session normally comes from the launcher; :func:`configure`
only fills in what is unset. :func:`local_session` builds a local session for
tests and small runs.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

#: Keeps streaming state on disk.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Settings the jobs rely on: adaptive execution (skewed-join splitting and
#: partition coalescing), and a state store that keeps streaming state on disk.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    for k, v in RECOMMENDED.items():
        builder = builder.config(k, v)
    return builder


def local_session(cores: int = 8, shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app: str = "safeward") -> SparkSession:
    """A local session with the UI off and a private checkpoint folder.

    ``checkpoint_dir`` defaults to a new temporary folder; on a cluster the
    shared folder comes from the launcher's ``spark.checkpoint.dir`` instead.
    """
    ckpt = checkpoint_dir or tempfile.mkdtemp(prefix="safeward-ckpt-")
    builder = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", ckpt)
    )
    spark = configure(builder).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(ckpt)
    return spark
