"""Session settings and the shared working folder.

Every job that writes intermediate data (channels, checkpoints, changelogs,
exported files) writes it below one shared root: the folder named by
``spark.checkpoint.dir``.  On a cluster that setting must point at storage
every executor can reach; the library never falls back to a machine-local
folder there.  In local mode (tests, laptops) a fresh temporary folder is
used when the setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution (runtime broadcast of sides
# measured small, splitting of skewed shuffle partitions), RocksDB for the
# unbounded word-count state, and UTC for every timestamp rendering.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


SCAN_PARTITIONS = "spark.streamtally.scanPartitions"
# A million rows of a few numbers take about this much space when compressed.
NARROW_ROWS, NARROW_BYTES = 1_000_000, "16m"


def build_session(master: str | None = None, app_name: str = "streamtally",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without that setting gets a new temporary
    folder, which is then also registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors")
    root = tempfile.mkdtemp(prefix="streamtally-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder path, unique to this call, below the shared root."""
    return f"{scratch_root(spark)}/streamtally/{label}-{uuid.uuid4().hex[:12]}"


def ensure_conf(spark: SparkSession, key: str, value: str) -> None:
    """Set a runtime SQL setting only when the session has none."""
    if spark.conf.get(key, None) in (None, ""):
        spark.conf.set(key, value)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB.

    Only the default in-memory (HDFS-backed) store is replaced; any other
    store the session names is kept.  Word-count state grows with the
    vocabulary and never expires, so it must be able to live on disk.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, RECOMMENDED_CONF[key])


def streaming_session(spark: SparkSession) -> SparkSession:
    """A session for streaming jobs: same context, its own SQL settings.

    A stateful query fixes its number of state partitions at its first run,
    from ``spark.sql.shuffle.partitions``.  On a cluster the caller's setting
    holds, whatever number of executors has registered so far; in local mode
    it is the number of cores.  Streaming jobs run in a child session whose
    state store is RocksDB; the caller's session is left untouched.
    """
    session = spark.newSession()
    partitions = (spark.sparkContext.defaultParallelism if _is_local(spark)
                  else spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.shuffle.partitions", str(partitions))
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    use_rocksdb_state(session)
    return session


def narrow_rows_session(spark: SparkSession, rows: int) -> SparkSession:
    """A session that deals ``rows`` short rows into tasks of about a million.

    A task that groups by a nearly unique key remembers every row it gets.  Short rows
    compress so well that the usual sizes and numbers of partitions let this memory
    grow with the table.  All other settings are those of ``spark``, which stays as it is.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // NARROW_ROWS))
    session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        session.conf.set(key, NARROW_BYTES)
    return session


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan into as many partitions as ``spark.streamtally.scanPartitions`` says.

    Without the setting the scan keeps its file splits, which suits large tables.
    It helps with a table stored as one row group, which one task would tokenize.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df
