"""Session-level helpers: reading named tables and locating working folders.

Jobs that write intermediate or final output (landing folders, snapshots,
stream checkpoints, ledgers) put it under the shared folder that the cluster
names in ``spark.checkpoint.dir``.  That folder must be visible to every
executor (HDFS, an object store, a shared volume).  Only a local-mode
session without the setting gets a private scratch folder, so that tests and
laptops work out of the box; on a cluster the setting is required.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_SCRATCH: dict[int, str] = {}


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def work_dir(spark: SparkSession) -> str:
    """The shared working folder of this session.

    Uses the session's checkpoint directory.  When none is configured and the
    session runs in local mode, a private folder is created and registered as
    the checkpoint directory; a cluster session without one is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    key = id(sc)
    if key not in _LOCAL_SCRATCH:
        folder = tempfile.mkdtemp(prefix="spillway-")
        sc.setCheckpointDir(folder)
        _LOCAL_SCRATCH[key] = sc.getCheckpointDir() or folder
    return _LOCAL_SCRATCH[key].rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job`` under the work folder."""
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder that all runs of ``job`` over the tables in ``data_dir`` share, under the work folder.

    What a run leaves there is what the next one builds on.
    """
    return f"{work_dir(spark)}/{job}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def derby_memory_url(name: str) -> str:
    """JDBC URL of an embedded in-memory Derby database called ``name``.

    Embedded Derby runs inside the JVM, opens no port and keeps nothing on
    disk; it stands in for a relational database or warehouse in tests and
    single-machine runs.  Only this process sees it.
    """
    return f"jdbc:derby:memory:{name};create=true"


DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def derby_connection(spark: SparkSession, name: str):
    """Connection to an embedded in-memory Derby database called ``name``.

    Derby's log goes to the JVM's standard error instead of a file in the
    working directory.
    """
    from spillway.sinks.jdbc import Connection

    system = spark.sparkContext._jvm.java.lang.System
    if system.getProperty("derby.stream.error.field") is None:
        system.setProperty("derby.stream.error.field", "java.lang.System.err")
    return Connection(derby_memory_url(name), {"driver": DERBY_DRIVER})


def cluster_settings(input_bytes: int, executor_cores: int, executors: int,
                     target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for a run reading ``input_bytes`` on the given cluster.

    Shuffle partitions are sized so that each holds about
    ``target_partition_bytes`` of input (adaptive execution coalesces them
    when the data shrinks), and never fewer than two waves of tasks.  Skewed
    joins are split at runtime, and streaming state lives in RocksDB so that
    large deduplication and aggregation states spill to local disk.
    """
    cores = max(1, executor_cores * executors)
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.session.timeZone": "UTC",
    }
