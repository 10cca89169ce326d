"""Session-level helpers: shared work folders and Hadoop file-system calls.

Jobs that write intermediate or output folders put them under the shared folder the cluster
names in ``spark.checkpoint.dir``, never on a machine-local temporary path, so that every
executor and a restarted driver see the same files. File checks go through the Hadoop
FileSystem of the path, so they work on HDFS, object stores and local files alike.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Prefers the folder already set on the SparkContext, then the ``spark.checkpoint.dir``
    setting (which it also applies to the context so that ``DataFrame.checkpoint`` works).
    A local-mode session, where driver and executors share one machine, may leave it unset
    and gets a fresh scratch folder; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by the cluster; "
                "jobs keep their intermediate and output folders there"
            )
        configured = tempfile.mkdtemp(prefix="tripframe-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tripframe-{name}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write to ``folder`` committed (its ``_SUCCESS`` marker exists).

    Spark's file committer writes the marker only after every task's files are in place,
    so a folder without it is partial and must be rewritten.
    """
    return path_exists(spark, folder.rstrip("/") + "/_SUCCESS")


def complete_folder(spark: SparkSession, prefix: str) -> str | None:
    """A folder whose path begins with ``prefix`` and that a Spark write has committed, if there is one."""
    fs, pattern = _fs_and_path(spark, f"{prefix}*/_SUCCESS")
    found = sorted(status.getPath().getParent().toString() for status in fs.globStatus(pattern) or [])
    return found[0] if found else None


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the data files directly in ``folder`` (hidden and marker files skipped)."""
    fs, jpath = _fs_and_path(spark, folder)
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)


def find_data_files(spark: SparkSession, path: str) -> list[str]:
    """Paths of all data files below ``path``, or ``path`` itself if it is a file.

    As in Spark's own listing, names that begin with a dot are hidden, and so are those with
    an underscore unless they name a partition (``_day=1``).
    """
    fs, jpath = _fs_and_path(spark, path)
    root, found = fs.makeQualified(jpath).toString(), []
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        below = files.next().getPath().toString()[len(root) :].lstrip("/")
        if not any(n.startswith(".") or (n.startswith("_") and "=" not in n) for n in below.split("/")):
            found.append(f"{path.rstrip('/')}/{below}" if below else path)
    return sorted(found)


def reliable_checkpoint(frame):
    """Materialize ``frame`` in the shared checkpoint folder and cut its lineage.

    Used before a job writes into a folder it also reads from, so that a lost executor is
    recovered from the checkpoint instead of from files the job is replacing.
    """
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint(eager=True)


def volume_settings(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Spark settings for running the jobs over ``input_bytes`` of trip files.

    Shuffles start with about one partition per ``partition_bytes`` of input, so the full
    shuffles (repeat detection, resend matching) fit in executor memory, and adaptive
    execution merges the small partitions of the aggregated stages and splits skewed join
    partitions at run time.
    """
    partitions = max(200, -(-input_bytes // partition_bytes))
    size = f"{partition_bytes // (1024 * 1024)}m"
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": size,
    }


def materialize(frame, name: str):
    """Write ``frame`` as Parquet to a fresh folder in the shared checkpoint folder and read it back.

    The returned DataFrame depends on those files only, so a lost executor costs a re-read,
    not a recomputation of everything upstream. Returns the DataFrame and the folder, which
    the caller removes with ``remove_own_folder`` when done.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path), path


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created with ``new_work_dir``; refuses any other path."""
    root = checkpoint_root(spark).rstrip("/")
    if not (path.startswith(root + "/tripframe-") and "/" not in path[len(root) + 1 :]):
        raise ValueError(f"not a work folder of this library: {path}")
    fs, jpath = _fs_and_path(spark, path)
    fs.delete(jpath, True)
