"""Scratch space on shared storage, so intermediate results survive executor loss."""

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if configured_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="holdfast-"))
        if configured_dir is None:
            files.remove_at_exit(spark, sc.getCheckpointDir())
    return sc.getCheckpointDir()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so later steps can reuse it without recomputation."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory that is removed when the application exits."""
    path = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, path)
    return path


def new_persistent_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path beside the application's directory for data that must outlive the run."""
    return f"{posixpath.dirname(get_shared_dir(spark))}/{prefix}-{uuid.uuid4().hex}"
