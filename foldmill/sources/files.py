"""Utilities for Hadoop-compatible file systems and the shared checkpoint directory."""

from __future__ import annotations

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may go without one. It uses Spark's own scratch folder, which goes when the session ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = f"{SparkFiles.getRootDirectory()}/checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting it if it exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically by writing a temporary file and renaming it."""
    write_text(spark, f"{path}.partial", text)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path.suffix(".partial"), hadoop_path):
        raise OSError(f"could not create {path}")


class TempFolderManager:
    """Allocates and tracks new directories, and refuses to delete any path it does not track."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def make(self, path: str) -> str:
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
        if file_system.exists(hadoop_path):
            raise FileExistsError(path)
        self._made.add(path)
        return path

    def checkpoint(self, df: DataFrame) -> tuple[DataFrame, str]:
        """Checkpoint `df` and return the checkpointed DataFrame and its directory."""
        checkpointed_df = checkpointed(df)
        path = (
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        self._made.add(path)
        return checkpointed_df, path

    def remove(self, path: str) -> None:
        self._made.remove(path)
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
        file_system.delete(hadoop_path, True)
