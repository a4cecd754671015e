"""Hadoop file system helpers and storage for intermediate results that survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.session import is_local

_SCRATCH_DIR_CONF_KEY = "spark.tillroll.scratch"

# Spark's file sources skip these names, except those that start with _ and contain =.
_HIDDEN_FILES_GLOB = "{_*,.*,*._COPYING_}"


class FileStatus(NamedTuple):
    """File system metadata for a file or directory."""

    path: str
    modified_ms: int
    length: int
    is_folder: bool


def _get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, matching how Spark reports file paths."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def get_file_status(spark: SparkSession, path: str) -> FileStatus:
    """Return the metadata of the file or directory at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return _to_file_status(fs.getFileStatus(hadoop_path))


def list_hidden_entries(
    spark: SparkSession, directory: str, max_depth: int
) -> list[FileStatus]:
    """List the hidden entries that Spark skips, up to ``max_depth`` levels below ``directory``.

    Each level is listed and filtered in the JVM, so only matches are transferred to Python.
    """
    fs, level_paths = _get_filesystem_and_path(spark, directory)
    hadoop, entries = spark._jvm.org.apache.hadoop.fs, []
    for remaining_depth in reversed(range(max_depth)):
        entries += map(
            _to_file_status,
            fs.listStatus(level_paths, hadoop.GlobFilter(_HIDDEN_FILES_GLOB)),
        )
        if remaining_depth:
            level_paths = hadoop.FileUtil.stat2Paths(fs.listStatus(level_paths))
    return [
        entry
        for entry in dict.fromkeys(entries)
        if not re.search("/_[^/]*=[^/]*$", entry.path)
    ]


def _to_file_status(status) -> FileStatus:
    path = status.getPath().toString()
    return FileStatus(
        path, status.getModificationTime(), status.getLen(), status.isDirectory()
    )


def count_input_files(df: DataFrame) -> int:
    """Return the number of input files that Spark has listed for ``df``."""
    return len(df._jdf.inputFiles())


def list_input_paths(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of ``df``, in the same format as ``qualify_path``.

    Avoids ``DataFrame.inputFiles``, which would fetch the paths into Python one by one.
    """
    spark = df.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
    decode_expr = "url_decode(replace(value, '+', '%2B'))"
    return uris_df.selectExpr(f"replace({decode_expr}, ':///', ':/') AS path")


def has_partitions(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` directly contains any ``column=value`` partition directories."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    partition_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter("*=*")
    return (
        fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path, partition_filter)) > 0
    )


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the sorted values of the ``column=value`` partitions directly under ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    return sorted(
        name.partition("=")[2] for name in names if name.startswith(f"{column}=")
    )


def get_latest_complete_partition(
    spark: SparkSession, path: str, column: str, part: str = "."
) -> int | None:
    """Return the highest partition value with a ``_SUCCESS`` marker under ``part``, if any."""
    partition_values = sorted(
        map(int, list_partition_values(spark, path, column)), reverse=True
    )
    return next(
        (
            n
            for n in partition_values
            if exists(spark, f"{path}/{column}={n}/{part}/_SUCCESS")
        ),
        None,
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share, named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillroll-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a scratch directory for a job's intermediate tables and delete it on exit."""
    scratch_dir = new_scratch_path(spark, "scratch")
    fs, hadoop_path = _get_filesystem_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def tidying_up(spark: SparkSession) -> Iterator[None]:
    """Redirect intermediate results to a scratch directory that is deleted on exit.

    Consume the results before leaving the ``with`` block.
    """
    shared_dir = get_shared_dir(spark)
    with scratch_folder(spark) as scratch_dir:
        spark.conf.set(_SCRATCH_DIR_CONF_KEY, scratch_dir)
        spark.sparkContext.setCheckpointDir(scratch_dir)
        try:
            yield
        finally:
            spark.conf.unset(_SCRATCH_DIR_CONF_KEY)
            spark.sparkContext.setCheckpointDir(shared_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, preserving partitioning and order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back as a DataFrame."""
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared directory.

    Unlike a checkpoint, the table supports column pruning and has a known size, so Spark can
    decide whether to broadcast it.
    """
    spark = rows.sparkSession
    scratch_dir = spark.conf.get(_SCRATCH_DIR_CONF_KEY, None)
    return store(
        rows,
        (
            f"{scratch_dir}/{uuid.uuid4().hex}"
            if scratch_dir
            else new_scratch_path(spark, "table")
        ),
    )


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table in schema column order, or return an empty DataFrame if it is absent."""
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


def bind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Bind another session's DataFrame to ``spark``. Its scan keeps the original configuration."""
    return create_empty_df(spark, rows.schema).union(rows)
