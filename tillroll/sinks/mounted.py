"""Executor-side I/O for directories with many small CSV files on a mounted file system.

On such a file system, Spark's writer spawns a process for every file and directory and commits them
serially on the driver. Its reader holds every path on the driver, and partition discovery takes
superlinear time. With one partition directory per branch, this overhead dominates the job.
"""

import json
import math
import os
import re
import shutil
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter
from pathlib import Path
from urllib.parse import unquote
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.cells import quote_csv_cells
from tillroll.storage import checkpoint, qualify_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark's built-in reader is faster up to this many directories.
FEW_FOLDERS = 200

# Target bytes per read task, and the estimated cost in bytes of opening a file.
_TASK_BYTES, _OPENING_BYTES = 32 << 20, 4 << 10

_BATCH_ROWS = 20_000

_RUN_SETTING = "spark.tillroll.run"

# Match Spark's encoding of partition values in directory names.
_PATH_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return ``path`` as a local OS path, or None if it is on another file system."""
    scheme, _, local_path = qualify_path(spark, path).partition(":")
    return local_path if scheme == "file" else None


@contextmanager
def renewing_own_files(spark: SparkSession) -> Iterator[None]:
    """Allow tasks to overwrite only the files written within this context.

    These files are identified by a unique, random run ID in their names.
    """
    spark.conf.set(_RUN_SETTING, uuid.uuid4().hex)
    try:
        yield
    finally:
        spark.conf.unset(_RUN_SETTING)


@contextmanager
def filling_new_folders(
    cells: DataFrame,
    root: str,
    folders: Sequence[str],
    quoted: Sequence[str],
    header: Sequence[str] | None,
    part_rows: int,
) -> Iterator[DataFrame]:
    """Yield the rows of ``cells`` whose partitions already exist. Evaluating them stages the rest.

    ``cells`` must have only string columns, starting with the partition columns ``folders``, and be
    sorted within each task. Columns in ``quoted`` are quoted as needed. Staged files are committed
    only if the context exits successfully. Existing partitions are left to Spark's overwrite,
    unless they contain only files written within the enclosing ``renewing_own_files``.
    """
    run_id = cells.sparkSession.conf.get(_RUN_SETTING, "")
    write_id = run_id + uuid.uuid4().hex
    run_file_pattern = rf"part-\d+-{run_id}[0-9a-f]+\.c\d+\.csv"
    staging_dir = Path(root, f".staging-{write_id}")
    header_bytes = (
        f"{','.join(quote_csv_cells(pa.array(header)).to_pylist())}\n".encode()
        if header
        else b""
    )

    def stage_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        moves = {}
        stale_paths = []
        attempt_dir = staging_dir / f"attempt-{task.taskAttemptId()}"
        attempt_dir.mkdir(parents=True)
        for folder, runs in groupby(
            _partition_runs(batches, folders, quoted), key=itemgetter(0)
        ):
            if os.path.exists(f"{root}/{folder}"):
                existing_files = os.listdir(f"{root}/{folder}")
                if not (
                    run_id
                    and all(
                        re.fullmatch(run_file_pattern, name) for name in existing_files
                    )
                ):
                    yield from (rows for _, rows, _ in runs)
                    continue
                stale_paths += [f"{root}/{folder}/{name}" for name in existing_files]
            chunks = _split_into_parts(
                (lines for _, _, lines in runs), part_rows or sys.maxsize
            )
            for part_index, part_chunks in groupby(chunks, key=itemgetter(0)):
                staged_path = f"{attempt_dir}/{len(moves)}"
                name = f"part-{task.partitionId():05d}-{write_id}.c{part_index:03d}.csv"
                moves[staged_path] = f"{root}/{folder}/{name}"
                with open(staged_path, "wb") as file:
                    file.write(header_bytes)
                    file.writelines(_as_bytes(lines) for _, lines in part_chunks)
        if moves:
            # A task may run more than once. Its manifest lists the files of one completed attempt.
            (attempt_dir / "moves").write_text(json.dumps([stale_paths, moves]))
            (attempt_dir / "moves").replace(staging_dir / f"{task.partitionId()}.json")

    try:
        yield cells.mapInArrow(stage_files, cells.schema)
        if manifests := [str(path) for path in staging_dir.glob("*.json")]:
            sc = cells.sparkSession.sparkContext
            sc.parallelize(
                manifests, min(len(manifests), sc.defaultParallelism)
            ).foreach(_move_staged)
    finally:
        shutil.rmtree(staging_dir, ignore_errors=True)


def has_many_folders(root: str) -> bool:
    """Return whether the tree at ``root`` has more than ``FEW_FOLDERS`` directories."""
    return any(islice(os.walk(root), FEW_FOLDERS, None))


def list_part_files(spark: SparkSession, root: str, folders: str) -> DataFrame:
    """List each file's ``path``, ``length`` and partition values, repartitioned for reading.

    ``folders`` is the partition schema. Like Spark's file sources, this skips empty files and
    hidden entries.
    """
    sc = spark.sparkContext
    partition_schema = StructType.fromDDL(folders)
    names = partition_schema.names
    parallelism = sc.defaultParallelism
    top_dirs = [entry.path for entry in _list_visible_entries(root) if entry.is_dir()]
    # One top-level directory may hold all branches, so shard each one's entries across tasks.
    num_shards = 1 if len(top_dirs) > FEW_FOLDERS else parallelism
    dir_shards = [
        (top_dir, shard) for shard in range(num_shards) for top_dir in top_dirs
    ]
    files_rdd = sc.parallelize(dir_shards, parallelism).flatMap(
        lambda dir_shard: (
            (path, length, *map(values.get, names))
            for path, length, values in _walk_files(
                dir_shard[0], {}, dir_shard[1], num_shards
            )
        )
    )
    schema = ", ".join(
        ["path string", "length long", *(f"{name} string" for name in names)]
    )
    casts = {
        field.name: F.col(field.name).cast(field.dataType) for field in partition_schema
    }
    files = checkpoint(
        spark.createDataFrame(files_rdd, schema, verifySchema=False).withColumns(casts)
    )
    cost_bytes = files.agg(F.sum(F.col("length") + _OPENING_BYTES)).first()[0] or 0
    return checkpoint(
        files.repartition(max(parallelism, math.ceil(cost_bytes / _TASK_BYTES)), "path")
    )


def with_content(part_files: DataFrame) -> DataFrame:
    """Add ``content`` to ``list_part_files`` output. Files are opened only if a query uses it."""
    read_bytes_udf = F.udf(
        lambda path: Path(path).read_bytes(), "binary", useArrow=False
    )
    return part_files.withColumn("content", read_bytes_udf("path"))


def read_part_rows(part_files: DataFrame, schema: str) -> DataFrame:
    """Read the data rows and partition columns of the files from ``list_part_files``.

    Headers are skipped and ``schema`` is applied by position.
    """
    data_schema = StructType.fromDDL(schema)
    files = part_files.drop("length")
    string_schema = StructType.fromDDL(
        ", ".join(f"{name} string" for name in data_schema.names)
    )
    raw_schema = StructType([*string_schema, *files.drop("path").schema])
    cells = files.mapInArrow(
        partial(_parse_csv_files, names=data_schema.names), raw_schema
    )
    return cells.withColumns(
        {c.name: F.col(c.name).try_cast(c.dataType) for c in data_schema}
    )


def _partition_runs(
    batches: Iterable[pa.RecordBatch], folders: Sequence[str], quoted: Sequence[str]
) -> Iterator[tuple[str, pa.RecordBatch, pa.Array]]:
    """Yield (partition path, rows, CSV lines) for each run of equal partition keys in a batch."""
    for batch in filter(len, batches):
        keys = [batch[name].fill_null("") for name in folders]
        key_changed = np.any(
            [np.asarray(pc.not_equal(key[1:], key[:-1])) for key in keys], axis=0
        )
        starts = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
        names = batch.schema.names[len(folders) :]
        cells = [
            quote_csv_cells(batch[name]) if name in quoted else batch[name]
            for name in names
        ]
        lines = pc.binary_join_element_wise(*cells, ",", null_handling="replace")
        lines = pc.binary_join_element_wise(lines, "", "\n")
        partition_values = zip(*(key.take(starts).to_pylist() for key in keys))
        for values, (start, end) in zip(
            partition_values, pairwise([*starts, len(batch)])
        ):
            yield "/".join(map(_partition_folder_name, folders, values)), batch[
                start:end
            ], lines[start:end]


def _split_into_parts(
    runs: Iterable[pa.Array], part_rows: int
) -> Iterator[tuple[int, pa.Array]]:
    """Split runs of lines at part file boundaries, yielding (part index, lines)."""
    rows_emitted = 0
    for lines in runs:
        while len(lines):
            part_index, rows_in_part = divmod(rows_emitted, part_rows)
            count = min(len(lines), part_rows - rows_in_part)
            yield part_index, lines[:count]
            lines = lines[count:]
            rows_emitted = rows_emitted + count


def _as_bytes(lines: pa.Array) -> pa.Buffer:
    _, offsets, data = lines.buffers()
    bounds = np.frombuffer(offsets, np.int32, lines.offset + len(lines) + 1)
    return data[int(bounds[lines.offset]) : int(bounds[-1])]


def _partition_folder_name(name: str, value: str) -> str:
    return f"{name}={_PATH_ESCAPE_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', value) or _DEFAULT_PARTITION}"


def _move_staged(listed: str) -> None:
    stale_paths, moves = json.loads(Path(listed).read_text())
    for stale_path in stale_paths:
        Path(stale_path).unlink(missing_ok=True)
    for staged_path, target_path in moves.items():
        if not os.path.exists(target_path):
            os.makedirs(os.path.dirname(target_path), exist_ok=True)
            os.rename(staged_path, target_path)


def _list_visible_entries(folder: str) -> list[os.DirEntry]:
    with os.scandir(folder) as entries:
        return [
            e for e in entries if not re.fullmatch(r"\..*|_[^=]*|.*\._COPYING_", e.name)
        ]


def _walk_files(
    folder: str, parent_values: dict, shard: int = 0, num_shards: int = 1
) -> Iterator[tuple[str, int, dict]]:
    """Yield (path, length, partition values) for each file in one ``shard`` of a directory."""
    name, _, value = os.path.basename(folder).partition("=")
    values = {
        **parent_values,
        name: None if value == _DEFAULT_PARTITION else unquote(value),
    }
    for entry in _list_visible_entries(folder):
        if crc32(os.fsencode(entry.name)) % num_shards != shard:
            continue
        if entry.is_dir():
            yield from _walk_files(entry.path, values)
        elif length := entry.stat().st_size:
            yield entry.path, length, values


def _parse_csv_files(
    batches: Iterator[pa.RecordBatch], names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    positional_names = [f"f{index}" for index in range(len(names))]
    parse_options = csv.ParseOptions(newlines_in_values=True)
    convert_options = csv.ConvertOptions(
        column_types=dict.fromkeys(positional_names, pa.string()),
        include_columns=positional_names,
        include_missing_columns=True,
        null_values=[""],
        strings_can_be_null=True,
    )

    def read_data_rows(path: str) -> pa.Table:
        content = Path(path).read_bytes()
        read_options = csv.ReadOptions(
            use_threads=False,
            block_size=len(content) + 1,
            autogenerate_column_names=True,
        )
        return csv.read_csv(
            pa.BufferReader(content), read_options, parse_options, convert_options
        )[1:]

    for files in batches:
        tables, row_count = [], 0
        for end, path in enumerate(files["path"].to_pylist(), 1):
            tables.append(read_data_rows(path))
            row_count += len(tables[-1])
            if row_count >= _BATCH_ROWS or end == len(files):
                file_indices = np.repeat(
                    np.arange(end - len(tables), end), [*map(len, tables)]
                )
                partition_values = files.drop_columns("path").take(file_indices)
                columns = [
                    *pa.concat_tables(tables).combine_chunks().columns,
                    *partition_values.columns,
                ]
                table = pa.table(columns, [*names, *partition_values.schema.names])
                yield from table.to_batches(_BATCH_ROWS)
                tables, row_count = [], 0
