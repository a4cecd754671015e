"""The upload archive: a catalog of every file seen, and the records of those that became current.

The archive is append-only by batch. It lets downstream jobs read an export's current tables without
decoding, or even retaining, the original files.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_small
from tillroll.schemas import EXPORT, Kind
from tillroll.session import run_concurrently
from tillroll.sources.dbf_headers import (
    CATALOG_SCHEMA,
    catalog_uploads,
    current_files,
    open_files,
)
from tillroll.sources.dbf_records import decode_table, record_blocks
from tillroll.storage import (
    checkpoint,
    materialize,
    list_partition_values,
    read_parquet_or_empty,
    store,
)


@dataclass(frozen=True)
class UploadArchive:
    """An archive at ``path`` that stores the records of ``kinds``."""

    spark: SparkSession
    path: str
    kinds: tuple[Kind, ...]

    def arrivals(self) -> DataFrame:
        """Return all cataloged files and their ``batch``, including corrupt and unrecognized ones."""
        return read_parquet_or_empty(
            self.spark, f"{self.path}/arrivals", f"{CATALOG_SCHEMA}, batch bigint"
        )

    def current(self) -> DataFrame:
        """Return the catalog entries of the current files."""
        return current_files(self.arrivals(), F.desc("batch"))

    def next_batch(self) -> int:
        """Return the next batch ID, or 0 if the archive is empty."""
        batch_ids = list_partition_values(self.spark, f"{self.path}/arrivals", "batch")
        return 1 + max(map(int, batch_ids), default=-1)

    def add(self, uploads: DataFrame, batch_id: int) -> DataFrame:
        """Archive ``uploads`` as ``batch_id`` and return the current files of the affected exports.

        The catalog is written last and re-adding a batch overwrites it, so the operation is safe
        to interrupt at any point.
        """
        return self.add_and_open(uploads, batch_id)[0]

    def add_and_open(
        self, uploads: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Like ``add``, but also return the ``record_blocks`` of the batch's newly current files."""
        catalog = catalog_uploads(uploads)
        previous_files = (
            self.arrivals()
            .filter(F.col("batch") < batch_id)
            .join(catalog, list(EXPORT), "semi")
        )
        known_files = previous_files.unionByName(
            catalog.withColumn("batch", F.lit(batch_id))
        )
        current = materialize(current_files(known_files, F.desc("batch")))
        promoted_files = open_files(uploads, current.filter(F.col("batch") == batch_id))
        blocks = checkpoint(record_blocks(promoted_files))

        def write_records(kind: Kind) -> None:
            sorted_records = decode_table(blocks, kind).sortWithinPartitions(
                "period", "branch"
            )
            store(
                sorted_records,
                f"{self.path}/records/batch={batch_id}/kind={kind.name}",
                "period",
            )

        run_concurrently(
            self.spark, (partial(write_records, kind) for kind in self.kinds)
        )
        store(catalog, f"{self.path}/arrivals/batch={batch_id}")
        return current, blocks

    def tables(self, files: DataFrame) -> dict[Kind, DataFrame]:
        """Return the non-deleted records of current ``files``, with the loaded tables' schemas.

        Each table is a single scan, pruned to the batch and period partitions of those files.
        """
        agg_exprs = (
            "collect_set(batch)",
            "collect_set(period)",
            "min(branch)",
            "max(branch)",
        )
        batch_ids, periods, min_branch, max_branch = files.selectExpr(
            *agg_exprs
        ).first()
        pruning_filter = F.col("batch").isin(batch_ids) & F.col("period").isin(periods)
        pruning_filter &= F.col("branch").between(min_branch, max_branch)
        file_keys = broadcast_if_small(files.select(*EXPORT, "kind", "batch"))

        def read_table(kind: Kind) -> DataFrame:
            schema = f"{kind.table_schema}, kind string, batch bigint"
            records = read_parquet_or_empty(self.spark, f"{self.path}/records", schema)
            pruned = records.filter(pruning_filter & (F.col("kind") == kind.name))
            return pruned.join(file_keys, file_keys.columns, "semi").drop(
                "kind", "batch"
            )

        return {kind: read_table(kind) for kind in self.kinds}
