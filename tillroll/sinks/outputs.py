"""Directory layout of a run's outputs under the output root.

::

    converted/run_date=<date>/file=SDET_<date>.csv/period=<month>/branch=<branch>/
    reports/<REPORT>/run_date=<date>/period=<month>/branch_name=<branch>/
    masters/<MASTER>/run_date=<date>/period=<month>/
    logs/<log>/run_date=<date>/
    tables/branch=<branch>/month=<MMYY>/file=SDET<MMYY>.csv/

Outputs that are updated in place have no run date and omit the ``run_date`` partition.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.storage import new_scratch_path, store

EXPORTED_TABLES = "tables"
EXPORT_FOLDERS = "branch string, month string, file string"

# Run date for trial runs. Production runs always take an explicit date and never read the clock.
TRIAL_DATE = date(2024, 4, 28)


@dataclass(frozen=True)
class Outputs:
    """Output directories for a single run."""

    root: str
    run_date: date | None = None

    @classmethod
    def trial(cls, spark: SparkSession) -> "Outputs":
        """Return outputs in a new shared scratch directory, leaving published results untouched."""
        return cls(new_scratch_path(spark, "trial"), TRIAL_DATE)

    def folder(self, *names: str) -> str:
        """Return this run's output directory for the path segments ``names``."""
        date_partition = [f"run_date={self.run_date}"] if self.run_date else []
        return "/".join([self.root, *names, *date_partition])

    def log(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to this run's Parquet log ``name`` and read it back."""
        return store(df, self.folder("logs", name))
