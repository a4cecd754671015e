"""Backfill point-in-time snapshots of the month-to-date revenue center summary for weekly runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import BILL_TOTALS
from tillroll.operators.aggregates import merge_partials
from tillroll.reports.layouts import ITEM_SALES_RC
from tillroll.reports.naming import filter_named_centers, totals_by_center
from tillroll.reports.sales import with_center_figures
from tillroll.schemas import DATE, EXPORT, Field
from tillroll.sinks.folders import read_csv, write_csv
from tillroll.sinks.outputs import Outputs
from tillroll.sources.inputs import read_tables
from tillroll.storage import checkpoint

_CENTER_KEY = (*EXPORT, "rev_center", "rc_name")
_FIELDS = (*ITEM_SALES_RC.fields, Field("period", DATE, "Period"))


def center_snapshots(bills: DataFrame, centers: DataFrame) -> DataFrame:
    """Return each export's revenue center summary as of each of its upload dates (``run_date``).

    Bills are aggregated once per upload, and the snapshots are running totals of those aggregates.
    Snapshots are cumulative, so they must not be summed across run dates.
    """
    upload_totals = checkpoint(
        totals_by_center(bills, centers, BILL_TOTALS, ["upload_date"])
    )
    run_dates = upload_totals.groupBy(*EXPORT).agg(
        F.collect_set("upload_date").alias("run_dates")
    )
    center_window = Window.partitionBy(*_CENTER_KEY).orderBy("upload_date")
    cumulative_totals = merge_partials(
        filter_named_centers(upload_totals), [*_CENTER_KEY, "upload_date"], BILL_TOTALS
    ).withColumns(
        {
            **{
                measure.name: F.sum(measure.name).over(center_window)
                for measure in BILL_TOTALS
            },
            "next_upload": F.lead("upload_date").over(center_window),
        }
    )
    # Forward-fill each center's totals until the next upload that contains bills for it.
    effective_dates_sql = "filter(run_dates, day -> day >= upload_date AND coalesce(day < next_upload, true))"
    run_date = F.explode(F.expr(effective_dates_sql))
    snapshots = cumulative_totals.join(run_dates, list(EXPORT)).withColumn(
        "run_date", run_date
    )
    return with_center_figures(snapshots).select(
        "run_date", *EXPORT, *ITEM_SALES_RC.columns
    )


def run_snapshots(
    spark: SparkSession, input_root: str, output_root: str, run_date: date | None = None
) -> DataFrame:
    """Write the snapshot for ``run_date``, or for every upload date; return all stored snapshots."""
    bills, centers = read_tables(spark, input_root, "sls", "revcent")
    snapshots = center_snapshots(bills, centers)
    if run_date:
        snapshots = snapshots.filter(F.col("run_date") == run_date)
    output_name = F.expr(f"concat('{ITEM_SALES_RC.name}_', run_date, '.csv')")
    output_df = snapshots.repartitionByRange("run_date", *EXPORT).withColumn(
        "output_name", output_name
    )

    # Write a single run date directly to its partition so that even an empty result overwrites it.
    path = Outputs(output_root, run_date).folder("snapshots")
    partition_columns = ["output_name"] if run_date else ["run_date", "output_name"]
    partition_mapping = {name: name for name in partition_columns}
    write_csv(
        output_df,
        path,
        _FIELDS,
        partition_mapping,
        _CENTER_KEY,
        keep_others=not run_date,
    )
    return read_snapshots(spark, output_root)


def read_snapshots(spark: SparkSession, output_root: str) -> DataFrame:
    """Read all stored snapshots. Center names are never null, so blanks become empty strings."""
    path = Outputs(output_root).folder("snapshots")
    df = read_csv(spark, path, _FIELDS, "run_date date, output_name string")
    measure_columns = ("trans", "sales", "taxes", "total")
    return df.fillna("").select(
        "run_date", *_CENTER_KEY, *measure_columns, "output_name"
    )
