"""Weekly job that builds converted tables, branch reports and the all-branch master from uploads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.periods import distinct_periods
from tillroll.plans.branch_reports import process_uploads
from tillroll.plans.masters import merge_stored_reports
from tillroll.sinks.outputs import Outputs
from tillroll.sources.dbf_records import Encodings
from tillroll.sources.inputs import read_table


def run_weekly(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    run_date: date,
    encodings: Encodings = None,
    all_masters: bool = False,
) -> DataFrame:
    """Build converted tables, branch reports and the all-branch master from the uploads.

    Builds the sales-by-menu-group master, or one master per report if ``all_masters`` is set.
    Returns the master's publication status for each uploaded month. Branches that blocked
    publication are logged in ``ISG_Master/missing_branches``. Each step overwrites only the output
    for ``run_date``, so an interrupted run can be completed by rerunning with the same arguments.
    """
    outputs = Outputs(output_root, run_date)
    roster = read_table(spark, input_root, "branches")
    uploaded_df = process_uploads(spark, input_root, outputs, encodings)
    return merge_stored_reports(
        outputs, roster, distinct_periods(uploaded_df), all_masters
    )
