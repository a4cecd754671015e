"""Load a single table for one branch and month without reading other exports' files."""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import EXPORT, LISTING_SCHEMA, Kind
from tillroll.sources.dbf_headers import current_files, inspect_uploads, open_files
from tillroll.sources.dbf_records import Encodings, read_records
from tillroll.sources.inputs import UPLOADS, as_listing, read_table
from tillroll.storage import exists, escape_glob, create_empty_df


def read_export_table(
    spark: SparkSession,
    root: str,
    branch: str,
    month: str,
    kind: Kind,
    encodings: Encodings = None,
) -> DataFrame:
    """Read non-deleted records from the current ``kind`` file for a branch and month (``MMYY``)."""
    if not re.fullmatch(r"(0[1-9]|1[0-2])[0-9]{2}", month):
        raise ValueError(f"the month must be written MMYY, not {month!r}")
    path = F.col("path")
    segments = F.split(path, "/")
    files_df = (
        _list_candidate_files(spark, root, branch, month)
        .filter(path.contains(f"/{branch}/{month}/"))
        .filter((F.get(segments, 1) == branch) & (F.get(segments, 2) == month))
    )
    current_df = open_files(files_df, current_files(inspect_uploads(files_df)))
    records_df = read_records(current_df, [kind], encodings)
    return records_df.select(*EXPORT, "upload_date", "rec_no", *kind.columns)


def _list_candidate_files(
    spark: SparkSession, root: str, branch: str, month: str
) -> DataFrame:
    """List this export's files in the upload directory, falling back to the full listing table."""
    if not exists(spark, f"{root}/{UPLOADS}"):
        return read_table(spark, root, UPLOADS)
    export_glob = f"{escape_glob(root)}/{UPLOADS}/*/{escape_glob(branch)}/{month}"
    try:
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(export_glob)
        )
        return as_listing(files_df, f"{root}/{UPLOADS}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return create_empty_df(spark, LISTING_SCHEMA)
