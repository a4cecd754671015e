"""Check the upload audits against a plain-Python reference implementation."""

from collections import Counter, defaultdict
from itertools import pairwise

from tests.support import by_hand
from tests.support.compare import assert_same_rows
from tillroll.audits import queries
from tillroll.schemas import KINDS
from tillroll.sinks.outputs import Outputs


def test_file_check_and_quarantine(spark, root, tmp_path):
    files = by_hand.read_uploads(root)
    current_paths = {
        file.path
        for kinds in by_hand.current(files).values()
        for file in kinds.values()
    }
    expected = []
    for file in files:
        active_count = len(file.records)
        counts = (
            (active_count, file.count - active_count)
            if file.status == "sound"
            else (None, None)
        )
        metadata = (file.path, file.upload_date, *file.export, file.kind)
        expected.append(
            (
                *metadata,
                len(file.content),
                file.status,
                *counts,
                file.path in current_paths,
            )
        )
    assert_same_rows(
        queries.dbf_file_check(spark, root, Outputs(str(tmp_path))), expected
    )

    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "path", "status", "content"
    )
    assert_same_rows(
        quarantine_df,
        [(f.path, f.status, f.content) for f in files if f.status != "sound"],
    )


def test_schema_drift(spark, root):
    files = by_hand.sound(by_hand.read_uploads(root))
    file_counts = Counter(file.kind for file in files)
    branches_by_field = defaultdict(list)
    for file in files:
        for field in file.fields:
            branches_by_field[file.kind, *field].append(file.branch)
    expected = []
    for (kind, name, *field_spec), branches in branches_by_field.items():
        is_known = name in [field.label for field in KINDS[kind].fields]
        counts = len(branches), len(set(branches)), len(branches) / file_counts[kind]
        expected.append((kind, name, *field_spec, *counts, is_known))
    assert_same_rows(queries.dbf_schema_drift(spark, root), expected)


def test_delivery_completeness(spark, root):
    files = [file for file in by_hand.read_uploads(root) if file.kind]
    current_files = by_hand.current(files)
    roster = dict(by_hand.rows_of(root, "branches"))
    expected = []
    for export in {
        (branch, file.period) for file in files for branch in (file.branch, *roster)
    }:
        latest_date = max(
            (file.upload_date for file in files if file.export == export), default=None
        )
        kinds, in_roster = current_files.get(export, {}), export[0] in roster
        missing = ",".join(sorted(set(KINDS) - set(kinds)))
        stale = ",".join(
            sorted(kind for kind in kinds if kinds[kind].upload_date < latest_date)
        )
        expected.append(
            (
                *export,
                in_roster,
                latest_date,
                missing,
                stale,
                in_roster and missing != "",
            )
        )
    assert_same_rows(queries.delivery_completeness(spark, root), expected)


def test_weekly_increments(spark, root):
    expected = []
    for files in by_hand.deliveries(by_hand.read_uploads(root), "SLS"):
        previous = (0, 0)
        for file in files:
            current = len(file.records), sum(
                bill["RECEIVED"] or 0 for bill in file.records.values()
            )
            delta = current[0] - previous[0], current[1] - previous[1]
            expected.append((*file.export, file.upload_date, *current, *delta))
            previous = current
    assert_same_rows(queries.weekly_increments(spark, root), expected)


def test_delivery_changes(spark, root):
    expected = []
    for files in by_hand.deliveries(by_hand.read_uploads(root), "SDET"):
        for old, new in pairwise(files):
            for rec_no, line in old.records.items():
                change_key = (*new.export, new.upload_date, rec_no, old.upload_date)
                old_values = line["BILL_NO"], line["RAW_PRICE"]
                if rec_no not in new.records:
                    expected.append((*change_key, "removed", *old_values, None))
                elif old.pos_values(rec_no) != new.pos_values(rec_no):
                    expected.append(
                        (
                            *change_key,
                            "altered",
                            *old_values,
                            new.records[rec_no]["RAW_PRICE"],
                        )
                    )
    assert {row[5] for row in expected} == {"removed", "altered"}
    assert_same_rows(queries.delivery_changes(spark, root), expected)
