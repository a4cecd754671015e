"""Compute expected reports from input files using the reference readers and reference SQL."""

from collections import defaultdict

from tests.support import build, by_hand
from tests.support.compare import create_database
from tillroll.plain_sql import load_statements
from tillroll.reports.layouts import REPORTS
from tillroll.schemas import KINDS


def get_complete_exports(
    files: list[by_hand.Upload],
) -> dict[tuple, dict[str, by_hand.Upload]]:
    return {
        export: by_kind
        for export, by_kind in by_hand.current(files).items()
        if len(by_kind) == 7
    }


def load_uploads(exports: dict, output_dir) -> None:
    """Write the current files of ``exports`` as loaded tables."""
    for kind in KINDS.values():
        files = [
            by_kind[kind.name] for by_kind in exports.values() if kind.name in by_kind
        ]
        rows = [
            (*f.export, n, *f.pos_values(n), f.upload_date)
            for f in files
            for n in f.records
        ]
        build.write_table(output_dir, kind.table, rows)


def load_staged(root, kinds, output_dir) -> list[tuple]:
    """Write the staged exports that have all ``kinds`` as loaded tables, and return their keys."""
    staged = by_hand.staged(root)
    exports = [
        export
        for export, files in staged.items()
        if all(k.name in files for k in kinds)
    ]
    for kind in kinds:
        rows = [
            (*e, *by_hand.parse_staged_row(r, kind.fields))
            for e in exports
            for r in staged[e][kind.name]
        ]
        build.write_table(output_dir, kind.table, rows)
    return exports


def reports(
    tables_root, lookups_root, use_branch_lookups=True
) -> dict[str, dict[tuple, list[tuple]]]:
    """Return each report's rows by export, in file order, using branch lookups where available."""
    connection = create_database(tables_root)
    statements = load_statements("reports")
    report_rows = {report.name: defaultdict(list) for report in REPORTS}

    def collect_report(name: str, lookup_branch=None, override_branches=()) -> None:
        sorted_result = connection.sql(
            f"FROM ({statements[name.lower()]}) ORDER BY ALL"
        )
        for branch, period, *row in sorted_result.fetchall():
            if lookup_branch == (branch if branch in override_branches else None):
                report_rows[name][branch, period].append(tuple(row))

    for name in ("GROUP_SALES", "RC_SALES", "ITEM_SALES_GROUP", "ITEM_SALES_RC"):
        collect_report(name)
    workbooks = by_hand.workbooks(lookups_root) if use_branch_lookups else {}
    for name, lookup, columns in [
        ("SUMIF_GRP", "group_lookup", "page_name TEXT, simple_group TEXT"),
        ("SUMIF_RC", "rc_lookup", "rc_name TEXT, simple_revcent TEXT"),
    ]:
        branch_lookups = {
            branch: rows
            for (branch, lookup_name), rows in workbooks.items()
            if lookup_name == lookup.upper() and rows is not None
        }
        for lookup_branch, rows in [
            (None, by_hand.rows_of(lookups_root, lookup)),
            *branch_lookups.items(),
        ]:
            connection.execute(f"CREATE OR REPLACE TEMP TABLE {lookup} ({columns})")
            for row in rows:
                connection.execute(
                    f"INSERT INTO {lookup} VALUES (?, ?)", list(row[1:3])
                )
            collect_report(name, lookup_branch, branch_lookups)
    return report_rows
