"""Randomized edge-case data for a small restaurant chain, with a high rate of bad records.

All data is synthetic, including the deliberately corrupted files. Keys have low cardinality so
that nulls, duplicates and ties occur in every combination.
"""

import random
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal

from tests.support import build
from tillroll.schemas import KINDS, MENU, PAGES, SDET, SLS, Kind

ROSTER = ["007", 'Quay, "North" [1]', "a=b%20 é", "NA"]
BRANCHES = [*ROSTER, " unlisted"]
PERIODS = [date(2023, 11, 1), date(2023, 12, 1), date(2024, 1, 1), date(2024, 3, 1)]

GROUP_NAMES = [
    "Soups",
    "soups ",
    "Soupz",
    "Crème, glacé",
    'The "Grill"',
    "two\r\nlines",
    "",
    "NA",
    None,
]
DISH_NAMES = [
    "Tea",
    "TEA",
    " Tea",
    "Fig  Tart",
    "fig tart",
    "Pâté",
    "点心",
    "a\\",
    "#1",
    "",
    "  ",
    None,
]
COMMON_DISH_NAMES = ["Tea", "Pâté"] * 5
CENTER_NAMES = ["Hall", "hall", "Bar, up", "", "N/A", None]
CATEGORIES = ["Food", "Drink", "", None]
AMOUNTS = [
    *map(Decimal, "10.00 10.00 -10.00 2.50 -2.50 0.00 0.01 -0.50 99.99".split()),
    None,
]
QUANTITIES = [*map(Decimal, "1 1 1 1 2 3 0.4 0 -1".split()), None]


def write_edge_case_tables(root, seed: int = 1) -> None:
    """Write all twelve tables under ``root``."""
    rng = random.Random(seed)
    for kind in KINDS.values():
        build.write_table(root, kind.table, _generate_loaded_rows(rng, kind))
    groups = [(name, rng.choice(CATEGORIES)) for name in GROUP_NAMES[3:] * 2]
    groups += [("Soups", "Food"), ("Soupy", "Drink"), (None, "Other")]
    centers = [(name, rng.choice(CATEGORIES)) for name in CENTER_NAMES[1:] * 2]
    build.write_table(root, "group_lookup", [(n, *row) for n, row in enumerate(groups)])
    build.write_table(root, "rc_lookup", [(n, *row) for n, row in enumerate(centers)])
    build.write_table(root, "branches", zip(ROSTER, [40, -3, 7, 900_000]))
    build.write_table(root, "dbf_files", _generate_uploads(rng))
    build.write_table(
        root, "sheet_files", build.make_listing_rows(_generate_staged_files(rng))
    )


def _generate_records(rng: random.Random, kind: Kind, period: date) -> list[tuple]:
    def random_id(max_id: int):
        return rng.choice([*range(1, max_id + 1), None])

    def random_date():
        in_month = period + timedelta(rng.randrange(28))
        return rng.choice(
            [*[in_month] * 12, period - timedelta(2), date(2000, 1, 1), None]
        )

    def random_bill_no():
        return rng.choice([*[random_id(14)] * 20, -2, 5_000_000])

    def random_amount():
        return rng.choice(AMOUNTS)

    if kind == SDET:
        return [
            (
                random_bill_no(),
                random_id(8),
                rng.choice(QUANTITIES),
                random_amount(),
                random_date(),
                random_amount(),
                random_amount(),
            )
            for _ in range(rng.choice([3, 60, 90]))
        ]
    if kind == SLS:
        count = rng.choice([2, 15, 70, 70])
        return [
            (
                random_bill_no(),
                random_date(),
                random_id(3),
                random_id(4),
                random_amount(),
                random_amount(),
            )
            for _ in range(count)
        ]
    if kind == MENU:
        return [
            (random_id(8), rng.choice(DISH_NAMES + COMMON_DISH_NAMES), random_id(4))
            for _ in range(12)
        ]
    if kind == PAGES:
        return [(random_id(4), rng.choice(GROUP_NAMES), random_id(3)) for _ in range(6)]
    return [
        (random_id(3), rng.choice(CENTER_NAMES)) for _ in range(rng.choice([1, 5, 5]))
    ]


def _generate_loaded_rows(rng: random.Random, kind: Kind) -> list[tuple]:
    rows = []
    for branch in BRANCHES:
        for period in PERIODS:
            if period in PERIODS[1::2] and rng.random() < 0.2:
                continue
            for index, record in enumerate(_generate_records(rng, kind, period)):
                row = (branch, period, index * 9_000, *record)
                if kind.transactions:
                    upload_date = period + timedelta(7 * rng.randint(1, 4))
                    rows += [(*row, upload_date)] * rng.choice([1, 1, 1, 1, 2, 3])
                else:
                    rows.append(row)
    rng.shuffle(rows)
    return rows


def _generate_uploads(rng: random.Random) -> list[tuple]:
    files = {}
    for branch in BRANCHES:
        for period in (PERIODS[-1], build.APRIL):
            for kind in KINDS.values():
                records = _generate_records(rng, kind, period)
                for day in ("2024-04-07", "2024-04-14", "2024-04-21"):
                    force_valid = period == build.APRIL and day == "2024-04-07"
                    new_records = _generate_records(rng, kind, period)
                    records = [
                        rng.choice([record] * 9 + new_records[:1]) for record in records
                    ] + new_records[:5]
                    if force_valid or rng.random() < 0.7:
                        path = build.upload_path(kind, branch, day, period)
                        files[path] = _generate_dbf_content(
                            rng, kind, records, force_valid
                        )
                    if rng.random() < 0.1:
                        name = build.file_name(kind, period).lower()
                        files[f"{day}/{branch}/{name}.dbf"] = _generate_dbf_content(
                            rng, kind, new_records, False
                        )
    files["2024-04-31/007/0424/MENU.DBF"] = files["notes.txt"] = build.dbf(
        MENU, [(1, "Tea", 1)]
    )
    files[build.upload_path(SDET, "NA", "2024-04-22")] = build.dbf(SDET, [])

    def random_arrival_time(path: str) -> datetime:
        base_date = (
            date(2024, 4, 7) if path.startswith("2024-04-07") else date(2024, 4, 14)
        )
        return datetime.combine(base_date, time(), UTC) + timedelta(
            hours=rng.randrange(200)
        )

    rows = [
        (path, random_arrival_time(path), content) for path, content in files.items()
    ]
    rng.shuffle(rows)
    return rows


def _generate_dbf_content(
    rng: random.Random, kind: Kind, records: list[tuple], force_valid: bool
) -> bytes:
    fault = (
        None
        if force_valid
        else rng.choice([None] * 12 + ["cut", "header", "field", "recordless"])
    )
    fields = [
        *build.layout(kind),
        ("NOTE", "C", 6, 0),
        ("DONE", "L", 1, 0),
        ("RATE", "F", 7, 3),
    ]
    extra_values = [(' a,"b', "T", "1.250"), ("", "?", "*******"), ("x", "N", None)]
    records = (
        []
        if fault == "recordless"
        else [(*r, *rng.choice(extra_values)) for r in records]
    )
    field_indices = list(range(fault == "field", len(fields) - rng.randrange(4)))
    rng.shuffle(field_indices)
    content = build.dbf(
        [fields[index] for index in field_indices],
        [[record[index] for index in field_indices] for record in records],
        deleted={index for index in range(len(records)) if rng.random() < 0.1},
        mark=rng.choice([0, 1, 3]),
        padding=rng.choice([0, 263]),
        end=rng.choice([b"", b"\x1a"]),
    )
    return {"cut": content[:-5], "header": content[: rng.randrange(60)]}.get(
        fault, content
    )


def _generate_staged_files(rng: random.Random) -> dict[str, bytes]:
    files, period = {}, date(2023, 9, 1)
    for branch in BRANCHES:
        for kind in KINDS.values():
            field_indices = rng.sample(range(len(kind.fields)), len(kind.fields))
            records = (
                []
                if (branch, kind) == ("007", SLS)
                else _generate_records(rng, kind, period)
            )
            rows = [
                [
                    f"{row[n]}.0" if isinstance(row[n], int) else row[n]
                    for n in field_indices
                ]
                for row in records
            ]
            header = [kind.fields[index].label for index in field_indices]
            content = build.make_csv(header, rows, rng.choice(["\n", "\r\n"]))
            files[f"staged/{branch}/{build.file_name(kind, period)}.csv"] = content
    files["staged/NA/0923/REVCENT (copy).csv"] = files.pop("staged/NA/0923/REVCENT.csv")

    def make_lookup_workbook(names: list, num_columns: int) -> bytes:
        rows = [
            [n, name, rng.choice(["Own", "Also own", "NA"])]
            for n, name in enumerate(names)
        ]
        return build.workbook([[None, *["title"] * (num_columns - 1)], *rows])

    files["lookups/007/GROUP_LOOKUP.xlsx"] = make_lookup_workbook(GROUP_NAMES * 2, 3)
    files["lookups/007/RC_LOOKUP.xlsx"] = make_lookup_workbook(CENTER_NAMES, 3)
    files["lookups/a=b%20 é/GROUP_LOOKUP.xlsx"] = make_lookup_workbook([], 3)
    files["lookups/a=b%20 é/RC_LOOKUP.xlsx"] = make_lookup_workbook(CENTER_NAMES * 2, 9)
    files["lookups/NA/GROUP_LOOKUP.xlsx"] = make_lookup_workbook(GROUP_NAMES, 3)[:200]
    return files
