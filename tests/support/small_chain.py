"""A minimal two-branch dataset with easily verified totals, uploaded to a directory."""

from datetime import date

from tests.support import build
from tillroll.schemas import MENU, PAGES, PAGETYPE, REVCENT, SDET, SLS, TIPOPAG

RUN_DATE = date(2024, 4, 28)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stop(*_arguments, **_options):
    raise Stopped


def write_reference_tables(root) -> None:
    build.write_table(root, "branches", [("Quay", 5), ("Mill", 9)])
    build.write_table(root, "group_lookup", [(0, "Soups", "Food")])
    build.write_table(root, "rc_lookup", [(0, "Hall", "In house")])


def upload_export(
    root, branch, day, prices, period=build.APRIL, without=(), only=None
) -> None:
    """Upload an export with one untaxed, single-item bill for each price in ``prices``."""
    tables = {
        SDET: [(n, 1, 1, price, period, price, 0) for n, price in enumerate(prices)],
        SLS: [(n, period, 1, 1, price, 0) for n, price in enumerate(prices)],
        MENU: [(1, "Leek soup", 1)],
        PAGES: [(1, "Soups", 1)],
        PAGETYPE: [(1, "Kitchen")],
        REVCENT: [(1, "Hall")],
        TIPOPAG: [(1, "Cash")],
    }
    kinds = [kind for kind in only or tables if kind not in without]
    files = {
        build.upload_path(k, branch, day, period): build.dbf(k, tables[k])
        for k in kinds
    }
    build.write_files(f"{root}/dbf_files", files)
