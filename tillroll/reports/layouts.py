"""File layouts of the six reports: headers, sort order and control total column.

The dashboards depend on these file names and column headers, so they must not change.
"""

from dataclasses import dataclass

from tillroll.schemas import (
    AMOUNT,
    DATE,
    MENU,
    NUMBER,
    PAGES,
    REVCENT,
    SDET,
    SLS,
    TEXT,
    Field,
    Kind,
)
from tillroll.sources.csv_files import ROW_NO

_SUM_TYPE = "decimal(38,2)"
BRANCH = Field("branch", TEXT, "Branch")
_TOTAL = Field("total", _SUM_TYPE, "Total")
_SALES_TAXES_TOTAL = (
    Field("sales", _SUM_TYPE, "Sales"),
    Field("taxes", _SUM_TYPE, "Taxes"),
    _TOTAL,
)
_LINE_KINDS = (SDET, MENU, PAGES)
_BILL_KINDS = (SLS, REVCENT)

REPORTED_KINDS = (*_LINE_KINDS, *_BILL_KINDS)


@dataclass(frozen=True)
class Report:
    """A report's file layout and required inputs.

    ``fields`` are in file order, ``order`` is the sort key within an export, ``title`` is the row
    label column and ``amount`` is the control total column. ``needs`` lists the required table
    kinds: the transaction table first, followed by its dimension tables.
    """

    name: str
    master_name: str
    fields: tuple[Field, ...]
    order: tuple[str, ...]
    title: str
    amount: str
    needs: tuple[Kind, ...]

    @property
    def is_detail(self) -> bool:
        """Whether the report contains numbered transaction rows rather than aggregates."""
        return ROW_NO in self.fields

    @property
    def columns(self) -> list[str]:
        """Column names, excluding the branch."""
        return [field.name for field in self.fields if field != BRANCH]

    @property
    def master_fields(self) -> tuple[Field, ...]:
        """Fields of the all-branch master, which always includes row numbers."""
        return self.fields if self.is_detail else (ROW_NO, *self.fields)


GROUP_SALES = Report(
    name="GROUP_SALES",
    master_name="GROUP_SALES_Master",
    fields=(
        ROW_NO,
        Field("ord_date", DATE),
        Field("ref_no", NUMBER),
        Field("descript", TEXT),
        Field("page_num", NUMBER),
        Field("page_name", TEXT),
        Field("sales_vat", "decimal(19,2)"),
        BRANCH,
    ),
    order=("row_no",),
    title="page_name",
    amount="sales_vat",
    needs=_LINE_KINDS,
)
RC_SALES = Report(
    name="RC_SALES",
    master_name="RC_SALES_Master",
    fields=(
        ROW_NO,
        Field("bill_date", DATE, "DATE"),
        Field("bill_no", NUMBER),
        Field("rev_center", NUMBER),
        Field("rc_name", TEXT),
        Field("received", AMOUNT),
        Field("taxes", AMOUNT),
        BRANCH,
    ),
    order=("row_no",),
    title="rc_name",
    amount="received",
    needs=_BILL_KINDS,
)
ITEM_SALES_GROUP = Report(
    name="ITEM_SALES_GROUP",
    master_name="ISG_Master",
    fields=(
        Field("group_number", NUMBER, "Group Number"),
        Field("group_name", TEXT, "Group"),
        *_SALES_TAXES_TOTAL,
        BRANCH,
    ),
    order=("group_number", "group_name"),
    title="group_name",
    amount="total",
    needs=_LINE_KINDS,
)
ITEM_SALES_RC = Report(
    name="ITEM_SALES_RC",
    master_name="ITEM_SALES_RC_Master",
    fields=(
        Field("rev_center", NUMBER),
        Field("rc_name", TEXT),
        Field("trans", NUMBER, "Trans"),
        Field("cust", NUMBER, "Cust"),
        *_SALES_TAXES_TOTAL,
        Field("trans_average", "double", "Trans Average"),
        Field("customer_average", "double", "Customer Average"),
        BRANCH,
    ),
    order=("rev_center", "rc_name"),
    title="rc_name",
    amount="total",
    needs=_BILL_KINDS,
)
SUMIF_RC = Report(
    name="SUMIF_RC",
    master_name="SUMIF_RC_Master",
    fields=(Field("simple_revcent", TEXT, "Simple revcent"), _TOTAL, BRANCH),
    order=("simple_revcent",),
    title="simple_revcent",
    amount="total",
    needs=_BILL_KINDS,
)
SUMIF_GRP = Report(
    name="SUMIF_GRP",
    master_name="SUMIF_GRP_Master",
    fields=(
        Field("simple_group", TEXT, "Simple group"),
        Field("sales_vat", _SUM_TYPE),
        BRANCH,
    ),
    order=("simple_group",),
    title="simple_group",
    amount="sales_vat",
    needs=_LINE_KINDS,
)

REPORTS = (GROUP_SALES, RC_SALES, ITEM_SALES_GROUP, ITEM_SALES_RC, SUMIF_RC, SUMIF_GRP)
