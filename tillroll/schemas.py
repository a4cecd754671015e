"""Schemas for the seven point-of-sale (POS) tables and the other inputs.

An *export* is one branch and one month (``period``). Bill, item, group, center and payment
numbers are scoped to their export, so nearly every composite key starts with ``EXPORT``.
"""

from dataclasses import dataclass

EXPORT = ("branch", "period")

NUMBER = "bigint"
AMOUNT = "decimal(18,2)"
TEXT = "string"
DATE = "date"


@dataclass(frozen=True)
class Field:
    """A typed column. Its file header is the uppercased name unless ``spelling`` overrides it."""

    name: str
    type: str
    spelling: str | None = None

    @property
    def label(self) -> str:
        """The column name in DBF and CSV headers."""
        return self.name.upper() if self.spelling is None else self.spelling


@dataclass(frozen=True)
class Kind:
    """A file type exported by the POS, and the table it is loaded into.

    The two transaction file types include the month in the file name, as in ``SLS0424.DBF``.
    """

    name: str
    table: str
    fields: tuple[Field, ...]
    transactions: bool = False

    @property
    def columns(self) -> list[str]:
        """Names of the POS columns."""
        return [field.name for field in self.fields]

    @property
    def table_schema(self) -> str:
        """DDL schema of the loaded table."""
        columns = ["branch string", "period date", "rec_no bigint"]
        columns += [f"{field.name} {field.type}" for field in self.fields]
        if self.transactions:
            columns.append("upload_date date")
        return ", ".join(columns)


SDET = Kind(
    "SDET",
    "sdet",
    (
        Field("bill_no", NUMBER),
        Field("ref_no", NUMBER),
        Field("quanty", AMOUNT),
        Field("price_paid", AMOUNT),
        Field("ord_date", DATE),
        Field("raw_price", AMOUNT),
        Field("vat_adj", AMOUNT),
    ),
    transactions=True,
)
SLS = Kind(
    "SLS",
    "sls",
    (
        Field("bill_no", NUMBER),
        Field("bill_date", DATE, "DATE"),
        Field("pay_type", NUMBER),
        Field("rev_center", NUMBER),
        Field("received", AMOUNT),
        Field("taxes", AMOUNT),
    ),
    transactions=True,
)
MENU = Kind(
    "MENU",
    "menu",
    (Field("ref_no", NUMBER), Field("descript", TEXT), Field("page_num", NUMBER)),
)
PAGES = Kind(
    "PAGES",
    "pos_pages",
    (Field("page_num", NUMBER), Field("page_name", TEXT), Field("page_type", NUMBER)),
)
PAGETYPE = Kind(
    "PAGETYPE", "pagetype", (Field("page_type", NUMBER), Field("page_desc", TEXT))
)
REVCENT = Kind(
    "REVCENT", "revcent", (Field("rev_center", NUMBER), Field("rc_name", TEXT))
)
TIPOPAG = Kind(
    "TIPOPAG", "tipopag", (Field("tpago_no", NUMBER), Field("tpago_name", TEXT))
)

# The first two fields of each dimension table are its numeric key and its display name.
LISTS = (MENU, PAGES, PAGETYPE, REVCENT, TIPOPAG)
KINDS = {kind.name: kind for kind in (SDET, SLS, *LISTS)}

LISTING_SCHEMA = "path string, modified_at timestamp, content binary"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

TABLE_SCHEMAS = {
    **{kind.table: kind.table_schema for kind in KINDS.values()},
    "group_lookup": "row_no bigint, page_name string, simple_group string",
    "rc_lookup": "row_no bigint, rc_name string, simple_revcent string",
    "branches": "branch string, list_pos bigint",
    "dbf_files": LISTING_SCHEMA,
    "sheet_files": LISTING_SCHEMA,
}
