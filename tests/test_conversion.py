"""Test that conversion renders CSV per block and writes identical output on any file system."""

from tests.support import build
from tests.support.compare import read_csv_tables
from tillroll.plans import conversion
from tillroll.schemas import REVCENT
from tillroll.sinks import mounted
from tillroll.sinks.outputs import Outputs
from tillroll.sources.dbf_headers import inspect_uploads


def test_writer_receives_one_row_per_block(spark, tmp_path, monkeypatch):
    fields = [*build.layout(REVCENT), ("SINCE", "D", 9, 0), ("OPEN,NOW", "L", 1, 0)]
    # Synthetic data: values that need quoting, and malformed values.
    records = [
        (1, ' "Café", up', "20240229", "Y"),
        (2, "", "", "F"),
        ("*", "", "20230229", "?"),
    ]
    content = build.dbf(
        fields, [*records, ("+4.", "x\0", "00010101", "N")], deleted=[1]
    )
    files_df = inspect_uploads(
        build.make_listing_df(spark, {build.upload_path(REVCENT): content})
    )
    expected = [
        ["", "REV_CENTER", "RC_NAME", "SINCE", "OPEN,NOW"],
        ["0", "1", ' "Café", up', "2024-02-29", "True"],
        ["1", "", "", "", ""],
        ["2", "+4.", "x", "0001-01-01", "False"],
    ]
    outputs = Outputs(str(tmp_path))
    row_counts = []
    write_cells = conversion.write_cells

    def spy_write_cells(df, *args):
        row_counts.append(df.count())
        write_cells(df, *args)

    monkeypatch.setattr(conversion, "write_cells", spy_write_cells)
    for scenario in ("new", "replaced", "remote"):
        if scenario == "remote":
            monkeypatch.setattr(mounted, "mounted_path", lambda *_: None)
        (summary,) = conversion.convert_files(files_df, outputs).collect()
        assert (summary.row_count, summary.null_values) == (3, 3)
        assert list(read_csv_tables(outputs.folder("converted")).values()) == [expected]
    assert row_counts == [1, 1, 1]
