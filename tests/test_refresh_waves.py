"""Test that a refresh copies the uploads only when multiple waves would each have to scan them."""

from tests.support.compare import assert_same_rows
from tests.support.small_chain import RUN_DATE, upload_export
from tillroll.plans import refresh


def test_single_wave_reads_uploads_without_copying(spark, roots, monkeypatch):
    stored_columns, original_store = [], refresh.store

    def store_spy(df, *args):
        stored_columns.extend(df.columns)
        return original_store(df, *args)

    monkeypatch.setattr(refresh, "store", store_spy)
    upload_export(roots[0], "Quay", "2024-04-07", [1, 2])
    actions = refresh.run_refresh(spark, *roots, RUN_DATE)
    assert_same_rows(actions.select("branch", "action", "total"), [("Quay", "new", 3)])
    assert stored_columns and "content" not in stored_columns
