"""Tests that the history table preserves every snapshot in both full and incremental builds."""

from datetime import date

from pyspark.sql.functions import col

from musterbook.plans.history import get_rows_as_of
from musterbook.queries.history import HIRE_HISTORY_SQL
from musterbook.sources.dataset import open_dataset
from musterbook.sources.schema import HIRES
from musterbook.workflows.history import HIRE_HISTORY_TABLE, update_history
from tests import samples
from tests.comparing import assert_matches_sql, row_multiset

MON, TUE, WED = (date(2023, 1, day) for day in (2, 3, 4))


def test_incremental_history_can_reconstruct_every_snapshot(
    spark, workspace, awkward_data
):
    data = open_dataset(spark, awkward_data)
    dates = data.snapshot_dates(HIRES)
    snapshots = {
        day: data.snapshots(HIRES).filter(col("snapshot_date") == day) for day in dates
    }
    for day, snapshot_df in snapshots.items():
        history_df = update_history(workspace, snapshot_df, [day])
    assert_matches_sql(history_df, HIRE_HISTORY_SQL, awkward_data)
    for day, snapshot_df in snapshots.items():
        assert row_multiset(get_rows_as_of(history_df, day)) == row_multiset(
            snapshot_df.drop("snapshot_date").distinct()
        )


def test_empty_snapshot_closes_all_periods_and_rerun_is_idempotent(spark, workspace):
    hire = (1, "Ana", None, None, 2)
    snapshots = samples.make_df(spark, "hire_snapshots", [(*hire, MON), (*hire, WED)])
    for dates in ([], [MON], [MON, TUE], [MON, TUE, WED], [MON, TUE, WED]):
        history_df = update_history(workspace, snapshots, dates)
    assert row_multiset(history_df) == {(*hire, MON, TUE): 1, (*hire, WED, None): 1}
    assert workspace.table(HIRE_HISTORY_TABLE).version().number == 4


def test_history_merges_late_and_replaced_snapshots_and_retains_expired_ones(
    spark, workspace
):
    ana = (1, "Ana", None, None, 2)
    bo = (2, "Bo", None, None, 2)

    def apply_snapshots(rows, signatures):
        snapshots = samples.make_df(
            spark, "hire_snapshots", [(*row, day) for row, day in rows]
        )
        return row_multiset(
            update_history(workspace, snapshots, list(signatures), signatures)
        )

    assert apply_snapshots([(ana, MON), (ana, WED)], {MON: "a", WED: "a"}) == {
        (*ana, MON, None): 1
    }
    backfilled = apply_snapshots([(bo, TUE), (ana, WED)], {TUE: "a", WED: "a"})
    assert backfilled == {(*ana, MON, TUE): 1, (*bo, TUE, WED): 1, (*ana, WED, None): 1}
    assert apply_snapshots([(bo, WED)], {WED: "b"}) == {
        (*ana, MON, TUE): 1,
        (*bo, TUE, None): 1,
    }
