"""Change history of the hires table, derived from successive snapshots.

Snapshots are identified by ``snapshot_date``, and ``dates`` lists its values. There is at most one
snapshot per day, so collections with one value per date stay small regardless of table size.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_union,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_diff,
    explode,
    flatten,
    inline,
    lag,
    last_day,
    least,
    lit,
    make_date,
    posexplode,
    size,
    sort_array,
    stack,
    struct,
    transform,
    when,
)

from musterbook.functions.calendar import Calendar
from musterbook.functions.grouping import single_value_or_null, has_multiple_values
from musterbook.operators.frames import collect_distinct_dates, materialized
from musterbook.operators.skew import salted_join
from musterbook.plans.entries import (
    JOB_ENTRY_COLUMNS,
    REPORT_YEAR,
    filter_by_hire_year,
    join_departments,
    with_hire_date,
    join_jobs,
)
from musterbook.plans.reports import GROUP_KEYS, QUARTERS, count_by_quarter
from musterbook.sources.schema import HIRE_COLUMNS


def compare_with_live(live: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count the rows each snapshot shares with the live table and those on only one side."""
    # The struct makes the join null-safe, and the leading id keeps the sort fast.
    row_key = [col("id"), struct(*live.drop("id").columns).alias("rest")]
    live_counts = live.groupBy(*row_key).agg(count("*").alias("live"))
    snapshot_counts = snapshots.groupBy(*row_key, "snapshot_date").agg(
        count("*").alias("kept")
    )
    match_count = least("kept", coalesce("live", lit(0)))
    totals = (
        snapshot_counts.join(live_counts, ["id", "rest"], "left")
        .groupBy("snapshot_date")
        .agg(F.sum(match_count).alias("matching_rows"), F.sum("kept").alias("kept"))
    )
    comparison = totals.select(
        "snapshot_date",
        "matching_rows",
        (live.select(count("*")).scalar() - col("matching_rows")).alias("only_live"),
        (col("kept") - col("matching_rows")).alias("only_snapshot"),
    )
    return comparison.withColumn(
        "identical", col("only_live") + col("only_snapshot") == 0
    )


def count_snapshot_exclusive_rows(live: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count each snapshot's distinct rows and ids absent from all others and the live table."""
    # Live rows have a null snapshot date, so they count as one more source.
    all_rows = snapshots.unionByName(live, allowMissingColumns=True)
    source = when(~has_multiple_values("snapshot_date"), F.min("snapshot_date")).alias(
        "snapshot_date"
    )
    by_source = (
        all_rows.groupBy(*live.columns)
        .agg(source)
        .groupBy("id", "snapshot_date")
        .count()
    )
    by_id = by_source.groupBy("id").agg(
        collect_list(struct("snapshot_date", "count")).alias("holders")
    )
    id_sources = by_id.select(inline("holders"), (size("holders") == 1).alias("alone"))
    exclusive_counts = id_sources.groupBy("snapshot_date").agg(
        F.sum("count").alias("sole_rows"), count_if("alone").alias("sole_ids")
    )
    totals = snapshots.groupBy("snapshot_date").agg(count("*").alias("row_count"))
    return totals.join(exclusive_counts, "snapshot_date", "left").fillna(0)


def build_validity_periods(snapshots: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Build a validity period for each distinct row and run of consecutive snapshots it is in.

    ``valid_to`` is the first snapshot date after the run, or null if the row is still current.
    """
    return _build_periods(
        snapshots.withColumn("valid_from", lit(None).cast("date")), Calendar(dates)
    )


def extend_validity_periods(
    open_periods: DataFrame,
    watermark: date,
    snapshots: DataFrame,
    dates: Sequence[date],
) -> DataFrame:
    """Build validity periods for later snapshots, continuing those open at ``watermark``.

    This is the incremental version of ``build_validity_periods``.
    """
    watermark_col = lit(watermark.isoformat()).cast("date")
    baseline = open_periods.drop("valid_to").withColumn("snapshot_date", watermark_col)
    rows = baseline.unionByName(snapshots, allowMissingColumns=True)
    return _build_periods(rows, Calendar([watermark, *dates]))


def get_rows_as_of(periods: DataFrame, as_of_date: date) -> DataFrame:
    """Reconstruct the distinct rows of the latest snapshot on or before ``as_of_date``."""
    is_expired = col("valid_to").isNotNull() & (col("valid_to") <= as_of_date)
    return periods.filter((col("valid_from") <= as_of_date) & ~is_expired).select(
        *HIRE_COLUMNS
    )


def build_change_feed(snapshots: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the ids whose set of distinct rows was added, removed or changed in each snapshot."""
    calendar = Calendar(dates)
    positions = col("held")
    step = col("step")
    in_previous = array_contains(positions, step - 1)
    in_current = array_contains(positions, step)
    transitions = (
        _aggregate_snapshot_positions(snapshots, HIRE_COLUMNS, calendar)
        .transform(_explode_snapshot_transitions, calendar)
        .groupBy("id", "step")
        .agg(
            count_if(in_previous).alias("versions_before"),
            count_if(in_current).alias("versions_after"),
            bool_or(in_previous != in_current).alias("differs"),
        )
    )
    change_type = (
        when(col("versions_before") == 0, "added")
        .when(col("versions_after") == 0, "removed")
        .otherwise("changed")
    )
    return transitions.filter("differs").select(
        calendar.date_at(step).alias("snapshot_date"),
        "id",
        calendar.date_at(step - 1).alias("previous_date"),
        change_type.alias("change_type"),
        "versions_before",
        "versions_after",
    )


def find_late_arrivals(snapshots: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the ids that first appear only after a snapshot taken on or after their hire date."""
    calendar = Calendar(dates)
    first_seen = col("first_seen")
    hire_day = col("hire_day")
    occurrence = struct(
        col("snapshot_date").alias("first_seen"),
        col("hire_date").isNull().alias("undated"),
        col("hire_date").cast("date").alias("hire_day"),
    )
    snapshots_missed = calendar.position(first_seen) - calendar.count_before(hire_day)
    return (
        with_hire_date(snapshots)
        .groupBy("id")
        .agg(F.min(occurrence).alias("first"))
        .select("id", "first.first_seen", "first.hire_day")
        .filter(hire_day.isNotNull() & (snapshots_missed > 0))
        .withColumn("snapshots_missed", snapshots_missed.cast("bigint"))
        .withColumn("days_late", date_diff(first_seen, hire_day).cast("bigint"))
    )


def count_transfers(snapshots: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Count transfers between consecutive snapshots, for ids with a single department in each."""
    calendar = Calendar(dates)
    position = calendar.position(col("snapshot_date"))
    id_window = Window.partitionBy("id").orderBy("snapshot_date")
    previous_department = when(
        lag(position).over(id_window) == position - 1,
        lag("to_department_id").over(id_window),
    )
    return (
        snapshots.groupBy("id", "snapshot_date")
        .agg(single_value_or_null("department_id").alias("to_department_id"))
        .withColumn("from_department_id", previous_department)
        .filter(col("from_department_id") != col("to_department_id"))
        .groupBy("snapshot_date", "from_department_id", "to_department_id")
        .agg(count("*").alias("employees"))
    )


def compute_headcount_movements(
    snapshots: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Reconcile each department's ``opening`` and ``closing`` headcount between snapshots.

    An id that is new to a department counts as ``joined`` if it is absent from the entire previous
    snapshot, and as ``moved_in`` otherwise; ``departed`` and ``moved_out`` are the reverse.
    """
    calendar = Calendar(dates)
    positions = col("held")
    step = col("step")
    # The window sees one row per department for each id, however many snapshot rows the id has.
    id_positions = flatten(collect_set(positions).over(Window.partitionBy("id")))
    was_in_dept = array_contains(positions, step - 1)
    is_in_dept = array_contains(positions, step)
    was_in_snapshot = array_contains("listed", step - 1)
    is_in_snapshot = array_contains("listed", step)
    return (
        _aggregate_snapshot_positions(snapshots, ["id", "department_id"], calendar)
        .withColumn("listed", id_positions)
        .transform(_explode_snapshot_transitions, calendar)
        .groupBy(calendar.date_at(step).alias("snapshot_date"), "department_id")
        .agg(
            count_if(was_in_dept).alias("opening"),
            count_if(~was_in_dept & ~was_in_snapshot).alias("joined"),
            count_if(~was_in_dept & was_in_snapshot).alias("moved_in"),
            count_if(~is_in_dept & is_in_snapshot).alias("moved_out"),
            count_if(~is_in_dept & ~is_in_snapshot).alias("departed"),
            count_if(is_in_dept).alias("closing"),
        )
    )


def find_deleted_rows(live: DataFrame, snapshots: DataFrame) -> DataFrame:
    """For each id missing from the live table, return its distinct rows from its last snapshot."""
    last_seen = snapshots.groupBy("id").agg(
        F.max("snapshot_date").alias("snapshot_date")
    )
    deleted_ids = materialized(
        last_seen.join(live.select("id").distinct(), "id", "left_anti")
    )
    rows = salted_join(snapshots, deleted_ids, ["id", "snapshot_date"], "left_semi")
    return rows.select(*live.columns, "snapshot_date").distinct()


def build_snapshot_quarterly_reports(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """The quarterly report of each hire snapshot, named by the lookup snapshots then in force."""
    as_of_dates = {
        name: Calendar(collect_distinct_dates(lookup, "snapshot_date")).latest_until(
            col("snapshot_date")
        )
        for name, lookup in {"departments_of": departments, "jobs_of": jobs}.items()
    }
    departments = departments.withColumnRenamed("snapshot_date", "departments_of")
    jobs = jobs.withColumnRenamed("snapshot_date", "jobs_of")
    rows = filter_by_hire_year(hires, year).withColumns(as_of_dates)
    rows = join_jobs(
        join_departments(rows, departments, ["departments_of"]), jobs, ["jobs_of"]
    )
    return count_by_quarter(
        rows.select("snapshot_date", *JOB_ENTRY_COLUMNS).distinct(), "snapshot_date"
    )


def find_restatements(
    reports: DataFrame, dates: Sequence[date], year: int = REPORT_YEAR
) -> DataFrame:
    """Find quarterly counts that changed between consecutive snapshots on or after quarter end.

    ``reports`` is the result of ``build_snapshot_quarterly_reports``.
    """
    calendar = Calendar(dates)
    counts = reports.select(
        calendar.position(col("snapshot_date")).alias("position"),
        *GROUP_KEYS,
        posexplode(array(*QUARTERS)).alias("index", "hires"),
    )
    # Each count is the new value at its own snapshot, and the old value at the next.
    position = col("position")
    zero = lit(0).cast("bigint")
    stacked_counts = stack(lit(2), position, zero, "hires", position + 1, "hires", zero)
    hire_quarter = (col("index") + 1).cast("bigint").alias("hire_quarter")
    quarter_end = last_day(make_date(lit(year), col("hire_quarter") * 3, lit(1)))
    return (
        counts.select(
            *GROUP_KEYS, hire_quarter, stacked_counts.alias("step", "old", "new")
        )
        .groupBy(
            calendar.date_at(col("step")).alias("snapshot_date"),
            calendar.date_at(col("step") - 1).alias("previous_date"),
            *GROUP_KEYS,
            "hire_quarter",
        )
        .agg(F.sum("old").alias("hires_before"), F.sum("new").alias("hires_after"))
        .filter(
            col("snapshot_date").isNotNull() & (col("previous_date") >= quarter_end)
        )
        .filter(col("hires_before") != col("hires_after"))
    )


def _aggregate_snapshot_positions(
    snapshots: DataFrame,
    columns: Sequence[str],
    calendar: Calendar,
    *aggregates: Column
) -> DataFrame:
    """Group by ``columns`` and collect each group's snapshot positions into ``held``."""
    position = calendar.position(col("snapshot_date"))
    return snapshots.groupBy(*columns).agg(
        collect_set(position).alias("held"), *aggregates
    )


def _build_periods(rows: DataFrame, calendar: Calendar) -> DataFrame:
    """Collapse each row's runs of consecutive snapshots into validity periods.

    A run that starts at the first snapshot keeps the row's earlier ``valid_from``, if it has one.
    """
    positions, start = col("held"), col("start")
    next_positions = transform(positions, lambda position: position + 1)
    runs = arrays_zip(
        sort_array(array_except(positions, next_positions)).alias("start"),
        sort_array(array_except(next_positions, positions)).alias("stop"),
    )
    prior_valid_from = when(start == 0, col("since"))
    return (
        _aggregate_snapshot_positions(
            rows, HIRE_COLUMNS, calendar, F.min("valid_from").alias("since")
        )
        .select(*HIRE_COLUMNS, "since", inline(runs))
        .select(
            *HIRE_COLUMNS,
            coalesce(prior_valid_from, calendar.date_at(start)).alias("valid_from"),
            calendar.date_at(col("stop")).alias("valid_to"),
        )
    )


def _explode_snapshot_transitions(rows: DataFrame, calendar: Calendar) -> DataFrame:
    """Emit each row once per snapshot transition (``step``) where it appears on either side."""
    steps = array_union("held", transform("held", lambda position: position + 1))
    exploded = rows.withColumn("step", explode(steps))
    return exploded.filter(col("step").between(1, len(calendar.dates) - 1))
