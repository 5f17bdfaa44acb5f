"""Hiring trends. Hires are deduplicated on employee id, hire time and department id."""

from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_diff,
    dense_rank,
    explode,
    floor,
    greatest,
    lag,
    lead,
    lit,
    map_from_entries,
    month,
    pmod,
    rank,
    row_number,
    sequence,
    stack,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from musterbook.functions.timestamps import (
    SECONDS_PER_DAY,
    to_epoch_seconds,
    from_epoch_seconds,
)
from musterbook.operators.frames import materialized
from musterbook.operators.layout import spread_by
from musterbook.operators.running import (
    PRECEDING_FRAME,
    compute_slice_boundaries,
    join_slices,
    sample_for_boundaries,
    with_running_totals,
    get_slice_count,
    with_slice,
)
from musterbook.operators.skew import filter_duplicate_key_rows
from musterbook.plans.entries import (
    REPORT_YEAR,
    select_complete_hires,
    dated,
    filter_by_raw_year,
)

ROLLING_WINDOW_SECONDS = 90 * SECONDS_PER_DAY

# All departments share one set of slices. Multiply the slice count by this to balance partitions.
_GRANULARITY_FACTOR = 4


def compute_monthly_trend(hires: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Compute monthly hires per department with YTD, three-month moving average and YoY growth."""
    distinct_hires = select_complete_hires(
        filter_by_raw_year(hires, year - 1, year), "department_id"
    ).distinct()
    # Months are indexed 1 to 12 for the report year and -11 to 0 for the prior year.
    month_index = (F.year("hire_date") - year) * 12 + month("hire_date")
    monthly_counts = (
        distinct_hires.groupBy("department_id", month_index.alias("month"))
        .count()
        .groupBy("department_id")
        .agg(map_from_entries(collect_list(struct("month", "count"))).alias("by_month"))
        .withColumn("month", explode(sequence(lit(-11), lit(12))))
        .withColumn("hires", coalesce(try_element_at("by_month", "month"), lit(0)))
    )
    month_window = Window.partitionBy("department_id").orderBy("month")
    trend = monthly_counts.select(
        "department_id",
        col("month").cast("bigint").alias("hire_month"),
        "hires",
        F.sum(when(col("month") > 0, col("hires")))
        .over(month_window)
        .alias("year_to_date"),
        avg("hires").over(month_window.rowsBetween(-2, 0)).alias("moving_avg"),
        lag("hires", 12).over(month_window).alias("prior_year"),
    )
    growth = try_divide(col("hires") - col("prior_year"), col("prior_year"))
    return trend.filter(col("hire_month") > 0).withColumn("growth", growth)


def detect_spikes(
    hires: DataFrame, days: int = 28, factor: int = 4, min_hires: int = 3
) -> DataFrame:
    """Return days when a department's hires exceed ``factor`` times its trailing daily mean."""
    daily_counts = (
        select_complete_hires(hires, "department_id")
        .distinct()
        .groupBy("department_id", col("hire_date").cast("date").alias("hire_day"))
        .agg(count("*").alias("hires"))
    )
    day_window = Window.partitionBy("department_id").orderBy(unix_date("hire_day"))
    prior_hires = coalesce(
        F.sum("hires").over(day_window.rangeBetween(-days, -1)), lit(0)
    )
    return daily_counts.withColumn("prior_hires", prior_hires).filter(
        (col("hires") >= min_hires)
        & (col("hires") * days > col("prior_hires") * factor)
    )


def seniority(hires: DataFrame) -> DataFrame:
    """Compute each hire's department rank, gap since the previous hire and rolling 90-day count.

    Time is bucketed into 90-day periods. A department's *slice* covers the same offset range in
    every period, and a *segment* is one slice within one period. Both ends of a hire's 90-day
    window therefore fall in its own slice, and segments of other slices are either fully inside or
    fully outside it. Slices can thus be processed in parallel, exchanging only one row of totals
    per segment.
    """
    timeline = _build_partitioned_timeline(hires)
    second = col("second")
    slice_keys = timeline.drop("id", "second").columns
    time_window = Window.partitionBy(*slice_keys).orderBy("second")
    row_window = time_window.orderBy("second", "id")
    ranked = timeline.select(
        "*",
        dense_rank().over(row_window).alias("slice_hires"),
        lag(second).over(row_window).alias("slice_second"),
        lead(second).over(row_window).alias("next_second"),
        (row_number().over(row_window) == rank().over(row_window)).alias("first_copy"),
    )
    deduped = ranked.filter("first_copy").withColumn(
        "slice_pace", _rolling_total(count("*"), time_window)
    )

    # Use a range filter: equality on period would become a join key and reshuffle the hires.
    in_segment = second.between(col("period"), col("last"))
    joined = join_slices(deduped, _carried(ranked, slice_keys), slice_keys).filter(
        in_segment
    )
    return joined.select(
        "department_id",
        "id",
        from_epoch_seconds(second).alias("hire_date"),
        (col("other_hires") + col("slice_hires")).alias("seniority"),
        (second - greatest("earlier_second", "slice_second")).alias("gap_seconds"),
        (col("other_pace") + col("slice_pace")).alias("hires_90d"),
    )


def _carried(ranked: DataFrame, slice_keys: Sequence[str]) -> DataFrame:
    """Compute the offsets from other slices for each segment, represented by its ``last`` hire."""
    time_window = Window.partitionBy(*slice_keys).orderBy("second")
    slice_total = F.sum("hires")
    segment_ends = ranked.filter(
        ~_period_start("second").eqNullSafe(_period_start("next_second"))
    )
    hires = col("slice_hires") - lag("slice_hires", 1, 0).over(time_window)
    return _with_department_running_totals(
        segment_ends.withColumn("hires", hires), slice_keys
    ).select(
        *slice_keys,
        "period",
        "last",
        "earlier_second",
        (col("all_hires") - slice_total.over(time_window)).alias("other_hires"),
        (col("all_pace") - _rolling_total(slice_total, time_window)).alias(
            "other_pace"
        ),
    )


def _with_department_running_totals(
    segments: DataFrame, slice_keys: Sequence[str]
) -> DataFrame:
    """Add department running and rolling counts at each segment's end, and the preceding hire time.

    A segment's count is added at its last second and subtracted 90 days later, which turns the
    rolling count into a running sum. Periods are summed in parallel, then offset by earlier totals.
    """
    second = col("second")
    hires = col("hires")
    null = lit(None)
    entry_event = [second, hires, second, hires]
    exit_event = [second + ROLLING_WINDOW_SECONDS, -hires, null, null]
    stacked = stack(lit(2), *entry_event, *exit_event).alias(
        "second", "change", "last", "hires"
    )
    # A non-nullable key lets both sides of the join below reuse the same shuffle.
    period_start = zeroifnull(_period_start("second"))
    events = segments.select(*slice_keys, stacked).withColumn("period", period_start)

    period_keys = ["department_id", "period"]
    time_window = Window.partitionBy(*period_keys).orderBy("second")
    row_window = time_window.orderBy("second", *slice_keys)
    running_totals = events.select(
        "*",
        F.sum(hires).over(row_window).alias("period_hires"),
        F.max("last")
        .over(row_window.rowsBetween(*PRECEDING_FRAME))
        .alias("period_second"),
        F.sum("change").over(time_window).alias("period_pace"),
        lead(second).over(row_window).isNull().alias("ends_period"),
    )
    prior_window = (
        Window.partitionBy("department_id")
        .orderBy("period")
        .rowsBetween(*PRECEDING_FRAME)
    )
    period_offsets = running_totals.filter("ends_period").select(
        *period_keys,
        F.sum("period_hires").over(prior_window).alias("start_hires"),
        F.max(greatest("period_second", "last"))
        .over(prior_window)
        .alias("start_second"),
        F.sum("period_pace").over(prior_window).alias("start_pace"),
    )
    return join_slices(
        running_totals.filter(hires.isNotNull()), period_offsets, period_keys
    ).select(
        "*",
        (zeroifnull("start_hires") + col("period_hires")).alias("all_hires"),
        greatest("start_second", "period_second").alias("earlier_second"),
        (zeroifnull("start_pace") + col("period_pace")).alias("all_pace"),
    )


def _period_start(epoch_col: str) -> Column:
    return col(epoch_col) - pmod(epoch_col, ROLLING_WINDOW_SECONDS)


def _rolling_total(agg_expr: Column, window: WindowSpec) -> Column:
    """Compute a 90-day total from two running totals, as Spark re-sums sliding frames per row."""
    cumulative = agg_expr.over(window.rangeBetween(Window.unboundedPreceding, 0))
    expired = agg_expr.over(
        window.rangeBetween(Window.unboundedPreceding, -ROLLING_WINDOW_SECONDS)
    )
    return cumulative - zeroifnull(expired)


def _build_partitioned_timeline(hires: DataFrame) -> DataFrame:
    """Return each hire's ``id`` and ``second``, partitioned by slice keys. Duplicates may remain.

    Departments get slices in proportion to their hires. A second with very many hires (a hot key)
    appears more than once among the boundaries. It gets its own time slice and is split further by
    id to avoid skew. Only exact duplicates cannot be split, so if one row is heavily duplicated,
    the input is deduplicated first.
    """

    def select_hire_times(df: DataFrame) -> DataFrame:
        epoch_seconds = to_epoch_seconds(col("hire_date")).alias("second")
        return select_complete_hires(df, "department_id").select(
            "department_id", "id", epoch_seconds
        )

    def find_hot_keys(bounds: Iterable[int]) -> set[int]:
        return {bound for bound, next_bound in pairwise(bounds) if bound == next_bound}

    # Combine department and period offset into one range key, small enough to be exact as a double.
    range_key = pmod("department_id", 2**30) * ROLLING_WINDOW_SECONDS + pmod(
        "second", ROLLING_WINDOW_SECONDS
    )
    num_slices = get_slice_count(hires.sparkSession)
    sample = select_hire_times(sample_for_boundaries(hires, num_slices))
    keys = {
        "id": zeroifnull("id"),
        "place": range_key,
        "row": xxhash64(*sample.columns),
    }
    id_bounds, range_bounds, row_bounds = compute_slice_boundaries(
        sample.withColumns(keys), list(keys), _GRANULARITY_FACTOR * num_slices
    )
    hot_keys = find_hot_keys(range_bounds)
    time_bounds = {*range_bounds, *(key + 1 for key in hot_keys)}

    timeline = (
        select_hire_times(hires).distinct()
        if find_hot_keys(row_bounds)
        else select_hire_times(hires)
    )
    timeline = with_slice(
        timeline.withColumn("place", range_key), "place", time_bounds, "time_slice"
    )
    slice_keys = ["time_slice", "department_id"]
    if hot_keys:
        id_slice = when(col("place").isin(sorted(hot_keys)), col("id_slice")).otherwise(
            0
        )
        timeline = with_slice(timeline, "id", id_bounds, "id_slice").withColumn(
            "id_slice", id_slice
        )
        slice_keys.append("id_slice")
    return spread_by(timeline.select(*slice_keys, "id", "second"), slice_keys)


def find_rehires(hires: DataFrame) -> DataFrame:
    """Return each id's hires after its first, with the gap in days and a same-department flag."""
    candidates = filter_duplicate_key_rows(
        hires.select("id", "datetime", "department_id"), "id"
    )
    # A hire event is one id at one second, so its set is bounded by the number of departments.
    departments = collect_set("department_id").alias("departments")
    hire_events = materialized(
        dated(candidates).groupBy("id", "hire_date").agg(departments)
    )

    # An id has at most one event per second, so a week of its events always fits in one task.
    week = floor(to_epoch_seconds(col("hire_date")) / (7 * SECONDS_PER_DAY))
    numbered = with_running_totals(
        hire_events.withColumn("week", week),
        ["id"],
        "week",
        ["hire_date"],
        sums={"hire_no": lit(1)},
        earlier_max={"previous": struct("hire_date", "departments")},
    )
    previous_date = col("previous.hire_date")
    gap_days = date_diff(col("hire_date").cast("date"), previous_date.cast("date"))
    return numbered.filter(col("hire_no") > 1).select(
        "id",
        "hire_date",
        previous_date.alias("previous_date"),
        "hire_no",
        gap_days.cast("bigint").alias("gap_days"),
        arrays_overlap("departments", "previous.departments").alias("same_department"),
    )
