"""Holdout and invariant tests for department imputation, forecasting and segmentation."""

from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from musterbook.plans.job_mix import department_segments
from musterbook.plans.prediction import forecast_quarter, predict_departments
from musterbook.queries.estimates import impute_department
from musterbook.queries.matching import segment_departments
from musterbook.queries.sql_parts import WITH_ENTRIES
from musterbook.queries.trends import forecast_quarterly_hires
from musterbook.sources.dataset import open_dataset
from musterbook.workflows import summaries
from tests import samples
from tests.comparing import row_multiset, fetch_sql_rows


def majority_vote(votes):
    return min(votes, key=lambda department: (-votes[department], department))


def test_imputation_covers_expected_rows_and_meets_majority_baseline(spark, any_data):
    counts_by_job = defaultdict(Counter)
    overall_counts = Counter()
    holdout = []
    expected_keys = set()
    for id_, _, raw_datetime, department, job, hire_time in fetch_sql_rows(
        f"{WITH_ENTRIES} FROM parsed", any_data
    ):
        if department is None:
            expected_keys.add((id_, raw_datetime, job))
        elif hire_time and hire_time.year >= 2022:
            expected_keys.add((id_, raw_datetime, job))
            holdout.append(((id_, raw_datetime, job), department))
        elif hire_time:
            counts_by_job[job][department] += 1
            overall_counts[department] += 1

    rows = impute_department(spark, any_data).collect()
    predicted = {row[:3]: row.predicted_department_id for row in rows}
    assert len(rows) == len(expected_keys) and set(predicted) == expected_keys
    assert all(
        row.predicted_department_id in overall_counts and 0 < row.confidence < 1
        for row in rows
    )
    model_correct = sum(predicted[key] == department for key, department in holdout)
    baseline_correct = sum(
        majority_vote(counts_by_job.get(key[2], overall_counts)) == actual
        for key, actual in holdout
    )
    assert model_correct >= baseline_correct


def test_saved_model_scores_new_rows_and_ignores_holdout_labels(spark, workspace):
    train_time = "2021-01-01T00:00:00Z"
    holdout_time = "2022-01-01T00:00:00Z"
    rows = [
        (1, "", train_time, 5, 1),
        (2, "", train_time, 6, None),
        (3, "", train_time, 7, 2),
        (4, "", train_time, 7, 2),
    ]
    rows += [(5, "", holdout_time, 9, 1)] * 3 + [(6, "", holdout_time, 7, 2)]
    summaries.train_department_model(
        workspace, samples.hires(spark, rows), date(2022, 1, 1)
    )
    assert row_multiset(
        workspace.table(summaries.DEPARTMENT_ACCURACY_TABLE).read()
    ) == {(4, 0.25): 1}

    unlabeled_df = spark.createDataFrame([(1,), (None,), (99,)], "job_id long")
    scored_df = predict_departments(
        unlabeled_df, workspace.table(summaries.DEPARTMENT_MODEL_TABLE).read()
    )
    assert dict(scored_df.drop("confidence").collect()) == {1: 5, None: 6, 99: 7}


def test_imputation_returns_null_without_training_data(spark, tmp_path):
    data = samples.write_dataset(
        tmp_path, {"hired_employees": [(1, "Ana", None, None, 2)]}
    )
    assert row_multiset(impute_department(spark, data)) == {(1, None, 2, None, None): 1}


def test_forecast_output_includes_actual_and_prior_year_counts(spark, any_data):
    hires = fetch_sql_rows(f"{WITH_ENTRIES} FROM department_hires", any_data)
    q4_counts = Counter(
        (department, hire_time.year)
        for _, hire_time, department in hires
        if hire_time.month > 9
    )
    known_departments = {
        department
        for _, hire_time, department in hires
        if hire_time < datetime(2022, 10, 1)
    }
    result = forecast_quarterly_hires(spark, any_data)
    assert row_multiset(result.drop("forecast")) == {
        (d, q4_counts[d, 2022], q4_counts[d, 2021]): 1 for d in known_departments
    }
    assert all(0 <= row.forecast < float("inf") for row in result.collect())


@pytest.mark.parametrize(
    "start", [date(2021, 7, 1), date(2022, 4, 1), date(2022, 10, 1)], ids=str
)
def test_forecasts_outperform_seasonal_naive_baseline(spark, typical_data, start):
    rows = forecast_quarterly_hires(spark, typical_data, start).collect()
    error = sum(abs(row.forecast - row.actual) for row in rows)
    assert error < sum(abs(row.last_year - row.actual) for row in rows)


def test_future_hires_do_not_leak_into_forecast(spark, typical_data):
    hires = open_dataset(spark, typical_data).hires
    past_only_forecast, full_data_forecast = (
        row_multiset(forecast_quarter(df, date(2022, 10, 1)).drop("actual"))
        for df in (hires.filter(col("datetime") < "2022-10"), hires)
    )
    assert past_only_forecast == full_data_forecast
    with pytest.raises(ValueError, match="first day of a quarter"):
        forecast_quarter(hires, date(2022, 11, 1))


def assert_stable_segments(rows, hires, num_segments):
    """Assert each department is closest to its own centroid, given (department, job) ``hires``."""
    counts = Counter(hires)
    totals = Counter(department for department, _ in hires)
    jobs = sorted({job for _, job in hires})
    profiles = {
        d: np.array([counts[d, job] / n for job in jobs]) for d, n in totals.items()
    }
    members = defaultdict(list)
    for row in rows:
        members[row.segment].append(row.department_id)
    centroids = {
        segment: np.mean([profiles[d] for d in ids], axis=0)
        for segment, ids in members.items()
    }

    assert sorted(row[:2] for row in rows) == sorted(totals.items())
    assert len(members) == min(num_segments, len(set(map(tuple, profiles.values()))))
    assert all(segment == min(ids) for segment, ids in members.items())
    for row in rows:
        distances = {
            s: np.linalg.norm(profiles[row.department_id] - c)
            for s, c in centroids.items()
        }
        assert row.distance == pytest.approx(distances[row.segment], abs=1e-7)
        assert distances[row.segment] <= min(distances.values()) + 1e-7


def test_segmentation_converges_and_is_deterministic(spark, any_data):
    rows = sorted(segment_departments(spark, any_data).collect())
    hires = fetch_sql_rows(
        f"{WITH_ENTRIES} SELECT department_id, job_id FROM job_hires", any_data
    )
    assert_stable_segments(rows, hires, 10)
    assert sorted(segment_departments(spark, any_data).collect()) == rows


@pytest.mark.parametrize("segments", [3, 4, 10])
def test_departments_with_identical_job_mix_share_one_profile(spark, segments):
    mixes = [[1], [1, 1], [1, 2], [1, 2, 1, 2], [3], [1] * 60 + [2], *([[1]] * 30)]
    hires = [(department, job) for department, mix in enumerate(mixes) for job in mix]
    rows = [(id_, "", "2021-01-01T00:00:00Z", *hire) for id_, hire in enumerate(hires)]
    result = department_segments(samples.hires(spark, rows), segments).collect()
    assert_stable_segments(result, hires, segments)
