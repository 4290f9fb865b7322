"""Check jobs against hand-computed results on small synthetic inputs with ties, nulls and boundary values."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx

from foldspar.plans import find_jobs
from tests.support import to_pandas


@pytest.fixture
def run(spark, tiny_dir, tmp_path):
    """Run a job on tables given as column dicts. Defaults: zero-based ``id``, ``src`` "train", other columns null."""

    def run_job(job_name, keys, options=None, **tables):
        for table, columns in tables.items():
            input_rows = [dict(zip(columns, row)) for row in zip(*columns.values())]
            rows = [
                {"id": i, "src": "train", **row} for i, row in enumerate(input_rows)
            ]
            schema = pq.read_schema(f"{tiny_dir}/{table}.parquet")
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{table}.parquet"
            )
        return to_pandas(
            find_jobs()[job_name](spark, str(tmp_path), **(options or {})), *keys
        )

    return run_job


def make_prediction_log(task, *rows):
    return dict(zip(["model_name", "run_no", "row_id", "prediction"], zip(*rows))) | {
        "task": [task] * len(rows)
    }


def test_newer_run_replaces_entire_column_without_adding_rows(run):
    first_run = [(1, 0, 1.0), (1, 0, 1.0), (1, 7, None)]
    second_run = [(2, 1, 2.0), (2, 8, 3.0)]
    log = make_prediction_log(
        "workouts", *(("net", *row) for row in first_run + second_run)
    )
    result = run(
        "aligned_prediction_table",
        ["id"],
        workouts={"calories": [10.0, 20.0]},
        stored_predictions=log,
    )
    assert result.sources.to_dict() == {0: 2, 1: 1, 7: 1} and result.boost.isna().all()
    assert result.net.dropna().to_dict() == {
        1: 2.0
    } and result.calories.dropna().to_dict() == {0: 10.0, 1: 20.0}


def test_survival_risk_set_includes_subjects_censored_at_event_time(run):
    result = run(
        "survival_targets",
        ["id"],
        transplants={"efs_time": [1.0, 1.0, 2.0, 3.0], "efs": [1, 0, 1, 1]},
    )
    assert result.iloc[:, -2].tolist() == approx([3 / 4, 3 / 4, 3 / 8, 0])
    assert result.iloc[:, -1].tolist() == approx([-1 / 4, -1 / 4, -3 / 4, -7 / 4])


def test_concordance_counts_ties_as_half_and_skips_pairs_with_earlier_time_censored(
    run,
):
    patients = {
        "efs_time": [1.0, 2.0, 3.0, 4.0],
        "efs": [1, 0, 1, 0],
        "race_group": ["x"] * 4,
    }
    log = make_prediction_log(
        "transplants",
        *(("net", 1, i, risk) for i, risk in enumerate([5.0, 5.0, 1.0, 2.0])),
    )
    result = run(
        "stratified_concordance", [], transplants=patients, stored_predictions=log
    )
    assert result.model_score.tolist() == approx([(0.5 + 1 + 1 + 0) / 4])


def test_auc_counts_ties_as_half(run):
    log = make_prediction_log(
        "survey_answers",
        *(("net", 1, i, p) for i, p in enumerate([0.2, 0.6, 0.6, 0.9, None])),
    )
    result = run(
        "binary_scores",
        [],
        survey_answers={"depression": [0, 0, 1, 1, 1]},
        stored_predictions=log,
    )
    assert (result.auc[0], result.accuracy[0]) == approx((3.5 / 4, 3 / 4))


def test_duplicate_input_filter_keeps_all_rows_with_minimum_target(run):
    workouts = {"age": [None, None, None, 1.0], "calories": [5.0, 5.0, 6.0, 9.0]}
    assert run("duplicate_input_filter", ["id"], workouts=workouts).index.tolist() == [
        0,
        1,
        3,
    ]


def test_nearest_neighbors_break_ties_by_id_and_exclude_same_fold(run):
    workouts = {
        "id": [0, 5, 1, 2],
        "age": [20.0, 20.0, 30.0, 10.0],
        "calories": [math.e - 1, 9.0, math.e**2 - 1, 9.0],
    }
    result = run(
        "nearest_neighbor_prediction",
        ["id"],
        {"neighbors": 1, "inputs": ["age"]},
        workouts=workouts,
    )
    assert result.log_prediction.tolist() == approx([2, 1, 1, 2]) and result.radius[
        0
    ] == approx(10 / (0.98 * 20))


def test_spelling_variants_map_to_most_frequent_spelling(run):
    names = ["Café Racer", "racer, CAFE", "racer, CAFE", "Racer", None]
    result = run("car_name_clusters", ["value"], car_listings={"model_name": names})
    assert result.usual_spelling.to_dict() == {
        names[0]: names[1],
        names[1]: names[1],
        "Racer": "Racer",
    }
