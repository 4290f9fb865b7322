"""Test that streams restarted with new input files produce the same results as a single batch job."""

import os
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx

from foldspar.plans.episodes.streams import follow_podcast_encoder, follow_profile
from foldspar.plans.events.streams import follow_user_windows
from foldspar.plans.weather.streams import follow_station_windows
from foldspar.streaming import upsert
from tests.support import read_frame, settings, to_pandas


@pytest.fixture
def follow_with_a_crash(spark, tiny_dir, tmp_path):
    """Stream a table in micro-batches, simulating a crash before the last by deleting the latest checkpoint commit."""

    def run(job, table_name, split_indices):
        source_table = pq.read_table(f"{tiny_dir}/{table_name}.parquet")
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        *initial_batches, last_batch = split_indices(
            np.random.default_rng(11).permutation(len(source_table))
        )
        for batch_id, indices in enumerate(initial_batches):
            pq.write_table(
                source_table.take(indices), input_dir / f"{batch_id}.parquet"
            )
        job(spark, str(input_dir), str(tmp_path / "out"), files_per_batch=1)
        (commits_dir,) = Path(tmp_path, "out").glob("*/progress/commits")
        for commit_file in commits_dir.glob(f"*{len(initial_batches) - 1}*"):
            commit_file.unlink()
        pq.write_table(source_table.take(last_batch), input_dir / "last.parquet")
        return job(spark, str(input_dir), str(tmp_path / "out"), files_per_batch=1)

    return run


def test_streaming_profile_matches_batch(follow_with_a_crash, tiny_dir):
    actual = to_pandas(
        follow_with_a_crash(
            follow_profile, "episodes", lambda idx: np.array_split(idx, 3)
        ),
        "column_name",
        "src",
    )
    popularity_by_src = read_frame(tiny_dir, "episodes").groupby("src").guest_popularity
    assert (
        actual.non_nulls["guest_popularity"].tolist()
        == popularity_by_src.count().tolist()
    )
    assert actual["mean"]["guest_popularity"].tolist() == approx(
        popularity_by_src.mean().tolist()
    )
    assert (
        actual.loc["listening_minutes", "test"]
        .drop(["nulls", "non_nulls"])
        .isna()
        .all()
    )


def test_streaming_encoder_matches_batch(follow_with_a_crash, tiny_dir):
    actual = to_pandas(
        follow_with_a_crash(
            follow_podcast_encoder, "episodes", lambda idx: np.split(idx, [2000, 3190])
        ),
        "podcast_name",
    )
    labelled = read_frame(tiny_dir, "episodes").query(
        "src != 'test' and listening_minutes.notna()"
    )
    groups = labelled.groupby("podcast_name").listening_minutes
    global_mean = labelled.listening_minutes.mean()
    assert actual.n.to_dict() == groups.size().to_dict()
    assert actual.encoding.to_dict() == approx(
        ((groups.sum() + 35 * global_mean) / (groups.size() + 35)).to_dict()
    )


def test_windows_count_late_and_duplicate_days_once(follow_with_a_crash, tiny_dir):
    actual = follow_with_a_crash(
        follow_station_windows,
        "weather_days",
        lambda idx: [idx[:300], [*idx[200:450]] * 2, idx],
    )
    days = read_frame(tiny_dir, "weather_days").drop_duplicates()
    actual = to_pandas(actual, "station_id", "window_start")
    windows = days.groupby(["station_id", days.day_no // 24 * 24])
    assert actual.days.to_dict() == windows.size().to_dict()
    assert actual.rain_rate.to_dict() == approx(
        windows.rainfall.mean().to_dict(), nan_ok=True
    )


def test_upserts_survive_compaction_and_replay(make, workspace, monkeypatch):
    monkeypatch.setattr(upsert, "MAX_PARTS", 2)
    batches = [
        make("v string", values)
        for values in (["a", "b", "c"], ["d", "e"], ["f"], [None])
    ]
    table = upsert.UpsertTable(workspace, "letters", ["id"], batches[0].schema)
    assert table.read().isEmpty()
    for batch_id, batch_df in enumerate(batches):
        table.upsert(batch_df, batch_id)
    table.upsert(batches[0], 3)
    assert dict(table.read().collect()) == {0: None, 1: "e", 2: "c"}


def test_upsert_reads_writes_and_compacts_only_affected_buckets(
    spark, workspace, monkeypatch
):
    def get_buckets(files) -> set[str]:
        return {Path(file).parent.name for file in files}

    monkeypatch.setattr(upsert, "MAX_PARTS", 2)
    df = spark.range(200).selectExpr("id", "0 AS v")
    upsert.UpsertTable(workspace, "numbers", ["id"], df.schema, buckets=5).upsert(df, 0)
    table = upsert.UpsertTable(workspace, "numbers", ["id"], df.schema)
    key_df = spark.range(1).selectExpr("17 AS id")
    affected_buckets = get_buckets(table.read(key_df).inputFiles()) & get_buckets(
        table.read().inputFiles()
    )
    assert (
        len(affected_buckets) == 1 and len(get_buckets(table.read().inputFiles())) == 5
    )
    for batch_id in (1, 2):
        table.upsert(key_df.selectExpr("id", f"{batch_id} AS v"), batch_id)
        assert get_buckets(workspace.read("numbers").inputFiles()) == affected_buckets
    assert sorted(workspace.read_facts("numbers")["parts"].values()) == [["v1"]] * 4 + [
        ["v3"]
    ]
    assert dict(table.read().collect()) == dict.fromkeys(range(200), 0) | {17: 2}


def test_sliding_windows_emit_once_drop_late_rows_and_recover_from_crash(
    spark, tmp_path, workspace
):
    base_time = datetime(2024, 3, 9)
    rng = np.random.default_rng(3)
    batch_hours = [
        [0, 5.5, 6, 6, 31],
        [29, 30, 2, -40, 50],
        [47, 20, 70, None],
        [66, 30, 101, 101],
    ]
    batches = [
        [
            (h, user, rng.choice([1.0, 4.0, None]))
            for h in hours
            for user in (1, 2, None)
        ]
        for hours in batch_hours
    ]

    windows, late_counts, watermark = defaultdict(list), Counter(), -np.inf
    for batch in batches:
        valid_rows = [row for row in batch if None not in row[:2]]
        for hour, user, value in valid_rows:
            for start in hour // 6 * 6 - np.arange(0, 24, 6):
                late_counts[start] += start + 24 <= watermark
                windows[user, start] += [value] if start + 24 > watermark else []
        watermark = max(watermark, max(hour for hour, _, _ in valid_rows) - 1)
    closed = {
        key: values
        for key, values in windows.items()
        if values and key[1] + 24 <= watermark
    }

    def process_batches(*batch_ids: int):
        for batch_id in batch_ids:
            hours, users, values = zip(*batches[batch_id], strict=True)
            timestamps = [
                None if hour is None else base_time + timedelta(hours=hour)
                for hour in hours
            ]
            file = tmp_path / "inbox" / f"{batch_id}.parquet"
            pq.write_table(
                pa.table({"ts": timestamps, "user_id": users, "value": values}), file
            )
            os.utime(file, (batch_id, batch_id))
        return follow_user_windows(
            spark, str(file.parent), workspace.root.path, files_per_batch=1
        )

    def to_hours(start: datetime) -> float:
        return (start.astimezone(UTC).replace(tzinfo=None) - base_time) / timedelta(
            hours=1
        )

    (tmp_path / "inbox").mkdir()
    with settings(
        spark,
        {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "2",
        },
    ):
        process_batches(0, 1, 2)
        commits_dir = Path(workspace.root.path, "open_windows", "commits")
        for commit_file in commits_dir.glob(f"*{max(commits_dir.glob('[0-9]')).name}*"):
            commit_file.unlink()
        actual = {
            (row["user_id"], to_hours(row["window_start"])): row
            for row in process_batches(3).toArrow().to_pylist()
        }
    assert spark.read.parquet(f"{workspace.root.path}/closed_windows").count() == len(
        actual
    )
    assert {key: row["n"] for key, row in actual.items()} == {
        key: len(values) for key, values in closed.items()
    }
    for key, values in closed.items():
        assert actual[key]["mean_value"] == (
            approx(np.mean(list(filter(None, values)))) if any(values) else None
        )
    reported = {
        to_hours(row["window_start"]): row["late"]
        for row in workspace.read("late_rows").toArrow().to_pylist()
    }
    assert +Counter(reported) == +late_counts and late_counts.total() > 20
    state_df = spark.read.format("statestore").load(
        f"{workspace.root.path}/open_windows"
    )
    assert state_df.count() == sum(start + 24 > watermark for _, start in windows)
