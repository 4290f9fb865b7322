"""Edge-case versions of the sample tables, with synthetic nulls, duplicates and hot keys added for testing."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

NON_NULL_COLUMNS = {
    *(
        "id",
        "src",
        "sale_date",
        "country",
        "store",
        "product",
        "station_id",
        "day_no",
        "received_at",
    ),
    *(
        "slide_id",
        "x",
        "y",
        "pixels",
        "row_id",
        "task",
        "model_name",
        "run_no",
        "saved_at",
    ),
    *("file_name", "line_no", "line_text", "country_code", "event_id"),
}

# Values assigned to about a third of each table's rows to create skew.
SKEWED_VALUES = {
    "episodes": {
        "podcast_name": "Hot Hour",
        "episode_title": "Episode 1",
        "length_minutes": 42.5,
    },
    "sticker_days": {},
    "countries": {},
    "weather_days": {},
    "transplants": {"efs_time": 12.0, "race_group": "Group Hot"},
    "car_listings": {"model_name": "Hot  Rod GT"},
    "survey_answers": {"city": "Hotville"},
    "workouts": {"duration": 15.0, "heart_rate": 90.0},
    "field_samples": {"soil_type": "Silt", "crop_type": "Oats"},
    "tissue_spots": {"slide_id": 0},
    "stored_predictions": {},
    "csv_lines": {},
    "slide_images": {},
    "weather_archive": {},
    "events": {"user_id": 7},
}

# These tables allow duplicates, but rows that share these key columns must remain identical.
NON_UNIQUE_KEYS = {
    "weather_days": ["station_id", "day_no"],
    "weather_archive": ["station_id", "day_no"],
    "stored_predictions": ["row_id", "task", "model_name", "run_no"],
    "events": ["event_id"],
}


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    rng = np.random.default_rng(7)
    for name, hot_values in SKEWED_VALUES.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name in NON_UNIQUE_KEYS:
            table = table.filter(
                ~table.select(NON_UNIQUE_KEYS[name]).to_pandas().duplicated().to_numpy()
            )
        skew_mask = rng.random(len(table)) < 1 / 3
        columns = {}
        for column, values in zip(table.column_names, table.columns, strict=True):
            if column in hot_values:
                values = pc.if_else(
                    pc.and_(pa.array(skew_mask), values.is_valid()),
                    hot_values[column],
                    values,
                )
            if column not in NON_NULL_COLUMNS:
                values = values.take(
                    pa.array(np.arange(len(table)), mask=rng.random(len(table)) < 0.02)
                )
            columns[column] = values
        duplicate_indices = rng.choice(
            len(table), len(table) // 10 if name in NON_UNIQUE_KEYS else 0
        )
        row_order = rng.permutation(
            np.concatenate([np.arange(len(table)), duplicate_indices])
        )
        pq.write_table(
            pa.table(columns).take(row_order),
            output_dir / f"{name}.parquet",
            row_group_size=5000,
        )
    return str(output_dir)
