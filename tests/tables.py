"""Helpers for loading Parquet test tables into memory and comparing results row by row."""

import math
import re
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from sensorflock.sources.tables import SCHEMAS

ROOM_FEATURES = ["temperature", "humidity", "light", "co2", "humidity_ratio"]
ROAD_FEATURES = ["avg_measured_time", "avg_speed", "vehicle_count"]
SCALED_ROOM_FEATURES = [f"z_{name}" for name in ROOM_FEATURES]
SCALED_ROAD_FEATURES = [f"z_{name}" for name in ROAD_FEATURES]


class Tables:
    def __init__(self, folder: Path):
        self.folder = folder

    def arrow(self, name: str) -> pa.Table:
        return pq.read_table(self.folder / f"{name}.parquet")

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as conn:
            for name in SCHEMAS:
                conn.from_arrow(self.arrow(name)).create(name)
            return conn.sql(statement).to_arrow_table()

    @cached_property
    def rooms(self) -> pd.DataFrame:
        """Room readings with finite features, plus z-scores computed per dataset."""
        df = self.arrow("occupancy_readings").to_pandas()
        df = df[np.isfinite(df[ROOM_FEATURES]).all(axis=1)].copy()
        df[SCALED_ROOM_FEATURES] = df.groupby("dataset")[ROOM_FEATURES].transform(
            z_scores
        )
        return df

    @cached_property
    def train(self) -> pd.DataFrame:
        return self.rooms[self.rooms.dataset == "train"]

    @cached_property
    def held_out(self) -> pd.DataFrame:
        return self.rooms[self.rooms.dataset.isin(["test1", "test2"])]

    @cached_property
    def roads(self) -> pd.DataFrame:
        """Road readings with no missing features, plus their z-scores."""
        df = (
            self.arrow("traffic_readings")
            .to_pandas()
            .dropna(subset=ROAD_FEATURES)
            .copy()
        )
        df[SCALED_ROAD_FEATURES] = df[ROAD_FEATURES].apply(z_scores)
        return df

    @cached_property
    def vectors(self) -> tuple[np.ndarray, np.ndarray]:
        """IDs and values of the finite, 64-dimensional embeddings, sorted by ID."""
        rows = sorted(
            self.arrow("embeddings").to_pylist(), key=lambda row: row["vec_id"]
        )
        rows = [row for row in rows if len(row["embedding"] or []) == 64]
        values = np.array([row["embedding"] for row in rows], dtype=float)
        is_finite = np.isfinite(values).all(axis=1)
        return np.array([row["vec_id"] for row in rows])[is_finite], values[is_finite]

    @cached_property
    def history(self) -> np.ndarray:
        lines = self.arrow("history_lines").to_pandas()
        return (
            with_parsed_fields(lines, lines.line_text)[ROOM_FEATURES]
            .dropna()
            .to_numpy()
        )

    @cached_property
    def messages(self) -> pd.DataFrame:
        return self.messages_in("topic_messages")

    def messages_in(self, name: str) -> pd.DataFrame:
        """Parse all messages from the readings topic, adding ``valid`` and ``batch_start`` columns."""
        df = self.arrow(name).to_pandas().query("topic == 'test'")
        df = with_parsed_fields(
            df, [(payload or b"").decode(errors="replace") for payload in df.payload]
        )
        return df.assign(batch_start=df.arrived_at.dt.floor("5s"))


def z_scores(values: pd.Series) -> pd.Series:
    return (
        (values - values.mean()) / values.std()
        if values.nunique() > 1
        else values * 0.0
    )


def number(field: str) -> float:
    """Parse a field as a decimal number, returning NaN if it is malformed or not finite."""
    text = field.strip(" \t\r\n")
    value = (
        float(text)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
        else math.nan
    )
    return value if math.isfinite(value) else math.nan


def without_quotes(field: str) -> str:
    return re.sub(r'\A"(.*)"\Z', r"\1", field.strip(" \t\r\n"), flags=re.DOTALL)


def with_parsed_fields(df: pd.DataFrame, lines) -> pd.DataFrame:
    """Add the record key and features parsed from ``lines``, and a ``valid`` flag set if all are numeric."""
    columns = ["record_key", *ROOM_FEATURES]
    split_lines = [line.split(",") for line in lines]
    values = [
        (
            [number(without_quotes(f[0])), *map(number, f[2:7])]
            if len(f) == 8
            else [math.nan] * 6
        )
        for f in split_lines
    ]
    parsed_df = pd.DataFrame(values, index=df.index, columns=columns)
    return df.join(parsed_df).assign(valid=parsed_df.notna().all(axis=1))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two tables are equal, ignoring row order. Each may be a Spark, Arrow or pandas table."""
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_cols = [
        name
        for name in actual.column_names
        if pa.types.is_floating(actual[name].type)
        or pa.types.is_floating(expected[name].type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_cols.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_cols:
            assert (
                actual[name].is_null().to_pylist()
                == expected[name].is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual[name],
                expected[name],
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def _as_arrow(table) -> pa.Table:
    if isinstance(table, pd.DataFrame):
        return pa.Table.from_pandas(table, preserve_index=False)
    return table if isinstance(table, pa.Table) else table.toArrow()
