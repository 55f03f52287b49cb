"""Helpers for building small synthetic tables and messages for tests."""

import json
import math
import random
import struct
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadpulse import schemas

NAN, INF = math.nan, math.inf
BASE_TIME = datetime(2025, 1, 1)
AVRO_FRAME_HEADER = bytes.fromhex("0000000001")


def at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def make_arrow_table(rows, ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, rows, ddl: str):
    """Create a DataFrame from rows, filling omitted trailing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(rows, ddl))


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def write_data_folder(data_dir: Path, **tables) -> str:
    """Write each table as Parquet and return the directory path. Omitted tables are written empty."""
    for name, ddl in schemas.TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), ddl), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def great_circle_km(lat1, lon1, lat2, lon2) -> float:
    dlat = math.radians(lat2 - lat1)
    dlon = math.radians(lon2 - lon1)
    cos_product = math.cos(math.radians(lat1)) * math.cos(math.radians(lat2))
    return (
        2
        * 6371
        * math.asin(
            math.sqrt(
                min(
                    1.0,
                    abs(
                        math.sin(dlat / 2) ** 2 + cos_product * math.sin(dlon / 2) ** 2
                    ),
                )
            )
        )
    )


def encode_avro_record(*values) -> bytes:
    """Encode strings, longs and doubles as Avro binary without using an Avro library."""
    record = bytearray()
    for value in values:
        if isinstance(value, str):
            record += encode_avro_record(len(value.encode())) + value.encode()
        elif isinstance(value, int):
            zigzag = 2 * value if value >= 0 else -2 * value - 1
            while zigzag > 127:
                zigzag, low_bits = divmod(zigzag, 128)
                record.append(low_bits + 128)
            record.append(zigzag)
        else:
            record += struct.pack("<d", value)
    return bytes(record)


def json_record(*values) -> bytes:
    field_names = (
        "vehicle_id",
        "timestamp",
        "latitude",
        "longitude",
        "speed",
        "segment_id_actual",
    )
    return json.dumps(dict(zip(field_names, values))).encode()


def random_point_near(
    rng: random.Random, lat: float, lon: float, max_offset_km: float
) -> tuple[float, float]:
    """Return a random point within roughly `max_offset_km` of (lat, lon) along each axis."""
    dlon = (
        rng.uniform(-max_offset_km, max_offset_km)
        / 111
        / max(math.cos(math.radians(lat)), 1e-4)
    )
    return (
        min(90.0, lat + rng.uniform(-max_offset_km, max_offset_km) / 111),
        (lon + dlon + 180) % 360 - 180,
    )


def classify_speed(speed):
    return (
        ""
        if math.isnan(speed)
        else "clear" if speed > 45 else "slow" if speed > 20 else "congested"
    )


def make_history_row(
    segment_id: str,
    start: float,
    speed: float,
    vehicle_count: int = 1,
    stored: float = 0,
) -> tuple:
    """Build a history table row. Its first six values form a status row."""
    return (
        segment_id,
        at(start),
        at(start + 60),
        speed,
        vehicle_count,
        classify_speed(speed),
        at(start + 60 + stored),
    )
