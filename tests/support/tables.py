"""Helpers for writing and reading input tables without Spark."""

from __future__ import annotations

import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
LONG = pa.int64()
TIME = pa.timestamp("us")
BYTES = pa.binary()
TEXTS = pa.list_(TEXT)
VECTOR = pa.list_(pa.float64())

TABLE_SCHEMAS = {
    "audio_files": dict(path=TEXT, modified_at=TIME, size_bytes=LONG, content=BYTES),
    "raw_features": dict(row_id=LONG, track_id=TEXT, features=VECTOR),
    "feature_docs": dict(doc_id=TEXT, track_id=TEXT, audio_features=VECTOR),
    "feature_csv_lines": dict(line_id=LONG, file_name=TEXT, line=TEXT),
    "embeddings": dict(vec_id=LONG, embedding=pa.list_(pa.float32())),
    "saved_model": dict(
        model_name=TEXT, lo=VECTOR, hi=VECTOR, centers=pa.list_(VECTOR)
    ),
    "listeners": dict(
        doc_id=TEXT,
        email=TEXT,
        name=TEXT,
        birthday=TEXT,
        music=TEXTS,
        genres=TEXTS,
        recommendations=TEXTS,
    ),
    "signups": dict(
        seq=LONG, submitted_at=TIME, name=TEXT, email=TEXT, birthday=TEXT, password=TEXT
    ),
    "genre_changes": dict(seq=LONG, changed_at=TIME, email=TEXT, genres=TEXTS),
    "library_actions": dict(seq=LONG, acted_at=TIME, email=TEXT, kind=TEXT, song=TEXT),
    "track_requests": dict(request_id=LONG, requested_at=TIME, track_id=TEXT),
    "play_messages": dict(
        msg_offset=LONG,
        msg_partition=pa.int32(),
        sent_at=TIME,
        msg_key=BYTES,
        msg_value=BYTES,
    ),
}


def _write(path: Path, name: str, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(TABLE_SCHEMAS[name], row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[name])), path)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write one Parquet file per table and return the directory path."""
    for name, rows in tables.items():
        _write(Path(data_dir) / f"{name}.parquet", name, rows)
    return str(data_dir)


def append_parquet_file(data_dir: Path, name: str, rows: list[tuple]) -> Path:
    """Atomically add a Parquet file to a table directory."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    path = table_dir / f"{len(list(table_dir.glob('*'))):03d}.parquet"
    _write(table_dir / ".arriving", name, rows)
    return (table_dir / ".arriving").rename(path)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_riff_chunk(chunk_id: bytes, body: bytes) -> bytes:
    return chunk_id + struct.pack("<I", len(body)) + body + b"\0" * (len(body) % 2)


def make_wav(samples, rate=22050, before=b"", after=b"", tag=1, bits=16) -> bytes:
    """Encode samples in [-1, 1], one column per channel, as WAV with optional extra chunks."""
    pcm = np.clip(np.rint(np.asarray(samples) * 32768), -32768, 32767).astype("<i2")
    channels = 1 if pcm.ndim == 1 else pcm.shape[1]
    fmt_body = struct.pack(
        "<HHIIHH", tag, channels, rate, 2 * rate * channels, 2 * channels, bits
    )
    body = (
        make_riff_chunk(b"fmt ", fmt_body)
        + before
        + make_riff_chunk(b"data", pcm.tobytes())
        + after
    )
    return make_riff_chunk(b"RIFF", b"WAVE" + body)
