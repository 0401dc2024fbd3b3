"""Small tables of edge-case rows. All content is synthetic test data."""

from datetime import datetime, timedelta, timezone
from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

START_TIME = datetime(2025, 3, 3, 22, 30, tzinfo=timezone.utc)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_TIMESTAMP_COLUMNS = {"created_at": _TIMESTAMP_TYPE, "received_at": _TIMESTAMP_TYPE}
_VECTOR_TYPE = pa.list_(pa.float64())
_LINE_COLUMNS = {
    "line_id": pa.int64(),
    "dataset_id": pa.int64(),
    "raw_line": pa.string(),
    **_TIMESTAMP_COLUMNS,
}
_TABLE_COLUMNS = {
    "number_lines": _LINE_COLUMNS,
    "point_lines": _LINE_COLUMNS,
    "corpus_lines": {
        "doc_id": pa.int64(),
        "dataset_id": pa.int64(),
        "body": pa.string(),
        **_TIMESTAMP_COLUMNS,
    },
    "number_values": {
        "value_id": pa.int64(),
        "dataset_id": pa.int64(),
        "reading": pa.float64(),
        **_TIMESTAMP_COLUMNS,
    },
    "weighted_points": {
        "point_id": pa.int64(),
        "dataset_id": pa.int64(),
        "vector": _VECTOR_TYPE,
        "weight": pa.int64(),
        **_TIMESTAMP_COLUMNS,
    },
    "center_sets": {
        "set_name": pa.string(),
        "cluster_no": pa.int32(),
        "center": _VECTOR_TYPE,
    },
    "datasets": {"dataset_id": pa.int64(), "kind": pa.string(), "folder": pa.string()},
    "run_requests": {"run_id": pa.int64(), "arg_line": pa.string()},
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
    "events": {
        "event_id": pa.int64(),
        "event_type": pa.string(),
        "value": pa.float64(),
    },
}

TEXTS = [
    "\N{BYTE ORDER MARK}marked a",
    "a b a",
    "b  c",
    " a",
    "c  ",
    "",
    "   ",
    None,
    "A a,",
    "x\ty\N{NO-BREAK SPACE}z\N{LINE SEPARATOR}w",
    "\N{GRINNING FACE} \N{FULLWIDTH TILDE} e\N{COMBINING ACUTE ACCENT} 日本語",
    "a\nb a \r\n\r\n  \rc\r",
    "again " * 300,
]

_NUMBER_LINES = [
    "1 2.  .5\t+12\f0012\v1.2E+01 12.0d",
    "-0 0.0 -1e-400",
    "-4\r-2\n",
    "n/a 12,75 1_000 8kg 0x10 inf nan . e5 1e ١٢ −3 1\N{NO-BREAK SPACE}2",
    "NaN -NaN +Infinity -Infinity 1e999",
    "",
    " \t",
    None,
    "-7",
]


def write_table(path, table_name, rows):
    """Write the tuples in ``rows`` to a single Parquet file using the schema of ``table_name``."""
    columns = _TABLE_COLUMNS[table_name]
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)


def write_edge_case_tables(folder, **overrides):
    """Write all edge-case tables to ``folder``, with ``overrides`` replacing rows by table name."""
    for table_name, rows in (_make_edge_case_rows() | overrides).items():
        write_table(folder / f"{table_name}.parquet", table_name, rows)
    return str(folder)


def write_empty_tables(folder):
    """Write all tables empty except ``center_sets``, ``datasets`` and ``run_requests``."""
    fact_tables = _TABLE_COLUMNS.keys() - {"center_sets", "datasets", "run_requests"}
    return write_edge_case_tables(
        folder, **{table_name: [] for table_name in fact_tables}
    )


def _add_ingestion_metadata(payloads, datasets=3, repeats=False):
    """Add a row ID, a dataset ID and timestamps to each payload.

    Rows have both negative and positive IDs and span multiple datasets and days. Some have a
    null ``created_at``. If ``repeats`` is set, every other row is duplicated.
    """
    rows = []
    for i, payload in enumerate(payloads):
        received_at = START_TIME + timedelta(hours=i * i % 301)
        created_at = None if i % 7 == 6 else received_at - timedelta(hours=i % 4)
        rows.append(
            ((i - 3) * (2**33 + 1), i % datasets, *payload, created_at, received_at)
        )
    return rows + rows[::2] if repeats else rows


def _pad_vector(*leading_values, dimension=16):
    return [*map(float, leading_values), *[0.0] * (dimension - len(leading_values))]


def _make_edge_case_rows():
    rng = np.random.default_rng(1)
    clustered_points = [
        _pad_vector(*rng.normal(10 * (i % 3), 1, 3), -1 - i % 5) for i in range(60)
    ]
    vectors = [
        *clustered_points,
        *[_pad_vector(5)] * 20,
        _pad_vector(0),
        _pad_vector(-0.0),
        _pad_vector(900, -900),
        None,
        [],
        [1.0] * 15,
        [1.0] * 17,
        [None, *[1.0] * 15],
        *(_pad_vector(1, value) for value in (nan, inf, -inf)),
    ]
    weights = [[1, 4, None, 0, 1, -2, 2**33][i % 7] for i in range(len(vectors))]
    valid_line = " ".join(map(str, _pad_vector(5)))
    point_lines = [
        *(" ".join(map(str, vector)) for vector in clustered_points),
        *[valid_line] * 10,
        f"{valid_line}  ",
        f" {valid_line}",
        f"{valid_line}\n{valid_line}\r",
        f"{valid_line} 1",
        valid_line.replace(" ", "  "),
        valid_line.replace(" ", "\t"),
        *(
            valid_line.replace("5.0", token)
            for token in ("5.f", "+.5e1", "NaN", "1e999", "inf")
        ),
        "1 " * 20_000,
        "",
        "  ",
        None,
    ]
    readings_by_dataset = [
        [1.0, 2.0, 2.0, None],
        [-4.0, -2.0, -2.0, -3.0],
        [0.0, -0.0, -1.0, None],
        [None, None, None, None],
        [nan, inf, 1.0, nan],
        [inf, -inf, 3.0, -0.0],
    ]
    readings = [reading for row in zip(*readings_by_dataset) for reading in row]
    embeddings = [
        *rng.normal(size=(30, 64)).tolist(),
        None,
        [1.0],
        _pad_vector(nan, dimension=64),
    ]
    event_values = [10.0, 9.99, 0.5, 0.0, -0.0, -1e300, nan, inf, None, 10.0, 5.0]
    return {
        "number_lines": _add_ingestion_metadata(zip(_NUMBER_LINES), repeats=True),
        "point_lines": _add_ingestion_metadata(zip(point_lines), repeats=True),
        "corpus_lines": _add_ingestion_metadata(zip(TEXTS + TEXTS[:3]), repeats=True),
        "number_values": _add_ingestion_metadata(
            zip(readings), datasets=len(readings_by_dataset)
        ),
        "weighted_points": _add_ingestion_metadata(zip(vectors, weights)),
        "center_sets": [
            ("base", 9, _pad_vector(0)),
            ("base", 4, _pad_vector(10)),
            ("base", 2, _pad_vector(0)),
            ("base", 5, _pad_vector(20, 20, 20)),
            ("base", 7, [99999.0] * 16),
            ("base", 0, _pad_vector(nan)),
            ("base", 1, [1.0]),
            ("alt", 0, _pad_vector(1, 1, 1)),
            ("alt", 1, _pad_vector(15, 15, 15)),
            ("fine", 3, _pad_vector(5)),
            ("codebook", 0, _pad_vector(3)),
            ("Base", 0, _pad_vector(7)),
            ("broken", 0, []),
        ],
        "datasets": [
            (0, "numbers", "in/zero"),
            (1, "text", None),
            (50, "points", "in/unused"),
        ],
        "run_requests": list(
            enumerate(["3 4 2", " +03  4 2 ", "500 2 0", "3 4", "3 4 2\n", None])
        ),
        "documents": [(i, text, ["en", None][i % 2]) for i, text in enumerate(TEXTS)],
        "embeddings": [
            (i, vector, [7, -1, None][i % 3]) for i, vector in enumerate(embeddings)
        ],
        "events": [
            (i // 2, ["view", None][i % 2], value)
            for i, value in enumerate(event_values)
        ],
    }
