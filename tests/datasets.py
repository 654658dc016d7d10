"""Builders for small test datasets. All names, addresses and malformed lines are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from catchment.sources.tables import SCHEMAS

Tables = Mapping[str, Sequence[tuple]]

LOWEST, HIGHEST = -(2**63), 2**63 - 1

_SCHEMAS = {**SCHEMAS, "embeddings": "vec_id bigint, embedding array<float>"}
_BATCH_NUMBERS = [-2, 0, 3, 4, 2_000_000_000]
_FILE_IDS = [-1, 0, 7, 2**40]

_INVALID_INTEGERS = [
    "",
    " 7",
    "7 ",
    "7.0",
    "1e3",
    "0x1F",
    "1_0",
    "٧",
    "+",
    "--7",
    '"7"',
    "\\N",
    str(2**63),
    "7\u2028",
]
_INVALID_NUMBERS = [
    "",
    " 1.5",
    "1.5\t",
    "NaN",
    "Infinity",
    "-inf",
    "1e999",
    "1d",
    "2f",
    ".",
    "e5",
    "1e",
    "0x1p3",
    "１.5",
]
_EDGE_CASE_INTEGERS = ["007", "+7", "-0", "0" * 30 + "7", str(HIGHEST), str(LOWEST)]
_EDGE_CASE_NUMBERS = [
    "+1.5",
    "5.",
    ".5",
    "-0.0",
    "1E+1",
    "25e-1",
    "1e-999",
    "3." + "3" * 40,
]
_EDGE_CASE_TEXTS = [
    " padded ",
    "tab\there",
    '"quoted"',
    '"open',
    "#hash",
    "\\N",
    "back\\",
    "é",
    "e\u0301",
    "🌿",
    "～",
]
_EDGE_CASE_TEXTS += [
    "\x00nul\x00",
    "line\u2028break",
    "\ufeffmark",
    "NULL",
    "  ",
    "x" * 5_000,
]


def write_dataset(folder: Path, tables: Tables) -> str:
    """Write each table as three Parquet files so that multiple tasks read it. Omitted tables are written empty."""
    for name, ddl in _SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            rows = [
                dict(zip(schema.names, row, strict=True))
                for row in tables.get(name, [])[part::3]
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, schema),
                folder / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(folder)


def make_edge_case_tables() -> Tables:
    """Build every table with a hot key (a third of its rows), nulls, duplicates, ties and extreme values."""
    rng = random.Random(7)
    lines_by_table = {
        "point_lines": _make_point_lines(rng),
        "edge_lines": _make_edge_lines(rng),
        "reading_lines": _make_reading_lines(rng),
        "adjacency_lines": _make_adjacency_lines(rng),
        "employee_lines": _make_employee_lines(rng),
        "department_lines": _make_department_lines(rng),
    }
    centroid_lines = [
        "x,y",
        "0,0",
        "2,0,extra",
        "",
        "-0.0,0e0",
        "20,20",
        "2,20",
        "NaN,1",
        "9e3,9e3",
        "2.0,0",
    ]
    return {
        "points": _make_point_rows(rng),
        "centroids": [
            (-5, 0.0, 0.0),
            (3, 2.0, 0.0),
            (4, -0.0, 0.0),
            (9, 20.0, 20.0),
            (10, nan, 1.0),
            (11, 2.0, 20.0),
        ]
        + [(12, inf, 0.0), (2**40, -9e3, 9e3), (HIGHEST, 2.0, 0.0)],
        "embeddings": _make_embedding_rows(rng),
        "graph_edges": _edges(rng),
        "graph_vertices": _make_vertex_rows(rng),
        "readings": _make_reading_rows(rng),
        "centroid_lines": [
            (3 * index - 4, line) for index, line in enumerate(centroid_lines)
        ],
        **{
            name: _distribute_lines_across_files(lines, rng)
            for name, lines in lines_by_table.items()
        },
    }


def make_tables_without_valid_centroids() -> Tables:
    """Build the edge-case tables with no finite centroids."""
    return {
        **make_edge_case_tables(),
        "centroids": [(0, nan, 0.0)],
        "centroid_lines": [(0, "x,y")],
    }


def _distribute_lines_across_files(lines: list[str], rng: random.Random) -> list[tuple]:
    rng.shuffle(lines)
    rows = [
        (rng.choices(_FILE_IDS, [1, 20, 8, 8])[0], 2 * index + 5, line)
        for index, line in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: random.Random) -> datetime | None:
    start = rng.choice(
        [datetime(2025, 3, 9, 23, tzinfo=UTC), datetime(1969, 12, 31, 23, tzinfo=UTC)]
    )
    offset = rng.choice([0, 3_599.999999, 3_600, rng.uniform(0, 30_000)])
    return None if rng.random() < 0.05 else start + timedelta(seconds=offset)


def _positions(rng: random.Random) -> list[tuple]:
    blobs = [
        (rng.gauss(x, 2), rng.gauss(y, 2))
        for x, y in [(0, 0), (6, 1), (20, 18)]
        for _ in range(50)
    ]
    ties = [(1.0, 0.0), (1.0, 5.0), (11.0, 20.0), (-0.0, 0.0), (0.0, -0.0)]
    return blobs + ties + [(3.25, 19.5)] * 80 + [(400.0, -300.0)]


def _make_point_rows(rng: random.Random) -> list[tuple]:
    positions = _positions(rng) + [
        (None, 1.0),
        (1.0, None),
        (None, None),
        (nan, 1.0),
        (1.0, inf),
        (-inf, nan),
    ]
    ids = [LOWEST, HIGHEST, HIGHEST - 1, *range(-20, len(positions))]
    rng.shuffle(positions)
    return [
        (point_id, x, y, rng.choice(_BATCH_NUMBERS))
        for point_id, (x, y) in zip(ids, positions)
    ]


def _make_embedding_rows(rng: random.Random) -> list[tuple]:
    valid = [
        [rng.gauss(cluster, 1) for _ in range(64)]
        for cluster in range(4)
        for _ in range(15)
    ]
    invalid = [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        *([1.0] * 63 + [value] for value in (None, nan, inf, -inf)),
    ]
    return list(enumerate([*invalid, valid[0], *valid, *[valid[-1]] * 30], start=-3))


def _pairs(rng: random.Random) -> list[tuple[int, int]]:
    random_edges = [(rng.randrange(-2, 90), rng.randrange(-2, 90)) for _ in range(170)]
    hub_in_edges = [(rng.randrange(140), 5) for _ in range(200)]
    hub_out_edges = [(6, rng.randrange(100, 160)) for _ in range(200)]
    chain_edges = list(pairwise([0, *range(1_000, 1_011)]))
    edge_cases = [
        (500, 501),
        (502, 501),
        (600, 600),
        (1, HIGHEST),
        (HIGHEST, LOWEST),
        (LOWEST, -1),
        (-1, 700),
    ]
    return random_edges + hub_in_edges + hub_out_edges + chain_edges + edge_cases


def _edges(rng: random.Random) -> list[tuple]:
    pairs = (
        _pairs(rng)
        + [(3, 5)] * 1_100
        + [(None, 5), (None, 800), (801, None), (None, None)] * 2
    )
    rng.shuffle(pairs)
    return [
        (src, dst, _random_timestamp(rng), rng.choice(_BATCH_NUMBERS))
        for src, dst in pairs
    ]


def _make_vertex_rows(rng: random.Random) -> list[tuple]:
    splits = {
        -3: [0, -1, 1, 1, 900],
        0: rng.sample(range(2, 120), 100),
        2**40: [901, 0, 901],
    }
    return [
        (vertex, split, 3 * index - 7)
        for split, ids in splits.items()
        for index, vertex in enumerate(ids)
    ]


def _make_reading_rows(rng: random.Random) -> list[tuple]:
    readings = [(7, round(rng.gauss(10, 1), 2)) for _ in range(1_100)] + [(7, 99.0)] * 2
    readings += [(HIGHEST, round(rng.gauss(4e7, 0.02), 2)) for _ in range(40)] + [
        (HIGHEST, 4e7 - 0.5)
    ]
    readings += [
        (rng.randrange(-3, 30), round(rng.uniform(-5, 5), 2)) for _ in range(100)
    ]
    readings += [(40, 0.1)] * 30 + [
        (41, -0.0),
        (41, 0.0),
        (42, None),
        (43, nan),
        (7, inf),
        (7, -inf),
        (None, 1.0),
    ]
    rng.shuffle(readings)
    return [
        (key, value, _random_timestamp(rng), rng.choice(_BATCH_NUMBERS))
        for key, value in readings
    ]


def _make_point_lines(rng: random.Random) -> list[str]:
    edge_cases = [
        line
        for field in _EDGE_CASE_NUMBERS + _INVALID_NUMBERS
        for line in (f"{field},1", f"1,{field}")
    ]
    return (
        [f"{x!r},{y!r}" for x, y in _positions(rng)]
        + edge_cases
        + ["", " ", "1", "1;2", "1,2,", "1,2,x,y", "x,y"]
    )


def _make_edge_lines(rng: random.Random) -> list[str]:
    edge_cases = [
        line
        for field in _EDGE_CASE_INTEGERS + _INVALID_INTEGERS
        for line in (f"{field},7", f"7,{field}")
    ]
    return (
        [f"{src},{dst}" for src, dst in _pairs(rng)]
        + edge_cases
        + ["", "   ", "\t", ",", "1", "1,2,3", "src,dst"]
    )


def _make_reading_lines(rng: random.Random) -> list[str]:
    valid = [
        f"{rng.choice([7, rng.randrange(-3, 20)])},{rng.uniform(-5, 5):.2f}"
        for _ in range(100)
    ]
    edge_cases = [f"{key},1" for key in _EDGE_CASE_INTEGERS + _INVALID_INTEGERS] + [
        f"1,{val}" for val in _EDGE_CASE_NUMBERS + _INVALID_NUMBERS
    ]
    return valid + edge_cases + ["", "5,2,75", "90,1e7", "91,1e-7", "92"]


def _make_adjacency_lines(rng: random.Random) -> list[str]:
    adjacency_lists = [
        [vertex, *(rng.randrange(-1, 330) for _ in range(rng.randrange(3)))]
        for vertex in range(-1, 300)
    ]
    adjacency_lists += [[6, rng.randrange(40), 6] for _ in range(150)] + [
        [vertex, vertex + 1] for vertex in range(300, 340)
    ]
    edge_cases = [
        line
        for field in _EDGE_CASE_INTEGERS + _INVALID_INTEGERS
        for line in (f"{field},8", f"7,{field},9")
    ]
    return (
        [",".join(map(str, ids)) for ids in adjacency_lists]
        + edge_cases
        + ["", ",,", "8,9,,,", "400,", "# id,neighbours", "1\t2"]
    )


def _make_employee_lines(rng: random.Random) -> list[str]:
    valid = [
        f"Person {rng.randrange(40)},{rng.choice([7, rng.randrange(12)])},Road"
        for _ in range(150)
    ]
    edge_cases = [f"{text},3,{text}" for text in _EDGE_CASE_TEXTS] + [
        f"Ann,{dno},Road" for dno in _EDGE_CASE_INTEGERS + _INVALID_INTEGERS
    ]
    return (
        valid
        + edge_cases
        + [
            "",
            " ",
            ",3,Road",
            "Ann,3",
            "Ann,3,",
            "Ann,3,Road, Town",
            "Lee, Ann,3,Road",
            "Ann,D7,Road",
        ]
    )


def _make_department_lines(rng: random.Random) -> list[str]:
    valid = [f"Unit {dno},{dno}" for dno in range(2, 15)] + [
        f"Unit {rng.randrange(5)},7" for _ in range(25)
    ]
    edge_cases = [f"{text},3" for text in _EDGE_CASE_TEXTS] + [
        f"Odd,{dno}" for dno in _EDGE_CASE_INTEGERS + _INVALID_INTEGERS
    ]
    return (
        valid
        + edge_cases
        + [
            "",
            ",3",
            "Lone",
            "Unit,4,closed",
            "Text,D7",
            "Text,d7",
            "Twice,20",
            "Twice,20",
        ]
    )
