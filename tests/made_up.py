"""Small input tables for the tests. All rows, including the malformed ones, are synthetic."""

import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sessionlens.schemas import (
    INPUT_TABLES,
    LABELLED_SESSIONS_SCHEMA,
    SETTLEMENTS_SCHEMA,
)

DEFAULT_SESSION = {
    "segment": 1,
    "gamecategory": "Games",
    "subgamecategory": "Puzzle",
    "bundle": "com.acme.blocks",
    "created": "2021-07-03 11:00:00",
    "shift": "MSK",
    "oblast": "Север",
    "city": "Ёлкино",
    "os": "android",
    "osv": "10",
}

EDGE_CASE_VALUES = {
    "segment": [1, 2, 3, 4, 4, 4, 0, 6, -1, None],
    "gamecategory": [
        "Games",
        "GAMES",
        "games ",
        "Family",
        "",
        "?",
        "unknown",
        "nan",
        None,
        None,
    ],
    "subgamecategory": [
        "Misc. Tools",
        "Food, Drink",
        'Say "hi"',
        "Café",
        "Cafe\u0301",
        "Йод",
        " ",
        "a\nb",
        "\\N",
        "back\\",
        "",
        None,
        None,
    ],
    "bundle": [
        *(f"com.go.app{i}.go" for i in range(12)),
        "COM.GO.APP1.GO",
        "a..b.",
        ".",
        "",
        " com.x",
        "12345",
        "\U0001f600.x",
        "\ufffd.x",
        "long." * 500,
        None,
    ],
    "created": [
        "2021-08-31 23:30:00",
        "2021-08-31 23:30:59",
        "2021-09-01 00:30:00",
        "2021-08-24 08:00:00",
        "2021-08-25 04:59:59",
        "2021-05-31 20:59:00",
        "2021-03-14 02:30:00",
        "2021-11-07 01:30:00",
        "2020-02-29 17:00:00",
        "1970-01-01 00:30:00",
        "1970-12-31 23:00:00",
        "1969-12-31 23:00:00",
        "2021-02-29 10:00:00",
        "2021-07-01 24:00:00",
        "2021-07-01 10:00:60",
        "2021-7-1 10:00:00",
        "2021-07-01 10:00:00\n",
        " 2021-07-01 10:00:00",
        "2021-07-01T10:00:00",
        "",
        None,
    ],
    "shift": [
        "MSK+2",
        "MSK-1",
        "MSK+10",
        "MSK+02",
        "MSK-0",
        "MSK+99",
        "MSK+100",
        "MSK+",
        "msk",
        "MSK+2\n",
        "MSK+٢",
        "MSK2",
        "",
        None,
    ],
    "oblast": ["СЕВЕР", "Север", "Юг", "Север ", "", None],
    "city": [
        "ЁЛКИНО",
        "Ёлкино",
        "Край",
        "Большой",
        "Огромный",
        "Пустой",
        "Нигде",
        "",
        None,
    ],
    "os": ["Android", "ANDROID", "iOS", "ios", "android ", "other", "", None],
    "osv": [
        "6.0.1",
        "7",
        "8.99",
        "9",
        "10.0",
        "10.2",
        "10.3",
        "10.03",
        "08.01",
        " 9 . 1 ",
        "+9.-1",
        "-10",
        "9.x",
        "11.",
        ".1",
        "14_6",
        "1e1",
        "9\n",
        "٩",
        "0",
        "7.1.beta",
        "9" * 30,
        "",
        None,
    ],
}

SETTLEMENT_ROWS = [
    ("Север", "Ёлкино", "г", 40_000, 5, 60.0, 30.0),
    ("СЕВЕР", "ёлкино", "с", 20_001, None, 59.0, 31.5),
    ("Север", "Край", "ст.", 30_000, 1, None, None),
    ("Север", "Край", "ст.", 30_000, 1, None, None),
    ("Север", "Большой", "г", 5_000_000, 7, 1.0, -2.0),
    ("Север", "Огромный", "г", 5_000_001, 8, 2.0, 3.0),
    ("Север", "Пустой", None, None, None, None, None),
    ("Юг", "Большой", "г", 1_000_000, 9, 4.0, 5.0),
    ("", "Ёлкино", "", 1_000_001, 0, 0.0, 0.0),
    (None, "Нигде", "д", 1, 1, 1.0, 1.0),
    ("Север ", None, "д", 1, 1, 1.0, 1.0),
]

SESSION_FILES = {
    "plain.csv": [
        "Segment,bundle,created,shift,osv,BUNDLE",
        "1,com.a,2021-03-14 02:30:00,MSK+2,10.0,ignored",
        '"2","a,""b""","1970-01-01 03:00:00","MSK",""," x "',
        ',"""",,,,',
        ",,,,,",
        "",
        " ",
        "1,com.a,,,",
        "1,com.a,,,,,",
        '1,"open,,,,',
        '1,in"side,,,,',
        '1,"closed"late,,,,',
        "Segment,bundle,created,shift,osv,BUNDLE",
        "6,com.a,never,UTC,,",
        "01,com.a,,,,",
        "3,com.a,2021-09-31 12:00:00,UTC,,",
        "3,com.a,,MSK+,,",
        '4,"' + 'x,""' * 20_000 + '",,,,',
    ],
    "unnamed.csv": [',"os",city', "0, iOS ,Ёлкино", "0, iOS ,Ёлкино"],
    "header_only.csv": ["Segment,bundle"],
    "broken_header.csv": ['"Segment,bundle', "1,com.a"],
    "headless.csv": [None, "1,com.a", ""],
}

SETTLEMENT_FILES = {
    "edition.csv": [
        "remark,Region,settlement,type,population,children,latitude_dd,longitude_dd",
        '"new, small",Юг,Новый,д,12,,-45.5,30',
        ",ЮГ,новый,с,000000000000000007,1,-46,29.25",
        ",Север,Ёлкино,,,,,",
        ",,Безрегиона,д,1,1,1,1",
        ",Юг,Много,д,1234567890123456789,1,1,1",
        ",Юг,Слово,д,сто,1,1,1",
        ",Юг,Минус,д,1,-1,1,1",
        ',Юг,Запятая,д,1,1,"45,5",1',
        ",Юг,Точка,д,1,1,1,45.",
        ",Юг,Коротко",
    ],
    "names_only.csv": ["settlement,region", "Край,Север"],
}


def sessions(*overrides: Mapping) -> list[dict]:
    """Build one default session per mapping of overrides, with session IDs starting at 1."""
    return [
        {"session_id": i, **DEFAULT_SESSION, **override}
        for i, override in enumerate(overrides, 1)
    ]


def make_delivery(delivery_id: int, session_id: int, hour: int, **overrides) -> dict:
    """Build a feed record for a default session, received at the given hour on the session's date."""
    ids = {"delivery_id": delivery_id, "session_id": session_id}
    return {
        **ids,
        "received_at": datetime(2021, 7, 3, hour),
        **DEFAULT_SESSION,
        **overrides,
    }


def make_settlement_rows() -> list[dict]:
    """Return ``SETTLEMENT_ROWS`` as dicts keyed by the settlements table's column names."""
    return [
        dict(zip(SETTLEMENTS_SCHEMA.names, row, strict=True)) for row in SETTLEMENT_ROWS
    ]


def make_line_rows(files: Mapping[str, list[str | None]]) -> list[dict]:
    """Convert file contents to one row per line. A None entry represents a missing line."""
    rows = (
        {"file_name": name, "line_no": line_no, "line": line}
        for name, content in files.items()
        for line_no, line in enumerate(content, 1)
        if line is not None
    )
    return [{"line_id": line_id, **row} for line_id, row in enumerate(rows, 1)]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all input tables, with edge-case values in about half of each session's fields."""
    rng = random.Random(5)

    def make_edge_case_session() -> dict:
        sampled_columns = (name for name in EDGE_CASE_VALUES if rng.random() < 0.5)
        return DEFAULT_SESSION | {
            name: rng.choice(EDGE_CASE_VALUES[name]) for name in sampled_columns
        }

    def make_session_rows(n_rows: int) -> list[dict]:
        rows = [make_edge_case_session() for _ in range(n_rows)]
        rows += (
            [dict.fromkeys(DEFAULT_SESSION)] * 2
            + rng.choices(rows, k=30)
            + [DEFAULT_SESSION] * 40
        )
        ids = rng.sample(range(-50, 2 * len(rows)), len(rows) - 1) + [2**62]
        return [{"session_id": i, **row} for i, row in zip(ids, rows, strict=True)]

    feed = [
        {
            "delivery_id": delivery_id,
            "session_id": rng.choice([7, rng.randrange(120), rng.randrange(120)]),
            "received_at": datetime(2021, 7, 3, 12)
            + timedelta(seconds=rng.randrange(-1, 3)),
            **make_edge_case_session(),
        }
        for delivery_id in range(300)
    ]
    feed += rng.choices(feed, k=60)
    rng.shuffle(feed)
    return {
        "train_sessions": make_session_rows(900),
        "test_sessions": make_session_rows(200),
        "holdout_sessions": make_session_rows(200)
        + sessions({"session_id": -99, "bundle": "never.seen"}),
        "session_feed": feed,
        "session_lines": make_line_rows(SESSION_FILES),
        "settlements": make_settlement_rows(),
        "settlement_lines": make_line_rows(SETTLEMENT_FILES),
    }


def to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table matching the given Spark schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession,
    rows: Iterable[Mapping],
    schema: StructType = LABELLED_SESSIONS_SCHEMA,
) -> DataFrame:
    """Create a DataFrame from rows with the given schema."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_tables(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            to_arrow_table(tables.get(name, ()), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def export_as_csv(data_dir: str, output_dir: Path) -> str:
    """Export the Parquet input tables in ``data_dir`` to ``output_dir`` as CSV."""
    output_dir.mkdir()
    for name in INPUT_TABLES:
        pyarrow.csv.write_csv(
            pq.read_table(f"{data_dir}/{name}.parquet"), output_dir / f"{name}.csv"
        )
    return str(output_dir)
