"""The malformed records and invalid values in these tests are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from martwright.functions.csv_text import parse_value, split_record
from martwright.landing import queries
from martwright.landing.loads import load_with_quarantine
from martwright.model import SHOP
from martwright.sources.staged import SCHEMAS
from martwright.storage.warehouse import Warehouse
from tests.comparing import assert_matches_reference

QUERIES = [
    queries.csv_record_audit,
    queries.csv_infer_types,
    queries.source_contract_check,
    queries.csv_load_with_quarantine,
    queries.schema_evolution_load,
    queries.redelivered_records,
]
DAY = date(2025, 12, 1)


def make_landing_files(spark, file_names, header=None):
    rows = [
        (file_id, DAY, name, datetime(2025, 12, 1), header)
        for file_id, name in enumerate(file_names)
    ]
    return spark.createDataFrame(rows, SCHEMAS["landing_files"])


def evaluate(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference(spark, shop, query):
    assert_matches_reference(query(spark, shop), query.__name__, shop)


def test_split_record_enforces_strict_quoting_and_handles_long_records(spark):
    expected = {
        "": [""],
        ",": ["", ""],
        'a,"b,""c""\n",\\,""': ["a", 'b,"c"\n', "\\", ""],
        '"' + 'x""' * 100_000 + '"' + ",1" * 50_000: ['x"' * 100_000] + ["1"] * 50_000,
        **dict.fromkeys(['"open', 'a"b', '"a"b', ' "a"', '"a"\n', '"""']),
    }
    assert evaluate(spark, split_record, expected) == expected


@pytest.mark.parametrize(
    ("kind", "fitting", "misfits"),
    [
        (
            "int",
            {"-007": -7, "2147483647": 2**31 - 1},
            ["2147483648", "+1", " 1", "1\n", "1.0", ""],
        ),
        (
            "bigint",
            {"-9223372036854775808": -(2**63), "0" * 30 + "5": 5},
            ["9223372036854775808", "-"],
        ),
        ("double", {"12": 12.0, "-0.50": -0.5}, ["1e3", ".5", "5.", "NaN", "12,50"]),
        (
            "timestamp_ntz",
            {
                "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
                "2025-01-01 00:00:00.25+23:00": datetime(2024, 12, 31, 1, 0, 0, 250000),
                "2025-01-01 00:00:00-00:30": datetime(2025, 1, 1, 0, 30),
            },
            [
                "2025-02-30 00:00:00",
                "2025-01-01 24:00:00",
                "2025-01-01 23:59:60",
                "2025-01-01T00:00:00",
                "2025-01-01",
            ],
        ),
    ],
)
def test_parse_value_accepts_only_strict_formats(spark, kind, fitting, misfits):
    expected = fitting | dict.fromkeys(misfits)
    assert evaluate(spark, lambda text: parse_value(text, kind), expected) == expected


def test_rejected_records_are_quarantined_with_raw_text(spark):
    files = make_landing_files(spark, ["orders.csv"], "status,order_id,note")
    records = spark.createDataFrame(
        [(1, 0, "New,7,n/a"), (2, 0, "New,n/a,"), (3, 0, "7")],
        SCHEMAS["landing_records"],
    )
    staging = Warehouse.temporary(spark).staging
    load_with_quarantine(files, records, SHOP.source("orders"), staging)
    assert staging.table("orders_accepted").select(
        "record_id", "order_id", "status"
    ).collect() == [(1, 7, "New")]
    rejected = sorted(staging.table("orders_quarantine").collect())
    assert rejected == [(2, 0, "bad_value", "New,n/a,"), (3, 0, "malformed", "7")]
