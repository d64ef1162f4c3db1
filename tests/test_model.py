from __future__ import annotations

import pytest

from martwright.model import SHOP, Model
from martwright.plans.cleaning import clean_rows

SOURCE = """
[sources.shops]
columns = ["id bigint", "name string", "rent double"]

[tables.dim_shops]
layer = "dimensions"
"""


@pytest.mark.parametrize(
    ("entry", "complaint"),
    [
        ('source = "stores"\ncolumns = [{ name = "id" }]', "Unknown source 'stores'"),
        (
            'source = "shops"\ncolumns = [{ name = "id" }, { name = "town" }]',
            "that shops lacks: town",
        ),
        (
            'source = "shops"\ncolumns = [{ name = "id" }]\nparent = "dim_towns"',
            "after its parent dim_towns",
        ),
        ("[tables.Dim-Towns]", "'Dim-Towns' may have only lower-case"),
    ],
)
def test_invalid_model_config_is_rejected(entry, complaint):
    with pytest.raises(ValueError, match=complaint):
        Model.from_toml(SOURCE + entry)


def test_defaults_are_treated_as_literals(spark):
    columns = r"""[{ name = "id" }, { name = "the name", raw = "name", default = "it's a \\ {blank}" },
                   { name = "rent", default = 0.5 }]"""
    table = Model.from_toml(f'{SOURCE}source = "shops"\ncolumns = {columns}').tables[
        "dim_shops"
    ]
    cleaned = clean_rows(
        table, spark.createDataFrame([(1, " ", None)], table.source.schema)
    )
    assert cleaned.first().asDict() == {
        "id": 1,
        "the name": "it's a \\ {blank}",
        "rent": 0.5,
    }


def test_deduplication_never_orders_by_received_at():
    assert not any(
        "received_at" in table.deciding_columns for table in SHOP.tables.values()
    )
