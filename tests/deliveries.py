"""A minimal CSV delivery that builds a valid mart: one user buys one hat."""

from __future__ import annotations

import csv
import os
from pathlib import Path
from uuid import uuid4

from martwright.model import SHOP
from martwright.storage.warehouse import Warehouse

ORDER = {
    "order_id": 1,
    "user_id": 1,
    "status": "Complete",
    "created_at": "2025-07-01 10:00:00",
}
ROWS = {
    "users": [{"id": 1}],
    "orders": [ORDER],
    "order_items": [{"id": 1, "order_id": 1, "product_id": 1, "sale_price": 12.5}],
    "products": [{"id": 1, "category": "Hats"}],
}


def create_warehouse(spark, folder: Path | str) -> Warehouse:
    """Create a warehouse with a unique catalog prefix to simulate a new Spark application."""
    return Warehouse(spark, str(folder), prefix=f"test_{uuid4().hex}_")


def write_delivery(
    folder: Path, written_at: int | None = None, **overrides: list[dict] | None
) -> str:
    """Write the seven source CSV files. Override a source's rows by name, or pass ``None`` to skip its file."""
    folder.mkdir(exist_ok=True)
    for name, source in SHOP.sources.items():
        rows = (ROWS | overrides).get(name, [])
        if rows is not None:
            with open(folder / source.file_name, "w", newline="") as file:
                writer = csv.DictWriter(file, source.required)
                writer.writeheader()
                writer.writerows(rows)
            if written_at:
                os.utime(folder / source.file_name, (written_at, written_at))
    return str(folder)
