"""Generate a small shop dataset from a few edge-case values, so that ties, nulls and skewed keys are common.

All people, addresses and malformed records here are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from martwright.model import SHOP
from martwright.sources.staged import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
NO_BREAK = chr(0xA0)
WIDE = chr(0x3000)
BOM = chr(0xFEFF)
EXTREME_IDS = [-(2**63), -1, 0, 2**63 - 1]
EDGE_CASE_STRINGS = [
    None,
    "",
    "  ",
    NO_BREAK,
    "\tTab\t",
    "line \n",
    'say "hi", ok',
    "back\\",
    "two\nlines",
    "#hash",
    "007",
    "Unknown",
    "Ünï",
    chr(0x1F600),
    chr(0xFF5E),
    "carriage\rreturn",
    "both\r\nends",
    '"',
    "null",
]
STATUSES = [
    *["Complete", "Shipped", "Processing"] * 4,
    "Returned",
    " returned",
    "Cancelled",
    f"{WIDE}CANCELED{NO_BREAK}",
    "\tcancelled",
    "",
    None,
]
PRICES = [None, 0.0, -5.0, 0.1, 0.2, 0.005, 1.005, 19.99, 19.99, 250.0]
# The first two fall in New York's daylight saving time gap and overlap, respectively.
TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 0),
    datetime(2025, 11, 2, 1, 0),
    datetime(2025, 8, 31, 23, 30),
    datetime(2025, 10, 25, 6),
    datetime(2025, 11, 1),
    datetime(2025, 11, 24),
    datetime(2025, 11, 30, 23),
    datetime(2025, 12, 1),
    datetime(2025, 12, 24, 23, 30),
    datetime(2025, 12, 25),
    datetime(2025, 12, 31, 12),
]
DELAYS = [
    *[timedelta(0)] * 3,
    timedelta(microseconds=1),
    timedelta(minutes=30),
    timedelta(minutes=30, microseconds=1),
    timedelta(hours=1),
    timedelta(hours=1, microseconds=1),
    timedelta(hours=24),
    timedelta(hours=24, seconds=1),
]
FIELDS = [
    "",
    '""',
    "1",
    "-7",
    "007",
    "0",
    "-0",
    '"42"',
    " 5",
    "2147483648",
    "9223372036854775807",
    "9223372036854775808",
    "1.50",
    "1.",
    '"12,50"',
    "1e3",
    "n/a",
    "TRUE",
    "2025-02-28",
    "2025-02-30",
    "2025-12-20 08:01:48",
    "٣",
    '"5\n"',
    "2025-03-09 02:30:00.5+03:00",
    "2025-12-20 08:01:48-00:30",
    "2025-12-20 24:00:00",
    '"a ""b"", c"',
    "back\\",
]
VALID_FIELDS = {
    "sale_price": "19.99",
    "created_at": "2025-12-20 08:01:48.123456-05:00",
    "status": '" Complete"',
}


def write_table(
    folder: Path, table: str, rows: list[tuple], file_name: str | None = None
) -> None:
    """Write rows as a staged table, or append them as a new file if ``file_name`` is given."""
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
    path = (
        folder / f"{table}.parquet" / file_name
        if file_name
        else folder / f"{table}.parquet"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_shop(folder: Path, **tables: list[tuple]) -> str:
    """Write all staged tables to ``folder``. Tables that aren't provided are written empty."""
    for table in SCHEMAS:
        write_table(folder, table, tables.get(table, []))
    return str(folder)


class EdgeCaseShopGenerator(random.Random):
    def tables(self) -> dict[str, list[tuple]]:
        files = [self.file(file_id) for file_id in range(1, 61)]
        changes = [self.change(change_id) for change_id in range(150)]
        return {
            "users_raw": self.many(200, self.user),
            "products_raw": self.many(60, self.product),
            "distribution_centers_raw": self.many(10, self.center),
            "orders_raw": self.many(400, self.order),
            "order_items_raw": self.many(1200, self.item),
            "inventory_items_raw": self.many(200, self.unit),
            "events_raw": self.many(800, self.event),
            "order_changes": self.choices(changes, k=200),
            "landing_files": files[:-1],
            "landing_records": [
                self.record(record_id, self.choice(files[5:]))
                for record_id in range(500)
            ],
        }

    def many(self, count: int, row_factory) -> list[tuple]:
        rows = [row_factory() for _ in range(count)]
        return rows + self.choices(rows, k=count // 10)

    def key(self, max_id: int) -> int | None:
        return self.choices(
            [1, None, self.choice(EXTREME_IDS), self.randint(2, max_id)], [30, 4, 4, 62]
        )[0]

    def text(self, *typical_values: str) -> str | None:
        return (
            self.choice(EDGE_CASE_STRINGS)
            if self.random() < 0.25
            else self.choice(["", "", " ", WIDE]) + self.choice(typical_values)
        )

    def moment(self, null_rate: float = 0.08) -> datetime | None:
        return (
            None
            if self.random() < null_rate
            else self.choice(TIMESTAMPS) + self.choice(DELAYS)
        )

    def user(self) -> tuple:
        email = self.choice(
            [f"Box{self.randint(1, 900)}@Example.org"] * 4
            + ["UNKNOWN@example.com", " ", None]
        )
        return (
            self.key(60),
            self.text("Ann", "ann"),
            self.text("Lee"),
            email,
            self.choice([None, -1, 0, 19, 20, 999]),
            self.text("F", "M"),
            self.text("Ely", "Rye"),
            self.text("North"),
            self.text("Utopia", "utopia"),
            self.text("Email", "Search"),
            self.moment(),
            self.text(f"{self.randint(1, 400)} Mill Way"),
            self.choice(["01234", " 01234", "AB1", "ab1", "", None]),
            self.moment(0),
        )

    def product(self) -> tuple:
        category = self.choice(
            [
                "Hats",
                "hats",
                f"Hats{NO_BREAK}",
                "Bags",
                "Bébé",
                "Uncategorized",
                " ",
                None,
            ]
        )
        return (
            self.key(25),
            self.text("Cap", "Tote"),
            category,
            self.text("Acme", "Zed"),
            self.text("Men", "Women"),
            self.choice(PRICES),
            self.choice(PRICES),
            self.key(6),
        )

    def center(self) -> tuple:
        return (
            self.key(4),
            self.text("Hub"),
            self.choice([None, -1.5, 2.0]),
            self.choice([None, 0.0, 179.9]),
        )

    def order(self) -> tuple:
        item_count = self.choice([None, 0, 1, 2, 3])
        return (
            self.key(150),
            self.key(70),
            self.choice(STATUSES),
            self.moment(),
            item_count,
            self.moment(0),
        )

    def item(self) -> tuple:
        return (
            self.key(1500),
            self.key(160),
            self.key(70),
            self.key(30),
            self.key(50),
            self.choice(STATUSES),
            self.moment(),
            self.choice(PRICES),
            self.moment(0),
        )

    def unit(self) -> tuple:
        return (
            self.key(150),
            self.key(30),
            self.key(6),
            self.choice(PRICES),
            self.moment(),
            self.moment(0.3),
        )

    def event(self) -> tuple:
        event_type = self.choice(
            ["product", " Product", "cart", "CART", "purchase", "home", "", None]
        )
        session_id = self.choice([None, "", "S1", *[f"s{self.key(80)}"] * 12])
        return (
            self.key(1000),
            self.key(20),
            session_id,
            event_type,
            self.key(30),
            self.text("Email", "Search"),
            "/",
            self.moment(),
            self.moment(0),
        )

    def change(self, change_id: int) -> tuple:
        op = self.choice(["insert", "update", "update", "delete", "DELETE"])
        after_image = (None,) * 4 if op == "delete" else self.order()[1:5]
        return change_id, op, self.key(180) or 7, *after_image, self.moment(0)

    def file(self, file_id: int) -> tuple:
        source = SHOP.sources[
            self.choice([*SHOP.sources, *["users", "order_items"] * 3])
        ]
        columns = [name for name in source.required if self.random() < 0.9]
        columns += self.sample(
            ["", "id", "ID ", "gift.wrap", "a`b c", "\tstatus"], self.randint(0, 2)
        )
        if self.random() < 0.3:
            self.shuffle(columns)
        header = ",".join(columns)
        header = self.choice(
            [None, "", BOM + header, header.upper().replace(",", ", "), *[header] * 6]
        )
        file_name = self.choice(
            [*[source.file_name] * 8, source.file_name.title(), source.file_name + " "]
        )
        return (
            file_id,
            date(2025, 12, self.choice([1, 1, 1, 2, 5])),
            file_name,
            self.moment(0),
            header,
        )

    def record(self, record_id: int, file_row: tuple) -> tuple:
        columns = (file_row[-1] or "").split(",")
        fields = [
            self.choice(FIELDS) if self.random() < 0.12 else VALID_FIELDS.get(name, "3")
            for name in columns
        ]
        text = ",".join(fields)
        return (
            record_id,
            file_row[0],
            self.choice([*[text] * 10, "", text + ",", text + '"', f'"a"b,{text}']),
        )
