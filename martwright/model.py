"""The declarative model of a mart: its sources and the clean tables built from them.

Loading, cleaning, incremental merges and most audits are driven by this model, so adding a source requires only
a TOML entry. ``shop.toml`` defines the shop model; its keys map to the fields of the classes below.
"""

from __future__ import annotations

import re
import tomllib
from dataclasses import dataclass, field
from importlib import resources

RECEIVED_AT = "received_at"
# Tables in this layer are built on demand. Once built, they are rebuilt with the rest of the mart.
OPTIONAL_LAYER = "activity"


@dataclass(frozen=True)
class Source:
    """A CSV source and its staging table.

    ``columns`` maps names to Spark types in table order; the first is the business key. A delivery may omit
    ``optional`` columns. Missing required columns are reported, and the delivery is rejected unless the source is
    ``lenient``. Among rows with the same key, the one with the highest ``versioned_by`` is current.

    Fields of a ``multi_line`` source may contain line breaks. Its files are not splittable, so a large delivery
    should be a folder of many files.
    """

    name: str
    columns: dict[str, str]
    optional: list[str] = field(default_factory=list)
    lenient: bool = False
    versioned_by: str | None = None
    delimiter: str = ","
    multi_line: bool = True

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def required(self) -> dict[str, str]:
        return {
            name: data_type
            for name, data_type in self.columns.items()
            if name not in self.optional
        }

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def staging_table(self) -> str:
        return f"{self.name}_raw"


@dataclass(frozen=True)
class CleanColumn:
    """Rules for deriving a clean column from the source column ``raw``.

    A string ``default`` replaces values that are null or blank after trimming; any other default replaces nulls.
    """

    name: str
    raw: str
    default: str | float | None = None
    lower: bool = False
    cast: str | None = None

    @property
    def is_cleaned_text(self) -> bool:
        return isinstance(self.default, str)

    @property
    def is_unaltered(self) -> bool:
        return self.default is None and not self.lower and not self.cast


@dataclass(frozen=True)
class Table:
    """A clean table with one row per business key of its source; the first column is that key.

    ``derived`` maps additional columns to SQL expressions over the clean ones. A table with a ``parent`` keeps only
    rows whose foreign key, named after the parent's key, exists in the parent. Tables in the same ``layer`` are
    rebuilt together.
    """

    name: str
    source: Source
    layer: str
    columns: list[CleanColumn]
    derived: dict[str, str] = field(default_factory=dict)
    parent: Table | None = None

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns] + list(self.derived)

    @property
    def deciding_columns(self) -> list[str]:
        """The raw columns that can affect a clean row.

        Ties between versions are broken in column order, so columns after the last one used can be pruned.
        """
        names = list(self.source.columns)
        used_columns = {column.raw for column in self.columns} | {
            self.source.versioned_by
        }
        return names[
            : max(index for index, name in enumerate(names) if name in used_columns) + 1
        ]

    @property
    def unaltered_columns(self) -> dict[str, str]:
        """A mapping of raw to clean names for columns whose values pass through unchanged."""
        return {
            column.raw: column.name for column in self.columns if column.is_unaltered
        }

    def default_of(self, name: str) -> str | float | None:
        return next(column.default for column in self.columns if column.name == name)


@dataclass(frozen=True)
class Model:
    """All sources and tables of a mart, by name. A parent is listed before its children."""

    sources: dict[str, Source]
    tables: dict[str, Table]

    @classmethod
    def from_toml(cls, text: str) -> Model:
        config = tomllib.loads(text)
        for name in (*config["sources"], *config.get("tables", {})):
            if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
                raise ValueError(
                    f"The name {name!r} may have only lower-case letters, digits and underscores"
                )
        model = cls({}, {})
        for name, entry in config["sources"].items():
            columns = dict(column.split(maxsplit=1) for column in entry["columns"])
            model.sources[name] = Source(name, **entry | {"columns": columns})
        for name, entry in config.get("tables", {}).items():
            model.tables[name] = model._table(name, entry)
        return model

    def source(self, name: str | None) -> Source:
        if name not in self.sources:
            raise ValueError(
                f"Unknown source {name!r}; expected one of {', '.join(self.sources)}"
            )
        return self.sources[name]

    def layer(self, *names: str) -> list[Table]:
        return [table for table in self.tables.values() if table.layer in names]

    def _table(self, name: str, entry: dict) -> Table:
        source = self.source(entry["source"])
        columns = [
            CleanColumn(**{"raw": column["name"]} | column)
            for column in entry["columns"]
        ]
        missing_columns = [
            column.raw for column in columns if column.raw not in source.columns
        ]
        if missing_columns:
            raise ValueError(
                f"Table {name} reads columns that {source.name} lacks: {', '.join(missing_columns)}"
            )
        parent = entry.get("parent")
        if parent and parent not in self.tables:
            raise ValueError(f"Table {name} must be listed after its parent {parent}")
        return Table(
            name,
            **entry
            | {"source": source, "columns": columns, "parent": self.tables.get(parent)},
        )


SHOP = Model.from_toml(
    resources.files(__package__).joinpath("shop.toml").read_text(encoding="utf-8")
)
