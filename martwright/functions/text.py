"""String cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from martwright.functions.sql_text import identifier

# The Unicode space separators (category Zs). Tabs and line breaks are not included.
SPACE_SEPARATORS = "".join(
    map(chr, [0x0020, 0x00A0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000])
)


def clean_string(name: str, lower: bool = False) -> Column:
    """Trim space separators from a string column and optionally lowercase it. Empty results become null."""
    return expr(clean_string_sql(name, lower))


def clean_string_sql(name: str, lower: bool = False) -> str:
    """Return the SQL expression for ``clean_string``. ASCII values use ``trim``, which is several times faster."""
    col = identifier(name)
    trimmed = f"if(length({col}) = octet_length({col}), trim({col}), btrim({col}, '{SPACE_SEPARATORS}'))"
    return f"lower(nullif({trimmed}, ''))" if lower else f"nullif({trimmed}, '')"
