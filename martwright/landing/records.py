"""Parse delivered records into fields and validate them against their file's header."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, isnull, size, when

from martwright.functions.csv_text import parse_header, split_record
from martwright.operators.joins import lookup_join


def with_header(files: DataFrame) -> DataFrame:
    return files.withColumn("header", parse_header(col("header_line")))


def parse_records(
    records: DataFrame, files: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join records to their files and add the ``fields`` and ``defect`` columns. ``files`` must have a ``header``.

    The defect is 'bad_quote', 'bad_width', or null for a well-formed record.
    """
    # Wrapping the split in explode() stops Spark from re-evaluating it in every filter on the fields.
    fields = explode(array(split_record(col("record_text"))))
    defect = when(isnull("fields"), "bad_quote").when(
        size("fields") != size("header"), "bad_width"
    )
    return (
        lookup_join(records, files, "file_id", how)
        .withColumn("fields", fields)
        .withColumn("defect", defect)
    )


def get_well_formed_records(records: DataFrame, files: DataFrame) -> DataFrame:
    return parse_records(records, files).where(isnull("defect"))
