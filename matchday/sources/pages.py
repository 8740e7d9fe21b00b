"""Landed response pages of a feed API, flattened into records.

A page is a JSON document whose payload, at ``records_path``, is either one
record object or an array of them. Records are parsed with a fixed schema;
unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def unwrap_feed_pages(pages: DataFrame, schema: T.StructType, records_path: str = "$.data", column: str = "value") -> DataFrame:
    """One row per record of every page in ``pages[column]``."""
    payload = F.get_json_object(F.col(column), records_path)
    as_array = F.when(F.ltrim(payload).startswith("["), F.from_json(payload, "array<string>")).otherwise(
        F.array(payload)
    )
    return (
        pages.select(F.explode(as_array).alias("_record"))
        .filter(F.col("_record").isNotNull())
        .select(F.from_json("_record", schema).alias("r"))
        .select("r.*")
    )
