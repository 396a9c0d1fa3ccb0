"""Find rows that belong to users who asked to be forgotten.

Ids are compared without letter case and surrounding white space, so that misspelt
copies of an id go too. Raw log lines may be broken; there every piece of text
between two double quotes is looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelake.functions.sizing import broadcast_if_small

_WHITE = " \t\r\n"


def plain_id(value: Column) -> Column:
    """An id as it is compared."""
    return F.lower(F.btrim(value, F.lit(_WHITE)))


def erasure_list(ids: DataFrame, column: str = "dmpId") -> DataFrame:
    """(erased): the distinct ids to erase. NULL and blank ones erase nothing."""
    return ids.select(plain_id(F.col(column)).alias("erased")).where("erased != ''").distinct()


def without_users(table: DataFrame, erased: DataFrame, column: str = "dmpId") -> DataFrame:
    """Rows whose id is not on the list, exactly as they are; rows without an id stay."""
    return table.join(broadcast_if_small(erased, 1_000_000), plain_id(F.col(f"`{column}`")) == F.col("erased"), "left_anti")


def lines_without_users(lines: DataFrame, erased: DataFrame, column: str = "line") -> DataFrame:
    """Raw lines that hold none of the ids between two double quotes."""
    parts = F.split(F.col(column), '"')
    quoted = F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 2, F.lit(0))), plain_id)
    hit = (
        lines.where(F.col(column).isNotNull())
        .select(F.col(column).alias("_line"), F.explode(F.array_distinct(quoted)).alias("_id"))
        .join(broadcast_if_small(erased, 1_000_000), F.col("_id") == F.col("erased"), "left_semi")
        .select("_line").distinct()
    )
    return lines.join(hit, F.col(column) == F.col("_line"), "left_anti")
