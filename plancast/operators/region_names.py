"""One spelling per region.

Region names that differ only in case, spacing or Unicode form are spellings of
one region.  The spelling of most rows is its main one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.functions.columns import canonical_region


def stray_spellings(*tables: DataFrame) -> DataFrame:
    """Every ``region`` value of the tables that is not its region's main spelling,
    with its ``rows`` and the ``main`` spelling.

    Rows are counted per exact value first, so names are brought to their
    canonical form once each.  Of spellings with equally many rows the smallest
    in code-point order is the main one.
    """
    values = None
    for table in tables:
        part = table.select("region").where(F.col("region").isNotNull())
        values = part if values is None else values.unionByName(part)
    counted = values.groupBy("region").agg(F.count(F.lit(1)).alias("rows")).withColumn("canonical", canonical_region("region"))
    main = F.min(F.struct((-F.col("rows")).alias("n"), "region"))["region"]
    return (
        counted.join(counted.groupBy("canonical").agg(main.alias("main")), "canonical")
        .where(F.col("region") != F.col("main")).select("region", "main", "rows")
    )


def conformed(table: DataFrame, strays: DataFrame) -> DataFrame:
    """``table`` with every stray region replaced by its main spelling; rows and other columns stay."""
    renamed = table.join(strays.select("region", "main"), "region", "left")
    return renamed.withColumn("region", F.coalesce("main", "region")).select(*table.columns)
