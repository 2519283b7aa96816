"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mailsift.config import new_run_folder


# For tables whose rows are large arrays: a reader holds a row group in memory.
SMALL_ROW_GROUPS = {"parquet.block.size": 1 << 24, "parquet.page.size.row.check.min": 4}


def stored(df: DataFrame, name: str, **options: int | str) -> DataFrame:
    """``df`` written as Parquet in a fresh folder of the shared storage and read back.

    Cuts the lineage: a lost executor costs a reread of files, not a
    recomputation, and several readers share one computation.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
