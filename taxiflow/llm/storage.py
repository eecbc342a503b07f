"""Intermediate tables, written once to the shared folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxiflow.session import new_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it as a table read from there.

    The work behind ``df`` then runs once, its lineage ends here, and the loss of
    an executor costs later steps no more than their own tasks.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def merged(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the documents.

    Spark takes the output of a Python function for as small as its input, and files for as
    large as they are compressed. It would therefore send large tables whole through the
    driver; these are always sorted and merged.
    """
    return left.join(right.hint("merge"), on, how)


def numbered(docs: DataFrame) -> DataFrame:
    """Store ``docs`` as ``(row, document)``, each row with a number of its own that later reads find again.

    Decisions can then be applied to single rows, also where ids repeat or are null.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered-rows")
