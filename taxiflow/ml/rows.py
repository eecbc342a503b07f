"""Training rows laid out for fits that read them many times."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from taxiflow.session import cut_lineage

# A small table is one partition; a large one has a partition per core, or more where they would grow too large.
ROWS_PER_PARTITION = 50_000
MOST_ROWS_PER_PARTITION = 1_000_000
# Up to here, growing boosted trees in one task takes less time than a job for each level of each tree.
ROWS_IN_ONE_TASK = 2_000_000


def partitions_for(rows: int, cores: int) -> int:
    return max(1, min(math.ceil(rows / ROWS_PER_PARTITION), max(cores, math.ceil(rows / MOST_ROWS_PER_PARTITION))))


def training_cache(rows: DataFrame) -> DataFrame:
    """Cache ``rows`` evenly in as few partitions as keep the cores busy.

    Boosting reads its rows about a thousand times, once for each level of each tree, so
    that every needless partition costs a thousand tasks.
    """
    rows = cut_lineage(rows)
    partitions = partitions_for(rows.count(), rows.sparkSession.sparkContext.defaultParallelism)
    return (rows.coalesce(1) if partitions == 1 else rows.repartition(partitions)).cache()
