"""Size partitions by row count.

Spark splits input by bytes on disk. A chart point takes less than one byte on disk but about a
hundred during a sort, so a normal-sized split can far exceed a task's memory.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1_000_000


def estimate_task_count(*tables: DataFrame) -> int:
    """Estimate the tasks needed for the tables' combined rows. Triggers a count of each table."""
    return math.ceil(sum(table.count() for table in tables) / ROWS_PER_TASK)


def spread(
    rows: DataFrame, keys: Sequence[str], n_tasks: int | None = None
) -> DataFrame:
    """Repartition by `keys` into `n_tasks` partitions, with at least one per core.

    `n_tasks` defaults to an estimate from the row count. A window over the same keys then sorts
    once, after this shuffle, and never sorts a whole input split.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(estimate_task_count(rows) if n_tasks is None else n_tasks, n_cores), *keys
    )
