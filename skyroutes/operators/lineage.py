"""Cutting the lineage of iterative jobs.

Every round of an iterative graph algorithm adds joins and aggregations to
the plan. ``materialize`` writes the round's state with ``checkpoint()`` to
the session's checkpoint folder, which on a cluster must be shared storage
(``spark.checkpoint.dir``); the plan then restarts from those files, and a
lost executor costs one round, not the whole history.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skyroutes.streaming.state import SHUFFLE_PARTITIONS, state_partitions

#: Rows that one task takes from a shuffle whose size is known beforehand.
ROWS_PER_TASK = 2_000_000


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, configuring it from the session if needed.

    The folder comes from the SparkContext or from ``spark.checkpoint.dir``.
    Only a ``local[...]`` session without either gets a fresh folder on this
    machine, which is then the whole cluster; any other session without a
    shared folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyroutes-checkpoints-"))
    else:
        raise RuntimeError("iterative operators need a shared checkpoint folder: set spark.checkpoint.dir")
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` eagerly and return the frame that reads it back."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition a small frame over the whole cluster before it fans out.

    Adaptive execution sizes partitions by the bytes it has seen, so a small
    input to an ``explode`` or a many-to-many join lands in one or two tasks
    even when its output is hundreds of times larger. Repartitioning to the
    session's number of shuffle partitions by the keys the next join or window uses
    spreads the fan-out, and that partitioning is reused, so it adds no later shuffle.
    """
    return df.repartition(int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)), *cols)


@contextmanager
def tasks_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within this context, deal shuffles of ``rows`` rows out to more tasks if the session's number is too small.

    It holds for what runs inside, such as ``materialize``, not for frames that are run later.
    """
    with state_partitions(spark, max(int(spark.conf.get(SHUFFLE_PARTITIONS)), -(-rows // ROWS_PER_TASK))):
        yield
