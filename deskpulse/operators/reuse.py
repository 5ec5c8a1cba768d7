"""Computing a frame once when a plan needs it several times.

A plan that refers to the same derived frame twice (a total next to the
rows it totals, a median next to the rows it splits) would otherwise run
that frame's whole lineage twice, down to the raw files.  ``materialize``
runs it once and writes it with a reliable checkpoint into the session's
checkpoint folder (``spark.checkpoint.dir``, shared storage on a cluster),
which also cuts the lineage, so a lost executor never forces a
recomputation from the raw exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.storagelevel import StorageLevel


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once, stored as a checkpoint, with its lineage cut.

    Without a checkpoint folder configured the frame is cached instead
    (memory, then local disk), which still computes it only once.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    return cached
