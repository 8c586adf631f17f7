"""Support for iterative (fixpoint) operators on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame

from auditlake.session import checkpoint_root, scratch_path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and drop its lineage.

    Fixpoint loops would otherwise grow a plan with every round.  A reliable
    checkpoint survives the loss of the executor that computed it.  Loops
    checkpoint only each round's new rows; the accumulated state is a union
    of checkpointed pieces, so its lineage stays one level deep.
    """
    checkpoint_root(df.sparkSession)
    df = df.persist()  # computed once: by the count, then copied by the checkpoint
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def stored_frame(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared scratch folder as Parquet, for large frames that are read several times.

    Parquet takes a fraction of a checkpoint's space, and a reader takes only the columns it needs.
    """
    folder = scratch_path(df.sparkSession, "frame")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
