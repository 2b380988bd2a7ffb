"""Session settings a query needs only while it is being started."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def query_conf(spark: SparkSession, settings: dict[str, str | None]):
    """Apply settings, then restore the previous values.

    A streaming query copies the session configuration when it starts, so
    values set here stay with the query and do not leak to other work.
    """
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        if v is not None:
            spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def stream_settings(state_partitions: int | None = None, no_data_batches: bool = False) -> dict[str, str | None]:
    """Settings shared by the stateful queries of this package.

    * Late rows are judged against the watermark of the current batch
      (the largest event time of all earlier batches minus the delay),
      not the one before it.
    * Unless ``no_data_batches`` is set, no empty batches are run just to
      advance the watermark, so every batch id corresponds to input that
      arrived. Append mode needs them to emit windows the last watermark
      closed.
    * ``state_partitions`` fixes the number of state store partitions; it is
      kept in the checkpoint, so size it for the largest expected load.
    """
    settings: dict[str, str | None] = {
        "spark.sql.streaming.statefulOperator.allowMultiple": "false",
        "spark.sql.streaming.noDataMicroBatches.enabled": str(no_data_batches).lower(),
    }
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    return settings
