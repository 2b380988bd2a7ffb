"""Build small file streams for tests: one parquet file per micro-batch."""

from __future__ import annotations

import glob
import os

from pyspark.sql import DataFrame


def land(batches: list[DataFrame], folder: str, start: int = 0) -> None:
    """Write each DataFrame as one file in ``folder`` with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, df in enumerate(batches, start=start):
        tmp = f"{folder}/../_w{i}"
        df.coalesce(1).write.mode("overwrite").parquet(tmp)
        (part,) = glob.glob(f"{tmp}/part-*.parquet")
        target = f"{folder}/{i:05d}.parquet"
        os.rename(part, target)
        os.utime(target, (1_000_000 + i * 10, 1_000_000 + i * 10))
