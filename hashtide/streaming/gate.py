"""Let a query read published batches one at a time.

A file stream counts files, so a batch published as several files can be split
over micro-batches, and the watermark then moves in its midst. Here a batch
folder is held back until the query has finished the one before it, and moves by
one rename, so a micro-batch holds one whole batch, however many files it has.
The query's input folder never holds more than that batch, so looking for new
files costs the same after years as on the first day.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from hashtide.streaming.sinks import batch_folder


class BatchGate:
    """Moves batch folders from ``held`` to ``feed``, which the query reads, and on to ``topic`` once it is done with them.

    All lie on one file system that renames folders in one step. The query must
    run without a limit on files and with a trigger that keeps it running.
    After a stop at any point, the query takes up the batch that it had not
    finished as one micro-batch when it starts again.
    """

    def __init__(self, spark: SparkSession, held: str, topic: str):
        self.path = spark._jvm.org.apache.hadoop.fs.Path
        self.held, self.feed, self.topic = held, f"{held.rstrip('/')}/feed", topic
        self.fs = self.path(held).getFileSystem(spark._jsc.hadoopConfiguration())
        for folder in (self.feed, self.topic):
            self.fs.mkdirs(self.path(folder))

    def waiting(self) -> list[int]:
        """Numbers of the batches held back, in order. One that its writer publishes again after a failure is passed over."""
        return sorted(self._batches(self.held) - self._batches(self.feed) - self._batches(self.topic))

    def _batches(self, folder: str) -> set[int]:
        names = [status.getPath().getName() for status in self.fs.listStatus(self.path(folder))]
        return {int(name.removeprefix("batch=")) for name in names if name.startswith("batch=")}

    def _move(self, number: int, source: str, target: str) -> None:
        if not self.fs.rename(self.path(batch_folder(source, number)), self.path(batch_folder(target, number))):
            raise OSError(f"could not move batch {number} from {source} to {target}")

    def _finish(self, query: StreamingQuery) -> None:
        query.processAllAvailable()
        for number in self._batches(self.feed):
            self._move(number, self.feed, self.topic)

    def let_in(self, query: StreamingQuery, batches: list[int] | None = None) -> int:
        """Hand ``query`` the waiting batches (or those given), each once the one before is done; returns how many."""
        self._finish(query)
        batches = self.waiting() if batches is None else batches
        for number in batches:
            self._move(number, self.held, self.feed)
            self._finish(query)
        return len(batches)
