"""Replay a table as a stream, one trigger per arrival batch.

The table is staged once as Parquet, one folder per batch (a single parallel write that
keeps the batch number as a column).  A feeder then moves the staged folder of each
batch, in ascending order, to where the Parquet file stream source looks for them, and
waits for the query to process them before moving the next batch.  A batch is moved as a
whole by renaming its folder, however many files it has, so no trigger can see a part of
it and a crash cannot leave one behind.  Nothing is copied: the whole replay reads the
table once to stage it and once in the stream.

On restart the feeder continues after the highest batch already moved, and the query
resumes from its checkpoint: nothing is fed or processed twice.
"""

from __future__ import annotations

import os

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

STAGE_KEY = "replay_batch"
#: Rows of the replayed table for each partition of a stream's state.  Every batch opens and
#: commits all of them, so each should get enough of a batch's rows to be worth it.
STATE_ROWS = 2_500_000


def is_written(folder: str) -> bool:
    """Whether a Spark job has written ``folder`` to its end."""
    fs, path = pafs.FileSystem.from_uri(BatchReplay._uri(os.path.join(folder, "_SUCCESS")))
    return fs.get_file_info(path).type != pafs.FileType.NotFound


class BatchReplay:
    """Stage ``source`` by ``batch_col`` under ``work_dir`` and feed it batch by batch."""

    def __init__(self, source: DataFrame, batch_col: str, work_dir: str):
        self.spark: SparkSession = source.sparkSession
        self.batch_col = batch_col
        self.stage_dir = os.path.join(work_dir, "staged")
        self.landing_dir = os.path.join(work_dir, "landing")
        self.columns = source.columns
        self.schema = source.schema
        self.fs, _ = pafs.FileSystem.from_uri(self._uri(work_dir))
        if not self._exists(os.path.join(self.stage_dir, "_SUCCESS")):
            (source.withColumn(STAGE_KEY, F.col(batch_col))
                   .write.mode("overwrite").partitionBy(STAGE_KEY).parquet(self.stage_dir))
        self.fs.create_dir(self._path(self.landing_dir), recursive=True)

    @staticmethod
    def _uri(path: str) -> str:
        return path if "://" in path else os.path.abspath(path)

    def _path(self, path: str) -> str:
        return pafs.FileSystem.from_uri(self._uri(path))[1]

    def _exists(self, path: str) -> bool:
        return self.fs.get_file_info(self._path(path)).type != pafs.FileType.NotFound

    def batches(self) -> list:
        """Batch numbers staged, ascending (one value per arrival batch)."""
        infos = self.fs.get_file_info(pafs.FileSelector(self._path(self.stage_dir), recursive=False))
        prefix = f"{STAGE_KEY}="
        values = []
        for info in infos:
            name = os.path.basename(info.path)
            if info.type == pafs.FileType.Directory and name.startswith(prefix):
                values.append(int(name[len(prefix):]))
        return sorted(values)

    def last_landed(self):
        """The highest batch already moved into the watched folder (None if none)."""
        infos = self.fs.get_file_info(pafs.FileSelector(self._path(self.landing_dir), recursive=False))
        landed = [int(os.path.basename(i.path).split("-")[1]) for i in infos
                  if os.path.basename(i.path).startswith("batch-")]
        return max(landed) if landed else None

    def land(self, batch) -> None:
        """Move one staged batch into the watched folder, all at once."""
        self.fs.move(self._path(os.path.join(self.stage_dir, f"{STAGE_KEY}={batch}")),
                     self._path(os.path.join(self.landing_dir, f"batch-{batch}")))

    def stream(self, state_partitions: int | None = None) -> DataFrame:
        """The watched folder as a streaming DataFrame with the source's columns.

        The stream is read through a separate session whose shuffle partition count (also
        the number of state-store partitions of stateful steps) is ``state_partitions``,
        by default one for every ``STATE_ROWS`` rows of the table; the caller's session is
        left unchanged, and a restarted query keeps the count its checkpoint recorded.
        State is kept in RocksDB, which spills to disk; a batch saves what it changed, not
        all that is remembered.
        """
        session = self.spark.newSession()
        if state_partitions is None:
            staged = self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(
                self.stage_dir, self.landing_dir)
            state_partitions = staged.count() // STATE_ROWS + 4
        session.conf.set("spark.sql.streaming.stateStore.providerClass",
                         "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        session.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        session.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")
        session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
        return session.readStream.schema(self.schema).parquet(os.path.join(self.landing_dir, "*")).select(*self.columns)

    def run(self, start_query, stop_after=None) -> StreamingQuery:
        """Feed every pending batch through the query returned by ``start_query()``.

        ``stop_after`` stops (after processing) once that batch is done, to interrupt a
        run on purpose; a later ``run`` continues from the checkpoint.
        """
        landed = self.last_landed()
        pending = [b for b in self.batches() if landed is None or b > landed]
        query = start_query()
        try:
            query.processAllAvailable()
            if stop_after is not None and landed is not None and landed >= stop_after:
                return query
            for b in pending:
                self.land(b)
                query.processAllAvailable()
                if stop_after is not None and b >= stop_after:
                    break
            return query
        finally:
            query.stop()
