"""A restart-safe table for ``foreachBatch`` sinks.

Each micro-batch writes its partial result to its own folder,
``<table>/batch=<id>``, in overwrite mode.  Spark replays a batch with the
same id and the same input after a failure, so a replay rewrites the same
folder and never adds rows twice.  Readers merge the partials per key with
an associative rule (sums, maxima, latest-by-time), and the merged rows are
written as the target table, one row per key.  The streaming checkpoint lives inside the table folder, so
the progress record and the data it describes cannot drift apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..session import file_system, listed_files


def stream_files(spark: SparkSession, schema: T.StructType, path: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream; a single file is watched in its folder."""
    # Restored files keep old times; none may age out of the stream.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    hpath, fs = file_system(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        folder = path.rstrip("/").rsplit("/", 1)[0]
        return reader.option("pathGlobFilter", hpath.getName()).parquet(folder)
    return reader.parquet(path)


def current_table(spark: SparkSession, source: str, table: str) -> str:
    """Folder of the table that streams from ``source``, under ``table``.

    A stream reads each file once, by name.  The files seen are noted with their length and
    modification time; when one of them has changed or gone, the table starts anew in another
    folder, so a replaced delivery counts.
    """
    files = listed_files(spark, source)
    # Every change writes a new list beside the old ones, so a job that dies meanwhile loses none.
    lists = f"{table.rstrip('/')}/files"
    done = [int(path.split("/")[-2]) for path in listed_files(spark, lists) if path.endswith("/_SUCCESS")]
    latest, number, noted = max(done, default=0), 0, {}
    if done:
        rows = spark.read.parquet(f"{lists}/{latest}").collect()
        number = max((r.number for r in rows), default=0)
        noted = {r.path: (r.length, r.modified) for r in rows}
    if any(files.get(path) != stamp for path, stamp in noted.items()):
        number += 1
    if files != noted:
        spark.createDataFrame([(number, p, *stamp) for p, stamp in files.items()],
                              "number int, path string, length long, modified long"
                              ).coalesce(1).write.mode("overwrite").parquet(f"{lists}/{latest + 1}")
    return f"{table.rstrip('/')}/version={number}"


def checkpoint_location(table: str) -> str:
    return f"{table.rstrip('/')}/_checkpoint"


def write_partial(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one batch's partial result; a replay of the batch overwrites it."""
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch={batch_id}")


def read_partials(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All partials written so far, with their ``batch`` number."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    if not count_batches(spark, table):
        return spark.createDataFrame([], full)
    return (spark.read.schema(full).option("basePath", table)
            .option("pathGlobFilter", "*.parquet").parquet(f"{table.rstrip('/')}/batch=*"))


def count_batches(spark: SparkSession, table: str) -> int:
    """How many batches have written their partial result."""
    hpath, fs = file_system(spark, f"{table.rstrip('/')}/batch=*")
    return len(fs.globStatus(hpath) or ())


def write_current(merged: DataFrame, table: str) -> DataFrame:
    """Write the merged partials as the target table, ``<table>/current``, with one row per key.

    Returns ``merged``, which reads the partials: unlike the target, those are never replaced while
    someone still reads them.
    """
    merged.write.mode("overwrite").parquet(f"{table.rstrip('/')}/current")
    return merged


def run_to_end(stream: DataFrame, table: str,
               partial: Callable[[DataFrame], DataFrame],
               after: Callable[[], object] | None = None) -> StreamingQuery:
    """Process everything available now into ``table`` and wait for it.

    ``partial`` turns one micro-batch into the rows to store for it; ``after`` is called once they are.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_partial(partial(batch), table, batch_id)
        if after:
            after()

    return run_batches(stream, table, handle)


def run_batches(stream: DataFrame, table: str, handle: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Hand everything available now to ``handle``, batch by batch; progress is kept in ``table``."""
    writer = (stream.writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint_location(table))
              .trigger(availableNow=True))
    query = writer.start()
    query.awaitTermination()
    return query
