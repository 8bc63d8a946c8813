"""Helpers shared by the text operators: reading tables and walking texts inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonframe.session import work_dir

#: One character of the white space that separates words.
SPACE = r"[\x20\x09-\x0D]"
#: A word: a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``location``."""
    return spark.read.parquet(f"{location}/{name}.parquet")


def id_and_bytes(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` (long) and ``text`` as UTF-8 bytes, whatever else ``docs`` holds."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once under the cluster's shared folder and read from there.

    For results that several later steps use: they cost one computation, and losing an executor costs none.
    """
    folder = work_dir(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def apart(table: DataFrame, *keys: str) -> DataFrame:
    """``table`` with its ``keys`` computed anew, so that a join deals out both of its sides.

    After an aggregation Spark would reuse its partitions for the join and could then no longer split a hot
    key's rows among tasks.
    """
    return table.withColumns({key: F.col(key).bitwiseXOR(F.lit(0)) for key in keys})


def portions(batches: Iterable[pa.RecordBatch], size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``size`` bytes of ``text`` each, so that a task's memory
    depends on that size and its longest text, not on how rows were batched."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index("text"))
        start = held = 0
        for i, n in enumerate(pc.binary_length(column).fill_null(0).to_pylist()):
            held += n
            if held >= size:
                yield batch.slice(start, i + 1 - start)
                start, held = i + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)
