"""Helpers that several corpus operators use."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscal_lake.session import checkpoint_dir

#: Columns of a documents table.
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A name for a new folder that driver and executors share.

    It lies in the session's ``spark.checkpoint.dir``, or, without that setting, below its warehouse folder.
    """
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to the shared folder and read it back, so that later steps start there."""
    folder = new_folder(frame.sparkSession, purpose)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once.

    The optimizer may otherwise move a column's expression into a function that runs for each element
    of an array.
    """
    return F.transform(F.array(value), use)[0]


def text_hash(text: str = "text") -> Column:
    """A 64-bit hash that tells a null text from an empty one."""
    return F.xxhash64(F.col(text), F.col(text).isNull())


def join_documents(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join two frames on doc_id and text_hash, where null ids equal each other; keeps the keys of ``docs``."""
    found = found.withColumnsRenamed({"doc_id": "found doc_id", "text_hash": "found text_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("found doc_id")) & (F.col("text_hash") == F.col("found text_hash"))
    return docs.join(found, same, how).drop("found doc_id", "found text_hash")


def join_rows(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join whole rows of ``docs``, each as one column ``row``, with what was found for their doc_id and text_hash.

    No column of ``docs`` can so clash with one of ``found``.
    """
    found = found.withColumnsRenamed({"doc_id": "found doc_id", "text_hash": "found text_hash"})
    same = F.col("row.doc_id").eqNullSafe(F.col("found doc_id")) & (text_hash("row.text") == F.col("found text_hash"))
    return docs.select(F.struct(*docs.columns).alias("row")).join(found, same, how).drop("found doc_id", "found text_hash")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose (doc_id, text_hash) is not in ``rejected``."""
    return join_rows(docs, rejected, "left_anti").select("row.*")


def utf8_texts(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of an Arrow string column; null gives no bytes."""
    data, ends = flat_bytes(column)
    data = memoryview(data)
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        yield bytes(data[start:end])


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of an Arrow string column in a row, and where each text starts and ends."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]
