"""Token ids in Arrow stream files of equal-length sequences."""

from __future__ import annotations

import os
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fiscal_lake.llm.shared import new_folder, stored

#: Sequences in each record batch of a file.
BATCH = 256
#: Distinct words whose ids a process keeps; beyond them, words are encoded each time.
KNOWN_WORDS = 600_000


def _opened(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}")


class SequenceWriter:
    """Packs ids one after another into sequences of equal length; the last one is filled up with 0.

    A file is an Arrow stream of record batches with two fixed-size-list columns: ``ids`` and
    ``mask``, which is false where a sequence is filled up.
    """

    def __init__(self, sink: pa.NativeFile, length: int, kind: np.dtype):
        self.length, self.kind, self.total = length, kind, 0
        self.schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(kind), length), "mask": pa.list_(pa.bool_(), length)})
        self.stream = pa.ipc.new_stream(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.total += len(ids)
        if self.n_waiting >= BATCH * self.length:
            ids = np.concatenate(self.waiting)
            whole = len(ids) - len(ids) % (BATCH * self.length)
            for start in range(0, whole, BATCH * self.length):
                self._write(ids[start : start + BATCH * self.length])
            self.waiting, self.n_waiting = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray) -> None:
        filled = np.zeros(-(-len(ids) // self.length) * self.length, self.kind)
        filled[: len(ids)] = ids
        columns = [filled, np.arange(len(filled)) < len(ids)]
        self.stream.write_batch(pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in columns], schema=self.schema))

    def close(self) -> None:
        if self.n_waiting:
            self._write(np.concatenate(self.waiting))
        self.stream.close()


class SequenceFile:
    """Random access to a file of sequences, without copying them where the file can be mapped."""

    def __init__(self, folder: str, name: str):
        files, path = _opened(folder)
        local = isinstance(files, pyarrow.fs.LocalFileSystem)
        source = pa.memory_map(f"{path}/{name}") if local else files.open_input_stream(f"{path}/{name}")
        self.batches = list(pa.ipc.open_stream(source))
        self.length = self.batches[0].schema.field("ids").type.list_size if self.batches else 1

    def sequence(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask of sequence ``i``."""
        batch, row = self.batches[i // BATCH], i % BATCH
        return self._flat(i // BATCH)[row * self.length : (row + 1) * self.length], batch["mask"][row].values

    def _flat(self, batch: int) -> np.ndarray:
        return self.batches[batch]["ids"].values.to_numpy(zero_copy_only=True)

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from ``start`` on, across sequences."""
        size, parts = BATCH * self.length, []
        while count:
            part = self._flat(start // size)[start % size : start % size + count]
            parts.append(part)
            start, count = start + len(part), count - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, np.uint16)])


class KnownWords(dict):
    """The ids of each word, as bytes of integers of type ``kind``; a new word is encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer, kind: np.dtype):
        self.tokenizer, self.kind = tokenizer, kind

    def __missing__(self, word: str) -> bytes:
        ids = array(self.kind.char, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) < KNOWN_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, which are those of its words in a row.

        Right for tokenizers that drop white space and never join pieces across it.
        """
        return np.frombuffer(b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))), self.kind)


@lru_cache(maxsize=1)
def known_words(definition: str, kind: np.dtype) -> KnownWords:
    """The words of a tokenizer that this process has met; Spark's workers keep them from task to task."""
    return KnownWords(Tokenizer.from_str(definition), kind)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, length: int = 2048, split_words: bool = False) -> DataFrame:
    """Encode every text and write all ids, in ascending doc_id order, to files in ``folder``.

    ``tokenizer_file`` is a file of the tokenizers library, read once by the driver. ``end_id`` follows
    each document. Returns the index (file, doc_id, offset, n_tokens, start): where each document's ids
    lie in its file, and how many ids of all documents come before it. ``split_words`` encodes word by
    word, see :class:`KnownWords`. Null texts are empty, null doc_ids come first, repeated rows are
    written again, further columns are ignored, and an empty table makes no files.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        text = file.read()
    definition = docs.sparkSession.sparkContext.broadcast(text)
    kind = np.dtype(np.uint16 if max(Tokenizer.from_str(text).get_vocab_size(), end_id + 1) <= 1 << 16 else np.uint32)

    def whole_texts(definition: str) -> Callable[[str], np.ndarray]:
        tokenizer = Tokenizer.from_str(definition)
        return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, kind)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = known_words(definition.value, kind).encode if split_words else whole_texts(definition.value)
        files, path = _opened(folder)
        files.create_dir(path, recursive=True)
        name = f"part-{TaskContext.get().partitionId():010d}.arrow"  # ten digits hold any number, so names sort like numbers
        # A retried or doubled task writes a file of its own; each has the same content.
        own = f"{path}/.{name}-{uuid.uuid4().hex}"
        writer = None
        sink = None
        for batch in batches:
            if writer is None and len(batch):
                sink = files.open_output_stream(own)
                writer = SequenceWriter(sink, length, kind)
            offsets, counts = [], []
            for text in batch["text"]:
                ids = np.append(encode(text.as_py() or ""), kind.type(end_id))
                offsets.append(writer.total)
                counts.append(len(ids))
                writer.add(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(batch), pa.string()), batch["doc_id"], pa.array(offsets, pa.int64()), pa.array(counts, pa.int64())],
                ["file", "doc_id", "offset", "n_tokens"],
            )
        if writer:
            writer.close()
            sink.close()
            files.move(own, f"{path}/{name}")

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    index = stored(ordered.mapInArrow(write, "file string, doc_id long, offset long, n_tokens long"), "token-index")
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("total")).select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    return index.join(files, "file").select("file", "doc_id", "offset", "n_tokens", (F.col("before") + F.col("offset")).alias("start"))


def read_token_digests(index: DataFrame, folder: str) -> DataFrame:
    """Add ids_crc32 to an index: the CRC-32 of each document's ids, read from the files as 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            sums = []
            for own, offset, count in zip(*(batch[x].to_pylist() for x in ("file", "offset", "n_tokens")), strict=True):
                if own != name:
                    name, file = own, SequenceFile(folder, own)
                sums.append(zlib.crc32(file.ids(offset, count).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return index.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_digests(docs: DataFrame, tokenizer_file: str, end_id: int, split_words: bool = False) -> DataFrame:
    """Write token files to a new shared folder, read them back, and return one row per document."""
    folder = new_folder(docs.sparkSession, "tokens")
    return read_token_digests(write_token_files(docs, folder, tokenizer_file, end_id, split_words=split_words), folder)
