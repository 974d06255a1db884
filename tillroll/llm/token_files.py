"""Token ids in compressed files: range asymmetric numeral system (rANS) blocks.

One static frequency table serves all blocks.  A block holds the ids of whole
documents, dealt to interleaved lanes that numpy codes together.  Checkpoints inside
a block hold the lanes' states, so that its parts can be decoded in parallel; each
block has a checksum.  The blocks are rows of Parquet files in ascending document
order, written by Spark.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tokens import encoded_batches, tokenizer_path
from tillroll.session import new_work_dir

SCALE_BITS = 22
LOWEST = 1 << 31  # a state lies in [LOWEST, LOWEST << 32)
LANES = 1024
BLOCK_TOKENS = 1 << 19
CHECKPOINT_STEPS = 256  # rows of LANES tokens between checkpoints


def scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies that sum to 2**SCALE_BITS, at least 1 for every id that occurs."""
    total, room = int(counts.sum()), (1 << SCALE_BITS) - int((counts > 0).sum())
    freq = (counts > 0) + (counts.astype(np.float64) / max(1, total) * room).astype(np.int64)
    freq[np.argmax(counts)] += (1 << SCALE_BITS) - int(freq.sum())
    return freq


class Coder:
    """Encodes and decodes id arrays by one frequency table."""

    def __init__(self, freq: np.ndarray) -> None:
        self.freq = freq.astype(np.uint64)
        self.first = np.concatenate([[0], np.cumsum(freq)]).astype(np.uint64)
        self.symbols = np.repeat(np.arange(len(freq), dtype=np.uint32), freq)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """``(words, checkpoints)``; every checkpoint is a count of words and LANES states."""
        steps = -(-len(ids) // LANES)
        state = np.full(LANES, LOWEST, np.uint64)
        words, marks, written = [], [], 0
        limit = np.uint64(63 - SCALE_BITS)
        for step in range(steps - 1, -1, -1):  # the decoder runs the other way
            part = ids[step * LANES:(step + 1) * LANES]
            f, lanes = self.freq[part], state[:len(part)]
            full = (lanes >> limit) >= f
            out = (lanes[full] & np.uint64(0xFFFFFFFF)).astype("<u4")[::-1]
            words.append(out)
            written += len(out)
            lanes = np.where(full, lanes >> np.uint64(32), lanes)
            high, low = np.divmod(lanes, f)
            state[:len(part)] = (high << np.uint64(SCALE_BITS)) + low + self.first[part]
            if step % CHECKPOINT_STEPS == 0:
                marks.append(np.concatenate([[np.uint64(written)], state]))
        stream = np.concatenate(words)[::-1] if words else np.zeros(0, "<u4")
        return stream.astype("<u4").tobytes(), np.array(marks[::-1], "<u8").tobytes()

    def decode(self, words: bytes, checkpoints: bytes, n: int) -> np.ndarray:
        """The ids again; each checkpoint's part is decoded on its own."""
        marks = np.frombuffer(checkpoints, "<u8").reshape(-1, LANES + 1)
        stream, size = np.frombuffer(words, "<u4"), CHECKPOINT_STEPS * LANES
        parts = [self.decode_part(stream[len(stream) - int(m[0]):], m[1:], min(size, n - i * size)) for i, m in enumerate(marks)]
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)

    def decode_part(self, stream: np.ndarray, states: np.ndarray, n: int) -> np.ndarray:
        state, ids, at = states.astype(np.uint64), np.empty(n, np.uint32), 0
        for start in range(0, n, LANES):
            lanes = state[:min(LANES, n - start)]
            slot = lanes & np.uint64((1 << SCALE_BITS) - 1)
            found = self.symbols[slot]
            ids[start:start + len(lanes)] = found
            lanes = self.freq[found] * (lanes >> np.uint64(SCALE_BITS)) + slot - self.first[found]
            empty = lanes < LOWEST
            k = int(empty.sum())
            lanes[empty] = (lanes[empty] << np.uint64(32)) | stream[at:at + k]
            at += k
            state[:len(lanes)] = lanes
        return ids


def store_ids(documents: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The documents' ids, each followed by the end id, stored as ``(doc_id, ids)``."""
    path = tokenizer_path(tokenizer)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in encoded_batches(batches, path, "text"):
            # Ids below 65,536 in two bytes, others in four.
            ids = [b"\2" + t.astype("<u2").tobytes() if t.max() < 65_536 else b"\4" + t.tobytes() for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(batch.schema.get_field_index("doc_id")), pa.array(ids, pa.binary())],
                                             names=["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    documents.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, ids binary").write.option("compression", "zstd").parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def _ids(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, "<u2" if stored[0] == 2 else "<u4", offset=1)


def frequencies(stored: DataFrame) -> np.ndarray:
    """The frequency table of all stored ids; one row for each id reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0).to_pylist():
                part = np.bincount(_ids(ids))
                total = np.pad(total, (0, max(0, len(part) - len(total))))
                total[:len(part)] += part
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    rows = stored.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(max(rows["id"].to_pylist(), default=0) + 1, np.int64)
    counts[rows["id"].to_numpy()] = rows["n"].to_numpy()
    return scaled(counts)


def write_token_files(documents: DataFrame, folder: str, tokenizer: str | None = None) -> None:
    """Write the ids of all documents under ``folder``: ``blocks``, in ascending order of
    doc_id from file to file, and ``frequencies``.

    Missing texts are the end id alone; rows without an id come first, repeated ids
    stand side by side.  A document is never split, so a very long one makes a long block.
    """
    spark = documents.sparkSession
    stored = store_ids(documents, new_work_dir(spark, "ids"), tokenizer)
    freq = frequencies(stored)
    spark.createDataFrame(pa.table({"frequency": freq})).coalesce(1).write.parquet(f"{folder}/frequencies")
    kind = stored.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, docs, texts, size, number = Coder(freq), [], [], 0, 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(texts).astype("<u4")
            words, checkpoints = coder.encode(ids)
            row = {"block": number, "n_tokens": len(ids), "crc32": zlib.crc32(ids), "doc_ids": docs, "lengths": [len(t) for t in texts],
                   "words": words, "checkpoints": checkpoints}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([("block", pa.int64()), ("n_tokens", pa.int64()), ("crc32", pa.int64()), ("doc_ids", pa.list_(
                batch.schema.field(0).type)), ("lengths", pa.list_(pa.int64())), ("words", pa.binary()), ("checkpoints", pa.binary())])
            for doc, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                docs.append(doc)
                texts.append(_ids(ids))
                size += len(texts[-1])
                if size >= BLOCK_TOKENS:
                    yield block()
                    docs, texts, size, number = [], [], 0, number + 1
        if docs:
            yield block()

    shape = f"block bigint, n_tokens bigint, crc32 bigint, doc_ids array<{kind}>, lengths array<bigint>, words binary, checkpoints binary"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The file number is stored with each block: it orders the blocks for readers.
    ordered = stored.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(encode, shape).withColumn("part", F.spark_partition_id())
     .write.option("compression", "none").parquet(f"{folder}/blocks"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, decoded from the files.

    ``start`` counts the ids of all documents before it.  A block whose ids do not
    have its checksum is an error.
    """
    freq = np.array([r[0] for r in spark.read.parquet(f"{folder}/frequencies").collect()], np.int64)
    blocks = spark.read.parquet(f"{folder}/blocks")
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    sizes = blocks.select("part", "block", "n_tokens")
    # One row for each file orders the files; blocks are ordered within their file.
    files = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    files = files.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("n_tokens")
    starts = sizes.withColumn("inside", inside).join(files, "part").select("part", "block", (F.col("earlier") + F.col("inside")).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(freq)
        for batch in batches:
            for row in batch.to_pylist():
                ids = coder.decode(row["words"], row["checkpoints"], row["n_tokens"]).astype("<u4")
                if zlib.crc32(ids) != row["crc32"]:
                    raise ValueError(f"damaged block {row['block']} of file {row['part']}")
                ends = np.cumsum(row["lengths"])
                sums = [zlib.crc32(ids[e - n:e]) for e, n in zip(ends, row["lengths"])]
                doc_ids = pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type)
                yield pa.RecordBatch.from_arrays([pa.array([row["part"]] * len(sums), pa.int32()), pa.array([row["block"]] * len(sums), pa.int64()),
                                                  doc_ids, pa.array(ends - row["lengths"]), pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64())],
                                                 names=["part", "block", "doc_id", "inside", "n_tokens", "ids_crc32"])

    found = blocks.mapInArrow(decode, f"part int, block bigint, doc_id {kind}, inside bigint, n_tokens bigint, ids_crc32 bigint")
    return found.join(starts, ["part", "block"]).select("doc_id", (F.col("start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
