"""Store a corpus as binary files of Simple-8b encoded token ids, ordered by document id.

An output folder contains shards and a Parquet ``manifest`` that lists each shard with its starting
token offset. Shards missing from the manifest are orphans left by failed tasks. The shard layout is
little-endian: encoded words, escaped ids, block offsets, document index and footer.
"""

import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.llm import simple8b, tasks
from tillmart.llm.tokenizer import ENCODE_BATCH_BYTES, Vocabulary, serialize_ids
from tillmart.operators.running import with_running_total
from tillmart.storage import Folder
from tillmart.workspace import materialize, staging_scope

MAGIC = b"S8BIDS01"
# Word, escape, block and document counts, followed by bytes per escape and the magic number.
FOOTER = struct.Struct("<5Q8s")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("end", "<i8"), ("has_id", "?")])
SHARD_SCHEMA = "shard string, task int, n_documents long, n_tokens long, n_bytes long"

# Number of ids encoded or decoded per batch, sized to keep the working arrays in the CPU cache.
_ID_BATCH_SIZE = 2**18


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    *,
    end_id: int,
    shard_tokens: int = 2**26,
) -> DataFrame:
    """Write the token ids of each ``text`` plus ``end_id`` to a new folder; return the manifest.

    Null or empty text produces only ``end_id``. Rows with a null ``doc_id`` sort first; rows with
    duplicate ids are kept and ordered by text. A document never spans shards, so a shard can
    exceed ``shard_tokens``. Empty input produces no shards. Other columns are ignored.
    """
    uri = tasks.create_output_folder(docs.sparkSession, folder)
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    write_partition = partial(_write_shards, uri, vocabulary, end_id, shard_tokens)
    with staging_scope():
        shards = with_running_total(
            materialize(tasks.map_batches(sorted_docs, write_partition, SHARD_SCHEMA)),
            "end",
            F.col("n_tokens"),
            groups=[],
            order="shard",
            block=F.expr("task div 1024"),
        )
        manifest = shards.withColumn("start", F.col("end") - F.col("n_tokens")).drop(
            "end"
        )
        manifest.write.mode("append").parquet(f"{folder}/manifest")
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{SHARD_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (corpus offset), ``n_tokens`` and ``ids`` for each document.

    ``ids`` holds little-endian unsigned 32-bit integers. Each shard is read by a separate task.
    """
    shards = read_manifest(spark, folder).select("shard", "start")
    return tasks.map_batches(
        shards.repartition(max(shards.count(), 1)),
        partial(_read_shards, Folder(spark, folder).uri()),
        "doc_id long, start long, n_tokens long, ids binary",
    )


class ShardReader:
    """Random-access reader for the token ids in an open shard."""

    def __init__(self, file: pa.NativeFile):
        footer = file.read_at(FOOTER.size, max(file.size() - FOOTER.size, 0))
        if len(footer) < FOOTER.size or not footer.endswith(MAGIC):
            raise ValueError("not a complete token shard")
        n_words, n_escapes, n_blocks, n_documents, escape_bytes, _ = FOOTER.unpack(
            footer
        )
        self._file = file
        self._escape_type = np.dtype(f"<u{escape_bytes}")
        self._escapes_at = 8 * n_words
        blocks_offset = self._escapes_at + escape_bytes * n_escapes
        self._blocks = self._read(blocks_offset, np.dtype(("<i8", 3)), 0, n_blocks + 1)
        self.documents = self._read(
            blocks_offset + self._blocks.nbytes, DOCUMENT_DTYPE, 0, n_documents
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        token_offsets = self._blocks[:, 0]
        first = token_offsets.searchsorted(start, "right") - 1
        last = token_offsets.searchsorted(stop)
        blocks = self._blocks[first : last + 1]
        words = self._read(0, np.dtype("<u8"), blocks[0, 1], blocks[-1, 1])
        escapes = self._read(
            self._escapes_at, self._escape_type, blocks[0, 2], blocks[-1, 2]
        )
        ids = simple8b.decode(simple8b.EncodedBlocks(words, escapes, blocks))
        return ids[start - blocks[0, 0] : stop - blocks[0, 0]]

    def _read(
        self, section_offset: int, dtype: np.dtype, start: int, stop: int
    ) -> np.ndarray:
        size = (stop - start) * dtype.itemsize
        offset = section_offset + start * dtype.itemsize
        return np.frombuffer(self._file.read_at(int(size), int(offset)), dtype)


class _ShardWriter:
    """Streams encoded words to the file, buffering only the small trailing sections."""

    def __init__(self, file: pa.NativeFile, id_dtype: np.dtype):
        self._file, self._id_type = file, id_dtype
        self._escapes, self._documents = [], []
        self._blocks = [np.zeros((1, 3), "<i8")]

    @property
    def n_tokens(self) -> int:
        return int(self._blocks[-1][-1, 0])

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        documents = np.empty(len(doc_ids), DOCUMENT_DTYPE)
        documents["doc_id"], documents["has_id"] = (
            doc_ids.fill_null(0),
            doc_ids.is_valid(),
        )
        documents["end"] = self.n_tokens + offsets[1:]
        self._documents.append(documents)
        for start in range(0, len(ids), _ID_BATCH_SIZE):
            encoded = simple8b.encode(
                ids[start : start + _ID_BATCH_SIZE].astype(self._id_type)
            )
            self._file.write(encoded.words.astype("<u8").tobytes())
            self._escapes.append(encoded.escapes)
            self._blocks.append(
                (self._blocks[-1][-1] + encoded.blocks[1:]).astype("<i8")
            )

    def finish(self) -> dict[str, int]:
        for section in chain(self._escapes, self._blocks, self._documents):
            self._file.write(section.tobytes())
        _, n_words, n_escapes = self._blocks[-1][-1]
        n_blocks = sum(map(len, self._blocks)) - 1
        n_documents = sum(map(len, self._documents))
        footer = (
            n_words,
            n_escapes,
            n_blocks,
            n_documents,
            self._id_type.itemsize,
            MAGIC,
        )
        self._file.write(FOOTER.pack(*footer))
        return {
            "n_documents": n_documents,
            "n_tokens": self.n_tokens,
            "n_bytes": self._file.tell(),
        }


def _write_shards(
    uri: str,
    vocabulary: Vocabulary,
    end_id: int,
    shard_tokens: int,
    batches: tasks.Batches,
) -> tasks.Batches:
    encoder = vocabulary.encoder()
    partition_id = TaskContext.get().partitionId()
    id_dtype = np.dtype("<u2" if max(encoder.largest_id, end_id) < 2**16 else "<u4")
    text_batches = tasks.split_text_batches(
        batches, min(ENCODE_BATCH_BYTES, shard_tokens)
    )
    for shard_index, first_batch in enumerate(text_batches):
        # File names are unique per task attempt, so attempts never overwrite each other.
        name = f"ids-{partition_id:07d}-{shard_index:06d}-{uuid.uuid4().hex[:12]}.s8b"
        with tasks.create_file(f"{uri}/{name}") as file:
            writer = _ShardWriter(file, id_dtype)
            for batch in chain([first_batch], text_batches):
                writer.add(batch["doc_id"], *encoder.encode(batch["text"], end_id))
                if writer.n_tokens >= shard_tokens:
                    break
            stats = writer.finish()
        yield pa.RecordBatch.from_pylist(
            [{"shard": name, "task": np.int32(partition_id), **stats}]
        )


def _read_shards(uri: str, shards: tasks.Batches) -> tasks.Batches:
    for row in tasks.iter_rows(shards):
        with tasks.open_file(f"{uri}/{row['shard']}") as file:
            yield from _documents(ShardReader(file), row["start"])


def _documents(reader: ShardReader, shard_start: int) -> Iterator[pa.RecordBatch]:
    offsets = np.concatenate([[0], reader.documents["end"]])
    for batch_slice in tasks.slice_by_size(np.diff(offsets), _ID_BATCH_SIZE):
        documents = reader.documents[batch_slice]
        batch_offsets = offsets[batch_slice.start : batch_slice.stop + 1]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                ),
                "start": shard_start + batch_offsets[:-1],
                "n_tokens": np.diff(batch_offsets),
                "ids": serialize_ids(
                    reader.ids(batch_offsets[0], batch_offsets[-1]),
                    batch_offsets - batch_offsets[0],
                ),
            }
        )
