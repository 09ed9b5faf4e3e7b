"""Store token ids as Arrow IPC files of fixed-length sequences for random access during training.

A dataset is a directory of shard files plus a Parquet ``manifest`` that lists them in order.
Documents are packed contiguously, and only a shard's last sequence is padded. Each row is one sequence:

- ``input_ids``: a fixed-size list of unsigned integers, 16-bit if the vocabulary allows;
- ``attention_mask``: a fixed-size list of booleans that is false for padding;
- ``doc_ids`` and ``doc_ends``: the documents that end in this sequence and their exclusive end offsets.

Files are uncompressed and all record batches but the last have the same row count, so sequence i
is a zero-copy view into the memory-mapped file. Executors read and write them through ``pyarrow.fs``.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from offblock.llm.batches import iter_slices
from offblock.llm.frames import sanitize_text
from offblock.llm.segments import (
    ID_TYPE,
    TextEncoder,
    build_ids_array,
    ids_type,
    load_tokenizer,
)
from offblock.session import ship_package
from offblock.sources.files import SharedPath

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 128

_SHARDS_SCHEMA = (
    "shard int, file string, n_documents long, n_tokens long, n_sequences long"
)
_SEGMENTS_PER_CALL = 256

# (document ids, exclusive end offset of each document in the token ids, concatenated token ids)
_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize documents into a new dataset, appending ``end_id`` to each, and return the manifest.

    Documents are sorted by ``doc_id`` ascending, nulls first, with ties broken by a hash of the
    text. Duplicate rows are preserved. A null or empty text is encoded as ``end_id`` alone.

    Each task attempt writes a uniquely named file, and the manifest lists only the attempts that
    Spark accepted, so a lost executor leaves at worst an orphaned file.
    """
    spark = docs.sparkSession
    ship_package(spark)
    output_dir = SharedPath(spark, output_dir).uri()
    encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_file, _LibraryEncoder))
    max_token_id = max(
        end_id, *load_tokenizer(encoder.value.definition).get_vocab().values()
    )
    token_dtype = np.uint16 if max_token_id < 2**16 else np.uint32

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_EncodedBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                ids, offsets = encoder.value.encode(batch["text"][chunk])
                ends = offsets[1:] + np.arange(1, len(offsets))
                yield batch["doc_id"][chunk], ends, np.insert(
                    ids.astype(token_dtype), offsets[1:], end_id
                )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_shard(
            output_dir, _iter_sequence_batches(encode_batches(batches), sequence_length)
        )

    sort_keys = [col("doc_id"), xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    shards = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_shard, _SHARDS_SCHEMA)
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards.withColumn("start", start_offset).write.parquet(f"{output_dir}/manifest")
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read the manifest: one row per shard with its ``file``, counts and global ``start`` token offset."""
    return spark.read.schema(f"{_SHARDS_SCHEMA}, start long").parquet(
        f"{dataset_dir}/manifest"
    )


def read_documents(
    spark: SparkSession, dataset_dir: str, packed: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``, including the end token.

    If ``packed``, ``ids`` is a binary column of little-endian uint32 values instead of an array.
    """
    ship_package(spark)
    dataset_dir = SharedPath(spark, dataset_dir).uri()
    manifest = read_manifest(spark, dataset_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            start_offset = shard["start"]
            with TokenFile(f"{dataset_dir}/{shard['file']}") as token_file:
                for doc_ids, ends, ids in token_file.documents():
                    offsets = np.append(0, ends)
                    ids_array = build_ids_array(ids, offsets, packed)
                    columns = [
                        doc_ids,
                        start_offset + offsets[:-1],
                        np.diff(offsets),
                        ids_array,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )
                    start_offset += len(ids)

    num_partitions = (manifest.agg(F.max("shard")).first()[0] or 0) + 1
    output_schema = f"doc_id long, start long, n_tokens long, ids {ids_type(packed)}"
    return manifest.repartitionById(num_partitions, "shard").mapInArrow(
        read_shards, output_schema
    )


class TokenFile:
    """Random-access reader of a shard's ``(ids, mask)`` pairs. Local files are memory-mapped (zero-copy)."""

    def __init__(self, uri: str):
        fs, path = _resolve_uri(uri)
        is_local = isinstance(fs, LocalFileSystem)
        self._source = pa.memory_map(path) if is_local else fs.open_input_file(path)
        self._reader = pa.ipc.open_file(self._source)
        last_index = self._reader.num_record_batches - 1
        self._batch_rows = self._reader.get_batch(0).num_rows
        self._rows = (
            last_index * self._batch_rows + self._reader.get_batch(last_index).num_rows
        )

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *exc_info) -> None:
        self._source.close()

    def __len__(self) -> int:
        return self._rows

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        batch_index, row = divmod(range(self._rows)[index], self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterator[_EncodedBatch]:
        """Yield the documents that end in each record batch, reassembling those that span batches."""
        pending_chunks: list[np.ndarray] = []
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            ids = batch["input_ids"].flatten().to_numpy()
            row_indices = batch["doc_ends"].value_parent_indices().to_numpy()
            ends = (
                row_indices * batch["input_ids"].type.list_size
                + batch["doc_ends"].flatten().to_numpy()
            )
            if len(ends):
                doc_tokens = np.concatenate([*pending_chunks, ids[: ends[-1]]])
                yield batch["doc_ids"].flatten(), ends + len(doc_tokens) - ends[
                    -1
                ], doc_tokens
                pending_chunks, ids = [], ids[ends[-1] :]
            pending_chunks.append(ids)


class _LibraryEncoder:
    """Encodes text segments with the tokenizers library."""

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)

    def __call__(self, segments: Sequence[str]) -> list[bytes]:
        encoded = []
        for offset in range(0, len(segments), _SEGMENTS_PER_CALL):
            chunk = segments[offset : offset + _SEGMENTS_PER_CALL]
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            id_bytes = np.array(encoding.ids, ID_TYPE).tobytes()
            byte_offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(chunk) + 1))
                * ID_TYPE.itemsize
            )
            encoded += [
                id_bytes[start:stop] for start, stop in pairwise(byte_offsets.tolist())
            ]
        return encoded


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI, which is not percent-encoded, to a filesystem and path."""
    scheme, separator, rest = uri.partition(":/")
    if not separator:
        return LocalFileSystem(), uri
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(rest, safe='/:@')}"
    )


def _write_shard(
    output_dir: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's sequences to a shard file and yield its manifest row. Skip empty partitions."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard_id = TaskContext.get().partitionId()
    file_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.arrow"
    fs, path = _resolve_uri(output_dir)
    fs.create_dir(path)
    n_documents = n_tokens = n_sequences = 0
    with fs.open_output_stream(f"{path}/{file_name}") as sink, pa.ipc.new_file(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            n_documents += len(batch["doc_ids"].flatten())
            n_tokens += batch["attention_mask"].flatten().true_count
            n_sequences += batch.num_rows
    counts = {
        "n_documents": [n_documents],
        "n_tokens": [n_tokens],
        "n_sequences": [n_sequences],
    }
    yield pa.record_batch(
        {"shard": pa.array([shard_id], pa.int32()), "file": [file_name], **counts}
    )


def _iter_sequence_batches(
    encoded_batches: Iterable[_EncodedBatch], seq_len: int
) -> Iterator[pa.RecordBatch]:
    tokens_per_batch = seq_len * SEQUENCES_PER_BATCH
    doc_ids = pa.array([], pa.int64())
    ends = np.empty(0, np.int64)
    ids = np.empty(0, np.uint16)
    for new_doc_ids, new_ends, new_ids in encoded_batches:
        doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
        ends = np.append(ends, new_ends + len(ids))
        ids = np.append(ids, new_ids)
        while len(ids) >= tokens_per_batch:
            n_complete = np.searchsorted(ends, tokens_per_batch, "right")
            yield _build_sequence_batch(
                doc_ids[:n_complete], ends[:n_complete], ids[:tokens_per_batch], seq_len
            )
            doc_ids = doc_ids[n_complete:]
            ends = ends[n_complete:] - tokens_per_batch
            ids = ids[tokens_per_batch:]
    if len(ids):
        yield _build_sequence_batch(doc_ids, ends, ids, seq_len)


def _build_sequence_batch(
    doc_ids: pa.Array, ends: np.ndarray, ids: np.ndarray, seq_len: int
) -> pa.RecordBatch:
    padded = np.pad(ids, (0, -len(ids) % seq_len))
    list_offsets = np.searchsorted(
        ends, np.arange(0, len(padded) + 1, seq_len), "right"
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded)) < len(ids), seq_len
            ),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
            "doc_ends": pa.ListArray.from_arrays(
                list_offsets, ((ends - 1) % seq_len + 1).astype(np.int32)
            ),
        }
    )
