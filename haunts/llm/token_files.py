"""Memory-mappable token files for training, stored as Arrow streams of fixed-length sequences.

A folder contains ``part-NNNNNN.arrows`` shards in the Arrow IPC stream format and a Parquet ``manifest`` that lists
them. Token ids are concatenated in ascending ``doc_id`` order and packed into rows with this schema:

- ``input_ids``: a fixed-size list of 16-bit ids, or of 32-bit ids for a larger vocabulary;
- ``attention_mask``: a fixed-size list of booleans, false for the padding in a shard's last row;
- ``documents``: ``doc_id, offset, n_tokens`` of the documents that start in the row.

Each task writes one shard to a hidden temporary file and then renames it, so a retry replaces the entire shard. The
manifest is written last; a folder without one is incomplete.
"""

import uuid
from collections import deque
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from haunts.llm.arrays import (
    flatten_bytes,
    limit_arrow_batch_bytes,
    unflatten_lists,
    slice_batches,
)
from haunts.llm.corpus import sanitized_text
from haunts.llm.tokenizer import broadcast_encoder
from haunts.sources.files import HadoopFileSystem

SEQUENCE_LENGTH = 2048

_MANIFEST_SCHEMA = "file string, n_sequences bigint, n_tokens bigint"
_DOCUMENT_TYPE = pa.struct(
    {"doc_id": pa.int64(), "offset": pa.int64(), "n_tokens": pa.int64()}
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> None:
    """Tokenize each document, append the EOS token ``end_id``, and write the ids to a new folder on shared storage.

    All executors must be able to access the folder. Null or empty text produces only the EOS token. Null ``doc_id``
    values sort first, and ties are broken by text hash. Empty input produces a manifest with no shards.
    """
    fs = HadoopFileSystem(docs.sparkSession, str(folder))
    folder = fs.absolute(str(folder))
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    if not 0 <= end_id <= np.iinfo(get_encoder().id_type).max:
        raise ValueError(f"the end id {end_id} does not fit the vocabulary's ids")
    if fs.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    fs.make_folder(folder)

    def tokenize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        for batch in slice_batches(batches):
            ids, offsets = get_encoder().encode(*flatten_bytes(batch["text"]))
            yield batch["doc_id"], np.insert(
                ids, offsets[1:], end_id
            ), offsets + np.arange(len(offsets))

    limit_arrow_batch_bytes(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    sort_keys = ["doc_id", xxhash64("text")]
    shards = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    manifest = shards.mapInArrow(
        lambda batches: _write_shard(
            folder, _pack_sequences(tokenize(batches), sequence_length)
        ),
        _MANIFEST_SCHEMA,
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files into one ``doc_id, start, n_tokens, ids`` row per document.

    ``start`` is the total token count of all preceding documents. ``ids`` holds the document's token ids, including
    the EOS token, as little-endian unsigned 32-bit integers.
    """
    folder = HadoopFileSystem(spark, str(folder)).absolute(str(folder))
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    first_token = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    shards = manifest.select("file", first_token.alias("first_token")).repartition(
        max(manifest.count(), 1)
    )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _unpack_documents(
                _open_shard(folder, shard["file"]), shard["first_token"]
            )

    return shards.mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class SequenceDataset:
    """Random-access training dataset over a folder of token files. Local shards are memory-mapped, not copied."""

    def __init__(self, folder: str):
        fs, path = _resolve_filesystem(str(folder))
        manifest_dataset = pq.ParquetDataset(f"{path}/manifest", filesystem=fs)
        manifest = manifest_dataset.read().sort_by("file")
        self._folder = str(folder)
        self._files = manifest["file"].to_pylist()
        self._firsts = np.concatenate(
            [[0], np.cumsum(manifest["n_sequences"].to_numpy())]
        )
        self._opened: dict[int, pa.Table] = {}

    def __len__(self) -> int:
        return int(self._firsts[-1])

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views of the shard."""
        number = range(len(self))[number]
        shard_index = int(np.searchsorted(self._firsts, number, "right")) - 1
        if shard_index not in self._opened:
            self._opened[shard_index] = _open_shard(
                self._folder, self._files[shard_index]
            ).read_all()
        table = self._opened[shard_index]
        row_index = int(number - self._firsts[shard_index])
        return (
            table["input_ids"][row_index].values.to_numpy(),
            table["attention_mask"][row_index].values,
        )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return (
        FileSystem.from_uri(quote(folder, safe="/:@"))
        if ":/" in folder
        else (LocalFileSystem(), folder)
    )


def _open_shard(folder: str, file_name: str) -> pa.RecordBatchStreamReader:
    fs, path = _resolve_filesystem(folder)
    opener = pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_stream
    return pa.ipc.open_stream(opener(f"{path}/{file_name}"))


def _pack_sequences(
    encoded: Iterator[tuple[pa.Array, np.ndarray, np.ndarray]], length: int
) -> Iterator[pa.RecordBatch]:
    """Pack the token ids of consecutive documents into fixed-length sequences, padding the last one."""
    buffer = np.empty(0, np.uint16)
    pending_docs = pa.array([], _DOCUMENT_TYPE)
    for doc_ids, ids, offsets in encoded:
        new_docs = pa.StructArray.from_arrays(
            [doc_ids, offsets[:-1] + len(buffer), np.diff(offsets)], type=_DOCUMENT_TYPE
        )
        buffer = np.concatenate([buffer, ids])
        pending_docs = pa.concat_arrays([pending_docs, new_docs])
        if flush_size := len(buffer) - len(buffer) % length:
            n_docs = int(np.searchsorted(pending_docs.field("offset"), flush_size))
            yield _rows(buffer[:flush_size], pending_docs[:n_docs], length)
            buffer = buffer[flush_size:]
            pending_docs = _with_row_relative_offsets(pending_docs[n_docs:], length)
    if len(buffer):
        yield _rows(buffer, pending_docs, length)


def _rows(ids: np.ndarray, documents: pa.StructArray, length: int) -> pa.RecordBatch:
    padding = (0, -len(ids) % length)
    row_bounds = np.arange(0, len(ids) + length, length)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                np.pad(ids, padding), length
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.pad(np.ones(len(ids), bool), padding), length
            ),
            "documents": unflatten_lists(
                _with_row_relative_offsets(documents, length),
                np.searchsorted(documents.field("offset"), row_bounds),
            ),
        }
    )


def _with_row_relative_offsets(
    documents: pa.StructArray, length: int
) -> pa.StructArray:
    """Make each document's offset relative to the row it starts in."""
    doc_ids, offsets, token_counts = documents.flatten()
    return pa.StructArray.from_arrays(
        [doc_ids, offsets.to_numpy() % length, token_counts], type=_DOCUMENT_TYPE
    )


def _write_shard(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition as one shard and yield its manifest entry. Empty partitions are skipped."""
    if (first_batch := next(batches, None)) is None:
        return
    fs, path = _resolve_filesystem(folder)
    file_name = f"part-{TaskContext.get().partitionId():06}.arrows"
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    n_sequences = n_tokens = 0
    with fs.open_output_stream(temp_path) as sink, pa.ipc.new_stream(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            n_sequences += len(batch)
            n_tokens += batch["attention_mask"].flatten().true_count
    fs.move(temp_path, f"{path}/{file_name}")
    yield pa.record_batch(
        {"file": [file_name], "n_sequences": [n_sequences], "n_tokens": [n_tokens]}
    )


def _unpack_documents(
    shard: pa.RecordBatchStreamReader, start: int
) -> Iterator[pa.RecordBatch]:
    """Reassemble a shard's documents, emitting each as soon as its last row has been read."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "start": pa.int64(),
            "n_tokens": pa.int64(),
            "ids": pa.binary(),
        }
    )
    buffer, pending_docs = np.empty(0, "<u4"), deque()
    for batch in shard:
        ids = pc.filter(batch["input_ids"].flatten(), batch["attention_mask"].flatten())
        buffer = np.concatenate([buffer, ids.to_numpy()], dtype="<u4")
        pending_docs.extend(batch["documents"].flatten().to_pylist())
        complete_docs = []
        while pending_docs and (n_tokens := pending_docs[0]["n_tokens"]) <= len(buffer):
            complete_docs.append(
                pending_docs.popleft()
                | {"start": start, "ids": buffer[:n_tokens].tobytes()}
            )
            buffer = buffer[n_tokens:]
            start = start + n_tokens
        yield pa.RecordBatch.from_pylist(complete_docs, schema)
