"""Read and write a corpus as flat files of token ids that a training job can memory-map.

Each task writes a contiguous range of documents as size-bounded *shards*. A shard is three little-endian files:

``<name>.bin``   the concatenated token ids of its documents, as unsigned 16- or 32-bit integers
``<name>.idx``   unsigned 64-bit offsets into those ids: the start of each document, then the end of the last
``<name>.docs``  one record per document: a signed 64-bit ``doc_id`` and a byte that is 1 if the id is null

The Parquet table ``manifest`` lists the shards in order. A shard's ``base`` is the number of tokens in all
preceding shards, so base plus offset is a global offset into the corpus. Each task attempt writes unique
file names, and the manifest is written last, so files from failed or duplicate attempts are never read.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id, xxhash64

from tillguard.errors import StorageError
from tillguard.llm.arrays import lengths_to_offsets, pack_binary
from tillguard.llm.rows import select_id_and_text
from tillguard.llm.tokenizing import EncoderFactory, narrowest_id_type
from tillguard.llm.words import chunk_slices
from tillguard.llm.workers import BATCH_BYTES, Batches, map_batches
from tillguard.sources.folders import Folder

_OFFSET_DTYPE = np.dtype("<u8")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?")])
_SHARD_SCHEMA = "name string, id_type string, n_docs long, n_tokens long"
_TOKENS_PER_BATCH = 2**20

# A chunk of consecutive documents: (document records, token counts, packed token ids).
_EncodedChunk = tuple[np.ndarray, np.ndarray, bytes]


class Shard:
    """A shard's files as NumPy arrays. Local files are memory-mapped, and others are read into memory."""

    def __init__(self, folder: str, name: str, id_type: str):
        file_system, path = _resolve_file_system(f"{folder}/{name}")

        def load_array(suffix: str, dtype) -> np.ndarray:
            opener = (
                pa.memory_map
                if isinstance(file_system, fs.LocalFileSystem)
                else file_system.open_input_file
            )
            with opener(path + suffix) as file:
                return np.frombuffer(file.read_buffer(), dtype)

        self.ids = load_array(".bin", id_type)
        self.offsets = load_array(".idx", _OFFSET_DTYPE)
        self.documents = load_array(".docs", _DOCUMENT_DTYPE)

    def __len__(self) -> int:
        return len(self.documents)

    def __getitem__(self, place: int) -> np.ndarray:
        """Return the token ids of the document at index ``place``."""
        return self.ids[self.offsets[:-1][place] : self.offsets[1:][place]]


def require_empty_folder(spark: SparkSession, location: str) -> Folder:
    """Return the folder at ``location``, raising ``StorageError`` if it exists and is not empty."""
    folder = Folder(spark, location)
    if folder.names():
        raise StorageError(
            f"{location} is not empty: token files need a folder of their own"
        )
    return folder


def write_token_files(
    documents: DataFrame,
    location: str,
    tokenizer_file: str,
    eos_token_id: int,
    shards: int | None = None,
    shard_tokens: int = 2**27,
) -> DataFrame:
    """Write each document's token ids plus ``eos_token_id`` in ascending ``doc_id`` order, and return the manifest.

    ``location`` must be new or empty, and on a file system that the executors can access through PyArrow.
    If ``shards`` is not set, Spark's shuffle settings determine the shard count. In both cases, the writer rolls over
    to a new shard at a document boundary soon after reaching ``shard_tokens``, so a shard fits in a reader's memory.

    Texts are never truncated; a null or empty text is encoded as just ``eos_token_id``. Rows are not
    deduplicated: null ids sort first, and rows with the same id are ordered by a hash of their text. Empty
    input produces an empty manifest.
    """
    if shard_tokens < 1:
        raise ValueError("a shard must have room for at least one token")
    spark = documents.sparkSession
    folder = require_empty_folder(spark, location)
    folder.make()
    address = folder.address
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = narrowest_id_type(tokenizer_json, eos_token_id)
    broadcast_factory = spark.sparkContext.broadcast(
        EncoderFactory(tokenizer_json, id_type)
    )

    def write_shards(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        chunks = _encode_batches(
            batches,
            broadcast_factory.value,
            eos_token_id,
            min(BATCH_BYTES, shard_tokens),
        )
        # Each shard consumes chunks until it is full, and the next shard resumes from the same iterator.
        for part, first_chunk in enumerate(chunks):
            name = f"shard-{partition_id:06d}-{part:04d}-{uuid.uuid4().hex[:12]}"
            counts = _write_shard_files(
                f"{address}/{name}", chain([first_chunk], chunks), shard_tokens
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "task": partition_id,
                        "part": part,
                        "name": name,
                        "id_type": id_type,
                        **counts,
                    }
                ]
            )

    # The last key only acts as a salt, spreading a heavily duplicated row across several shards.
    sort_keys = ["doc_id", "text_hash", "origin"]
    keyed = select_id_and_text(documents).withColumns(
        {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    )
    partitioned = keyed.repartitionByRange(
        *([shards] if shards else []), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    shard_metadata = map_batches(
        partitioned.select("doc_id", "text"),
        write_shards,
        f"task long, part long, {_SHARD_SCHEMA}",
    ).toArrow()
    entries = shard_metadata.sort_by(
        [("task", "ascending"), ("part", "ascending")]
    ).drop_columns(["task", "part"])
    shard_indices = np.arange(len(entries), dtype=np.int32)
    base_offsets = lengths_to_offsets(entries["n_tokens"].to_numpy())[:-1]
    manifest = spark.createDataFrame(
        entries.add_column(0, "shard", [shard_indices]).append_column(
            "base", [base_offsets]
        )
    )
    manifest.coalesce(1).write.parquet(folder.child("manifest").location)
    return read_manifest(spark, location)


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Read one row per ``shard``, numbered in corpus order, with its ``name``, ``id_type``, counts and ``base`` offset."""
    manifest_folder = Folder(spark, location).child("manifest")
    return spark.read.schema(f"shard int, {_SHARD_SCHEMA}, base long").parquet(
        manifest_folder.pattern
    )


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read one row per document, with its ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers, regardless of the width on disk.
    """
    address = Folder(spark, location).address

    def read_shards(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            shard = Shard(address, entry["name"], entry["id_type"])
            batch_starts = np.unique(
                shard.offsets[:-1] // _TOKENS_PER_BATCH, return_index=True
            )[1]
            for start, end in pairwise([*batch_starts, len(shard)]):
                offsets = shard.offsets[start : end + 1].astype(np.int64)
                documents = shard.documents[start:end]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=documents["is_null"].copy()
                        ),
                        "start": entry["base"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pack_binary(
                            offsets - offsets[0],
                            shard.ids[offsets[0] : offsets[-1]].astype("<u4"),
                        ),
                    }
                )

    manifest = read_manifest(spark, location)
    partitioned = manifest.repartition(max(manifest.count(), 1))
    return map_batches(
        partitioned, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _resolve_file_system(address: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(_to_arrow_uri(address))


def _to_arrow_uri(address: str) -> str:
    """Convert a Hadoop URI for PyArrow, which supports S3 only through the ``s3://`` scheme."""
    return (
        address
        if address.startswith("/")
        else quote(re.sub(r"\As3[an]://", "s3://", address), safe=":/@")
    )


def _encode_batches(
    batches: Batches, factory: EncoderFactory, eos_token_id: int, chunk_bytes: int
) -> Iterator[_EncodedChunk]:
    eos_bytes = np.array(eos_token_id, factory.id_type).tobytes()
    for batch in batches:
        for chunk in chunk_slices(batch["text"], chunk_bytes):
            doc_ids, texts = (
                batch["doc_id"][chunk],
                batch["text"][chunk].cast(pa.large_binary()).to_pylist(),
            )
            records = np.empty(len(texts), _DOCUMENT_DTYPE)
            records["doc_id"], records["is_null"] = (
                doc_ids.fill_null(0),
                doc_ids.is_null(),
            )
            token_ids = [
                encoded + eos_bytes
                for encoded in factory.encoder.encode([text or b"" for text in texts])
            ]
            yield records, np.array([len(encoded) for encoded in token_ids]) // len(
                eos_bytes
            ), b"".join(token_ids)


def _write_shard_files(
    path_prefix: str, chunks: Iterable[_EncodedChunk], shard_tokens: int
) -> dict[str, int]:
    """Stream chunks to one shard's files until it reaches ``shard_tokens``, and return its document and token counts."""
    file_system, path = _resolve_file_system(path_prefix)
    n_docs = n_tokens = 0
    with (
        file_system.open_output_stream(f"{path}.bin") as id_file,
        file_system.open_output_stream(f"{path}.idx") as offset_file,
        file_system.open_output_stream(f"{path}.docs") as document_file,
    ):
        offset_file.write(np.zeros(1, _OFFSET_DTYPE).tobytes())
        for records, lengths, token_ids in chunks:
            id_file.write(token_ids)
            offset_file.write(
                (n_tokens + np.cumsum(lengths)).astype(_OFFSET_DTYPE).tobytes()
            )
            document_file.write(records.tobytes())
            n_docs, n_tokens = n_docs + len(records), n_tokens + int(lengths.sum())
            if n_tokens >= shard_tokens:
                break
    return {"n_docs": n_docs, "n_tokens": n_tokens}
