"""On-disk storage for a tokenized corpus, with single-seek random access to any document.

Each document's token ids are stored as a separate zstandard frame. Short documents compress poorly
on their own, so all frames share a dictionary trained on the corpus. A store's folder contains:

``dictionary.zdict``  the compression dictionary
``shard-N.zst``       concatenated frames, in ascending ``doc_id`` order within and across shards
``index/``            Parquet: each document's shard, offset, size and token count
``shards/``           Parquet: the global token offset of each shard
``manifest.json``     the dictionary's SHA-256 and the token id dtype; written last

File I/O uses ``pyarrow.fs``, so the folder may be on a shared disk, HDFS, S3 or GCS.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatledger.jobs.running import logger
from seatledger.llm.arrays import to_list_array, lengths_to_offsets, chunk_ranges
from seatledger.llm.frames import (
    Batches,
    broadcast_if_small,
    select_id_and_text,
    map_batches,
)
from seatledger.llm.texts import text_chunks
from seatledger.llm.tokenizing import Encoder
from seatledger.sources.files import Files, resolve_arrow_path, literal_path

# Maximum length of a dictionary training sample, since the dictionary targets short documents.
SAMPLE_CHARACTERS = 4096

# Minimum bytes of training data per dictionary byte, which caps the dictionary size.
_SAMPLE_BYTES_PER_BYTE = 8

_INDEX_SCHEMA = (
    "doc_id long, shard int, offset long, size long, n_tokens long, start_in_shard long"
)
_IDS_PER_BATCH = 1 << 20
# Words are deduplicated per batch, so larger batches need proportionally fewer lookups.
_ENCODE_BATCH_BYTES = 1 << 22


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    dictionary_bytes: int = 112_640,
    dictionary_documents: int = 2000,
) -> TokenStore:
    """Tokenize whole texts, append ``end_id`` to each, and write them to a new folder.

    ``tokenizer_path`` is a ``tokenizers`` JSON file, needed only on the driver. The dictionary is
    trained on at most ``dictionary_documents`` short documents and slices of long ones, and its
    size is reduced for small samples. If the corpus is too small to train one, a warning is logged
    and none is used. Each range partition becomes a shard, sized by the session's shuffle settings.

    Null text is treated as empty and produces only the end id. Each text is one frame regardless of
    length, and duplicate rows are kept. Null document ids sort first, and ties are broken by text
    hash. Empty input produces an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = select_id_and_text(docs)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    if not 0 <= end_id <= np.iinfo(encoder.id_type).max:
        raise ValueError(f"end_id {end_id} does not fit this tokenizer's ids")
    folder = Files(spark).qualified(folder)
    filesystem, root = resolve_arrow_path(folder)
    if filesystem.get_file_info(root).type != fs.FileType.NotFound:
        raise FileExistsError(folder)
    filesystem.create_dir(root)

    serialize = partial(
        _serialize_tokens, spark.sparkContext.broadcast(encoder), end_id
    )
    dictionary = _train_dictionary(
        docs, serialize, dictionary_bytes, dictionary_documents
    )
    _write_file(f"{folder}/dictionary.zdict", dictionary)

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_docs = docs.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write = partial(_write_shard, folder, serialize, dictionary)
    map_batches(sorted_docs, write, _INDEX_SCHEMA).write.parquet(f"{folder}/index")

    # An unpartitioned window is safe here because there is only one row per shard.
    totals = (
        _read_index(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("total"))
    )
    shard_start = F.sum("total").over(Window.orderBy("shard")) - F.col("total")
    totals.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{folder}/shards"
    )

    manifest = {
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(tokenizer_json.encode()).hexdigest(),
        "id_type": encoder.id_type.str,
        "end_id": end_id,
    }
    _write_file(f"{folder}/manifest.json", json.dumps(manifest, indent=2).encode())
    return TokenStore.open(spark, folder)


@dataclass(frozen=True)
class TokenStore:
    """Reader for a complete token store written by ``write_tokens``."""

    spark: SparkSession
    folder: str
    manifest: dict
    dictionary: bytes

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenStore:
        """Open a store, raising ``ValueError`` if its dictionary does not match the manifest."""
        folder = Files(spark).qualified(folder)
        manifest = json.loads(_read_file(f"{folder}/manifest.json"))
        dictionary = _read_file(f"{folder}/dictionary.zdict")
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(f"the dictionary in {folder} does not match the manifest")
        return cls(spark, folder, manifest, dictionary)

    def index(self) -> DataFrame:
        """Return each document's frame location and global token offset (``start``)."""
        reader = self.spark.read.schema("shard int, shard_start long")
        shards = broadcast_if_small(
            reader.parquet(literal_path(f"{self.folder}/shards"))
        )
        start = (F.col("shard_start") + F.col("start_in_shard")).alias("start")
        entries = _read_index(self.spark, self.folder).join(shards, "shard")
        return entries.select("doc_id", start, "n_tokens", "shard", "offset", "size")

    def read(self, where: Column | str | None = None) -> DataFrame:
        """Read ``doc_id``, ``start`` and ``ids``, optionally filtering the index with ``where``.

        The predicate is pushed down to the index scan, and only matching frames are fetched.
        """
        entries = self.index() if where is None else self.index().filter(where)
        return map_batches(
            entries, self._reader(), "doc_id long, start long, ids array<int>"
        )

    def checksums(self) -> DataFrame:
        """Read every frame and return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

        The CRC-32 covers the ids as little-endian 32-bit integers, regardless of the storage dtype.
        """
        schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
        return map_batches(
            self.index(), partial(_compute_checksums, self._reader()), schema
        )

    def _reader(self):
        return partial(
            _read_frames, self.folder, self.dictionary, self.manifest["id_type"]
        )


def _serialize_tokens(
    encoder: Broadcast, end_id: int, texts: list[bytes]
) -> tuple[list[bytes], int]:
    """Return each text's serialized ids with ``end_id`` appended, and the bytes per id."""
    end_bytes = np.array(end_id, encoder.value.id_type).tobytes()
    return [ids + end_bytes for ids in encoder.value.encode(texts)], len(end_bytes)


def _train_dictionary(docs: DataFrame, serialize, size: int, n_samples: int) -> bytes:
    """Train the dictionary on uniformly sampled text slices. A short document is one slice."""
    if not n_samples:
        return b""

    def serialize_batches(batches: Batches) -> Batches:
        for _, texts in text_chunks(batches):
            yield pa.record_batch({"ids": serialize(list(texts))[0]})

    n_slices = F.ceil(F.length("text") / SAMPLE_CHARACTERS).cast("int")
    sample_key = F.pmod(
        F.xxhash64("hash", "slice"), F.lit(docs.agg(F.sum(n_slices)).first()[0] or 1)
    )
    text_slice = F.substring(
        "text", F.col("slice") * SAMPLE_CHARACTERS + 1, SAMPLE_CHARACTERS
    )
    candidates = (
        docs.filter(F.col("text") != "")
        .withColumn("hash", F.xxhash64("doc_id", "text"))
        .withColumn("slice", F.explode(F.sequence(F.lit(0), n_slices - 1)))
        .filter(sample_key < 2 * n_samples)
        .select(sample_key.alias("draw"), text_slice.alias("text"))
    )
    samples = map_batches(
        candidates.orderBy("draw", "text").limit(n_samples),
        serialize_batches,
        "ids binary",
    )
    arrays = sorted(bytes(row.ids) for row in samples.collect())
    size = min(size, sum(map(len, arrays)) // _SAMPLE_BYTES_PER_BYTE)
    try:
        return zstandard.train_dictionary(size, arrays, k=64, d=6).as_bytes()
    except zstandard.ZstdError as error:
        logger.warning(
            "no dictionary can be trained on %d samples: %s", len(arrays), error
        )
        return b""


def _write_shard(
    folder: str, serialize, dictionary: bytes, batches: Batches
) -> Batches:
    """Write a partition's frames and yield their index rows.

    Each task attempt writes to a unique temporary file and renames it on completion. All attempts
    write identical bytes, so retries are idempotent.
    """
    chunks = text_chunks(batches, _ENCODE_BATCH_BYTES)
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    shard = TaskContext.get().partitionId()
    filesystem, root = resolve_arrow_path(folder)
    temp_path = f"{root}/_attempt-{uuid.uuid4().hex}"
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        level=2, dict_data=zstd_dict, write_checksum=True
    )
    n_bytes = n_ids = 0
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for rows, texts in chain([first_chunk], chunks):
            arrays, bytes_per_id = serialize(list(texts))
            frames = [compressor.compress(ids) for ids in arrays]
            stream.write(b"".join(frames))
            offsets = n_bytes + lengths_to_offsets([len(frame) for frame in frames])
            starts = n_ids + lengths_to_offsets(
                [len(ids) // bytes_per_id for ids in arrays]
            )
            n_bytes, n_ids = offsets[-1], starts[-1]
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "shard": np.full(len(frames), shard, np.int32),
                    "offset": offsets[:-1],
                    "size": np.diff(offsets),
                    "n_tokens": np.diff(starts),
                    "start_in_shard": starts[:-1],
                }
            )
    filesystem.move(temp_path, _shard_path(root, shard))


def _read_frames(
    folder: str, dictionary: bytes, id_type: str, batches: Batches
) -> Batches:
    filesystem, root = resolve_arrow_path(folder)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for batch in batches:
        for first, last in chunk_ranges(
            lengths_to_offsets(batch["n_tokens"].to_numpy()), _IDS_PER_BATCH
        ):
            rows, arrays = batch[first:last], []
            locations = zip(
                *(rows[name].to_pylist() for name in ("shard", "offset", "size"))
            )
            for shard, frames in groupby(locations, itemgetter(0)):
                with filesystem.open_input_file(_shard_path(root, shard)) as file:
                    for _, offset, size in frames:
                        ids = decompressor.decompress(file.read_at(size, offset))
                        arrays.append(np.frombuffer(ids, id_type))
            offsets = lengths_to_offsets([len(ids) for ids in arrays])
            ids = to_list_array(offsets, np.concatenate(arrays).astype(np.int32))
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "start": rows["start"], "ids": ids}
            )


def _compute_checksums(read, batches: Batches) -> Batches:
    for rows in read(batches):
        offsets = rows["ids"].offsets.to_numpy().astype(np.int64)
        documents = np.split(rows["ids"].values.to_numpy().astype("<u4"), offsets[1:-1])
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "start": rows["start"],
                "n_tokens": np.diff(offsets),
                "ids_crc32": [zlib.crc32(ids) for ids in documents],
            }
        )


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(literal_path(f"{folder}/index"))


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shard-{shard:07d}.zst"


def _write_file(path: str, data: bytes) -> None:
    filesystem, fs_path = resolve_arrow_path(path)
    with filesystem.open_output_stream(fs_path, compression=None) as stream:
        stream.write(data)


def _read_file(path: str) -> bytes:
    filesystem, fs_path = resolve_arrow_path(path)
    with filesystem.open_input_file(fs_path) as file:
        return file.read()
