"""Write a corpus as binary files of token ids, and read it back.

A file is a sequence of frames. Each frame holds complete documents (about 1 MB of text) and is a multiple
of 8 bytes long. The layout is little-endian:

* ``MAGIC``, then three u64 values: shard number, token offset of the frame within the file, and document count;
* for each document, its id (i64), a non-null flag for the id (u32) and its token count (u32);
* the token ids of all documents, packed by :mod:`tillhouse.llm.simple8b`;
* ``FRAME_END``, the delimiter Spark uses to split a large file across tasks.

Files are written with Spark's own writer, so any file system works and failed tasks leave no partial output.
Null and empty texts are encoded as just the end id. Duplicate rows are preserved. If the packed ids ever
contain ``FRAME_END``, the write fails with ``ValueError`` instead of producing a corrupt file.
"""

import os
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tillhouse.llm import simple8b
from tillhouse.llm.batches import chunks
from tillhouse.llm.documents import text_or_empty
from tillhouse.llm.tokenizing import encoder_for
from tillhouse.llm.workers import ship_library
from tillhouse.sources.scratch import materialize

END_ID = 2
MAGIC = b"S8BIDS01"
FRAME_END = "<end of frame/>\n"

_HEADER = struct.Struct("<8sQQQ")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "<u4"), ("n_tokens", "<u4")])
_LOCATION_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"


@dataclass(frozen=True)
class Frame:
    """A batch of documents with their token ids and the batch's token offset within its shard."""

    shard: int
    offset: int
    documents: np.ndarray
    ids: np.ndarray

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(MAGIC, self.shard, self.offset, len(self.documents))
        content = header + self.documents.tobytes() + simple8b.encode(self.ids)
        if FRAME_END.encode() in content:
            raise ValueError("A frame holds its own end marker")
        return content

    @classmethod
    def from_bytes(cls, content: bytes) -> "Frame":
        """Deserialize a frame. Spark is not required, so a training job can split on ``FRAME_END`` and call this."""
        if not content.startswith(MAGIC):
            raise ValueError("This is not a frame of token ids")
        _, shard, offset, num_docs = _HEADER.unpack_from(content)
        documents = np.frombuffer(content, _DOCUMENT_DTYPE, num_docs, _HEADER.size)
        ids = simple8b.decode(memoryview(content)[_HEADER.size + documents.nbytes :])
        if len(ids) != documents["n_tokens"].sum():
            raise ValueError("A frame's ids do not match its documents")
        return cls(shard, offset, documents, ids)

    @property
    def bounds(self) -> np.ndarray:
        return np.append(0, np.cumsum(self.documents["n_tokens"], dtype=np.int64))

    def places(self) -> dict:
        return {
            "doc_id": pa.array(
                self.documents["doc_id"], mask=self.documents["has_id"] == 0
            ),
            "shard": np.full(len(self.documents), self.shard, np.int64),
            "offset": self.offset + self.bounds[:-1],
            "n_tokens": np.diff(self.bounds),
        }


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_tokens(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    by_id: bool = True,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to the new directory ``path``.

    Documents are sorted by ascending ``doc_id``, with ties broken by a hash of the text. If ``by_id`` is False,
    each partition is written in its existing order, which preserves a randomized corpus and avoids a Spark shuffle.
    """
    ship_library(docs_df.sparkSession)
    tokenizer_json = docs_df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for chunk in (
            batch[row_slice] for batch in batches for row_slice in chunks(batch["text"])
        ):
            ids, bounds = encoder_for(tokenizer_json.value).encode(chunk["text"])
            documents = np.zeros(len(chunk), _DOCUMENT_DTYPE)
            documents["doc_id"] = chunk["doc_id"].fill_null(0).to_numpy()
            documents["has_id"] = (
                chunk["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            )
            documents["n_tokens"] = np.diff(bounds) + 1
            frame = Frame(
                TaskContext.get().partitionId(),
                token_offset,
                documents,
                np.insert(ids, bounds[1:], end_id),
            )
            token_offset += len(frame.ids)
            yield pa.record_batch({"frame": [frame.to_bytes()]})

    df = docs_df.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    if by_id:
        sort_keys = ["doc_id", xxhash64("text")]
        df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    # The text writer passes bytes through unchanged.
    df.mapInArrow(encode_frames, "frame binary").select(
        col("frame").cast("string")
    ).write.text(path, lineSep=FRAME_END)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``shard``, token ``offset`` in the shard, ``n_tokens`` and ``ids``."""

    def decode_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in _parse_frames(batches):
            ids = pa.ListArray.from_arrays(
                frame.bounds.astype(np.int32), frame.ids.astype(np.int64)
            )
            yield pa.record_batch({**frame.places(), "ids": ids})

    return _read_frames(spark, path).mapInArrow(
        decode_token_ids, f"{_LOCATION_SCHEMA}, ids array<long>"
    )


def index_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files into a document index of ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``shard``.

    ``start`` is the document's global token offset. The checksum is computed over the ids as little-endian u32.
    """

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for frame in _parse_frames(batches):
            checksums = [
                zlib.crc32(ids)
                for ids in np.split(
                    frame.ids.astype("<u4", copy=False), frame.bounds[1:-1]
                )
            ]
            yield pa.record_batch(
                {**frame.places(), "ids_crc32": pa.array(checksums, pa.int64())}
            )

    docs_df = materialize(
        _read_frames(spark, path).mapInArrow(
            compute_checksums, f"{_LOCATION_SCHEMA}, ids_crc32 long"
        )
    )
    # Only one row per write task, so the unpartitioned window stays small.
    shards_df = docs_df.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
    shards_df = shards_df.select(
        "shard",
        (F.sum("ids").over(Window.orderBy("shard")) - col("ids")).alias("before"),
    )
    return docs_df.join(shards_df, "shard").selectExpr(
        "doc_id", "before + offset AS start", "n_tokens", "ids_crc32", "shard"
    )


def _read_frames(spark: SparkSession, path: str) -> DataFrame:
    ship_library(spark)
    return spark.read.text(path, lineSep=FRAME_END).select(
        col("value").cast("binary").alias("frame")
    )


def _parse_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[Frame]:
    return (
        Frame.from_bytes(content.as_py())
        for batch in batches
        for content in batch["frame"]
    )
