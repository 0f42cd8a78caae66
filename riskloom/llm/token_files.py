"""Read and write training token ids in compressed files that support random access by document.

A folder holds one token stream in ascending ``doc_id`` order, split into seekable zstd files. Token ids are
stored as little-endian integers of two bytes if the vocabulary allows, otherwise four. Each file has a
document index, and the manifest records each file's start offset in the stream.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    row_number,
    substring,
)
from tokenizers import Tokenizer

from riskloom.llm import archives
from riskloom.llm.batches import (
    BoundedCache,
    WorkerSingleton,
    TokenizedWords,
    map_to_rows,
    iter_rows,
    split_batches,
)
from riskloom.llm.frames import sanitize_text
from riskloom.llm.seekable import FrameReader, FrameWriter

MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
MAX_CACHED_WORDS = 800_000
MAX_SEARCHED_FILES = 4_000_000


class _Encoder:
    """Encodes texts as packed token ids using a serialized ``tokenizers`` tokenizer."""

    def __init__(self, tokenizer_json: bytes, end_id: int, by_word: bool):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.dtype = np.dtype(
            "<u2"
            if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16
            else "<u4"
        )
        self._end = np.array(end_id, self.dtype).tobytes()
        self._words = BoundedCache(MAX_CACHED_WORDS) if by_word else None

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the packed token ids of each text, with ``end_id`` appended."""
        if self._words is None:
            for text in texts:
                ids = self._tokenizer.encode_batch_fast(
                    [text.as_py()], add_special_tokens=False
                )[0].ids
                yield np.array(ids, self.dtype).tobytes() + self._end
            return
        words = TokenizedWords(texts)
        distinct_words = words.distinct.to_numpy(zero_copy_only=False).tolist()
        packed_ids = pa.array(
            self._words.get(distinct_words, self._encode_words), pa.large_binary()
        )
        _, word_offsets, data_buffer = packed_ids.take(words.code).buffers()
        text_offsets = np.frombuffer(word_offsets, np.int64)[
            np.r_[words.starts, len(words.code)]
        ].tolist()
        for start, stop in zip(text_offsets, text_offsets[1:]):
            yield data_buffer[start:stop].to_pybytes() + self._end

    def _encode_words(self, words: list[str], batch_size: int = 256) -> Iterator[bytes]:
        for batch_start in range(0, len(words), batch_size):
            batch = words[batch_start : batch_start + batch_size]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            packed_ids = np.array(encoding.ids, self.dtype).tobytes()
            offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
                * self.dtype.itemsize
            ).tolist()
            yield from (
                packed_ids[start:stop] for start, stop in zip(offsets, offsets[1:])
            )


class TokenFile:
    """Reads documents from an open token file.

    The file's index is a sequence of 64-bit integers: the byte width of a token id, the number of documents
    with a null doc_id (which are stored first), then all doc_ids, then all document lengths.
    """

    def __init__(self, file: pa.NativeFile):
        self.frames = FrameReader(file)
        index = np.frombuffer(self.frames.index(), "<i8")
        self._width, self._n_unnamed = index[:2].tolist()
        self._doc_ids, lengths = index[2:].reshape(2, -1)
        self._starts = np.r_[0, np.cumsum(lengths)]

    def documents(
        self, doc_ids: Iterable[int] | None = None
    ) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Yield the doc_id, in-file token offset and token ids of every document, or only those in ``doc_ids``."""
        positions = (
            range(len(self._doc_ids))
            if doc_ids is None
            else chain.from_iterable(map(self._find, doc_ids))
        )
        for position in positions:
            start, stop = self._starts[position : position + 2].tolist()
            ids = np.frombuffer(
                self.frames.read(start * self._width, stop * self._width),
                f"<u{self._width}",
            )
            yield (
                None if position < self._n_unnamed else int(self._doc_ids[position])
            ), start, ids

    def _find(self, doc_id: int) -> range:
        non_null_ids = self._doc_ids[self._n_unnamed :]
        return range(
            *(
                self._n_unnamed + np.searchsorted(non_null_ids, doc_id, side)
                for side in ("left", "right")
            )
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    frame_tokens: int = 1 << 16,
    file_tokens: int = 1 << 27,
) -> DataFrame:
    """Tokenize every text, append ``end_id``, write the token ids to ``folder`` and return the manifest.

    Reading a single document decompresses about ``frame_tokens`` extra tokens. ``by_word`` encodes each
    distinct word once, which is several times faster and is correct for tokenizers that discard whitespace.

    An empty text is stored as just ``end_id``, and an empty corpus produces no files. Every row is stored: rows
    with the same doc_id are ordered by text, and rows with a null doc_id come first. Texts are shuffled once.
    """
    spark = docs.sparkSession
    folder = archives.create_archive_folder(spark, folder)
    shared_encoder = WorkerSingleton(
        spark,
        Path(tokenizer_file).read_bytes(),
        partial(_Encoder, end_id=end_id, by_word=by_word),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = shared_encoder.get()
        encoded_batches = (
            zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]))
            for batch in split_batches(batches)
        )
        documents = chain.from_iterable(encoded_batches)
        for first_doc in documents:
            file_name = archives.new_file_name(".tokens.zst")
            with archives.create_file(f"{folder}/{file_name}") as file:
                file_stats = _write_documents(
                    file,
                    chain([first_doc], documents),
                    encoder.dtype.itemsize,
                    frame_tokens,
                    file_tokens,
                )
            yield file_name, *file_stats

    partition_keys = [col("doc_id"), substring("text", 1, 32)]
    partitioned_df = docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    ).repartitionByRange(*partition_keys)
    files_df = map_to_rows(
        partitioned_df.sortWithinPartitions("doc_id", "text"),
        write_partition,
        MANIFEST_SCHEMA,
    )
    # The window is unpartitioned, but it holds only one row per file.
    running_window = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    position_cols = {
        "start": F.sum("n_tokens").over(running_window) - col("n_tokens"),
        "number": row_number().over(running_window) - 1,
    }
    numbered_df = files_df.withColumn("number", monotonically_increasing_id())
    return archives.commit_manifest(numbered_df.withColumns(position_cols), folder)


def _write_documents(
    file: pa.NativeFile,
    documents: Iterator,
    bytes_per_token: int,
    frame_tokens: int,
    file_tokens: int,
) -> tuple:
    """Write documents until the file reaches ``file_tokens`` tokens, and return its manifest statistics."""
    writer = FrameWriter(file, frame_tokens * bytes_per_token)
    doc_ids, lengths, n_tokens = [], [], 0
    for doc_id, packed_ids in documents:
        writer.write(packed_ids)
        doc_ids.append(doc_id)
        lengths.append(len(packed_ids) // bytes_per_token)
        n_tokens += lengths[-1]
        if n_tokens >= file_tokens:
            break
    index = [
        bytes_per_token,
        doc_ids.count(None),
        *(doc_id or 0 for doc_id in doc_ids),
        *lengths,
    ]
    writer.finish(np.array(index, "<i8").tobytes())
    first_doc_id = next((doc_id for doc_id in doc_ids if doc_id is not None), None)
    return first_doc_id, doc_ids[-1], len(doc_ids), n_tokens


def read_token_files(
    spark: SparkSession, folder: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read all stored documents, or only those whose ``doc_id`` is in ``doc_ids_df``; unknown ids are ignored.

    ``start`` is the document's token offset in the stream, and ``ids`` holds ``n_tokens`` little-endian unsigned
    32-bit integers. Only frames containing requested documents are read. A corrupt frame fails the job.
    """
    folder = archives.qualify_path(spark, folder)
    manifest_df = archives.read_manifest(spark, folder)
    n_files = manifest_df.count()
    read_all = doc_ids_df is None
    requests_df = (
        manifest_df.withColumn("doc_id", lit(None).cast("long"))
        if read_all
        else _match_ids_to_files(doc_ids_df, manifest_df, n_files)
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (file_name, file_start), file_requests in groupby(
            iter_rows(batches), itemgetter("file", "start")
        ):
            with archives.open_file(f"{folder}/{file_name}") as file:
                for doc_id, start, ids in TokenFile(file).documents(
                    None if read_all else (r["doc_id"] for r in file_requests)
                ):
                    yield doc_id, file_start + start, len(ids), ids.astype(
                        "<u4"
                    ).tobytes()

    partitioned_df = requests_df.repartitionById(
        max(1, n_files), "number"
    ).sortWithinPartitions("number", "doc_id")
    return map_to_rows(
        partitioned_df.select("file", "start", "doc_id"),
        read_partition,
        DOCUMENTS_SCHEMA,
    )


def _match_ids_to_files(
    doc_ids_df: DataFrame, manifest_df: DataFrame, n_files: int
) -> DataFrame:
    """Join each requested doc_id to the files whose range contains it, using binary search on the file bounds."""
    if n_files > MAX_SEARCHED_FILES:
        raise ValueError(
            f"{n_files} files are too many to search; write them with a larger file_tokens"
        )
    bounds = (
        manifest_df.dropna(subset="last_doc_id")
        .select("number", "first_doc_id", "last_doc_id")
        .toArrow()
    )
    broadcast_bounds = manifest_df.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in bounds.sort_by("number").columns]
    )

    @arrow_udf("array<int>")
    def find_file_numbers(doc_ids: pa.Array) -> pa.Array:
        file_numbers, first_doc_ids, last_doc_ids = broadcast_bounds.value
        spans = zip(
            np.searchsorted(last_doc_ids, doc_ids, "left"),
            np.searchsorted(first_doc_ids, doc_ids, "right"),
        )
        return pa.array(
            [file_numbers[start:stop] for start, stop in spans], pa.list_(pa.int32())
        )

    distinct_ids_df = doc_ids_df.select(col("doc_id").cast("long")).dropna().distinct()
    return distinct_ids_df.withColumn(
        "number", explode(find_file_numbers("doc_id"))
    ).join(manifest_df, "number")
