"""Byte-level BPE encoding and decoding of a corpus, without a shuffle."""

import re
from array import array
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskloom.llm.batches import BoundedCache, WorkerSingleton, map_to_rows, iter_rows
from riskloom.llm.frames import sanitize_text
from riskloom.llm.transducers import (
    REPLACEMENT_CHARACTER,
    MergeTransducer,
    TextTransducer,
    parse_ranks,
)

# GPT-2 style pre-tokenization: contractions, words, numbers, symbols and whitespace are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_CACHED_PIECES = 300_000
# Letters and numbers assigned after Unicode 16, the version tiktoken splits by. They are treated as symbols.
NEWER_UNICODE_CHARACTERS = (
    "՘֋-֌࢏౜೜₏₝-₟꟎-꟏꟒꟔꟝꟢꟱꭬-꭭"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f"
)
# Check one wide range first, so most characters are rejected with a single comparison.
_NEWER_UNICODE_PATTERN = re.compile(
    f"[{NEWER_UNICODE_CHARACTERS[0]}-{NEWER_UNICODE_CHARACTERS[-1]}](?<=[{NEWER_UNICODE_CHARACTERS}])"
)


class BpeCodec:
    """BPE encoder and decoder. Pre-tokenizes text into pieces and runs the merge transducer only on cache misses."""

    def __init__(self, rank_file_content: bytes, pattern: str = SPLIT_PATTERN):
        ranks = parse_ranks(rank_file_content)
        self._pattern = regex.compile(pattern)
        self._to_ids = MergeTransducer(ranks)
        self._to_text = TextTransducer(ranks)
        self._pieces = BoundedCache(MAX_CACHED_PIECES)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(
            b"".join(self._pieces.get(self._split(text), self._encode_pieces)), np.int32
        )

    def decode(self, ids: np.ndarray) -> str:
        return self._to_text.decode(ids)

    def _split(self, text: str) -> list[str]:
        masked = (
            text
            if text.isascii()
            else _NEWER_UNICODE_PATTERN.sub(REPLACEMENT_CHARACTER, text)
        )
        if masked == text:
            return self._pattern.findall(text)
        return [text[slice(*match.span())] for match in self._pattern.finditer(masked)]

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        return (
            array("i", self._to_ids.encode(piece.encode())).tobytes()
            for piece in pieces
        )


def encode_documents(
    docs: DataFrame,
    rank_file: str,
    pattern: str = SPLIT_PATTERN,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row and return its ``doc_id``, ``n_tokens`` and ``ids``, without special tokens.

    ``ids`` is an array or, if ``packed``, a binary column of little-endian 32-bit integers. ``round_trip`` adds
    the decoded ``text``, avoiding the second Python worker that ``decode_documents`` would need.
    Rows are encoded independently, so duplicates and null document ids pass through. An empty text yields no
    token ids, and an empty corpus no rows. Letters and numbers are classified according to Unicode 16.
    """
    worker_codec = WorkerSingleton(
        docs.sparkSession,
        Path(rank_file).read_bytes(),
        partial(BpeCodec, pattern=pattern),
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        codec = worker_codec.get()
        for row in iter_rows(batches):
            ids = codec.encode(row["text"])
            encoded_row = (
                row["doc_id"],
                len(ids),
                ids.astype("<u4").tobytes() if packed else ids,
            )
            yield (*encoded_row, codec.decode(ids)) if round_trip else encoded_row

    schema = f"doc_id long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return map_to_rows(
        texts, encode_batches, f"{schema}, text string" if round_trip else schema
    )


def decode_documents(encoded_docs: DataFrame, rank_file: str) -> DataFrame:
    """Decode each row's ``ids`` (array or packed binary) into a ``text`` column, replacing any existing one.

    Null ``ids`` decode to null. Incomplete UTF-8 sequences decode to U+FFFD, and an unknown id fails the job.
    """
    worker_codec = WorkerSingleton(
        encoded_docs.sparkSession, Path(rank_file).read_bytes(), BpeCodec
    )

    def decode_ids(ids: pa.Scalar) -> str:
        token_ids = (
            ids.values.to_numpy()
            if isinstance(ids, pa.ListScalar)
            else np.frombuffer(ids.as_buffer(), "<u4")
        )
        return worker_codec.get().decode(token_ids)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                chunk = batch[start : start + 256]
                texts = pa.array(
                    [decode_ids(ids) if ids.is_valid else None for ids in chunk["ids"]],
                    pa.string(),
                )
                yield chunk.append_column("text", texts)

    input_df = encoded_docs.drop("text")
    return input_df.mapInArrow(
        decode_batches, input_df.withColumn("text", lit(None).cast("string")).schema
    )
