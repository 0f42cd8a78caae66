"""Helpers for processing Arrow batches of text inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of about ``SLICE_BYTES`` of text to keep per-word arrays small."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // SLICE_BYTES, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into smaller ones by applying ``iter_text_slices`` to its ``text`` column."""
    return (
        batch[text_slice]
        for batch in batches
        for text_slice in iter_text_slices(batch["text"])
    )


def iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch[start : start + chunk_size].to_pylist()


def map_to_rows(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields tuples, buffering its output into size-bounded batches."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def estimate_row_bytes(row: tuple) -> int:
        return sum(
            (
                len(value)
                if isinstance(value, (bytes, str))
                else getattr(value, "nbytes", 32)
            )
            for value in row
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = func(batches)
        for first_row in output_rows:
            buffer = [first_row]
            buffer_bytes = estimate_row_bytes(first_row)
            while buffer_bytes < SLICE_BYTES and (row := next(output_rows, None)):
                buffer.append(row)
                buffer_bytes += estimate_row_bytes(row)
            yield pa.record_batch(list(map(list, zip(*buffer))), arrow_schema)

    return rows.mapInArrow(process_batches, spark_schema)


def build_list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Build an Arrow list array in which row ``i`` holds the next ``counts[i]`` elements of ``values``."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(counts)].astype(np.int32), values
    )


def compute_feature_arrays(
    texts: pa.Array, feature_fn: Callable[[pa.Array], np.ndarray]
) -> pa.Array:
    """Apply ``feature_fn`` to each slice of ``texts`` and return the feature matrix rows as a list array."""
    matrix = np.vstack(
        [feature_fn(texts[text_slice]) for text_slice in iter_text_slices(texts)]
    )
    return build_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def as_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _splitmix64_finalize(state: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> np.uint64(31))


class TokenizedWords:
    """Texts tokenized on ASCII whitespace and dictionary-encoded, so each distinct word is processed only once.

    Tokens are in text order. ``code`` holds each token's index into ``distinct``, and ``text`` its row index.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_non_empty = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_non_empty).dictionary_encode()
        self.distinct = encoded.dictionary
        self.code = as_numpy(encoded.indices)
        self.text = as_numpy(pc.list_parent_indices(tokens).filter(is_non_empty))
        self.counts = np.bincount(self.text, minlength=len(texts))
        self.starts = np.cumsum(self.counts) - self.counts

    def total(self, word_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one value per distinct word, over the tokens of each text."""
        return self.total_of_occurrences(
            np.asarray(word_values, dtype=np.float64)[self.code]
        )

    def total_of_occurrences(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, values, minlength=len(self.counts))

    def window_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width``-word window at each token, truncated at the end of its text."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.code]
        state = hashes.copy()
        for offset in range(1, width):
            same_text = self.text[offset:] == self.text[:-offset]
            state[:-offset] = np.where(
                same_text,
                _splitmix64_finalize(state[:-offset]) + hashes[offset:],
                state[:-offset],
            )
        return _splitmix64_finalize(state).view(np.int64)

    def ngram_sets(self, width: int) -> list[np.ndarray]:
        """Return each text's sorted, distinct n-gram hashes. A non-empty text under ``width`` words is one n-gram."""
        hashes = self.window_hashes(width)
        lengths = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        sorted_hashes = (
            np.sort(hashes[start : start + length])
            for start, length in zip(self.starts, lengths)
        )
        return [
            np.concatenate([ngrams[:1], ngrams[1:][ngrams[1:] != ngrams[:-1]]])
            for ngrams in sorted_hashes
        ]


class BoundedCache:
    """Cache of the bytes computed for each word or piece, holding at most ``limit`` entries between calls.

    The newest entries are evicted first, because frequent words tend to be cached early.
    """

    def __init__(self, limit: int):
        self._limit = limit
        self._known = {}

    def get(
        self, keys: list, compute: Callable[[list], Iterable[bytes]]
    ) -> list[bytes]:
        cache = self._known
        missing_keys = list(set(keys).difference(cache))
        cache.update(zip(missing_keys, compute(missing_keys), strict=True))
        values = list(map(cache.__getitem__, keys))
        while len(cache) > self._limit:
            cache.popitem()
        return values


class WorkerSingleton:
    """An object built lazily from a broadcast file, once per Python worker, and reused across tasks."""

    MAX_FILE_BYTES = 64 << 20

    def __init__(
        self, spark: SparkSession, content: bytes, build: Callable[[bytes], Any]
    ):
        if len(content) > self.MAX_FILE_BYTES:
            raise ValueError(
                f"A file of {len(content)} bytes is too large to broadcast"
            )
        self._shared = spark.sparkContext.broadcast({"content": content})
        self._build = build

    def get(self) -> Any:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["content"])
        return cache["built"]
