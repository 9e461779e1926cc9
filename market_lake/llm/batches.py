"""Vectorized helpers for processing Arrow batches of text without per-word loops."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from market_lake.session import apply_job_conf


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in order: word i is ``vocabulary[codes[i]]`` in text ``rows[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def with_batch_columns(
    df: DataFrame,
    input_col: Column,
    batch_fn: Callable[[Iterator[pa.Array]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema``, which ``batch_fn`` yields for each batch of ``input_col``."""
    apply_job_conf(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    field_names = return_type.fieldNames()

    @arrow_udf(return_type)
    def batch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in batch_fn(batches):
            yield pa.StructArray.from_arrays(columns, field_names)

    result = batch_udf(input_col)
    return df.withColumns({name: result[name] for name in field_names})


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    encoded = words.filter(non_empty).dictionary_encode()
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(word_lists.offsets))
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), rows[as_numpy(non_empty)]
    )


def as_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array to NumPy, copying only if necessary."""
    return values.to_numpy(zero_copy_only=False)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    encoded = as_numpy(strings.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
