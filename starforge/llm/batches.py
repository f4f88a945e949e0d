"""Vectorized helpers for processing Arrow batches of text as bytes, words and lines."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Chunks are sized so that intermediate arrays fit in the CPU cache. A fixed per-row overhead
# also caps the row count of a chunk of short texts.
_CHUNK_BYTES = 1 << 19
_ROW_BYTES = 256

# Byte translation tables. Both lowercase A-Z; the second also maps ASCII punctuation to spaces.
LOWERCASE_TABLE = bytes(range(256)).lower()
ALPHANUMERIC_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in LOWERCASE_TABLE
)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each batch via :func:`apply_in_chunks`."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        return apply_in_chunks(func, *columns)

    return F.arrow_udf(process_batch, from_arrow_type(return_type))


def apply_in_chunks(
    func: Callable[..., pa.Array], texts: pa.Array, *extra_arrays: pa.Array
) -> pa.Array:
    """Apply ``func`` to chunks of ``texts`` and any extra arrays, and concatenate the results.

    Null texts are passed as empty strings. Each chunk is about 512 KiB regardless of batch size,
    but a text is never split across chunks.
    """
    arrays = [texts.cast(pa.large_string()).fill_null(""), *extra_arrays]
    chunks = (
        [array[row_slice] for array in arrays] for row_slice in chunk_slices(arrays[0])
    )
    return pa.concat_arrays([func(*chunk) for chunk in chunks])


def chunk_slices(texts: pa.LargeStringArray) -> list[slice]:
    """Return slices that split non-null texts into contiguous chunks of similar byte size."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES) // _CHUNK_BYTES
    )
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode texts as UTF-8, substituting the replacement character for invalid bytes."""
    return [
        raw.decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def utf8_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, and their boundary offsets."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Tokens:
    """Flattened, dictionary-encoded words or lines from a batch of texts.

    Token ``i`` is ``vocabulary[ids[i]]`` and belongs to text ``owners[i]``. Text ``t`` has
    ``counts[t]`` tokens.
    """

    vocabulary: pa.LargeBinaryArray
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def distinct(self) -> np.ndarray:
        """Return the vocabulary as an array of Python bytes."""
        return self.vocabulary.to_numpy(zero_copy_only=False)

    def lengths(self) -> np.ndarray:
        """Return the length of each token in bytes."""
        return pc.binary_length(self.vocabulary).to_numpy()[self.ids]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is stable across batches."""
        vocab_hashes = map(xxhash.xxh3_64_intdigest, self.distinct())
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.ids]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.bincount(self.owners, values, len(self.counts))


def split_words(texts: pa.LargeStringArray, translation_table: bytes) -> Tokens:
    """Apply a byte translation table to the texts, then split them on ASCII whitespace."""
    data, offsets = utf8_bytes(texts)
    translated = pa.py_buffer(data.tobytes().translate(translation_table))
    normalized = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), translated
    )
    return _encode_nonempty_tokens(pc.ascii_split_whitespace(normalized))


def split_lines(texts: pa.LargeStringArray) -> Tokens:
    """Split texts into non-empty lines."""
    return _encode_nonempty_tokens(pc.split_pattern(texts, "\n"))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )


def _encode_nonempty_tokens(token_lists: pa.ListArray) -> Tokens:
    flat_tokens = token_lists.flatten().cast(pa.large_binary())
    is_nonempty = pc.binary_length(flat_tokens).to_numpy() > 0
    encoded = flat_tokens.dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).to_numpy()[is_nonempty]
    counts = np.bincount(text_indices, minlength=len(token_lists))
    return Tokens(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_nonempty],
        text_indices,
        counts,
    )
