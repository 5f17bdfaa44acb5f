"""Tokenize documents and split them into pieces that fit a training sequence."""

import os
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, posexplode
from tokenizers import Tokenizer

from musterbook.llm.arrays import lengths_to_offsets, to_list_array
from musterbook.llm.texts import Texts, hash_slices, text_udf

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Each worker caches token ids for up to this many words (about 70 MB), skipping very long words.
_MAX_CACHED_WORDS = 1_500_000
_MAX_CACHED_WORD_BYTES = 64

# Only distinct words are looked up, so larger chunks save work by containing more repeats.
_CHUNK_BYTES = 2 * 2**20

# Uncached words are encoded in batches, joined by a rare separator that delimits their token ids.
_WORDS_PER_CALL = 128
_WORD_SEPARATOR = b" ^ "

# A tokenizer is assumed to ignore whitespace if it encodes this text the same whole as word by word.
_PROBE_TEXT = (
    " It's 12 34,  a b\tC . .\r\n\x0b\x0ce \N{COMBINING ACUTE ACCENT} end\n\n".encode()
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the result if it exceeds ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids``, packed as ``ID_TYPE``. Every piece except a document's last has ``max_tokens``
    tokens. Null or empty text yields only ``eos_id``. Rows are processed independently, regardless
    of ids or duplicates. Other columns are ignored, and empty input returns no rows. The tokenizer
    file is only needed on the driver.
    """
    if max_tokens < 1:
        raise ValueError("a piece must hold at least one token")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()
    piece_size = max_tokens * ID_TYPE.itemsize

    def tokenize_batch(texts: Texts) -> pa.Array:
        if "encoder" not in broadcast_state.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        encoded = [
            ids + eos_bytes
            for ids in broadcast_state.value["encoder"].encode(texts.values)
        ]
        pieces = [
            [ids[i : i + piece_size] for i in range(0, len(ids), piece_size)]
            for ids in encoded
        ]
        return to_list_array(
            lengths_to_offsets(list(map(len, pieces))),
            pa.array(chain(*pieces), pa.binary()),
        )

    tokenize_udf = text_udf(tokenize_batch, "array<binary>", _CHUNK_BYTES)
    tokenized = docs.select("doc_id", tokenize_udf("text").alias("pieces"))
    return tokenized.select(
        "doc_id", posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("bigint") * max_tokens).alias("start"),
        (length("ids") / ID_TYPE.itemsize).cast("bigint").alias("length"),
        "ids",
    )


class Encoder:
    """Encodes UTF-8 texts as packed token ids, without adding special tokens.

    If the tokenizer uses whitespace only to separate words, token ids are cached per word, which is
    several times faster. Otherwise, each text is encoded whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._packed(_PROBE_TEXT) == b"".join(
            map(self._packed, _PROBE_TEXT.split())
        )
        self._divider = self._ids(_WORD_SEPARATOR)
        self._memory = _WordCache()

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        if not self._by_word:
            return list(map(self._packed, texts))
        words_by_text = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        words = words_by_text.flatten().view(pa.binary()).dictionary_encode()
        ids = self._memory.look_up(words.dictionary, self._encode_words)
        ids_by_text = pa.ListArray.from_arrays(
            words_by_text.offsets, ids.take(words.indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        batches = [
            word_list[i : i + _WORDS_PER_CALL]
            for i in range(0, len(word_list), _WORDS_PER_CALL)
        ]
        return pa.chunked_array(
            map(self._encode_together, batches), pa.binary()
        ).combine_chunks()

    def _encode_together(self, words: list[bytes]) -> pa.Array:
        ids = self._ids(_WORD_SEPARATOR.join([*words, b""]))
        separator_indices = (
            np.flatnonzero(ids == self._divider) if len(self._divider) == 1 else ()
        )
        if len(separator_indices) != len(words):
            return pa.array(map(self._packed, words), pa.binary())
        offsets = (
            np.append(0, separator_indices - np.arange(len(words))).astype(np.int32)
            * ID_TYPE.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.delete(ids, separator_indices)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _ids(self, text: bytes) -> np.ndarray:
        decoded = text.decode(errors="replace")
        (encoding,) = self._tokenizer.encode_batch_fast(
            [decoded], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def _packed(self, text: bytes) -> bytes:
        return self._ids(text).tobytes()


class _WordCache:
    """Array-backed cache of token ids. Lookups binary-search by hash, then compare the full word."""

    def __init__(self):
        self._words = self._ids = pa.array([b""])
        self._hashes = np.zeros(1, np.uint64)
        self._slots = np.zeros(1, np.int32)

    def look_up(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of distinct words, encoding and caching any cache misses."""
        texts = Texts(words.to_numpy(zero_copy_only=False).tolist())
        hashes = hash_slices(texts.buffer, texts.starts, texts.starts + texts.sizes)
        order = np.argsort(hashes)
        words, hashes = words.take(order), hashes[order]
        slots = self._slots[np.searchsorted(self._hashes, hashes, "right") - 1]
        is_miss = pc.not_equal(self._words.take(slots), words)
        ids = pc.replace_with_mask(
            self._ids.take(slots), is_miss, encode(words.filter(is_miss))
        )

        # Frequent words appear early, so a full cache stops accepting entries instead of evicting.
        is_cacheable = np.asarray(is_miss) & (
            texts.sizes[order] <= _MAX_CACHED_WORD_BYTES
        )
        to_cache = np.flatnonzero(is_cacheable)[: _MAX_CACHED_WORDS - len(self._words)]
        if len(to_cache):
            self._remember(words.take(to_cache), hashes[to_cache], ids.take(to_cache))
        return ids.take(np.argsort(order))

    def _remember(self, words: pa.Array, hashes: np.ndarray, ids: pa.Array) -> None:
        insert_positions = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_positions, hashes)
        self._slots = np.insert(
            self._slots, insert_positions, len(self._words) + np.arange(len(words))
        )
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, ids])
