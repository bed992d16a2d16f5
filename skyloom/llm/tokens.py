"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import functools
import json
import os
from collections.abc import Iterator
from itertools import batched, pairwise, product
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import AddedToken, Tokenizer

from skyloom.errors import require
from skyloom.llm.words import split_text_batches, to_utf8_bytes

ID_TYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 1_300_000

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_ARROW_PIECE_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_ENCODING_BATCH_BYTES = 4 << 20
_CACHE_RETENTION_RATIO = 0.75
_WORDS_PER_CALL = 256
_PROBE_TEXT = " It's  a\tplain,\n\nsmall test: 12 3 . , é \u0301e\r\n\v\fend ".encode()
_LETTER_PAIRS = "".join(map("".join, product(ascii_lowercase, repeat=2)))


def _encode_text(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    (encoded,) = tokenizer.encode_batch_fast(
        [text.decode(errors="replace")], add_special_tokens=False
    )
    return np.array(encoded.ids, ID_TYPE)


def _build_plain_word_tokenizer(tokenizer: Tokenizer) -> Tokenizer:
    """Return ``tokenizer`` without its normalizer and pre-tokenizer if they are no-ops on lowercase ASCII words."""
    normalized = (
        tokenizer.normalizer.normalize_str(_LETTER_PAIRS)
        if tokenizer.normalizer
        else _LETTER_PAIRS
    )
    pre_tokens = (
        tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        if tokenizer.pre_tokenizer
        else []
    )
    if [token for token, _ in pre_tokens] != [_LETTER_PAIRS]:
        return tokenizer
    return Tokenizer.from_str(
        json.dumps(
            json.loads(tokenizer.to_str()) | {"normalizer": None, "pre_tokenizer": None}
        )
    )


class Encoder:
    """Encodes texts as little-endian 32-bit token ids, without adding special tokens.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids. Each distinct word is
    then encoded once and cached, which is several times faster. A probe text detects whether this applies.
    """

    def __init__(self, definition: str, cached_words: int = WORD_CACHE_SIZE) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._cached_words = cached_words
        text_ids, *word_ids = (
            _encode_text(self._tokenizer, text).tobytes()
            for text in (_PROBE_TEXT, *_PROBE_TEXT.split())
        )
        self._by_word = text_ids == b"".join(word_ids)
        if self._by_word:
            self._tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])
            self._plain_tokenizer = _build_plain_word_tokenizer(self._tokenizer)

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        if not self._by_word:
            return [_encode_text(self._tokenizer, text).tobytes() for text in texts]
        if len(self._known) > self._cached_words:
            # Evict the newest entries, since frequent words tend to be cached first.
            while len(self._known) > _CACHE_RETENTION_RATIO * self._cached_words:
                self._known.popitem()
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.large_binary()).view(pa.large_string())
        )
        words = word_lists.values.view(pa.large_binary()).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        ids = np.fromiter(
            map(self._known.get, distinct_words), object, len(distinct_words)
        )
        is_cache_miss = np.equal(ids, None)
        new_words = distinct_words[is_cache_miss]
        is_plain = np.fromiter(map(bytes.isalpha, new_words), bool) & np.fromiter(
            map(bytes.islower, new_words), bool
        )
        for tokenizer, words_to_encode in (
            (self._plain_tokenizer, new_words[is_plain]),
            (self._tokenizer, new_words[~is_plain]),
        ):
            for word_batch in batched(words_to_encode, _WORDS_PER_CALL):
                self._learn(tokenizer, word_batch)
        ids[is_cache_miss] = np.fromiter(map(self._known.get, new_words), object)
        ids_per_text = pa.ListArray.from_arrays(
            word_lists.offsets, pa.array(ids, pa.large_binary()).take(words.indices)
        )
        return pc.binary_join(
            ids_per_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _learn(self, tokenizer: Tokenizer, words: tuple[bytes, ...]) -> None:
        """Encode ``words`` in one call and cache their ids, using the newline special token as a delimiter."""
        ids = _encode_text(tokenizer, b"\n".join([b"", *words, b""]))
        delimiter_offsets = np.flatnonzero(ids == ids[0]) * ID_TYPE.itemsize
        id_bytes = ids.tobytes()
        self._known.update(
            zip(
                words,
                [
                    id_bytes[start + ids.itemsize : end]
                    for start, end in pairwise(delimiter_offsets.tolist())
                ],
            )
        )


def _get_worker_encoder(shared: Broadcast) -> Encoder:
    """Return this worker's encoder, stored on the broadcast value so its cache persists across tasks but not jobs."""
    if "encoder" not in shared.value:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        shared.value["encoder"] = Encoder(shared.value["definition"])
    return shared.value["encoder"]


def _tokenize_and_split(
    shared: Broadcast, end_id: int, max_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    eos_bytes = np.array([end_id], ID_TYPE).tobytes()
    max_chunk_bytes = max_tokens * ID_TYPE.itemsize
    for batch in split_text_batches(batches, _ENCODING_BATCH_BYTES):
        rows = []
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(),
            _get_worker_encoder(shared)(to_utf8_bytes(batch["text"])),
        ):
            ids += eos_bytes
            for chunk_index, start in enumerate(range(0, len(ids), max_chunk_bytes)):
                chunk = ids[start : start + max_chunk_bytes]
                rows.append(
                    (
                        doc_id,
                        chunk_index,
                        chunk_index * max_tokens,
                        len(chunk) // ID_TYPE.itemsize,
                        chunk,
                    )
                )
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _ARROW_PIECE_TYPE))


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each row's text, append ``end_id``, and split the result into chunks if it exceeds ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). Null or empty text yields only ``end_id``, and duplicate rows yield duplicate
    chunks. ``tokenizer_path`` points to a ``tokenizers`` JSON file, which only needs to exist on the driver.
    """
    require(max_tokens >= 1, "a piece needs room for a token")
    require(
        Path(tokenizer_path).is_file(), f"tokenizer {tokenizer_path} does not exist"
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.mapInArrow(
        functools.partial(_tokenize_and_split, tokenizer_broadcast, end_id, max_tokens),
        _PIECE_SCHEMA,
    )
