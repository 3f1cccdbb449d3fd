"""Tokenize documents into chunks of token IDs."""

import struct
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from farelake.llm.columns import empty_if_null
from farelake.llm.words import iter_slices

ID_BYTES = 4

_CHUNK_SCHEMA = "piece int, start long, length long, ids binary"
_CHUNK_ARROW_TYPES = {
    "piece": pa.int32(),
    "start": pa.int64(),
    "length": pa.int64(),
    "ids": pa.binary(),
}
# Larger slices deduplicate more words, but a slice needs over ten times its size in memory.
_SLICE_BYTES = 1 << 23
_LETTERS = "".join(char for char in map(chr, range(256)) if char.isalpha())
_PUNCTUATION = '!"#$%&)*,.:;?'
_PROBE_TEXT = f"It's  a\tTest, no?\n\n12 camelCase... (x+y) {_LETTERS}{_PUNCTUATION} {' '.join(_LETTERS)}"


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    max_tokens: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split the result into chunks of `max_tokens`.

    Returns one row per chunk: `doc_id`, `piece` (the zero-based chunk index), `start` (the token
    offset), `length` and `ids` (packed little-endian 32-bit integers). A document's last chunk may
    be shorter. `tokenizer_file` is in the `tokenizers` library format and is read only on the
    driver. Set `by_word` if the tokenizer drops whitespace and splits punctuation from letters:
    each distinct word is then encoded once, which is many times faster.

    Null text is treated as empty and produces one chunk containing `eos_id`. Rows are processed
    independently, so null or duplicate IDs and duplicate rows pass through, and empty input gives
    empty output. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    probe_encoder = _Encoder(tokenizer_json)
    probe_texts = pa.array([_PROBE_TEXT])
    if by_word and probe_encoder.by_word(probe_texts) != probe_encoder.whole(
        probe_texts
    ):
        raise ValueError(f"{tokenizer_file} does not encode a text word by word.")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer_json)
        eos_bytes = _pack_ids([eos_id])
        encode = encoder.by_word if by_word else encoder.whole
        for batch in batches:
            for input_slice in iter_slices(batch["text"], _SLICE_BYTES):
                doc_ids, encoded = batch["doc_id"][input_slice], encode(
                    batch["text"][input_slice]
                )
                for output_slice in iter_slices(encoded):
                    ids = (
                        packed.as_py() + eos_bytes for packed in encoded[output_slice]
                    )
                    yield _pieces(doc_ids[output_slice], ids, max_tokens)
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    text_df = docs.select("doc_id", empty_if_null("text").alias("text"))
    return text_df.mapInArrow(
        tokenize_batches, f"doc_id {text_df.dtypes[0][1]}, {_CHUNK_SCHEMA}"
    )


def _pieces(
    doc_ids: pa.Array, packed_ids: Iterator[bytes], max_tokens: int
) -> pa.RecordBatch:
    doc_indices, chunks = [], []
    for doc_idx, ids in enumerate(packed_ids):
        for chunk_idx, start in enumerate(range(0, len(ids) // ID_BYTES, max_tokens)):
            chunk_bytes = ids[start * ID_BYTES : (start + max_tokens) * ID_BYTES]
            doc_indices.append(doc_idx)
            chunks.append((chunk_idx, start, len(chunk_bytes) // ID_BYTES, chunk_bytes))
    result = pa.RecordBatch.from_struct_array(
        pa.array(chunks, pa.struct(_CHUNK_ARROW_TYPES))
    )
    return result.add_column(
        0, "doc_id", doc_ids.take(pa.array(doc_indices, pa.int64()))
    )


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _to_strings(values: pa.Array) -> Sequence[str]:
    return values.to_numpy(zero_copy_only=False)


def _encode_distinct(
    values: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    dict_array = values.dictionary_encode()
    return encode(dict_array.dictionary).take(dict_array.indices)


class _Encoder:
    """Encodes an array of texts as an array of packed token IDs."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def whole(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        ids = (
            encode(text, add_special_tokens=False).ids for text in _to_strings(texts)
        )
        return pa.array(map(_pack_ids, ids), pa.binary())

    def by_word(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        ids = _encode_distinct(words.flatten(), self._words)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _words(self, words: pa.Array) -> pa.Array:
        """Encode words, using a fast path for runs of Latin letters.

        Normalisation and pre-tokenization cost more than subword merging. For Latin letters they
        reduce to a per-character mapping, so the mapped run is passed directly to the model. Only
        trailing punctuation and all other words go through the full tokenizer pipeline.
        """
        trimmed = pc.ascii_rtrim(words, _PUNCTUATION)
        is_latin = pc.match_substring_regex(trimmed, f"^[{_LETTERS}]+$")
        letters = _encode_distinct(pc.if_else(is_latin, trimmed, ""), self._respelled)
        remainder = pc.if_else(is_latin, pc.utf8_ltrim(words, _LETTERS), words)
        return pc.binary_join_element_wise(
            _encode_distinct(letters, self._merged),
            _encode_distinct(remainder, self.whole),
            b"",
        )

    def _respelled(self, runs: pa.Array) -> pa.Array:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        char_map = list(map(chr, range(256)))
        for letter in _LETTERS:
            normalised = (
                letter if normalizer is None else normalizer.normalize_str(letter)
            )
            char_map[ord(letter)] = "".join(
                part for part, _ in pre_tokenizer.pre_tokenize_str(normalised)
            )
        return pa.array(
            [run.translate(char_map) for run in _to_strings(runs)], pa.string()
        )

    def _merged(self, runs: pa.Array) -> pa.Array:
        token_lists = map(self._tokenizer.model.tokenize, _to_strings(runs))
        return pa.array(
            [_pack_ids([token.id for token in tokens]) for tokens in token_lists],
            pa.binary(),
        )
