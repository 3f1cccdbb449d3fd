"""Detect and remove documents that contain exact or approximate matches of benchmark items.

Texts and items are compared as word or character sequences, ignoring case and punctuation. A
document is contaminated if any span is within a relative edit distance threshold of an item. The
benchmark index is shipped to the executors, so the documents are never shuffled.

A null or empty text is never contaminated, and a null or too short item matches nothing. Duplicate
items are reported once, but identical items with different ids are all reported. Rows are processed
independently, so null or duplicate ids and duplicate rows pass through. Empty input gives empty
output, and an empty benchmark flags no documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from farelake.llm.cgk import Match, PassageIndex
from farelake.llm.columns import readable
from farelake.llm.words import (
    WordHashes,
    apply_text_udf,
    hash_normalised_chars,
    hash_normalised_words,
)
from farelake.runtime import materialize

_LEAK_FIELDS = ("item_id", "part", "end_word", "edits")
_DENSE_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}"
_UNSPACED_SCRIPTS = _DENSE_SCRIPTS + r"\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"


@dataclass(frozen=True)
class ContaminationConfig:
    """Match thresholds and index size for contamination detection.

    Up to `edit_percent` of a passage's words may be substituted, inserted or deleted; `recall` is
    the target recall for matches at that edit distance. An item is indexed as one passage, or split
    into equal parts if it exceeds `max_words`.

    An item with fewer than `min_words`, or mostly in a script without spaces, is matched by
    character if it has at least `min_chars`; Chinese and Japanese characters count double. An item
    below both minimums is too common to count as a leak.

    A benchmark larger than `index_bytes` is split into shards of that size, one pass per shard.
    """

    edit_percent: int = 20
    recall: float = 0.99
    min_words: int = 5
    max_words: int = 64
    index_bytes: int = 1 << 22
    min_chars: int = 20


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return `doc_id`, `contaminated` and sorted `leaks` for each row. Other columns are ignored.

    Each leak holds the `item_id`, its `part`, the word offset in the document at which the closest
    match ends (`end_word`), and that match's edit distance (`edits`).
    """
    leaks = _with_leaks(docs.select("doc_id", "text"), benchmark, config)
    return leaks.selectExpr(
        "row.doc_id", "size(leaks) > 0 AS contaminated", "sort_array(leaks) AS leaks"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the uncontaminated rows with all columns unchanged."""
    return (
        _with_leaks(docs, benchmark, config).filter("size(leaks) = 0").select("row.*")
    )


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    items = benchmark.select("item_id", readable("text").alias("text")).distinct()
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = -(-total_bytes // config.index_bytes)
    leaks_type = (
        f"array<struct<{', '.join(f'{name}: bigint' for name in _LEAK_FIELDS)}>>"
    )

    rows = docs.select(
        struct("*").alias("row"), array().cast(leaks_type).alias("leaks")
    )
    for shard in range(num_shards):
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        )
        shard_leaks = _build_leaks_column(shard_items.toArrow(), config, leaks_type)
        # Materialize between passes so that only one index is in memory at a time.
        with_text = (materialize(rows) if shard else rows).withColumn(
            "text", col("row.text")
        )
        rows = with_text.select("row", concat("leaks", shard_leaks).alias("leaks"))
    return rows


class _BenchmarkIndex:
    """Passage index over benchmark items, given as (id, word or character hashes) pairs."""

    def __init__(
        self, items: list[tuple[int | None, np.ndarray]], config: ContaminationConfig
    ):
        self._names, passages = [], []
        for item_id, hashes in items:
            parts = np.array_split(hashes, -(-len(hashes) // config.max_words))
            self._names += [(item_id, part) for part in range(len(parts))]
            passages += parts
        self._index = PassageIndex(passages, config.edit_percent, config.recall)

    def found_in(self, hashes: WordHashes) -> list[tuple[tuple, Match]]:
        """Return `((item_id, part), match)` for each match in the hashed texts."""
        return [
            (self._names[match.passage], match) for match in self._index.search(hashes)
        ]


def _build_leaks_column(
    items: pa.Table, config: ContaminationConfig, leaks_type: str
) -> Column:
    item_texts = items["text"].combine_chunks()
    word_items, char_items = [], []
    for item_id, words, chars, dense_count, unspaced_count in zip(
        items["item_id"].to_pylist(),
        hash_normalised_words(item_texts).by_text(),
        hash_normalised_chars(item_texts)[0].by_text(),
        pc.count_substring_regex(item_texts, f"[{_DENSE_SCRIPTS}]").to_pylist(),
        pc.count_substring_regex(item_texts, f"[{_UNSPACED_SCRIPTS}]").to_pylist(),
    ):
        has_min_words = len(words) >= max(config.min_words, 1)
        has_min_chars = len(chars) > 0 and len(chars) + dense_count >= config.min_chars
        if has_min_chars and (not has_min_words or 2 * unspaced_count > len(chars)):
            char_items.append((item_id, chars))
        elif has_min_words:
            word_items.append((item_id, words))
    word_index = _BenchmarkIndex(word_items, config)
    char_index = _BenchmarkIndex(char_items, config) if char_items else None

    def detect_leaks(texts: pa.Array) -> pa.Array:
        leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
        for passage_key, match in word_index.found_in(hash_normalised_words(texts)):
            leaks[match.text].append((*passage_key, match.end, match.edits))
        if char_index:
            hashes, is_word_start = hash_normalised_chars(texts)
            for passage_key, match in char_index.found_in(hashes):
                end_word = np.count_nonzero(
                    is_word_start[hashes.bounds[match.text] :][: match.end]
                )
                leaks[match.text].append((*passage_key, end_word, match.edits))
        return pa.array(
            leaks, pa.list_(pa.struct([(name, pa.int64()) for name in _LEAK_FIELDS]))
        )

    return apply_text_udf(detect_leaks, leaks_type)
