"""Extract the main text of web pages using per-host wrapper induction.

Every page contributes to its host's wrapper. Each task generalises over its own pages map-side, and
only these partial wrappers are shuffled and merged in a salted two-stage aggregation. A skewed host
with a third of all pages therefore does not overload any single task.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, lower, pmod, regexp_extract, xxhash64

from farelake.llm.article import extract_article_blocks
from farelake.llm.columns import readable
from farelake.llm.markup import parse
from farelake.llm.words import iter_slices
from farelake.llm.wrappers import (
    Term,
    decoded,
    serialize_wrapper,
    generalise,
    prune,
    build_page_wrapper,
)
from farelake.runtime import materialize

_WRAPPER_SCHEMA = "host string, wrapper binary"
_PAGES_PER_PARTIAL = 4096
_MERGE_SALTS = 256
_BATCH_ROWS = 256
_WRAPPER_CACHE_SIZE = 256


def infer_wrappers(pages: DataFrame, max_terms: int = 2000) -> DataFrame:
    """Infer and materialize a `wrapper` for each `host` from pages with `url` and `html` columns.

    A wrapper that exceeds `max_terms` is pruned of rare terms with no fixed text, leaving its
    template intact. Pages without a host are grouped under the empty string.
    Use `wrappers.expression(wrappers.decoded(wrapper))` to inspect an inferred wrapper.
    """

    def to_record_batches(
        wrappers: Iterable[tuple[str, Term]],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            (host, serialize_wrapper(prune(wrapper, max_terms)))
            for host, wrapper in wrappers
        )
        for batch_rows in batched(rows, _BATCH_ROWS):
            yield pa.record_batch(
                list(map(list, zip(*batch_rows))), ["host", "wrapper"]
            )

    def infer_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, Term] = {}
        for page_count, (host, html) in enumerate(
            _iter_host_values(batches, "html"), 1
        ):
            wrapper = build_page_wrapper(parse(html))
            wrappers[host] = (
                generalise(wrappers[host], wrapper) if host in wrappers else wrapper
            )
            if page_count % _PAGES_PER_PARTIAL == 0:
                yield from to_record_batches(wrappers.items())
                wrappers = {}
        yield from to_record_batches(wrappers.items())

    def merge_partials(rows: Iterable[tuple[str, bytes]]) -> Term:
        # Prune only after the last partial, or a late-arriving template would always appear rare.
        return reduce(generalise, (decoded(wrapper_bytes) for _, wrapper_bytes in rows))

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_host = groupby(_iter_host_values(batches, "wrapper"), itemgetter(0))
        return to_record_batches((host, merge_partials(rows)) for host, rows in by_host)

    wrappers = (
        _with_host(pages)
        .select("host", "html")
        .mapInArrow(infer_partials, _WRAPPER_SCHEMA)
    )
    for num_salts in (_MERGE_SALTS, 1):
        wrappers = (
            wrappers.repartition("host", pmod(xxhash64("wrapper"), lit(num_salts)))
            .sortWithinPartitions("host", "wrapper")
            .mapInArrow(merge_partition, _WRAPPER_SCHEMA)
        )
    return materialize(wrappers)


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and article `text` per row, with blocks separated by a blank line.

    Character references are decoded, and whitespace within a block is collapsed to one space. If a
    host has no wrapper, one is built from the page itself. Spark broadcasts the wrappers if their
    materialized size allows, and otherwise splits the skewed join partitions of large hosts.

    Null or empty HTML gives empty text. Null or duplicate ids and duplicate rows pass through, and
    empty input gives empty output. Other columns are ignored.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decode_wrapper = lru_cache(_WRAPPER_CACHE_SIZE)(decoded)

        def extract_text(html: str, wrapper_bytes: bytes | None) -> str:
            page = parse(html)
            wrapper = (
                decode_wrapper(wrapper_bytes)
                if wrapper_bytes
                else build_page_wrapper(page)
            )
            return "\n\n".join(extract_article_blocks(wrapper, page))

        for rows in (
            batch[span] for batch in batches for span in iter_slices(batch["html"])
        ):
            texts = map(
                extract_text, rows["html"].to_pylist(), rows["wrapper"].to_pylist()
            )
            passthrough = rows.select(["page_id", "url"])
            yield passthrough.append_column("text", pa.array(texts, pa.string()))

    joined = _with_host(pages, "page_id", "url").join(wrappers, "host", "left")
    schema = joined.select("page_id", "url").schema.add("text", "string")
    return joined.select("page_id", "url", "html", "wrapper").mapInArrow(
        extract_partition, schema
    )


def _with_host(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    host = lower(regexp_extract(readable("url"), "://([^/?#]*)", 1))
    return pages.select(
        *passthrough_cols, host.alias("host"), readable("html").alias("html")
    )


def _iter_host_values(
    batches: Iterator[pa.RecordBatch], value_col: str
) -> Iterator[tuple]:
    for batch in batches:
        for host, value in zip(batch["host"].to_pylist(), batch[value_col]):
            yield host, value.as_py()
