"""Extract the main text of web pages by removing boilerplate shared across a host's pages.

Each page is tokenized into words and block tags. Suffix arrays over size-limited groups of a host's pages give the
number of distinct pages containing each n-gram, and these counts are summed per host. Blocks covered by repeated
n-grams are removed as site template, while unique content is retained. Rotating ads and user comments do not
repeat, so blocks are also filtered using the page's own markup.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.llm.corpus import broadcast_if_small, text_or_empty
from tallycast.llm.html_blocks import Block, Role, page_blocks
from tallycast.llm.suffix_array import index_ngrams, count_pages_sharing_ngrams
from tallycast.llm.words import (
    ROW_BYTES,
    sizes_to_offsets,
    enumerate_groups,
    split_words,
    split_text_batches,
)
from tallycast.workspace import materialize

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"

# `main` holds the indices of a page's main blocks. `content` hashes those blocks, and `version` hashes all blocks.
PARSED_ARROW_SCHEMA = pa.schema(
    {
        "content": pa.binary(),
        "version": pa.binary(),
        "in_article": pa.bool_(),
        "main": pa.list_(pa.int32()),
        "n_tokens": pa.list_(pa.int32()),
        "n_chars": pa.list_(pa.int32()),
        "text": pa.string(),
    }
)
PARSED_SCHEMA = (
    "page_id bigint, url string, host string, content binary, version binary, in_article boolean, main array<int>, "
    "n_tokens array<int>, n_chars array<int>, text string"
)
NGRAM_SCHEMA = "host string, run bigint, n_pages bigint, places array<struct<row: bigint, start: bigint, needed: bigint>>"
NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for classifying a block as part of the site template.

    N-grams of `min_run` tokens must cover at least `min_cover` of the block and appear on at least `min_pages`
    distinct pages of the host. This threshold does not scale with host size, since each section of a site may have
    its own template. Articles quote and reprint each other, so n-grams inside article markup must instead appear on
    at least `min_article_pages` pages and `min_article_share` of the host's pages.
    """

    min_run: int = 6
    min_cover: float = 0.7
    min_pages: int = 3
    min_article_pages: int = 8
    min_article_share: float = 0.9


def extract_main_text(
    pages: DataFrame, rules: TemplateRules = TemplateRules(), group_bytes: int = 2 << 20
) -> DataFrame:
    """Return `page_id`, `url` and the extracted `text` for each input row of `page_id`, `url` and `html`.

    Blocks are separated by a blank line. Each suffix array covers about `group_bytes` of a host's text. This limits
    task memory without affecting the result, because n-gram counts are aggregated over the whole host.

    Null or empty HTML yields empty text. A page without a host has no other pages to compare against, so only its
    markup is used. Pages with identical content are counted once, so duplicate rows and mirrors keep their text and
    each produce an output row. Extra columns are ignored.
    """
    host = F.lower(F.regexp_extract(text_or_empty("url"), HOST_PATTERN, 1))
    id_columns = F.col("page_id").cast("bigint"), F.col("url").cast("string")
    raw_pages = pages.select(
        *id_columns, host.alias("host"), text_or_empty("html").alias("text")
    )
    parsed = materialize(
        raw_pages.mapInArrow(_parse_pages, PARSED_SCHEMA).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )

    ngrams = _count_ngrams(
        _with_candidate_ngrams(
            _select_comparable_pages(parsed, rules), rules, group_bytes
        ),
        rules,
        group_bytes,
    )
    trimmed = _trim_pages(parsed, _find_template_starts(ngrams, rules), rules)
    parsed = parsed.join(
        _materialize_for_join(trimmed, F.size("kept") + 1), ["host", "content"], "left"
    )
    blocks = parsed.select(
        "page_id", "url", F.coalesce("kept", "main").alias("kept"), "text"
    )
    return blocks.mapInArrow(_join_blocks, "page_id bigint, url string, text string")


def remove_template_blocks(
    pages: list[list[Block]], rules: TemplateRules = TemplateRules()
) -> list[list[Block]]:
    """Return each page's main blocks for a single in-memory site, using the same rules as `extract_main_text`."""
    parsed = list(map(_build_parsed_row, pages))
    distinct_pages = {
        page["content"]: page
        for page in sorted(parsed, key=lambda page: page["version"])
    }
    tokens = split_words(
        pa.array([page["text"] for page in distinct_pages.values()], pa.large_string())
    )
    n_pages = np.split(
        count_pages_sharing_ngrams(tokens.encoded()[1], tokens.bounds, rules.min_run),
        tokens.bounds[1:-1],
    )
    article_threshold = max(
        rules.min_article_pages, rules.min_article_share * len(distinct_pages)
    )
    retained_indices = {
        content: _select_retained_blocks(
            page,
            counts >= (article_threshold if page["in_article"] else rules.min_pages),
            rules,
        )
        for (content, page), counts in zip(distinct_pages.items(), n_pages)
    }
    return [
        [blocks[i] for i in retained_indices[page["content"]]]
        for blocks, page in zip(pages, parsed)
    ]


def _parse_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        metadata = batch.drop_columns("text")
        pages = pa.RecordBatch.from_pylist(
            [
                _build_parsed_row(page_blocks(html))
                for html in batch["text"].to_pylist()
            ],
            PARSED_ARROW_SCHEMA,
        )
        yield pa.record_batch(
            metadata.columns + pages.columns,
            names=metadata.column_names + pages.column_names,
        )


def _build_parsed_row(blocks: list[Block]) -> dict:
    """Build a `PARSED_ARROW_SCHEMA` row. Main blocks are those in the narrowest region marked up as content."""
    role = max([Role.UNDECLARED, *(block.role for block in blocks)])
    main_indices = [i for i, block in enumerate(blocks) if _is_main_block(block, role)]
    lines = [f"<{block.tag}> {block.text} </>" for block in blocks]
    text = "\n".join(lines).encode()
    return {
        "content": xxhash.xxh3_128_digest(
            "\n".join(
                f"{role}{blocks[i].is_link}{lines[i]}" for i in main_indices
            ).encode()
        ),
        "version": xxhash.xxh3_128_digest(text),
        "in_article": role == Role.ARTICLE,
        "main": main_indices,
        "n_tokens": [line.count(" ") + 1 for line in lines],
        "n_chars": [len(block.text) for block in blocks],
        "text": text,
    }


def _join_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of `text` listed in `kept`, stripping their tags."""
    for batch in split_text_batches(batches):
        pages = zip(
            (text.split("\n") for text in batch["text"].to_pylist()),
            batch["kept"].to_pylist(),
        )
        texts = [
            "\n\n".join(
                lines[i].partition(" ")[2].removesuffix(" </>") for i in indices
            )
            for lines, indices in pages
        ]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _select_comparable_pages(parsed: DataFrame, rules: TemplateRules) -> DataFrame:
    """Deduplicate pages by host and content, keeping only hosts with enough distinct pages.

    Adds `needed`, the number of pages an n-gram must appear on to count as template.
    """
    contents = parsed.filter(F.col("host") != "").groupBy(
        "host", "content", "in_article", F.size("main").alias("size")
    )
    contents = materialize(
        contents.agg(
            F.max_by("row", "version").alias("chosen"), F.count("*").alias("n_copies")
        )
    )
    duplicates = contents.filter("n_copies > 1").select("host", "content", "chosen")
    only_articles = F.every(F.col("in_article") | (F.col("size") == 0))
    hosts = contents.groupBy("host").agg(
        F.count("*").alias("host_pages"), only_articles.alias("only_articles")
    )
    hosts = hosts.filter(
        F.col("host_pages") >= min(rules.min_pages, rules.min_article_pages)
    )
    pages = parsed.join(
        _materialize_for_join(duplicates), ["host", "content"], "left"
    ).filter("chosen IS NULL OR chosen = row")
    page_threshold = F.when(
        F.col("in_article"), _article_page_threshold(rules)
    ).otherwise(rules.min_pages)
    return pages.join(_materialize_for_join(hosts), "host").withColumn(
        "needed", page_threshold
    )


def _article_page_threshold(rules: TemplateRules) -> Column:
    return F.greatest(
        F.lit(rules.min_article_pages),
        F.ceil(F.col("host_pages") * rules.min_article_share),
    )


def _with_candidate_ngrams(
    pages: DataFrame, rules: TemplateRules, group_bytes: int
) -> DataFrame:
    """Add `suspects`, the candidate template n-grams, for article-only hosts, dropping such hosts if they have none.

    Each group emits only the amount by which an n-gram's page count exceeds a baseline fraction of the group. The
    summed excess plus that fraction of the host's pages is an upper bound on the true count, so few n-grams are
    shuffled and there are no false negatives.
    """
    baseline_fraction = 0.6 * rules.min_article_share

    def count_excess_pages(group: pa.RecordBatch) -> dict:
        hashes, n_pages, _, _ = _hash_ngrams(group["text"], rules.min_run)
        excess = n_pages - int(baseline_fraction * len(group))
        ngrams = hashes[excess > 0]
        host_pages = group["host_pages"][0]
        return {
            "run": ngrams,
            "excess": excess[excess > 0],
            "host_pages": pa.repeat(host_pages, len(ngrams)),
        }

    articles = pages.filter("only_articles").select("host", "text", "host_pages")
    ngrams = _map_groups(
        articles,
        count_excess_pages,
        "host string, run bigint, excess bigint, host_pages bigint",
        group_bytes,
    )
    ngrams = ngrams.groupBy("host", "host_pages", "run").agg(
        F.sum("excess").alias("excess")
    )
    ngrams = ngrams.filter(
        F.col("excess") + F.ceil(F.col("host_pages") * baseline_fraction)
        >= _article_page_threshold(rules)
    )
    candidates = ngrams.groupBy("host").agg(F.collect_list("run").alias("suspects"))
    pages = pages.join(
        _materialize_for_join(candidates, F.size("suspects")), "host", "left"
    )
    return pages.filter("NOT only_articles OR suspects IS NOT NULL")


def _count_ngrams(
    pages: DataFrame, rules: TemplateRules, group_bytes: int
) -> DataFrame:
    """Materialize `NGRAM_SCHEMA` rows: each n-gram's page count per group and its occurrences overlapping main blocks."""

    def count_group(group: pa.RecordBatch) -> dict:
        hashes, n_pages, ngram_ids, bounds = _hash_ngrams(group["text"], rules.min_run)
        is_candidate = n_pages > 0
        if group["only_articles"][0].as_py():
            is_candidate &= pc.is_in(hashes, group["suspects"][0].values).to_numpy(
                zero_copy_only=False
            )
        starts = np.flatnonzero(is_candidate[ngram_ids])
        main_prefix_sums = sizes_to_offsets(_main_token_mask(group))
        starts = starts[
            main_prefix_sums[starts + rules.min_run] > main_prefix_sums[starts]
        ]
        starts = starts[np.argsort(ngram_ids[starts], kind="stable")]
        page_indices = np.searchsorted(bounds, starts, "right") - 1
        fields = (
            group["row"].take(page_indices),
            pa.array(starts - bounds[page_indices]),
            group["needed"].take(page_indices),
        )
        offsets = sizes_to_offsets(
            np.bincount(ngram_ids[starts], minlength=len(is_candidate))[is_candidate]
        ).astype(np.int32)
        occurrences = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["row", "start", "needed"])
        )
        return {
            "run": hashes[is_candidate],
            "n_pages": n_pages[is_candidate],
            "places": occurrences,
        }

    pages = pages.select(
        "host", "text", "row", "main", "n_tokens", "needed", "only_articles", "suspects"
    )
    return materialize(_map_groups(pages, count_group, NGRAM_SCHEMA, group_bytes))


def _find_template_starts(ngrams: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return, per `row`, the start offsets (`starts`) of n-grams whose host-wide page count meets the threshold."""
    totals = ngrams.groupBy("host", "run").agg(F.sum("n_pages").alias("total"))
    totals = totals.filter(
        F.col("total") >= min(rules.min_pages, rules.min_article_pages)
    )
    occurrences = ngrams.join(_materialize_for_join(totals), ["host", "run"]).select(
        "total", F.inline("places")
    )
    return (
        occurrences.filter("total >= needed")
        .groupBy("row")
        .agg(F.collect_list("start").alias("starts"))
    )


def _trim_pages(
    parsed: DataFrame, template_starts: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return `host`, `content` and the retained block indices (`kept`) for pages with any main block removed."""
    schema = pa.schema(
        {"host": pa.string(), "content": pa.binary(), "kept": pa.list_(pa.int32())}
    )

    def trim_page(page: dict) -> dict:
        is_covered = np.zeros(sum(page["n_tokens"]), bool)
        is_covered[np.add.outer(page.pop("starts"), np.arange(rules.min_run))] = True
        return page | {"kept": _select_retained_blocks(page, is_covered, rules)}

    def trim_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = (trim_page(page.as_py()) for page in batch.to_struct_array())
            yield pa.RecordBatch.from_pylist(
                [page for page in pages if page["kept"] != page["main"]], schema
            )

    metadata = parsed.select(
        "row", "host", "content", "in_article", "main", "n_tokens", "n_chars"
    )
    return metadata.join(template_starts, "row").mapInArrow(
        trim_batches, "host string, content binary, kept array<int>"
    )


def _select_retained_blocks(
    page: dict, is_covered: np.ndarray, rules: TemplateRules
) -> list[int]:
    """Return the indices of the main blocks to retain, given a mask of the tokens covered by repeated n-grams.

    A page that would lose at least half of its article, or all of its text, is treated as a reprint and retains all
    of its main blocks.
    """
    main_indices = page["main"]
    n_tokens = np.array(page["n_tokens"], int)
    n_chars = page["n_chars"]
    is_template = (
        np.diff(sizes_to_offsets(is_covered)[sizes_to_offsets(n_tokens)])
        >= rules.min_cover * n_tokens
    )
    retained_indices = [i for i in main_indices if not is_template[i]]
    retained_fraction = sum(n_chars[i] for i in retained_indices) / max(
        sum(n_chars[i] for i in main_indices), 1
    )
    return (
        retained_indices
        if retained_fraction > (0.5 if page["in_article"] else 0)
        else main_indices
    )


def _map_groups(
    pages: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    group_bytes: int,
) -> DataFrame:
    """Apply `func` to each group of pages and prepend `host`. Groups are built within partitions to avoid a shuffle."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, slices in groupby(
            _iter_group_slices(batches, group_bytes), lambda item: item[0]
        ):
            group = pa.concat_batches([batch for _, batch in slices])
            result = pa.record_batch(func(group))
            yield result.add_column(0, "host", pa.repeat(group["host"][0], len(result)))

    return pages.sortWithinPartitions("host").mapInArrow(map_partition, schema)


def _iter_group_slices(
    batches: Iterable[pa.RecordBatch], group_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (group id, slice) pairs from batches sorted by host. A group ends at a new host or at `group_bytes`."""
    group_id, current_host, current_bytes = 0, None, 0
    for batch in batches:
        group_ids = []
        for host, text_bytes in zip(
            batch["host"].to_pylist(), pc.binary_length(batch["text"]).to_pylist()
        ):
            if host != current_host or current_bytes >= group_bytes:
                group_id = group_id + 1
                current_host = host
                current_bytes = 0
            current_bytes += text_bytes + ROW_BYTES
            group_ids.append(group_id)
        unique_ids, offsets, sizes = np.unique(
            group_ids, return_index=True, return_counts=True
        )
        yield from zip(unique_ids, map(batch.slice, offsets, sizes))


def _hash_ngrams(
    texts: pa.Array, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct n-gram's hash and page count, the n-gram id starting at each token, and the page bounds."""
    tokens = split_words(texts)
    words, token_ids = tokens.encoded()
    ngram_ids, n_pages = index_ngrams(token_ids, tokens.bounds, ngram_size)
    token_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64
    )[token_ids]
    rolling_hashes = token_hashes.copy()
    for offset in range(1, ngram_size):
        rolling_hashes *= NGRAM_HASH_MULTIPLIER
        rolling_hashes[:-offset] += token_hashes[offset:]
    hashes = np.zeros(len(n_pages), np.int64)
    hashes[ngram_ids] = rolling_hashes.view(np.int64)
    return hashes, n_pages, ngram_ids, tokens.bounds


def _main_token_mask(pages: pa.RecordBatch) -> np.ndarray:
    """Return a mask over the concatenated tokens of all pages that is true for tokens in a main block."""
    block_offsets = sizes_to_offsets(pages["n_tokens"].value_lengths().to_numpy())
    page_indices, _ = enumerate_groups(pages["main"].value_lengths().to_numpy())
    is_main = np.zeros(block_offsets[-1], bool)
    is_main[block_offsets[page_indices] + pages["main"].flatten().to_numpy()] = True
    return np.repeat(is_main, pages["n_tokens"].flatten().to_numpy())


def _materialize_for_join(df: DataFrame, row_weight: int | Column = 1) -> DataFrame:
    """Materialize `df` and broadcast it if it is small, counting each row as `row_weight` narrow rows."""
    table = materialize(df)
    return broadcast_if_small(
        table, table.agg(F.sum(F.lit(row_weight))).first()[0] or 0
    )


def _is_main_block(block: Block, role: Role) -> bool:
    """Check whether a block is main content. Link-only blocks outside an article are treated as navigation."""
    return block.role == role and (role == Role.ARTICLE or not block.is_link)
