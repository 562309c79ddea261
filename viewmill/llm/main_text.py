"""Extract the main text of web pages by removing boilerplate repeated across their host.

Each page is serialised as a token stream: for each text block, an element marker followed by its
words. The streams of a host's distinct pages are concatenated, and their suffix array identifies
the token n-grams that many pages share. These n-grams form the host's template.

Large hosts are sharded. An n-gram that is frequent in the host is frequent in at least one shard,
so the per-shard suffix arrays yield all candidates, and a second pass counts them in every shard
(Savasere, Omiecinski and Navathe, 1995). The template does not depend on the sharding.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from viewmill.llm import arrays
from viewmill.llm.batches import map_texts
from viewmill.llm.frames import skew_join, stage, utf8, with_lookup, with_udf_fields
from viewmill.llm.html_blocks import Block, Zone, extract_text_blocks
from viewmill.llm.shipping import ship_package
from viewmill.llm.suffixes import suffix_ranks
from viewmill.llm.url_filter import extract_host
from viewmill.llm.words import Words, split_words
from viewmill.workspace import cached


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for classifying repeated text as boilerplate.

    A block is removed if template n-grams of length `run_tokens` cover at least `coverage` of its
    words; otherwise it is kept intact. Articles quote and copy each other, so the closer a block is
    to the article, the more of the host's distinct pages must contain an n-gram:

    - `share` of them, and at least two, in a container with no page-specific text;
    - `beside_text_share` for siblings of the page-specific or longest text;
    - `article_share`, and at least `article_pages`, within the article markup.
    """

    run_tokens: int = 6
    coverage: float = 0.6
    share: float = 0.05
    beside_text_share: float = 0.5
    article_share: float = 0.9
    article_pages: int = 8


class _TemplateScope(IntEnum):
    """The widest page region in which an n-gram is frequent enough to count as boilerplate."""

    NOWHERE = 0
    BOXES = 1
    BESIDE_TEXT = 2
    ARTICLE = 3


def extract_main_text(
    pages: DataFrame,
    rules: TemplateRules = TemplateRules(),
    url: str = "url",
    html: str = "html",
    shard_bytes: int = 2**19,
) -> DataFrame:
    """Add each page's main `text`, its `n_chars` and its boilerplate count, `n_template_words`.

    Blocks covered by the host's template are removed. So are blocks marked up as menus, adverts,
    reader comments and similar, since these may not repeat; if a page marks up its article, only
    the article is kept. A page whose content is all template is treated as a duplicate of other
    pages and filtered by markup alone, as is the only page of a host.

    Blocks are decoded, whitespace-normalised and joined with single spaces. Null or empty HTML
    yields an empty text. Pages without a host have no template. Duplicate rows and pages count
    once and get identical texts; ids are ignored. Pages are never truncated, and empty input
    yields empty output. `shard_bytes` is the target size of compressed text per task.
    """
    ship_package(pages.sparkSession)
    stream = map_texts(_packed_streams, "binary", utf8(html)).alias("stream")
    streams = pages.filter(extract_host(url) != "").select(
        extract_host(url).alias("host"), stream
    )
    with cached(streams), cached(
        _assign_shards(streams.dropna(), rules.share, shard_bytes)
    ) as shards:
        templates = stage(_build_host_templates(shards, rules))

    def remove_boilerplate(htmls: pa.Array, host_templates: pa.Array) -> pa.Array:
        return _extract_main_texts(htmls, host_templates, rules)

    lookup = templates.toDF("key", "n_template_words")
    result_type = "text string, n_chars long, n_template_words long"
    extracted = map_texts(
        remove_boilerplate, result_type, utf8(html), col("n_template_words")
    )
    return with_udf_fields(with_lookup(pages, extract_host(url), lookup), extracted)


def _build_host_templates(shards: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return each host's sorted template n-gram hashes, each with its scope in `reach`."""

    def find_candidates(shard: pa.Table) -> pa.Table:
        ngrams = _find_frequent_ngrams(
            _decompress_token_streams(shard), rules.run_tokens, rules.share / 2
        )
        return _build_host_table(shard, ["host", "shards", "pages"], run=ngrams)

    def count_candidates(shard: pa.Table, candidates: pa.Table) -> pa.Table:
        ngrams = np.sort(candidates["run"].to_numpy())
        tokens = _decompress_token_streams(shard if len(ngrams) else shard[:0])
        page_counts = _count_pages_per_ngram(tokens, ngrams, rules.run_tokens)
        return _build_host_table(
            candidates, ["host", "pages"], run=ngrams, found=page_counts
        )

    candidates = (
        shards.groupBy("host", "shard")
        .applyInArrow(find_candidates, "host string, shards long, pages long, run long")
        .distinct()
        .withColumn("shard", explode(sequence(lit(0).cast("long"), col("shards") - 1)))
    )
    page_count, total = col("found"), col("pages")
    in_articles = (page_count >= rules.article_pages) & (
        page_count >= rules.article_share * total
    )
    scope = (
        when(in_articles, _TemplateScope.ARTICLE.value)
        .when(
            page_count >= rules.beside_text_share * total,
            _TemplateScope.BESIDE_TEXT.value,
        )
        .otherwise(_TemplateScope.BOXES.value)
    )
    entry = struct("run", scope.cast("tinyint").alias("reach"))
    return (
        shards.groupBy("host", "shard")
        .cogroup(candidates.groupBy("host", "shard"))
        .applyInArrow(count_candidates, "host string, pages long, run long, found long")
        .groupBy("host", "pages", "run")
        .agg(F.sum("found").alias("found"))
        .filter((page_count >= 2) & (page_count >= rules.share * total))
        .groupBy("host")
        .agg(sort_array(collect_list(entry)).alias("template"))
    )


def _assign_shards(
    streams: DataFrame, min_support: float, shard_bytes: int
) -> DataFrame:
    """Deduplicate streams and add a `shard` id and the host's `shards` and `pages` counts.

    A shard's candidates are the n-grams on at least two of its pages with at least half of
    `min_support`. With at most `pages * min_support / 2` shards, an n-gram that is not a candidate
    in any shard is below `min_support` across the host.
    """
    fingerprint = xxhash64("stream")
    n_shards = least(
        ceil(F.sum("bytes") / shard_bytes), floor(count("*") * min_support / 2)
    )
    host_stats = (
        streams.select("host", fingerprint, octet_length("stream").alias("bytes"))
        .distinct()
        .groupBy("host")
        .agg(count("*").alias("pages"), greatest(n_shards, lit(1)).alias("shards"))
    )
    return (
        skew_join(streams, stage(host_stats), "host")
        .withColumn("shard", pmod(fingerprint, "shards"))
        .transform(_deduplicate_within_batches)
        .repartition("host", "shard")
        .distinct()
    )


def _deduplicate_within_batches(streams: DataFrame) -> DataFrame:
    """Deduplicate each batch to reduce the shuffle size for heavily duplicated pages."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = (
                pa.table(batch)
                .group_by(batch.column_names, use_threads=False)
                .aggregate([])
            )
            yield from table.cast(batch.schema).to_batches()

    return streams.mapInArrow(deduplicate, streams.schema)


def _find_frequent_ngrams(
    tokens: Words, ngram_size: int, min_support: float
) -> np.ndarray:
    """Return hashes of n-grams on at least two pages and a `min_support` fraction of all pages."""
    n_pages = len(tokens.offsets) - 1
    starts = arrays.window_starts(tokens.offsets, ngram_size)
    ranks = suffix_ranks(tokens.ids, tokens.offsets, ngram_size)
    suffix_array = np.sort(ranks[starts] * len(ranks) + starts) % max(len(ranks), 1)
    is_new_ngram = arrays.run_start_mask(ranks[suffix_array])
    is_new_page = is_new_ngram | arrays.run_start_mask(
        arrays.owners(tokens.offsets)[suffix_array]
    )
    pages_per_ngram = np.bincount(np.cumsum(is_new_ngram) - 1, weights=is_new_page)
    frequent_starts = suffix_array[is_new_ngram][
        pages_per_ngram >= max(2, min_support * n_pages)
    ]
    return _hash_ngrams(tokens, frequent_starts, ngram_size)


def _count_pages_per_ngram(
    tokens: Words, ngrams: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count the pages containing each hash in `ngrams`, which must be sorted."""
    starts = arrays.window_starts(tokens.offsets, ngram_size)
    hashes = _hash_ngrams(tokens, starts, ngram_size)
    ngram_idx = np.searchsorted(ngrams, hashes)
    is_match = ngrams.take(ngram_idx, mode="clip") == hashes
    pairs = np.unique(
        arrays.sequence_indices_at(tokens.offsets, starts[is_match]) * len(ngrams)
        + ngram_idx[is_match]
    )
    return np.bincount(pairs % max(len(ngrams), 1), minlength=len(ngrams))


def _extract_main_texts(
    htmls: pa.Array, templates: pa.Array, rules: TemplateRules
) -> pa.Array:
    pages = _parse_pages(htmls)
    templated_pages = np.flatnonzero(templates.is_valid())
    tokens = _tokenize([_serialise_blocks(pages[page]) for page in templated_pages])
    hashes = arrays.RollingHash(tokens.hashes()).of_all(rules.run_tokens).view(np.int64)
    scopes = [np.zeros(len(blocks), np.int8) for blocks in pages]
    for page, start, end in zip(
        templated_pages, tokens.offsets, tokens.offsets[1:], strict=False
    ):
        page_hashes = hashes[start : max(end - rules.run_tokens + 1, start)]
        scopes[page] = _compute_block_scopes(
            pages[page], page_hashes, templates[page].values, rules
        )

    texts, template_word_counts = [], []
    for blocks, block_scopes in zip(pages, scopes, strict=True):
        is_content = _content_by_markup(blocks)
        is_template = block_scopes >= _compute_required_scopes(
            blocks, is_content, block_scopes
        )
        if not (is_content & ~is_template).any():
            is_template &= ~is_content
        texts.append(
            " ".join(blocks[i].text for i in np.flatnonzero(is_content & ~is_template))
        )
        template_word_counts.append(
            sum(_word_count(blocks[i]) for i in np.flatnonzero(is_template))
        )
    return arrays.struct_array(
        text=pa.array(texts, pa.string()),
        n_chars=pa.array(map(len, texts), pa.int64()),
        n_template_words=pa.array(template_word_counts, pa.int64()),
    )


def _compute_block_scopes(
    blocks: Sequence[Block],
    hashes: np.ndarray,
    template: pa.Array,
    rules: TemplateRules,
) -> np.ndarray:
    """Return the widest scope whose n-grams cover each block, given the page's n-gram hashes."""
    ngrams, ngram_scopes = (field.to_numpy() for field in template.flatten())
    ngram_idx = np.minimum(np.searchsorted(ngrams, hashes), len(ngrams) - 1)
    start_scopes = np.where(ngrams[ngram_idx] == hashes, ngram_scopes[ngram_idx], 0)
    n_words = np.array([_word_count(block) for block in blocks], np.int64)
    bounds = arrays.lengths_to_offsets(n_words + 1)
    token_scopes = np.zeros(bounds[-1], np.int8)
    for shift in range(rules.run_tokens):
        window = token_scopes[shift : shift + len(start_scopes)]
        np.maximum(window, start_scopes, out=window)

    scopes = np.zeros(len(blocks), np.int8)
    for scope in range(_TemplateScope.BOXES, token_scopes.max(initial=0) + 1):
        prefix_sums = arrays.lengths_to_offsets(token_scopes >= scope)
        scopes[
            prefix_sums[bounds[1:]] - prefix_sums[bounds[:-1] + 1]
            >= rules.coverage * n_words
        ] = scope
    return scopes


def _compute_required_scopes(
    blocks: Sequence[Block], is_content: np.ndarray, scopes: np.ndarray
) -> list[_TemplateScope]:
    """Return the minimum n-gram scope required to remove each block."""
    content_parents, word_counts = set(), Counter()
    for i in np.flatnonzero(is_content & (scopes < _TemplateScope.BESIDE_TEXT)):
        word_counts[blocks[i].parent] += _word_count(blocks[i])
        if scopes[i] == _TemplateScope.NOWHERE:
            content_parents.add(blocks[i].parent)
    content_parents.update(parent for parent, _ in word_counts.most_common(1))

    def get_required_scope(block: Block) -> _TemplateScope:
        if block.zone is Zone.ARTICLE:
            return _TemplateScope.ARTICLE
        return (
            _TemplateScope.BESIDE_TEXT
            if block.parent in content_parents
            else _TemplateScope.BOXES
        )

    return list(map(get_required_scope, blocks))


def _content_by_markup(blocks: Sequence[Block]) -> np.ndarray:
    in_article = np.array([block.zone is Zone.ARTICLE for block in blocks], bool)
    if in_article.any():
        return in_article
    return np.array(
        [b.zone is Zone.UNMARKED and not b.only_links for b in blocks], bool
    )


def _parse_pages(htmls: pa.Array) -> list[list[Block]]:
    return [
        extract_text_blocks(html.decode("utf-8-sig", "replace"))
        for html in htmls.to_pylist()
    ]


def _word_count(block: Block) -> int:
    return block.text.count(" ") + 1


def _serialise_blocks(blocks: Sequence[Block]) -> bytes:
    return " ".join(f"<{block.element}> {block.text}" for block in blocks).encode()


def _packed_streams(htmls: pa.Array) -> pa.Array:
    """Return each page's token stream, compressed for the shuffle, or null if it has no text."""
    compress = zstandard.ZstdCompressor(level=1).compress
    streams = [
        compress(_serialise_blocks(blocks)) if blocks else None
        for blocks in _parse_pages(htmls)
    ]
    return pa.array(streams, pa.binary())


def _decompress_token_streams(shard: pa.Table) -> Words:
    decompress = zstandard.ZstdDecompressor().decompress
    return _tokenize([decompress(stream) for stream in shard["stream"].to_pylist()])


def _tokenize(streams: Sequence[bytes]) -> Words:
    return split_words(pa.array(streams, pa.large_binary()), b" ")


def _hash_ngrams(tokens: Words, starts: np.ndarray, ngram_size: int) -> np.ndarray:
    return arrays.RollingHash(tokens.hashes()).of(starts, ngram_size).view(np.int64)


def _build_host_table(
    group: pa.Table, constant_cols: Sequence[str], **columns: np.ndarray
) -> pa.Table:
    """Build a table of the group's `constant_cols`, repeated on each row, followed by `columns`."""
    table = group.select(constant_cols).take(np.zeros(len(columns["run"]), np.int64))
    return pa.table({name: table[name] for name in constant_cols} | columns)
