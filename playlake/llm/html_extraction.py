"""Extract the main text of web pages with a bidirectional LSTM that classifies each block in the context of its page.

Training is weakly supervised and needs no manual labels. It uses a bounded sample of the crawl: pages that explicitly
mark up their article, plus synthetic pages that place those articles' paragraphs in other layouts (`page_layouts`).
"""

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm import arrays, lstm
from playlake.llm.html_blocks import FEATURE_BITS, HINTS, Block, split_blocks, vectors
from playlake.llm.page_layouts import PageGenerator

_BOILERPLATE_BITS = sum(
    FEATURE_BITS[tag]
    for tag in "nav menu header footer aside dialog form button select label".split()
) + sum(FEATURE_BITS[f".{kind}"] for kind in HINTS if kind != "content")
_BLOCKS_PER_PASS = 20_000


def fit(
    pages: DataFrame,
    n_sampled: int = 300,
    max_sampled_bytes: int = 100_000,
    n_layouts: int = 3000,
    n_hidden: int = 24,
    n_epochs: int = 5,
    seed: int = 0,
) -> lstm.BiLstm:
    """Train on up to `n_sampled` `pages` (`html`) of at most `max_sampled_bytes` each, plus `n_layouts` synthetic pages.

    Sampling is deterministic and independent of row order. If the table is empty, only synthetic pages are used.
    """
    page_hash = F.xxhash64("html", F.lit(seed))
    is_candidate = (F.pmod(page_hash, F.lit(pages.count() + 1)) < 2 * n_sampled) & (
        F.octet_length("html") <= max_sampled_bytes
    )
    sample_df = (
        pages.where(is_candidate)
        .select("html")
        .distinct()
        .orderBy(page_hash)
        .limit(n_sampled)
    )
    sample_rows = sample_df.select(F.col("html").cast("binary")).collect()
    page_blocks = [
        split_blocks(page.decode(errors="replace")) for (page,) in sample_rows
    ]
    labelled_pages = [
        (blocks, labels)
        for blocks in page_blocks
        if any(labels := list(map(_is_marked_as_article, blocks)))
    ]
    paragraphs = [
        block.text
        for blocks, labels in labelled_pages
        for block in itertools.compress(blocks, labels)
    ]
    generator = PageGenerator(
        paragraphs or [block.text for blocks in page_blocks for block in blocks], seed
    )
    examples = [
        page
        for page in (*labelled_pages, *(generator.page() for _ in range(n_layouts)))
        if page[0]
    ]
    return lstm.train(
        [(vectors([blocks]), np.array(labels)) for blocks, labels in examples],
        n_hidden,
        n_epochs,
        seed,
    )


def _is_marked_as_article(block: Block) -> bool:
    return (
        bool(block.path & FEATURE_BITS["article"])
        and not block.path & _BOILERPLATE_BITS
    )


def extract(model: lstm.BiLstm, pages: Sequence[str | None]) -> list[str]:
    """Return, for each page, the blocks classified as article text, in document order and joined by newlines."""
    page_blocks = [split_blocks(page) for page in pages]
    lengths = np.fromiter(map(len, page_blocks), np.int64)
    texts = []
    for chunk in arrays.slice_by_weight(lengths, _BLOCKS_PER_PASS):
        predictions = iter(
            (model.logits(vectors(page_blocks[chunk]), lengths[chunk]) > 0).tolist()
        )
        texts += (
            "\n".join([block.text for block in blocks if next(predictions)])
            for blocks in page_blocks[chunk]
        )
    return texts


def main_text(model: lstm.BiLstm, html: Column) -> Column:
    """Extract each page's article text, dropping menus, headers, footers, sidebars, notices, adverts, forms and comments.

    Scripts, styles and markup are removed, entities are decoded, and whitespace within a block is collapsed. A `<br>`
    ends a block. Null or empty pages and pages without an article return an empty string, and long pages are not
    truncated. Invalid UTF-8 bytes are replaced with U+FFFD. Pages are processed independently, so duplicate rows get the
    same text, other columns are ignored, and empty input gives an empty result. A block with a predicted probability of
    exactly 0.5 is excluded.
    """

    @F.arrow_udf("string")
    def extract_main_text(pages: pa.Array) -> pa.Array:
        texts = []
        for chunk in arrays.text_slices(pages):
            texts += extract(
                model,
                [
                    page and page.decode(errors="replace")
                    for page in pages[chunk].to_pylist()
                ],
            )
        return pa.array(texts, pa.string())

    return extract_main_text(html.cast("binary"))
