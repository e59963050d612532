"""Extract the main text of web pages with a recurrent model that labels each leaf block using full-page context."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from cabstand.llm.arrays import slice_texts
from cabstand.llm.block_labeller import BlockLabeller, BlockFeatures
from cabstand.llm.corpus import bounded_sample
from cabstand.llm.html_blocks import ARTICLE, MAIN, extract_leaf_blocks
from cabstand.llm.page_layouts import PageComposer

SAMPLE_PAGES = 192
SAMPLE_PAGE_BYTES = 200_000
SYNTHETIC_PAGES = 1280
EPOCHS = 4

_TRAINING_BLOCKS = 64
_HTML_BATCH_BYTES = 2 * 1024 * 1024


def fit_labeller(
    pages_df: DataFrame,
    html_column: str = "html",
    sample_pages: int = SAMPLE_PAGES,
    sample_page_bytes: int = SAMPLE_PAGE_BYTES,
    composed_pages: int = SYNTHETIC_PAGES,
    seed: int = 0,
) -> BlockLabeller:
    """Train on up to ``sample_pages`` pages of at most ``sample_page_bytes`` each, without manual labels.

    Sampled pages with article markup are weakly labelled from that markup. The sampled text is also used to generate
    ``composed_pages`` synthetic pages, so the model is usable even if the table is empty or has no article markup.
    """
    html_df = pages_df.select(pages_df[html_column].cast("string").alias("html"))
    sample = bounded_sample(
        html_df.filter(octet_length("html") <= sample_page_bytes), sample_pages
    )
    parsed_pages = [
        extract_leaf_blocks(page) for page in dict.fromkeys(sample["html"].to_pylist())
    ]
    examples = []
    for blocks in parsed_pages:
        # Train on only the start and end of a long page, where the article/boilerplate boundaries are.
        del blocks[_TRAINING_BLOCKS // 2 : -_TRAINING_BLOCKS // 2]
        labels = [
            block.element.cues - {MAIN} == {ARTICLE} and block.link_share < 1
            for block in blocks
        ]
        if any(labels):
            examples.append((blocks, labels))
    composer = PageComposer(
        [block.text for blocks in parsed_pages for block in blocks], seed
    )
    examples += [composer.compose() for _ in range(composed_pages)]
    return BlockLabeller(seed).fit(
        [(BlockFeatures.of([blocks]), np.array(labels)) for blocks, labels in examples],
        EPOCHS,
    )


def extract_main_text(
    pages_df: DataFrame,
    labeller: BlockLabeller,
    html_column: str = "html",
    output_column: str = "text",
) -> DataFrame:
    """Add or replace ``output_column`` with each page's main content blocks, one per line.

    Every block is labelled, even on long or malformed pages, and no shuffle is needed. Null or empty HTML, or a page
    without main text, produces an empty string. Duplicate rows and other columns are preserved, and empty input
    returns an empty DataFrame.
    """

    @arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        chunks = slice_texts(html, _HTML_BATCH_BYTES)
        return pa.concat_arrays(
            [
                pa.array(
                    extract_main_text_batch(chunk.to_pylist(), labeller), pa.string()
                )
                for chunk in chunks
            ]
        )

    return pages_df.withColumn(
        output_column, extract(pages_df[html_column].cast("string"))
    )


def extract_main_text_batch(
    html_pages: list[str | None], labeller: BlockLabeller
) -> list[str]:
    parsed_pages = [extract_leaf_blocks(page or "") for page in html_pages]
    is_main = iter(labeller.is_main(BlockFeatures.of(parsed_pages)).tolist())
    return [
        "\n".join([block.text for block in blocks if next(is_main)])
        for blocks in parsed_pages
    ]
