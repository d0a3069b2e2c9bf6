"""Extract the main text of web pages by classifying text blocks with a decision tree."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from starsift.llm.arrays import Batches, map_texts, sanitize_utf8
from starsift.llm.decision_tree import Tree, fit_tree, predict
from starsift.llm.html_blocks import (
    FEATURES,
    compute_block_features,
    extract_text_blocks,
)
from starsift.llm.starter_pages import generate_training_pages


def fit_block_tree(
    labelled_df: DataFrame,
    *,
    max_blocks: int = 100_000,
    max_depth: int = 12,
    min_leaf: int = 5,
) -> Tree:
    """Fit a block classifier on labelled pages with columns (html, main_text).

    Pages are split into blocks on the executors, and a block is labelled positive if it matches a
    line of `main_text`. The tree is fitted on a hash-based sample of at most `max_blocks` blocks.
    Nulls are treated as empty strings. Raises ValueError if the input contains no blocks.
    """
    pages = labelled_df.select(sanitize_utf8("html"), sanitize_utf8("main_text"))
    blocks_df = pages.mapInArrow(
        _label_blocks, "text string, features array<double>, is_main boolean"
    )
    hashed_df = blocks_df.select(
        xxhash64("text", "features").alias("draw"), "features", "is_main"
    )
    sample = hashed_df.orderBy("draw", "is_main").limit(max_blocks).toArrow()
    if not len(sample):
        raise ValueError("The labelled pages have no text to train on")
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_tree(features, sample["is_main"].to_numpy(), max_depth, min_leaf)


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Add a `text` column with the main content of `html`, one block per line in page order.

    Removes markup and boilerplate: menus, site headers, footers, sidebars, notices, adverts, forms
    and comments. Character references are decoded, and whitespace within a block is collapsed to a
    single space. If `tree` is omitted, one is trained on the output of `generate_training_pages`.
    Extraction does not require a shuffle.

    Null or empty pages and pages without main content yield an empty string. Malformed HTML is
    parsed on a best-effort basis, and long pages are not truncated. Duplicate rows and other
    columns (including their nulls) are preserved, and an existing `text` column is overwritten.
    Empty input returns an empty DataFrame.
    """
    if tree is None:
        tree = fit_block_tree(generate_training_pages(pages.sparkSession))
    return pages.withColumn(
        "text", map_texts(partial(_main_texts, tree), "html", "string")
    )


def _label_blocks(batches: Batches) -> Batches:
    for batch in batches:
        for html, main_text in zip(batch["html"], batch["main_text"]):
            if blocks := extract_text_blocks(html.as_py()):
                main_lines = {
                    " ".join(line.split()) for line in main_text.as_py().split("\n")
                }
                columns = {
                    "text": [block.text for block in blocks],
                    "features": compute_block_features(blocks).tolist(),
                    "is_main": [block.text in main_lines for block in blocks],
                }
                yield pa.record_batch(columns)


def _main_texts(tree: Tree, pages: pa.Array) -> pa.Array:
    def extract_page_text(html: str) -> str:
        blocks = extract_text_blocks(html)
        feature_rows = compute_block_features(blocks).tolist()
        return "\n".join(
            block.text for block, row in zip(blocks, feature_rows) if predict(tree, row)
        )

    return pa.array(map(extract_page_text, pages.tolist()), pa.string())
