"""Extract the main text of web pages with a conditional random field that labels leaf blocks as article or boilerplate."""

import zlib
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from bidlane.llm.block_features import extract_block_features, extract_tagged_main_text
from bidlane.llm.crf import ChainModel, fit_chain_model
from bidlane.llm.page_blocks import Page
from bidlane.llm.page_layouts import SyntheticPage
from bidlane.llm.tables import (
    configure_arrow_batch_size,
    sample_training_rows,
    sanitize_text,
)
from bidlane.sources.scratch import materialize

_LABELLED_SCHEMA = pa.schema({"html": pa.string(), "main_text": pa.string()})
_CHAIN_SCHEMA = pa.schema(
    {"features": pa.list_(pa.list_(pa.string())), "labels": pa.list_(pa.bool_())}
)


def label_pages(
    pages: DataFrame, sample_pages: int = 400, layouts_per_page: int = 3, seed: int = 0
) -> DataFrame:
    """Build a materialized training set of `html` and `main_text` from an unlabelled crawl.

    About `sample_pages` pages are sampled. Those with `article` or `main` tags are labelled from that markup. Each
    page's words are also used to generate `layouts_per_page` synthetic pages with known main text, or more if the
    crawl is smaller than the sample size. Sampled pages are deduplicated. Null pages, pages without words and empty
    input produce no rows.
    """
    html_df = pages.select("page_id", sanitize_text("html"))
    sample_df = materialize(
        sample_training_rows(html_df, "page_id", sample_pages, seed)
        .select("html")
        .distinct()
    )
    num_layouts = round(sample_pages * layouts_per_page / max(sample_df.count(), 1))

    def generate_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for html in (value.as_py() for batch in batches for value in batch["html"]):
            page, base_seed = Page(html), zlib.crc32(html.encode()) + seed
            words = [
                word
                for block in page.blocks
                for word in block.text.split()
                if word != "©"
            ]
            synthetic_pages = (
                SyntheticPage(words, base_seed + i)
                for i in range(num_layouts if words else 0)
            )
            rows = [
                {"html": synthetic.html, "main_text": synthetic.main_text}
                for synthetic in synthetic_pages
            ]
            if tagged_lines := extract_tagged_main_text(page):
                rows.append({"html": html, "main_text": "\n".join(tagged_lines)})
            yield pa.RecordBatch.from_pylist(rows, _LABELLED_SCHEMA)

    return materialize(
        sample_df.mapInArrow(generate_examples, "html string, main_text string")
    )


def fit_extractor(
    labelled_df: DataFrame, max_pages: int = 2_000, seed: int = 0
) -> ChainModel:
    """Train the extractor on up to about `max_pages` pages. `main_text` holds the article blocks of `html`, one per line.

    Null pages and articles are treated as empty. Each page is one sequence, regardless of length. A model trained on
    empty input extracts no text.
    """

    def build_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _build_labelled_chain(row["html"], row["main_text"])
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, _CHAIN_SCHEMA).append_column(
                "order", batch["order"]
            )

    examples = labelled_df.select(sanitize_text("html"), sanitize_text("main_text"))
    sample_df = sample_training_rows(
        examples.withColumn("order", xxhash64("html", "main_text")),
        "order",
        max_pages,
        seed,
    )
    table = sample_df.mapInArrow(
        build_sequences,
        "features array<array<string>>, labels array<boolean>, order long",
    ).toArrow()
    table = table.sort_by("order")
    return fit_chain_model(
        table["features"].combine_chunks(), table["labels"].combine_chunks()
    )


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Replace the `html` column with a `text` column holding the article blocks in order, one per line.

    Character references are decoded, and whitespace within a block, including `<br>`, is collapsed to one space. Null
    pages and pages without an article produce an empty string. Each page is processed by a single task, in time
    linear in its size. An existing `text` column is overwritten.
    """
    configure_arrow_batch_size(pages.sparkSession)

    @arrow_udf("string")
    def extract(html_array: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(html.as_py(), model) for html in html_array), pa.string()
        )

    return pages.withColumn("text", extract(sanitize_text("html"))).drop("html")


def main_text(html: str, model: ChainModel) -> str:
    page = Page(html)
    return "\n".join(
        block.text
        for block, is_main in zip(
            page.blocks, model.decode(extract_block_features(page))
        )
        if is_main
    )


def _build_labelled_chain(html: str, article: str) -> dict:
    """Return block features and labels. Labels use sequence alignment, as a menu or ad may repeat an article line."""
    page = Page(html)
    labels = [False] * len(page.blocks)
    for match in SequenceMatcher(
        None, [block.text for block in page.blocks], article.split("\n")
    ).get_matching_blocks():
        labels[match.a : match.a + match.size] = [True] * match.size
    return {
        "features": [
            sorted(feature_names) for feature_names in extract_block_features(page)
        ],
        "labels": labels,
    }
