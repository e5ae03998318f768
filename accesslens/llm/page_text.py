"""Main text of web pages."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.block_labeller import BlockLabeller
from accesslens.llm.html_blocks import text_blocks
from accesslens.llm.training_pages import labelled_page

#: Made-up pages that the labeller learns from.
TRAINING_PAGES = 1600
#: Pages that are parsed before they are labelled together.
TOGETHER = 512


def trained_labeller(pages: int = TRAINING_PAGES) -> BlockLabeller:
    """A labeller trained on ``pages`` made-up pages; the same each time."""
    labeller = BlockLabeller()
    examples = [labelled_page(seed) for seed in range(pages)]
    labeller.train([blocks for blocks, _ in examples], [truth for _, truth in examples])
    return labeller


def page_texts(pages: DataFrame, labeller: BlockLabeller | None = None) -> DataFrame:
    """Per page: page_id, url, text and n_chars.

    ``text`` has the blocks that the labeller takes for main text, in page
    order, with an empty line between them. NULL and empty pages, and pages
    without main text, give an empty text. Repeated pages are read one by one;
    other columns are ignored.
    """
    model = labeller or trained_labeller()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TOGETHER):
                batch = whole.slice(at, TOGETHER)
                blocks = [text_blocks(html.as_py() or "") for html in batch.column(2)]
                texts = ["\n\n".join(b.text for b, main in zip(*page) if main) for page in zip(blocks, model.label(blocks))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    key = pages.schema["page_id"].dataType.simpleString()
    texts = pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {key}, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
