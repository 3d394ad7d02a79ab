"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.arrays import make_struct_array
from logloom.llm.crf import Chain, Crf
from logloom.llm.frames import prepare_workers, utf8, with_arrow_columns
from logloom.llm.html_blocks import parse_page
from logloom.llm.html_features import NUM_TRANSITION_TYPES, extract_page_features

LABEL_ATTRIBUTE = "data-main"

_EXAMPLE_SCHEMA = "lot BIGINT, features ARRAY<ARRAY<STRING>>, steps ARRAY<BIGINT>, labels ARRAY<BOOLEAN>"


def train_extractor(labelled_pages: DataFrame, max_training_pages: int = 1_000) -> Crf:
    """Train the CRF on up to ``max_training_pages`` distinct pages, sampled by lowest ``html`` hash.

    Labels are embedded in the HTML. A block is main text if its nearest ancestor with a ``data-main`` attribute has it
    set to "yes", so an advert inside an article is labelled "no". That attribute is never used as a feature. Pages
    without text are skipped; if no pages remain, the model classifies nothing as main text.
    """
    prepare_workers(labelled_pages.sparkSession)
    pages = labelled_pages.select(utf8("html").alias("html")).withColumn(
        "lot", F.xxhash64("html")
    )
    sample = pages.distinct().orderBy("lot").limit(max_training_pages)
    examples = (
        sample.mapInArrow(_build_training_examples, _EXAMPLE_SCHEMA)
        .toArrow()
        .sort_by("lot")
        .to_pylist()
    )
    chains = [Chain(example["features"], example["steps"]) for example in examples]
    return Crf.fit(
        chains, [example["labels"] for example in examples], NUM_TRANSITION_TYPES
    )


def extract_main_text(pages: DataFrame, model: Crf) -> DataFrame:
    """Add a ``text`` column with all blocks of ``html`` classified as main text, in order and joined by spaces.

    Character references are decoded and whitespace is collapsed. Scripts, styles and hidden elements are skipped.
    Null or empty html yields empty text, and malformed markup is parsed on a best-effort basis. Rows are processed
    independently, so ids, duplicates and other columns pass through. Empty input produces empty output.
    """

    def extract_page_text(html: bytes) -> str:
        page = parse_page(html.decode(errors="replace"))
        return " ".join(
            block.text
            for block, is_main in zip(
                page.blocks, model.decode(extract_page_features(page))
            )
            if is_main
        )

    def extract_batch(html_batch: pa.Array) -> pa.StructArray:
        return make_struct_array(
            text=pa.array(
                list(map(extract_page_text, html_batch.to_pylist())), pa.string()
            )
        )

    return with_arrow_columns(pages, extract_batch, "text STRING", utf8("html"))


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        page, label_by_element = parse_page(row["html"].decode(errors="replace")), {
            None: "no"
        }
        for element in page.elements:
            label_by_element[element] = element.attributes.get(
                LABEL_ATTRIBUTE, label_by_element[element.parent]
            )
        if page.blocks:
            labels = [label_by_element[block.element] == "yes" for block in page.blocks]
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "lot": row["lot"],
                        **vars(extract_page_features(page)),
                        "labels": labels,
                    }
                ]
            )
