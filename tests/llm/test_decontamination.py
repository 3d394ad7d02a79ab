"""Tests for the containment search against a brute-force comparison of all document-item pairs."""

import pytest

from logloom.llm.decontamination import find_benchmark_items
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, collect_by_id, frame


def search(spark, docs, items, **options):
    return find_benchmark_items(
        frame(spark, docs), frame(spark, items).toDF("item_id", "text"), **options
    )


@pytest.mark.parametrize("threshold, block_bytes", [(0.75, 2**20), (0.4, 30_000)])
def test_finds_verbatim_edited_and_split_items_of_all_sizes(
    spark, threshold, block_bytes
):
    generator = TextGenerator(0)
    items = [
        generator.prose(generator.choice([5, 6, 9, 14, 30, 60, 400])) for _ in range(60)
    ]

    def generate_document(item):
        middle = item.find(" ", len(item) // 2)
        variants = [
            f'"{item}"',
            item.replace("a", "A"),
            generator.edited(item, 1),
            item[:middle],
            "",
        ]
        quote = generator.choice(
            [*variants, f"{item[middle:]} {generator.prose(900)} {item[:middle]}"]
        )
        return f"{generator.prose(generator.choice([0, 30, 4_000]))} {quote} {generator.prose(generator.choice([0, 30]))}"

    docs = dict(
        enumerate(
            [*map(generate_document, items * 3), *EDGE_CASE_TEXTS, " ".join(items)]
        )
    )
    items = dict(enumerate([*items, *EDGE_CASE_TEXTS]))
    actual = collect_by_id(
        search(spark, docs, items, threshold=threshold, block_bytes=block_bytes),
        "item_ids",
    )
    assert actual == brute_force.contained_items(docs, items, threshold)


def test_threshold_is_inclusive_and_items_with_null_ids_match(spark):
    items = [(1, "a b c d e f g h"), (1, "a b c d e f g h"), (None, "p q r s t")]
    docs = {1: "z a b c d e f g z", 2: "a b c d e f", 3: "p, q, r, s, t!"}
    assert collect_by_id(
        search(spark, docs, items), "contaminated", "containment", "item_ids"
    ) == {
        1: (True, 0.75, [1]),
        2: (False, 0.0, []),
        3: (True, 1.0, []),
    }
    assert collect_by_id(search(spark, docs, []), "contaminated") == dict.fromkeys(
        docs, False
    )
