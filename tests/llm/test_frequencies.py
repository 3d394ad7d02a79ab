"""Tests for corpus-wide fingerprint counts and document sharding."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logloom.llm.frames import select_keyed_texts, prepare_workers
from logloom.llm.frequencies import map_with_frequencies
from logloom.llm.shingles import hash_words
from tests.llm.corpora import frame

HOT_GROUPS = {
    "texts under one id": ([(7, f"shared own{i}") for i in range(400)], [400, 1]),
    "copies of one text": ([(i, "shared alike") for i in range(400)], [400, 400]),
}


@pytest.mark.parametrize("docs, expected", HOT_GROUPS.values(), ids=HOT_GROUPS)
def test_skewed_group_is_distributed_across_shards_and_counted_globally(
    spark, docs, expected
):
    def get_word_counts(batch, frequencies):
        counts = frequencies.of(hash_words(batch["text"].to_pylist()).values)
        return pa.table({"counts": list(counts.astype(np.int64).reshape(-1, 2))})

    prepare_workers(spark)
    texts = select_keyed_texts(frame(spark, docs))
    result = map_with_frequencies(
        texts,
        lambda batch: hash_words(batch).values,
        get_word_counts,
        "counts ARRAY<BIGINT>",
    )
    rows = result.withColumn("task", F.spark_partition_id()).collect()
    assert [row.counts for row in rows] == [expected] * len(docs)
    assert len({row.task for row in rows}) >= min(
        spark.sparkContext.defaultParallelism, 8
    )
