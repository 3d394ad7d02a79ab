"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with multiple global orderings.

Under any global ordering of shingles, two sets that meet the similarity threshold share a shingle in their prefixes
(Rong et al., 2013). The first ordering is by ascending frequency, and its prefix shingles are the bucket keys for
candidate generation. Additional orderings are hash permutations. A pair is verified only if it shares a prefix
shingle under every ordering.

Buckets are never expanded into all pairs. Members are first compared with a single pivot, which connects
a cluster of near-duplicates in linear time. Members that are still in different components are then compared
in tiles of bounded size. Every edge is therefore either verified or implied transitively by verified edges.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.arrays import (
    Ragged,
    changes,
    iter_chunk_slices,
    find,
    mix64,
    sizes_to_offsets,
)
from logloom.llm.components import connected_components, merge_components
from logloom.llm.frames import (
    DOCUMENT_KEY,
    join_results,
    document_key,
    select_keyed_texts,
    run_steps,
)
from logloom.llm.frequencies import Frequencies, map_with_frequencies
from logloom.llm.shingles import hash_shingles, hash_words
from logloom.plans.workspace import stage

# Target number of shingles per tile side. Each document counts as its shingle count plus a fixed overhead.
_BLOCK_SHINGLES = 400_000
_DOCUMENT_OVERHEAD = 2_000
_MATRIX_COLUMNS = 8_192

_PROFILE_SCHEMA = """
    doc_id BIGINT, text_hash BIGINT, size BIGINT, unique BIGINT, prefix ARRAY<BIGINT>, digest BINARY, text BINARY"""
_EDGE_SCHEMA = "left_id BIGINT, right_id BIGINT, similarity DOUBLE"


def group_similar(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, orders: int = 3
) -> DataFrame:
    """Group documents into connected components, matching pairs with a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle set holds 64-bit hashes of the distinct n-grams
    of ``width`` words; a shorter text yields a single shingle. ``orders`` is the number of prefix filters and
    affects only performance. Adds ``n_shingles`` and ``component_id``, the smallest doc_id in the component.

    The threshold is inclusive. Null or blank texts have no shingles and no matches. Rows with the same id are one
    node, and rows with a null id get null results. Other columns pass through; empty input gives empty output.
    """
    join = _JaccardJoin(Fraction(threshold).limit_denominator(10**6), width, orders)
    return join_results(
        docs,
        run_steps(docs.sparkSession, lambda: join.components(select_keyed_texts(docs))),
        document_key(),
    )


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, orders: int = 3
) -> DataFrame:
    """Return matching pairs as (left_id, right_id, similarity), with left_id < right_id.

    Documents with identical shingle sets are represented by the smallest id; the rest are paired only with that
    representative, at similarity 1.0. Every match between distinct sets is returned, so a large cluster of
    near-duplicates produces many rows. Edge cases are handled as in ``group_similar``.
    """
    join = _JaccardJoin(Fraction(threshold).limit_denominator(10**6), width, orders)
    return run_steps(docs.sparkSession, lambda: join.pairs(select_keyed_texts(docs)))


@dataclass(frozen=True)
class _JaccardJoin:
    threshold: Fraction
    width: int
    orders: int

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.width < 1 or self.orders < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and width and orders must be positive"
            )

    def components(self, texts: DataFrame) -> DataFrame:
        profiles = self._profiles(texts)
        members, entries, edges = self._compare_with_pivots(profiles)
        components = connected_components(edges.drop("similarity"))
        tiles = stage(_build_remaining_tiles(_with_component_id(entries, components)))
        if not tiles.isEmpty():
            edges = stage(
                self._links(_with_texts(tiles, members), spanning=True).drop(
                    "similarity"
                )
            )
            if not edges.isEmpty():
                components = merge_components(components, edges)
        return _with_component_id(
            profiles.select(*DOCUMENT_KEY, F.col("size").alias("n_shingles")),
            components,
        )

    def pairs(self, texts: DataFrame) -> DataFrame:
        members, entries, edges = self._compare_with_pivots(self._profiles(texts))
        tiles = stage(
            _build_remaining_tiles(entries.withColumn("component_id", F.col("doc_id")))
        )
        ordered_ids = {
            "left_id": F.least("left_id", "right_id"),
            "right_id": F.greatest("left_id", "right_id"),
        }
        edges = edges.union(
            self._links(_with_texts(tiles, members), spanning=False)
        ).withColumns(ordered_ids)
        return edges.where("left_id < right_id").distinct()

    def _profiles(self, texts: DataFrame) -> DataFrame:
        return stage(
            map_with_frequencies(
                texts,
                lambda chunk: self._sets(chunk).values,
                self._profile,
                _PROFILE_SCHEMA,
            )
        )

    def _compare_with_pivots(
        self, profiles: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return bucketed documents, entries of buckets with unchecked pairs, and duplicate and pivot edges."""
        # A document whose prefix has only unique shingles cannot match. Deduplicate identical shingle sets.
        candidates = profiles.where(F.isnotnull("digest"))
        min_ids = stage(
            candidates.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        )
        duplicate_edges = candidates.join(
            min_ids.toDF("digest", "first_id"), "digest"
        ).select("first_id", "doc_id", F.lit(1.0))
        members = stage(candidates.join(min_ids, ["digest", "doc_id"], "left_semi"))

        entries = stage(self._bucket_entries(members))
        edges = self._links(_build_pivot_tiles(entries, members), spanning=False).union(
            duplicate_edges
        )
        return (
            members,
            entries.where(F.col("members") > 2).drop("pivot", "members"),
            edges,
        )

    def _sets(self, texts: Sequence[bytes]) -> Ragged:
        return hash_shingles(hash_words(texts), self.width).as_sets()

    def _prefix_length(self, size: int) -> int:
        return min(size, size - math.ceil(size * self.threshold) + 1)

    def _profile(self, docs: pa.Table, frequencies: Frequencies) -> pa.Table:
        """Compute each document's shingle count and any non-unique shingles in its rarest-first prefix."""
        texts = docs["text"].to_pylist()
        sets = self._sets(texts)
        counts = Ragged(frequencies.of(sets.values), sets.offsets)
        unique_counts = counts.where(counts.values == 1).sizes
        prefixes, digests, candidate_texts = ([None] * len(texts) for _ in range(3))
        for row, prefix_length in enumerate(
            map(self._prefix_length, sets.sizes.tolist())
        ):
            if unique_counts[row] < prefix_length:
                rarest_first = np.argsort(counts[row], kind="stable")
                prefixes[row] = sets[row][
                    rarest_first[unique_counts[row] : prefix_length]
                ].view(np.int64)
                digests[row], candidate_texts[row] = (
                    xxhash.xxh3_128_digest(sets[row]),
                    texts[row],
                )
        return pa.table(
            {
                **{name: docs[name] for name in DOCUMENT_KEY},
                "size": sets.sizes,
                "unique": unique_counts,
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "digest": pa.array(digests, pa.binary()),
                "text": pa.array(candidate_texts, pa.binary()),
            }
        )

    def _bucket_entries(self, members: DataFrame) -> DataFrame:
        """Return one row per prefix shingle and non-pivot document, with the bucket's pivot attached.

        ``reach`` is the positional filter bound: the size of the largest set that can still meet the threshold if
        this is the first shared shingle, since earlier shingles cannot overlap. The pivot is the member with the
        lowest fraction of unique shingles.
        """
        num, denom = self.threshold.as_integer_ratio()
        entries = members.select(
            "doc_id", "size", "unique", F.posexplode("prefix").alias("place", "shingle")
        )
        entries = entries.withColumn(
            "reach", F.expr(f"(size - unique - place) * {num + denom} div {num} - size")
        )
        candidate = F.struct(
            (F.col("unique") / F.col("size")).alias("own_share"),
            "doc_id",
            "size",
            "reach",
        )
        buckets = entries.groupBy("shingle").agg(
            F.min(candidate).alias("pivot"), F.count("*").alias("members")
        )
        buckets = stage(
            buckets.where(F.col("members") > 1).withColumn(
                "pivot", F.col("pivot").dropFields("own_share")
            )
        )
        return (
            entries.drop("unique", "place")
            .join(buckets, "shingle")
            .where(F.col("doc_id") != F.col("pivot.doc_id"))
        )

    def _links(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        """Find edges between each tile's ``left`` and ``right`` documents; if ``spanning``, only a spanning forest."""

        def compare_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                edges = []
                for (left_ids, left), (right_ids, right) in zip(
                    *map(self._tile_sides, batch.columns)
                ):
                    rows, columns, similarities = self._similar(left, right)
                    matches = zip(
                        left_ids[rows].tolist(),
                        right_ids[columns].tolist(),
                        similarities.tolist(),
                    )
                    edges += _spanning_forest(matches) if spanning else matches
                if edges:
                    yield pa.record_batch(
                        list(map(pa.array, zip(*edges))),
                        ["left_id", "right_id", "similarity"],
                    )

        return tiles.select("left", "right").mapInArrow(compare_tiles, _EDGE_SCHEMA)

    def _tile_sides(
        self, sides: pa.ListArray
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        docs = sides.flatten()
        offsets = sizes_to_offsets(sides.value_lengths().to_numpy())
        ids = docs.field("doc_id").to_numpy()
        texts = docs.field("text")
        sets = [
            shingles
            for chunk in iter_chunk_slices(texts)
            for shingles in self._sets(texts[chunk].to_pylist())
        ]
        return (
            (ids[start:end], sets[start:end])
            for start, end in zip(offsets, offsets[1:])
        )

    def _similar(
        self, left: list[np.ndarray], right: list[np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Return indices and similarities of pairs that pass the remaining prefix filters and exact verification."""
        is_candidate = np.ones((len(left), len(right)), bool)
        for order in range(1, self.orders):
            prefixes = (
                [self._prefix(shingles, order) for shingles in side]
                for side in (left, right)
            )
            is_candidate &= _intersection_sizes(*prefixes) > 0
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        if not len(rows):
            return rows, columns, np.empty(0)

        left, right = [left[row] for row in rows], [right[column] for column in columns]
        intersection = _intersection_sizes(left, right)
        union = np.add.outer(list(map(len, left)), list(map(len, right))) - intersection
        is_similar = (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
        matches = np.nonzero(is_candidate[np.ix_(rows, columns)] & is_similar)
        return (
            rows[matches[0]],
            columns[matches[1]],
            intersection[matches] / union[matches],
        )

    def _prefix(self, shingles: np.ndarray, order: int) -> np.ndarray:
        """Return a set's prefix as permuted hashes, using the permutation seeded by ``order``."""
        return np.sort(mix64(shingles + np.uint64(order)))[
            : self._prefix_length(len(shingles))
        ]


def _passes_size_filter(left: Column, right: Column) -> Column:
    return (left["size"] <= right["reach"]) & (right["size"] <= left["reach"])


def _is_candidate_pair(left: Column, right: Column) -> Column:
    return (left["component_id"] != right["component_id"]) & _passes_size_filter(
        left, right
    )


def _with_component_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def _build_pivot_tiles(entries: DataFrame, members: DataFrame) -> DataFrame:
    """Build a single-pair tile for each distinct (pivot, document) pair that passes the size filter."""
    sides = members.select("doc_id", F.array(F.struct("doc_id", "text")))
    return (
        entries.where(_passes_size_filter(F.struct("size", "reach"), F.col("pivot")))
        .select("doc_id", F.col("pivot.doc_id").alias("pivot_id"))
        .distinct()
        .join(sides.toDF("pivot_id", "left"), "pivot_id")
        .join(sides.toDF("doc_id", "right"), "doc_id")
    )


def _build_remaining_tiles(entries: DataFrame) -> DataFrame:
    """Build distinct tiles of ids covering every unconnected pair in a bucket that passes the size filter.

    A bucket's largest component is never compared with itself. The other members are hash-partitioned into the
    leading blocks and that component into the rest. Each leading block is paired with itself and all later blocks.
    """
    weight = F.sum(F.col("size") + _DOCUMENT_OVERHEAD).alias("weight")
    unresolved_buckets = stage(
        entries.groupBy("shingle", "component_id")
        .agg(weight)
        .groupBy("shingle")
        .agg(
            F.max(F.struct("weight", "component_id"))["component_id"].alias("largest"),
            F.ceil(F.max("weight") / _BLOCK_SHINGLES).alias("largest_blocks"),
            F.ceil((F.sum("weight") - F.max("weight")) / _BLOCK_SHINGLES).alias(
                "other_blocks"
            ),
        )
        .where(F.col("other_blocks") > 0)
    )

    n_other, n_largest, block, paired_block = map(
        F.col, ("other_blocks", "largest_blocks", "block", "partner")
    )
    in_largest = F.col("component_id") == F.col("largest")
    id_hash = F.xxhash64("doc_id")
    member = F.struct("doc_id", "component_id", "size", "reach")
    tiles = (
        entries.join(unresolved_buckets, "shingle")
        .withColumn(
            "block",
            F.when(in_largest, n_other + F.pmod(id_hash, n_largest)).otherwise(
                F.pmod(id_hash, n_other)
            ),
        )
        .withColumn(
            "partner",
            F.explode(
                F.sequence(
                    F.lit(0), n_other + F.when(in_largest, 0).otherwise(n_largest) - 1
                )
            ),
        )
        .groupBy(
            "shingle", F.least(block, paired_block), F.greatest(block, paired_block)
        )
        .agg(
            F.collect_list(F.when(block <= paired_block, member)).alias("left"),
            F.collect_list(F.when(block >= paired_block, member)).alias("right"),
        )
    )

    def filter_candidates(side: str, opposite: str) -> Column:
        return F.filter(
            side,
            lambda doc: F.exists(
                opposite, lambda other: _is_candidate_pair(doc, other)
            ),
        ).alias(side)

    pruned = tiles.select(
        filter_candidates("left", "right"), filter_candidates("right", "left")
    )
    pruned = pruned.select(
        *(F.sort_array(f"{side}.doc_id").alias(side) for side in pruned.columns)
    )
    return pruned.where(F.size("left") > 0).distinct()


def _with_texts(tiles: DataFrame, members: DataFrame) -> DataFrame:
    """Join texts onto the ids on both sides of each tile, shuffling each text once per tile rather than per pair."""
    tile_entries = tiles.select(
        F.unhex(F.md5(F.to_json(F.struct("left", "right")))).alias("tile"),
        F.posexplode(F.array("left", "right")).alias("side", "ids"),
    ).select("tile", "side", F.explode("ids").alias("doc_id"))
    sides = (
        F.collect_list(F.when(F.col("side") == side, F.struct("doc_id", "text"))).alias(
            name
        )
        for side, name in enumerate(("left", "right"))
    )
    return (
        tile_entries.join(members.select("doc_id", "text"), "doc_id")
        .groupBy("tile")
        .agg(*sides)
    )


def _intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute pairwise intersection sizes of the left and right sets by multiplying incidence matrices."""
    sides = [
        Ragged(np.concatenate(sets), sizes_to_offsets(list(map(len, sets))))
        for sets in (left, right)
    ]
    shared = np.sort(sides[0].values)
    shared = shared[changes(shared) & find(np.sort(sides[1].values), shared)[0]]

    def build_incidence(sets: Ragged, columns: np.ndarray) -> np.ndarray:
        matrix, (is_shared, indices) = np.zeros(
            (len(sets), len(columns)), np.float32
        ), find(columns, sets.values)
        matrix[sets.owners()[is_shared], indices[is_shared]] = 1
        return matrix

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared), _MATRIX_COLUMNS):
        left_matrix, right_matrix = (
            build_incidence(sets, shared[start : start + _MATRIX_COLUMNS])
            for sets in sides
        )
        overlaps += (left_matrix @ right_matrix.T).astype(np.int64)
    return overlaps


def _spanning_forest(
    edges: Iterable[tuple[int, int, float]],
) -> Iterator[tuple[int, int, float]]:
    """Yield only the edges whose endpoints are not already connected by earlier edges."""
    components: dict[int, set[int]] = {}
    for src, dst, similarity in edges:
        smaller, larger = sorted(
            (components.setdefault(src, {src}), components.setdefault(dst, {dst})),
            key=len,
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
            yield src, dst, similarity
