"""Detect each file's license from its own notice, falling back to the nearest ancestor directory's license file."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.arrays import make_struct_array
from logloom.llm.frames import join_results, run_steps, utf8, with_arrow_columns
from logloom.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from logloom.plans.lookup import lookup_join
from logloom.plans.workspace import stage

# Assigned to a license file that matches no template, and to the files that inherit from it.
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w.-]+|\.(txt|md|rst|html|lesser|lib))?$"
)
# A notice must contain at least one of these keywords, as every template does.
_NOTICE_KEYWORDS = (
    b"licen",
    b"copyright",
    b"rights",
    b"public domain",
    b"released under",
    b"creative commons",
)
_WORD_PATTERN = re.compile(rb"[0-9]+(?:\.[0-9]+)*|[a-z\x80-\xff]+")
# A notice ends when more than this many consecutive words (e.g. a copyright holder's name) match no template.
_MAX_GAP_WORDS = 6


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Add license, similarity, all_licenses, license_path and license_origin to rows of repo, path and text.

    A notice is a passage, anywhere in the text, made up of template bigrams. Each notice is compared with the
    (license, text) ``templates`` by cosine similarity of sparse unigram and bigram TF-IDF vectors. A file's license
    is its best match scoring at least ``min_similarity``. Its origin is "header", or "license_file" if the file is
    named like a license file. Other files get the origin "inherited" and use the license file in the nearest
    enclosing directory of the same repo. all_licenses lists the best match for every notice in the file that
    supplied the license, since one file may bundle several.

    An unrecognised license file propagates NOASSERTION. Ties are broken by license name, then path, ascending. All
    five columns are null if no license is found. A null text has no notice, a null path has no directory, and a null
    repo is treated as ''. Duplicate rows get identical results, other columns are preserved, and empty input returns
    an empty DataFrame.
    """
    file_key = F.unhex(F.md5(F.to_json(F.struct("repo", "path", F.xxhash64(utf8())))))
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))

    def resolve_licenses() -> DataFrame:
        phrases = frozenset(
            bigram
            for _, text in templates
            for bigram in pairwise(_words(text.encode()))
        )
        parsed_df = files.select(
            file_key.alias("file_key"),
            F.coalesce(F.col("repo").cast("string"), F.lit("")).alias("repo"),
            F.col("path").alias("license_path"),
            F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))).alias(
                "directory"
            ),
            F.try_element_at(path_parts, F.lit(-1))
            .rlike(_LICENSE_FILE_PATTERN)
            .eqNullSafe(True)
            .alias("is_license_file"),
            utf8().alias("text"),
        )
        find_notices = partial(_find_notices, phrases=phrases)
        parsed_df = with_arrow_columns(
            parsed_df, find_notices, "notices ARRAY<STRING>", F.col("text")
        )
        parsed_df = stage(parsed_df.drop("text").distinct())
        matches_df = _find_best_matches(
            parsed_df,
            _build_template_vectors(files.sparkSession, templates),
            min_similarity,
        )
        return _inherit_directory_licenses(
            stage(parsed_df.drop("notices").join(matches_df, "file_key", "left"))
        )

    return join_results(
        files, run_steps(files.sparkSession, resolve_licenses), [file_key]
    )


def _words(text: bytes) -> list[bytes]:
    return _WORD_PATTERN.findall(text.lower().replace(b"licenc", b"licens"))


def _find_notices(
    texts: pa.Array, phrases: frozenset[tuple[bytes, bytes]]
) -> pa.StructArray:
    def has_keyword(text: bytes) -> bool:
        return any(keyword in text for keyword in _NOTICE_KEYWORDS)

    def iter_passages(words: list[bytes]) -> Iterator[bytes]:
        positions = [i for i, bigram in enumerate(pairwise(words)) if bigram in phrases]
        splits = [
            i
            for i, (prev, curr) in enumerate(pairwise(positions), 1)
            if curr - prev - 2 > _MAX_GAP_WORDS
        ]
        for start, end in pairwise([0, *splits, len(positions)] if positions else []):
            yield b" ".join(words[positions[start] : positions[end - 1] + 2])

    def extract_notices(text: bytes) -> list[str]:
        notices = (
            filter(has_keyword, iter_passages(_words(text)))
            if has_keyword(text.lower())
            else []
        )
        return sorted({notice.decode(errors="replace") for notice in notices})

    return make_struct_array(
        notices=pa.array(
            list(map(extract_notices, texts.to_pylist())), pa.list_(pa.string())
        )
    )


def _build_template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index of each term's IDF across licenses and its weight in each L2-normalised template."""
    term_counts = []
    for _, text in templates:
        words = [word.decode() for word in _words(text.encode())]
        term_counts.append(Counter([*words, *map(" ".join, pairwise(words))]))
    licenses = [name for name, _ in templates]
    doc_freqs = Counter(
        term
        for _, term in {
            (name, term) for name, tf in zip(licenses, term_counts) for term in tf
        }
    )
    idf = {
        term: math.log(1 + len(set(licenses)) / doc_freq)
        for term, doc_freq in doc_freqs.items()
    }

    postings = {term: [] for term in idf}
    for template_no, (name, tf) in enumerate(zip(licenses, term_counts)):
        weights = {
            term: (1 + math.log(count)) * idf[term] for term, count in tf.items()
        }
        norm = math.hypot(*weights.values())
        for term, weight in weights.items():
            postings[term].append((template_no, name, weight / norm))
    schema = "term STRING, idf DOUBLE, postings ARRAY<STRUCT<template_no INT, license STRING, unit_weight DOUBLE>>"
    return spark.createDataFrame(
        [(term, idf[term], postings[term]) for term in sorted(idf)], schema
    )


def _find_best_matches(
    files: DataFrame, vectors_df: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best license and its similarity per file_key. Notices are deduplicated before scoring."""
    notices_df = files.select(
        "file_key", F.explode("notices").alias("notice")
    ).withColumn("notice_key", F.md5("notice"))
    words = F.split("notice", " ")
    bigrams = F.zip_with(
        words,
        F.slice(words, 2, F.size(words)),
        lambda left, right: F.concat(left, F.lit(" "), right),
    )
    terms_df = (
        notices_df.select("notice_key", "notice")
        .distinct()
        .select(
            "notice_key",
            F.explode(F.concat(words, F.array_compact(bigrams))).alias("term"),
        )
        .groupBy("notice_key", "term")
        .count()
    )
    weight = (1 + F.log("count")) * F.col("idf")
    tfidf_df = stage(
        lookup_join(terms_df, vectors_df, ["term"], spread_by="notice_key").withColumn(
            "weight", weight
        )
    )
    norms_df = tfidf_df.groupBy("notice_key").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")
    )
    candidates_df = (
        tfidf_df.select("notice_key", "weight", F.inline("postings"))
        .groupBy("notice_key", "template_no", "license")
        .agg(F.sum(F.col("weight") * F.col("unit_weight")).alias("product"))
        .join(norms_df, "notice_key")
        .withColumn("similarity", F.round(F.col("product") / F.col("length"), 6))
        .where(F.col("similarity") >= min_similarity)
    )
    best_matches_df = (
        candidates_df.groupBy("notice_key")
        .agg(_best_license_agg())
        .select("notice_key", "best.*")
    )
    return (
        lookup_join(
            notices_df.drop("notice"),
            best_matches_df,
            ["notice_key"],
            spread_by="file_key",
        )
        .groupBy("file_key")
        .agg(
            _best_license_agg(),
            F.sort_array(F.collect_set("license")).alias("all_licenses"),
        )
        .select("file_key", "best.*", "all_licenses")
    )


def _best_license_agg(*extra_cols: str) -> Column:
    """Build an aggregate that picks the most similar license, ranking RIGHTS_RESERVED and UNRECOGNISED last."""
    name = F.col("license")
    rank = F.struct(
        name == UNRECOGNISED,
        name == RIGHTS_RESERVED,
        -F.col("similarity"),
        name,
        *extra_cols
    )
    return F.min_by(F.struct(name, "similarity", *extra_cols), rank).alias("best")


def _inherit_directory_licenses(files: DataFrame) -> DataFrame:
    """Fill in missing licenses by joining each distinct directory to its ancestors' license files, deepest first."""
    result_cols = ["license", "similarity", "all_licenses", "license_path"]
    is_license_file = F.col("is_license_file")
    directory = F.col("directory")
    files = files.withColumn(
        "license", F.coalesce("license", F.when(is_license_file, UNRECOGNISED))
    )
    unlicensed_df = files.where(F.isnull("license") & F.isnotnull(directory)).select(
        "file_key", "repo", "directory"
    )

    declared_df = (
        files.where(is_license_file)
        .groupBy("repo", "directory")
        .agg(_best_license_agg("license_path", "all_licenses"))
    )
    declared_df = declared_df.select("repo", directory.alias("ancestor"), "best.*")
    ancestors = F.transform(
        F.sequence(F.lit(0), F.size(directory)),
        lambda depth: F.slice(directory, 1, depth),
    )
    ancestors_df = (
        unlicensed_df.select("repo", "directory")
        .distinct()
        .withColumn("ancestor", F.explode(ancestors))
    )
    nearest_license_df = (
        lookup_join(
            ancestors_df, declared_df, ["repo", "ancestor"], spread_by="directory"
        )
        .groupBy("repo", "directory")
        .agg(F.max_by(F.struct(*result_cols), F.size("ancestor")).alias("nearest"))
        .select("repo", "directory", "nearest.*")
    )

    def with_origin(df: DataFrame, origin: Column) -> DataFrame:
        return df.select("file_key", *result_cols, origin.alias("license_origin"))

    direct_df = with_origin(
        files.where(F.isnotnull("license")),
        F.when(is_license_file, "license_file").otherwise("header"),
    )
    inherited_df = lookup_join(
        unlicensed_df, nearest_license_df, ["repo", "directory"], spread_by="file_key"
    )
    return direct_df.union(with_origin(inherited_df, F.lit("inherited")))
