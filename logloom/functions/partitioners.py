"""Partitioners: expressions that map a record's key to its target partition."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.expressions import is_missing

# Standard parameters of the 32-bit FNV-1a hash.
_FNV_OFFSET_BASIS = 2166136261
_FNV_PRIME = 16777619


def fnv1a32(key: Column) -> Column:
    """Compute the unsigned 32-bit FNV-1a hash of a binary key, treating null as empty."""

    def update_hash(acc: Column, character: Column) -> Column:
        return (acc.bitwiseXOR(F.ascii(character)) * _FNV_PRIME).bitwiseAND(0xFFFFFFFF)

    # Latin-1 maps each byte to the code point with the same value.
    characters = F.split(F.decode(key, "ISO-8859-1"), "")
    offset_basis = F.lit(_FNV_OFFSET_BASIS)
    return F.when(is_missing(key), offset_basis).otherwise(
        F.aggregate(characters, offset_basis, update_hash)
    )


def as_signed32(number: Column) -> Column:
    """Reinterpret the low 32 bits of a BIGINT as a signed INT."""
    return F.shiftright(F.shiftleft(number, 32), 32).cast("int")


def key_hash(key: Column) -> Column:
    """Compute the signed FNV-1a hash used by the hot-key partitioners."""
    return as_signed32(fnv1a32(key))


def uniform_partition(num_partitions: int, *id_cols: Column | str) -> Column:
    """Distribute records evenly regardless of key. Hashing ``id_cols`` keeps task retries deterministic."""
    return F.pmod(F.xxhash64(*id_cols), F.lit(num_partitions)).cast("int")


def partition_by_key(
    key: Column, num_partitions: int, *id_cols: Column | str
) -> Column:
    """Partition by the CRC-32 of the key. Records with a null or empty key are distributed evenly."""
    return F.when(
        is_missing(key), uniform_partition(num_partitions, *id_cols)
    ).otherwise((F.crc32(key) % num_partitions).cast("int"))


def sample_weighted_key(weights: Mapping[str, int], *id_cols: Column | str) -> Column:
    """Sample a key in proportion to its weight, deterministically from a hash of ``id_cols``."""
    if min(weights.values(), default=0) < 0 or sum(weights.values()) == 0:
        raise ValueError(
            "weights must not be negative, and at least one must be positive"
        )
    bucket = uniform_partition(sum(weights.values()), *id_cols)
    return F.coalesce(
        *(
            F.when(bucket < upper_bound, key)
            for key, upper_bound in zip(weights, accumulate(weights.values()))
        )
    )


def zero_to_one(is_hot: Column, hash_value: Column, num_partitions: int) -> Column:
    """Reserve partition 0 for the hot key. Other keys are hash-partitioned with 0 remapped to 1, doubling its share."""
    if num_partitions < 2:
        raise ValueError("reserving a partition needs at least two partitions")
    return F.when(is_hot, 0).otherwise(
        F.greatest(F.pmod(hash_value, F.lit(num_partitions)), F.lit(1))
    )


def reserving(
    key: Column, hash_value: Column, hot_keys: Column, num_partitions: int
) -> Column:
    """Reserve one partition per key in the ``hot_keys`` array, starting at 0. Hash other keys evenly across the rest."""
    hot_key_pos = F.array_position(hot_keys, key)
    num_reserved = F.size(hot_keys)
    return (
        F.when(hot_key_pos > 0, hot_key_pos - 1)
        .otherwise(num_reserved + F.pmod(hash_value, num_partitions - num_reserved))
        .cast("int")
    )
