"""Join results for a small subset of documents back to the corpus without shuffling the unmatched documents."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from growthmill.operators.joins import join_null_safe
from growthmill.operators.skew import can_broadcast
from growthmill.workspace import materialize, materialize_and_measure

# Each key sets three bits in one 64-bit word. At four keys per word, the false positive rate is below 1%.
BITS_PER_KEY, KEYS_PER_WORD = 3, 4

# Cap the Bloom filter at 32 MB. Above MAX_KEYS_PER_WORD, the false positive rate is too high to be useful.
MAX_WORDS, MAX_KEYS_PER_WORD = 2**22, 24

Join = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]


def sparse_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    join: Join = join_null_safe,
) -> DataFrame:
    """Left, semi or anti join a wide ``df`` to a ``lookup_df`` that matches only a few of its rows.

    ``lookup_df`` is materialized and measured first. Spark broadcasts it if it fits the session's broadcast threshold.
    Otherwise a size-bounded Bloom filter lets rows that cannot match bypass the shuffle. If there are too many keys
    for the filter, all rows are shuffled. Every strategy returns the same result.
    """
    lookup_df, metrics = materialize_and_measure(lookup_df, keys=count("*"))
    if can_broadcast(lookup_df) or metrics["keys"] > MAX_WORDS * MAX_KEYS_PER_WORD:
        return join(df, lookup_df, keys, how)
    key_hash = xxhash64(*(col(name).cast(df.schema[name].dataType) for name in keys))
    may_match = _bloom_filter(
        lookup_df, key_hash, min(1 + metrics["keys"] // KEYS_PER_WORD, MAX_WORDS)
    )
    joined_df = join(df.filter(may_match), lookup_df, keys, how)
    return (
        joined_df
        if how == "left_semi"
        else joined_df.unionByName(df.filter(~may_match), allowMissingColumns=True)
    )


def _bloom_filter(df: DataFrame, key_hash: Column, num_words: int) -> Column:
    """Build a non-null predicate that tests whether ``key_hash`` occurs in ``df``, with rare false positives."""
    word_index = pmod(shiftright(key_hash, 6 * BITS_PER_KEY), lit(num_words)).cast(
        "int"
    )
    bits = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    flags = (call_function("shiftleft", lit(1).cast("bigint"), bit) for bit in bits)
    mask = functools.reduce(lambda acc, flag: acc.bitwiseOR(flag), flags)
    zeros_df = df.sparkSession.range(num_words, numPartitions=1).withColumn(
        "bits", lit(0)
    )
    words_df = (
        zeros_df.union(df.select(word_index, mask))
        .groupBy("id")
        .agg(bit_or("bits").alias("bits"))
    )
    bitset_df = materialize(
        words_df.agg(
            sort_array(collect_list(struct("id", "bits")))["bits"].alias("words")
        )
    )
    return bitset_df.scalar()[word_index].bitwiseAND(mask) == mask
