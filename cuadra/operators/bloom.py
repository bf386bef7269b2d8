"""A bounded-size Bloom filter for pre-filtering a large table before a join."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 3
# 32 MB. Beyond about 16 million keys, false positives increase but there are no false negatives.
_MAX_WORDS = 1 << 22
# At this many keys the false positive rate is about 50%, so the filter is not worth building.
MAX_USEFUL_KEYS = 32 * _MAX_WORDS


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` is in ``keys_df``, with a false positive rate of about 1%.

    ``df`` is not shuffled. ``keys_df`` is read twice.
    """
    return df.filter(bloom_might_contain(keys_df, key, keys_df.count()))


def bloom_might_contain(keys_df: DataFrame, key: str, num_keys: int) -> Column:
    """Test whether a row's ``key`` may be among the ``num_keys`` keys in ``keys_df``.

    Uses a blocked Bloom filter, in which all bits of a key share one word. There are no false
    negatives, and the result is never null. The row's key is cast to the key type of ``keys_df``
    before hashing, so an int matches the equal long.
    """
    num_words = min(num_keys // _KEYS_PER_WORD + 1, _MAX_WORDS)
    bit_set = (
        keys_df.sparkSession.range(num_words)
        .selectExpr("id", "0L AS bits")
        .union(keys_df.select(*_word_index_and_mask(keys_df[key], num_words)))
        .groupBy("id")
        .agg(F.bit_or("bits").alias("bits"))
        .agg(F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"])
    )
    word_index, mask = _word_index_and_mask(
        F.col(key).try_cast(keys_df.schema[key].dataType), num_words
    )
    return F.get(bit_set.scalar(), word_index.cast("int")).bitwiseAND(mask) == mask


def _word_index_and_mask(key: Column, num_words: int) -> tuple[Column, Column]:
    positions = (F.shiftright(F.hash(key), 6 * i) for i in range(_BITS_PER_KEY))
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return F.pmod(F.xxhash64(key), F.lit(num_words)), reduce(
        lambda a, b: a.bitwiseOR(b), bit_masks
    )
