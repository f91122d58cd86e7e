"""Bloom-style prefiltering to reduce the shuffle when join keys are too numerous to broadcast.

The keys are hashed into a bitmap of bounded size, which is broadcast instead. Rows whose bit is
unset cannot match and skip the shuffle. The remaining rows still go through the join, so false
positives do not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORDS, _WORD_BITS = 2**20, 64


def _is_broadcastable(df: DataFrame) -> bool:
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _with_hash_bit(df: DataFrame, key_types: dict[str, str]) -> DataFrame:
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(dtype) for name, dtype in key_types.items())
    )
    word = F.pmod(F.shiftright(key_hash, 32), F.lit(_WORDS))
    bit = F.pmod(key_hash, F.lit(_WORD_BITS))
    return df.withColumns({"_word": word, "_bit": bit.cast("int")})


def split_by_key_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows that may match ``lookup_df`` on ``keys`` and rows that cannot.

    Matching is null-safe. Returns ``(df, None)`` if Spark would broadcast ``lookup_df`` anyway.
    """
    if _is_broadcastable(lookup_df):
        return df, None
    key_types = {name: dtype for name, dtype in df.dtypes if name in keys}
    bits = F.expr("bit_or(shiftleft(1L, _bit)) AS _bits")
    bitmap = _with_hash_bit(lookup_df, key_types).groupBy("_word").agg(bits)
    joined = _with_hash_bit(df, key_types).join(F.broadcast(bitmap), "_word", "left")
    is_set = F.expr("bit_get(zeroifnull(_bits), _bit) = 1")
    return joined.where(is_set)[df.columns], joined.where(~is_set)[df.columns]


def prefilter_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``df`` for a join with ``lookup_df``, keeping all matches and any false positives."""
    return split_by_key_filter(df, lookup_df, keys)[0]
