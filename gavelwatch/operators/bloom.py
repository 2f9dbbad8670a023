"""A Bloom filter that prefilters the large side of a join before the shuffle.

A set of bidders quickly becomes too large to broadcast, but its Bloom filter is about 30 times smaller. Spark only
injects runtime Bloom filters for small build sides with a selective predicate. This blocked Bloom filter stores all
bits of a key in one 64-bit word (Putze et al., 2007), so it is built with ``bit_or`` and probed with a single array
lookup, both in generated code.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavelwatch.config import BLOOM_BYTES_CONF
from gavelwatch.functions.sql import array, to_columns, comma_join

# These settings give a false positive rate of about 1%.
BITS_PER_KEY = 12
_NUM_HASHES = 5

# The filter is broadcast as one row per page of this many words. Each row adds some hash table overhead.
_PAGE_WORDS = 32
_PAGE_BYTES = 8 * _PAGE_WORDS + 64


def bloom_prefilter(
    probe_df: DataFrame, build_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``probe_df``, without shuffling it, to rows whose join keys are in ``build_df``, plus false positives.

    The filter size is capped by the session's ``bloomBytes`` setting, beyond which extra keys raise the false positive
    rate. Below one bit per key the filter is not worth building, and ``probe_df`` is returned unchanged.
    """
    num_keys = max(build_df.count(), 1)
    max_pages = int(probe_df.sparkSession.conf.get(*BLOOM_BYTES_CONF)) // _PAGE_BYTES
    num_words = _PAGE_WORDS * min(
        math.ceil(num_keys * BITS_PER_KEY / 64 / _PAGE_WORDS), max_pages
    )
    if 64 * num_words < num_keys:
        return probe_df
    num_hashes = min(_NUM_HASHES, math.ceil(64 * num_words / num_keys / 2))
    # Hashes depend on the data type, so cast the keys on both sides to the build side's types.
    keys_sql = comma_join(
        f"try_cast({name} AS {build_df.schema[name].dataType.simpleString()})"
        for name in on
    )
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(_bits, {6 * i}) & 63))"
        for i in range(num_hashes)
    )

    def add_hash_columns(df: DataFrame) -> DataFrame:
        hashed = df.selectExpr(
            "*",
            f"pmod(xxhash64({keys_sql}, 1), {num_words}) AS _word",
            f"xxhash64({keys_sql}, 2) AS _bits",
        )
        position_exprs = (
            f"_word DIV {_PAGE_WORDS} AS _page",
            f"int(_word % {_PAGE_WORDS}) AS _slot",
            f"{mask_expr} AS _mask",
        )
        return hashed.selectExpr("*", *position_exprs)

    page_expr = array(
        f"bit_or(if(_slot = {slot}, _mask, 0L))" for slot in range(_PAGE_WORDS)
    )
    pages = (
        add_hash_columns(build_df.select(*on))
        .groupBy(F.col("_page").alias("_number"))
        .agg(*to_columns(f"{page_expr} AS _words"))
    )
    might_contain = F.expr("_page = _number AND (_words[_slot] & _mask) = _mask")
    return (
        add_hash_columns(probe_df)
        .join(F.broadcast(pages), might_contain, "left_semi")
        .drop("_word", "_bits", "_page", "_slot", "_mask")
    )
