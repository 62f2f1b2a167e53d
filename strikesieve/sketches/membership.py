"""A blocked Bloom filter of symbols, stored as a table so it can be built and probed without collecting it.

Each symbol sets a few bits within one 64-bit word. The filter has one row per word, so a probe is a single lookup.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikesieve.operators.execution import materialize
from strikesieve.operators.joins import skew_aware_join

# These parameters give a false positive rate of about 1 in 700.
_SYMBOLS_PER_WORD = 3
_BITS_PER_SYMBOL = 7
_MIN_WORDS = 64


def _word_index(n_words: int) -> Column:
    return F.expr(f"pmod(xxhash64(symbol, 'word'), {n_words}) AS word")


_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(xxhash64(symbol), {6 * i}) & 63))"
    for i in range(_BITS_PER_SYMBOL)
)


def build_bloom_filter(symbols_df: DataFrame) -> DataFrame:
    """Build a Bloom filter (`word`, `bits`, `n_words`) from distinct symbols. Words with no bits set are omitted."""
    symbols_df = materialize(symbols_df.select("symbol"))
    n_words = max(_MIN_WORDS, symbols_df.count() // _SYMBOLS_PER_WORD)
    return symbols_df.groupBy(_word_index(n_words)).agg(
        F.expr(f"bit_or({_BIT_MASK_SQL}) AS bits"), F.expr(f"{n_words}L AS n_words")
    )


def probe_bloom_filter(df: DataFrame, bloom_df: DataFrame) -> DataFrame:
    """Add `may_pass`, which is true for every symbol in the filter and for occasional false positives."""
    first_row = bloom_df.select("n_words").first()
    probed_df = skew_aware_join(
        df.select("*", _word_index(first_row.n_words if first_row else _MIN_WORDS)),
        bloom_df,
        ["word"],
        "left",
    )
    return probed_df.selectExpr(
        *df.columns,
        f"symbol IS NOT NULL AND (({_BIT_MASK_SQL}) & ~coalesce(bits, 0)) = 0 AS may_pass",
    )
