"""Semi-join reduction: filter out, at scan time, stored rows that cannot match a batch's keys.

Joining a small batch to a large table shuffles the whole table unless Spark can broadcast the
batch, which it cannot do in an outer join that preserves unmatched requests.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from skyledger.functions.columns import Names, to_column_names

# At this size, the false positive rate is 0.04% for one million keys and 6% for ten million.
MAX_WORDS = 1 << 20

# Offsets of the three bit indexes within a key's hash, above the bits used for the word index.
_BIT_FIELDS = (40, 46, 52)


class BloomFilter:
    """A blocked Bloom filter over `keys` of `rows`, compared as case-insensitive strings.

    The filter is a DataFrame with one row per non-zero 64-bit word. Its size follows the batch size
    but is capped at `max_words` rows, so it can always be broadcast. Overfilling the filter only
    raises the false positive rate.
    """

    def __init__(self, rows: DataFrame, *keys: Names, max_words: int = MAX_WORDS):
        self._max_words = max_words
        mask_sql = " | ".join(
            f"shiftleft(1L, {_bit_index_sql('hash', offset)})" for offset in _BIT_FIELDS
        )
        self._words = broadcast(
            rows.selectExpr(
                f"explode(array({', '.join(map(_hash_sql, keys))})) AS hash"
            )
            .groupBy(expr(f"pmod(hash, {max_words}) AS _word_number"))
            .agg(expr(f"bit_or({mask_sql}) AS _word"))
        )

    def sift(self, df: DataFrame, key: Names) -> DataFrame:
        """Return rows whose `key` is in the filter, plus false positives, without a shuffle."""
        return df.join(self._words, self._passes(key), "left_semi")

    def remainder(self, df: DataFrame, key: Names) -> DataFrame:
        """Return the rows that `sift` drops, whose `key` is definitely not in the filter."""
        return df.join(self._words, self._passes(key), "left_anti")

    def _passes(self, key: Names) -> Column:
        hash_expr = _hash_sql(key)
        bits_sql = " & ".join(
            f"shiftright(_word, {_bit_index_sql(hash_expr, offset)})"
            for offset in _BIT_FIELDS
        )
        return expr(
            f"pmod({hash_expr}, {self._max_words}) = _word_number AND ({bits_sql} & 1) = 1"
        )


def _hash_sql(key: Names) -> str:
    return f"xxhash64({', '.join(f'lower({name})' for name in to_column_names(key))})"


def _bit_index_sql(hash_expr: str, offset: int) -> str:
    return f"int(shiftright({hash_expr}, {offset}) & 63)"
