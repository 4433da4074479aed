"""A Bloom filter on join keys, used to prune rows before the shuffle."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickerloom.functions import derive_columns, aggregate_by
from tickerloom.quality.hash_tree import row_hash_expr
from tickerloom.session import materialize

# Maximum number of 64-bit words that a filter broadcasts. More keys only raise the false positive rate.
_WORDS = 1 << 18


def _word(key_hash: str) -> str:
    return f"pmod(shiftright({key_hash}, 18), {_WORDS})"


def _bit_mask_sql(key_hash: str) -> str:
    return " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )


def _build_filter_words(hashes: DataFrame) -> DataFrame:
    return aggregate_by(
        derive_columns(hashes, _word=_word("_hash")),
        ["_word"],
        _set=f"bit_or({_bit_mask_sql('_hash')})",
    )


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter on ``key``, a comma-separated list of SQL expressions. Equal keys always get the same result."""

    words: DataFrame
    key: str

    @staticmethod
    def of(df: DataFrame, key: str) -> "KeyFilter":
        return KeyFilter(
            _build_filter_words(df.selectExpr(f"xxhash64({key}) AS _hash")), key
        )

    @staticmethod
    def of_differences(df: DataFrame, other_df: DataFrame, key: str) -> "KeyFilter":
        """Build a filter of the keys in ``df`` whose rows differ in ``other_df``. Only hash sums are shuffled."""
        left_hashes, right_hashes = (
            side.selectExpr(
                f"xxhash64({key}) AS _hash",
                f"{sign} AS sign",
                f"{row_hash_expr(df.columns)} AS digest",
            )
            for side, sign in ((df, 1), (other_df, -1))
        )
        differs_expr = "max(sign) > 0 AND (sum(sign) != 0 OR sum(if(sign > 0, digest, -digest)) != 0)"
        compared = aggregate_by(
            left_hashes.union(right_hashes), ["_hash"], differs=differs_expr
        )
        return KeyFilter(
            materialize(_build_filter_words(compared.filter("differs"))), key
        )

    def union(self, other: "KeyFilter") -> "KeyFilter":
        """Return a materialized filter containing the keys of both filters."""
        words = aggregate_by(
            self.words.union(other.words), ["_word"], _set="bit_or(_set)"
        )
        return KeyFilter(materialize(words), self.key)

    def near(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return self._side(df, "")

    def far(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter, the complement of ``near``."""
        return self._side(df, "NOT")

    def _side(self, df: DataFrame, negation: str) -> DataFrame:
        hashed = derive_columns(
            derive_columns(df, _hash=f"xxhash64({self.key})"),
            _word=_word("_hash"),
            _bits=_bit_mask_sql("_hash"),
        )
        probed = hashed.join(broadcast(self.words), "_word", "left")
        return probed.filter(
            f"{negation} ((coalesce(_set, 0L) & _bits) = _bits)"
        ).select(*df.columns)
