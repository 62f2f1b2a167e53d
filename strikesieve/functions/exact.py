"""Arbitrary-precision arithmetic on decimal strings, so that 0.3 - 0.1 equals 0.2 regardless of magnitude or scale.

Spark decimals are limited to 38 digits, and products are rounded before that limit. Here a number is an array of
terms, each an integer `value` times 10,000 to the power of `place`. Addition concatenates the terms and multiplication
takes their pairwise products; terms are summed only to compare or convert a result. Null or unparseable input
propagates as null.
"""

from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikesieve.functions.text import money_digits, percent_digits
from strikesieve.operators.columns import with_column_no_pushdown

_BASE = 10_000.0
# Once the partial sum exceeds this, the remaining terms cannot affect its sign or the digits a double can represent.
_SATURATION_LIMIT = 1e30


class Exact:
    """An arbitrary-precision decimal expression. Operators also accept an integer or decimal string operand."""

    def __init__(self, terms: Column):
        self.terms = terms

    @classmethod
    def of(cls, value: "Exact | int | str") -> Self:
        return value if isinstance(value, cls) else cls(_terms(F.lit(str(value))))

    def __add__(self, other) -> Self:
        return Exact(F.concat(self.terms, Exact.of(other).terms))

    def __neg__(self) -> Self:
        return Exact(
            F.transform(self.terms, lambda term: _make_term(term.place, -term.value))
        )

    def __sub__(self, other) -> Self:
        return self + -Exact.of(other)

    def __mul__(self, other) -> Self:
        def multiply_term(left: Column) -> Column:
            return F.transform(
                Exact.of(other).terms,
                lambda right: _make_term(
                    left.place + right.place, left.value * right.value
                ),
            )

        return Exact(F.flatten(F.transform(self.terms, multiply_term)))

    def __abs__(self) -> Self:
        return Exact(F.when(self.sign() < 0, (-self).terms).otherwise(self.terms))

    def __gt__(self, other) -> Column:
        return (self - other).sign() > 0

    def __lt__(self, other) -> Column:
        return (self - other).sign() < 0

    def is_known(self) -> Column:
        return self.terms.isNotNull()

    def sign(self) -> Column:
        return self._summed(lambda total: F.signum(total.value))

    def to_double(self) -> Column:
        def apply_scale(total: Column) -> Column:
            scale = F.pow(F.lit(_BASE), F.abs(total.place))
            return F.when(total.place < 0, total.value / scale).otherwise(
                total.value * scale
            )

        return self._summed(apply_scale)

    def _summed(self, finish) -> Column:
        """Sum the terms by Horner's rule, highest place first, so leading digits cancel while the sum is still exact."""

        def add_term(acc: Column, term: Column) -> Column:
            shifted = F.when(term.place < acc.place, acc.value * _BASE).otherwise(
                acc.value
            )
            return F.when(F.abs(acc.value) > _SATURATION_LIMIT, acc).otherwise(
                _make_term(term.place, shifted + term.value)
            )

        return F.aggregate(
            F.sort_array(self.terms, asc=False),
            _make_term(F.lit(0), F.lit(0.0)),
            add_term,
            finish,
        )


def parse_exact_numbers(
    df: DataFrame, money: list[str], percent: list[str]
) -> tuple[DataFrame, list[Exact]]:
    """Parse money and percent string columns into term arrays, returning the DataFrame and an `Exact` per column."""
    for col_names, extract_digits in ((money, money_digits), (percent, percent_digits)):
        for name in col_names:
            df = with_column_no_pushdown(df, name, extract_digits(name))
            df = with_column_no_pushdown(
                df, name, F.when(F.col(name) != "", _terms(F.col(name)))
            )
    return df, [Exact(F.col(name)) for name in (*money, *percent)]


def _make_term(place: Column, value: Column) -> Column:
    return F.struct(place.alias("place"), value.alias("value"))


def _terms(digits: Column) -> Column:
    """Split a decimal string into four-digit terms, working outwards from the decimal point.

    Place 0 always has a term, so the places in any sum are contiguous.
    """
    sign = F.when(digits.startswith("-"), -1).otherwise(1)
    group_pattern = F.lit("(.{1,4})")
    reversed_integer = F.reverse(
        F.concat(F.lit("0"), F.regexp_extract(digits, r"\A[+-]?([0-9]*)", 1))
    )
    fraction = F.regexp_extract(digits, r"\.([0-9]*)", 1)

    def to_integer_term(group: Column, index: Column) -> Column:
        return _make_term(index, sign * F.reverse(group).cast("long"))

    def to_fraction_term(group: Column, index: Column) -> Column:
        return _make_term(-index - 1, sign * F.rpad(group, 4, "0").cast("long"))

    return F.concat(
        F.transform(
            F.regexp_extract_all(reversed_integer, group_pattern), to_integer_term
        ),
        F.transform(F.regexp_extract_all(fraction, group_pattern), to_fraction_term),
    )
