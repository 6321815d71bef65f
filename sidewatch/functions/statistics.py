"""Disproportionality measures and exact comparison of products of counts."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, mul

from pyspark.sql import Column
from pyspark.sql import functions as F

Z_95 = 1.96

# Signal detection thresholds from Evans, Waller and Davis (2001).
MIN_SIGNAL_REPORTS = 3
MIN_PRR = 2
MIN_CHI_SQUARE = 4

_WIDE_INTEGER_TYPE = "decimal(38,0)"
_LIMB_DIGITS, _LIMBS_PER_FACTOR = 8, 5


def product_at_least(
    left: Sequence[Column | int], right: Sequence[Column | int]
) -> Column:
    """Evaluate ``product(left) >= product(right)`` exactly, for counts of up to 38 digits each.

    Uses doubles when the difference is well above rounding error, and falls back to
    multi-precision multiplication for near-ties.
    """

    def approx_product(factors: Sequence[Column | int]) -> Column:
        return reduce(mul, (F.lit(factor).cast("double") for factor in factors))

    def exact_product(factors: Sequence[Column | int]) -> Column:
        decimal_factors = F.array(
            *(F.lit(factor).cast(_WIDE_INTEGER_TYPE) for factor in factors)
        )
        num_limbs = _LIMBS_PER_FACTOR * max(len(left), len(right))
        identity = F.expr(f"array(1L) || array_repeat(0L, {num_limbs - 1})")
        return F.reverse(F.aggregate(decimal_factors, identity, _long_multiply))

    exceeds_tolerance = F.abs(
        approx_product(left) - approx_product(right)
    ) > 1e-12 * approx_product(right)
    return F.when(
        exceeds_tolerance, approx_product(left) > approx_product(right)
    ).otherwise(exact_product(left) >= exact_product(right))


def _long_multiply(limbs: Column, factor: Column) -> Column:
    """Multiply a little-endian limb array by a factor. The array must be long enough for the result."""
    digits = F.lpad(factor.cast("string"), _LIMBS_PER_FACTOR * _LIMB_DIGITS, "0")

    def sum_partial_products(_: Column, index: Column) -> Column:
        def partial_product(shift: int) -> Column:
            factor_limb = F.substring(
                digits, -_LIMB_DIGITS * (shift + 1), _LIMB_DIGITS
            ).cast("long")
            return factor_limb * F.coalesce(F.get(limbs, index - shift), F.lit(0))

        return reduce(add, map(partial_product, range(_LIMBS_PER_FACTOR)))

    def propagate_carry(acc: Column, limb_sum: Column) -> Column:
        total = F.element_at(acc, -1) + limb_sum
        base = F.lit(10**_LIMB_DIGITS)
        limb_and_carry = F.array(total % base, F.call_function("div", total, base))
        return F.concat(F.slice(acc, 1, F.size(acc) - 1), limb_and_carry)

    result_limbs = F.aggregate(
        F.transform(limbs, sum_partial_products), F.expr("array(0L)"), propagate_carry
    )
    return F.slice(result_limbs, 1, F.size(limbs))


def wilson_lower_bound(proportion: Column, trials: Column, z: float = Z_95) -> Column:
    """Compute the lower bound of the Wilson score interval for a proportion."""
    n = trials.cast("double")
    margin = z * F.sqrt(proportion * (1 - proportion) / n + z**2 / (4 * n * n))
    return (proportion + z**2 / (2 * n) - margin) / (1 + z**2 / n)


@dataclass(frozen=True, eq=False)
class ContingencyTable:
    """A 2x2 table of report counts: drug and event (a), drug only (b), event only (c), neither (d).

    Each measure is null when its denominator is 0. Products are never computed in 64-bit integers,
    which would overflow on a large archive.
    """

    a: Column
    b: Column
    c: Column
    d: Column

    def _doubles(self) -> list[Column]:
        return [cell.cast("double") for cell in (self.a, self.b, self.c, self.d)]

    def concordant(self) -> Column:
        """Return the product ``a * d``."""
        return self.a.cast("double") * self.d

    def discordant(self) -> Column:
        """Return the product ``b * c``."""
        return self.b.cast("double") * self.c

    def prr(self) -> Column:
        """Compute the proportional reporting ratio: the event rate with the drug over the rate without it."""
        a, b, c, d = self._doubles()
        return F.try_divide(F.try_divide(a, a + b), F.try_divide(c, c + d))

    def odds_ratio(self) -> Column:
        """Compute the odds ratio ``(a * d) / (b * c)``."""
        return F.try_divide(self.concordant(), self.discordant())

    def ror(self) -> Column:
        """Compute the reporting odds ratio, or null if any cell is zero."""
        return F.when(self.concordant() > 0, self.odds_ratio())

    def ror_lower(self) -> Column:
        """Compute the lower bound of the reporting odds ratio's 95% confidence interval."""
        a, b, c, d = (F.try_divide(F.lit(1), cell) for cell in self._doubles())
        return self.ror() * F.exp(-Z_95 * F.sqrt(a + b + c + d))

    def chi_square(self) -> Column:
        """Compute the chi-square statistic with Yates' continuity correction."""
        a, b, c, d = self._doubles()
        n = a + b + c + d
        corrected_diff = F.greatest(F.abs(a * d - b * c) - n / 2, F.lit(0))
        return F.try_divide(
            n * corrected_diff**2, (a + b) * (c + d) * (a + c) * (b + d)
        )

    def information_component(self) -> Column:
        """Compute log2 of observed over expected report counts, adding 0.5 to each."""
        a, b, c, d = self._doubles()
        return F.log2(
            (a + 0.5) / (F.try_divide((a + b) * (a + c), a + b + c + d) + 0.5)
        )

    def is_signal(self) -> Column:
        """Check whether the drug-event pair meets the signal thresholds. Never returns null.

        Small tables often fall exactly on a threshold, so both ratios are tested with integer arithmetic.
        """
        a, b, c, d = self.a, self.b, self.c, self.d
        n = a + b + c + d
        determinant = a.cast(_WIDE_INTEGER_TYPE) * d - b.cast(_WIDE_INTEGER_TYPE) * c
        twice_corrected_diff = F.greatest(2 * F.abs(determinant) - n, F.lit(0))
        return (
            (a >= MIN_SIGNAL_REPORTS)
            & (c > 0)
            & product_at_least([a, c + d], [MIN_PRR, c, a + b])
            & product_at_least(
                [n, twice_corrected_diff, twice_corrected_diff],
                [4 * MIN_CHI_SQUARE, a + b, c + d, a + c, b + d],
            )
        )
