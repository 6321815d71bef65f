"""The log-gamma and digamma functions for positive arguments, accurate to about twelve digits.

Both shift the argument up using the gamma recurrence relation, then apply the asymptotic series.
"""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

_RECURRENCE_STEPS = 10

# The Bernoulli numbers B2, B4, B6 and B8, keyed by index.
_BERNOULLI = {2: 1 / 6, 4: -1 / 30, 6: 1 / 42, 8: -1 / 30}


def log_gamma(x: Column) -> Column:
    """Compute the natural logarithm of the gamma function."""
    z = x + _RECURRENCE_STEPS
    stirling = (z - 0.5) * F.log(z) - z + math.log(2 * math.pi) / 2
    series = (
        bernoulli / (n * (n - 1)) / z ** (n - 1) for n, bernoulli in _BERNOULLI.items()
    )
    return reduce(add, series, stirling) - reduce(
        add, (F.log(x + step) for step in range(_RECURRENCE_STEPS))
    )


def digamma(x: Column) -> Column:
    """Compute the derivative of :func:`log_gamma`."""
    z = x + _RECURRENCE_STEPS
    series = (bernoulli / n / z**n for n, bernoulli in _BERNOULLI.items())
    recurrence_terms = (1 / (x + step) for step in range(_RECURRENCE_STEPS))
    return F.log(z) - reduce(add, series, 0.5 / z) - reduce(add, recurrence_terms)
