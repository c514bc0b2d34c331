"""Column expressions for probability functions that are not built into Spark."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, least, log, signum, sqrt, when

# Numerator and denominator coefficients, highest power first, of the three rational approximations in
# Wichura (1988), "Algorithm AS 241: The Percentage Points of the Normal Distribution".
_CENTRAL_COEFFS = (
    (2.5090809287301227e3, 5.2264952788528546e3),
    (3.3430575583588128e4, 2.8729085735721943e4),
    (6.7265770927008701e4, 3.9307895800092711e4),
    (4.5921953931549871e4, 2.1213794301586596e4),
    (1.3731693765509461e4, 5.3941960214247511e3),
    (1.9715909503065514e3, 6.8718700749205791e2),
    (1.3314166789178438e2, 4.2313330701600911e1),
    (3.3871328727963666, 1.0),
)
_TAIL_COEFFS = (
    (7.7454501427834141e-4, 1.0507500716444168e-9),
    (2.2723844989269185e-2, 5.4759380849953449e-4),
    (2.4178072517745061e-1, 1.5198666563616457e-2),
    (1.2704582524523684, 1.4810397642748007e-1),
    (3.6478483247632046, 6.8976733498510000e-1),
    (5.7694972214606914, 1.6763848301838038),
    (4.6303378461565453, 2.0531916266377588),
    (1.4234371107496836, 1.0),
)
_FAR_TAIL_COEFFS = (
    (2.0103343992922881e-7, 2.0442631033899398e-15),
    (2.7115555687434876e-5, 1.4215117583164459e-7),
    (1.2426609473880784e-3, 1.8463183175100547e-5),
    (2.6532189526576123e-2, 7.8686913114561326e-4),
    (2.9656057182850489e-1, 1.4875361290850615e-2),
    (1.7848265399172913, 1.3692988092273581e-1),
    (5.4637849111641144, 5.9983220655588794e-1),
    (6.6579046435011038, 1.0),
)


def _evaluate_rational(
    x: Column, coefficients: Sequence[tuple[float, float]]
) -> Column:
    numerator, denominator = (
        reduce(lambda acc, coefficient: acc * x + coefficient, polynomial)
        for polynomial in zip(*coefficients)
    )
    return numerator / denominator


def normal_density(z: Column) -> Column:
    """Evaluate the standard normal probability density function (PDF) at z."""
    return exp(-z * z / 2) / math.sqrt(2 * math.pi)


def normal_quantile(probability: Column) -> Column:
    """Compute the standard normal quantile (inverse CDF), accurate to about sixteen digits."""
    offset = probability - 0.5
    r = sqrt(-log(least(probability, 1 - probability)))
    tail_approx = when(r <= 5, _evaluate_rational(r - 1.6, _TAIL_COEFFS)).otherwise(
        _evaluate_rational(r - 5, _FAR_TAIL_COEFFS)
    )
    central_approx = offset * _evaluate_rational(
        0.425**2 - offset * offset, _CENTRAL_COEFFS
    )
    return when(F.abs(offset) <= 0.425, central_approx).otherwise(
        signum(offset) * tail_approx
    )


def log_gamma(x: Column) -> Column:
    """Compute the log-gamma function for x > 0, accurate to about ten decimal places.

    Stirling's series is accurate for large arguments, so it is evaluated at x + 6 and corrected by the gamma recurrence.
    """
    z = x + 6
    inverse_square = 1 / (z * z)
    series = (
        1 / 12
        - (1 / 360 - (1 / 1260 - inverse_square / 1680) * inverse_square)
        * inverse_square
    ) / z
    rising_factorial = math.prod((x + i for i in range(1, 6)), start=x)
    return (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )
