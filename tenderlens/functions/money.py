"""Parsing and arithmetic for monetary amounts, exact to the cent.

Sums use decimals and quotients use integer division, so flags, rankings and rounded values do not
depend on Spark's aggregation order. Operands typed as ``str`` are column names or SQL
expressions.
"""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"

_MAX_CENTS = 10**18 - 1
_DIGITS = r"^ *[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
_NUMBER_PATTERN = _DIGITS + r"(?:[eE][+-]?\d++)? *\z"
# A longer exponent is far outside the money range, and expanding it to a decimal would stall the task.
_MONEY_PATTERN = _DIGITS + r"(?:[eE][+-]?0*\d{1,4})? *\z"


def is_number(text: Column) -> Column:
    """Check whether the text is a decimal number. A plain cast would also accept ``NaN``, ``inf`` and ``12d``."""
    return text.rlike(_NUMBER_PATTERN)


def read_number(text: Column) -> Column:
    """Parse a decimal string as a double; null if invalid."""
    return F.when(is_number(text), text.try_cast("double"))


def read_money(text: Column) -> Column:
    """Parse a decimal string, rounding half up to cents; null if invalid or its magnitude is 10^16 or more."""
    return F.when(text.rlike(_MONEY_PATTERN), text.try_cast(MONEY))


def exact_spend(
    condition: Column | None = None, amount: str = "exact_amount"
) -> Column:
    """Return the exact sum of the amounts matching ``condition``, or 0 if there are none."""
    filtered_amount = (
        F.col(amount) if condition is None else F.when(condition, F.col(amount))
    )
    return F.coalesce(F.sum(filtered_amount), F.lit(0))


def spend(condition: Column | None = None, amount: str = "exact_amount") -> Column:
    """Return the :func:`exact_spend` aggregate cast to a double."""
    return exact_spend(condition, amount).cast("double")


def mean(total: str, count: str) -> Column:
    """Divide an exact total by a count, returning a double."""
    return F.expr(f"try_divide(double({total}), {count})")


def mean_amount() -> Column:
    """Return an aggregate expression for the mean award amount."""
    return mean("sum(exact_amount)", "count(*)")


def rounded_quotient(numerator: str, denominator: str) -> Column:
    """Return the exact quotient of two non-negative numbers as a decimal, rounded half up to two places."""
    hundredths = f"(200 * ({numerator}) + ({denominator})) div (2 * ({denominator}))"
    return F.expr(f"({hundredths}) * 0.01BD")


def percent(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to two places."""
    return rounded_quotient(f"100 * ({part})", total).cast("double")


def multiple_of_mean(total: str, count: str, factor: float) -> Column:
    """Return ``factor`` times the mean, rounded down to cents.

    An amount in whole cents exceeds the exact multiple if and only if it exceeds this threshold. The
    high-precision arithmetic therefore runs once per group, and each award needs a single comparison.
    """
    ratio = Fraction(str(factor))
    divisor = f"(cast({count} AS decimal(20,0)) * {ratio.denominator})"
    dividend = f"cast(({total}) * {100 * ratio.numerator} AS decimal(38,0))"
    return F.expr(
        f"cast((least({dividend}, {divisor} * {_MAX_CENTS}) div {divisor}) * 0.01BD AS {MONEY})"
    )
