"""Significance tests as column expressions over counts and sums.

Tail probabilities come from Apache Commons Math, which ships with Spark, so they run in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lit,
    signum,
    sqrt,
    try_divide,
    try_reflect,
    when,
)

SIGNIFICANCE_LEVEL = 0.05
# Lower bound on the base rate, which keeps lift finite.
LIFT_FLOOR = 0.001


def to_decimal(count: Column) -> Column:
    """Cast a count to ``decimal(38, 0)``. Products of counts overflow ``bigint`` on large logs."""
    return count.cast("decimal(38, 0)")


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return try_divide(numerator * 100.0, denominator)


def lift(rate: Column, base_rate: Column) -> Column:
    """Return the ratio of ``rate`` to ``base_rate``, flooring the base rate at ``LIFT_FLOOR``."""
    return rate / greatest(base_rate, lit(LIFT_FLOOR))


def is_significant(p_value: Column) -> Column:
    """Return whether a p-value is below the significance level, or false if it is null."""
    return coalesce(p_value < SIGNIFICANCE_LEVEL, lit(False))


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    java_class = lit(f"org.apache.commons.math3.special.{class_name}")
    return try_reflect(java_class, lit(method_name), *args).cast("double")


def chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Return the chi-squared upper-tail probability for ``dof`` degrees of freedom."""
    return _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)


def point_biserial(
    n: Column,
    n_true: Column,
    total: Column,
    total_if_true: Column,
    sum_of_squares: Column,
) -> Column:
    """Compute Pearson's r between a count and a flag from sums, or null if either is constant."""
    scaled_cov = to_decimal(n) * to_decimal(total_if_true) - to_decimal(
        n_true
    ) * to_decimal(total)
    scaled_count_var = to_decimal(n) * to_decimal(sum_of_squares) - to_decimal(
        total
    ) * to_decimal(total)
    scaled_flag_var = to_decimal(n_true) * to_decimal(n - n_true)
    denominator = sqrt(scaled_count_var.cast("double") * scaled_flag_var.cast("double"))
    r = try_divide(scaled_cov.cast("double"), denominator)
    return when(F.abs(r) > 1, signum(r)).otherwise(r)


def correlation_p_value(r: Column, n: Column) -> Column:
    """Return the two-sided p-value of Pearson's r over ``n`` pairs, or null if ``n < 3``."""
    return when(
        n >= 3,
        _call_special_function(
            "Beta", "regularizedBeta", 1 - r * r, (n - 2) / 2, lit(0.5)
        ),
    )


@dataclass(frozen=True)
class TwoByTwo:
    """A 2x2 contingency table comparing success counts between two groups."""

    size: Column
    successes: Column
    other_size: Column
    other_successes: Column

    @classmethod
    def against_rest(
        cls,
        size: Column,
        successes: Column,
        total_size: Column,
        total_successes: Column,
    ) -> "TwoByTwo":
        """Build a table comparing a group with the rest of the population."""
        return cls(size, successes, total_size - size, total_successes - successes)

    @property
    def failures(self) -> Column:
        return self.size - self.successes

    @property
    def other_failures(self) -> Column:
        return self.other_size - self.other_successes

    @property
    def share(self) -> Column:
        """The group's size as a fraction of both groups combined."""
        return try_divide(self.size, self.size + self.other_size)

    @property
    def rate(self) -> Column:
        return try_divide(self.successes, self.size)

    @property
    def other_rate(self) -> Column:
        return try_divide(self.other_successes, self.other_size)

    @property
    def overall_rate(self) -> Column:
        return try_divide(
            self.successes + self.other_successes, self.size + self.other_size
        )

    @property
    def _margins(self) -> Column:
        return (
            self.size.cast("double")
            * self.other_size
            * (self.successes + self.other_successes)
            * (self.failures + self.other_failures)
        )

    @property
    def testable(self) -> Column:
        """Whether both groups are non-empty and both outcomes occur."""
        return self._margins > 0

    @property
    def chi_squared(self) -> Column:
        """The chi-squared independence statistic with Yates' correction; null if not testable."""
        n = self.size + self.other_size
        determinant = (
            to_decimal(self.successes) * self.other_failures
            - to_decimal(self.failures) * self.other_successes
        )
        corrected = greatest(F.abs(determinant).cast("double") - n / 2, lit(0.0))
        return try_divide(n * corrected * corrected, self._margins)

    @property
    def p_value(self) -> Column:
        """The p-value of the chi-squared test, or 1 if the table is not testable."""
        return when(
            self.testable, chi_squared_tail(self.chi_squared, lit(1))
        ).otherwise(1.0)
