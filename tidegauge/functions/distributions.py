"""Tail probabilities computed with Spark's bundled Apache Commons Math library. Null inputs return null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, sqrt, try_reflect


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    java_class = lit(f"org.apache.commons.math3.special.{class_name}")
    return try_reflect(java_class, lit(method_name), *args).cast("double")


def normal_tail(z: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z``."""
    return _call_special_function("Erf", "erfc", z / math.sqrt(2)) / 2


def student_t_two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value for ``t`` under Student's t-distribution with ``dof`` degrees of freedom."""
    return _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t * t), dof / 2, lit(0.5)
    )


def chi_square_tail(statistic: Column) -> Column:
    """Return the upper-tail probability of the chi-square distribution with one degree of freedom."""
    return 2 * normal_tail(sqrt(statistic))
