"""Test helpers for building experiment units."""

from datetime import date

from tests.support import create_df
from tidegauge.operators.units import build_ad_hoc_registry
from tidegauge.periods import DateRange

WEEK = DateRange(date(2023, 7, 1), date(2023, 7, 7))
ARM_SCHEMA = "experiment_id long, control_group int, treatment_group int, exp_group int"


def create_units_and_registry(spark, control, treatment):
    """Build the units DataFrame and registry for one experiment from (likes, views) pairs."""
    counts = [
        (group, *pair)
        for group, pairs in ((1, control), (2, treatment))
        for pair in pairs
    ]
    rows = [
        (1, 1, 2, group, user_id, likes, views, likes / views if views else None)
        for user_id, (group, likes, views) in enumerate(counts)
    ]
    units = create_df(
        spark, rows, f"{ARM_SCHEMA}, user_id long, likes long, views long, ctr double"
    )
    return units, build_ad_hoc_registry(spark, WEEK, [(1, 2)])
