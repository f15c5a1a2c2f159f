"""Text labels for organisations and activities."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substring, substring_index, when

from trialmetry.config import Tiers


def engagement_tier(n_activities: Column, tiers: Tiers) -> Column:
    """Return the tier label for an organisation with ``n_activities`` distinct activities."""
    cases = (
        when(n_activities.between(low, high), label) for low, high, label in tiers.bands
    )
    return coalesce(*cases, lit(tiers.otherwise))


def activation_status(activated: Column) -> Column:
    """Map the activation flag to a status label."""
    return when(activated, "Activated").otherwise("Not Activated")


def activation_segment(activated: Column, converted: Column) -> Column:
    """Return the activation/conversion segment label. Null flags map to the last segment."""
    return (
        when(activated & converted, "Activated & Converted")
        .when(activated & ~converted, "Activated, Not Converted")
        .when(~activated & converted, "Converted without Activation")
        .otherwise("Not Activated, Not Converted")
    )


def short_label(activity: Column, max_length: int = 28) -> Column:
    """Return the name's last dot-separated part, truncated for chart axes. Labels can collide."""
    return substring(substring_index(activity, ".", -1), 1, max_length)
