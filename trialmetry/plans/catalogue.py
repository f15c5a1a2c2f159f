"""Registry of all named queries, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from trialmetry.plans import (
    adoption,
    conversion,
    engagement,
    funnel,
    goal_design,
    incremental,
    ingest,
    journeys,
    live,
    models,
    outreach,
    quality,
    reports,
    significance,
    sketches,
    warehouse,
)

_QUERY_MODULES = (
    ingest,
    quality,
    warehouse,
    reports,
    conversion,
    funnel,
    adoption,
    engagement,
    significance,
    goal_design,
    journeys,
    outreach,
    models,
    sketches,
    incremental,
    live,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}


def get_reference_sql(name: str) -> str | None:
    """Return the reference SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
