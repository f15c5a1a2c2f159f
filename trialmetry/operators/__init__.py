"""DataFrame-to-DataFrame transformations.

Parameter names indicate which DataFrame an operator expects:

``raw``
    The seven event columns as ingested, including duplicates and rows without an organisation.
``clean``
    Deduplicated rows with their trial context, from ``cleaning.clean_events``.
``events``
    Clean rows that have an organisation, from ``cleaning.clean_org_events``.
``profiles``
    One row per organisation, from ``organisations.build_org_profiles``. Operators that read only
    goal flags and the outcome also accept the cheaper ``organisations.build_goal_profiles``.
``usage``
    One row per organisation and activity, from ``organisations.aggregate_activity_usage``.
"""
