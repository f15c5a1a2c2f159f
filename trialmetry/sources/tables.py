"""Read the input tables, each stored as ``NAME.parquet`` in a shared folder."""

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trialmetry import schemas
from trialmetry.config import GoalRule, ModuleRule
from trialmetry.sources.local import collect_bounded

# Rules are handwritten and compiled into expressions, so their count is capped.
MAX_RULES = 2_000


@dataclass(frozen=True)
class Tables:
    """Typed access to the tables in ``folder``."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def trial_events(self) -> DataFrame:
        """Read the in-app event log, typed but not cleaned."""
        return self._read("trial_events", schemas.EVENTS_SCHEMA)

    def export_lines(self) -> DataFrame:
        """Read the archive of raw CSV exports, one row per line."""
        return self._read("export_lines", schemas.EXPORT_LINES_SCHEMA)

    def event_deliveries(self) -> DataFrame:
        """Read the recorded event stream, with each delivery's arrival time."""
        return self._read("event_deliveries", schemas.DELIVERIES_SCHEMA)

    def trial_updates(self) -> DataFrame:
        """Read the account system's change feed: a full organisation snapshot after each change."""
        return self._read("trial_updates", schemas.UPDATES_SCHEMA)

    def experiment_assignments(self) -> DataFrame:
        """Read each organisation's assigned arm in each A/B test."""
        return self._read("experiment_assignments", schemas.ASSIGNMENTS_SCHEMA)

    def experiment_arms(self) -> DataFrame:
        """Read the A/B test designs: the arms' allocation weights and nudge days."""
        return self._read("experiment_arms", schemas.ARMS_SCHEMA)

    def signup_traits(self) -> DataFrame:
        """Read the sign-up forms, submitted before the trials start."""
        return self._read("signup_traits", schemas.SIGNUPS_SCHEMA)

    def goal_sets(self) -> dict[str, list[GoalRule]]:
        """Load the candidate activation definitions, each with its goals ordered by ID."""
        rows = collect_bounded(
            self._read("goal_rules", schemas.GOAL_RULES_SCHEMA), MAX_RULES, "goal rules"
        )
        goals_by_set = defaultdict(list)
        for row in sorted(rows, key=lambda row: row.goal_id):
            goals_by_set[row.goal_set].append(
                GoalRule(row.activity_name, row.min_events, row.within_days)
            )
        return dict(goals_by_set)

    def module_maps(self) -> defaultdict[str, list[ModuleRule]]:
        """Load each module map's rules in precedence order. Missing maps default to no rules."""
        rules_df = self._read("module_rules", schemas.MODULE_RULES_SCHEMA)
        rows = collect_bounded(rules_df, MAX_RULES, "module rules")
        rules_by_set = defaultdict(list)
        for row in sorted(rows, key=lambda row: row.rule_id):
            rules_by_set[row.rule_set].append(
                ModuleRule(row.match_kind, row.match_text, row.module_name)
            )
        return rules_by_set
