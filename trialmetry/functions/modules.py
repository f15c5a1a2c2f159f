"""Maps activity names to product modules.

The rules become one ``CASE`` expression, so classifying events needs no join. The expression is
kept as SQL text because the staging view stores it in the catalog.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, expr

from trialmetry.config import OTHER_MODULE, ModuleRule, ModuleRules
from trialmetry.functions.quoting import quote_literal
from trialmetry.schemas import ACTIVITY_COL

_MATCH_SQL_TEMPLATES = {
    "exact": "{name} = {text}",
    "prefix": "startswith({name}, {text})",
    "contains": "contains({name}, {text})",
}


def _rule_predicate_sql(rule: ModuleRule) -> str:
    return _MATCH_SQL_TEMPLATES.get(rule.kind, "false").format(
        name=ACTIVITY_COL, text=quote_literal(rule.text)
    )


def first_module_sql(rules: ModuleRules, otherwise: str | None = OTHER_MODULE) -> str:
    """Build a SQL expression for the module of the first rule that matches the row's activity."""
    if not rules:
        return quote_literal(otherwise)
    when_clauses = " ".join(
        f"WHEN {_rule_predicate_sql(rule)} THEN {quote_literal(rule.module)}"
        for rule in rules
    )
    return f"CASE {when_clauses} ELSE {quote_literal(otherwise)} END"


def first_module(rules: ModuleRules, otherwise: str | None = OTHER_MODULE) -> Column:
    """Return the module of the first rule that matches the row's activity."""
    return expr(first_module_sql(rules, otherwise))


def all_modules(rules: ModuleRules) -> Column:
    """Return the sorted, distinct modules of all rules that match the row's activity."""
    candidates = (
        first_module([rule for rule in rules if rule.module == module], otherwise=None)
        for module in sorted({rule.module for rule in rules})
    )
    return array_compact(array(*candidates).cast("array<string>"))
