"""Quoting helpers for embedding values in SQL text and column names."""


def quote_literal(text: str | None) -> str:
    """Quote a Spark SQL string literal, escaping dollar signs to prevent variable substitution."""
    if text is None:
        return "CAST(NULL AS STRING)"
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def quote_identifier(name: str) -> str:
    """Quote a name so Spark parses it as one identifier, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"
