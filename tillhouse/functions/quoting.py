"""Quote identifiers and string literals for Spark SQL statements that cannot be parameterized."""


def quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
