"""DuckDB SQL reference implementations of the exact queries, over views named after the input tables.

The library never runs these statements. They document what each query returns, and the tests compare
the Spark results against them. Each file continues the ``WITH`` clause of ``_definitions.sql``.
"""

from importlib.resources import files
from string import Template

_WHITE_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"

_EXPRESSIONS = {
    "space": f"[{_WHITE_SPACE}]",
    "word": f"[^{_WHITE_SPACE}]+",
    # LCS similarity of columns a and b. Their common suffix counts in full. For the rest, after each character
    # of a, ends[k + 1] is the earliest position in b at which a common subsequence of length k can end.
    "score": """CASE WHEN a = b THEN 100::DOUBLE WHEN a <> b THEN 200::DOUBLE * list_transform(
        [list_position(list_transform(range(1, length(a) + 2), lambda k: right(a, k) = right(b, k)), false) - 1],
        lambda tail: tail - 1 + len(list_reduce(
            list_transform(range(1, length(a) - tail + 1), lambda i: [unicode(a[i])::BIGINT]),
            lambda ends, next: [0::BIGINT] || list_filter(list_transform(ends, lambda previous, k: least(
                ends[k + 1], previous + nullif(strpos(substr(b, previous + 1), chr(next[1]::INTEGER)), 0)
            )), lambda position: position <= length(b) - tail),
            [0::BIGINT]
        ))
    )[1] / (length(a) + length(b)) END""",
    # Upper bound on the score, used to prune most pairs before exact scoring. DuckDB's levenshtein counts bytes.
    "bound": """100.001 - 100 * levenshtein(
        regexp_replace(a, '[^ -~]', '?', 'g'), regexp_replace(b, '[^ -~]', '?', 'g')
    ) / greatest(length(a) + length(b), 1)""",
}


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in names
        if name.endswith(".sql") and not name.startswith("_")
    )


def get_sql_statement(query_name: str) -> str:
    """Return a self-contained ``SELECT`` statement for the named query."""
    sql = "".join(
        (files(__name__) / f"{name}.sql").read_text("utf-8")
        for name in ("_definitions", query_name)
    )
    return Template(sql).substitute(_EXPRESSIONS)
