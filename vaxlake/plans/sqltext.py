"""Helpers for the reference SQL kept beside each job (DuckDB dialect)."""


def zero_count_if(sql: str) -> str:
    """Wrap every ``count_if(...)`` in ``coalesce(..., 0)``.

    DuckDB's ``count_if`` is NULL for a group whose predicate is never
    non-NULL, where a count should be 0 (as Spark's ``count_if`` gives).
    """
    out, i, token = [], 0, "count_if("
    while True:
        j = sql.find(token, i)
        if j < 0:
            out.append(sql[i:])
            return "".join(out)
        depth, k = 1, j + len(token)
        while depth:
            depth += {"(": 1, ")": -1}.get(sql[k], 0)
            k += 1
        out.append(sql[i:j])
        out.append(f"coalesce({sql[j:k]}, 0)")
        i = k
