"""DuckDB SQL fragments shared by the check queries of the analyses.

Each analysis module keeps a SQL statement beside its DataFrame code that
states the same result over views named after the tables; tests run both and
compare. These fragments spell the shared row rules once.
"""

# A row's day: call_date read strictly as yyyy-MM-dd, NULL otherwise.
DAY = (
    "CASE WHEN regexp_matches(call_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
    "THEN CAST(try_strptime(call_date, '%Y-%m-%d') AS DATE) END"
)

# A usable delay: not NULL and not NaN.
USABLE = "(delay IS NOT NULL AND NOT isnan(delay))"

# Name normal form: trimmed, inner white space collapsed, lower case.
def normal(col: str) -> str:
    return f"lower(regexp_replace(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"


def collapsed(col: str) -> str:
    return f"regexp_replace(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')"
