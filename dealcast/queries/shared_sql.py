"""Shared DuckDB SQL fragments, written for readability over performance."""

from dealcast.schema import METRICS

YEARS = range(2015, 2025)
WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def clean_name(name: str) -> str:
    without_parentheticals = rf"regexp_replace(coalesce({name}, ''), '{WHITESPACE_PATTERN}*\([^)]*\)', '', 'g')"
    return f"lower({strip(without_parentheticals)})"


def strip_legal_suffix(name: str) -> str:
    expr = f"lower({name})"
    for suffix in ("as", "asa", "ab", "oy", "oyj"):
        expr = f"regexp_replace({expr}, ' {suffix}$', '')"
    return strip(expr)


def key(name: str) -> str:
    return rf"trim(lower(regexp_replace({name}, '[^\p{{L}}\p{{N}}]', ' ', 'g')))"


def parse_date(expr: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS date) END"


def number(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,18}}') THEN {expr}::bigint END"
    )


def finite_or_zero(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} ELSE 0 END::double"


def similarity(left: str, right: str) -> str:
    """Return SQL for Levenshtein similarity (0-100) over Unicode code points.

    DuckDB's `levenshtein` counts bytes, so each pair's non-ASCII characters are first mapped to
    uppercase ASCII letters, which do not occur in lowercased names.
    """
    non_ascii = (
        rf"array_to_string(regexp_extract_all({left} || {right}, '[^\x00-\x7f]'), '')"
    )
    non_ascii = f"array_to_string(list_distinct(string_split({non_ascii}, '')), '')"
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    left_ascii, right_ascii = (
        f"translate({expr}, {non_ascii}, '{uppercase}')" for expr in (left, right)
    )
    max_length = f"greatest(length({left}), length({right}))"
    return f"100 * ({max_length} - levenshtein({left_ascii}, {right_ascii})) / {max_length}"


def fold_to_ascii(expr: str) -> str:
    """Return SQL that replaces non-ASCII characters with `?`, giving one byte per character.

    This never increases edit distance, so it is safe for pruning candidate pairs.
    """
    return rf"regexp_replace({expr}, '[^\x00-\x7f]', '?', 'g')"


DEDUPLICATED_COMPANIES = """(
    SELECT *, count(*) OVER (PARTITION BY orgnr) AS source_rows FROM companies
    QUALIFY row_number() OVER (PARTITION BY orgnr ORDER BY row_no) = 1)"""

DATED_DEALS = f"""(
    SELECT * FROM (
        SELECT *, coalesce({parse_date("announced_date")}, {parse_date("completed_date")}) AS deal_date
        FROM deals)
    WHERE deal_date IS NOT NULL)"""

_YEAR_SELECT_TEMPLATE = """
    SELECT row_no, orgnr, {year} AS fiscal_year, legal_name, nace_code, {amounts} FROM kept"""
_ALL_YEARS_UNION = " UNION ALL ".join(
    _YEAR_SELECT_TEMPLATE.format(
        year=year,
        amounts=", ".join(f"nullif({m}_{year}, 'nan') AS {m}" for m in METRICS),
    )
    for year in YEARS
)
_LAG_EXPRS = ", ".join(
    f"lag({metric}) OVER history AS previous_{metric}" for metric in METRICS
)

COMPANY_YEARS = f"""(
    WITH kept AS {DEDUPLICATED_COMPANIES}
    SELECT * REPLACE ({strip("legal_name")} AS legal_name, {strip("nace_code")} AS nace_code),
           {_LAG_EXPRS}
    FROM ({_ALL_YEARS_UNION}) WINDOW history AS (PARTITION BY orgnr ORDER BY fiscal_year))"""
