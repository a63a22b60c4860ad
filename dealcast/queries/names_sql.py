"""DuckDB SQL for the name matching queries. Fuzzy matching compares all pairs by brute force."""

from dealcast.queries.shared_sql import (
    DATED_DEALS,
    DEDUPLICATED_COMPANIES,
    strip_legal_suffix,
    clean_name,
    fold_to_ascii,
    key,
    number,
    similarity,
    strip,
)

NAME_MATCH_KEYS = f"""
SELECT raw_name, {clean_name("raw_name")} AS clean_name, {strip_legal_suffix("raw_name")} AS bare_name,
       {key("raw_name")} AS match_key
FROM (SELECT target_company AS raw_name FROM deals UNION SELECT legal_name FROM companies
      UNION SELECT navn FROM registry_units)
WHERE raw_name IS NOT NULL
"""

_DEDUPLICATED_UNITS = f"""(
    SELECT *, count(*) OVER (PARTITION BY k) AS unit_count
    FROM (SELECT {clean_name("navn")} AS k, organisasjonsnummer, navn, row_no FROM registry_units)
    WHERE k <> '' QUALIFY row_number() OVER (PARTITION BY k ORDER BY row_no) = 1)"""

REGISTRY_NAME_LOOKUP = f"""
SELECT k AS clean_name, organisasjonsnummer, navn, unit_count FROM {_DEDUPLICATED_UNITS}
"""

DEALS_WITH_ORG_NUMBERS = f"""
SELECT d.row_no, target_company, announced_date, completed_date, organisasjonsnummer,
       organisasjonsnummer IS NOT NULL AS orgnr_match_found
FROM deals d LEFT JOIN {_DEDUPLICATED_UNITS} u ON u.k = {clean_name("target_company")}
"""

MATCHES_WITHOUT_LEGAL_SUFFIX = f"""
SELECT d.row_no, d.bare_name, count(u.row_no) AS candidates,
       arg_min(organisasjonsnummer, u.row_no) AS organisasjonsnummer
FROM (SELECT row_no, {strip_legal_suffix(clean_name("target_company"))} AS bare_name FROM deals) d
LEFT JOIN (SELECT *, nullif({strip_legal_suffix(clean_name("navn"))}, '') AS k FROM registry_units) u
  ON u.k = d.bare_name
GROUP BY d.row_no, d.bare_name
"""


def _similarity_join_sql(left: str, right: str, cutoff: int) -> str:
    """Return SQL for all pairs (a, b, score) of two relations' keys `k` with score >= `cutoff`."""
    return f"""(
    WITH l AS MATERIALIZED (SELECT DISTINCT k AS a, {fold_to_ascii("k")} AS x FROM {left} WHERE k <> ''),
         r AS MATERIALIZED (SELECT DISTINCT k AS b, {fold_to_ascii("k")} AS y FROM {right} WHERE k <> ''),
         possible AS MATERIALIZED (
             SELECT a, b FROM l JOIN r
               ON 100 * strlen(x) >= {cutoff} * strlen(y)
              AND 100 * strlen(y) >= {cutoff} * strlen(x)
              AND 100 * levenshtein(x, y) <= {100 - cutoff} * greatest(strlen(x), strlen(y)))
    SELECT a, b, {similarity("a", "b")} AS score FROM possible WHERE score >= {cutoff})"""


_CLEAN_TARGETS = f"(SELECT row_no, {clean_name('target_company')} AS k FROM deals)"
_TARGET_KEYS = f"""(
    SELECT DISTINCT target_company, {key("target_company")} AS k FROM deals
    WHERE target_company IS NOT NULL)"""
_COMPANY_KEYS = f"""(
    SELECT *, count(*) OVER (PARTITION BY k) AS bearers
    FROM (SELECT row_no, orgnr, {key("legal_name")} AS k FROM companies) WHERE k <> '')"""

NEAREST_REGISTRY_NAMES = f"""
SELECT t.k AS clean_name, b AS matched_name, score, organisasjonsnummer
FROM (SELECT DISTINCT k FROM {_CLEAN_TARGETS} WHERE k <> '') t
LEFT JOIN {_similarity_join_sql(_CLEAN_TARGETS, _DEDUPLICATED_UNITS, 90)} ON a = t.k
LEFT JOIN {_DEDUPLICATED_UNITS} u ON u.k = b
QUALIFY row_number() OVER (PARTITION BY t.k ORDER BY score DESC, u.row_no) = 1
"""

TIERED_MATCHES = f"""
SELECT row_no,
       CASE WHEN e.orgnr_match_found THEN 'exact' WHEN s.candidates > 0 THEN 'suffix'
            WHEN f.score IS NOT NULL THEN 'fuzzy' ELSE 'none' END AS tier,
       coalesce(e.organisasjonsnummer, s.organisasjonsnummer, f.organisasjonsnummer)
           AS organisasjonsnummer,
       CASE WHEN tier = 'fuzzy' THEN f.score END AS score
FROM ({DEALS_WITH_ORG_NUMBERS}) e JOIN ({MATCHES_WITHOUT_LEGAL_SUFFIX}) s USING (row_no)
LEFT JOIN ({NEAREST_REGISTRY_NAMES}) f ON f.clean_name = {clean_name("target_company")}
"""


def _best_company_match_sql(scored_pairs: str) -> str:
    return f"""
    SELECT target_company,
           CASE WHEN score IS NULL THEN 'none' WHEN bearers > 1 THEN 'ambiguous' ELSE 'matched' END
               AS status,
           score, CASE WHEN bearers = 1 THEN row_no END AS company_row_no,
           CASE WHEN bearers = 1 THEN orgnr END AS orgnr
    FROM {_TARGET_KEYS} t LEFT JOIN {scored_pairs} ON a = t.k LEFT JOIN {_COMPANY_KEYS} c ON c.k = b
    QUALIFY row_number() OVER (PARTITION BY target_company ORDER BY score DESC, row_no) = 1"""


LEVENSHTEIN_MATCHES = _best_company_match_sql(
    _similarity_join_sql(_TARGET_KEYS, _COMPANY_KEYS, 90)
)

# `lcs` fills the longest common subsequence (LCS) dynamic programming table row by row.
# Pairs are first pruned by Levenshtein distance, which is a lower bound on the LCS distance.
WEIGHTED_PAIRS = f"""(
    WITH RECURSIVE
    l AS (SELECT DISTINCT k AS a, list_sort(regexp_split_to_array(k, ' +')) AS wa
          FROM {_TARGET_KEYS} WHERE k <> ''),
    r AS (SELECT DISTINCT k AS b, list_sort(regexp_split_to_array(k, ' +')) AS wb
          FROM {_COMPANY_KEYS}),
    pairs AS NOT MATERIALIZED (
        SELECT *, greatest(length(a), length(b)) / least(length(a), length(b)) AS q
        FROM l JOIN r ON length(a) <= 8 * length(b) AND length(b) <= 8 * length(a)),
    sets AS (
        SELECT *, list_sort(list_intersect(wa, wb)) AS s,
               s || list_sort(list_distinct([w FOR w IN wa IF NOT list_contains(wb, w)])) AS sa,
               s || list_sort(list_distinct([w FOR w IN wb IF NOT list_contains(wa, w)])) AS sb
        FROM pairs WHERE q < 1.5),
    texts AS (
        SELECT a, b, unnest([200, 190, 190, 190, 190]) AS weight,
               list_aggr(unnest([[a], wa, s, s, sa]), 'string_agg', ' ') AS x,
               list_aggr(unnest([[b], wb, sa, sb, sb]), 'string_agg', ' ') AS y
        FROM sets),
    lcs AS (
        SELECT *, 0 AS i, [0 FOR j IN range(length(y))] AS cells FROM texts
        WHERE CASE WHEN 10 * abs(length(x) - length(y)) <= length(x) + length(y)
                   THEN 10 * levenshtein({fold_to_ascii("x")}, {fold_to_ascii("y")}) <= length(x) + length(y) END
        UNION ALL
        SELECT a, b, weight, x, y, i + 1, [list_max(raised[:j]) FOR j IN range(1, length(y) + 1)]
        FROM (SELECT *, [if(x[i + 1] = y[j], coalesce(cells[j - 1], 0) + 1, cells[j])
                         FOR j IN range(1, length(y) + 1)] AS raised
              FROM lcs WHERE i < length(x)))
    SELECT a, b, max(weight * cells[-1] / (length(x) + length(y))) AS score FROM lcs
    GROUP BY a, b HAVING score >= 90
    UNION ALL
    SELECT a, b, 90 FROM pairs WHERE q >= 1.5 AND (contains(a, b) OR contains(b, a)))"""

WEIGHTED_MATCHES = _best_company_match_sql(WEIGHTED_PAIRS)

CONTESTED_MATCHES = f"""
SELECT a AS target_key, deal_count, score, count(DISTINCT b) AS tied_names,
       arg_min(b, row_no) AS winning_key, min(row_no) AS company_row_no
FROM (SELECT * FROM {WEIGHTED_PAIRS} QUALIFY score = max(score) OVER (PARTITION BY a))
JOIN (SELECT {key("target_company")} AS a, count(*) AS deal_count FROM deals GROUP BY a) USING (a)
JOIN {_COMPANY_KEYS} ON k = b
GROUP BY a, deal_count, score HAVING tied_names > 1
"""

MATCHED_DEALS = f"""(
    SELECT d.row_no AS deal_row_no, target_company, deal_date, company_row_no
    FROM {DATED_DEALS} d LEFT JOIN ({WEIGHTED_MATCHES}) USING (target_company))"""

COMPANIES_WITH_DEALS = f"""
SELECT row_no AS company_row_no, deal_row_no, orgnr, {strip("legal_name")} AS legal_name,
       {strip("target_company")} AS target_company, deal_date
FROM companies LEFT JOIN {MATCHED_DEALS} m ON m.company_row_no = row_no
"""

FIRST_DEAL_PER_COMPANY = f"""
SELECT orgnr, count(*) OVER company AS deal_count, deal_row_no, deal_date,
       min(deal_date) OVER company AS earliest_date,
       year(deal_date) <> year(earliest_date) AS year_differs
FROM {DEDUPLICATED_COMPANIES} JOIN {MATCHED_DEALS} ON company_row_no = row_no
WINDOW company AS (PARTITION BY row_no) QUALIFY deal_row_no = min(deal_row_no) OVER company
"""

MATCH_RATE = f"""
SELECT count(*) AS dated_deals, count(DISTINCT {strip("target_company")}) AS distinct_targets,
       count(company_row_no) AS matched_deals, count(DISTINCT company_row_no) AS matched_companies,
       100 * matched_deals / nullif(dated_deals, 0) AS match_percent
FROM {MATCHED_DEALS}
"""

CUTOFF_SWEEP = f"""
SELECT cutoff::int AS cutoff,
       count(DISTINCT target_company) FILTER (status = 'matched') AS matched_targets,
       count(DISTINCT target_company) FILTER (status = 'ambiguous') AS ambiguous_targets,
       count(*) FILTER (status = 'matched') AS matched_deals,
       count(DISTINCT company_row_no) AS matched_companies
FROM range(90, 101) cutoffs(cutoff)
LEFT JOIN (SELECT * FROM deals JOIN ({WEIGHTED_MATCHES}) USING (target_company)) ON score >= cutoff
GROUP BY cutoffs.cutoff
"""

AMBIGUOUS_COMPANY_NAMES = f"""
SELECT k AS match_key, count(*) AS row_count, count(DISTINCT orgnr) AS orgnr_count,
       min(row_no) AS first_row_no, if(orgnr_count > 1, 'namesakes', 'repeats') AS cause
FROM {_COMPANY_KEYS} WHERE bearers > 1 GROUP BY k
"""

ROUTE_AGREEMENT = f"""
SELECT row_no, {number("organisasjonsnummer")} AS registry_orgnr, orgnr AS fuzzy_orgnr,
       CASE WHEN registry_orgnr IS NULL THEN if(orgnr IS NULL, 'neither', 'fuzzy_only')
            WHEN orgnr IS NULL THEN 'registry_only'
            ELSE if(registry_orgnr = orgnr, 'agree', 'conflict') END AS verdict
FROM ({DEALS_WITH_ORG_NUMBERS}) LEFT JOIN ({WEIGHTED_MATCHES}) USING (target_company)
"""

NEAR_MISSES = f"""
SELECT a AS target_key,
       row_number() OVER (PARTITION BY a ORDER BY score DESC, company_row_no)::int
           AS candidate_rank,
       b AS company_key, company_row_no, score
FROM {_similarity_join_sql(_TARGET_KEYS, _COMPANY_KEYS, 80)}
JOIN (SELECT k AS b, min(row_no) AS company_row_no FROM {_COMPANY_KEYS} GROUP BY k) USING (b)
QUALIFY candidate_rank <= 3 AND max(score) OVER (PARTITION BY a) < 90
"""

TARGET_NAME_CLUSTERS = f"""
WITH RECURSIVE
spellings AS (SELECT k, count(*) AS n FROM {_CLEAN_TARGETS} WHERE k <> '' GROUP BY k),
links AS MATERIALIZED {_similarity_join_sql("spellings", "spellings", 90)},
reach AS (
    SELECT k AS origin, k FROM spellings UNION SELECT origin, b FROM reach JOIN links ON a = k)
SELECT origin AS clean_name, max(n) FILTER (k = origin) AS deal_count,
       first(k ORDER BY n DESC, k) AS canonical_name, count(*) AS cluster_names
FROM reach JOIN spellings USING (k) GROUP BY origin
"""

COMPANY_ALIAS_CLUSTERS = f"""
WITH RECURSIVE
aliases AS MATERIALIZED (
    SELECT DISTINCT orgnr, nullif({key("legal_name")}, '') AS k
    FROM (SELECT orgnr, legal_name FROM companies UNION SELECT orgnr, legal_name FROM board_changes)
    WHERE orgnr IS NOT NULL),
reach AS (
    SELECT orgnr, orgnr AS other FROM aliases
    UNION
    SELECT reach.orgnr, b.orgnr
    FROM reach JOIN aliases a ON a.orgnr = other JOIN aliases b USING (k))
SELECT orgnr, name_count, min(other) AS cluster_orgnr, count(*) AS cluster_size
FROM reach JOIN (SELECT orgnr, count(k) AS name_count FROM aliases GROUP BY orgnr) USING (orgnr)
GROUP BY orgnr, name_count
"""
