"""URL allowlist and blocklist filtering, where the longest matching rule wins.

Rules are stored in a trie keyed by host labels from right to left, then by path segments. The trie
is broadcast, so pages are matched without a shuffle and lookup time depends only on the URL.
Rule sets too large to broadcast fall back to a join on the trie nodes that each URL would visit.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    left,
    lit,
    make_valid_utf8,
    regexp_extract,
    size,
    split,
    transform,
    translate,
)

from dealcast.errors import InputError
from dealcast.llm.documents import unwrap_rows, wrap_rows
from dealcast.operators.keyed import salted_lookup_join
from dealcast.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

RULE_SCHEMA = "host string, path string, verdict string"
VERDICTS = ("allow", "block")

# Limit on the total characters across all rules. A trie this size uses up to ~200 MB per worker.
MAX_TRIE_CHARACTERS = 4 << 20

# Labels and segments never contain a slash, so these sentinel keys cannot collide with child keys.
_PATHS, _ENDINGS = "/", "//"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_trie_characters: int = MAX_TRIE_CHARACTERS,
) -> DataFrame:
    """Add the `host` and `path` of each page's `url`, the best matching `rule`, and the `verdict`.

    The host runs from the first `://` to a `/`, `?` or `#` and is ASCII-lowercased; the path runs
    from there to a `?` or `#`. Both are empty if the URL is null or has no `://`. A rule matches
    its host and all subdomains if its path is a prefix of the URL's. The longest rule wins, with
    ties going to the longer host, then to `block`. If no rule matches, `rule` is null and the
    verdict is `default`. Rules without a host are ignored; rules without a path match every path.
    """
    normalized_rules = rules.filter("host <> ''").select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    total_chars, invalid_count = normalized_rules.agg(
        F.sum(F.length("host") + F.length("path")),
        count("*") - count_if(col("verdict").isin(*VERDICTS)),
    ).first()
    if invalid_count or default not in VERDICTS:
        raise InputError("A verdict must be 'allow' or 'block'")

    url = make_valid_utf8(coalesce(col("url").cast("string"), lit("")))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed_pages = wrap_rows(
        pages, _ascii_lower(host).alias("host"), path.alias("path")
    )
    match_rules = (
        _match_in_trie if (total_chars or 0) <= max_trie_characters else _match_by_join
    )
    return unwrap_rows(
        match_rules(parsed_pages, normalized_rules),
        host=col("host"),
        path=col("path"),
        rule=col("best.rule"),
        verdict=coalesce("best.verdict", lit(default)),
    )


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Drop the pages that `apply_url_rules` blocks."""
    with_verdicts = apply_url_rules(wrap_rows(pages, col("url")), rules, default)
    return unwrap_rows(with_verdicts.filter("verdict = 'allow'"))


def _ascii_lower(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _build_trie(rules: Iterable[tuple[str, str, str]]) -> dict:
    """Build a flat trie that maps (node ID, host label or path segment) to the child node ID.

    The text after a rule's last slash is a prefix match on a segment, so it is stored separately
    under `_ENDINGS`.
    """
    trie: dict = {}
    for host, path, verdict in rules:
        *segments, ending = path.split("/")
        node = 0
        for token in (*reversed(host.split(".")), _PATHS, *segments):
            node = trie.setdefault((node, token), len(trie) + 1)
        endings = trie.setdefault((node, _ENDINGS), {}).setdefault(len(ending), {})
        rank = (len(host) + len(path), len(host), verdict, host + path)
        endings[ending] = max(rank, endings.get(ending, rank))
    return trie


def _iter_matching_rules(
    trie: dict, host: str, path: str
) -> Iterator[tuple[int, int, str, str]]:
    host_node = 0
    for label in reversed(host.split(".")):
        if (host_node := trie.get((host_node, label))) is None:
            return
        path_node = trie.get((host_node, _PATHS))
        for segment in path.split("/") if path_node else ():
            for length, endings in trie.get((path_node, _ENDINGS), {}).items():
                if segment[:length] in endings:
                    yield endings[segment[:length]]
            if (path_node := trie.get((path_node, segment))) is None:
                break


def _match_in_trie(parsed_pages: DataFrame, rules: DataFrame) -> DataFrame:
    trie = parsed_pages.sparkSession.sparkContext.broadcast(
        _build_trie(rules.collect())
    )

    @arrow_udf("verdict string, rule string")
    def find_best_rule(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        best_rules = [
            max(
                _iter_matching_rules(trie.value, host, path), default=(0, 0, None, None)
            )[2:]
            for host, path in zip(hosts.to_pylist(), paths.to_pylist())
        ]
        return pa.array(
            best_rules, pa.struct({"verdict": pa.string(), "rule": pa.string()})
        )

    return parsed_pages.withColumn("best", find_best_rule("host", "path"))


def _match_by_join(parsed_pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Join URLs to rules by domain, then by path prefix at each length the domain's rules use."""
    rank = expr(
        "struct(length(host || path), length(host), verdict, host || path AS rule)"
    )
    ranked = rules.groupBy(
        col("host").alias("domain"), col("path").alias("prefix")
    ).agg(F.max(rank).alias("rank"))
    lengths = ranked.groupBy("domain").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )
    url_cols = ["host", "path"]
    labels = split("host", r"\.")
    domains = transform(labels, lambda _, i: F.slice(labels, i + 1, size(labels)))
    url_domains = (
        parsed_pages.select(url_cols)
        .distinct()
        .select(*url_cols, explode(domains).alias("labels"))
        .select(*url_cols, array_join("labels", ".").alias("domain"))
    )
    prefixes = (
        salted_lookup_join(
            url_domains, lengths, ["domain"], salt_by=url_cols, how="inner"
        )
        .select(*url_cols, "domain", explode("lengths").alias("length"))
        .withColumn("prefix", left("path", "length"))
    )
    matches = salted_lookup_join(
        prefixes, ranked, ["domain", "prefix"], salt_by=url_cols, how="inner"
    )
    return parsed_pages.join(
        matches.groupBy(url_cols).agg(F.max("rank").alias("best")), url_cols, "left"
    )
