"""Test that materialized match data scales with the number of names, not of similar pairs.

The synthetic names are branches of one corporate group, so every name is similar to every other.
"""

import re
from itertools import product

import pytest

from dealcast.matching import weighted
from dealcast.matching.accuracy import accuracy_by_cutoff
from dealcast.matching.companies import join_companies_to_deals, compute_match_rate
from dealcast.matching.edit_join import levenshtein_pairs
from dealcast.matching.weighted import weighted_pairs, prepare_weighted_search
from dealcast.operators.cleaning import filter_dated_deals
from dealcast.runtime import (
    materialize,
    scratch_folder,
    get_shuffle_parallelism,
    create_local_df,
)
from tests.building import companies, make_company, deal, deals
from tests.comparing import assert_rows
from tests.test_similarity_joins import (
    brute_force_pairs,
    edit_similarity,
    make_keys_df,
    names,
    weighted_similarity,
)

GROUP_PREFIX = "Det Store Nordiske Industrikonsernet Avdeling"
BRANCHES = [f"{GROUP_PREFIX} {a}{b}" for a, b in product("54321", repeat=2)]
TARGETS = [f"{GROUP_PREFIX} {a}{b}" for a, b in product("6789", repeat=2)]


@pytest.fixture
def branches(spark):
    """Return branches that all score 95.8 against every target, so ties resolve to the first (orgnr 1)."""
    return companies(
        spark, *(make_company(orgnr, name) for orgnr, name in enumerate(BRANCHES, 1))
    )


@pytest.fixture
def sales(spark):
    return deals(spark, *map(deal, TARGETS))


@pytest.fixture
def checked(spark):
    rows = [(row_no, target, 1) for row_no, target in enumerate(TARGETS, 1)]
    return create_local_df(
        spark, rows, "row_no bigint, target_company string, verified_orgnr bigint"
    )


@pytest.fixture
def stored_pairs(monkeypatch):
    """Record the number of pairs materialized by each search in the weighted match."""
    counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        if "partner" in materialized_df.columns:
            counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(weighted, "materialize", materialize_spy)
    return counts


def prepared_pairs(left, right):
    return prepare_weighted_search(right)(left)


@pytest.mark.parametrize(
    ("join", "similarity"),
    [
        (weighted_pairs, weighted_similarity),
        (prepared_pairs, weighted_similarity),
        (levenshtein_pairs, edit_similarity),
    ],
)
def test_keeps_best_match_per_key_with_precedence_as_tiebreaker(
    spark, join, similarity
):
    left, right = names()
    right = sorted(right, key=lambda name: name[::-1])
    matches = brute_force_pairs(left, right, similarity, 90)
    best_by_key = {}
    for match in sorted(matches, key=lambda match: -match[2]):
        best_by_key.setdefault(match[0], match)
    assert len(best_by_key) < len(matches)
    right_df = materialize(
        create_local_df(spark, enumerate(right), "precedence bigint, key string")
    )
    assert_rows(join(make_keys_df(spark, left), right_df), list(best_by_key.values()))


def test_accuracy_by_cutoff_materializes_one_pair_per_target(
    checked, branches, stored_pairs
):
    assert_rows(
        accuracy_by_cutoff(checked, branches).select("cutoff", "correct", "wrong"),
        [(cutoff, len(TARGETS) if cutoff <= 95 else 0, 0) for cutoff in range(90, 101)],
    )
    assert max(stored_pairs) == len(TARGETS)


def test_join_companies_to_deals_materializes_one_pair_per_target(
    sales, branches, stored_pairs
):
    matched_rows = [(1, target) for target in TARGETS]
    unmatched_rows = [(orgnr, None) for orgnr in range(2, len(BRANCHES) + 1)]
    joined_df = join_companies_to_deals(branches, filter_dated_deals(sales))
    assert_rows(
        joined_df.select("orgnr", "target_company"), matched_rows + unmatched_rows
    )
    assert max(stored_pairs) == len(TARGETS)


def test_rarest_token_lookup_shuffles_each_name_once(spark, capsys):
    keys_df = make_keys_df(spark, BRANCHES)
    token_index = weighted._build_token_index(
        keys_df, "key", weighted._count_token_frequencies(keys_df, 100)
    )
    token_index.asked.explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert [re.sub(r"#\d+", "", columns) for columns in shuffle_inputs] == ["[key]"]


def test_materialize_writes_once_when_input_is_partitioned_across_all_cores(
    spark, monkeypatch
):
    folders = []
    num_cores = spark.sparkContext.defaultParallelism

    def scratch_folder_spy(*args):
        folders.append(scratch_folder(*args))
        return folders[-1]

    monkeypatch.setattr("dealcast.runtime.scratch_folder", scratch_folder_spy)
    keys_df = spark.range(0, 100 * num_cores, 1, num_cores).selectExpr(
        "concat('firma ', id) AS key"
    )
    materialized_df = materialize(keys_df, on_all_cores=True)
    assert materialized_df.rdd.glom().map(len).collect() == [100] * num_cores
    assert len(folders) == 1


def test_probe_replication_is_capped_for_frequent_tokens(spark):
    parallelism = get_shuffle_parallelism(spark)
    for count in (4 * parallelism, 40 * parallelism):
        frequencies = weighted._count_token_frequencies(
            make_keys_df(spark, [f"firma{n} bygg" for n in range(count)]), 2
        )
        token_index = weighted._build_token_index(
            make_keys_df(spark, ["bygg"]), "key", frequencies
        )
        assert_rows(
            token_index.asked.select("key", "lane"),
            product(["bygg"], range(parallelism)),
        )


def test_common_token_is_indexed_only_where_it_can_be_probed(spark):
    left_df = make_keys_df(
        spark, ["xy holding", *(f"nordvestkraft{n} holding as" for n in range(50))]
    )
    right_df = make_keys_df(spark, ["holding", "fjordlaks as"])
    row_counts = []

    def record_row_count(tokens_df):
        row_counts.append(tokens_df.count())
        return tokens_df

    pairs_df = weighted._Index.of(right_df, left_df.union(right_df), 10)._covered(
        left_df, record_row_count
    )
    assert_rows(pairs_df.distinct(), [("xy holding", "holding")])
    # Each name probes with its unique token and is indexed by it. Only the short name is also indexed by 'holding'.
    assert row_counts == [51, 52]
