"""Test that the blocked similarity joins return the same pairs as a brute-force comparison.

The names are synthetic, with typos injected so that many pairs score near the cutoff.
"""

import random
import re
from fractions import Fraction
from functools import cache
from itertools import combinations, product

import pyarrow as pa
import pytest

from dealcast.matching import weighted
from dealcast.matching.edit_join import (
    PieceIndex,
    Tolerance,
    levenshtein_pairs,
    find_spanning_pairs,
)
from dealcast.matching.weighted import (
    common_subsequence_lengths,
    weighted_pairs,
    prepare_weighted_search,
)
from dealcast.operators.components import connected_components
from dealcast.runtime import materialize, create_local_df
from tests.comparing import assert_rows

LETTERS = "abdeknorsæø𝔞"
NAME_SUFFIXES = [
    "",
    " as",
    " holding as",
    " holding as",
    " bygg og anlegg as",
    " a s",
    " as as",
    "   co",
]


@pytest.fixture(autouse=True)
def no_crowding_is_put_up_with(monkeypatch):
    monkeypatch.setattr("dealcast.matching.edit_join.LEVEL_COST", 0)


def edit_distance(a: str, b: str, substitution_cost: int) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + substitution_cost * (x != y),
                )
            )
    return row[-1]


@cache
def ratio(a: str, b: str) -> Fraction:
    return 100 - Fraction(100 * edit_distance(a, b, 2), len(a) + len(b))


@cache
def edit_similarity(a: str, b: str) -> Fraction:
    return 100 - Fraction(100 * edit_distance(a, b, 1), max(len(a), len(b)))


def weighted_similarity(a: str, b: str) -> Fraction:
    length_ratio = Fraction(max(len(a), len(b)), min(len(a), len(b)))
    if length_ratio >= 1.5:
        return Fraction(90 if length_ratio <= 8 and (a in b or b in a) else 0)
    tokens_a, tokens_b = a.split(), b.split()
    shared = sorted(set(tokens_a) & set(tokens_b))
    token_sets = [
        shared,
        shared + sorted(set(tokens_a) - set(tokens_b)),
        shared + sorted(set(tokens_b) - set(tokens_a)),
    ]
    comparisons = [(sorted(tokens_a), sorted(tokens_b)), *combinations(token_sets, 2)]
    best_token_ratio = max(ratio(" ".join(x), " ".join(y)) for x, y in comparisons)
    return max(ratio(a, b), Fraction(95, 100) * best_token_ratio)


def add_typos(rng: random.Random, name: str) -> str:
    tokens = name.split(" ")
    if rng.random() < 0.3:
        rng.shuffle(tokens)
    if rng.random() < 0.3:
        extra_token = rng.choice([*tokens, "i", "nord", "sale of the"])
        tokens.insert(rng.randrange(len(tokens) + 1), extra_token)
    if rng.random() < 0.2:
        tokens.pop(rng.randrange(len(tokens)))
    chars = list(" ".join(tokens))
    for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 4, 5])):
        pos = rng.randrange(len(chars) + 1)
        chars[pos : pos + rng.randrange(2)] = rng.choice(
            ["", *LETTERS[:3], "ø", " ", ""]
        )
    return "".join(chars).strip() or "x"


@cache
def names() -> tuple[list[str], list[str]]:
    rng = random.Random(5)
    lengths = rng.choices([1, 4, 9, 9, 9, 9, 30], k=45)
    stems = ["".join(rng.choices(LETTERS, k=length)) for length in lengths]
    originals = [stem + rng.choice(NAME_SUFFIXES) for stem in stems]
    left, right = ({add_typos(rng, name) for name in originals * 3} for _ in range(2))
    return sorted(left | {"as", "holding", "a" * 20}), sorted(
        right | {*originals, "s", "a" * 22}
    )


def make_keys_df(spark, values):
    return materialize(
        create_local_df(spark, [(value,) for value in values], "key string").coalesce(2)
    )


def brute_force_pairs(left, right, similarity, cutoff):
    scored_pairs = ((a, b, similarity(a, b)) for a, b in product(left, right))
    return [(a, b, float(score)) for a, b, score in scored_pairs if score >= cutoff]


@pytest.mark.parametrize("cutoff", [100, 90, 80, 45])
def test_levenshtein_pairs(spark, cutoff):
    left, right = names()
    pairs_df = levenshtein_pairs(
        make_keys_df(spark, left), make_keys_df(spark, right), cutoff
    )
    assert_rows(pairs_df, brute_force_pairs(left, right, edit_similarity, cutoff))


def test_weighted_pairs(spark):
    left, right = names()
    expected = brute_force_pairs(left, right, weighted_similarity, 90)
    assert len({score for _, _, score in expected}) > 30
    assert_rows(
        weighted_pairs(make_keys_df(spark, left), make_keys_df(spark, right)), expected
    )


def test_prepared_search_is_reusable_across_batches(spark):
    left, right = names()
    search = prepare_weighted_search(make_keys_df(spark, right))
    for batch in (left[::2], left[1::2]):
        assert_rows(
            search(make_keys_df(spark, batch)),
            brute_force_pairs(batch, right, weighted_similarity, 90),
        )


def test_salting_preserves_all_pairs(spark, as_on_large_data):
    left, right = names()
    input_dfs = make_keys_df(spark, left), make_keys_df(spark, right)
    expected_levenshtein = brute_force_pairs(left, right, edit_similarity, 80)
    assert_rows(levenshtein_pairs(*input_dfs, 80, block_size=2), expected_levenshtein)
    expected_weighted = brute_force_pairs(left, right, weighted_similarity, 90)
    assert_rows(weighted_pairs(*input_dfs, block_size=2), expected_weighted)


def make_holding_names(count: int) -> list[str]:
    rng = random.Random(3)
    return [
        "".join(rng.choices("abdefgklmnoprstv", k=11)) + " holding as"
        for _ in range(count)
    ]


def test_common_suffix_does_not_create_oversized_blocks(spark):
    keys_df = make_keys_df(spark, make_holding_names(3000))
    index = PieceIndex.of(
        keys_df, keys_df["key"], Tolerance.for_similarity(90), block_size=50
    )
    assert index.members.join(index.probes(keys_df), "block").count() < 3000**2 / 100


@pytest.mark.parametrize("join", [levenshtein_pairs, weighted_pairs])
def test_multilevel_blocking_preserves_all_pairs(spark, join):
    rng = random.Random(4)
    right = make_holding_names(1500)
    input_dfs = make_keys_df(
        spark, {add_typos(rng, name) for name in right * 2}
    ), make_keys_df(spark, right)
    single_level_pairs = join(*input_dfs, block_size=10**6).collect()
    assert len(single_level_pairs) > 500
    assert_rows(join(*input_dfs, block_size=30), single_level_pairs)


def test_spanning_pairs_preserve_connected_components(spark):
    keys_df = make_keys_df(spark, {*names()[0], *names()[1]})
    expected = connected_components(
        levenshtein_pairs(keys_df, keys_df, 85).drop("score")
    ).collect()
    assert_rows(
        connected_components(find_spanning_pairs(keys_df, 85, block_size=1)), expected
    )


def test_near_duplicates_are_connected_without_generating_all_pairs(spark):
    name = "det store nordiske industrikonsernet as"
    variants = {
        name[:i] + letter + name[i + 1 :]
        for i in range(len(name))
        for letter in LETTERS
    }
    edges_df = materialize(find_spanning_pairs(make_keys_df(spark, variants)))
    assert edges_df.count() < len(variants) ** 2 / 20
    assert_rows(
        connected_components(edges_df),
        [(variant, min(variants)) for variant in variants],
    )


def test_spanning_pairs_do_not_shuffle_on_blocking_key(spark, as_on_large_data, capsys):
    find_spanning_pairs(make_keys_df(spark, make_holding_names(300))).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and not re.search(r"Exchange \w+\(.*block#", plan)


def test_splitting_length_group_across_tiles_preserves_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("dealcast.matching.edit_join.TILE_BYTES", 2000)
    left, right = names()
    pairs_df = levenshtein_pairs(
        make_keys_df(spark, left), make_keys_df(spark, right), 80
    )
    assert_rows(pairs_df, brute_force_pairs(left, right, edit_similarity, 80))


def get_tile_shuffle_columns(df, capsys) -> list[str]:
    """Return the input columns of each shuffle by tile that ran when `df` was collected."""
    df.explain("formatted")
    plan = capsys.readouterr().out
    executed_ids = re.findall(
        r"- Exchange \((\d+)\)", plan.partition("== Initial Plan ==")[0]
    )
    tile_exchanges = re.findall(
        r"\((\d+)\) Exchange\nInput \[\d+\]: (.*)\nArguments: .*tile#", plan
    )
    return [
        re.sub(r"#\d+L?", "", columns)
        for node_id, columns in tile_exchanges
        if node_id in executed_ids
    ]


def test_larger_tiles_do_not_increase_shuffle_replication(spark, monkeypatch, capsys):
    keys_df = make_keys_df(spark, make_holding_names(400))
    index = PieceIndex.of(
        keys_df, keys_df["key"], Tolerance.for_similarity(90), block_size=10**6
    )
    num_cores = max(2, spark.sparkContext.defaultParallelism)
    tile_bytes = index.levels[0].bytes_by_length.total() // (3 * num_cores) + 1
    monkeypatch.setattr("dealcast.matching.edit_join.TILE_BYTES", tile_bytes)
    for probes_df, _ in index.in_tiles(keys_df):
        assert probes_df.select("tile").distinct().count() == num_cores
    pairs_df = index.pairs(keys_df)
    assert set(map(tuple, pairs_df.collect())) == {
        (name, name) for name in make_holding_names(400)
    }
    shuffles = get_tile_shuffle_columns(pairs_df, capsys)
    assert len(shuffles) == 2 and "[key, text, inventory, size, tile]" in shuffles


def test_materialized_index_has_one_row_per_name(spark, monkeypatch):
    keys_df = make_keys_df(spark, make_holding_names(300))
    materialized_dfs = []
    index = PieceIndex.of(
        keys_df, keys_df["key"], Tolerance.for_similarity(90), block_size=50
    )

    def materialize_spy(df):
        materialized_dfs.append(materialized_df := materialize(df))
        return materialized_df

    monkeypatch.setattr("dealcast.matching.edit_join.materialize", materialize_spy)
    assert_rows(
        index.stored().pairs(keys_df),
        [(name, name) for name in make_holding_names(300)],
    )
    assert len(index.levels) > 1 and [df.count() for df in materialized_dfs] == [300]


def test_blocking_planned_on_sample_preserves_all_pairs(spark):
    rng = random.Random(6)
    right = make_holding_names(1500)
    input_dfs = make_keys_df(
        spark, {add_typos(rng, name) for name in right * 2}
    ), make_keys_df(spark, right)
    single_level_pairs = levenshtein_pairs(*input_dfs, block_size=10**6).collect()
    assert len(single_level_pairs) > 500
    assert_rows(levenshtein_pairs(*input_dfs, block_size=500), single_level_pairs)


def test_nearest_keeps_closest_matches_and_prunes_most_others(spark):
    name = "nordisk holding as"
    close_names = {letter + name[1:] for letter in map(chr, range(0x4E00, 0x4F00))}
    distant_names = {
        variant[0] + letter + name[2:] for variant in close_names for letter in "xyz"
    }
    pairs_df = levenshtein_pairs(
        make_keys_df(spark, [name]),
        make_keys_df(spark, close_names | distant_names),
        80,
        nearest=3,
    )
    matched_names = {row.partner for row in pairs_df.collect()}
    assert (
        matched_names >= close_names
        and len(matched_names & distant_names) < len(distant_names) / 2
    )


def test_bloom_filter_drops_positions_without_matching_prefix(spark):
    positions_df = weighted._build_anchor_index(
        make_keys_df(spark, make_holding_names(200)), "key"
    ).places
    other_index = weighted._build_anchor_index(
        make_keys_df(spark, ["holding as", "as", "eiendom"]), "key"
    )
    expected = (
        positions_df.join(other_index.starts, "anchor", "semi")
        .select(positions_df.columns)
        .collect()
    )
    assert 200 <= len(expected) < positions_df.count() / 10
    assert_rows(weighted._apply_bloom_filter(positions_df, other_index.sieve), expected)


def test_rejected_candidates_are_not_materialized(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialized_df := materialize(df))
        return materialized_df

    monkeypatch.setattr(weighted, "materialize", materialize_spy)
    pairs_df = weighted_pairs(
        make_keys_df(spark, ["abcdefgh as"]), make_keys_df(spark, ["hgfedcba as"])
    )
    assert_rows(pairs_df, [])
    assert [df.count() for df in materialized_dfs if "partner" in df.columns] == [0] * 4


def test_empty_join_side_returns_no_pairs(spark):
    keys_df = make_keys_df(spark, ["fjord as"])
    empty_df = make_keys_df(spark, [])
    assert_rows(weighted_pairs(keys_df, empty_df), [])
    assert_rows(weighted_pairs(empty_df, keys_df), [])


def test_common_subsequence_lengths():
    left, right = names()
    pairs = [
        *zip(["", *left], right),
        ("", ""),
        ("same", "same"),
        ("ab" * 90, "ba" * 80),
    ]
    lengths = common_subsequence_lengths(*map(pa.array, zip(*pairs))).to_pylist()
    for (a, b), lcs_length in zip(pairs, lengths, strict=True):
        assert len(a) + len(b) - 2 * lcs_length == edit_distance(a, b, 2)
