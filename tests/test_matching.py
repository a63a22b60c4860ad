import pytest

from dealcast.errors import MissingColumnError
from dealcast.matching import clusters, registry
from dealcast.matching.companies import (
    count_deals_per_target,
    sweep_cutoffs,
    compute_match_rate,
    match_targets,
)
from dealcast.plans.org_numbers import write_deals_with_numbers
from dealcast.runtime import create_local_df
from tests import building
from tests.building import companies, make_company, deal, deals
from tests.comparing import assert_rows


def test_match_status_handles_ties_and_unmatchable_names(spark):
    companies_df = companies(
        spark,
        make_company(1, "Nordlys Bygg AS"),
        make_company(2, "Nordlys Fisk AS"),
        make_company(3, "Tvilling AS"),
        make_company(3, "TVILLING AS"),
        make_company(None, "Uten Nummer AS"),
        make_company(5, None),
        make_company(6, "-"),
    )
    targets = [
        "Nordlys",
        "AS Fisk Nordlys",
        "tvilling as",
        "Uten Nummer AS",
        "?",
        "Annet",
        None,
    ]
    matches_df = match_targets(
        count_deals_per_target(deals(spark, *map(deal, targets))), companies_df
    )
    assert_rows(
        matches_df.drop("deal_count", "first_row_no"),
        [
            ("Nordlys", "matched", 90.0, 1, 1),
            ("AS Fisk Nordlys", "matched", 95.0, 2, 2),
            ("tvilling as", "ambiguous", 100.0, None, None),
            ("Uten Nummer AS", "matched", 100.0, 5, None),
            ("?", "none", None, None, None),
            ("Annet", "none", None, None, None),
        ],
    )


def test_reports_return_zero_counts_without_deals(spark):
    matches_df = match_targets(
        count_deals_per_target(deals(spark)), companies(spark, make_company(1, "A"))
    )
    assert_rows(compute_match_rate(matches_df), [(0, 0, 0, 0, None)])
    assert_rows(
        sweep_cutoffs(matches_df), [(cutoff, 0, 0, 0, 0) for cutoff in range(90, 101)]
    )


def test_tiers_are_tried_in_order(spark):
    registry_df = building.registry(
        spark,
        ("001", "FJORDKRAFT ASA"),
        ("002", "FJORDKRAFT AS"),
        ("003", "(SLETTET)"),
        ("004", None),
    )
    targets = [
        "Fjordkraft AS (51%)",
        "Fjordkraft Oy",
        "Fjordkreft AS",
        "Fjell",
        "(51%)",
        None,
    ]
    assert_rows(
        registry.tiered_match(deals(spark, *map(deal, targets)), registry_df),
        [
            (1, "exact", "002", None),
            (2, "suffix", "001", None),
            (3, "fuzzy", "002", 1200 / 13),
            *((row_no, "none", None, None) for row_no in (4, 5, 6)),
        ],
    )


def test_attaches_org_numbers_to_deals_with_raw_export_headers(spark, tmp_path):
    registry_df = building.registry(
        spark, ("007", "FJORD AS"), ("008", "Fjord AS (filial)")
    )
    rows = [("Fjord AS", 1), ("Fjord AS", 1), ("Fjell AS", 2)]
    export_df = create_local_df(
        spark, rows, "` Target Company` string, `Value, M.` int"
    )
    written_df = write_deals_with_numbers(
        export_df, registry_df, str(tmp_path / "new" / "folder")
    )
    assert written_df.columns == [
        "target company",
        "value, m.",
        registry.ORG_NUMBER_COLUMN,
        "orgnr_match_found",
    ]
    assert_rows(
        written_df,
        [(*rows[0], "007", True), (*rows[1], "007", True), (*rows[2], None, False)],
    )
    with pytest.raises(MissingColumnError, match="Available columns: target, value"):
        write_deals_with_numbers(
            export_df.toDF("Target", "Value"), registry_df, str(tmp_path)
        )


def test_similar_spellings_cluster_transitively(spark):
    targets = [
        "aaaaaaaaaa",
        "aaaaaaaaab",
        "aaaaaaaabb",
        "AAAAAAAABB (51%)",
        "other",
        "",
        None,
    ]
    assert_rows(
        clusters.cluster_by_spelling(deals(spark, *map(deal, targets))),
        [
            ("aaaaaaaaaa", 1, "aaaaaaaabb", 3),
            ("aaaaaaaaab", 1, "aaaaaaaabb", 3),
            ("aaaaaaaabb", 2, "aaaaaaaabb", 3),
            ("other", 1, "other", 1),
        ],
    )


def test_org_numbers_cluster_through_former_names(spark):
    current_df = companies(
        spark,
        make_company(3, "A"),
        make_company(2, "B"),
        make_company(9, "-"),
        make_company(None, "A"),
    )
    former_df = companies(
        spark,
        make_company(2, "a."),
        make_company(1, "b"),
        make_company(8, "?"),
        make_company(8, None),
    )
    assert_rows(
        clusters.cluster_by_shared_name(current_df, former_df),
        [(1, 1, 1, 3), (2, 2, 1, 3), (3, 1, 1, 3), (8, 0, 8, 1), (9, 0, 9, 1)],
    )
