"""Test that streaming results match batch results regardless of batching, arrival order or restarts."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from dealcast.matching.companies import (
    CompanyIndex,
    count_deals_per_target,
    match_targets,
)
from dealcast.runtime import get_checkpoint_dir
from dealcast.streaming import boards, scores
from dealcast.streaming import deals as deal_streams
from dealcast.streaming.feed import Feed
from tests import building
from tests.building import make_company, deal, deals, append_parquet_file
from tests.comparing import assert_rows

DEAL_BATCHES = [
    [
        deal("Fjord AS", "2020-01-01", row_no=7),
        deal(None, row_no=8),
        deal("Annet", row_no=9),
    ],
    [deal("Fjord AS", "2022-01-01", row_no=2)],
    [deal("fjord as (51%)", "1900-01-01", row_no=5), deal("Fjord AS", "n/a", row_no=1)],
]


def run_with_restarts(spark, tmp_path: Path, batches, job):
    """Run `job` with no input, then with all but the last batch, then with all batches.

    Before the final run, delete the latest checkpoint commit to simulate a crash. Spark then
    replays that micro-batch even though its output has already been written.
    """
    input_dir = tmp_path / "arriving"
    output_dir = tmp_path / "table"
    input_dir.mkdir()
    source = Feed(spark, str(input_dir), files_per_batch=1)
    assert_rows(job(source, str(output_dir)), [])
    for batch_df in batches[:-1]:
        append_parquet_file(input_dir, batch_df)
    job(source, str(output_dir))
    delete_last_commit(output_dir)
    append_parquet_file(input_dir, batches[-1])
    return job(source, str(output_dir))


def delete_last_commit(output_dir: Path) -> None:
    commit = max(
        (output_dir / "_progress" / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    commit.unlink()
    commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)


def make_deal_batches(spark):
    return [deals(spark, *rows) for rows in DEAL_BATCHES]


def test_appends_deals_with_org_numbers(spark, tmp_path):
    registry_df = building.registry(spark, ("007", "FJORD AS"))
    result_df = run_with_restarts(
        spark,
        tmp_path,
        make_deal_batches(spark),
        lambda source, output_dir: deal_streams.append_deals_with_org_numbers(
            source, registry_df, output_dir
        ),
    )
    assert_rows(
        result_df.select("row_no", "organisasjonsnummer"),
        [(1, "007"), (2, "007"), (5, "007"), (7, "007"), (8, None), (9, None)],
    )


def test_upserts_first_deals(spark, tmp_path):
    registry_df = building.registry(spark, ("007", "FJORD AS"), ("007", "ANNET"))
    result_df = run_with_restarts(
        spark,
        tmp_path,
        make_deal_batches(spark),
        lambda source, output_dir: deal_streams.upsert_first_deals(
            source, registry_df, output_dir
        ),
    )
    assert_rows(result_df, [("007", 2, date(2022, 1, 1), date(1900, 1, 1), 4)])


def test_each_distinct_target_name_is_matched_once(spark, tmp_path, monkeypatch):
    companies_df = building.companies(spark, make_company(4, "Fjord AS"))
    processed_names = []
    original_matching = CompanyIndex.matching

    def matching_spy(index, targets_df):
        processed_names.extend(row.target_company for row in targets_df.collect())
        return original_matching(index, targets_df)

    monkeypatch.setattr(CompanyIndex, "matching", matching_spy)
    result_df = run_with_restarts(
        spark,
        tmp_path,
        make_deal_batches(spark),
        lambda source, output_dir: deal_streams.upsert_target_matches(
            source, companies_df, output_dir
        ),
    )
    assert sorted(processed_names) == ["Annet", "Fjord AS", "fjord as (51%)"]
    expected_df = match_targets(
        count_deals_per_target(deals(spark, *sum(DEAL_BATCHES, []))), companies_df
    )
    assert_rows(result_df, expected_df.collect())


def test_indexed_match_equals_batch_match_and_writes_no_files(spark):
    names = ["Fjord Bygg AS", "Fjell Bygg AS", "Tvilling AS", "TVILLING AS", None, ""]
    companies_df = building.companies(
        spark, *(make_company(*id_and_name) for id_and_name in enumerate(names))
    )
    target_names = [
        "Fjord Bygg AS",
        "Bygg Fjell AS",
        "Bygg",
        "Tvilling AS",
        "Annet",
        "()",
    ]
    targets_df = count_deals_per_target(deals(spark, *map(deal, target_names)))
    expected = match_targets(targets_df, companies_df).collect()
    assert {row.status for row in expected} == {"matched", "ambiguous", "none"}
    index = CompanyIndex(companies_df)
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    paths_before = set(checkpoint_dir.glob("*/step-*"))
    with index.matching(targets_df) as matches_df:
        assert_rows(matches_df, expected)
    assert paths_before and set(checkpoint_dir.glob("*/step-*")) == paths_before


def test_large_target_list_is_materialized_before_matching(spark, monkeypatch):
    monkeypatch.setattr("dealcast.matching.companies._LONG_LIST_BYTES", 1)
    index = CompanyIndex(building.companies(spark, make_company(4, "Fjord Bygg AS")))
    targets_df = count_deals_per_target(
        deals(spark, deal("Bygg Fjord AS"), deal("Annet"))
    )
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    paths_before = set(checkpoint_dir.glob("*/step-*"))
    with index.matching(targets_df) as matches_df:
        assert_rows(
            matches_df.select("status", "orgnr"), [("matched", 4), ("none", None)]
        )
    (materialized_path,) = set(checkpoint_dir.glob("*/step-*")) - paths_before
    assert_rows(
        spark.read.parquet(str(materialized_path)), [("bygg fjord as",), ("annet",)]
    )


def test_counts_board_changes_per_company_year(spark, tmp_path):
    batches = [
        building.board_changes(
            spark, (1, "2024-03-01"), (1, "2024-03-01"), (None, "2024-01-01")
        ),
        building.board_changes(spark, (1, "2024-01-01"), (1, "junk")),
        building.board_changes(spark, (1, "2011-05-01"), (1, "2024-02-01")),
    ]
    assert_rows(
        run_with_restarts(spark, tmp_path, batches, boards.follow_board_counts),
        [(1, 2024, 4, date(2024, 3, 1)), (1, 2011, 1, date(2011, 5, 1))],
    )


def test_updates_top_leads_per_model(spark, tmp_path):
    model_a_scores = [(0.5, 0), (0.9, 0), (0.5, 1), (0.1, 0), (None, 0)]
    score_log_df = building.score_log(spark, a=model_a_scores, b=[(0.2, 0)])
    batches = [
        score_log_df.filter(col("row_no").isin(row_nos))
        for row_nos in ([3, 4], [2, 6], [1, 5])
    ]
    result_df = run_with_restarts(
        spark,
        tmp_path,
        batches,
        lambda source, output_dir: scores.update_top_leads(source, output_dir, 2),
    )
    leads_df = result_df.select("model_name", "lead_rank", "row_no")
    assert_rows(leads_df, [("a", 1, 2), ("a", 2, 1), ("b", 1, 6)])
