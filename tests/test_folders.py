"""Test that folder, file table and streaming sources return the same deals from synthetic files."""

import pytest
from dealcast.sources.tables import read_table
from dealcast.streaming.deals import ingest_deal_files
from dealcast.streaming.feed import Feed
from tests.building import files, make_workbook
from tests.comparing import assert_rows

EXPORTS = {
    "plain.csv": b"Target Company\nA\n",
    "_q1 50%+å.xlsx": make_workbook({"Deals": [["Target Company"], ["B"]]}),
    ".h.csv": b"Target Company\nC\n",
    "empty 50%+å.csv": b"",
    "_empty.xlsx": b"",
    "_notes.txt": b"no export",
    "old/_q0.csv": b"Target Company\nD\n",
}
DEALS = list(zip(EXPORTS, "ABC"))
UNREADABLE_FILES = [("empty 50%+å.csv",), ("_empty.xlsx",)]


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "drop" / "old").mkdir(parents=True)
    for name, content in EXPORTS.items():
        (tmp_path / "drop" / name).write_bytes(content)
    return tmp_path / "drop"


def test_stream_ingests_each_file_once(spark, folder, output):
    source = Feed(spark, str(folder))
    ingest_deal_files(source, output)
    (folder / "_q2.csv").write_bytes(b"Target Company\nE\n")
    combined_df = ingest_deal_files(source, output)
    assert_rows(
        combined_df.select("file_path", "target_company"), [*DEALS, ("_q2.csv", "E")]
    )
    assert_rows(
        spark.read.parquet(output).dropna(subset="error").select("file_path"),
        UNREADABLE_FILES,
    )
