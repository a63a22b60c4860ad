"""Tests for reading workbooks and CSV exports. All files, including corrupt ones, are synthetic."""

from datetime import date

import pytest
from dealcast.queries import files as file_queries
from tests.building import files, make_workbook
from tests.comparing import assert_rows

FIRST_WORKBOOK = make_workbook(
    {
        "Deals": [
            [
                "Target Company",
                "Announced Date",
                "Deal Value",
                "Stake",
                "Target Company",
                "Note",
            ],
            [" Fjord AS ", date(2020, 3, 1), 12, 51, "ignored", 7],
            [],
            [1881, "Q3 2020", "12", None, None, None, "under no header"],
        ],
        "Search": [["Target Company"], ["not a deal"]],
    }
)
SECOND_WORKBOOK = make_workbook(
    {"Deals": [["Stake", "target company", "Note"], [33.4, "Fjell AS", "text"]]}
)
EXPORTS = {
    "a.xlsx": FIRST_WORKBOOK,
    "b.xlsx": SECOND_WORKBOOK,
    "header only.xlsx": make_workbook({"Deals": [["Target", "Unused"]]}),
    "cut.xlsx": FIRST_WORKBOOK[:-40],
    "c.csv": '\ufeff DEAL VALUE ,Target Company\r\n-1.5,"A ""B""\r\nC"\r\n,\r\n1e3\r\n'.encode(),
    "empty.csv": b"",
    "utf16.csv": "Target Company\nA\n".encode("utf-16"),
    "open.csv": b'Target Company\nA\n"B\n',
    "wide.csv": b"Target Company\nA\nB,\n",
    "combined_1.xlsx": FIRST_WORKBOOK,
    "old/d.xlsx": FIRST_WORKBOOK,
    "e.XLSX": FIRST_WORKBOOK,
    "f.csv.bak": b"Target Company\nA\n",
}
DEAL_ROWS = [
    ("a.xlsx", 1, " Fjord AS ", "2020-03-01", None, 12.0, 6),
    ("a.xlsx", 2, "1881", "Q3 2020", None, None, 4),
    ("b.xlsx", 1, None, None, None, None, 3),
    ("c.csv", 1, 'A "B"\r\nC', None, None, -1.5, 2),
    ("c.csv", 2, None, None, None, None, 1),
]
UNREADABLE_FILES = ["cut.xlsx", "empty.csv", "open.csv", "utf16.csv", "wide.csv"]


def test_wide_table_keeps_first_amount_per_metric_and_year(spark, small_data):
    cells_df = file_queries.load_company_workbooks(spark, small_data).dropna(
        subset="fiscal_year"
    )
    expected = {}
    for cell in cells_df.orderBy("sheet_column").collect():
        key = (cell.file_path, cell.sheet_row, f"{cell.metric}_{cell.fiscal_year}")
        expected.setdefault(key, cell.amount)
    wide_df = file_queries.companies_from_workbooks(spark, small_data)
    amounts_df = wide_df.unpivot(
        ["file_path", "sheet_row"], wide_df.columns[5:], "name", "amount"
    ).dropna()
    assert_rows(
        amounts_df,
        [(*key, amount) for key, amount in expected.items() if amount is not None],
    )
