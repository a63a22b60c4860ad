"""Tests for jobs that read or write workbooks, using synthetic data with deliberate edge-case strings."""

import math
from pathlib import Path
from zipfile import ZipFile

from dealcast.plans.deal_workbook import export_deal_workbooks
from dealcast.queries import files as file_queries
from dealcast.schema import LABEL
from tests.building import files, registry
from tests.comparing import assert_rows

EDGE_CASE_TEXTS = [
    *(" a\t", "b\r\nc\n", "<&>]]>", "=1+1", "007", "Æ𝔞"),
    *("\x01\uffff", "_x000D_", "_x000D\r"),
]


def test_exported_deals_match_combined_deals(spark, tiny_data):
    combined_df = file_queries.combine_deal_workbooks(spark, tiny_data).drop(
        "filled_cells"
    )
    exported_df = file_queries.deliver_deal_workbook(spark, tiny_data)
    assert_rows(exported_df.select(combined_df.columns), combined_df.collect())
