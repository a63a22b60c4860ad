import logging
import math

import pytest
from dealcast.operators import panel
from dealcast.operators.cleaning import clean_companies, filter_dated_deals
from dealcast.schema import ACCOUNT_FEATURES, LABEL
from tests.building import board_changes, companies, make_company, deals
from tests.comparing import assert_rows


def test_parses_fiscal_years_from_column_names(spark):
    wide_df = clean_companies(
        companies(spark, make_company(1, "A", revenue_2010=1.0, wages_2012=2.0))
    )
    company_years_df = panel.company_years(wide_df, with_previous=True)
    assert_rows(
        company_years_df.select("fiscal_year", "revenue", "wages", "previous_revenue"),
        [(2010, 1.0, None, None), (2012, None, 2.0, None)],
    )
    assert_rows(
        panel.unpivot_amounts(wide_df),
        [(1, "revenue", 2010, 1.0), (1, "wages", 2012, 2.0)],
    )
    no_accounts_df = companies(spark, make_company(1, "A"))
    assert_rows(panel.company_years(no_accounts_df), [])
    assert_rows(panel.unpivot_amounts(no_accounts_df), [])
