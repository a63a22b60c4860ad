"""Reshape wide accounts into the company-year panel.

A wide row holds all years of a company, so the panel is built by exploding rows without a shuffle.
Other tables, such as deals and board changes, are joined before the explode, once per company.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, count, expr, size

from dealcast.operators.cleaning import clean_board_changes
from dealcast.schema import METRICS

_AMOUNT_COLUMN = re.compile(rf"({'|'.join(METRICS)})_([0-9]{{4}})")


@dataclass(frozen=True)
class Accounts:
    """The `<metric>_<year>` columns of a wide company table."""

    columns: dict[tuple[str, int], str]

    @classmethod
    def of(cls, companies: DataFrame) -> "Accounts":
        matches = filter(None, map(_AMOUNT_COLUMN.fullmatch, companies.columns))
        return cls({(match[1], int(match[2])): match[0] for match in matches})

    @property
    def years(self) -> list[int]:
        return sorted({year for _, year in self.columns})

    def packed(self, keys: Iterable[tuple[str, int]]) -> Column:
        """Pack the (metric, year) amounts into one array, with null for NaN or a missing column.

        Exploding an array generates a short loop. Unpivoting dozens of columns directly makes Spark
        generate a method too large for the JVM to JIT-compile, which runs several times slower.
        """
        amounts_sql = ", ".join(
            f"double({self.columns.get(key, 'NULL')})" for key in keys
        )
        return expr(
            f"transform(CAST(array({amounts_sql}) AS array<double>), x -> nanvl(x, NULL))"
        )

    def filled_amounts(self) -> Column:
        """Count the amounts in each row that are neither null nor NaN."""
        return size(array_compact(self.packed(self.columns)))


def _array_literal_sql(values: Iterable[int | str], element_type: str) -> str:
    return f"CAST(array({', '.join(map(repr, values))}) AS array<{element_type}>)"


def explode_years(years: Sequence[int]) -> Column:
    """Return a generator column that emits one `fiscal_year` row per year."""
    return expr(f"explode({_array_literal_sql(years, 'int')}) AS fiscal_year")


def unpivot_amounts(companies: DataFrame) -> DataFrame:
    """Unpivot to one row per company and amount column, keeping unreported amounts as null."""
    accounts = Accounts.of(companies)
    return (
        companies.select("orgnr", accounts.packed(accounts.columns).alias("amounts"))
        .selectExpr("orgnr", "posexplode(amounts) AS (place, amount)")
        .selectExpr(
            "orgnr",
            f"{_array_literal_sql((metric for metric, _ in accounts.columns), 'string')}[place] AS metric",
            f"{_array_literal_sql((year for _, year in accounts.columns), 'int')}[place] AS fiscal_year",
            "amount",
        )
    )


def company_years(
    companies: DataFrame,
    years: Sequence[int] | None = None,
    with_previous: bool = False,
) -> DataFrame:
    """Unpivot to one row per company and year, reported or not, with the seven metrics as columns.

    `years` defaults to all years with an amount column. `with_previous` adds the prior year's
    amounts as `previous_<metric>`.
    """
    accounts = Accounts.of(companies)
    years = accounts.years if years is None else years
    year_range = range(min(years, default=1) - 1, max(years, default=0) + 1)
    amounts_array = accounts.packed(
        (metric, year) for metric in METRICS for year in year_range
    )
    lags = {"": 0, "previous_": 1} if with_previous else {"": 0}
    amount_exprs = [
        f"_amounts[{index * len(year_range)} + fiscal_year - {lag} - {year_range.start}] AS {prefix}{metric}"
        for prefix, lag in lags.items()
        for index, metric in enumerate(METRICS)
    ]
    return (
        companies.withColumn("_amounts", amounts_array)
        .drop(*accounts.columns.values())
        .select("*", explode_years(years))
        .selectExpr("* EXCEPT (_amounts)", *amount_exprs)
    )


def build_panel_from_cells(cells: DataFrame) -> DataFrame:
    """Pivot workbook amounts into one row per company and year present for any metric.

    Deduplication keeps the first cell by file, column and row, even if it is empty.
    `previous_<metric>` comes from the company's previous row, regardless of gaps between years.
    """
    deduplicated = (
        cells.filter("fiscal_year IS NOT NULL")
        .groupBy("orgnr", "fiscal_year", "metric")
        .agg(expr("min_by(amount, (file_path, sheet_column, sheet_row)) AS amount"))
    )
    panel = deduplicated.groupBy("orgnr", "fiscal_year").agg(
        *(
            expr(f"max(amount) FILTER (WHERE metric = '{name}') AS {name}")
            for name in METRICS
        )
    )
    company_window = Window.partitionBy("orgnr").orderBy("fiscal_year")
    return panel.withColumns(
        {f"previous_{name}": F.lag(name).over(company_window) for name in METRICS}
    )


def board_changes_per_year(board_changes: DataFrame) -> DataFrame:
    """Return the count and latest date of dated appointments per company and calendar year."""
    return (
        clean_board_changes(board_changes)
        .filter("orgnr IS NOT NULL")
        .groupBy("orgnr", "appointed_year")
        .agg(
            count("appointed").alias("change_count"),
            F.max("appointed").alias("last_appointed"),
        )
        .filter("change_count > 0")
    )


def add_board_history(companies: DataFrame, board_changes: DataFrame) -> DataFrame:
    """Add `board_history`, a map from year to appointment count. Expects one row per `orgnr`."""
    histories = (
        board_changes_per_year(board_changes)
        .groupBy("orgnr")
        .agg(
            expr(
                "map_from_entries(collect_list((appointed_year, change_count)))"
            ).alias("board_history")
        )
    )
    return companies.join(histories, "orgnr", "left")


def board_changes_last_year() -> Column:
    """Look up the appointment count for `fiscal_year - 1` in `board_history`, defaulting to 0."""
    return expr(
        "coalesce(board_history[fiscal_year - 1], 0) AS board_changes_last_year"
    )
