"""Helpers to validate and normalize column names. None of them triggers a Spark job."""

from collections import Counter
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from dealcast.errors import InputError, MissingColumnError


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots and spaces in spreadsheet headers are literal."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(
    df: DataFrame, required: Iterable[str], table_name: str
) -> DataFrame:
    """Return `df` if it has all required columns; otherwise raise, listing the available ones."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"Missing from the {table_name}: {', '.join(missing)}. "
            f"Available columns: {', '.join(df.columns)}"
        )
    return df


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lowercase and strip column names, raising `InputError` if the results collide."""
    names = [name.strip().lower() for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise InputError(
            f"Columns differ only in case or padding: {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def drop_unnamed(df: DataFrame) -> DataFrame:
    """Drop the 'Unnamed: n' placeholder columns produced by spreadsheet exports."""
    return df.drop(*(name for name in df.columns if name.lower().startswith("unnamed")))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
