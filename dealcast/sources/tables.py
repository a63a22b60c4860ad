"""Path resolution and readers for the input tables."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from dealcast.errors import InputError, MissingInputError
from dealcast.functions.columns import require_columns
from dealcast.runtime import create_local_df
from dealcast.schema import FIXED_SCHEMAS
from dealcast.sources.storage import Storage
from dealcast.sources.store import VERSION_GLOB, StoredTable

log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`. The schema of `companies` depends on the years it covers."""
    reader = (
        spark.read.schema(FIXED_SCHEMAS[name]) if name in FIXED_SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, path: str, description: str) -> DataFrame:
    """Read a versioned table, or a plain Parquet file or directory."""
    table = StoredTable(spark, path)
    if table.exists():
        return table.read()
    storage = Storage(spark)
    if not storage.exists(path) or storage.glob(path, VERSION_GLOB):
        raise MissingInputError(
            f"Cannot find the {description}: there is no finished table at {path}"
        )
    return spark.read.parquet(path)


def read_or_empty(
    spark: SparkSession, path: str, schema: str, description: str
) -> DataFrame:
    """Read a table and cast it to `schema`; warn and return no rows if it is missing or invalid."""
    expected_schema = StructType.fromDDL(schema)
    try:
        df = require_columns(
            read_table(spark, path, description), expected_schema.names, description
        )
        fields_to_cast = [
            f for f in expected_schema if df.schema[f.name].dataType != f.dataType
        ]
        return df.withColumns(
            {f.name: col(f.name).try_cast(f.dataType) for f in fields_to_cast}
        )
    except (InputError, PySparkException, Py4JJavaError) as error:
        log.warning(
            "Treating the %s as empty: %s", description, str(error).split("\n\tat ")[0]
        )
        return create_local_df(spark, [], schema)
