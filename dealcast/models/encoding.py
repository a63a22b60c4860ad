"""Feature encoding: sixteen numeric features followed by the one-hot encoded industry code."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame, SparkSession

from dealcast.errors import InputError
from dealcast.functions.numeric import finite_or_zero_sql
from dealcast.operators.keyed import broadcast_if_small, add_global_rank
from dealcast.runtime import materialize
from dealcast.schema import NUMERIC_FEATURES

INDUSTRY_PREFIX = "NACE_"

# Codes are stored in the model. Classifications have about 1,000; far more means a wrong column.
MAX_INDUSTRIES = 100_000

_SLOT_BYTES = 64

NUMERIC_INPUTS = tuple(f"_{name}" for name in NUMERIC_FEATURES)
_NUMERIC_INPUTS_SQL = tuple(
    f"{finite_or_zero_sql(name)} AS _{name}" for name in NUMERIC_FEATURES
)
_INDUSTRY_SQL = f"concat('{INDUSTRY_PREFIX}', nace_code) AS _industry"


class IndustryEncoding(ABC):
    """A mapping from industry codes to zero-based indices, in code point order."""

    industry_count: int

    @abstractmethod
    def inputs(self, df: DataFrame) -> DataFrame:
        """Add finite `NUMERIC_INPUTS` and the index `_slot` (`industry_count` if unknown)."""

    def industry_slots(self, df: DataFrame) -> DataFrame:
        """Add each row's one-hot index (`slot`) and `feature_name`, if any, plus `slot_count`."""
        count = self.industry_count
        return self.inputs(df).selectExpr(
            *df.columns,
            f"if(_slot < {count}, int(_slot), NULL) AS slot",
            f"if(_slot < {count}, _industry, NULL) AS feature_name",
            f"{count} AS slot_count",
        )

    def sparse_vectors(self, df: DataFrame) -> DataFrame:
        """Add each row's sparse vector as plain columns: size, non-zero indices and values."""
        indicator_offset = len(NUMERIC_INPUTS)
        entries = [
            (f"{name} <> 0", str(index), name)
            for index, name in enumerate(NUMERIC_INPUTS)
        ]
        entries.append(
            (f"_slot < {self.industry_count}", f"{indicator_offset} + int(_slot)", "1D")
        )
        indices_sql = ", ".join(
            f"if({is_set}, {index}, -1)" for is_set, index, _ in entries
        )
        values_sql = ", ".join(
            f"if({is_set}, {value}, 0D)" for is_set, _, value in entries
        )
        return self.inputs(df).selectExpr(
            *df.columns,
            f"{indicator_offset + self.industry_count} AS feature_count",
            f"array_remove(array({indices_sql}), -1) AS feature_indices",
            f"array_remove(array({values_sql}), 0D) AS feature_values",
        )


class IndustryTable(IndustryEncoding):
    """An encoding of the codes in `df`, joined from a lookup table to support any cardinality."""

    def __init__(self, df: DataFrame):
        ranked_codes = add_global_rank(
            df.select("nace_code").dropna().distinct(), ["nace_code"], "place"
        )
        lookup = materialize(ranked_codes.selectExpr("nace_code", "place - 1 AS _slot"))
        size_sql = f"coalesce(sum(octet_length(nace_code) + {_SLOT_BYTES}), 0)"
        self.industry_count, size_in_bytes = lookup.selectExpr(
            "count(*)", size_sql
        ).first()
        self._slots = broadcast_if_small(lookup, size_in_bytes)

    def inputs(self, df: DataFrame) -> DataFrame:
        indexed = df.join(self._slots, "nace_code", "left").fillna(
            {"_slot": self.industry_count}
        )
        return indexed.selectExpr("*", *_NUMERIC_INPUTS_SQL, _INDUSTRY_SQL)


@dataclass(frozen=True)
class FeatureSpace(IndustryEncoding):
    """The vocabulary of industry codes that a model one-hot encodes."""

    industries: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame) -> "FeatureSpace":
        """Collect the distinct codes across all years, so every split has the same columns."""
        codes = df.select("nace_code").dropna().distinct().take(MAX_INDUSTRIES + 1)
        if len(codes) > MAX_INDUSTRIES:
            raise InputError(f"nace_code has over {MAX_INDUSTRIES} distinct values")
        return cls(tuple(sorted(code for (code,) in codes)))

    @property
    def industry_count(self) -> int:
        return len(self.industries)

    @property
    def indicator_names(self) -> list[str]:
        return [INDUSTRY_PREFIX + code for code in self.industries]

    @property
    def names(self) -> list[str]:
        return [*NUMERIC_FEATURES, *self.indicator_names]

    def _indexer(self) -> StringIndexerModel:
        return StringIndexerModel.from_labels(
            self.indicator_names, "_industry", "_slot", "keep"
        )

    def inputs(self, df: DataFrame) -> DataFrame:
        return self._indexer().transform(
            df.selectExpr("*", *_NUMERIC_INPUTS_SQL, _INDUSTRY_SQL)
        )

    def stages(self, spark: SparkSession) -> list[Transformer]:
        """Return the Spark ML stages that build the `_features` vector from a training row."""
        inputs_sql = ", ".join([*_NUMERIC_INPUTS_SQL, _INDUSTRY_SQL])
        stages: list[Transformer] = [
            SQLTransformer(statement=f"SELECT *, {inputs_sql} FROM __THIS__")
        ]
        feature_cols = list(NUMERIC_INPUTS)
        if self.industries:
            indexer = self._indexer()
            # The encoder drops the last category, which is reserved for null and unknown codes.
            encoder = OneHotEncoder(
                inputCol="_slot", outputCol="_indicators", dropLast=True
            )
            stages += [
                indexer,
                encoder.fit(indexer.transform(spark.sql("SELECT '' AS _industry"))),
            ]
            feature_cols.append("_indicators")
        return [*stages, VectorAssembler(inputCols=feature_cols, outputCol="_features")]
