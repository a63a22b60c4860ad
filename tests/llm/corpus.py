"""Small test corpora. All texts are synthetic, and some are intentionally malformed."""

import os
import random
from collections.abc import Iterable
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from dealcast.runtime import create_local_df

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "place",
        "digest",
        "start",
        "end",
        "spans",
        "count",
        "kind",
        "draw",
        "band",
        "key",
    ),
    *(
        "fingerprint",
        "score",
        "shard",
        "offset",
        "ids",
        "host",
        "kept",
        "token",
        "a.b c",
    ),
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ta ren mo lis ku ä vor pe zi nå ul ges"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty and very long texts, duplicate rows and IDs, and null and extreme IDs."""
    return [
        (901, None),
        (902, ""),
        (903, " \n\t"),
        (904, generate_text(904, 30_000)),
        (905, generate_text(905, 40)),
        (905, generate_text(905, 40)),
        (906, generate_text(906, 40)),
        (906, generate_text(907, 40)),
        (None, generate_text(908, 40)),
        (None, None),
        (-(2**62), "𝔘nicode ☃ text\u00a0with\u3000spaces\x00and\x1fcontrols"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_columns_ddl: str = ""
) -> DataFrame:
    """Build a three-partition (doc_id, text) DataFrame that also has all `CONFLICTING_COLUMNS`."""
    df = create_local_df(spark, rows, f"doc_id long, text string{extra_columns_ddl}")
    return with_conflicting_columns(df.repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def tokenize_full_text(name: str, text: str | None, end_id: int) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]
