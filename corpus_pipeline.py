"""Preprocess raw documents into a packing plan for language-model training.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the input tables, and
processes the full output of the previous stage. All but the last preserve the columns of `docs`,
whatever their names. Empty input produces empty output, and a null `doc_id` alone never causes a
row to be dropped.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from dealcast.llm.decontamination import drop_contaminated
from dealcast.llm.language_id import fit_language_model, filter_by_language_score
from dealcast.llm.queries import build_packing_plan
from dealcast.llm.secret_scan import mask_secrets
from dealcast.llm.simhash import drop_near_duplicates
from dealcast.runtime import materialize
from dealcast.sources.tables import load


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the corpus labels and drop documents that match no language.

    Texts that are null or contain no letters are dropped. Rows without `lang` are scored but not
    used for training. Duplicate rows are all kept or all dropped.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one document per group.

    The lowest id is kept, with nulls sorted last. Duplicate rows are reduced to one, and all texts
    that are null or contain no words form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item anywhere in their text.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials, keeping the rest of the document as useful training data.

    All rows are kept, including duplicates. `n_chars` is recomputed only for masked texts.
    """
    return mask_secrets(docs, length_column="n_chars")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of 1,024 tokens.

    A null or empty text yields one chunk containing only the end-of-document token. Duplicate rows
    are packed separately.
    """
    return build_packing_plan(docs)


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packing plan")
    args = parser.parse_args()
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
