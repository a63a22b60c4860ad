"""Queries that run each operator with its production settings on a full table of a data directory.

The results contain checksums in place of texts and ids, so that two runs are cheap to compare.
Tokenizer files are read from `tokenizer_dir`, by default the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, length, lit, sha2, size

from dealcast.errors import MissingInputError
from dealcast.llm.decontamination import find_contamination
from dealcast.llm.documents import text_bytes
from dealcast.llm.language_id import fit_language_model, identify_language
from dealcast.llm.neighbours import find_nearest_neighbours
from dealcast.llm.packing import chunk_documents, pack_sequences
from dealcast.llm.sharding import assign_shards, rendezvous_shard
from dealcast.llm.simhash import find_near_duplicate_groups
from dealcast.llm.spans import total_span_length
from dealcast.llm.suffix_dedup import remove_duplicate_spans
from dealcast.llm.token_files import TokenFiles
from dealcast.llm.tokenizing import checksums, load_encoder
from dealcast.llm.url_filter import RULE_SCHEMA, apply_url_rules
from dealcast.runtime import materialize, scratch_folder, create_local_df
from dealcast.sources.tables import load

SHARD_COUNT = 16

# URL filter rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with the `held_out` quarter excluded from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")
    docs = load(spark, data_dir, "documents").select("doc_id", held_out, "text", "lang")
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs.drop("lang"), model).drop("text")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram overlap with a benchmark item."""
    docs, benchmark = (
        load(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 1,024 byte-level BPE tokens."""
    return build_packing_plan(load(spark, data_dir, "documents"), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence and offset of each chunk of `docs`, with a checksum of its token ids."""
    encoder = load_encoder(
        docs.sparkSession, _tokenizer(tokenizer_dir, "byte_bpe_50k"), end_id=2
    )
    return pack_sequences(chunk_documents(docs, encoder).drop("ids")).drop("digest")


def token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as word-level BPE ids, then read them back and summarise each one."""
    encoder = load_encoder(spark, _tokenizer(tokenizer_dir, "word_bpe_49k"), end_id=1)
    docs = load(spark, data_dir, "documents")
    files = TokenFiles.write(docs, encoder, output or scratch_folder(spark, "tokens"))
    checksum = arrow_udf(checksums, "long")("ids")
    return files.documents().withColumn("ids_crc32", checksum).drop("ids")


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance 3."""
    return find_near_duplicate_groups(load(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def rendezvous_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards by key, and report each one's shard if a 17th were added."""
    doc_stats = load(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes()).cast("long") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assigned = assign_shards(
        materialize(doc_stats), SHARD_COUNT, tie_breakers=["text_crc32"]
    )
    return assigned.withColumn(
        "grown_shard", rendezvous_shard("doc_id", SHARD_COUNT + 1)
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` to every page; pages that match no rule are allowed."""
    verdicts = apply_url_rules(
        load(spark, data_dir, "pages"), create_local_df(spark, URL_RULES, RULE_SCHEMA)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes and report removal statistics per document."""
    return remove_duplicate_spans(load(spark, data_dir, "documents")).select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        total_span_length(col("removed")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def neighbour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is a multiple of 100."""
    vectors = load(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors.filter("vec_id % 100 = 0"), vectors)


def _tokenizer(directory: str | None, name: str) -> str:
    """Return the URI of a tokenizer file. A directory without a scheme is local to the driver."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return f"{directory if ':/' in directory else 'file://' + os.path.abspath(directory)}/{name}.json"
