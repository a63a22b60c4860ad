"""Language identification by sparse multinomial logistic regression on character n-grams.

1. One pass over all labelled texts computes the document frequency of each hashed n-gram.
2. A bounded sample is partitioned into shards. In every epoch each shard runs FTRL-Proximal
   (McMahan et al., KDD 2013) from the broadcast state, and Spark averages the shards' updates. The
   L1 term of the elastic net keeps uninformative weights at exactly 0.
3. Temperature scaling (Guo et al., ICML 2017) is fitted on sample rows held out from step 2.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    count,
    count_distinct,
    lit,
    pmod,
    when,
    xxhash64,
)

from dealcast.errors import InputError
from dealcast.llm.documents import (
    prepare_for_python_udf,
    text_bytes,
    unwrap_rows,
    wrap_rows,
)
from dealcast.runtime import materialize_preserving_partitions, register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"

# Languages times hashed features. This bounds what is broadcast and collected during training.
MAX_WEIGHTS = 2**25

_NUM_SHARDS = 8
_CALIBRATE_EVERY = 5
_TEMPERATURES = np.geomspace(1 / 64, 16, 101)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTERS_ONLY_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)


@dataclass(frozen=True)
class LanguageSettings:
    """Weights are fitted on at most `max_training_rows` distinct texts, split evenly by language.

    Each language's quota is at least one text per shard, even if that exceeds its share.
    """

    max_training_rows: int = 10_000
    longest_ngram: int = 3
    feature_bits: int = 18
    epochs: int = 3
    learning_rate: float = 1.0
    rate_smoothing: float = 0.1
    l1: float = 0.001
    l2: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `idf` has one value per hashed n-gram; `weights` is n-grams by languages."""

    settings: LanguageSettings
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train on the rows whose `text` contains a letter and whose `lang` is not null."""
    labelled = docs.filter(col("lang").isNotNull() & _has_letter()).select(
        text_bytes().alias("text"), col("lang").cast("string")
    )
    num_features = 1 << settings.feature_bits
    lang_counts = dict(
        labelled.groupBy("lang").count().take(MAX_WEIGHTS // num_features + 1)
    )
    if len(lang_counts) * num_features > MAX_WEIGHTS:
        raise InputError(
            f"lang has over {len(lang_counts) - 1} distinct values: lower feature_bits"
        )
    if not lang_counts:
        return LanguageModel(
            settings, [], np.ones(num_features), np.zeros((num_features, 0))
        )

    doc_freqs = _compute_document_frequencies(labelled, settings)
    idf = (np.log((1 + sum(lang_counts.values())) / (1 + doc_freqs)) + 1).astype(
        np.float32
    )
    sample = _sample_training_texts(labelled, lang_counts, settings.max_training_rows)
    num_shards, sample_size = sample.agg(count_distinct("shard"), count("*")).first()
    state = np.zeros((2, num_features, len(lang_counts)), np.float32)
    for _ in range(settings.epochs):
        state = (
            state
            + _train_epoch(sample.filter("NOT calibrates"), state, idf, settings)
            / num_shards
        )
    model = LanguageModel(
        settings, sorted(lang_counts), idf, _proximal_weights(*state, settings)
    )
    return replace(
        model, temperature=_calibrate_temperature(sample, sample_size, model)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the whole `text`, and its probability `score`.

    Ties go to the first language in code point order. A text that is null or has no letter gets
    `und` and 0, as does every text if the model had no training data.
    """
    if not model.languages:
        return unwrap_rows(wrap_rows(docs), lang_pred=lit(UNDETERMINED), score=lit(0.0))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.idf, model.weights)
    )
    settings = model.settings
    languages = model.languages
    temperature = model.temperature

    @arrow_udf("language string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        probs = np.exp(
            _log_softmax(
                _compute_logits(texts, *broadcast_model.value, settings) / temperature
            )
        )
        fields = [pa.array(languages).take(probs.argmax(axis=1)), probs.max(axis=1)]
        return pa.StructArray.from_arrays(fields, ["language", "score"])

    predictions = wrap_rows(
        prepare_for_python_udf(docs), predict_language(text_bytes()).alias("guess")
    )
    has_letter = _has_letter("row.text")
    return unwrap_rows(
        predictions,
        lang_pred=when(has_letter, col("guess.language")).otherwise(UNDETERMINED),
        score=when(has_letter, col("guess.score")).otherwise(0.0),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Drop documents that have no letter or whose top language probability is below `min_score`.

    A model with no languages cannot score texts, so only those without a letter are dropped.
    """
    docs_with_letters = docs.filter(_has_letter())
    if not model.languages:
        return docs_with_letters
    scored = identify_language(wrap_rows(docs_with_letters, col("text")), model)
    return unwrap_rows(scored.filter(col("score") >= min_score))


def _has_letter(column: str = "text") -> Column:
    return col(column).rlike(r"\p{L}")


def _count_ngrams(
    text: bytes, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Count the hashed character n-grams of the lower-cased words, joined by single spaces."""
    words = b" ".join([b"", *text.translate(_LETTERS_ONLY_TABLE).split(), b""])
    code_points = np.frombuffer(
        words.decode(errors="replace").lower().encode("utf-32-le"), np.uint32
    )
    ngram_hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, settings.longest_ngram):
        prefixes = ngram_hashes[-1][:-1]
        ngram_hashes.append(
            ((prefixes ^ prefixes >> 15) + code_points[length:]) * _HASH_MULTIPLIER
        )
    buckets = np.concatenate(ngram_hashes) >> (32 - settings.feature_bits)
    features, counts = np.unique(buckets, return_counts=True)
    return features.astype(np.intp), counts


def _tf_idf(
    text: bytes, idf: np.ndarray, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray]:
    features, counts = _count_ngrams(text, settings)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, values / np.sqrt(values @ values)


def _compute_logits(
    texts: pa.Array, idf: np.ndarray, weights: np.ndarray, settings: LanguageSettings
) -> np.ndarray:
    logits = np.zeros((len(texts), weights.shape[1]))
    for row, text in enumerate(texts):
        features, values = _tf_idf(text.as_py(), idf, settings)
        logits[row] = values @ weights.take(features, axis=0)
    return logits


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _sum_over_partitions(
    df: DataFrame, partition_func, shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the per-partition arrays from `partition_func`, shuffling only non-zero entries."""

    def emit_nonzero(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = partition_func(batches).ravel()
        indices = np.flatnonzero(values)
        yield pa.record_batch(
            {"cell": indices, "value": values[indices].astype(np.float64)}
        )

    summed = (
        df.mapInArrow(emit_nonzero, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    indices, values = (column.to_numpy() for column in summed.toArrow().columns)
    total = np.zeros(shape, np.float32)
    total.flat[indices] = values
    return total


def _compute_document_frequencies(
    labelled: DataFrame, settings: LanguageSettings
) -> np.ndarray:
    shape = (1 << settings.feature_bits,)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        doc_freqs = np.zeros(shape, np.int32)
        for batch in batches:
            for text in batch["text"]:
                doc_freqs[_count_ngrams(text.as_py(), settings)[0]] += 1
        return doc_freqs

    return _sum_over_partitions(
        prepare_for_python_udf(labelled.select("text")), count_documents, shape
    )


def _sample_training_texts(
    labelled: DataFrame, lang_counts: dict[str, int], max_rows: int
) -> DataFrame:
    """Sample distinct texts by hash, in an order independent of the input's partitioning."""
    quota = max(max_rows // (len(lang_counts) * _NUM_SHARDS), 1)
    languages = sorted(lang_counts)
    # Pre-filter with slight oversampling to keep the shuffle small.
    rates = lit(
        [
            (1.1 * quota + 8) * _NUM_SHARDS / lang_counts[language]
            for language in languages
        ]
    )
    label = array_position(lit(languages), col("lang")).cast("int") - 1
    row_number = F.row_number().over(
        Window.partitionBy("shard", "label").orderBy("draw")
    )
    return materialize_preserving_partitions(
        labelled.select("text", label.alias("label"), xxhash64("text").alias("draw"))
        .filter(col("draw") / 2.0**64 + 0.5 <= rates[col("label")])
        .distinct()
        .withColumn("shard", pmod("draw", _NUM_SHARDS).cast("int"))
        .repartitionById(_NUM_SHARDS, "shard")
        .withColumn("turn", row_number)
        .filter(col("turn") <= quota)
        .sortWithinPartitions(xxhash64("draw"), "label")
        .selectExpr(
            "text", "label", "shard", f"turn % {_CALIBRATE_EVERY} = 0 AS calibrates"
        )
    )


def _proximal_weights(
    z: np.ndarray, n: np.ndarray, settings: LanguageSettings
) -> np.ndarray:
    """Compute FTRL weights from the adjusted gradient sums `z` and squared gradient sums `n`."""
    soft_thresholded = np.clip(z, -settings.l1, settings.l1) - z
    inverse_learning_rate = (
        settings.rate_smoothing + np.sqrt(n)
    ) / settings.learning_rate
    return soft_thresholded / (inverse_learning_rate + settings.l2)


def _train_epoch(
    sample: DataFrame, state: np.ndarray, idf: np.ndarray, settings: LanguageSettings
) -> np.ndarray:
    """Run one FTRL-Proximal pass on each shard and return the sum of their updates to `state`."""
    broadcast_state = sample.sparkSession.sparkContext.broadcast((state, idf))

    def train_shard(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        initial_state, local_idf = broadcast_state.value
        all_z, all_n = local_state = initial_state.copy()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"].to_pylist()):
                features, values = _tf_idf(text.as_py(), local_idf, settings)
                z, n = local_state.take(features, axis=1)
                weights = _proximal_weights(z, n, settings)
                errors = np.exp(_log_softmax(values @ weights))
                errors[label] -= 1
                gradient = np.outer(values, errors)
                new_n = n + gradient**2
                sigma = (np.sqrt(new_n) - np.sqrt(n)) / settings.learning_rate
                all_z[features] = z + gradient - sigma * weights
                all_n[features] = new_n
        return local_state - initial_state

    state_delta = _sum_over_partitions(sample, train_shard, state.shape)
    broadcast_state.unpersist()
    return state_delta


def _calibrate_temperature(
    sample: DataFrame, sample_size: int, model: LanguageModel
) -> float:
    """Choose the temperature that minimises cross-entropy on the calibration rows.

    Labels are smoothed as in Platt scaling; otherwise a perfectly classified sample would drive
    the temperature to 0. Training rows have weight 0.001, so they determine the result only when
    there are no calibration rows.
    """
    broadcast_model = sample.sparkSession.sparkContext.broadcast(
        (model.idf, model.weights)
    )
    settings = model.settings
    smoothing = 1 / (sample_size + 2)

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        losses = np.zeros(len(_TEMPERATURES))
        for batch in batches:
            logits = _compute_logits(batch["text"], *broadcast_model.value, settings)
            targets = np.full(logits.shape, smoothing / logits.shape[1])
            targets[np.arange(len(logits)), batch["label"].to_numpy()] += 1 - smoothing
            targets *= np.where(batch["calibrates"], 1, 0.001)[:, None]
            losses -= [
                (targets * _log_softmax(logits / t)).sum() for t in _TEMPERATURES
            ]
        return losses

    return float(
        _TEMPERATURES[
            _sum_over_partitions(sample, compute_losses, _TEMPERATURES.shape).argmin()
        ]
    )
