"""Score texts for toxicity after deobfuscation (see `deobfuscate`).

The classifier is a logistic regression on the word stems most strongly associated with toxic
examples, selected in Spark. Weights are non-negative and a long text takes the maximum score of
its passages, so padding an insult with harmless words can't hide it.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.llm import deobfuscate, tasks
from tillmart.llm.words import Words, to_list_array, lengths_to_offsets
from tillmart.workspace import materialize, staging_scope

# A stem is a prefix of a word plus its trailing space, so short words only match in full.
STEM_LENGTHS = range(4, 13)
THRESHOLD = 0.3
PASSAGE_WORDS = 1000

_L1_PENALTY, _L2_PENALTY = 0.1, 0.02
_TOLERANCE = 1e-4


class ToxicityModel(NamedTuple):
    characters: Broadcast
    stems: pa.Array
    weights: np.ndarray  # stem count weights, followed by stem density weights
    bias: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_stems: int = 768,
) -> ToxicityModel:
    """Train the character language model on all ``docs`` and the classifier on labelled ones.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null in either are ignored. At most
    ``max_examples`` rows are sampled by id hash. Duplicate texts form one example, toxic if any
    copy is. With fewer than two classes, every text scores the smoothed toxic rate.
    """
    spark = docs.sparkSession
    character_model = deobfuscate.train_character_model(docs)
    sampled_labels = labels.select("doc_id", "toxic").dropna()
    sampled_labels = sampled_labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(
        max_examples
    )
    with staging_scope():
        examples = materialize(
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .select(
                deobfuscate.deobfuscate_text(spark, "text", character_model).alias(
                    "text"
                ),
                "toxic",
            )
            .groupBy("text")
            .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        )
        stems = _select_toxic_stems(examples, max_stems)
        return_type = "array<struct<feature: int, value: float>>"
        features_udf = tasks.make_text_udf(
            spark, partial(_build_feature_lists, stems), return_type
        )
        training_data = examples.select(
            "toxic", features_udf("text").alias("features")
        ).toArrow()
    return ToxicityModel(
        character_model, stems, *_fit_logistic_regression(training_data, 2 * len(stems))
    )


def toxicity_score(
    spark: SparkSession, text: Column | str, model: ToxicityModel
) -> Column:
    """Return the probability that a text is toxic. Null and empty texts get the minimum score."""
    return tasks.make_text_udf(spark, partial(_score_texts, model), "double")(text)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, unchanged and with duplicates."""
    return docs.filter(toxicity_score(docs.sparkSession, "text", model) < threshold)


def _select_toxic_stems(examples: DataFrame, limit: int) -> pa.Array:
    """Select the stems most overrepresented in toxic examples, using a likelihood-ratio test."""
    toxic_rate = examples.agg((F.count_if("toxic") + 0.5) / (F.count("*") + 1)).first()[
        0
    ]
    toxic, clean = F.col("toxic"), F.col("clean")

    def log_likelihood_ratio(observed: Column, expected_rate: float) -> Column:
        return observed * F.log(
            F.greatest(observed, F.lit(1)) / (toxic + clean) / expected_rate
        )

    return (
        tasks.map_batches(
            examples, _count_stems_by_label, "stem string, toxic long, clean long"
        )
        .groupBy("stem")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter((toxic > 1) & (toxic > toxic_rate * (toxic + clean)))
        .orderBy(
            (
                log_likelihood_ratio(toxic, toxic_rate)
                + log_likelihood_ratio(clean, 1 - toxic_rate)
            ).desc(),
            "stem",
        )
        .limit(limit)
        .toArrow()["stem"]
        .combine_chunks()
    )


def _split_lowercase_words(texts: pa.Array) -> Words:
    return Words.split(pc.utf8_lower(texts))


def _stem_counts(
    words: Words, stems: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Count distinct words per text and stem, using all observed stems if ``stems`` is None.

    Returns the stems, parallel (text, stem, count) arrays, and each text's distinct word count.
    """
    vocabulary, word_indices = words.distinct()
    rows, word_indices, _ = _count_pairs(words.owners(), word_indices)

    lengths = pc.utf8_length(vocabulary).to_numpy()
    candidates_by_length = [
        np.flatnonzero(lengths >= length) for length in STEM_LENGTHS
    ]
    if stems is not None:
        shortest_prefix = partial(
            pc.utf8_slice_codeunits, start=0, stop=STEM_LENGTHS[0]
        )
        is_candidate = np.asarray(
            pc.is_in(shortest_prefix(vocabulary), shortest_prefix(stems))
        )
        candidates_by_length = [
            indices[is_candidate[indices]] for indices in candidates_by_length
        ]
    prefixes = pa.concat_arrays(
        [
            pc.utf8_slice_codeunits(vocabulary.take(indices), 0, length)
            for indices, length in zip(candidates_by_length, STEM_LENGTHS, strict=True)
        ]
    )
    stems = prefixes.unique() if stems is None else stems
    stem_indices = pc.index_in(prefixes, stems)
    matched_word_indices = np.concatenate(candidates_by_length)[stem_indices.is_valid()]
    order = np.argsort(matched_word_indices, kind="stable")
    offsets = lengths_to_offsets(
        np.bincount(matched_word_indices, minlength=len(vocabulary))
    )

    stems_by_word = to_list_array(stem_indices.drop_null().take(order), offsets).take(
        word_indices
    )
    triples = _count_pairs(
        np.repeat(rows, stems_by_word.value_lengths()),
        stems_by_word.flatten().to_numpy(),
    )
    return stems, *triples, np.bincount(rows, minlength=len(words.firsts) - 1)


def _count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (left, right) pairs and their counts."""
    pairs, counts = np.unique(left << 32 | right, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _count_stems_by_label(batches: tasks.Batches) -> tasks.Batches:
    for batch in tasks.split_text_batches(batches):
        stems, rows, stem_indices, _, _ = _stem_counts(
            _split_lowercase_words(batch["text"])
        )
        is_toxic = np.asarray(batch["toxic"])[rows]
        toxic_counts = np.bincount(stem_indices[is_toxic], minlength=len(stems))
        clean_counts = np.bincount(stem_indices[~is_toxic], minlength=len(stems))
        yield pa.record_batch(
            {"stem": stems, "toxic": toxic_counts, "clean": clean_counts}
        )


def _extract_features(
    stems: pa.Array, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse (text, feature, value) arrays. Density equals count at 150 distinct words."""
    _, rows, stem_indices, counts, n_distinct_words = _stem_counts(words, stems)
    densities = counts * np.sqrt(200 / (n_distinct_words[rows] + 50))
    features = np.stack([stem_indices, stem_indices + len(stems)], 1)
    values = np.stack([counts, densities], 1)
    return np.repeat(rows, 2), features.ravel(), values.ravel()


def _build_feature_lists(stems: pa.Array, texts: pa.Array) -> pa.ListArray:
    rows, features, values = _extract_features(stems, _split_lowercase_words(texts))
    fields = [features.astype(np.int32), values.astype(np.float32)]
    entries = pa.StructArray.from_arrays(fields, ["feature", "value"])
    return to_list_array(entries, rows.searchsorted(np.arange(len(texts) + 1)))


def _score_texts(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    words = _split_lowercase_words(deobfuscate.restore(model.characters, texts))
    # Split each text evenly into the fewest passages of at most PASSAGE_WORDS words.
    lengths = np.diff(words.firsts)
    n_passages = np.maximum(-(-lengths // PASSAGE_WORDS), 1)
    text_indices = np.repeat(np.arange(len(texts)), n_passages)
    passage_offsets = lengths_to_offsets(n_passages)[:-1]
    word_offsets = (
        (np.arange(len(text_indices)) - passage_offsets[text_indices])
        * lengths[text_indices]
        // n_passages[text_indices]
    )
    passages = words._replace(
        firsts=np.append(words.firsts[text_indices] + word_offsets, words.firsts[-1])
    )

    rows, features, values = _extract_features(model.stems, passages)
    passage_scores = np.bincount(
        rows, model.weights[features] * values, len(text_indices)
    )
    return pa.array(
        _sigmoid(model.bias + np.maximum.reduceat(passage_scores, passage_offsets))
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic_regression(
    training_data: pa.Table, n_features: int
) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression by Newton coordinate descent until convergence."""
    labels = training_data["toxic"].to_numpy()
    feature_lists = training_data["features"].combine_chunks()
    features, values = (field.to_numpy() for field in feature_lists.flatten().flatten())
    order = np.argsort(features, kind="stable")
    boundaries = features[order].searchsorted(np.arange(1, n_features))
    rows = np.repeat(np.arange(len(labels)), feature_lists.value_lengths())
    columns = list(
        zip(
            np.split(rows[order], boundaries),
            np.split(values[order], boundaries),
            strict=True,
        )
    )

    weights = np.zeros(n_features)
    bias = 0.0
    loss = np.inf
    log_odds = np.zeros(len(labels))
    while True:
        # A prior of two pseudo-observations (no stems, 5% toxic) keeps the bias finite.
        probs = _sigmoid(log_odds)
        base_prob = _sigmoid(bias)
        gradient = (probs - labels).sum() + 2 * (base_prob - 0.05)
        step = -np.clip(
            gradient / (probs @ (1 - probs) + 2 * base_prob * (1 - base_prob)), -1, 1
        )
        bias, log_odds = bias + step, log_odds + step
        for feature, (feature_rows, feature_values) in zip(
            range(n_features), columns, strict=False
        ):
            probs = _sigmoid(log_odds[feature_rows])
            weight = weights[feature]
            gradient = (
                (probs - labels[feature_rows]) @ feature_values
                + _L1_PENALTY
                + _L2_PENALTY * weight
            )
            step = -gradient / ((probs * (1 - probs)) @ feature_values**2 + _L2_PENALTY)
            step = max(min(step, 0.25), -0.25, -weight)
            weights[feature] += step
            log_odds[feature_rows] += step * feature_values

        previous_loss = loss
        loss = np.logaddexp(0, np.where(labels, -log_odds, log_odds)).sum()
        loss += 2 * (np.logaddexp(0, bias) - 0.05 * bias)
        loss += _L1_PENALTY * weights.sum() + _L2_PENALTY * (weights @ weights) / 2
        if previous_loss - loss < _TOLERANCE * loss:
            return weights, float(bias)
