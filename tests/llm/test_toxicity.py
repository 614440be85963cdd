"""Tests for text deobfuscation and toxicity scoring. All insults and obfuscations are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    sort_rows,
    generate_text,
    table,
)
from tillmart.llm import deobfuscate, queries, toxicity

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["idiot", "stupid", "loser", "worthless"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "l0s3r,": "loser,",
    "i d i o t": "idiot",
    "s.t.u.p.i.d": "stupid",
    "looooserrr": "loser",
    "worthlessss": "worthless",
    "5 t u p 1 d": "stupid",
    "1diiio7": "idiot",
}


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    rng = random.Random(0)
    docs = [
        (
            100 + n,
            " ".join(
                [generate_text(n), *(rng.sample(INSULTS, 2) if n % 4 == 0 else [])]
            ),
        )
        for n in range(400)
    ]
    labels = [(100 + n, int(n % 4 == 0)) for n in range(400)]
    labels += [(None, 1), (3, None), (5, 0), (9, 0), (9, 0), (77, 1)]
    return toxicity.train_toxicity(
        table(spark, DOCS_SCHEMA, EDGE_CASE_DOCS + docs, "toxic"),
        table(spark, LABELS_SCHEMA, labels, "text"),
    )


def test_viterbi_finds_minimum_cost_path():
    rng, alphabet_size = np.random.default_rng(0), 38
    transition_costs = rng.random(alphabet_size**4, np.float32) * 5
    lengths = [1, 6, 3, 5]
    symbols = rng.integers(-1, 4, (3, sum(lengths)))
    emission_costs = np.where(
        rng.random(symbols.shape) < [[0], [0.3], [0.3]],
        np.inf,
        rng.random(symbols.shape),
    )

    def compute_path_cost(path, start: int) -> float:
        positions = range(start, start + len(path))
        cost = emission_costs[path, positions].sum()
        context = 0
        for symbol in [*(s for s in symbols[path, positions] if s >= 0), 0]:
            cost += transition_costs[context * alphabet_size + symbol]
            context = (
                (context * alphabet_size + symbol) % alphabet_size**3 if symbol else 0
            )
        return cost

    ends = np.cumsum(lengths)
    best_path = deobfuscate.viterbi(
        symbols,
        emission_costs,
        np.isin(np.arange(ends[-1]), ends - 1),
        transition_costs,
    )
    for start, length in zip(ends - lengths, lengths, strict=True):
        min_cost = min(
            compute_path_cost(list(path), start)
            for path in product(range(3), repeat=length)
        )
        assert compute_path_cost(
            best_path[start : start + length], start
        ) == pytest.approx(min_cost)


def test_deobfuscates_words_and_preserves_plain_text(spark, model):
    plain_texts = [
        "",
        " ",
        "In 2025, 1.5% of 300 $$$ -- 😀\n\n",
        generate_text(999),
        "7" * 5000,
    ]
    texts = [f"anbe {obfuscated} coran" for obfuscated in OBFUSCATIONS] + [
        *plain_texts,
        None,
    ]
    deobfuscated_col = deobfuscate.deobfuscate_text(spark, "text", model.characters)
    actual = rows(
        table(spark, DOCS_SCHEMA, enumerate(texts)).select("doc_id", deobfuscated_col)
    )
    assert [text for _, text in actual] == [
        f"anbe {word} coran" for word in OBFUSCATIONS.values()
    ] + [*plain_texts, ""]


def test_fully_decodes_long_text_without_whitespace(model):
    [restored] = deobfuscate.restore(
        model.characters, pa.array(["anbe," * 5000 + "1d10t"])
    )
    assert restored.as_py() == "anbe," * 5000 + "idiot"


def test_drops_only_toxic_rows_even_when_obfuscated(spark, model):
    clean_docs = EDGE_CASE_DOCS + [
        (100 + n, generate_text(1000 + n)) for n in range(20)
    ]
    toxic_docs = [
        (50, f"{generate_text(2000)} IDIOT, loser!"),
        (51, f"{generate_text(2001)} 1d10t anbe s t u p i d"),
        (52, f"{generate_text(2002, 20_000)} w0rthl3ss looooser $tupid idiot"),
    ]
    filtered_df = toxicity.drop_toxic(
        table(spark, DOCS_SCHEMA, clean_docs + toxic_docs, "score"), model
    )
    assert rows(filtered_df) == sort_rows(
        (*doc, "extra", "extra") for doc in clean_docs
    )


@pytest.mark.parametrize(
    ("docs", "labels"), [([], []), (EDGE_CASE_DOCS, [(3, 0), (9, 0)])]
)
def test_scores_are_uniformly_low_without_toxic_training_examples(spark, docs, labels):
    baseline_model = toxicity.train_toxicity(
        table(spark, DOCS_SCHEMA, docs), table(spark, LABELS_SCHEMA, labels)
    )
    score_col = toxicity.toxicity_score(spark, "text", baseline_model)
    [(score,)] = set(rows(table(spark, DOCS_SCHEMA, EDGE_CASE_DOCS).select(score_col)))
    assert 0 < score < 0.1


def test_held_out_precision_and_recall_meet_thresholds(spark, data_dir):
    tables_dir = str(data_dir / "sf0.1")
    labels_df = queries.read_table(spark, tables_dir, "labels")
    scores_pdf = (
        queries.toxicity_scores(spark, tables_dir).join(labels_df, "doc_id").toPandas()
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    assert scores_pdf.score.between(0, 1).all() and len(held_out_pdf) > 500
    assert held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() >= 0.9
    assert held_out_pdf[held_out_pdf.predicted == 1].toxic.mean() >= 0.95
