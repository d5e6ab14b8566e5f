import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from churnsift.llm import jobs, toxicity
from churnsift.llm.factorization import FactorizationMachine, SparseRows
from churnsift.llm.toxicity import ToxicityModel, TrainingConfig
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, collect_multiset, generate_text, table

SMALL_TRAINING_CONFIG = TrainingConfig(hash_bits=16)
# Synthetic placeholders for harsh and kind words, and for names of groups and objects.
HARSH = ["grok", "snarf", "blug"]
KIND = ["miel", "suave", "fein"]
GROUPS = ["zorbs", "quils"]
THINGS = ["wetter", "chairs"]


def generate_labeled_comments(count, seed):
    """Generate comments whose labels can be predicted from word pairs but not from any single word."""
    rng, texts, labels = random.Random(seed), [], []
    for _ in range(count):
        is_harsh = rng.random() < 0.5
        is_group = rng.random() < 0.5
        pair = rng.choice(HARSH if is_harsh else KIND), rng.choice(
            GROUPS if is_group else THINGS
        )
        texts.append(f"{pair[0]} {generate_text(rng.random(), 12)} {pair[1]}")
        labels.append(int(is_harsh == is_group))
    return pa.array(texts), np.array(labels)


def accuracy(rank):
    train_texts, train_labels = generate_labeled_comments(3000, 1)
    terms = toxicity.hashed_terms(train_texts, 2**16)
    model = toxicity.fit_terms(
        *terms, train_labels, TrainingConfig(hash_bits=16, rank=rank)
    )
    test_texts, test_labels = generate_labeled_comments(500, 2)
    return np.mean((model.scores(test_texts) >= 0.5) == test_labels)


def test_learns_pairwise_interactions_that_linear_model_misses():
    assert accuracy(rank=4) > 0.95
    assert accuracy(rank=0) < 0.7


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradient():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.3, rng.normal(size=6), rng.normal(size=(6, 3)))
    features = np.array([0, 2, 5, 3])
    values = np.array([0.5, 1.0, -0.7, 0.2])
    rows = SparseRows(features, values, np.array([0, 4, 4]))
    scaled_factors = model.factors[features] * values[:, None]
    interaction_term = sum(
        left @ right for left, right in combinations(scaled_factors, 2)
    )
    margin = 0.3 + model.weights[features] @ values + interaction_term
    baseline_probs = model.probabilities(rows)
    assert baseline_probs == pytest.approx(1 / (1 + np.exp([-margin, -0.3])))

    unique_features, _, _, factor_gradients = model.gradient(rows, np.array([1, 0]))
    model.factors[2, 1] += 1e-6
    numerical_gradient = (
        np.log(baseline_probs[0]) - np.log(model.probabilities(rows)[0])
    ) / 1e-6
    assert factor_gradients[unique_features.tolist().index(2), 1] == pytest.approx(
        numerical_gradient, rel=1e-3
    )


def test_scores_edge_case_rows_after_model_save_and_load(spark, tmp_path):
    rows = [(n, generate_text(n, 30) + " snarf" * (n % 4 == 0)) for n in range(300)]
    # Put the toxic word last, where a model that truncates its input would miss it.
    rows += [
        (500, "ba " * 100_000 + "SNARF!"),
        (501, generate_text(1, 100_000)),
        *EDGE_CASE_DOCUMENTS,
    ]
    labels = [
        *((n, int(n % 4 == 0)) for n in range(200)),
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
    ]
    docs_df = table(spark, rows)
    model = toxicity.train_toxicity(
        docs_df, table(spark, labels, "doc_id long, toxic int"), SMALL_TRAINING_CONFIG
    )
    model.save(spark, str(tmp_path))

    scores = toxicity.score_toxicity(
        docs_df, ToxicityModel.load(spark, str(tmp_path))
    ).collect()
    toxic_ids = {*range(0, 300, 4), 500}
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert {row.doc_id for row in scores if row.predicted} == toxic_ids
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_multiset(filtered_df) == collect_multiset(
        table(spark, [row for row in rows if row[0] not in toxic_ids])
    )


def test_training_sample_respects_row_and_term_limits(spark, monkeypatch):
    fit_calls = []
    monkeypatch.setattr(toxicity, "fit_terms", lambda *args: fit_calls.append(args))
    rows = [(n, generate_text(n, 20), n % 2) for n in range(400)]
    docs_df = table(spark, rows, "doc_id long, text string, toxic int")
    toxicity.train_toxicity(docs_df, docs_df, TrainingConfig(max_rows=50))
    toxicity.train_toxicity(docs_df, docs_df, TrainingConfig(max_terms=4000))
    assert len(fit_calls[0][2]) == 50
    assert 2000 < len(fit_calls[1][0]) < 6000


def test_empty_training_set_produces_zero_scores(spark):
    empty_df = table(spark, [])
    model = toxicity.train_toxicity(
        empty_df, table(spark, [], "doc_id long, toxic int"), SMALL_TRAINING_CONFIG
    )
    assert model.scores(pa.array(["anything", "", None])).tolist() == [0, 0, 0]
    assert toxicity.score_toxicity(empty_df, model).isEmpty()


def test_precision_and_recall_on_held_out_sample_documents(spark, sample_dir):
    labels_df = jobs.read_table(spark, sample_dir, "labels")
    held_out_df = jobs.toxicity_scores(spark, sample_dir).filter("held_out")
    rows = held_out_df.join(labels_df, "doc_id").collect()
    flagged_labels = [row.toxic for row in rows if row.predicted]
    assert np.mean(flagged_labels) >= 0.9
    assert sum(flagged_labels) >= 0.6 * sum(row.toxic for row in rows)
