"""Test the additive model and the quality classifier on held-out examples."""

from itertools import product
from zlib import crc32

import numpy as np

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tickwake.llm.additive_model import BoostingParams, fit_additive_model
from tickwake.llm.quality import (
    FEATURES,
    score_quality,
    text_features,
    train_quality_model,
)
from tickwake.llm.queries import quality_model

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(seed: int) -> str:
    """Generate synthetic prose and corrupt it in one of three ways."""
    text = generate_prose(seed, 40 + seed % 200)
    return [text.upper().replace(" ", "!! "), text.replace(" ", " | "), text[:9] * 60][
        seed % 3
    ]


def accuracy(model, features, labels) -> float:
    return np.mean((model.probability(features) > 0.5) == labels)


def test_main_effects_learn_non_monotonic_signal_despite_label_noise():
    rng = np.random.default_rng(8)
    features = rng.normal(size=(6000, 4))
    labels = np.abs(features[:, 2]) < 0.7
    model = fit_additive_model(
        features[:4000], 1.0 * (labels[:4000] ^ (rng.random(4000) < 0.1))
    )
    assert accuracy(model, features[4000:], labels[4000:]) > 0.98


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(9).normal(size=(6000, 5))
    labels = 1.0 * (features[:, 1] * features[:, 3] > 0)
    main_effects_model = fit_additive_model(
        features[:4000], labels[:4000], BoostingParams(pairs=0)
    )
    pairwise_model = fit_additive_model(
        features[:4000], labels[:4000], BoostingParams(pairs=1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert accuracy(main_effects_model, features[4000:], labels[4000:]) < 0.6
    assert accuracy(pairwise_model, features[4000:], labels[4000:]) > 0.95


def test_lookup_tables_match_tree_boosting_on_raw_rows():
    rng = np.random.default_rng(3)
    rows = rng.integers(0, 6, (400, 2)).astype(float)
    labels = 1.0 * (
        rng.random(400) < (rows[:, 0] % 3 + (rows[:, 0] > 2) * rows[:, 1]) / 7
    )
    params = BoostingParams(cycles=3, pairs=1, pair_cycles=2, learning_rate=0.5)
    log_odds = np.full(400, np.log((labels.sum() + 1) / (401 - labels.sum())))

    def fit_leaf(mask) -> tuple[float, float]:
        probs = 1 / (1 + np.exp(-log_odds[mask]))
        gradient = sum(labels[mask] - probs)
        hessian = sum(probs * (1 - probs)) + 0.5
        return gradient / hessian, gradient**2 / hessian

    def find_best_split(mask, splits) -> list:
        gains = [
            sum(fit_leaf(child)[1] for child in split) - fit_leaf(mask)[1]
            for split in splits
        ]
        return splits[np.argmax(gains)] if max(gains) >= params.least_gain else [mask]

    def list_splits(feature, mask) -> list:
        left_masks = [rows[:, feature] <= threshold for threshold in range(6)]
        return [[mask & left_mask, mask & ~left_mask] for left_mask in left_masks]

    root_mask = np.ones(400, bool)
    for feature in [0, 1] * 3 + [None] * 2:
        if feature is None:
            split_pairs = product(list_splits(0, root_mask), list_splits(1, root_mask))
            leaves = find_best_split(
                root_mask, [[a & b for a, b in product(*pair)] for pair in split_pairs]
            )
        else:
            branches = find_best_split(root_mask, list_splits(feature, root_mask))
            leaves = [
                leaf
                for branch in branches
                for leaf in find_best_split(branch, list_splits(feature, branch))
            ]
        log_odds += (
            sum(mask * fit_leaf(mask)[0] for mask in leaves) * params.learning_rate
        )
    model = fit_additive_model(rows, labels, params)
    assert model.terms[-1].table.any()
    assert np.allclose(model.probability(rows), 1 / (1 + np.exp(-log_odds)))


def test_features_are_independent_of_chunk_boundaries(monkeypatch):
    texts = [
        b"a a a a b\n\nc a a\r\n" * 30 + b" " * 40 + b"b b",
        generate_prose(1, 500).encode(),
        b"",
    ]
    expected = text_features(texts)
    monkeypatch.setattr("tickwake.llm.words._PIECE", 3)
    assert np.array_equal(text_features(texts), expected)
    (features,) = text_features([b"x y y\nx y y\nz"])
    assert features[-3:].tolist() == [2 / 7, 4 / 5, 2 / 3]


def test_held_out_labels_do_not_leak_into_training(spark):
    corpus_df = documents(
        spark,
        [
            generate_low_quality_text(n) if n % 4 == 0 else generate_prose(n, 60)
            for n in range(150)
        ],
    )
    eval_features = text_features(
        [generate_low_quality_text(7).encode(), generate_prose(7, 9).encode()]
    )
    scores = []
    for flipped_folds in ([], [0], [1]):
        labels = [
            (n, (n % 4 > 0) ^ (crc32(b"%d" % n) % 5 in flipped_folds))
            for n in range(150)
        ]
        labels_df = table(spark, [(n, int(label)) for n, label in labels], LABEL_SCHEMA)
        scores.append(
            quality_model(corpus_df, labels_df).probability(eval_features).tolist()
        )
    assert scores[0] == scores[1] != scores[2]


def test_features_cover_the_whole_text():
    clean_text = generate_prose(10, 50_000).encode()
    before, after = text_features([clean_text, clean_text + b" ###"])
    assert len(before) == len(FEATURES)
    assert before[FEATURES.index("symbols")] == 0 < after[FEATURES.index("symbols")]


def test_classifies_held_out_documents_and_scores_edge_cases(spark):
    texts = [
        generate_low_quality_text(n) if n % 4 == 0 else generate_prose(n, 40 + n % 200)
        for n in range(600)
    ]
    corpus_df = documents(spark, [*texts, *EDGE_CASE_TEXTS, texts[-1]])
    labels_df = table(spark, [(n, int(n % 4 > 0)) for n in range(400)], LABEL_SCHEMA)
    model = train_quality_model(corpus_df, labels_df)
    scores = [
        row.score for row in collect_sorted_by_id(score_quality(corpus_df, model))
    ]
    assert [score > 0.5 for score in scores[400:600]] == [
        n % 4 > 0 for n in range(400, 600)
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[600] == scores[601] and scores[-1] == scores[599]


def test_training_uses_only_valid_labels_up_to_sample_limit(spark):
    corpus_df = with_conflicting_columns(
        table(spark, [(n, "text") for n in [*range(10), 0, 0]] + [(None, None)])
    )
    dirty_labels = [
        (0, 1),
        (0, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 0),
        (99, 0),
    ]
    assert train_quality_model(
        corpus_df, table(spark, dirty_labels, LABEL_SCHEMA)
    ).intercept == np.log(3)
    valid_labels_df = table(spark, [(n, 1) for n in range(10)], LABEL_SCHEMA)
    assert train_quality_model(
        corpus_df, valid_labels_df, sample_rows=4
    ).intercept == np.log(5)


def test_scores_default_to_one_half_without_training_data(spark):
    model = train_quality_model(documents(spark, []), table(spark, [], LABEL_SCHEMA))
    scored_df = score_quality(documents(spark, EDGE_CASE_TEXTS), model)
    assert {row.score for row in scored_df.collect()} == {0.5}
    assert score_quality(documents(spark, []), model).collect() == []
