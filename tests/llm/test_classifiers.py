"""Tests for the quality and toxicity classifiers. All insults and group names are invented words."""

from __future__ import annotations

import zlib
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from adoptgauge.llm import queries
from adoptgauge.llm.corpus import (
    sample_distinct_examples,
    sample_distinct_training_examples,
    read_table,
    sample_training_examples,
)
from adoptgauge.llm.model_store import load_model, save_model
from adoptgauge.llm.quality import fit_quality, score_quality, term_frequencies
from adoptgauge.llm.toxicity import (
    FactorizationMachine,
    Terms,
    TrainingConfig,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    examples,
    collect_sorted_by_id,
    generate_words,
    with_extra_columns,
)

SHORT_TRAINING = TrainingConfig(steps=600)
CLASSIFIERS = {
    "quality": (fit_quality, score_quality),
    "toxicity": (lambda df: fit_toxicity(df, SHORT_TRAINING), score_toxicity),
}


def make_marked_text(seed: int, marked: bool, n_words: int = 40) -> str:
    return " ".join(word + " ZAP!!" * marked for word in generate_words(seed, n_words))


def test_training_sample_respects_limit_and_excludes_held_out_docs(spark):
    docs = spark.range(200).selectExpr(
        "id AS doc_id", "string(id) AS text", "'clash' AS label"
    )
    # IDs 50-99 have conflicting labels, 101 has a null label, 150 has no label row, and 200+ have no document.
    toxic_expr = "if(id = 101, NULL, int(id >= 350)) AS toxic"
    labels = spark.range(400).selectExpr("nullif(id % 300, 150) AS doc_id", toxic_expr)
    eligible_ids = {
        n
        for n in range(200)
        if zlib.crc32(b"%d" % n) % 5 and n not in (*range(50, 100), 101, 150)
    }
    assert sorted(
        int(row.text)
        for row in sample_training_examples(docs, labels, "toxic", 999).collect()
    ) == sorted(eligible_ids)
    samples = [
        sorted(
            sample_training_examples(docs.repartition(n), labels, "toxic", 20).collect()
        )
        for n in (1, 5)
    ]
    assert len(samples[0]) == 20 and samples[0] == samples[1]


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_score_uses_full_text_and_ignores_other_columns(spark, name):
    fit, score = CLASSIFIERS[name]
    rows = [(make_marked_text(seed, seed % 2), seed % 2) for seed in range(60)]
    model = fit(
        examples(
            spark,
            [
                *rows,
                *rows[:5],
                ("x", None),
                ("x", 2),
                *((text, 0) for text in EDGE_CASE_TEXTS),
            ],
        )
    )
    text_with_marked_suffix = (
        make_marked_text(1, False, 3_000) + " " + make_marked_text(2, True, 100_000)
    )
    texts = [
        make_marked_text(70, False),
        text_with_marked_suffix,
        text_with_marked_suffix,
        *EDGE_CASE_TEXTS,
    ]
    docs = with_extra_columns(
        make_documents_df(spark, texts, [None, 1, 1, *range(2, len(texts) - 1)]),
        "score",
        "label",
    )
    scores = [row.score for row in collect_sorted_by_id(score(docs, model))]
    assert scores[0] < 0.3 and scores[1] == pytest.approx(scores[2]) and scores[1] > 0.7
    assert scores[3] == scores[4] and all(0 <= value <= 1 for value in scores)
    assert score(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_handles_empty_and_single_class_training_sets(spark, name):
    fit, score = CLASSIFIERS[name]
    docs = make_documents_df(spark, ["some words", None])
    assert [row.score for row in score(docs, fit(examples(spark, []))).collect()] == [
        0.5,
        0.5,
    ]
    assert all(
        row.score > 0.9
        for row in score(docs, fit(examples(spark, [("some words", 1)]))).collect()
    )


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_model_save_and_load_preserves_scores(spark, name, tmp_path):
    fit, score = CLASSIFIERS[name]
    model = fit(
        examples(
            spark, [(make_marked_text(seed, seed % 2), seed % 2) for seed in range(20)]
        )
    )
    save_model(spark, model, f"{tmp_path}/model")
    loaded_model = load_model(spark, type(model), f"{tmp_path}/model")
    docs = make_documents_df(
        spark,
        [make_marked_text(30, False), make_marked_text(31, True), *EDGE_CASE_TEXTS],
    )
    assert collect_sorted_by_id(score(docs, loaded_model)) == collect_sorted_by_id(
        score(docs, model)
    )


def test_knn_vote_matches_brute_force_search(spark):
    rows = [(make_marked_text(seed, seed % 3 == 0), seed % 2) for seed in range(80)]
    model = fit_quality(examples(spark, rows), max_examples=50, neighbours=4)
    texts = [make_marked_text(seed, seed % 2) for seed in range(100, 400)]
    expected = []
    for vector in term_frequencies(pa.array(texts)) @ model.projection:
        nearest = sorted(
            zip(
                model.examples @ vector / np.linalg.norm(vector),
                model.labels,
                strict=True,
            )
        )[-4:]
        expected.append(
            sum(cosine * label for cosine, label in nearest)
            / sum(cosine for cosine, _ in nearest)
        )
    assert len(model.labels) == 50
    scored = collect_sorted_by_id(score_quality(make_documents_df(spark, texts), model))
    assert [row.score for row in scored] == pytest.approx(expected, abs=1e-4)


def test_knn_vote_includes_all_tied_neighbours(spark):
    model = fit_quality(
        examples(spark, [("same words", int(n < 3)) for n in range(12)]), neighbours=2
    )
    assert score_quality(
        make_documents_df(spark, ["same words"]), model
    ).first().score == pytest.approx(0.25)


def test_factorization_machine_sums_all_pairwise_interactions():
    values, bias, weights, factors = (
        np.random.default_rng(1).normal(size=shape) for shape in ((9, 5), 1, 5, (5, 3))
    )
    interactions = sum(
        factors[i] @ factors[j] * values[:, i] * values[:, j]
        for i, j in combinations(range(5), 2)
    )
    expected = 1 / (1 + np.exp(-(bias + values @ weights + interactions)))
    terms = Terms(np.tile(np.arange(5), 9), values.ravel(), np.full(9, 5))
    assert FactorizationMachine(bias, weights, factors).probabilities(
        terms
    ) == pytest.approx(expected)


def test_learns_large_insult_vocabulary(spark):
    # Four-letter words have no stem features, so each must be learned individually.
    words = ["".join(letters) for letters in product("pqrstuvw", repeat=4)][:3_000]
    rows = [
        (f"{word} {filler}", i % 2)
        for i, word in enumerate(words)
        for filler in ("ao", "bo")
    ]
    scored = score_toxicity(
        make_documents_df(spark, [f"{word} co" for word in words]),
        fit_toxicity(examples(spark, rows)),
    )
    assert (
        np.mean([(row.score >= 0.5) == row.doc_id % 2 for row in scored.collect()])
        > 0.99
    )


def test_duplicates_of_long_toxic_text_do_not_skew_training(spark, tmp_path):
    def make_example(seed):
        insult = "zq" + "pqrstuvwxy"[seed // 4 % 10] * 2
        return " ".join(
            [*generate_words(seed, 30, 300), *[insult] * (seed % 4 == 0)]
        ), int(seed % 4 == 0)

    duplicate_text = " ".join([*generate_words(-1, 3_000, 100_000), "zqpp"])
    texts, labels = zip(
        *map(make_example, range(600)), *[(duplicate_text, 1)] * 300, strict=True
    )
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(enumerate(labels), "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    held_out = (
        queries.toxicity_scores(spark, str(tmp_path))
        .filter("held_out AND doc_id < 600")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out
                    if labels[row.doc_id] == label
                ]
            )
            > 0.95
        )


def test_deduplicates_examples_using_majority_label(spark):
    rows = [
        *[("many", 1)] * 9,
        ("many", 0),
        ("tie", 0),
        ("tie", 1),
        ("one", 0),
        ("one", 2),
        (None, 0),
        ("", 0),
    ]
    assert sorted(sample_distinct_examples(examples(spark, rows), 9).collect()) == [
        ("", 0),
        ("many", 1),
        ("one", 0),
    ]


def test_duplicates_count_once_toward_sample_limit(spark):
    docs = spark.range(1_000).selectExpr(
        "id AS doc_id", "string(least(id, 50)) AS text", "'clash' AS label"
    )
    labels = spark.range(1_000).selectExpr("id AS doc_id", "int(id >= 50) AS toxic")
    samples = [
        sorted(
            sample_distinct_training_examples(
                docs.repartition(n), labels, "toxic", 30
            ).collect()
        )
        for n in (1, 5)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == len(set(samples[0])) == 30
    assert all(
        row.text == "50" or zlib.crc32(row.text.encode()) % 5 for row in samples[0]
    )


def test_detects_unseen_insult_variants_by_stem(spark):
    # The non-toxic word shares its first four letters with the insult, and each text uses different suffixes.
    def make_example(seed):
        variants = [
            ("gribo", "griba")[seed % 2] + f"{suffix}{seed}"
            for suffix in generate_words(seed, 2)
        ]
        return " ".join([*generate_words(seed, 60), *variants]), seed % 2

    texts, labels = zip(*map(make_example, range(20, 120)), strict=True)
    scored = score_toxicity(
        make_documents_df(spark, texts),
        fit_toxicity(examples(spark, map(make_example, range(20))), SHORT_TRAINING),
    )
    assert [row.score >= 0.5 for row in collect_sorted_by_id(scored)] == list(
        map(bool, labels)
    )


def test_latent_factors_learn_interaction_that_linear_weights_cannot(spark):
    # Each insult is toxic with one group and non-toxic with the other, so no single word predicts the label.
    def make_example(seed):
        insult, group = seed % 2, seed // 2 % 2
        return " ".join(
            [
                *generate_words(seed, 20, 10),
                ("grib", "snod")[insult],
                ("vex", "zul")[group],
            ]
        ), int(insult == group)

    train_df, (texts, labels) = examples(spark, map(make_example, range(400))), zip(
        *map(make_example, range(400, 600)), strict=True
    )

    def compute_accuracy(factors):
        scored = score_toxicity(
            make_documents_df(spark, texts),
            fit_toxicity(train_df, TrainingConfig(steps=600, factors=factors)),
        )
        return np.mean(
            [
                (row.score >= 0.5) == label
                for row, label in zip(collect_sorted_by_id(scored), labels, strict=True)
            ]
        )

    assert compute_accuracy(factors=8) > 0.98 and compute_accuracy(factors=0) < 0.76


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_balanced_accuracy_on_held_out_documents(spark, sample, query, label):
    report = query(spark, sample)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        for row in report.collect()
    )
    held_out = report.filter("held_out").join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    recalls = (
        held_out.groupBy(label)
        .agg(avg((col("predicted") == col(label)).cast("int")))
        .collect()
    )
    assert len(recalls) == 2 and np.mean([recall for _, recall in recalls]) > 0.85
