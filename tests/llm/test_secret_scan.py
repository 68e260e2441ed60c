"""Tests for secret scanning. All credentials in this file are fake and grant no access."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql.functions import avg, col, lit, when

from adoptgauge.errors import MissingInputError
from adoptgauge.llm import queries
from adoptgauge.llm.corpus import read_table
from adoptgauge.llm.model_store import load_model, save_model
from adoptgauge.llm.quality import NeighbourModel
from adoptgauge.llm.secret_examples import generate_synthetic_findings
from adoptgauge.llm.secret_features import candidate_features
from adoptgauge.llm.secret_scan import (
    MASK,
    SecretForest,
    fit_secret_forest,
    scan_secrets,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted_by_id,
    get_query_plan,
    generate_words,
    with_extra_columns,
)

HEX_DIGEST = hashlib.sha256(b"made up").hexdigest()
MIXED_CASE_TOKEN = "q7XvB2nR9kLw4ZtY6pHd3MfC8sJa5GuE"

# Maps each text template to the secret that fills its "{}" placeholder.
LEAKS = {
    'so token = "{}" and on': HEX_DIGEST[:40],
    "é\U0001f600 note: password={} then": HEX_DIGEST[:18],
    "export CLOUD_SECRET_ACCESS_KEY={}": f"{MIXED_CASE_TOKEN}/x+Q",
    "curl -H 'Authorization: Bearer {}'": MIXED_CASE_TOKEN,
    "mysql://root:{}@db.invalid/app": "Zk3!vQ9x7",
    "it printed {} twice": "AKIA" + MIXED_CASE_TOKEN[:16].upper(),
    "use {}": "ghp_" + MIXED_CASE_TOKEN,
    "key:\n{}\ndone": f"-----BEGIN RSA PRIVATE KEY-----\n{MIXED_CASE_TOKEN * 2}\n{MIXED_CASE_TOKEN[::-1]}==\n-----END RSA PRIVATE KEY-----",
}
FALSE_POSITIVES = [
    f"fixed in commit {HEX_DIGEST[:40]} last week",
    f'sha256 = "{HEX_DIGEST}"',
    'api_key = "<your_api_key_here>"',
    "password = os.environ.get(name)",
    "token=xxxxxxxxxxxxxxxxxxxxxxxx",
    "call get_default_connection_string or CustomerAccountManagerFactory",
    "order 4845168114407329 was sent",
]


@pytest.fixture(scope="module")
def forest(spark):
    return fit_secret_forest(generate_synthetic_findings(spark))


def test_locates_and_redacts_secrets(spark, forest):
    scanned = collect_sorted_by_id(
        scan_secrets(
            make_documents_df(
                spark, [template.format(secret) for template, secret in LEAKS.items()]
            ),
            forest,
        )
    )
    assert [row.redacted for row in scanned] == [
        template.format(MASK) for template in LEAKS
    ]
    assert [[row.text[f.start : f.end] for f in row.findings] for row in scanned] == [
        [secret] for secret in LEAKS.values()
    ]


def test_forest_filters_out_false_positive_candidates(spark, forest):
    scanned = collect_sorted_by_id(
        scan_secrets(make_documents_df(spark, FALSE_POSITIVES), forest)
    )
    assert [row.redacted for row in scanned] == FALSE_POSITIVES
    assert all(row.n_candidates for row in scanned)


def test_unterminated_candidates_do_not_hang_or_overflow_scan(spark, forest):
    header = "-----BEGIN PRIVATE KEY-----"
    texts = [
        f"{header} a b " * 5_000,
        header + " a-" * 100_000,
        'password="' + "a " * 200_000,
        " " * 300_000,
    ]
    texts += [":" * 300_000, '"' * 100_000, "x=" + "a&" * 100_000]
    assert [
        row.redacted
        for row in collect_sorted_by_id(
            scan_secrets(make_documents_df(spark, texts), forest)
        )
    ] == texts


def test_accuracy_on_held_out_findings(spark, forest):
    features = candidate_features(*map(col, ("value", "before", "after", "path")))
    held_out = generate_synthetic_findings(spark, 900, first=10**6).withColumn(
        "features", features
    )
    is_correct = (forest.votes("array(features)")[0] >= 0.5) == (col("is_secret") == 1)
    assert held_out.agg(avg(is_correct.cast("int"))).first()[0] > 0.96


def test_saved_forest_round_trips_and_fails_to_load_as_other_model_type(
    spark, forest, tmp_path
):
    save_model(spark, forest, f"{tmp_path}/forest")
    assert load_model(spark, SecretForest, f"{tmp_path}/forest") == forest
    with pytest.raises(MissingInputError, match="no whole NeighbourModel"):
        load_model(spark, NeighbourModel, f"{tmp_path}/forest")


def test_forest_learns_to_classify_by_path_from_reviewed_findings(spark):
    reviewed_df = spark.range(60).selectExpr(
        "md5(string(id)) AS value",
        "'token=' AS before",
        "string(NULL) AS after",
        "if(id % 2 = 0, 'tests/a.py', 'prod/.env') AS path",
        "if(id < 58, id % 2, NULL) AS is_secret",
    )
    docs = make_documents_df(spark, [f"token={HEX_DIGEST[:32]}"] * 2)
    path = when(col("doc_id") == 0, "tests/b.py").otherwise("deploy/.env")
    assert [
        len(row.findings)
        for row in collect_sorted_by_id(
            scan_secrets(docs, fit_secret_forest(reviewed_df), path)
        )
    ] == [0, 1]
    with pytest.raises(MissingInputError):
        fit_secret_forest(reviewed_df.where("is_secret IS NULL"))


def test_handles_edge_case_texts_and_ids_column_collisions_and_empty_input(
    spark, forest
):
    long_text = (
        " ".join(generate_words(1, 100_000)) + f" password={HEX_DIGEST[:20]}" * 500
    )
    texts = [*EDGE_CASE_TEXTS, "a" * 300_000, "-" * 300_000, long_text]
    docs = with_extra_columns(
        make_documents_df(spark, texts, [None, *[1] * (len(texts) - 1)]),
        "findings",
        "redacted",
        "x",
    )
    scanned = {
        row.text: row
        for row in scan_secrets(docs, forest, lit(None).cast("string")).collect()
    }
    assert [scanned[text].redacted for text in texts] == [
        *texts[:-1],
        long_text.replace(HEX_DIGEST[:20], MASK),
    ]
    assert {row.x for row in scanned.values()} == {"x"}
    assert scan_secrets(make_documents_df(spark, []), forest).isEmpty()


def test_report_finds_hardcoded_secrets_without_python_udfs_or_shuffle(
    spark, sample, capsys
):
    report = queries.secret_findings(spark, sample)
    assert not re.search("Exchange|Python|Arrow|Pandas", get_query_plan(report, capsys))
    secret_pattern = re.compile(
        r'(?i)(?<=token = ")[0-9a-f]{40}|(?<=password=)[0-9a-f]{18}'
    )
    texts = [
        row.text for row in collect_sorted_by_id(read_table(spark, sample, "documents"))
    ]
    expected = [
        ",".join(
            f"{match.start()}-{match.end()}" for match in secret_pattern.finditer(text)
        )
        for text in texts
    ]
    assert (
        any(expected)
        and [row.spans for row in collect_sorted_by_id(report)] == expected
    )
