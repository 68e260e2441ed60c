"""Synthetic training data to bootstrap the secret classifier until a team has enough reviewed findings.

Every credential here is fake: it is derived from a hash of its row id and grants no access.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    initcap,
    left,
    lit,
    lower,
    pmod,
    regexp_replace,
    repeat,
    replace,
    right,
    sha2,
    split,
    substring_index,
    unhex,
    upper,
    when,
)

from adoptgauge.llm.secret_features import DICTIONARY

# Context templates, where "{}" marks the position of the candidate value.
SECRET_TEMPLATES = (
    'token = "{}"',
    "password={}",
    "API_KEY={}",
    '"client_secret": "{}",',
    "Authorization: Bearer {}",
    "db_pass: '{}'",
    "postgres://app:{}@db.invalid/shop",
    "https://api.invalid/v1?access_token={}",
    "the password is {} until Monday",
    "your new key: {}",
    "login --password {} --quiet",
    "<secret>{}</secret>",
)
BENIGN_TEMPLATES = (
    "commit {}",
    "sha256: {}",
    'checksum = "{}"',
    '"integrity": "{}",',
    "request_id={}",
    "ETag: {}",
    "public_key = '{}'",
)
NEUTRAL_TEMPLATES = (
    "and then {} was",
    "{}",
    "see {} for more",
    'name = "{}"',
    "value: {}",
    "call('{}')",
)
PLACEHOLDER_TEMPLATES = (
    'token = "{}"  # dummy',
    "for example password={}",
    "fake_key: {}",
)
PATHS = (
    "",
    "",
    "web",
    "src/app.py",
    "deploy/.env",
    "config/prod.yaml",
    "notes.txt",
    "docs/setup.md",
    "tests/a.py",
)
SAMPLE_PATHS = (
    "tests/fixtures/login.py",
    "docs/quickstart.md",
    "examples/settings.env",
)
GENERATED_PATHS = ("package-lock.json", "go.sum", "static/app.min.js")

PRIVATE_KEY_TEMPLATE = "-----BEGIN PRIVATE KEY-----\n%s\n-----END PRIVATE KEY-----"

RANDOM_KINDS = ("hex", "alphanumeric", "base64")
ISSUED_KINDS = ("cloud_key", "prefixed", "web_token", "private_key")
PASSWORD_KINDS = ("password", "memorable_password", "spaced_password")
PROSE_KINDS = ("word", "long_word", "last_word", "sentence", "timestamp")
CODE_KINDS = (
    "snake_case",
    "camel_case",
    "constant",
    "file",
    "address",
    "lookup",
    "placeholder",
    "filler",
)

# Each case is (is_secret label, value kinds, context templates, file paths).
CASES = (
    (1, RANDOM_KINDS, SECRET_TEMPLATES, PATHS),
    (1, (*RANDOM_KINDS, "uuid"), SECRET_TEMPLATES, PATHS),
    (1, PASSWORD_KINDS, SECRET_TEMPLATES, PATHS),
    (1, ISSUED_KINDS, SECRET_TEMPLATES + NEUTRAL_TEMPLATES, PATHS),
    (0, (*RANDOM_KINDS, "uuid", "number"), BENIGN_TEMPLATES, PATHS + GENERATED_PATHS),
    (
        0,
        (*RANDOM_KINDS, "uuid", "number", *PASSWORD_KINDS),
        NEUTRAL_TEMPLATES,
        PATHS + GENERATED_PATHS,
    ),
    (0, PROSE_KINDS, SECRET_TEMPLATES, PATHS),
    (0, CODE_KINDS, SECRET_TEMPLATES, PATHS),
    (0, PROSE_KINDS + CODE_KINDS, NEUTRAL_TEMPLATES + BENIGN_TEMPLATES, PATHS),
    (0, (*RANDOM_KINDS, "password"), PLACEHOLDER_TEMPLATES, SAMPLE_PATHS),
)


def generate_synthetic_findings(
    spark: SparkSession, n_findings: int = 5_000, first: int = 0
) -> DataFrame:
    """Generate synthetic rows of `value`, `before`, `after`, `path` and `is_secret`.

    `first` is the starting row id; change it to generate different rows.
    """
    values_by_kind = _build_values_by_kind()
    case_index = (col("id") % len(CASES)).cast("int")
    labels, kinds, templates, paths = zip(*CASES, strict=True)
    cases_df = spark.range(first, first + n_findings, numPartitions=2).select(
        "id",
        lit(list(labels))[case_index].alias("is_secret"),
        *(
            array(
                *(_pseudorandom_choice(options, name) for options in options_by_case)
            )[case_index].alias(name)
            for name, options_by_case in (
                ("shape", kinds),
                ("place", templates),
                ("path", paths),
            )
        ),
    )
    return cases_df.select(
        coalesce(
            *(
                when(col("shape") == kind, value)
                for kind, value in values_by_kind.items()
            )
        ).alias("value"),
        substring_index("place", "{}", 1).alias("before"),
        substring_index("place", "{}", -1).alias("after"),
        "path",
        "is_secret",
    )


def _pseudorandom_int(upper_bound: int, salt: str) -> Column:
    return pmod(F.hash("id", lit(salt)), lit(upper_bound))


def _pseudorandom_choice(options: Sequence[str], salt: str) -> Column:
    return split(lit("\n".join(options)), "\n")[_pseudorandom_int(len(options), salt)]


def _build_values_by_kind() -> dict[str, Column]:
    hex_digest = sha2(col("id").cast("string"), 512)
    base64_digest = regexp_replace(base64(unhex(hex_digest)), r"[\s=]", "")
    alnum = regexp_replace(base64_digest, "[+/]", "")
    random_word = left(
        regexp_replace(alnum, r"\d", ""), 6 + _pseudorandom_int(20, "size")
    )
    length = 16 + _pseudorandom_int(49, "size")
    word1, word2, word3 = (
        _pseudorandom_choice(DICTIONARY, salt) for salt in ("one", "two", "three")
    )
    issuer_prefix = _pseudorandom_choice(
        ("ghp_", "glpat-", "xoxb-", "sk_live_", "AIza", "npm_", "hf_"), "issuer"
    )
    template = _pseudorandom_choice(
        (
            "<your_{}_here>",
            "${{}_SECRET}",
            "changeme",
            "example-{}-123",
            "{{{}_token}}",
        ),
        "template",
    )
    symbol, sep, year = (
        _pseudorandom_choice("!#@$%7", "sign"),
        _pseudorandom_choice(", ;=", "gap"),
        10 + _pseudorandom_int(9_990, "year"),
    )
    suffix = when(_pseudorandom_int(2, "order") == 0, concat(year, symbol)).otherwise(
        concat(symbol, year)
    )
    return {
        "hex": left(hex_digest, length),
        "alphanumeric": left(alnum, length),
        "base64": left(base64_digest, length),
        "uuid": regexp_replace(
            hex_digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
        ),
        "number": left(
            regexp_replace(hex_digest, "[a-f]", ""), 6 + _pseudorandom_int(16, "size")
        ),
        "password": concat(
            left(alnum, 6 + _pseudorandom_int(8, "size")),
            symbol,
            _pseudorandom_int(99, "year"),
        ),
        "memorable_password": concat(initcap(left(random_word, lit(7))), suffix),
        "spaced_password": concat(
            left(alnum, lit(5)), sep, right(alnum, length - 12), symbol
        ),
        "cloud_key": concat(lit("AKIA"), upper(left(alnum, lit(16)))),
        "prefixed": concat(issuer_prefix, left(alnum, length + 4)),
        "web_token": concat(lit("eyJ"), regexp_replace(alnum, "(.{24})", "$1.")),
        "private_key": format_string(PRIVATE_KEY_TEMPLATE, repeat(base64_digest, 8)),
        "word": concat(word1, word2),
        "long_word": initcap(random_word),
        "last_word": concat(lower(random_word), _pseudorandom_choice(".!?)", "sign")),
        "sentence": concat_ws(" ", initcap(word1), lower(random_word), word2),
        "snake_case": concat_ws("_", word1, word2, word3),
        "camel_case": concat(word1, initcap(word2), initcap(word3)),
        "constant": concat(
            _pseudorandom_choice(("", "$", "%"), "sign"),
            upper(concat_ws("_", word1, word2)),
        ),
        "address": format_string(
            "https://%s.invalid/v%d/%s", word1, _pseudorandom_int(20, "version"), word2
        ),
        "file": format_string(
            "%s/%s/%s-v%d", word1, word2, word3, _pseudorandom_int(20, "version")
        ),
        "lookup": format_string("%s.%s(%s)", word1, word2, word3),
        "placeholder": replace(template, lit("{}"), word1),
        "filler": concat(
            _pseudorandom_choice(("", "", "ghp_", "sk-"), "issuer"),
            repeat(_pseudorandom_choice("xX0*", "filler"), length),
        ),
        "timestamp": format_string(
            "20%02d-%02d-11T10:%02d:00Z",
            *(1 + _pseudorandom_int(12, part) for part in "ymd"),
        ),
    }
