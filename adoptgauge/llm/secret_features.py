"""Candidate regex patterns and classifier features for secret scanning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    greatest,
    lit,
    regexp_count,
    regexp_replace,
    substring_index,
)

KEY_LABEL = r"[A-Z\d ]{0,24}PRIVATE KEY(?: BLOCK)?-----"
PASSWORD_NAME = "(?i:pass(?:word|wd|phrase)|pwd|secret)"
OPTIONAL_WHITESPACE = r"[ \t]{0,40}"
ASSIGNMENT = f"(?:[=:]|=>){OPTIONAL_WHITESPACE}"
# An unquoted value ends at a separator, the next URL query parameter, or a closing tag.
BARE_VALUE = r"(?:[^\s\"'`=,;&<]|&(?![\w-]++=)|<(?!/)){6,}+"
PADDING = r"(?:={1,2}+(?![\w\"'+/$<{]))?"

# Candidate patterns, with no maximum match length. They favour recall because the classifier filters false positives.
# Most start with a short lookbehind so that ordinary words skip the expensive one.
COMPLETE_PRIVATE_KEY = (
    f"-----BEGIN {KEY_LABEL}(?:[^-]++|-(?!----))*+-----END {KEY_LABEL}"
)
TRUNCATED_PRIVATE_KEY = rf"-----BEGIN {KEY_LABEL}(?:\s++[A-Za-z\d+/=]{{32,}}+)++"
URL_PASSWORD = r"(?<=:)(?=[^\s\"':/@]{4,}+@)(?<=://[^\s:/@]{0,256}:)[^@]++"
QUOTED_PASSWORD = "|".join(
    rf"(?<={quote})(?<={PASSWORD_NAME}[\"']?{OPTIONAL_WHITESPACE}:?{ASSIGNMENT}{quote})(?:[^{quote}\\\n]|\\.){{6,}}+(?={quote})"
    for quote in "\"'"
)
ASSIGNED_VALUE = rf"(?<![\w,.] )(?=\S)(?<={ASSIGNMENT}[\"'`]?)(?![/>]){BARE_VALUE}"
NAMED_PASSWORD = rf"(?<=[sd] |[>\"'])(?<={PASSWORD_NAME}(?: is [\"']?|>)|--password [\"']?){BARE_VALUE}"
LONG_TOKEN = r"(?<![_+/-])(?=[\w+/-]{16})(?=[A-Za-z]*+[\d_+/-]|[A-Z]*+[a-z]++[A-Z]|A[KS]IA)[\w+/-]++(?:\.[\w+/-]{6,}+)*+"
CANDIDATE_PATTERN = (
    f"(?<![A-Za-z0-9])(?:{COMPLETE_PRIVATE_KEY}|{TRUNCATED_PRIVATE_KEY}|{URL_PASSWORD}|{QUOTED_PASSWORD}"
    f"|(?:{ASSIGNED_VALUE}|{NAMED_PASSWORD}|{LONG_TOKEN}){PADDING})"
)

CHARS_BEFORE = 64
CHARS_AFTER = 32

# Credential prefixes documented by their issuers.
ISSUER_PREFIX = r"^(?:-----BEGIN|A[KS]IA|AIza|gh[opsur]_|github_pat_|glpat-|xox[abpr]-|[sr]k_live_|sk-|npm_|hf_|eyJ)"
SECRET_WORDS = "pass(?:word|wd|phrase|wort)?|pwd|secret|token|key|credentials?|auth|bearer|basic|contrase.a"
BENIGN_WORDS = "sha\\d*|md5|hash|checksum|digest|commit|revision|etag|uuid|guid|id|integrity|version|public.?key"
PLACEHOLDER_WORDS = (
    "example|sample|dummy|fake|placeholder|replace|your|todo|xxxx|change.?me|redacted"
)
SETTINGS_PATH = r"(?i)\.(?:env|ini|cfg|conf|properties|toml|ya?ml|tfvars|pem)$|config|settings|secret|credential"
SAMPLE_PATH = r"(?i)(?<![a-z])(?:tests?|examples?|samples?|fixtures?|mocks?|docs?|readme)(?![a-z])"
GENERATED_PATH = r"(?i)[.-]lock\b|\.(?:sum|svg|map|min\.js)$"

# Common words in identifiers, paths and placeholders.
DICTIONARY = """
access account action add address admin all and api app application array auth base bucket buffer build builder
cache call change check class client code com common config connection content context controller count create
customer data database date default delete dev doc domain dummy element end entry env environ error event example
exception factory fake false field file filter first for form format from function get global group handler header
here home host html http image import index info input insert instance interface internal item java json key last
length lib line link list load local log login main manager map max message method min mode model module name new
next node none not null number object one option order org out output package page param parse pass password path
placeholder port private process prod project property provider public query read record redacted replace report
request required resource response result root sample search secret server service session set setting share size
source spec src start state static status store stream string system table target temp test text the this time token
true type undefined update url user usr util valid value var version view web with word work write www your
""".split()


def candidate_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    """Build a numeric feature array from a candidate's value, context and file path. Nulls are treated as empty."""
    value, before, after, path = (
        coalesce(column, lit("")) for column in (value, before, after, path)
    )
    before, after = substring_index(before, "\n", -1), substring_index(after, "\n", 1)
    length = greatest(F.length(value), lit(1))

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    features = (
        length,
        # Character transitions: random strings switch character class often, while fillers repeat one character.
        match_ratio(
            r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|\d(?=\D)|[^A-Za-z\d](?=[A-Za-z\d])"
        ),
        match_ratio(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        match_ratio(r"(.)(?=\1)"),
        match_ratio(r"\d"),
        sum(
            value.rlike(char_class).cast("int")
            for char_class in ("[a-z]", "[A-Z]", r"\d", r"[^\w\s./-]")
        ),
        match_ratio(r"[-_./:(){}<>\[\]]"),
        1 - F.length(regexp_replace(value, f"(?i){dictionary_pattern}", "")) / length,
        value.rlike(ISSUER_PREFIX),
        value.rlike(f"(?i){PLACEHOLDER_WORDS}"),
        path.rlike(SETTINGS_PATH),
        path.rlike(SAMPLE_PATH),
        path.rlike(GENERATED_PATH),
        before.rlike(rf"(?i)(?:{SECRET_WORDS})(?: is)?\W*+$|://[^\s:/@]*:$"),
        before.rlike(rf"(?i)(?<![a-z])(?:{BENIGN_WORDS})\W*+$"),
        before.rlike(r"[=:][\s\"']*$"),
        concat_ws(" ", before, after).rlike(f"(?i)(?<![a-z@.])(?:{PLACEHOLDER_WORDS})"),
    )
    return array(*(feature.cast("double") for feature in features))
