"""Detect licenses with ordered signature rules. The whole scan is one projection, without a shuffle."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from adoptgauge.errors import InvalidSettingError
from adoptgauge.llm.arrays import Combine, let, match_spans, tokenize_words, prefix_scan
from adoptgauge.llm.corpus import text_or_empty
from adoptgauge.llm.license_rules import CONFIDENCE, RULES, Priority, Rule

RULE_TABLE_SCHEMA = "array<struct<number: int, label: string, priority: int, pattern: string, keywords: array<string>>>"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each document's full text for named or quoted licenses, and add these columns:

    - `detections`: every match in text order, with `start` (a 0-based index into `tokenize_words`), exclusive
      `end`, `label`, `priority`, the rule's `pattern`, and a `suppressed` flag;
    - `licenses`: the distinct, sorted labels of the unsuppressed detections;
    - `score`: the confidence of the highest-priority detection, or 0 if there is none;
    - `n_words`: the word count.

    A match is suppressed if one of higher priority overlaps it, or one of the same priority contains it. Ties on
    identical spans go to the earlier rule. Each row is scanned independently, so ids may be null or duplicated.
    A null or empty text has no words and no detections.
    """
    if not all(rule.keywords for rule in rules):
        raise InvalidSettingError("every license rule needs a keyword")

    def scan_words(words: Column) -> Column:
        detections = let(_match_rules(words, rules), _resolve_overlaps)
        return struct(
            size(words).cast("long").alias("n_words"), detections.alias("detections")
        )

    scanned_docs = docs.withColumn(
        "detections", let(tokenize_words(text_or_empty()), scan_words)
    )
    detections = col("detections.detections")
    unsuppressed = F.filter(detections, lambda detection: ~detection["suppressed"])
    confidence = lit([CONFIDENCE[priority] for priority in Priority])
    return scanned_docs.withColumns(
        {
            "n_words": col("detections.n_words"),
            "detections": detections,
            "licenses": sort_array(array_distinct(unsuppressed["label"])),
            "score": coalesce(
                get(confidence, array_max(unsuppressed["priority"])), lit(0.0)
            ),
        }
    )


def _match_rules(words: Column, rules: Sequence[Rule]) -> Column:
    """Return the matches of rules whose keywords are all present. Keywords are found in one pass over the words."""
    rule_records = [
        asdict(rule) | {"number": index} for index, rule in enumerate(rules)
    ]
    rule_table = from_json(lit(json.dumps(rule_records)), RULE_TABLE_SCHEMA)
    keywords = split(
        lit(" ".join(sorted({word for rule in rules for word in rule.keywords}))), " "
    )

    def apply_rule(text: Column, rule: Column) -> Column:
        whole_word_pattern = concat(lit(" (?:"), rule["pattern"], lit(")(?= )"))
        spans = let(
            array(
                split(text, whole_word_pattern),
                regexp_extract_all(text, whole_word_pattern, 0),
            ),
            lambda parts: match_spans(
                parts[0], parts[1], lambda part: regexp_count(part, lit(" "))
            ),
        )
        rule_fields = [
            rule[name].alias(name)
            for name in ("label", "priority", "pattern", "number")
        ]
        return transform(
            spans,
            lambda span: struct(
                span["start"].alias("start"), span["end"].alias("end"), *rule_fields
            ),
        )

    def apply_rules(candidate_rules: Column) -> Column:
        padded_text = concat(lit(" "), array_join(words, " "), lit(" "))
        matches = let(
            padded_text,
            lambda text: flatten(
                transform(candidate_rules, lambda rule: apply_rule(text, rule))
            ),
        )
        return when(size(candidate_rules) > 0, matches).otherwise(array())

    def select_candidate_rules(found_keywords: Column) -> Column:
        candidate_rules = F.filter(
            rule_table,
            lambda rule: forall(
                rule["keywords"], lambda word: array_contains(found_keywords, word)
            ),
        )
        return when(size(found_keywords) > 0, candidate_rules)

    return let(
        let(array_intersect(words, keywords), select_candidate_rules), apply_rules
    )


def _resolve_overlaps(matches: Column) -> Column:
    """Sort matches with enclosing spans first, then flag suppressed ones using a forward and a backward scan."""

    def sort_key(match: Column) -> Column:
        return array(match["start"], -match["end"], -match["priority"], match["number"])

    def scan_by_priority(
        sorted_matches: Column, boundary: str, combine: Combine
    ) -> Column:
        """Return, for each priority, the running min or max of `boundary` over matches of at least that priority."""
        boundaries = transform(
            sorted_matches,
            lambda m: array(
                *(when(m["priority"] >= int(p), m[boundary]) for p in Priority)
            ),
        )
        return prefix_scan(
            boundaries,
            lambda left, right: zip_with(left, right, lambda a, b: combine(a, b)),
        )

    def flag_suppressed(
        sorted_matches: Column, prefix_max_ends: Column, suffix_min_starts: Column
    ) -> Column:
        def flag_match(match: Column, i: Column) -> Column:
            ends = get(prefix_max_ends, i - 1)
            starts = get(suffix_min_starts, i + 1)
            priority = match["priority"]
            is_contained = get(ends, priority) >= match["end"]
            is_outranked = (get(ends, priority + 1) > match["start"]) | (
                get(starts, priority + 1) < match["end"]
            )
            output_fields = [
                match[name].alias(name)
                for name in ("start", "end", "label", "priority", "pattern")
            ]
            return struct(
                *output_fields,
                coalesce(is_contained | is_outranked, lit(False)).alias("suppressed"),
            )

        return transform(sorted_matches, flag_match)

    def scan_and_flag(sorted_matches: Column) -> Column:
        forward = scan_by_priority(sorted_matches, "end", greatest)
        backward = reverse(scan_by_priority(reverse(sorted_matches), "start", least))
        return let(
            array(forward, backward),
            lambda scans: flag_suppressed(sorted_matches, scans[0], scans[1]),
        )

    keyed_matches = transform(
        matches,
        lambda match: struct(sort_key(match).alias("rank"), match.alias("match")),
    )
    return let(sort_array(keyed_matches)["match"], scan_and_flag)
