"""Detect licenses by sentence matching (based on German, Manabe and Inoue, ASE 2010)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from spanledger.llm.columns import nested_literal, let, with_fields
from spanledger.llm.license_catalog import (
    DENIAL_PATTERN,
    LEGAL_STEMS,
    MENTION_PATTERN,
    RULES,
    SENTENCES,
    LICENSE_CATEGORIES,
    LicenseRule,
)

UNKNOWN_SENTENCE = "unknown"

_SENTENCE_END = r"""(?<!\bv)[.!?]["')]?\s|\n[^\p{L}\p{N}\n]*+\n"""
_NORMALIZATION_RULES = (
    ("©", " copyright "),
    ("licenc", "licens"),
    (r"(?<=\d)\+", " or later "),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\p{N}.]+", " "),
    (r"(?:\b(?:version|ver|v) ?|(?<=gpl)v?)(?=\d)", " v "),
    (r"(?<=\d)\.0\b", ""),
    ("  +", " "),
)


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCES,
    rules: Sequence[LicenseRule] = RULES,
    legal_stems: Sequence[str] = LEGAL_STEMS,
    text_col: str = "text",
) -> DataFrame:
    """Detect the licenses granted in each document's full text, without a shuffle.

    Each sentence, which may span lines or be inside a comment, is normalized and mapped to the ids
    of the ``sentence_patterns`` it matches. The ``rules`` are then applied in order to that
    sequence. Bare mentions and negated grants do not count as grants, and "all rights reserved"
    applies only when no license is granted.

    Adds ``license_sentences`` (sentence ids in text order), ``licenses`` (in rule order) and
    ``license_terms``. The last is the most restrictive match in ``LICENSE_CATEGORIES``, ``unknown``
    if the text mentions a license but no rule matches, and otherwise ``none``, including for null
    or empty text. Results depend only on the text, so duplicate rows and nulls in other columns
    are allowed.
    """

    def has_legal_stem(text: Column) -> Column:
        return reduce(or_, (text.contains(stem) for stem in legal_stems))

    def classify_sentences(text: Column) -> Column:
        candidates = F.filter(split(text, _SENTENCE_END), has_legal_stem)
        matches = transform(
            transform(candidates, _normalize_sentence),
            lambda sentence: _classify_sentence(sentence, sentence_patterns),
        )
        return when(has_legal_stem(text), flatten(matches)).otherwise(array())

    def build_result(sentence_ids: Column, matched_rules: Column) -> Column:
        strictest = get(
            lit(list(LICENSE_CATEGORIES)), array_max(matched_rules["strictness"])
        )
        is_unknown = size(array_remove(sentence_ids, "copyright")) > 0
        category = coalesce(strictest, when(is_unknown, "unknown").otherwise("none"))
        return struct(
            sentence_ids.alias("license_sentences"),
            array_distinct(matched_rules["license"]).alias("licenses"),
            category.alias("license_terms"),
        )

    def detect_licenses(sentence_ids: Column) -> Column:
        return let(
            _match_rules(sentence_ids, rules),
            lambda matched_rules: build_result(sentence_ids, matched_rules),
        )

    return with_fields(
        docs, let(let(lower(text_col), classify_sentences), detect_licenses)
    )


def _normalize_sentence(sentence: Column) -> Column:
    for pattern, replacement in _NORMALIZATION_RULES:
        sentence = regexp_replace(sentence, pattern, replacement)
    return trim(sentence)


def _classify_sentence(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    matches = array(
        *(
            when(sentence.rlike(pattern), name)
            for name, pattern in sentence_patterns.items()
        )
    )
    return let(
        F.filter(matches, lambda name: name.isNotNull()),
        lambda names: when(sentence.rlike(DENIAL_PATTERN), array(lit("denial")))
        .when(
            (size(names) == 0) & sentence.rlike(MENTION_PATTERN),
            array(lit(UNKNOWN_SENTENCE)),
        )
        .otherwise(names),
    )


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    rules_schema = "array<struct<license: string, strictness: int, sequence: string>>"
    rule_records = [
        {
            "license": rule.license,
            "strictness": LICENSE_CATEGORIES.index(rule.terms),
            "sequence": "".join(f"<{name}>" for name in rule.sentences),
        }
        for rule in rules
    ]

    def build_state(remaining: Column, matched: Column) -> Column:
        return struct(remaining.alias("rest"), matched.alias("matched"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining, matched = acc["rest"], acc["matched"]
        is_overridden = (rule["strictness"] == LICENSE_CATEGORIES.index("reserved")) & (
            size(matched) > 0
        )
        next_state = build_state(
            replace(remaining, rule["sequence"], lit("|")), concat(matched, array(rule))
        )
        return when(
            remaining.contains(rule["sequence"]) & ~is_overridden, next_state
        ).otherwise(acc)

    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    initial_state = build_state(sequence, nested_literal([], rules_schema))
    return aggregate(
        nested_literal(rule_records, rules_schema), initial_state, apply_rule
    )["matched"]
