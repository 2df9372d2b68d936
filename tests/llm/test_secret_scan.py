"""The automaton agrees with a backtracking matcher. All credentials are made up for the tests."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanledger.llm.automaton import compile_finder, compile_matcher
from spanledger.llm.secret_scan import BASE_RULES, SecretRule, SecretScanner
from tests.llm import brute_force
from tests.llm.made_up import collect_by_id, table

PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", r"\d", "."]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format,
        inner,
        st.sampled_from(["?", "*", "+", "{2}", "{0,2}", "{2,}"]),
    ),
    max_leaves=5,
)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(PATTERNS, min_size=1, max_size=3), st.text("ab1\n", max_size=7))
def test_dfa_agrees_with_backtracking_regex_engine(patterns, text):
    matcher = compile_matcher(patterns)
    finder = compile_finder(patterns)
    data = text.encode()
    start_masks = finder.accepts[finder.run(data[::-1])][::-1]
    for pattern_index, pattern in enumerate(patterns):
        for start in range(len(text)):
            ends = [
                end
                for end in range(start, len(text) + 1)
                if re.fullmatch(pattern, text[start:end])
            ]
            assert matcher.longest_match(data, start, pattern_index) == max(
                ends, default=start
            )
            assert start_masks[start] >> pattern_index & 1 == bool(ends)


def test_dfa_is_minimal():
    assert compile_matcher(["(a|b)*abb"]).state_count == 5
    assert (
        compile_matcher(["a(aa)*|(aa)+"]).state_count
        == compile_matcher(["a+"]).state_count
    )


@pytest.mark.parametrize(
    "pattern", ["^a", r"(a)\1", "a(?=b)", "(a", "a)", "a*?", r"\ba", "é", "a*"]
)
def test_rejects_unsupported_or_empty_matching_patterns(pattern):
    with pytest.raises(ValueError):
        SecretScanner([SecretRule("bad", pattern)])


def test_base_rules_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "secret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "é🚲",
    ]
    fragments += ["AKIA", "ABCDEFGH", "0123456789ab", "abc", "x", "token=", "-"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(2000)]
    texts += [
        None,
        "token=token = abcdefgh",
        "f" * 1_000_000,
        "token" + " " * 100_000 + "=abcdef",
    ]
    secrets_by_id = collect_by_id(
        SecretScanner(BASE_RULES).scan(table(spark, texts)), "secrets"
    )
    for doc_id, text in enumerate(texts):
        assert [
            (s.kind, s.start, s.end) for s in secrets_by_id[doc_id]
        ] == brute_force.find_base_secrets(text)


def test_redacts_known_formats_and_preserves_other_text(spark):
    fake_token = "Zq7Xw2Lk9Vm4Rt6Yp1Hs8Nj3Gu5KoWiTzQxMy"
    redactions = {
        f"é ghp_{fake_token} é": "é <SECRET> é",
        f"xoxb-{fake_token}, AIza{fake_token}, sk_test_{fake_token}": "<SECRET>, <SECRET>, <SECRET>",
        f"Bearer eyJ{fake_token}.eyJ{fake_token}.{fake_token}": "Bearer <SECRET>",
        f"-----BEGIN PRIVATE KEY-----\n{fake_token}\n-----END PRIVATE KEY-----!": "<SECRET>!",
        'token = "' + "0f" * 20 + '"': 'token = "<SECRET>"',
        "ftp://someone:made-up@example.org": "ftp://someone:<SECRET>@example.org",
    }
    clean_texts = [
        None,
        "",
        "a token: of thanks, the bearer zzzzzzzzzzzzzzzzzzzzzzzz, http://a.org:80/b",
    ]
    result = collect_by_id(
        SecretScanner().redact(table(spark, [*redactions, *clean_texts])), "text"
    )
    assert result == dict(enumerate([*redactions.values(), *clean_texts]))
