"""Find and redact credentials, with all rules compiled into one automaton."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length

from spanledger.llm.automaton import SEPARATOR, compile_finder, compile_matcher
from spanledger.llm.blocks import block_udf
from spanledger.llm.columns import unique_column_name
from spanledger.llm.spans import code_point_offsets, replace_spans


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret. See :mod:`spanledger.llm.automaton` for pattern syntax.

    Attributes:
        kind: The name under which matches are reported.
        value: Pattern for the secret itself.
        context: Pattern for the required prefix, which is reported but not redacted.
        min_length: Minimum value length in bytes; shorter matches are dropped. Unlike a counted
            quantifier in the pattern, this adds no states to the automaton.
        min_entropy: Minimum Shannon entropy of the value, in bits per byte.
        terminator: Literal text that must follow the value but is excluded from the match.
    """

    kind: str
    value: str
    context: str = ""
    min_length: int = 1
    min_entropy: float = 0.0
    ignore_case: bool = False
    terminator: str = ""

    def patterns(self) -> tuple[str, str]:
        """Return the full match pattern and the context pattern."""
        flags = "(?i)" if self.ignore_case else ""
        full_pattern = f"({self.context})({self.value}){re.escape(self.terminator)}"
        return flags + full_pattern, flags + self.context

    def admits(self, value: bytes) -> bool:
        """Return whether the value meets the minimum length and entropy."""
        probabilities = (count / len(value) for count in Counter(value).values())
        entropy = -sum(p * math.log2(p) for p in probabilities)
        return len(value) >= self.min_length and entropy >= self.min_entropy


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        context=r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        value=r"[A-Za-z0-9+/_.=-]+",
        min_length=6,
        ignore_case=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of widely used tokens and keys.
FORMAT_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]+", min_length=40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9_-]+", min_length=20, min_entropy=3),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", min_length=39),
    SecretRule("stripe", r"[sr]k_(live|test)_[A-Za-z0-9]+", min_length=24),
    SecretRule(
        "jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", min_length=40
    ),
    SecretRule(
        "bearer", r"[A-Za-z0-9+/_.=-]+", "[Bb]earer +", min_length=20, min_entropy=3.5
    ),
    SecretRule(
        "url_password",
        r"[A-Za-z0-9%+_.=!$*~-]+",
        r"://[A-Za-z0-9_.-]+:",
        terminator="@",
    ),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]+(-----END [A-Z ]*PRIVATE KEY-----)?",
        min_length=64,
    ),
)


class SecretScanner:
    """Scans texts for secrets using a set of rules.

    A single backward pass over the bytes finds the match start positions for all rules, at a cost
    independent of the number of rules. Forward matching runs only from those positions. For each
    rule, matches are leftmost-longest and non-overlapping; a match dropped as too short still
    consumes the text it covers. Matches from different rules may overlap.

    Each row is scanned using only its text, without a shuffle, so other columns may be null and
    rows may be duplicated. Null or empty text has no secrets.
    """

    def __init__(self, rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES) -> None:
        self._rules = tuple(rules)
        full_patterns, context_patterns = zip(
            *(rule.patterns() for rule in self._rules)
        )
        self._finder = compile_finder(full_patterns)
        self._matcher = compile_matcher(full_patterns)
        self._context_matcher = compile_matcher(context_patterns)
        if self._matcher.accepts[0]:
            raise ValueError("a rule must not match the empty text")

    def scan(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``secrets``: each match's ``kind``, ``start``, ``value_start`` and ``end``.

        Offsets are zero-based and in code points, and ``end`` is exclusive. Matches are sorted by
        start offset, with ties broken by rule order.
        """
        return_type = "array<struct<kind: string, start: bigint, value_start: bigint, end: bigint>>"
        return docs.withColumn(
            "secrets", block_udf(self._list_secrets, return_type)(text_col)
        )

    def redact(
        self,
        docs: DataFrame,
        text_col: str = "text",
        mask: str = "<SECRET>",
        length_col: str | None = None,
    ) -> DataFrame:
        """Return all rows with each secret value replaced by ``mask``. Null text stays null.

        Args:
            length_col: Column to update with the new text length in redacted rows.
        """

        def redact_secrets(texts: list[bytes]) -> list[str | None]:
            value_spans = (
                [match[2:] for match in matches] for matches in self._matches(texts)
            )
            return [
                replace_spans(text, spans, mask.encode()) if spans else None
                for text, spans in zip(texts, value_spans)
            ]

        temp_col = unique_column_name(docs, "redacted")
        redacted = docs.withColumn(
            temp_col, block_udf(redact_secrets, "string")(text_col)
        )
        if length_col:
            redacted = redacted.withColumn(
                length_col, coalesce(length(temp_col), length_col)
            )
        return redacted.withColumn(text_col, coalesce(temp_col, text_col)).drop(
            temp_col
        )

    def _list_secrets(self, texts: list[bytes]) -> list[list[tuple]]:
        kinds = [rule.kind for rule in self._rules]
        results = []
        for text, matches in zip(texts, self._matches(texts)):
            offsets = code_point_offsets(
                text, (x for start, _, *rest in matches for x in (start, *rest))
            )
            results.append(
                [
                    (kinds[i], offsets[start], offsets[value_start], offsets[end])
                    for start, i, value_start, end in matches
                ]
            )
        return results

    def _matches(self, texts: list[bytes]) -> list[list[tuple[int, int, int, int]]]:
        """Return each text's matches as (start, rule index, value start, end), using byte offsets."""
        data = SEPARATOR.join(texts)
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        states = self._finder.run(data[::-1])
        reverse_offsets = np.flatnonzero((self._finder.accepts != 0)[states])[::-1]
        starts = len(data) - 1 - reverse_offsets
        rule_masks = self._finder.accepts[states[reverse_offsets]]
        matches_by_text: list[list[tuple]] = [[] for _ in texts]
        for rule_idx in range(len(self._rules)):
            for start, value_start, end in self._leftmost(
                data, starts[rule_masks >> rule_idx & 1 == 1], rule_idx
            ):
                text_idx = text_starts.searchsorted(start, "right") - 1
                offset = int(text_starts[text_idx])
                matches_by_text[text_idx].append(
                    (start - offset, rule_idx, value_start - offset, end - offset)
                )
        return [sorted(matches) for matches in matches_by_text]

    def _leftmost(
        self, data: bytes, starts: np.ndarray, rule_idx: int
    ) -> Iterator[tuple[int, ...]]:
        end = 0
        while (next_idx := starts.searchsorted(end)) < len(starts):
            start = int(starts[next_idx])
            end = self._matcher.longest_match(data, start, rule_idx) - len(
                self._rules[rule_idx].terminator
            )
            value_start = start + self._context_matcher.longest_match(
                data[start : end - 1], 0, rule_idx
            )
            if self._rules[rule_idx].admits(data[value_start:end]):
                yield start, value_start, end
