"""Text quality metrics, implemented as column expressions that require no shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from spanledger.llm.columns import WORD_PATTERN, let, split_words

REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and a in is it that for with "
    "der die das und ist nicht von zu mit den ein "
    "le la les de des et un une est que du "
    "el los las y en por con del se"
).split()


def text_metrics(text: Column) -> Column:
    """Return a struct of counts over the full text, all 0 if the text is null or empty.

    ``n_words`` counts tokens separated by ASCII whitespace, and ``word_chars`` their code points.
    ``n_lines`` counts lines containing a word, ``n_dup_lines`` those that duplicate an earlier
    line, and ``n_ended_lines`` those with terminal punctuation. ``n_repeat_words`` counts words
    covered by an eight-word window that occurs at least twice. ``n_stutters`` counts words equal
    to the previous word. ``n_stop_words`` counts the distinct ``STOP_WORDS`` present. The remaining
    fields are character counts.
    """
    text = coalesce(text, lit(""))

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_ended_lines": size(F.filter(lines, _ends_sentence)),
            "n_distinct_words": size(array_distinct(words)),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_stop_words": size(array_intersect(words, lit(STOP_WORDS))),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_exclamations": regexp_count(text, lit("!")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\p{M}\s]")),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        split_words(text),
        lambda words: let(lines, lambda lines: build_metrics(words, lines)),
    )


def _ends_sentence(line: Column) -> Column:
    return right(rtrim(line), lit(4)).rlike(r"""(?<![!?])[.!?。]["')”»]?\s*$""")


def _count_repeated_words(words: Column) -> Column:
    window_count = size(words) - (REPEAT_WINDOW - 1)
    windows = transform(
        sequence(lit(1), window_count),
        lambda start: concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)),
    )

    def compute_coverage(windows: Column) -> Column:
        indexed = transform(
            windows, lambda window, i: struct(window.alias("words"), i.alias("at"))
        )
        starts = let(sort_array(indexed), _repeated_starts)
        has_repeat = size(array_distinct(windows)) < size(windows)
        return when(has_repeat, let(starts, _count_covered_words)).otherwise(0)

    return when(window_count > 1, let(windows, compute_coverage)).otherwise(0)


def _repeated_starts(ordered: Column) -> Column:
    def has_duplicate(window: Column, i: Column) -> Column:
        prev_words, next_words = (
            get(ordered, i + offset)["words"] for offset in (-1, 1)
        )
        return (window["words"] == prev_words) | (window["words"] == next_words)

    return sort_array(F.filter(ordered, has_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
