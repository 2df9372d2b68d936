"""Invented texts and tables. Every word, insult, address and credential is made up for the tests."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

TEXTS_SCHEMA = "doc_id bigint, text string"
DOCUMENTS_SCHEMA = f"{TEXTS_SCHEMA}, lang string, source string, n_chars bigint"
SYLLABLES_BY_LANG = {
    "en": "th er on an re he in ed nd ha at en es of or nt ea ti".split(),
    "de": "sch ung ein ich keit ge ver ach zu auf ü ö ä ß pf tz".split(),
    "fr": "eau ou ai que ré è ment oi eux ç elle ier vi pa".split(),
    "es": "ción os as ll rr ñ ado ue ja ez mi bo ga í".split(),
}
TOXIC_WORDS = ("dimwit", "nincompoop", "blockhead", "scoundrel")


def generate_words(rng: random.Random, count: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES_BY_LANG[lang], k=rng.randint(2, 3)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, count: int, lang: str = "en") -> str:
    """Generate sentences totalling about ``count`` words, including stop words."""
    stop_words = "the of and to in is it that for with".split()
    sentences = []
    for _ in range(max(count // 10, 1)):
        words = generate_words(rng, 7, lang) + rng.sample(stop_words, 3)
        rng.shuffle(words)
        sentences.append(" ".join(words).capitalize() + ".")
    return " ".join(sentences)


def insert_words(rng: random.Random, text: str, new_words: Sequence[str]) -> str:
    words = text.split(" ")
    for word in new_words:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def table(
    spark: SparkSession, texts: Mapping[int, str | None] | Sequence[str | None]
) -> DataFrame:
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_df(spark, list(rows), TEXTS_SCHEMA)


def read_sample_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` keyed by the first column, as tuples or as scalars for a single column."""
    rows = df.select(df.columns[0], *columns).collect()
    return {row[0]: row[1:] if len(columns) > 1 else row[1] for row in rows}
