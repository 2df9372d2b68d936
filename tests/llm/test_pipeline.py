"""Test that each stage removes only the bad data injected for it. The credential is fake."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spanledger.llm.corpus import LANGUAGE_TARGETS
from spanledger.session import materialize_as_table
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    TOXIC_WORDS,
    collect_by_id,
    generate_text,
    insert_words,
)
from tests.support import write_rows


def test_pipeline_removes_bad_data_per_stage_and_meets_language_targets(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    langs = ["en", "en", "en", "en", "de", "fr", "es"] * 120
    texts = {doc_id: generate_text(rng, 150, lang) for doc_id, lang in enumerate(langs)}
    toxic_ids = set(range(700, 840))
    benchmark_text = generate_text(rng, 20)
    texts |= {
        doc_id: insert_words(rng, texts[doc_id], rng.sample(TOXIC_WORDS, 3))
        for doc_id in toxic_ids
    }
    texts |= {
        7: texts[0],
        14: texts[0].upper() + " more",
        21: f"{texts[21]} {benchmark_text}",
    }
    texts[28] += " password=made-up-for-the-test"
    documents = [
        (doc_id, text, langs[doc_id], "web", len(text))
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, 1, int(doc_id in toxic_ids)) for doc_id in texts if doc_id % 2]
    write_rows(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, documents)
    write_rows(
        tmp_path / "labels.parquet", "doc_id bigint, quality int, toxic int", labels
    )
    write_rows(
        tmp_path / "benchmark.parquet",
        "item_id bigint, text string",
        [(1, benchmark_text)],
    )

    stage_outputs = []

    def capture_stage_output(docs):
        stage_outputs.append(materialize_as_table(docs))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize_as_table", capture_stage_output)
    mixture_df = corpus_pipeline.run(spark, str(tmp_path))
    for stage_df, dropped_ids in zip(stage_outputs, (toxic_ids, {7, 14}, {21})):
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        assert collect_by_id(stage_df, "text") == texts
    texts[28] = texts[28].replace("made-up-for-the-test", "<SECRET>")
    assert collect_by_id(stage_outputs[3], "text", "n_chars") == {
        doc_id: (text, len(text)) for doc_id, text in texts.items()
    }
    assert collect_by_id(mixture_df, "text").items() <= texts.items()
    tokens_by_lang = collect_by_id(
        mixture_df.groupBy("lang").agg(F.sum("n_tokens").alias("tokens")), "tokens"
    )
    shares = {
        lang: count / sum(tokens_by_lang.values())
        for lang, count in tokens_by_lang.items()
    }
    assert shares == pytest.approx(LANGUAGE_TARGETS, abs=0.03)
