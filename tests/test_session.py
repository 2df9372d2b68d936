"""Tests for temporarily overriding Spark session settings."""

from contextlib import ExitStack
from itertools import permutations

import pytest

from spanledger.session import settings

NAME = "spark.spanledger.example"


@pytest.mark.parametrize("original", [None, "original"])
def test_overlapping_contexts_restore_setting_in_any_exit_order(spark, original):
    session = spark.newSession()
    if original is not None:
        session.conf.set(NAME, original)
    for exit_order in permutations("abc"):
        contexts = {value: ExitStack() for value in "abc"}
        for value, context in contexts.items():
            context.enter_context(settings(session, {NAME: value}))
        for value in exit_order:
            contexts.pop(value).close()
            assert session.conf.get(NAME, None) == max(contexts, default=original)
