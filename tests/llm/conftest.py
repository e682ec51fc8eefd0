"""Lets Python workers import the library from the folder under test, and makes small tables."""

from __future__ import annotations

import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, chunk string, keep_id string"


@pytest.fixture(scope="session", autouse=True)
def importable(spark):
    spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def documents(spark):
    """Makes documents from (doc_id, text) pairs, with two columns that clash with names used inside the operators."""
    def make(rows, sources=None):
        sources = sources or ["web"] * len(rows)
        return spark.createDataFrame([(i, t, "en", s, len(t or ""), "x", "y") for (i, t), s in zip(rows, sources, strict=True)], DOCUMENTS)

    return make
