"""Every operator over odd, empty and repetitive tables that the tests make up."""

from __future__ import annotations

import pytest
from canopy.llm import (
    decontamination,
    near_duplicates,
    packing,
    quality,
)
WORDS = [f"word{k}" for k in range(300)]
#: Made-up texts: none, blank, one word, a very long one, copies, and odd characters.
TEXTS = [None, "", " \n\t ", "one", " ".join(WORDS * 200), " ".join(WORDS), " ".join(WORDS), " ".join(WORDS[:299]), "é 漢字 \x00   😀"]


def _write(spark, folder: str, rows: bool) -> str:
    texts = TEXTS if rows else []
    documents = [(k, t, None if k % 3 else "en", None if k % 2 else "web", 1, "x", 2.0) for k, t in enumerate(texts)]
    # columns that are named like those the operators add
    schema = "doc_id long, text string, lang string, source string, length int, component string, score double"
    spark.createDataFrame(documents, schema).coalesce(1).write.parquet(f"{folder}/documents.parquet")
    pages = [(k, None if k % 2 else f"http://example.com/{k} ü", t) for k, t in enumerate(texts)]
    spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1).write.parquet(f"{folder}/pages.parquet")
    spark.createDataFrame([(1, None), (2, "word7 word8")] if rows else [], "item_id long, text string").coalesce(1).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    labels = [(3, 1, 0), (4, None, None), (5, 0, 1)] if rows else []
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").coalesce(1).write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return _write(spark, str(tmp_path_factory.mktemp("odd")), rows=True)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return _write(spark, str(tmp_path_factory.mktemp("empty")), rows=False)


def test_items_and_pieces(spark, odd, empty):
    assert decontamination.contaminated_documents(spark, empty).count() == 0
    assert packing.packed_documents(spark, empty).count() == 0
    found = decontamination.contaminated_documents(spark, odd).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(4, 2), (5, 2), (6, 2), (7, 2)]
    pieces = packing.packed_documents(spark, odd).collect()
    assert {r["doc_id"] for r in pieces} == set(range(len(TEXTS)))
    assert max(r["offset"] + r["length"] for r in pieces) <= packing.SEQUENCE_LENGTH
