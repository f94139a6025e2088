"""Filters that drop documents must not lose others that share an id, have none, or bring columns of their own; made-up rows."""

import pytest

from marketflow.llm import decontamination, near_duplicates

PASSAGE = "ten plain words that only the benchmark item has here today"
COPY = "this text stands in the table more than once and each copy but one has to go"


@pytest.mark.parametrize("kind", ["long", "string"])
def test_only_copies_go(spark, kind):
    rows = [(1, COPY), (1, COPY), (2, COPY), (1, "a text of its own under an id that a copy has too"), (None, COPY.upper()),
            (None, "no id but unique words in this text"), (None, "no id again and other words in that text"), (None, None), (7, ""), (8, None)]
    docs = spark.createDataFrame([(i if kind == "long" or i is None else str(i), t, 0, 0, 0) for i, t in rows],
                                 f"doc_id {kind}, text string, extra_id int, version int, id int")
    kept = near_duplicates.keep_one_each(docs)
    assert kept.columns == docs.columns
    got = sorted((str(r.doc_id), r.text or "") for r in kept.collect())
    assert got == sorted([("1", COPY), ("1", rows[3][1]), ("None", rows[5][1]), ("None", rows[6][1]), ("7", "")])
    assert near_duplicates.keep_one_each(docs.limit(0)).count() == 0


def test_only_contaminated_texts_go(spark):
    rows = [(None, PASSAGE), (None, "clean words"), (None, None), (1, "x " + PASSAGE), (1, "other clean words"), (1, "other clean words")]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id long, text string, bad_id int, version int")
    items = spark.createDataFrame([("a", PASSAGE)], "item_id string, text string")
    clean = decontamination.drop_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert sorted((str(r.doc_id), str(r.text)) for r in clean.collect()) == sorted(
        [("None", "clean words"), ("None", "None"), ("1", "other clean words"), ("1", "other clean words")])
