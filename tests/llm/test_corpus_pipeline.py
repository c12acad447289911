"""The stages from documents to packed sequences. All texts, labels and credentials are made up for the test."""

import os

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, n_chars int, score string, redacted string, plain string, spans string"
EXTRA = ("a", "b", "c", "d")


def table(spark, texts):
    return spark.createDataFrame([(i, t, len(t or ""), *EXTRA) for i, t in enumerate(texts)], SCHEMA)


def by_id(docs):
    assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    rows = docs.collect()
    assert all(tuple(r)[3:] == EXTRA for r in rows)
    return {r.doc_id: (r.text, r.n_chars) for r in rows}


def words(kind, count):
    return " ".join(f"{kind}{i * 7919 % 1000}" for i in range(count))


def test_quality_stage_drops_bad_and_blank_documents(spark, tmp_path):
    texts = [f"Some plain words of number {i}.\nThey go on for a while, as lines do." if i % 2 else f"$$$ %%% {i} ### |||\n&&& *** $$$" for i in range(80)]
    spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = by_id(pipeline.keep_good(spark, table(spark, [*texts, None, " "]), str(tmp_path)))
    assert kept == {i: (texts[i], len(texts[i])) for i in range(1, 80, 2)}


def test_near_duplicates_leave_the_first(spark):
    docs = table(spark, [words("a", 40), words("b", 40), words("a", 40), None, ""])
    assert set(by_id(pipeline.keep_one_of_each_group(spark, docs.union(docs), ""))) == {0, 1, 3}


def test_passages_are_cut_once_and_emptied_documents_go(spark):
    shared = words("s", 70)
    docs = table(spark, [f"{words('a', 30)} {shared} {words('b', 30)}", f"{words('c', 30)} {shared} {words('d', 30)}", words("e", 60), words("e", 60), None])
    kept = by_id(pipeline.cut_repeated_passages(spark, docs, ""))
    assert sum(shared in text for text, _ in kept.values()) == 1 and len({2, 3} & set(kept)) == 1 and 4 not in kept
    assert all(size == len(text) for text, size in kept.values())


def test_secrets_are_replaced_beside_columns_of_any_name(spark):
    kept = by_id(pipeline.redact_secrets(spark, table(spark, ["my password=hunter2hunter2 here", None, "clean"]), ""))
    assert kept == {0: ("my [secret] here", 16), 1: (None, None), 2: ("clean", 5)}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_packing_places_every_document(spark):
    rows = pipeline.pack(spark, table(spark, [words("a", 40), None, "x"]), "").collect()
    assert {r.doc_id for r in rows} == {0, 1, 2} and len({r.sequence_id for r in rows}) == 1


def test_stages_keep_an_empty_table_empty(spark):
    docs = table(spark, ["x"]).where("false")
    for stage in (pipeline.keep_one_of_each_group, pipeline.cut_repeated_passages, pipeline.redact_secrets):
        assert by_id(stage(spark, docs, "")) == {}
