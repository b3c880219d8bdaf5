"""Test the pipeline on a small synthetic corpus with injected test cases."""

import pytest

import corpus_pipeline
from tests.builders import values
from tests.llm.corpus import generate_prose, table, with_conflicting_columns
from tests.llm.test_bpe import WORDS, expected_ids
from tests.llm.test_decontamination import ITEM_SCHEMA
from tests.llm.test_quality import LABEL_SCHEMA, generate_low_quality_text

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PASSAGE = generate_prose(999, 25)
CLEAN_TEXTS = {n: generate_prose(n, 60 + 4 * n) for n in range(200)}
INJECTED_TEXTS = {
    **{n: generate_low_quality_text(n) for n in range(200, 300)},
    300: CLEAN_TEXTS[150],
    301: CLEAN_TEXTS[199] + " more",
    302: f"{generate_prose(302, 150)} {PASSAGE}",
    303: f"{generate_prose(303, 300)} ann@example.org",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("corpus")
    rows = [
        (n, text, "en", "web", len(text))
        for n, text in (CLEAN_TEXTS | INJECTED_TEXTS).items()
    ]
    labels = [(n, int(n < 200)) for n in range(0, 300) if n % 4]
    with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA)).write.parquet(
        f"{root}/documents.parquet"
    )
    table(spark, labels, LABEL_SCHEMA).write.parquet(f"{root}/labels.parquet")
    table(spark, [(0, PASSAGE)], ITEM_SCHEMA).write.parquet(f"{root}/benchmark.parquet")
    return str(root)


def test_applies_all_stages_and_retains_clean_documents(spark, folder):
    tokens = {
        row.doc_id: row.token_ids
        for row in corpus_pipeline.run(spark, folder).collect()
    }
    expected_texts = CLEAN_TEXTS | {
        303: INJECTED_TEXTS[303].replace("ann@example.org", "[EMAIL]")
    }
    assert tokens == {
        n: expected_ids(WORDS, text) for n, text in expected_texts.items()
    }


@pytest.mark.parametrize("number, rows_left", list(enumerate([6, 3, 5, 6, 6])))
def test_each_stage_handles_edge_case_rows_and_empty_tables(
    spark, folder, number, rows_left
):
    _, stage = corpus_pipeline.STAGES[number]
    rows = [(None,) * 5, (900, "", None, None, 0), (901, None, "en", "web", None)]
    rows += [(902, "mail ann@example.org", None, None, None)] * 2 + [
        (None, PASSAGE, "en", "web", 1)
    ]
    result_df = stage(
        spark, with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA)), folder
    )
    assert len(result_df.collect()) == rows_left
    assert stage(spark, table(spark, [], DOCUMENT_SCHEMA), folder).collect() == []
    if stage is not corpus_pipeline.tokenize:
        assert result_df.dtypes == table(spark, [], DOCUMENT_SCHEMA).dtypes


def test_each_stage_processes_long_texts_without_truncation(spark, folder):
    long_text = generate_prose(5, 150_000)
    suffixes = ["", " more", f" {PASSAGE}", " ann@example.org"]
    texts = [long_text + suffix for suffix in suffixes] + [
        generate_prose(5, 200) + generate_low_quality_text(0) * 2000
    ]
    docs_df = table(
        spark,
        [(1000 + n, text, "en", "web", 0) for n, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
    corpus_df = spark.read.parquet(f"{folder}/documents.parquet").select(
        docs_df.columns
    )

    def get_retained_indices(df) -> list[int]:
        return [doc_id - 1000 for doc_id in values(df, "doc_id") if doc_id >= 1000]

    assert get_retained_indices(
        corpus_pipeline.keep_good(spark, corpus_df.union(docs_df), folder)
    ) == [0, 1, 2, 3]
    assert get_retained_indices(
        corpus_pipeline.keep_originals(spark, docs_df, folder)
    ) == [0, 4]
    assert get_retained_indices(
        corpus_pipeline.keep_uncontaminated(spark, docs_df, folder)
    ) == [0, 1, 3, 4]
    redacted_df = corpus_pipeline.redact(spark, docs_df.filter("doc_id = 1003"), folder)
    (row,) = corpus_pipeline.tokenize(spark, redacted_df, folder).collect()
    assert row.token_ids == expected_ids(WORDS, f"{long_text} [EMAIL]")


def test_redaction_updates_n_chars_only_for_changed_rows(spark, folder):
    rows = [
        (1, "mail ann@example.org", "en", "web", 20),
        (2, "plain", "en", "web", None),
    ]
    redacted_df = corpus_pipeline.redact(
        spark, table(spark, rows, DOCUMENT_SCHEMA), folder
    )
    assert sorted(redacted_df.collect()) == [
        (1, "mail [EMAIL]", "en", "web", 12),
        rows[1],
    ]
