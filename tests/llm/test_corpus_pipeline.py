"""End-to-end pipeline tests on a corpus with one synthetic case per stage."""

import pyarrow as pa

import corpus_pipeline
from tests.helpers import collect_rows, table
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    with_extra_columns,
)
from vacantia.llm import bpe


def run_pipeline(spark, data_dir, docs, benchmark_rows):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, BENCHMARK_SCHEMA, benchmark_rows).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir))


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean = generate_text(200, 10)
    prefix = generate_text(80, 11)
    item = generate_text(30, 12)
    cases = [
        clean,
        clean,
        clean + " more",
        f"{prefix} {item}",
        item,
        "Write to ann@example.org",
    ]
    rows = EDGE_CASE_ROWS + [
        (i, text, "en", "a", 0) for i, text in enumerate(cases, 10)
    ]
    docs = with_extra_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "score", "class_id", "spans", "n_tokens"
    )
    result = run_pipeline(spark, tmp_path, docs, [(1, item)])

    expected = {
        doc_id: text for doc_id, text, *_ in EDGE_CASE_ROWS if doc_id in (4, 5, None)
    }
    expected |= {6: min(text for doc_id, text, *_ in EDGE_CASE_ROWS if doc_id == 6)}
    expected |= {10: clean, 13: f"{prefix} \n", 15: "Write to [EMAIL]"}
    assert result.columns == [*docs.columns, "token_ids"]
    assert (
        result.count() == len(expected)
        and dict(collect_rows(result, "doc_id", "text")) == expected
    )

    tokenizer = bpe.Tokenizer(bpe.read_ranks(bpe.DEFAULT_VOCABULARY))
    for text, n_chars, ids, n_tokens in collect_rows(
        result, "text", "n_chars", "token_ids", "n_tokens"
    ):
        assert (n_chars, n_tokens) == (len(text), len(ids))
        assert tokenizer.decode(pa.array([ids])).to_pylist() == [text]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run_pipeline(
        spark, tmp_path, table(spark, DOCUMENTS_SCHEMA, []), []
    ).isEmpty()


def test_unlabelled_corpus_keeps_documents_with_letters(spark):
    docs = make_documents(spark, [generate_text(60, 0), None, "12 ?"])
    assert collect_rows(
        corpus_pipeline.keep_identified_languages(spark, docs, ""), "doc_id"
    ) == [(0,)]
