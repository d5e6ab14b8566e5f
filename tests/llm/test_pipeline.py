from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    replace_random_words,
    generate_text,
    table,
)


def write_input_tables(spark, input_dir, documents, labels, benchmark_texts):
    table(spark, documents, "doc_id long, text string, n_chars long").write.parquet(
        str(input_dir / "documents.parquet")
    )
    doc_ids, label_values = (
        pa.array(values, pa.int64()) for values in (labels.keys(), labels.values())
    )
    pq.write_table(
        pa.table({"doc_id": doc_ids, "toxic": label_values}),
        input_dir / "labels.parquet",
    )
    benchmark = {
        "item_id": pa.array(range(len(benchmark_texts)), pa.int64()),
        "text": pa.array(benchmark_texts, "str"),
    }
    pq.write_table(pa.table(benchmark), input_dir / "benchmark.parquet")
    return str(input_dir)


@pytest.mark.slow
def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path, plain_ids):
    clean_docs = {n: generate_text(n, 80) for n in range(200)}
    # "snarf" is a placeholder for a toxic word.
    toxic_docs = {n: f"{generate_text(n, 80)} snarf" for n in range(200, 260)}
    passage = generate_text(1000, 51)
    benchmark_text = generate_text(1001, 20)
    overlapping_docs = {
        300: clean_docs[0],
        301: replace_random_words(clean_docs[1], 0, 1),
        302: f"{generate_text(302, 80)}<{passage}>",
        303: f"{generate_text(303, 80)}[{passage}]",
        304: f"{generate_text(304, 80)} {benchmark_text}",
    }
    rows = [*(clean_docs | toxic_docs | overlapping_docs).items(), *EDGE_CASE_DOCUMENTS]
    labels = dict.fromkeys(range(150), 0) | dict.fromkeys(range(200, 250), 1)
    input_dir = write_input_tables(
        spark, tmp_path, [(n, text, 0) for n, text in rows], labels, [benchmark_text]
    )

    expected = clean_docs | {
        302: f"{generate_text(302, 80)}<>",
        303: f"{generate_text(303, 80)}[]",
    }
    packed_df = (
        corpus_pipeline.run(spark, input_dir).select("doc_id", "doc_tokens").distinct()
    )
    assert set(map(tuple, packed_df.collect())) == {
        (doc_id, len(plain_ids(text)) + 1)
        for doc_id, text in [*expected.items(), *EDGE_CASE_DOCUMENTS]
    }


def test_removes_repeated_passages_over_fifty_words_regardless_of_byte_length(spark):
    # The number and letter sequences are synthetic filler text.
    over_limit = " ".join(map(str, range(51)))
    at_limit = " ".join(map(str, range(50, 100)))
    unique_passage = " ".join(map(str, range(99, 40, -1)))
    long_passage = generate_text(0, 60)
    cases = [
        (f"zö {over_limit} one", "zö  one"),
        (f"two {over_limit} three <{long_passage}>", "two  three <>"),
        (f"[{long_passage}]", "[]"),
        (f"four {'a ' * 52}five", "four  five"),
        *(
            (text, text)
            for text in (f"b {at_limit} c", f"d {at_limit} e", unique_passage)
        ),
    ]
    rows = [
        *((n, text) for n, (text, _) in enumerate(cases)),
        (99, over_limit),
        *EDGE_CASE_DOCUMENTS,
    ]
    deduplicated_df = corpus_pipeline.deduplicate_passages(
        spark, table(spark, rows), ""
    )
    expected = [
        *((n, expected_text) for n, (_, expected_text) in enumerate(cases)),
        *EDGE_CASE_DOCUMENTS,
    ]
    assert collect_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        expected
    )


@pytest.mark.slow
def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [], {}, [])
    ).isEmpty()
