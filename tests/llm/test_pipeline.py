from collections import Counter

import pytest

import corpus_pipeline
from kerbside.sources.scratch import materialize
from tests.llm import samples
from tests.llm.samples import make_document, make_df, generate_text

# Dummy credential, for testing only.
SECRET = "password: not-a-real-one"


def corrupt_text(text: str) -> str:
    """Corrupt the text to simulate a low-quality document."""
    return text.upper().replace(" ", "### ")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a corpus of labelled clean and corrupted text, with duplicates and a secret injected."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {
        n: generate_text(n, 150) if n % 4 else corrupt_text(generate_text(n, 150))
        for n in range(100, 220)
    }
    texts |= {
        300: texts[101],
        301: texts[102] + " extra",
        302: f"{generate_text(302, 150)} {SECRET}",
    }
    docs_df = make_df(
        spark, [make_document(n, text, f"s{n % 3}") for n, text in texts.items()]
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    labels_df = spark.range(100, 190).selectExpr(
        "id AS doc_id", "int(id % 4 > 0) AS quality"
    )
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return folder


def collect_stage_results(spark, docs_df, folder: str) -> list[list]:
    results, input_dtypes = [], docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes, f"the input of {name}"
        docs_df = materialize(stage(spark, docs_df, folder))
        results.append(docs_df.collect())
    return results


def test_each_stage_consumes_previous_stage_output(spark, corpus):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    filtered, deduplicated, redacted, mixed, packed = collect_stage_results(
        spark, docs_df, corpus
    )
    clean_ids = [n for n in range(100, 220) if n % 4]
    assert sorted(row.doc_id for row in filtered) == [*clean_ids, 300, 301, 302]
    assert sorted(row.doc_id for row in deduplicated) == [*clean_ids, 302]
    redacted_doc = make_document(
        302, f"{generate_text(302, 150)} password: [SECRET]", "s2"
    )
    assert set(redacted) - set(deduplicated) == {redacted_doc} and len(redacted) == len(
        deduplicated
    )
    assert set(mixed) <= set(redacted) and len(mixed) == pytest.approx(
        1.5 * len(redacted), abs=3
    )
    assert Counter(row.doc_id for row in packed) == Counter(row.doc_id for row in mixed)
    pipeline_output = corpus_pipeline.run(spark, corpus).collect()
    assert Counter(row[:5] for row in pipeline_output) == Counter(
        row[:5] for row in packed
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_empty_input(spark, corpus, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = make_df(spark, samples.make_edge_case_documents())
    result = stage(spark, samples.add_colliding_columns(docs_df), corpus).collect()
    assert 5 in {row.doc_id for row in result}
    if stage is not corpus_pipeline.pack_sequences:
        samples.assert_colliding_columns_preserved(result)
    assert stage(spark, docs_df.limit(0), corpus).isEmpty()
