from pyspark.sql.functions import lit

import corpus_pipeline
from tallypoint.llm.frames import materialize
from tallypoint.storage.paths import HadoopPath
from tallypoint.storage.scratch import get_scratch_root
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    perturb_text,
    with_conflicting_columns,
    write_table,
)


def test_each_stage_removes_expected_content(spark, tmp_path):
    benchmark_text = generate_prose(30, "item")
    boilerplate = "Welcome to our pages, dear reader."
    clean_texts = [generate_prose(300, i) for i in range(20)]
    texts = clean_texts + [
        "$$$ ".join(generate_prose(200, "junk").split()),
        clean_texts[0],
        perturb_text(clean_texts[1], 3, 0),
        f"{generate_prose(200, 'leak')} {benchmark_text}",
        f"{boilerplate}\n{generate_prose(200, 'first')}",
        f"{boilerplate[:-1]}!\n{generate_prose(200, 'second')}",
    ]
    write_table(spark, tmp_path, "benchmark", [(0, benchmark_text)])
    docs = make_documents_df(spark, texts + EDGE_CASE_ROWS).withColumn(
        "n_chars", lit(0).cast("bigint")
    )
    docs = with_conflicting_columns(docs)
    expected_dtypes = docs.dtypes
    remaining_ids = {row.doc_id for row in docs.collect()}
    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        stage_input_df, docs = docs, materialize(stage(spark, docs, str(tmp_path)))
        dropped_by_stage.append(remaining_ids - {row.doc_id for row in docs.collect()})
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [
        {20, 1000, 1001, 1002, 1003, 1004, 1006},
        {21},
        {22},
        {23},
        set(),
    ]
    trimmed_doc = stage_input_df.filter("doc_id = 25").first()
    assert trimmed_doc.text == generate_prose(
        200, "second"
    ) and trimmed_doc.n_chars == len(trimmed_doc.text)
    assert stage_input_df.filter("doc_id = 1007").count() == 1


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_table(spark, tmp_path, "documents", [])
    write_table(spark, tmp_path, "benchmark", [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_run_adds_only_final_output_to_scratch_directory(spark, tmp_path):
    rows = [(i, generate_prose(100, i % 9), "en", None, None) for i in range(10)]
    write_table(spark, tmp_path, "documents", rows)
    write_table(spark, tmp_path, "benchmark", [(0, rows[3][1])])
    scratch = HadoopPath(spark, get_scratch_root(spark))
    names_before = set(scratch.names())
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert len(set(scratch.names()) - names_before) == 1 and names_before <= set(
        scratch.names()
    )
    assert sorted(row.doc_id for row in packed_df.collect()) == [0, 1, 2, 4, 5, 6, 7, 8]
