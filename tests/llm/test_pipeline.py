from collections import Counter

import pytest

import corpus_pipeline
from tenderlens.llm import pieces
from tenderlens.sources.scratch import materialize
from tests.llm.corpora import edge_case_rows, generate_text, read_table_rows

SCHEMA = "doc_id long, text string, source string, kept string, row_key string"


def test_each_stage_transforms_previous_stage_output(spark):
    original = generate_text(20, 3000)
    rows = [
        (1, original, "a"),
        (2, original + " ", "b"),
        (3, original + " more", "a"),
        (4, "buy now " * 50, "a"),
    ]
    rows += [(10 + i, generate_text(100 + i, 80), "abc"[i % 3]) for i in range(30)]
    rows += [(doc_id, text, None) for doc_id, text, _ in edge_case_rows()]
    docs, ids_by_stage = (
        spark.createDataFrame([(*row, "extra", None) for row in rows], SCHEMA),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        input_df, docs = docs, materialize(stage(spark, docs, "unused"))
        ids_by_stage.append(Counter(row.doc_id for row in docs.collect()))
        if stage is not corpus_pipeline.encode_pieces:
            assert docs.schema == input_df.schema and set(docs.collect()) <= set(
                input_df.collect()
            )
    clean_ids = Counter([*range(10, 40), None, 950, 950])
    assert ids_by_stage[:3] == [
        clean_ids + Counter(extra_ids) for extra_ids in ([1, 2, 3, 950], [2, 3], [2])
    ]
    assert ids_by_stage[3] == ids_by_stage[4] != ids_by_stage[2]


def test_pipeline_output_decodes_to_source_documents(spark, small_tables):
    texts = {doc_id: text for doc_id, text, _ in read_table_rows(small_tables)}
    decoded = pieces.decode(
        corpus_pipeline.run(spark, small_tables), pieces.load_model(spark)
    ).collect()
    assert len(decoded) > len(texts) / 2 and all(
        row.text == texts[row.doc_id] for row in decoded
    )
    assert max(Counter(row.text for row in decoded).values()) == 2


def test_failed_run_resumes_after_completed_stages(
    spark, small_tables, tmp_path, monkeypatch
):
    def failing_stage(spark, docs, tables_dir):
        return docs.filter(
            "assert_true(doc_id IS NULL, 'stopped for the test') IS NULL"
        )

    first_stage, *_, last_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, (last_stage[0], failing_stage)]
    )
    with pytest.raises(Exception, match="stopped for the test"):
        corpus_pipeline.run_and_save(spark, small_tables, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first_stage[0], failing_stage), last_stage]
    )
    filtered_df, encoded_df = corpus_pipeline.run_and_save(
        spark, small_tables, str(tmp_path)
    ).values()
    assert encoded_df.filter("lossless").count() == filtered_df.count() > 0


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input_returns_no_rows(spark, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), "unused").isEmpty()
