import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
)
from tripmart.llm import personal_data, queries


def test_each_stage_applies_its_transformation(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    stage_dfs = [queries.documents(spark, data_dir)]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], data_dir).write.parquet(str(tmp_path / name))
        stage_dfs.append(spark.read.parquet(str(tmp_path / name)))
    raw_df, filtered_df, deduplicated_df, masked_df, mixed_df, encoded_df = stage_dfs
    assert all(df.dtypes == raw_df.dtypes for df in stage_dfs[:-1])
    assert (
        raw_df.count()
        > filtered_df.count()
        > deduplicated_df.count()
        == masked_df.count()
        > mixed_df.count()
    )

    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    assert (
        labels_df.filter("quality = 1").join(filtered_df, "doc_id", "anti").count() <= 2
    )
    assert deduplicated_df.select("text").distinct().count() == deduplicated_df.count()
    has_personal_data = F.size(personal_data.detect(F.col("text"))) > 0
    assert masked_df.filter(
        has_personal_data | (F.length("text") != F.col("n_chars"))
    ).isEmpty()
    assert (
        deduplicated_df.subtract(masked_df).count()
        == deduplicated_df.filter(has_personal_data).count()
        > 0
    )
    assert encoded_df.filter("round_trips").count() == mixed_df.count()
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == sorted(
        encoded_df.collect()
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_handles_edge_case_rows_and_empty_input(spark, data_root, name, stage):
    data_dir = str(data_root / "sf0.001")
    docs = create_documents_df(spark, EDGE_CASE_ROWS, with_clashes=True).selectExpr(
        "*",
        "if(doc_id > 4, 'en', null) AS lang",
        "string(null) AS source",
        "bigint(null) AS n_chars",
    )
    result = stage(spark, docs, data_dir)
    rows = result.collect()
    assert 0 < len(rows) <= len(EDGE_CASE_ROWS)
    if stage is not corpus_pipeline.tokenise:
        assert result.dtypes == docs.dtypes
        assert_conflicting_columns_preserved(rows)
    assert stage(spark, docs.limit(0), data_dir).isEmpty()
