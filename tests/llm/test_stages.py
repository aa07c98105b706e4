from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException

from ledgerspark.llm.stages import run_stages
from tests.llm.corpus import create_documents_df
from tests.support import assert_rows_equal


def mock_filter_stage(condition):
    return Mock(side_effect=lambda spark, docs, data_dir: docs.filter(condition))


@pytest.fixture
def data_dir(spark, tmp_path):
    create_documents_df(spark, "abcdef").write.parquet(
        f"{tmp_path}/data/documents.parquet"
    )
    return f"{tmp_path}/data"


def test_interrupted_run_resumes_from_failed_stage(spark, data_dir, tmp_path):
    first_stage = ("even", mock_filter_stage("doc_id % 2 = 0"))
    work_dir = f"{tmp_path}/work"
    failing_stage = mock_filter_stage(
        "if(doc_id = 4, raise_error('stopped on purpose'), true)"
    )
    with pytest.raises(SparkRuntimeException, match="stopped on purpose"):
        run_stages(spark, [first_stage, ("late", failing_stage)], data_dir, work_dir)

    stages = [first_stage, ("late", mock_filter_stage("doc_id > 0"))]
    results = run_stages(spark, stages, data_dir, work_dir)

    assert [(result.stage, result.rows) for result in results] == [
        ("even", 3),
        ("late", 2),
    ]
    assert_rows_equal(spark.read.parquet(results[-1].location), [(2, "c"), (4, "e")])
    assert run_stages(spark, stages, data_dir, work_dir) == results
    assert [stage.call_count for _, stage in stages] == [1, 1]


def test_rejects_work_dir_from_different_run(spark, data_dir, tmp_path):
    stages = [("none", mock_filter_stage("false")), ("all", mock_filter_stage("true"))]
    work_dir = f"{tmp_path}/work"
    assert [
        result.rows for result in run_stages(spark, stages, data_dir, work_dir)
    ] == [0, 0]
    for other_stages, other_dir in (
        (stages[::-1], data_dir),
        (stages, f"{tmp_path}/other"),
    ):
        with pytest.raises(ValueError, match="whose stage 1 is none"):
            run_stages(spark, other_stages, other_dir, work_dir)
