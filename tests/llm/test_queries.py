"""Tests that corpus queries match their reference SQL and that scan queries run entirely in the JVM."""

import duckdb
import numpy as np
import pytest

from changeflow.llm import queries
from changeflow.llm.sql import expected_sql
from tests.support import add_file, assert_rows_equal, data_dir

QUERIES_WITH_EXPECTED_SQL = [
    queries.nearest_embeddings,
    queries.duplicate_embeddings,
    queries.archive_round_trip,
]


@pytest.fixture(scope="module", params=["given", "odd"])
def folder(request, spark, tmp_path_factory):
    if request.param == "given":
        return data_dir("sf0.01"), ""
    path = tmp_path_factory.mktemp("odd")
    rng = np.random.default_rng(1)
    vectors = (
        (
            rng.normal(size=(12, 8))[rng.integers(0, 12, 150)]
            + rng.normal(size=(150, 8)) / 20
        )
        .round(1)
        .tolist()
    )
    vectors += [None, [0.0] * 8, [None] * 8, [float("nan")] * 8, [float("inf")] * 8] * 4
    embeddings = [(i, vector, [0, 1, None][i % 3]) for i, vector in enumerate(vectors)]
    add_file(
        path / "embeddings.parquet",
        embeddings,
        "vec_id bigint, embedding array<float>, label int",
    )
    pages = [(40 - i, None, [None, "", "é", f"<p>{i}</p>"][i % 4]) for i in range(40)]
    add_file(path / "pages.parquet", pages, "page_id bigint, url string, html string")
    return str(path), "/*.parquet"


@pytest.mark.parametrize("query", QUERIES_WITH_EXPECTED_SQL)
def test_query_matches_reference_sql(spark, folder, query):
    path, glob_suffix = folder
    with duckdb.connect() as conn:
        for name in ("embeddings", "pages"):
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{path}/{name}.parquet{glob_suffix}'"
            )
        expected = conn.sql(expected_sql(query.__name__))
        result_df = query(spark, path)
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())


@pytest.mark.parametrize("query", [queries.secret_spans, queries.document_licenses])
def test_scan_reads_documents_once_without_python_operators(spark, query):
    plan = (
        query(spark, data_dir("sf0.001"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("ReadSchema: struct<doc_id:bigint,text:string>") == 1
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
