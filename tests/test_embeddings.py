"""Dot products over a vector table."""

import pytest

from tessera.plans import embeddings as em
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, folder):
    import duckdb

    base = request.getfixturevalue(folder)
    duckdb.execute(f"CREATE OR REPLACE VIEW embeddings AS SELECT * FROM read_parquet('{base}/embeddings.parquet')")
    assert_same_rows(em.embedding_dot_scores(spark, base), duckdb.execute(em.EMBEDDING_DOT_SCORES_SQL).fetchall(), rel=1e-9)


def test_unusable_vectors_have_no_score(spark):
    rows = [(1, None), (2, []), (3, [1.0, float("nan")]), (4, [1.0, 2.0]), (5, [3.0, 4.0]), (6, [1.0]), (7, [None, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert {r[0]: r[1] for r in em.dot_scores(vectors).collect()} == {1: None, 2: None, 3: None, 4: 5.0, 5: 11.0, 6: None, 7: None}
    assert {r[1] for r in em.dot_scores(vectors, query_id=5).collect()} == {None, 11.0, 25.0}
    assert [r[1] for r in em.dot_scores(vectors.where("vec_id < 4")).collect()] == [None] * 3
