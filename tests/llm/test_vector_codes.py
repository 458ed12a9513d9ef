"""Vector codes against k-means that measures every distance."""

import math

import numpy as np
import pytest

from bitext.llm import vector_codes


def plain(vectors, parts, entries, rounds):
    x = np.floor(np.array(vectors) * 4096).astype(int).reshape(len(vectors), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()

    def nearest():
        squares = ((x[:, :, None] - books) ** 2).sum(axis=3)
        return squares.argmin(axis=2), squares.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        code, _ = nearest()
        for p in range(parts):
            for k in range(books.shape[1]):
                if (code[:, p] == k).any():
                    books[p, k] = x[code[:, p] == k, p].sum(axis=0) // (code[:, p] == k).sum()
    return *nearest(), books


@pytest.mark.parametrize("entries,parts,spread", [(16, 8, 1.0), (5, 2, 0.001), (40, 4, 30.0)])
def test_codes_equal_plain_k_means(spark, entries, parts, spread):
    draw = np.random.default_rng(entries)
    centres = draw.normal(size=(12, 16))
    vectors = ((centres[draw.integers(0, 12, 700)] + 0.3 * draw.normal(size=(700, 16))) * spread).round(4)
    vectors[100:200] = vectors[0]  # copies, also among the first entries
    vectors[3] = vectors[1]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [None] + [0.0] * 15, "x"), (902, [math.inf] * 16, "x"), (903, [math.nan] * 16, "x"), (904, [1.0] * 8, "x"), (905, [], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, code string").repartition(4)
    codes, books = vector_codes.compress(table.withColumnRenamed("code", "row"), parts=parts, entries=entries)
    code, error, expected = plain(vectors, parts, entries, vector_codes.ROUNDS)
    assert (books == expected).all()
    assert {r["vec_id"]: (r["code"], r["error"], r["row"]) for r in codes.collect()} == {i: (code[i].tolist(), error[i], "x") for i in range(700)}


def test_few_rows_null_labels_and_empty_tables(spark, tmp_path):
    rows = [(1, [0.5] * 16, None), (2, [0.25] * 16, None), (2, [0.25] * 16, 3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    table.write.parquet(str(tmp_path / "some" / "embeddings.parquet"))
    found = vector_codes.compress_embeddings(spark, str(tmp_path / "some")).collect()
    assert sorted(tuple(r)[:4] for r in found) == [(1, "00" * 8, 0, 0), (2, "01" * 8, 0, 0), (2, "01" * 8, 0, 0)]
    table.limit(0).write.parquet(str(tmp_path / "none" / "embeddings.parquet"))
    assert vector_codes.compress_embeddings(spark, str(tmp_path / "none")).count() == 0


def test_components_too_large_to_measure_fail(spark):
    table = spark.createDataFrame([(1, [1e9] * 8)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="component beyond"):
        vector_codes.compress(table)
