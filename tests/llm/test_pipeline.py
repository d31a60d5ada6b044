"""From documents to sequences, all steps, on made-up texts."""

import random

import pytest

import corpus_pipeline


@pytest.mark.parametrize("labels", [[None], ["x", "y", None]])
def test_only_copies_and_texts_without_letters_go(spark, tmp_path, labels):
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(30)) for _ in range(40)]
    rows = [(i, t, labels[i % len(labels)], "web") for i, t in enumerate([*texts, *texts[:5], None, "", "12 34"])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in got} == set(range(40))
    assert all(len(r.ids) == r.length for r in got)
