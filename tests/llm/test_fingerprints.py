"""Test that MinHash fingerprints give unbiased Jaccard similarity estimates, even for very short texts."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from offblock.llm.fingerprints import MinHashFingerprinter
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    get_shingles,
)


def compute_similarities(
    spark, fingerprinter: MinHashFingerprinter, pairs: list[tuple]
) -> np.ndarray:
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    fingerprints_df = fingerprinter.add(
        fingerprinter.add(pairs_df, "one", "one"), "other", "other"
    )
    return np.array(
        fingerprints_df.select(
            fingerprinter.likeness(col("one"), col("other"))
        ).collect()
    ).ravel()


@pytest.mark.parametrize("bits", [1, 4, 8])
@pytest.mark.parametrize("length, shift", [(7, 1), (44, 20), (2004, 222)])
def test_similarity_estimate_is_unbiased(spark, bits, length, shift):
    rng = random.Random(length)
    texts = [generate_words(rng, length + shift) for _ in range(150)]
    pairs = [(" ".join(words[:length]), " ".join(words[shift:])) for words in texts]
    left, right = (get_shingles(text, 5) for text in pairs[0])
    estimates = compute_similarities(spark, MinHashFingerprinter(bits=bits), pairs)
    assert estimates.mean() == pytest.approx(
        len(left & right) / len(left | right), abs=0.015
    )
    assert estimates.std() < (0.07 if bits == 1 else 0.045)


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    pairs = [(f"first {n}", f"second {n}") for n in range(300)]
    assert compute_similarities(spark, MinHashFingerprinter(), pairs).max() < 0.1


def test_fingerprints_match_for_equal_texts_and_cover_full_text(spark):
    long_text = " ".join(generate_words(random.Random(1), 400_000))
    pairs = [*zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS), (None, " "), ("A  b", "a b")]
    pairs += [(long_text, long_text), (long_text, long_text[: len(long_text) // 2])]
    *equal_scores, truncated_score = compute_similarities(
        spark, MinHashFingerprinter(), pairs
    )
    assert equal_scores == [1] * len(equal_scores) and truncated_score == pytest.approx(
        0.5, abs=0.12
    )


def test_handles_null_ids_duplicate_rows_conflicting_columns_and_empty_input(spark):
    fingerprinter = MinHashFingerprinter()
    result = fingerprinter.add(
        corpora.with_conflicting_columns(
            create_documents_df(spark, [(None, "a b")] * 5)
        )
    )
    assert [
        len(row[0]) for row in result.select("fingerprint").distinct().collect()
    ] == [128]
    assert result.select(
        fingerprinter.likeness(col("fingerprint"), lit(None).cast("binary"))
    ).first() == (None,)
    corpora.assert_preserves_conflicting_columns(result, replaced=["fingerprint"])
    assert fingerprinter.add(create_documents_df(spark, [])).collect() == []
