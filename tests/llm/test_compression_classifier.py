import math
import zlib

import numpy as np
import pandas as pd
import pytest
import zstandard

from feedloom.llm.compression_classifier import fit_compression_classifier
from feedloom.llm.jobs import quality_scores
from tests.llm.support import documents, prose, with_conflicting_columns
from tests.support import collect_multiset, make_df


def junk(seed: int, length: int) -> str:
    # Synthetic corrupted text.
    return prose(seed, length).upper().replace(" ", "$$$ | ")


def make_labels_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, "doc_id BIGINT, quality INT"))


def test_classifies_held_out_documents_without_label_leakage(spark, samples, tmp_path):
    labels = pd.read_parquet(samples / "sf0.1" / "labels.parquet")
    result_df = quality_scores(spark, str(samples / "sf0.1"))
    scores = result_df.toPandas().merge(labels)
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.3)).all()

    held_out = scores[scores.held_out]
    good_scores, bad_scores = (
        held_out.score[held_out.quality == label].to_numpy() for label in (1, 0)
    )
    assert np.greater.outer(good_scores, bad_scores).mean() > 0.97
    assert (held_out.predicted == held_out.quality).mean() > 0.96
    assert held_out.score.mean() == pytest.approx(held_out.quality.mean(), abs=0.02)

    flipped_labels = labels.assign(
        quality=labels.quality.where(
            ~labels.doc_id.isin(held_out.doc_id), 1 - labels.quality
        )
    )
    flipped_labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(samples / "sf0.1" / "documents.parquet")
    assert collect_multiset(quality_scores(spark, str(tmp_path))) == collect_multiset(
        result_df
    )


def test_handles_edge_case_rows_and_scores_full_text(spark):
    training_rows = [
        *((n, (junk, prose)[n % 2](n, 150)) for n in range(80)),
        (1, prose(1, 150)),
        (90, None),
        (None, "x"),
    ]
    labels = [
        *((n, n % 2) for n in range(80)),
        (0, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 1),
        (90, 0),
        (999, 1),
    ]
    classifier = fit_compression_classifier(
        documents(spark, training_rows),
        make_labels_df(spark, labels),
        examples_per_class=30,
    )
    texts = [
        prose(500, 100),
        junk(501, 100),
        prose(502, 2000) + junk(503, 100_000),
        None,
        "",
        prose(500, 100),
    ]
    scores_df = classifier.score(
        documents(spark, [(None, text) for text in texts]).coalesce(1)
    )
    (
        good_score,
        bad_score,
        good_prefix_score,
        null_score,
        empty_score,
        duplicate_score,
    ) = (row.score for row in scores_df.collect())
    assert good_score == duplicate_score > 0.9
    assert max(bad_score, good_prefix_score) < 0.1
    assert 0 <= null_score == empty_score <= 1
    assert classifier.score(documents(spark, [])).collect() == []


def test_fit_and_score_match_reference_compression(spark):
    bad_text = junk(1, 3000)
    good_text = prose(2, 5000)
    df = documents(spark, enumerate([bad_text, good_text] * 2))
    classifier = fit_compression_classifier(
        df, make_labels_df(spark, [(n, n % 2) for n in range(4)])
    )

    def compute_bytes_saved(text: str) -> int:
        data, sizes = text.encode(), []
        chunk_count = math.ceil(len(data) / 256)
        for dictionary in map(
            zstandard.ZstdCompressionDict,
            (classifier.bad_dictionary, classifier.good_dictionary),
        ):
            compressor = zstandard.ZstdCompressor(
                level=1, dict_data=dictionary, write_dict_id=False
            )
            chunks = (
                data[len(data) * n // chunk_count : len(data) * (n + 1) // chunk_count]
                for n in range(chunk_count)
            )
            sizes.append(sum(len(compressor.compress(chunk)) for chunk in chunks))
        return sizes[0] - sizes[1]

    mean_saving = (
        compute_bytes_saved(bad_text) + compute_bytes_saved(good_text)
    ) / len((bad_text + good_text).encode())
    assert classifier.typical_saving == pytest.approx(mean_saving)
    text = prose(3, 900) + junk(4, 400)
    saving = (compute_bytes_saved(text) + 128 * mean_saving) / (
        len(text.encode()) + 128
    )
    score = 1 / (1 + math.exp(-classifier.slope * saving - classifier.intercept))
    assert tuple(
        classifier.score(documents(spark, [(1, text)])).first()
    ) == pytest.approx((1, saving, score))


@pytest.mark.parametrize(
    ("qualities", "share"), [([], 0.5), ([1, 1, 1], 0.8), ([0, 0, 1, 1], 0.5)]
)
def test_uninformative_labels_yield_smoothed_class_prior(spark, qualities, share):
    df = documents(spark, [(n, "") for n in range(4)])
    classifier = fit_compression_classifier(
        df, make_labels_df(spark, list(enumerate(qualities)))
    )
    assert classifier.score(
        documents(spark, [(1, "any text")])
    ).first().score == pytest.approx(share)
