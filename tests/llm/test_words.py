import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm.frames import SLICE_BYTES, slice_text_batches
from feedloom.llm.words import split_words


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.text("ab \t\n\x0b\x00\x1f\xa0é", max_size=40).map(str.encode), max_size=5
    )
)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts):
    words = split_words(texts)
    tokens = [
        words.data[start:end].tobytes()
        for start, end in zip(words.starts, words.ends, strict=True)
    ]
    assert [
        tokens[words.bounds[n] : words.bounds[n + 1]] for n in range(len(texts))
    ] == [t.split() for t in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(tokens))
        == len(set(hashes))
        == len(set(zip(tokens, hashes, strict=True)))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = [b"a" * n + b"b" + b"a" * (299 - n) for n in range(300)]
    assert len(np.unique(split_words(variants).hashes())) == 300


def test_batch_slicing_preserves_all_rows():
    texts = ["a", None, "b" * 3 * SLICE_BYTES, "", "c" * SLICE_BYTES]
    batch = pa.record_batch({"text": texts})
    slices = list(slice_text_batches([batch, batch.slice(0, 0)]))
    assert len(slices) == 3
    assert [
        text for batch_slice in slices for text in batch_slice["text"].to_pylist()
    ] == texts
