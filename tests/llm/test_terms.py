import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from foldspar.llm.terms import CHUNK_BYTES, chunk_slices, split_terms
from tests.llm.corpus import terms_of


@given(
    st.lists(st.none() | st.text() | st.text("aZ9_`@[{ \x00\x7f\x80é")),
    st.integers(0, 3),
)
def test_split_terms_matches_reference_regex(texts, offset):
    actual = split_terms(pa.array(texts, pa.string())[offset:])
    expected = list(map(terms_of, texts[offset:]))
    assert actual.values.to_pylist() == sum(
        expected, []
    ) and actual.counts.tolist() == list(map(len, expected))


def test_chunks_keep_all_texts_intact_and_have_bounded_size():
    texts = pa.array([None, "a" * 3 * CHUNK_BYTES, "", *["b" * (CHUNK_BYTES // 3)] * 7])
    chunks = [texts[chunk_slice].to_pylist() for chunk_slice in chunk_slices(texts)]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(
        sum(len(text or "") for text in chunk[1:]) <= CHUNK_BYTES for chunk in chunks
    )
