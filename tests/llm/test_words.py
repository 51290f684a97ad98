import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from docketry.llm.words import hashed_words
from tests.llm.corpora import split_words

TEXT_FRAGMENTS = [
    "a",
    "A",
    "\0",
    "é",
    "É",
    " ",
    "\t",
    "\r",
    "\x0e",
    "\x08",
    "\xa0",
    "abcdefg",
    "a" * 8,
    "a" * 31,
]


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)))
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hashed_words(pa.array(["before", *texts], pa.string())[1:])
    assert (offsets[1:] - offsets[:-1]).tolist() == [
        len(split_words(text)) for text in texts
    ]
    words = [word for text in texts for word in split_words(text)]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )
