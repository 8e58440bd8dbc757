import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm.tasks import text_batch_slices
from matchlake.llm.words import alphabet, split_alphabet_words, split_words
from tests.llm.texts import tokenize_words


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAb\x00é \n ", max_size=40), min_size=1, max_size=6))
def test_hashes_match_if_and_only_if_words_match(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    expected = [tokenize_words(text) for text in texts]
    assert words.per_text().tolist() == list(map(len, expected))
    flat_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    words = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(set(split_words(pa.array(words)).hashes())) == 100


def test_alphabet_words_ignore_case_punctuation_and_unicode_composition():
    words = split_alphabet_words(
        pa.array(["École, «Straße»!", "école 12 straße"]), alphabet("LM")
    )
    assert words.per_text().tolist() == [2, 2]
    assert words.hashes()[:2].tolist() == words.hashes()[2:].tolist()


def test_batches_cover_all_texts_without_splitting_them():
    texts = pa.array(["a" * size for size in (2000, 2000, 9000, 0, 2000)])
    assert list(text_batch_slices(texts, 4096)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
