from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parcelhouse.llm.tokenizing import Encoder, tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, sample_rows

FRAGMENTS = [*" \n\t.,'!aZ1é 　中🙂", "the", "'s", "'ll", "  ", "...", "<|endoftext|>"]
TEXTS = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30).map(
        "".join
    )
)


@pytest.fixture(
    scope="module", params=[False, True], ids=["special tokens", "special as text"]
)
def assert_same_ids(request):
    encoder = Encoder(tokenizer_file(), request.param)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = request.param

    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=2)
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
            for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    return assert_matches_reference


def test_sample_and_edge_case_texts_match_reference_tokenizer(assert_same_ids):
    assert_same_ids(EDGE_CASE_TEXTS + [text for _, text in sample_rows()])


def test_all_tokens_and_one_or_two_byte_characters_match_reference_tokenizer(
    assert_same_ids,
):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert_same_ids(
        [
            f"a\n{tokenizer.decode([token_id])}"
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )
    assert_same_ids(
        [
            f"a b{chr(code_point)}c 1{chr(code_point)}2 !{chr(code_point)}?"
            for code_point in range(0x800)
        ]
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, max_size=5))
def test_arbitrary_texts_match_reference_tokenizer(assert_same_ids, texts):
    assert_same_ids(texts)


def test_invalid_utf8_is_encoded_with_replacement_characters():
    encoder = Encoder(tokenizer_file(), True)
    # The input is intentionally invalid UTF-8.
    ids, _ = encoder.encode(pa.array([b"good b\xc3d words"]))
    assert encoder.decode(ids) == "good b�d words"


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Encoder(tokenizer_file("word_bpe_49k.json"), True)
