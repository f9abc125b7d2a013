import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from parcelhouse.llm.queries import document_token_counts
from parcelhouse.llm.token_counts import (
    UnigramTokenCounter,
    UnigramVocabulary,
    count_tokens,
)
from parcelhouse.llm.tokenizing import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    frame,
    generate_prose,
    sample_rows,
)
from tests.support import get_physical_plan, sample_folder

MODEL = "piece_bpe_32k.model"
# A small alphabet and score set produce many ties. Multiples of 0.1 make floating-point sums order-dependent.
SCORES = st.sampled_from([-1.0, -2.0, -3.0, -0.1, -0.2, -0.3])
PIECES = st.dictionaries(st.text("abé▁", min_size=1, max_size=4), SCORES)


def build_reference_tokenizer(vocabulary):
    min_score = min(score for _, score in vocabulary.pieces)
    pieces = [
        ("<unk>", min_score),
        *[(f"<0x{byte:02X}>", min_score) for byte in range(256)],
        *vocabulary.pieces,
    ]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


def reference_token_counts(vocabulary, texts):
    return [
        len(encoding.ids)
        for encoding in build_reference_tokenizer(vocabulary).encode_batch(
            [text or "" for text in texts]
        )
    ]


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.load(tokenizer_file(MODEL))


@settings(deadline=None, max_examples=400)
@given(
    PIECES.filter(len),
    st.booleans(),
    st.lists(st.none() | st.text("aabbé ▁\n中🙂", max_size=25), max_size=6),
)
def test_counts_match_reference_for_ties_and_unknown_characters(
    pieces, byte_fallback, texts
):
    small_vocab = UnigramVocabulary(tuple(pieces.items()), byte_fallback)
    assert UnigramTokenCounter(small_vocab).count(
        pa.array(texts, pa.string())
    ).tolist() == reference_token_counts(small_vocab, texts)


def test_tied_paths_prefer_longest_last_piece_over_fewer_tokens():
    pieces = {"▁": -1.0, "a": -1.0, "bc": -1.0, "▁ab": -2.0, "c": -1.0}
    small_vocab = UnigramVocabulary(tuple(pieces.items()), False)
    assert (
        UnigramTokenCounter(small_vocab).count(pa.array(["abc"])).tolist()
        == reference_token_counts(small_vocab, ["abc"])
        == [3]
    )


def test_sample_counts_match_reference_and_approximate_bpe_total(spark, vocabulary):
    doc_ids, texts = zip(*sample_rows())
    counts = dict(
        document_token_counts(spark, sample_folder("sf0.001"))
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert counts == dict(zip(doc_ids, reference_token_counts(vocabulary, texts)))
    bpe_encodings = SentencePieceProcessor(model_file=tokenizer_file(MODEL)).encode(
        list(texts)
    )
    assert sum(counts.values()) == pytest.approx(sum(map(len, bpe_encodings)), rel=0.03)


def test_edge_case_counts_match_reference(spark, vocabulary):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_prose(0, 30_000)),
        (60, "twice"),
        (60, "twice"),
    ]
    actual = count_tokens(
        frame(spark, rows).selectExpr("*", "'old' AS n_tokens"), vocabulary
    ).collect()
    assert len(actual) == len(rows)
    assert [row.n_tokens for row in actual] == reference_token_counts(
        vocabulary, [row.text for row in actual]
    )
    assert_extra_columns_preserved(actual)


def test_count_tokens_avoids_shuffle_and_handles_empty_input(spark, vocabulary):
    assert "Exchange" not in get_physical_plan(
        count_tokens(spark.range(3).selectExpr("string(id) AS text"), vocabulary)
    )
    assert count_tokens(frame(spark, []), vocabulary).collect() == []


def test_load_preserves_unigram_scores_and_rejects_non_unigram_json(tmp_path):
    build_reference_tokenizer(
        UnigramVocabulary((("▁a", -1.5), ("b", -2.25)), True)
    ).save(str(tmp_path / "small.json"))
    loaded = UnigramVocabulary.load(str(tmp_path / "small.json"))
    assert loaded.pieces[-2:] == (("▁a", -1.5), ("b", -2.25)) and loaded.byte_fallback
    with pytest.raises(ValueError, match="unigram"):
        UnigramVocabulary.load(tokenizer_file())
