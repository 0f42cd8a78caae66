import base64
import random
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.bpe import SPLIT_PATTERN, BpeCodec, decode_documents, encode_documents
from riskloom.llm.queries import BYTE_RANKS, get_vocabulary_path
from riskloom.llm.transducers import MergeTransducer, TextTransducer, parse_ranks
from tests.helpers import assert_rows_equal, get_executed_plan, create_df
from tests.llm.corpus import create_corpus_df, make_edge_case_rows, generate_text

RANK_FILE = get_vocabulary_path(BYTE_RANKS)
SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return parse_ranks(Path(RANK_FILE).read_bytes())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoder():
    return BpeCodec(Path(RANK_FILE).read_bytes())


@settings(deadline=None, max_examples=300)
@given(
    st.text(
        st.characters(max_codepoint=0x52F)
        | st.sampled_from(" \n'stethe1日本語한국🙂 　"),
        max_size=60,
    )
)
def test_encode_matches_tiktoken(encoder, library, text):
    assert encoder.encode(text).tolist() == library.encode_ordinary(text)


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    rank_file = b"\n".join(
        b"%s %d" % (base64.b64encode(token), rank)
        for token, rank in SINGLE_BYTE_RANKS.items()
    )
    reference = tiktoken.Encoding(
        "bytes", pat_str=kind, mergeable_ranks=SINGLE_BYTE_RANKS, special_tokens={}
    )
    assert BpeCodec(rank_file, kind).encode(
        all_chars
    ).tolist() == reference.encode_ordinary(all_chars)


def test_recently_assigned_code_points_match_tiktoken_and_round_trip(encoder, library):
    text = "it꟎'s 1\U00011de0'd \U000323b0're"
    assert encoder.encode(text).tolist() == library.encode_ordinary(text)
    assert encoder.decode(encoder.encode(text)) == text


@pytest.mark.parametrize("seed", range(20))
def test_transducer_matches_tiktoken_with_random_ranks_and_state_eviction(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
    )
    ranks = SINGLE_BYTE_RANKS | {
        token: rank for rank, token in enumerate(merged_tokens, 256)
    }
    reference = tiktoken.Encoding(
        "ranks", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    transducer = MergeTransducer(ranks, max_states=10 if seed % 2 else 10_000)
    for _ in range(100):
        text = "".join(rng.choices("ab", k=rng.randint(1, 30)))
        assert transducer.encode(text.encode()) == reference.encode_ordinary(text)


@pytest.mark.parametrize(
    "piece",
    ["a" * 5_000, "".join(filter(str.isalpha, generate_text(1, 1_000)))],
    ids=["run", "letters"],
)
def test_tokens_are_emitted_with_bounded_lookahead(ranks, library, piece):
    transducer = MergeTransducer(ranks)
    state = MergeTransducer.START
    token_ids = []
    bytes_emitted = 0
    for bytes_read, byte in enumerate(piece.encode(), 1):
        emitted_ids, state = transducer.feed(bytes([byte]), state)
        token_ids += emitted_ids
        bytes_emitted += len(library.decode_bytes(emitted_ids))
        assert bytes_read - bytes_emitted <= 40
    assert token_ids + transducer.finish(state) == library.encode_ordinary(piece)


@given(
    st.lists(
        st.sampled_from(
            b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf1\xf4\xf5"
        ),
        max_size=12,
    )
)
def test_invalid_utf8_uses_standard_replacement(token_ids):
    transducer = TextTransducer(SINGLE_BYTE_RANKS)
    assert (
        transducer.decode(token_ids)
        == "".join(transducer.stream(token_ids))
        == bytes(token_ids).decode(errors="replace")
    )


def test_decoder_buffers_partial_characters_and_rejects_unknown_ids():
    assert list(TextTransducer(SINGLE_BYTE_RANKS).stream("a€".encode())) == [
        "a",
        "",
        "",
        "€",
    ]
    with pytest.raises(ValueError, match="no id 256"):
        TextTransducer(SINGLE_BYTE_RANKS).decode([256])


def test_encode_decode_documents_round_trip(spark, library):
    rows = make_edge_case_rows()
    decoded_df = decode_documents(
        encode_documents(create_corpus_df(spark, rows), RANK_FILE), RANK_FILE
    )
    expected_ids = [library.encode_ordinary(text or "") for _, text in rows]
    assert_rows_equal(
        decoded_df,
        [
            (doc_id, len(ids), ids, text or "")
            for (doc_id, text), ids in zip(rows, expected_ids)
        ],
    )


def test_handles_null_ids_and_empty_input_without_shuffle(spark):
    decoded_df = decode_documents(
        create_df(spark, "ids binary, text int", [(None, 1), (b"", 2)]), RANK_FILE
    )
    assert "Exchange" not in get_executed_plan(decoded_df)
    assert_rows_equal(decoded_df, [(None, None), (b"", "")])
    assert encode_documents(create_corpus_df(spark, []), RANK_FILE).count() == 0
