"""Tests for the backtracking encoder and the decoder against the SentencePiece library."""

import hashlib
import os

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st

from market_lake.llm.corpus import load_corpus_tokenizer, read_table
from market_lake.llm.queries import piece_digests
from market_lake.llm.sentence_pieces import (
    Decoder,
    Encoder,
    decode_pieces,
    encode_pieces,
)
from tests.compare import assert_rows_equal, get_data_dir, collect_rows
from tests.llm.texts import EDGE_CASE_ROWS, create_documents_df, generate_text


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )


@pytest.fixture(scope="module")
def model():
    return load_corpus_tokenizer()


@pytest.fixture(scope="module")
def encoder(model):
    return Encoder(model)


@pytest.fixture(scope="module")
def decoder(model):
    return Decoder(model)


@settings(max_examples=1500, deadline=None)
@given(text=st.text() | st.text(" ▁\n\t\x00aeinrst=-.<>é😀�", max_size=80))
def test_encoder_matches_sentencepiece_on_arbitrary_text(library, encoder, text):
    assert encoder.encode([text]).to_pylist() == [library.encode(text)]


def test_encoder_matches_sentencepiece_on_tied_merges(library, encoder):
    texts = [
        char * count + suffix
        for char in " -=a"
        for count in range(70)
        for suffix in ("", "the")
    ]
    assert encoder.encode(texts).to_pylist() == library.encode(texts)


@settings(max_examples=1500, deadline=None)
@given(
    ids=st.lists(
        st.integers(0, 31_999) | st.integers(0, 300) | st.sampled_from([1, 198, 172])
    )
)
@example(ids=[197, 1, 131])
def test_decoder_matches_sentencepiece_on_arbitrary_ids(library, decoder, ids):
    sequences = [[], ids, [1], ids[::-1], []]
    decoded = decoder.decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == list(map(library.decode, sequences))


def test_digests_match_sentencepiece_on_snapshot_and_edge_cases(
    spark, snapshot_of, library
):
    def build_expected_row(doc_id, text):
        ids = library.encode(text or "")
        hash_inputs = ",".join(map(str, ids)), library.decode(ids)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    rows = collect_rows(
        read_table(spark, get_data_dir("sf0.01"), "documents").select("doc_id", "text")
    )
    rows += [*EDGE_CASE_ROWS, (-1, generate_text(1, 100_000)), (-2, "ab" * 50_000)]
    snapshot_dir = snapshot_of(
        documents=create_documents_df(spark, rows, "ids", "decoded", "n_tokens")
    )
    assert_rows_equal(
        piece_digests(spark, snapshot_dir), [build_expected_row(*row) for row in rows]
    )


def test_handles_null_and_out_of_range_ids_and_empty_input(spark, model, library):
    rows = [(None,), ([],), ([None, -1, 32_000, 10**6, *library.encode("kept")],)]
    decoded_df = decode_pieces(spark.createDataFrame(rows, "ids array<int>"), model)
    assert_rows_equal(decoded_df.select("decoded"), [("",), ("",), ("kept",)])
    assert (
        decode_pieces(
            encode_pieces(create_documents_df(spark, []), model), model
        ).collect()
        == []
    )
