import os
import random
import struct
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st

from gainwood.llm.kernels.lattice import Patterns
from gainwood.llm.tokenization import DEFAULT_MODEL, SentencePiece, parse_model
from tests.llm.documents import collect, make_documents_df, edge_case_rows, make_row

FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "a",
        "the",
        "ing",
        "re",
        "=",
        "-",
        ".",
        "▁",
        "правитель",
        "ства",
        "<s>",
    ]
)
TEXTS = st.lists(st.text(max_size=4) | FRAGMENTS, max_size=30).map("".join)
UNIGRAM, BPE, WORD = 1, 2, 3


def make_synthetic_model(
    model_type: int, byte_fallback: bool, normalization_rule: str | None
) -> bytes:
    """Build a serialised model of all short words over a three-letter alphabet, with integer scores so that many segmentations tie."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number * 8 + 2, len(payload)]) + payload

    def encode_piece(text: str, piece_type: int, score: float = 0) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    rng = random.Random(5)
    words = [
        "".join(letters)
        for length in (1, 2, 3)
        for letters in product("abé", repeat=length)
    ]
    pieces = [
        encode_piece(text, 1, -rng.randint(1, 6))
        for text in ["▁", *words, *(f"▁{word}" for word in words)]
    ]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", 6) for byte in range(256) if byte_fallback
    ]
    trainer_spec = encode_field(2, bytes([0x18, model_type, 0x98, 0x02, byte_fallback]))
    character_map = (
        sentencepiece.SentencePieceNormalizer(
            rule_name=normalization_rule
        ).serialized_model_proto()
        if normalization_rule
        else b""
    )
    normalizer_spec = encode_field(
        3, bytes([0x18, True, 0x20, bool(normalization_rule), 0x28, True])
    )
    return b"".join(
        [
            encode_piece("<unk>", 2),
            *pieces,
            trainer_spec,
            character_map,
            normalizer_spec,
        ]
    )


@pytest.fixture(
    scope="module",
    params=product([UNIGRAM, BPE], [True, False], [None, "nmt_nfkc_cf"]),
    ids=str,
)
def codec_and_library(request):
    model_proto = make_synthetic_model(*request.param)
    return parse_model(model_proto), sentencepiece.SentencePieceProcessor(
        model_proto=model_proto
    )


@pytest.fixture(scope="module")
def model_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def tokenizer(model_path):
    return SentencePiece(str(model_path))


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=str(model_path))


@settings(deadline=None)
@given(st.text("ab\0", min_size=1, max_size=80), st.lists(st.slices(80), max_size=8))
@example("a" * 40 + "b" + "a" * 30, [slice(20, 41), slice(9), slice(17)])
def test_suffix_array_finds_every_occurrence(text, spans):
    patterns = sorted({text[span] or "b" for span in spans} | {"ab"})
    starts, pattern_ids = Patterns([pattern.encode() for pattern in patterns]).find(
        np.frombuffer(text.encode(), np.uint8)
    )
    expected = [
        (offset, n)
        for offset in range(len(text))
        for n, pattern in enumerate(patterns)
        if text.startswith(pattern, offset)
    ]
    assert sorted(zip(starts.tolist(), pattern_ids.tolist())) == expected


@settings(deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
def test_encoding_matches_sentencepiece_and_round_trips(tokenizer, library, texts):
    ids = tokenizer.codec.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert tokenizer.codec.decode(ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


@settings(deadline=None)
@given(
    lists=st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31999), max_size=8),
        min_size=1,
        max_size=4,
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(tokenizer, library, lists):
    decoded = tokenizer.codec.decode(pa.array(lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in lists]


def test_out_of_vocabulary_ids_decode_as_unknown(tokenizer, library):
    decoded = tokenizer.codec.decode(pa.array([[-1, None, 10**10], None]))
    assert decoded.to_pylist() == [library.decode([library.unk_id()] * 3), None]


@settings(deadline=None)
@given(
    texts=st.lists(
        st.text("aabbéAe\u0301ｂ語z  \t▁", max_size=40), min_size=1, max_size=6
    )
)
def test_codec_matches_sentencepiece_for_every_model_config(codec_and_library, texts):
    codec, library = codec_and_library
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert codec.decode(ids).to_pylist() == [
        library.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_rejects_unsupported_models(model_path):
    with pytest.raises(ValueError, match="be of type unigram or BPE"):
        parse_model(make_synthetic_model(WORD, True, None))
    # Append a synthetic normalizer_spec that overrides escape_whitespaces to false.
    with pytest.raises(ValueError, match="mark the spaces before words"):
        parse_model(model_path.read_bytes() + b"\x1a\x02\x28\x00")


def test_unigram_model_with_normalization_runs_in_spark(spark, tmp_path):
    (path := tmp_path / "unigram.model").write_bytes(
        make_synthetic_model(UNIGRAM, False, "nmt_nfkc_cf")
    )
    library = sentencepiece.SentencePieceProcessor(model_file=str(path))
    rows = edge_case_rows()
    actual = collect(SentencePiece(str(path)).encode(make_documents_df(spark, rows)))
    assert [doc.token_ids for doc in actual] == [
        None if text is None else library.encode(text) for _, text, *_ in rows
    ]


def test_edge_case_rows_round_trip_in_spark(spark, tokenizer, library):
    rows = [*edge_case_rows(), make_row(1, "a" * 5000), make_row(2, "mark▁here")]
    encoded_df = tokenizer.encode(
        make_documents_df(spark, rows, clashing=["token_ids", "n_tokens"])
    )
    actual = collect(encoded_df)
    assert [doc.token_ids for doc in actual] == [
        None if text is None else library.encode(text) for _, text, *_ in rows
    ]
    assert all(
        doc.n_tokens == len(doc.token_ids) for doc in actual if doc.text is not None
    )
    assert [doc.doc_id for doc in actual if doc.round_trip is False] == [2]
    decoded = collect(tokenizer.decode(encoded_df.drop("text")))
    assert [doc.text for doc in decoded] == [text for _, text, *_ in rows[:-1]] + [
        "mark here"
    ]
