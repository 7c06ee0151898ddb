"""SentencePiece encoding and decoding using suffix-array matching."""

import os
import struct
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col
from sentencepiece import SentencePieceProcessor

from gainwood.llm.kernels.merges import MergeRules
from gainwood.llm.kernels.pieces import SPACE_MARK, PieceCodec
from gainwood.llm.kernels.texts import text_udf
from gainwood.llm.kernels.unigrams import UnigramScores

DEFAULT_MODEL = "piece_bpe_32k.model"

# Each distinct word is indexed once per slice, so larger slices avoid more repeated work.
_SLICE_BYTES = 2**22
# Field numbers and enum values from the SentencePiece model format.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNIGRAM, _BPE = 1, 2
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5


class SentencePiece:
    """Tokenizer for SentencePiece unigram and BPE models. Rejects models with user-defined or multi-word pieces.

    The distinct words of a batch are concatenated and indexed with a suffix array. A binary search finds
    each piece's occurrences, which form the edges of a lattice. Edges are sorted by position and
    relaxed: a unigram model maximises the total score, while a BPE model uses the merge order to decide
    which edges may be adjacent. The ``sentencepiece`` library is used only to normalise the text, for
    models that require it. Token ids match the library's, except where its single-precision sums over
    a full text cannot distinguish two unigram paths.

    The model file is read on the driver, by default from the ``TOKENIZER_DIR`` directory.
    Rows are processed independently with no shuffle, so duplicate rows get the same result and
    empty input returns an empty result.
    """

    def __init__(self, model_path: str | None = None):
        self.codec = parse_model(
            Path(
                model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
            ).read_bytes()
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize ``text``, adding ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores it).

        With byte fallback and no normalisation, encoding is lossless except that the whitespace marker
        U+2581 decodes to a space. Ties go to the leftmost merge in BPE, and to the path with the longer
        last piece in a unigram model. Null text produces nulls and empty text produces no ids.
        Long texts are not truncated; the index grows only with the longest run of non-space characters.
        """
        schema = "token_ids ARRAY<INT>, round_trip BOOLEAN"
        encoded = text_udf(self.codec.encode_and_check, schema, _SLICE_BYTES)("text")
        ids = encoded["token_ids"]
        return docs.withColumns(
            {
                "token_ids": ids,
                "n_tokens": array_size(ids),
                "round_trip": encoded["round_trip"],
            }
        )

    def decode(self, rows: DataFrame) -> DataFrame:
        """Decode each row's ``token_ids`` into a ``text`` column.

        A null array decodes to null. Control ids are skipped, null or out-of-vocabulary ids decode as
        the unknown piece, and invalid UTF-8 bytes become U+FFFD.
        """
        return rows.withColumn(
            "text",
            text_udf(self.codec.decode, "STRING")(
                col("token_ids").cast("ARRAY<BIGINT>")
            ),
        )


def parse_model(content: bytes) -> PieceCodec:
    """Parse and validate a serialised SentencePiece model and return its codec."""
    fields = list(_iter_protobuf_fields(content))
    pieces = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECE
    ]
    trainer, normalizer = (
        dict(
            _iter_protobuf_fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (_TRAINER, _NORMALIZER)
    )
    ids = {kind: {} for kind in (_NORMAL, _UNKNOWN, _CONTROL, _BYTE)}
    for index, piece in enumerate(pieces):
        ids.setdefault(piece.get(_KIND, _NORMAL), {})[
            piece[_TEXT].decode().replace(SPACE_MARK, " ")
        ] = index

    rules = {_UNIGRAM: UnigramScores, _BPE: MergeRules}.get(
        trainer.get(_MODEL_TYPE, _UNIGRAM)
    )
    requirements = {
        "be of type unigram or BPE": rules,
        "have a piece for each character of its pieces": set(" ".join(ids[_NORMAL]))
        <= ids[_NORMAL].keys(),
        "mark the spaces before words": normalizer.get(_MARK_SPACES, True)
        and not trainer.get(_SPACE_AS_SUFFIX),
        "have no piece that spans words": not any(
            " " in piece.lstrip(" ") for piece in ids[_NORMAL]
        ),
        "have no user-defined or unused pieces": ids.keys()
        == {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
    }
    if unmet := [requirement for requirement, met in requirements.items() if not met]:
        raise ValueError(f"the model must {' and '.join(unmet)}")
    scores = [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces]
    byte_ids = (
        [ids[_BYTE][f"<0x{byte:02X}>"] for byte in range(256)]
        if trainer.get(_BYTE_FALLBACK)
        else []
    )
    (unknown_id,) = ids[_UNKNOWN].values()
    add_dummy_prefix = bool(normalizer.get(_DUMMY_PREFIX, True))
    needs_normalization = normalizer.get(_CHARACTER_MAP) or normalizer.get(
        _SQUEEZE_SPACES, True
    )
    normalize = (
        SentencePieceProcessor(model_proto=content).normalize
        if needs_normalization
        else None
    )
    return PieceCodec(
        ids[_NORMAL], scores, rules, byte_ids, unknown_id, add_dummy_prefix, normalize
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a Protocol Buffers message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            length, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            value = message[pos : pos + length]
            pos = pos + length
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
