"""SentencePiece encoding and decoding of whole texts, without a shuffle.

The ``sentencepiece`` package is only used to load the vocabulary and apply the model's normalisation.
Each batch of texts is split into words at boundaries that no piece can span. Each distinct word is then
segmented once, batched with the other words of the same length.
"""

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from tonemill.errors import TonemillError
from tonemill.functions.columns import ColumnOrName
from tonemill.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    map_texts,
    lengths_to_offsets,
)
from tonemill.llm.frames import with_struct_fields
from tonemill.llm.piece_lattice import NO_PIECE, PieceLattice, code_points

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECE, _TRAINER = 1, 2
_PIECE_TYPE, _MODEL_TYPE = 3, 3
_USER_DEFINED, _UNUSED = 4, 5
_UNIGRAM, _BPE = 1, 2

_SLICE_BYTES = 2 << 20
_DECODE_BATCH_SIZE = 256
_PAIR_BITS = 20


def default_model_path() -> str:
    """Return the path to ``DEFAULT_MODEL`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def _iter_protobuf_field(message: bytes, target_field: int) -> Iterator[int | bytes]:
    """Yield the values of field number ``target_field`` in a serialised protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            value = read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            value, pos = message[pos : pos + size], pos + size
        if field_number == target_field:
            yield value


def _is_bpe(model: bytes) -> bool:
    model_types = [
        _UNIGRAM,
        *(
            value
            for spec in _iter_protobuf_field(model, _TRAINER)
            for value in _iter_protobuf_field(spec, _MODEL_TYPE)
        ),
    ]
    piece_types = {
        value
        for piece in _iter_protobuf_field(model, _PIECE)
        for value in _iter_protobuf_field(piece, _PIECE_TYPE)
    }
    if model_types[-1] not in (_UNIGRAM, _BPE) or piece_types & {
        _USER_DEFINED,
        _UNUSED,
    }:
        raise TonemillError(
            "Only unigram and BPE models without user-defined or unused pieces are supported"
        )
    return model_types[-1] == _BPE


def _pair_hash_slots(codes: np.ndarray) -> np.ndarray:
    return (codes[:-1] * np.uint32(0x85EBCA6B) + codes[1:]) * np.uint32(
        0x9E3779B1
    ) >> np.uint32(32 - _PAIR_BITS)


def _to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _decode_utf8_lossy(content: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return content.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", content.decode(errors="surrogateescape"))


class PieceTokenizer:
    """SentencePiece tokenizer. The model is read once on the driver and its lookup tables are shipped with tasks."""

    def __init__(self, model_path: str | None = None):
        self._model = Path(model_path or default_model_path()).read_bytes()
        processor = SentencePieceProcessor(model_proto=self._model)
        piece_ids = range(processor.get_piece_size())
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        vocab = {
            processor.id_to_piece(piece_id): piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        }
        scores = np.array(
            [processor.get_score(piece_id) for piece_id in piece_ids], np.float32
        )
        self._lattice = PieceLattice(vocab, scores, _is_bpe(self._model))
        self._unknown = processor.unk_id()
        self._byte_pieces = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self._is_known = np.zeros(0x110000, bool)
        self._is_known[[ord(piece) for piece in vocab if len(piece) == 1]] = True
        self._may_join = np.zeros(1 << _PAIR_BITS, bool)
        bigrams = {
            piece[pos : pos + 2] for piece in vocab for pos in range(len(piece) - 1)
        }
        self._may_join[_pair_hash_slots(code_points("".join(bigrams)))[::2]] = True

        # A piece decodes differently at the start of a text, where the space prepended by encoding is stripped.
        initial_surfaces = [
            processor.decode([piece_id]).encode() for piece_id in piece_ids
        ]
        for byte, piece_id in enumerate(self._byte_pieces.tolist()):
            if piece_id != self._unknown:
                initial_surfaces[piece_id] = bytes([byte])
        non_initial_surfaces = list(initial_surfaces)
        for piece, piece_id in vocab.items():
            non_initial_surfaces[piece_id] = piece.replace(SPACE_MARK, " ").encode()
        self._surfaces = pa.array(non_initial_surfaces + initial_surfaces, pa.binary())
        self._is_visible = np.array([bool(surface) for surface in non_initial_surfaces])

    def _spell_unknown(self, runs: pa.Array) -> pa.Array:
        """Encode each run of out-of-vocabulary characters with byte fallback if available, else as one unknown piece."""
        if self._byte_pieces[0] == self._unknown:
            return _to_list_array(
                np.full(len(runs), self._unknown, np.int32), np.arange(len(runs) + 1)
            )
        data, offsets = flatten_to_bytes(
            pa.array([run.decode("utf-32-le") for run in runs.to_pylist()], pa.string())
        )
        return _to_list_array(self._byte_pieces[data], offsets)

    def _segment(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_to_bytes(words)
        codes = data.view(np.uint32)
        starts = offsets[:-1] // 4
        lengths = np.diff(offsets) // 4 * self._is_known[codes[starts]]
        group_indices = [np.flatnonzero(lengths == 0)]
        segmented = [self._spell_unknown(words.take(group_indices[0]))]
        for length in np.unique(lengths[lengths > 0]):
            group_indices.append(np.flatnonzero(lengths == length))
            paths = self._lattice.segment(
                codes[starts[group_indices[-1], None] + np.arange(length)]
            )
            segmented.append(
                _to_list_array(
                    paths[paths != NO_PIECE],
                    lengths_to_offsets((paths != NO_PIECE).sum(axis=1)),
                )
            )
        return pa.concat_arrays(segmented).take(
            np.argsort(np.concatenate(group_indices))
        )

    def _encode(self, normalised: list[str]) -> pa.Array:
        codes = code_points("".join(normalised))
        text_offsets = lengths_to_offsets([len(text) for text in normalised])
        in_vocab = self._is_known[codes]
        is_boundary = np.ones(len(codes) + 1, bool)
        is_boundary[1:-1] = (in_vocab[1:] != in_vocab[:-1]) | (
            in_vocab[1:] & ~self._may_join[_pair_hash_slots(codes)]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(to_binary_array(codes, boundaries))
        piece_ids = self._segment(words.dictionary).take(words.indices)
        return _to_list_array(
            piece_ids.flatten(),
            piece_ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _decode(self, token_ids: pa.Array) -> pa.Array:
        vocab_size = len(self._is_visible)
        flat_ids = token_ids.flatten().fill_null(self._unknown).to_numpy()
        flat_ids = np.where(
            (0 <= flat_ids) & (flat_ids < vocab_size), flat_ids, self._unknown
        )
        is_visible = self._is_visible[flat_ids]
        offsets = lengths_to_offsets(is_visible)[
            lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ]
        flat_ids = flat_ids[is_visible]
        flat_ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        text_bytes = pc.binary_join(
            _to_list_array(self._surfaces.take(flat_ids), offsets), b""
        )
        return pa.array(map(_decode_utf8_lossy, text_bytes.to_pylist()), pa.string())

    def encode(self, docs: DataFrame, verify: bool = False) -> DataFrame:
        """Add ``token_ids`` and ``n_tokens``. With ``verify``, add ``round_trip``: whether the ids decode to the text.

        Existing columns with those names are overwritten. The ids match the ``sentencepiece`` package,
        without BOS or EOS tokens. A null text is treated as empty and has no tokens. A round trip fails
        only when the model itself is lossy, such as when it treats a literal ``SPACE_MARK`` as a space.
        Rows are encoded independently, so duplicate rows get the same result and empty input gives empty output.
        """

        def build_encoder():
            normalise = SentencePieceProcessor(model_proto=self._model).normalize

            def encode_batch(texts: pa.Array) -> pa.Array:
                texts = texts.fill_null("")
                token_ids = self._encode(
                    [normalise(text) for text in texts.to_pylist()]
                )
                round_trip = (
                    pc.equal(self._decode(token_ids), texts)
                    if verify
                    else pa.nulls(len(texts), pa.bool_())
                )
                columns = [
                    token_ids,
                    token_ids.value_lengths().cast(pa.int64()),
                    round_trip,
                ]
                return pa.StructArray.from_arrays(
                    columns, ["token_ids", "n_tokens", "round_trip"]
                )

            return encode_batch

        encoded = map_texts(
            "text",
            build_encoder,
            "token_ids array<int>, n_tokens bigint, round_trip boolean",
            _SLICE_BYTES,
        )
        return with_struct_fields(
            docs,
            encoded,
            ["token_ids", "n_tokens", *(["round_trip"] if verify else [])],
        )

    def decode(self, token_ids: ColumnOrName) -> Column:
        """Decode token ids to text. A null array is treated as empty, and an out-of-range id as the unknown piece."""

        def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                    yield self._decode(batch[start : start + _DECODE_BATCH_SIZE])

        return arrow_udf(convert, "string")(token_ids)
