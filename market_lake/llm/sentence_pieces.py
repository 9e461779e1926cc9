"""Backtracking encoder and batch decoder for SentencePiece byte-pair encoding (BPE) models.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is compatible,
meaning that running BPE on their concatenation yields the same pair. The encoder takes the longest
match at each position from an Aho-Corasick automaton, tries shorter pieces while the candidate is
incompatible with the previous piece, and backtracks if none is compatible. Each prefix has only one
valid encoding, so failed positions are recorded in a bitfield and never retried, which keeps the
running time linear.

The sentencepiece library is used only to load the model file; executors need neither of them.
"""

import codecs
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from market_lake.llm.batches import to_list_array, with_batch_columns
from market_lake.llm.columns import to_valid_utf8

# The symbol SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"
# No piece has a space after a non-space character, so each match can be encoded independently.
_WORD_PATTERN = re.compile(" +[^ ]*")
_MAX_CACHE_SIZE = 500_000
_PROBE_TEXT = "  Ｔhe ﬁrst\tunbelievable  sentence, 1234 ▁ <s> \U0010fffd\n "


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary, with space markers replaced by spaces, and the bytes each id decodes to."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]


def load_piece_model(path: str) -> PieceModel:
    """Load a BPE model, which must use byte fallback, a leading space and no normalisation."""
    processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
    model = PieceModel(
        {}, {}, [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)], []
    )
    for piece_id in range(len(processor)):
        piece = processor.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
        if processor.is_byte(piece_id):
            model.surfaces.append(bytes([model.byte_ids.index(piece_id)]))
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            model.surfaces.append(processor.decode([piece_id]).encode())
        else:
            model.ids[piece], model.scores[piece] = piece_id, processor.get_score(
                piece_id
            )
            model.surfaces.append(piece.encode())
    if (
        not all(map(processor.is_byte, model.byte_ids))
        or any(" " in piece.lstrip(" ") for piece in model.ids)
        or Encoder(model).encode([_PROBE_TEXT]).to_pylist()
        != [processor.encode(_PROBE_TEXT)]
    ):
        raise ValueError(
            f"{path} is no BPE model with byte fallback and without normalisation"
        )
    return model


def encode_pieces(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Add ``ids``, the token ids that the sentencepiece library would produce, without BOS or EOS.

    Null or empty text yields an empty array. Out-of-vocabulary characters fall back to their UTF-8
    bytes. When merges have equal scores, the leftmost is applied first.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        encoder = Encoder(model)
        for texts in batches:
            yield (encoder.encode(texts.to_pylist()),)

    return with_batch_columns(
        docs, to_valid_utf8(text), encode_batches, "ids array<int>"
    )


def decode_pieces(docs: DataFrame, model: PieceModel, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that the sentencepiece library would produce for the token ids.

    A null or empty array yields an empty string. Control ids, nulls and out-of-vocabulary ids are
    skipped, and each invalid UTF-8 byte is replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        decoder = Decoder(model)
        for id_lists in batches:
            yield (decoder.decode(id_lists),)

    return with_batch_columns(
        docs, coalesce(ids, F.array()), decode_batches, "decoded string"
    )


def round_trip(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Do ``encode_pieces`` followed by ``decode_pieces`` in one Python worker instead of two."""

    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        encoder, decoder = Encoder(model), Decoder(model)
        for texts in batches:
            ids = encoder.encode(texts.to_pylist())
            yield ids, decoder.decode(ids)

    return with_batch_columns(
        docs, to_valid_utf8(text), encode_and_decode, "ids array<int>, decoded string"
    )


class _BoundedCache(dict):
    """A memoization cache that evicts all entries when it reaches ``_MAX_CACHE_SIZE``."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        self[key] = result = self._function(key)
        return result


class Encoder:
    """A per-task BPE encoder that caches encoded words and pair compatibility checks."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._automaton = ahocorasick.Automaton()
        for piece in model.ids:
            if len(piece) > 1 and self._merge(piece) == [piece]:
                self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._shorter = _BoundedCache(self._longest_prefix)
        self._fit = _BoundedCache(lambda pair: self._merge("".join(pair)) == list(pair))
        self._piece_ids = _BoundedCache(self._packed_ids)
        self._part_ids = _BoundedCache(self._encode_part)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        prefixed = (
            f" {text}".replace(_SPACE_MARKER, " ") if text else "" for text in texts
        )
        packed = [
            b"".join(map(self._part_ids.__getitem__, _WORD_PATTERN.findall(text)))
            for text in prefixed
        ]
        ids = np.frombuffer(b"".join(packed), np.intc)
        return to_list_array(ids, [len(row) // ids.itemsize for row in packed])

    def _encode_part(self, word: str) -> bytes:
        longest_match = list(word)
        for last_index, piece in self._automaton.iter(word):
            longest_match[last_index + 1 - len(piece)] = piece
        size = len(word)
        compatible = self._fit
        next_prefix = self._shorter
        failed = bytearray(size // 8 + 1)
        pieces, start, piece = [], 0, longest_match[0]
        while True:
            end = start + len(piece)
            if not piece:
                failed[start >> 3] |= 1 << (start & 7)
                piece = pieces.pop()
                start -= len(piece)
            elif failed[end >> 3] >> (end & 7) & 1 or (
                pieces and not compatible[pieces[-1], piece]
            ):
                piece = next_prefix[piece]
            else:
                pieces.append(piece)
                if end == size:
                    return b"".join(map(self._piece_ids.__getitem__, pieces))
                start, piece = end, longest_match[end]

    def _merge(self, text: str) -> list[str]:
        """Apply standard BPE by repeatedly merging the highest-scoring adjacent pair."""
        symbols, scores = list(text), self._model.scores
        while True:
            best_score, best_index = -np.inf, 0
            for i in range(1, len(symbols)):
                if (
                    score := scores.get(symbols[i - 1] + symbols[i], best_score)
                ) > best_score:
                    best_score, best_index = score, i
            if not best_index:
                return symbols
            symbols[best_index - 1] += symbols.pop(best_index)

    def _longest_prefix(self, piece: str) -> str:
        prefix = piece[:-1]
        while len(prefix) > 1 and prefix not in self._automaton:
            prefix = prefix[:-1]
        return prefix

    def _packed_ids(self, piece: str) -> bytes:
        if piece in self._model.ids:
            return array("i", [self._model.ids[piece]]).tobytes()
        return array(
            "i", [self._model.byte_ids[byte] for byte in piece.encode()]
        ).tobytes()


class Decoder:
    """Decodes batches of token ids into text."""

    def __init__(self, model: PieceModel):
        surfaces = [*model.surfaces, b""]
        # The first piece of a text drops the leading space that was added during encoding.
        initial_surfaces = list(surfaces)
        for piece_id in model.ids.values():
            initial_surfaces[piece_id] = surfaces[piece_id].removeprefix(b" ")
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.binary())
        self._visible = np.array(list(map(bool, surfaces)))
        codecs.register_error(
            "replace_each_byte", lambda error: ("\ufffd", error.start + 1)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids. Bytes separated by a control id never form one character."""
        empty_id = len(self._visible) - 1
        offsets = np.r_[0, np.diff(id_lists.offsets).cumsum()]
        ids = id_lists.flatten().fill_null(empty_id).to_numpy()
        ids = np.where((ids < 0) | (ids > empty_id), empty_id, ids)
        visible = np.flatnonzero(self._visible[ids])
        hidden = np.flatnonzero(~self._visible[ids])
        first_visible = visible.searchsorted(offsets)
        ids[visible[first_visible[first_visible < len(visible)]]] += len(self._visible)

        boundaries = np.union1d(offsets, hidden)
        runs = pc.binary_join(
            to_list_array(self._surfaces.take(ids), np.diff(boundaries)), b""
        ).to_pylist()
        texts = pa.array(
            [run.decode(errors="replace_each_byte") for run in runs], pa.string()
        )
        return pc.binary_join(
            to_list_array(texts, np.diff(boundaries.searchsorted(offsets))), ""
        )
