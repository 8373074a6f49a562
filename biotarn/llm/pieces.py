"""Encode and decode text with a SentencePiece model, using the tokenizers library.

The model's protobuf is converted to tokenizers components: the normaliser, the word boundary marker,
the scored vocabulary and byte fallback. A unigram model keeps its scores unchanged; a BPE model's
scores determine its merge order. Batches are encoded on multiple threads, and every encoding is
verified against the sentencepiece library.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from biotarn.llm.corpus import text_or_empty
from biotarn.llm.encoding import (
    WordCache,
    kept_while_used,
    configure_worker,
    split_batches,
)
from biotarn.runtime.tasks import map_partitions, rows_of

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

_Piece = ModelProto.SentencePiece
_WORD_END = re.compile(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}")
_TEXT_BATCH_SIZE = 32


def _build_normaliser(model: ModelProto) -> normalizers.Normalizer:
    spec, steps = model.normalizer_spec, []
    if spec.precompiled_charsmap:
        steps.append(normalizers.Precompiled(spec.precompiled_charsmap))
    if spec.remove_extra_whitespaces:
        steps += [
            normalizers.Replace(Regex(" {2,}"), " "),
            normalizers.Replace(Regex(r"\A | \z"), ""),
        ]
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(WORD_BOUNDARY_MARKER))
    return normalizers.Sequence(
        [*steps, normalizers.Replace(" ", WORD_BOUNDARY_MARKER)]
    )


def _build_unigram_model(model: ModelProto) -> models.Model:
    # Stop tokenizers from matching control and byte piece names in the text. Control pieces get a leading
    # space, which normalised text never contains; byte pieces score lower than their names' individual characters.
    penalty_score = 8 * min(piece.score for piece in model.pieces) - 100
    vocab = [
        (
            (piece.piece, piece.score if piece.type == _Piece.NORMAL else penalty_score)
            if piece.type in (_Piece.NORMAL, _Piece.BYTE)
            else (f" {piece.piece}", penalty_score)
        )
        for piece in model.pieces
    ]
    return models.Unigram(
        vocab, model.trainer_spec.unk_id, model.trainer_spec.byte_fallback
    )


def _build_bpe_model(model: ModelProto) -> models.Model:
    scores = {
        piece.piece: piece.score
        for piece in model.pieces
        if piece.type == _Piece.NORMAL
    }
    splits = ((piece[:i], piece[i:]) for piece in scores for i in range(1, len(piece)))
    merges = [
        (left, right) for left, right in splits if left in scores and right in scores
    ]
    # SentencePiece breaks score ties (e.g. in runs of spaces) with the leftmost merge, so prefer longer left pieces.
    merges.sort(key=lambda merge: (-scores["".join(merge)], -len(merge[0])))
    vocab = {piece.piece: token_id for token_id, piece in enumerate(model.pieces)}
    spec = model.trainer_spec
    return models.BPE(
        vocab,
        merges,
        cache_capacity=0,
        unk_token=spec.unk_piece,
        fuse_unk=True,
        byte_fallback=spec.byte_fallback,
    )


def parse_model(content: bytes) -> ModelProto:
    """Parse a serialised SentencePiece model, raising ``ValueError`` if it is unsupported."""
    model = ModelProto.FromString(content)
    if model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("only unigram and BPE models are supported")
    if (
        model.trainer_spec.treat_whitespace_as_suffix
        or not model.normalizer_spec.escape_whitespaces
    ):
        raise ValueError(
            "only models that put the space marker before a word are supported"
        )
    if any(piece.type == _Piece.USER_DEFINED for piece in model.pieces):
        raise ValueError("user-defined symbols are not supported")
    return model


def rebuild_tokenizer(model: ModelProto) -> Tokenizer:
    """Build a ``tokenizers.Tokenizer`` equivalent to the SentencePiece model."""
    is_unigram = model.trainer_spec.model_type == TrainerSpec.UNIGRAM
    tokenizer = Tokenizer(
        _build_unigram_model(model) if is_unigram else _build_bpe_model(model)
    )
    tokenizer.normalizer = _build_normaliser(model)
    space_decoders = [
        decoders.Metaspace(WORD_BOUNDARY_MARKER, "never"),
        decoders.Strip(" ", int(model.normalizer_spec.add_dummy_prefix)),
    ]
    tokenizer.decoder = decoders.Sequence(
        [decoders.ByteFallback(), decoders.Fuse(), *space_decoders]
    )
    return tokenizer


def _encode_and_verify(
    tokenizer: Tokenizer, original: SentencePieceProcessor, words: list[str]
) -> Iterator[list[int]]:
    """Encode normalised words with both libraries and yield SentencePiece's ids, bitwise inverted on a mismatch."""
    encodings = tokenizer.encode_batch_fast(words, add_special_tokens=False)
    for encoding, expected_ids in zip(encodings, original.encode(words, num_threads=1)):
        yield (
            expected_ids
            if encoding.ids == expected_ids
            else [~token_id for token_id in expected_ids]
        )


class PieceCodec:
    """A converted tokenizer that caches the ids of each normalised word and verifies them against SentencePiece."""

    def __init__(self, content: bytes):
        configure_worker()
        model = parse_model(content)
        self._tokenizer = rebuild_tokenizer(model)
        self._normalise, self._tokenizer.normalizer = (
            self._tokenizer.normalizer.normalize_str,
            None,
        )
        self._printable = np.array(
            [piece.type != _Piece.CONTROL for piece in model.pieces] + [False]
        )
        self._wordwise = not any(
            _WORD_END.search(piece.piece) for piece in model.pieces
        )
        spec = model.normalizer_spec
        (
            spec.precompiled_charsmap,
            spec.add_dummy_prefix,
            spec.remove_extra_whitespaces,
        ) = (b"", False, False)
        original = SentencePieceProcessor(model_proto=model.SerializeToString())
        self._cache = WordCache(partial(_encode_and_verify, self._tokenizer, original))

    def encode(self, texts: Iterable[str]) -> Iterator[tuple[np.ndarray, bool]]:
        """Yield each text's token ids and whether both libraries agree. On a mismatch, use SentencePiece's ids."""
        delimited = pa.array(
            [self._with_gaps(self._normalise(text)) for text in texts],
            pa.large_string(),
        )
        for ids in self._cache.encode(pc.split_pattern(delimited, " ")):
            yield np.maximum(ids, ~ids), bool(ids.min(initial=0) >= 0)

    def decode(self, encoded: Sequence[np.ndarray]) -> Iterator[str]:
        """Decode each array of token ids to text, skipping control and out-of-vocabulary ids."""
        for start in range(0, len(encoded), _TEXT_BATCH_SIZE):
            clipped_ids = [
                ids.clip(-1, len(self._printable) - 1)
                for ids in encoded[start : start + _TEXT_BATCH_SIZE]
            ]
            printable_ids = [ids[self._printable[ids]].tolist() for ids in clipped_ids]
            yield from self._tokenizer.decode_batch(
                printable_ids, skip_special_tokens=False
            )

    def _with_gaps(self, normalised: str) -> str:
        """Insert a space before each run of boundary markers, provided no piece spans a word boundary.

        Normalised text contains no spaces, so the delimiter is unambiguous.
        """
        return (
            normalised.replace(
                WORD_BOUNDARY_MARKER, f" {WORD_BOUNDARY_MARKER}"
            ).replace(f"{WORD_BOUNDARY_MARKER} ", WORD_BOUNDARY_MARKER)
            if self._wordwise
            else normalised
        )


_get_codec = kept_while_used(PieceCodec)


def _encode_batches(
    model: bytes, round_trip: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Iterable[tuple]]:
    for batch in split_batches(batches):
        doc_ids, texts = zip(*rows_of(batch))
        encoded, parity = zip(*_get_codec(model).encode(texts))
        round_trip_ok = (
            map(str.__eq__, texts, _get_codec(model).decode(encoded))
            if round_trip
            else [None] * len(texts)
        )
        yield zip(doc_ids, encoded, map(len, encoded), parity, round_trip_ok)


def _decode_batches(
    model: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[Iterable[tuple]]:
    for batch in split_batches(batches):
        doc_ids, encoded = zip(*rows_of(batch))
        yield zip(doc_ids, _get_codec(model).decode(encoded))


def encode_pieces(
    documents: DataFrame, model: bytes, round_trip: bool = True
) -> DataFrame:
    """Encode each row's full text with a SentencePiece ``model``, returning ``doc_id``, ``ids`` and ``n_tokens``.

    ``parity`` is true if the sentencepiece library produces the same ids. ``round_trip`` is true if the
    ids decode to the exact input, which fails when normalisation changes the text or the text contains
    the word boundary marker; it is null if the check is disabled.

    Rows are encoded independently, including duplicates and rows with a null id. A null or empty text
    has no tokens, empty input gives an empty result, and other columns are ignored.
    """
    parse_model(model)
    texts = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty())
    )
    schema = (
        "doc_id long, ids array<int>, n_tokens long, parity boolean, round_trip boolean"
    )
    return map_partitions(
        texts, lambda batches: _encode_batches(model, round_trip, batches), schema
    )


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and ``text``. Null arrays give empty text, and null elements are skipped."""
    parse_model(model)
    ids = F.coalesce(F.array_compact(F.col("ids").try_cast("array<int>")), F.array())
    rows = encoded.select(F.col("doc_id").cast("long"), ids)
    return map_partitions(
        rows,
        lambda batches: _decode_batches(model, batches),
        "doc_id long, text string",
    )
