"""Token files and the rebuilt SentencePiece model match the reference libraries' output on full texts."""

from __future__ import annotations

import json
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from biotarn.llm.encoding import WordCache, is_wordwise_tokenizer, text_encoder
from biotarn.llm.pieces import (
    WORD_BOUNDARY_MARKER,
    PieceCodec,
    decode_pieces,
    encode_pieces,
    parse_model,
    rebuild_tokenizer,
)
from biotarn.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from biotarn.llm.token_files import (
    audit_token_files,
    read_token_files,
    write_token_files,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_overlapping_texts,
    vocabulary,
    make_corpus_with_invalid_ids,
)
from tests.support.tables import assert_same_rows, collect_records

fragments = st.sampled_from(
    [
        *filter(None, EDGE_CASE_TEXTS),
        " ",
        " " * 15,
        "a",
        "aaa",
        "ab",
        "'s",
        WORD_BOUNDARY_MARKER,
    ]
)
any_text = st.lists(fragments | st.text(max_size=4), max_size=12).map("".join)


@pytest.fixture(scope="module")
def word_tokenizer():
    return vocabulary(WORD_TOKENIZER), Tokenizer.from_buffer(vocabulary(WORD_TOKENIZER))


def build_unigram_model() -> bytes:
    """Build a small serialised unigram model in which no two segmentations have the same score."""
    model = ModelProto()
    piece_proto = ModelProto.SentencePiece
    rng = random.Random(0)
    model.trainer_spec.byte_fallback = True
    for name, piece_type in (
        ("<unk>", piece_proto.UNKNOWN),
        ("<s>", piece_proto.CONTROL),
        ("</s>", piece_proto.CONTROL),
    ):
        model.pieces.add(piece=name, type=piece_type)
    for byte in range(256):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=piece_proto.BYTE)
    for piece in (
        WORD_BOUNDARY_MARKER,
        f"{WORD_BOUNDARY_MARKER}a",
        f"{WORD_BOUNDARY_MARKER}one",
        "ab",
        "it",
        "unk",
        *"abeinostuk<>/0x41",
    ):
        model.pieces.add(piece=piece, score=-rng.uniform(2, 5))
    return model.SerializeToString()


@pytest.fixture(scope="module", params=["byte pairs", "unigram"])
def piece_model(request):
    model_bytes = (
        build_unigram_model() if request.param == "unigram" else vocabulary(PIECE_MODEL)
    )
    return (
        PieceCodec(model_bytes),
        rebuild_tokenizer(parse_model(model_bytes)),
        SentencePieceProcessor(model_proto=model_bytes),
    )


def test_cache_reencodes_word_only_after_two_generations():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or [[len(word)] * 2 for word in words],
        max_bytes=1,
    )
    for words in ["a", "bb", "a"], ["a", "ccc"], ["a"], ["bb"]:
        (ids,) = cache.encode(pa.array([words]))
        assert ids.tolist() == [len(word) for word in words for _ in range(2)]
    assert sorted(cache_misses) == ["a", "bb", "bb", "ccc"]


@pytest.mark.parametrize("max_bytes", [1, 500, 10**6])
def test_cache_handles_hash_collisions(monkeypatch, max_bytes):
    monkeypatch.setattr("biotarn.llm.encoding.xxh32_intdigest", len)
    cache = WordCache(lambda words: [list(word.encode()) for word in words], max_bytes)
    rng = random.Random(0)
    for n_words in [0, *range(40), 0]:
        words = [
            "".join(rng.choices("abé", k=rng.randrange(4))) for _ in range(n_words)
        ]
        (ids,) = cache.encode(pa.array([words], pa.list_(pa.string())))
        assert bytes(ids.tolist()) == "".join(words).encode()


@settings(database=None, deadline=None, max_examples=300)
@given(any_text)
def test_wordwise_encoding_matches_full_text_encoding(word_tokenizer, text):
    tokenizer_json, tokenizer = word_tokenizer
    (ids,) = text_encoder(tokenizer_json)(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("name", "end_id", "layout"),
    [(WORD_TOKENIZER, 2, "<u2"), ("byte_bpe_50k.json", 70_000, "<u4")],
)
def test_token_files_contain_all_token_ids_in_order(
    spark, tmp_path, name, end_id, layout
):
    texts = [*generate_overlapping_texts(seed=1), "very long " * 120_000]
    tokenizer_json = vocabulary(name)
    output_dir = tmp_path / "a b"
    assert is_wordwise_tokenizer(json.loads(tokenizer_json)) == (name == WORD_TOKENIZER)
    encodings = Tokenizer.from_buffer(tokenizer_json).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    sequences = [[*encoding.ids, end_id] for encoding in encodings]
    doc_ids = range(-50, 3 * len(texts) - 50, 3)
    index_entries = list(
        zip(doc_ids, accumulate(map(len, sequences), initial=0), map(len, sequences))
    )

    parts = collect_records(
        write_token_files(
            make_corpus(spark, texts, doc_ids),
            str(output_dir),
            tokenizer_json,
            end_id,
            5000,
        ).sort("base")
    )
    (output_dir / "left-by-a-lost-task.tokens").write_bytes(b"\1\2\3")
    memmaps = [
        np.memmap(output_dir / f"{part['part']}.tokens", layout, "r") for part in parts
    ]
    assert len(parts) > 4 and np.concatenate(memmaps).tolist() == [
        token_id for token_ids in sequences for token_id in token_ids
    ]
    assert_same_rows(
        read_token_files(spark, str(output_dir)),
        [(*entry, token_ids) for entry, token_ids in zip(index_entries, sequences)],
    )
    checksums = [
        (*entry, zlib.crc32(np.array(token_ids, "<u4")))
        for entry, token_ids in zip(index_entries, sequences)
    ]
    assert_same_rows(audit_token_files(spark, str(output_dir)), checksums)
    with pytest.raises(FileExistsError):
        write_token_files(
            make_corpus(spark, texts), str(output_dir), tokenizer_json, end_id
        )


def test_token_files_handle_invalid_ids_and_empty_input(spark, tmp_path):
    for name, documents in ("faulty", make_corpus_with_invalid_ids(spark)), (
        "empty",
        make_corpus(spark, []),
    ):
        write_token_files(
            documents, str(tmp_path / name), vocabulary(WORD_TOKENIZER), 2
        )
    assert_same_rows(
        read_token_files(spark, str(tmp_path / "faulty")).drop("ids"),
        [(1, 0, 4), (2, 4, 4)],
    )
    assert read_token_files(spark, str(tmp_path / "empty")).isEmpty()


@settings(database=None, deadline=None, max_examples=300, derandomize=True)
@given(any_text.filter(lambda text: WORD_BOUNDARY_MARKER not in text))
def test_rebuilt_model_encodes_and_decodes_like_sentencepiece(piece_model, text):
    codec, rebuilt, original = piece_model
    ((ids, parity),) = codec.encode([text])
    assert parity and ids.tolist() == rebuilt.encode(text).ids == original.encode(text)
    assert list(codec.decode([np.array([1, *ids, 2, -5, 10**6])])) == [
        original.decode(ids.tolist())
    ]


def test_encoding_mismatch_is_flagged_and_falls_back_to_sentencepiece():
    model = parse_model(build_unigram_model())
    model.trainer_spec.model_type = model.trainer_spec.BPE
    # Neither letter is in the vocabulary, so no BPE merge rule can be derived for this piece.
    model.pieces.add(piece="yz", score=-1)
    model_bytes = model.SerializeToString()
    (_, match_parity), (ids, mismatch_parity) = PieceCodec(model_bytes).encode(
        ["ab", "ab yz"]
    )
    assert (match_parity, mismatch_parity) == (True, False)
    assert ids.tolist() == SentencePieceProcessor(model_proto=model_bytes).encode(
        "ab yz"
    )


def test_document_encode_decode_round_trip(spark):
    model = vocabulary(PIECE_MODEL)
    texts = [
        *generate_overlapping_texts(seed=2),
        "very  long\n" * 60_000,
        f"a{WORD_BOUNDARY_MARKER}b",
    ]
    sequences = SentencePieceProcessor(model_proto=model).encode(
        [text or "" for text in texts]
    )
    encoded = encode_pieces(make_corpus(spark, texts), model)
    assert_same_rows(
        encoded,
        [
            (doc_id, token_ids, len(token_ids), True, doc_id < len(texts) - 1)
            for doc_id, token_ids in enumerate(sequences)
        ],
    )
    assert_same_rows(
        decode_pieces(encoded, model),
        enumerate([text or "" for text in [*texts[:-1], "a b"]]),
    )


def test_piece_codec_handles_invalid_ids_and_empty_input(spark):
    model = vocabulary(PIECE_MODEL)
    assert_same_rows(
        encode_pieces(make_corpus_with_invalid_ids(spark), model).select("doc_id"),
        [(None,), (1,), (1,), (2,), (2,)],
    )
    null_tokens_df = spark.createDataFrame(
        [(1, None), (2, [None])], "doc_id long, ids array<int>"
    )
    assert_same_rows(decode_pieces(null_tokens_df, model), [(1, ""), (2, "")])
    assert decode_pieces(encode_pieces(make_corpus(spark, []), model), model).isEmpty()
