"""Fast corpus encoding with the tokenizers library, using a per-word cache of token IDs.

Most words in a batch have appeared in an earlier one. If a tokenizer never merges adjacent words, a
text's IDs are the concatenation of its words' IDs, and a cache lookup is fifty times cheaper than encoding.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, wraps
from itertools import pairwise
from pathlib import Path
from threading import Timer
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from tokenizers import Tokenizer
from xxhash import xxh32_intdigest

T = TypeVar("T")

_IDLE_SECONDS = 15
_WORD_BATCH_SIZE = 2**11
_SLICE_BYTES = 2**20
# A smaller cache is slower; a larger one adds memory overhead outside the executor heap.
_CACHE_BYTES = 16 * 2**20

# Latin-1 letters followed by punctuation. Every pre-tokenizer below splits exactly at that boundary.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]*)([!#$%&*,.:;?]*)")

# Normalizers and pre-tokenizers that never let a token span ASCII whitespace.
_WORDWISE_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORDWISE_SPLITS = [
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


def read_tokenizer_file(name: str, directory: str | None = None) -> bytes:
    """Read a tokenizer file from ``directory`` (default: ``$TOKENIZER_DIR``) as bytes to ship to tasks."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()


def configure_worker() -> None:
    """Default to one encoding thread per task core (minimum two) and use an Arrow pool that can release memory."""
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    task_context = TaskContext.get()
    os.environ.setdefault(
        "RAYON_NUM_THREADS", str(max(2, task_context.cpus() if task_context else 0))
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of about 1 MB, since encoding needs roughly 30x that in memory.

    Unused memory is released to the OS; otherwise one long text would permanently inflate the worker's footprint.
    """
    for batch in filter(len, batches):
        rows_per_slice = max(1, len(batch) * _SLICE_BYTES // batch.nbytes)
        yield from (
            batch.slice(start, rows_per_slice)
            for start in range(0, len(batch), rows_per_slice)
        )
        pa.system_memory_pool().release_unused()


def kept_while_used(build: Callable[[bytes], T]) -> Callable[[bytes], T]:
    """Cache the latest result across a worker's tasks. Workers outlive jobs, so evict it after an idle timeout."""
    cached_build = lru_cache(maxsize=1)(build)
    timers = []

    def evict() -> None:
        cached_build.cache_clear()
        pa.system_memory_pool().release_unused()

    @wraps(build, updated=())
    def wrapper(content: bytes) -> T:
        while timers:
            timers.pop().cancel()
        timers.append(timer := Timer(_IDLE_SECONDS, evict))
        timer.daemon = True
        timer.start()
        return cached_build(content)

    return wrapper


class _StringBuffer:
    """An append-only list of byte strings backed by a single buffer."""

    def __init__(self):
        self._data = bytearray()
        self._ends = array("q", [0])

    def __len__(self) -> int:
        return len(self._ends) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + self._ends.itemsize * len(self)

    def extend(self, strings: pa.LargeBinaryArray) -> None:
        end_offsets = np.cumsum(pc.binary_length(strings).to_numpy())
        self._ends.frombytes((len(self._data) + end_offsets).tobytes())
        self._data += strings.buffers()[2][: end_offsets[-1]]

    def take(self, indices: np.ndarray) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self._ends), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(
            indices
        )


class _CacheGeneration:
    """Maps words to packed token IDs through a sorted hash array, using a quarter of the memory of a dict."""

    def __init__(self):
        self._hashes = np.empty(0, np.uint32)
        self._places = np.empty(0, np.int32)
        self._words = _StringBuffer()
        self._ids = _StringBuffer()

    @property
    def nbytes(self) -> int:
        return sum(
            part.nbytes for part in (self._hashes, self._places, self._words, self._ids)
        )

    def find(
        self, hashes: np.ndarray, words: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Return the indices in ``words`` of cache hits and their token IDs. Hash collisions count as misses."""
        positions = np.searchsorted(self._hashes, hashes)
        candidates = np.flatnonzero(positions < len(self._hashes))
        candidates = candidates[
            self._hashes[positions[candidates]] == hashes[candidates]
        ]
        slots = self._places[positions[candidates]]
        is_match = pc.equal(self._words.take(slots), words.take(candidates)).to_numpy(
            zero_copy_only=False
        )
        return candidates[is_match], self._ids.take(slots[is_match])

    def add(
        self, hashes: np.ndarray, words: pa.LargeBinaryArray, ids: pa.LargeBinaryArray
    ) -> None:
        """Insert words and their token IDs. The input must be sorted by hash."""
        if len(words):
            positions = np.searchsorted(self._hashes, hashes)
            self._hashes = np.insert(self._hashes, positions, hashes)
            self._places = np.insert(
                self._places, positions, len(self._words) + np.arange(len(words))
            )
            self._words.extend(words)
            self._ids.extend(ids)


class WordCache:
    """A memory-bounded cache of token IDs for recently seen words.

    The cache has two generations of about ``max_bytes`` each. When the young generation is full it replaces
    the old one, and only words that are looked up again are copied into the new young generation.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[list[int]]],
        max_bytes: int = _CACHE_BYTES,
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._young = _CacheGeneration()
        self._old = _CacheGeneration()

    def encode(self, texts: pa.ListArray) -> list[np.ndarray]:
        """Return the token IDs of each text, given as a list of words. Only distinct words are processed in Python."""
        words = texts.flatten().dictionary_encode()
        _, word_offsets, ids = (
            self._look_up(words.dictionary.cast(pa.large_binary()))
            .take(words.indices)
            .buffers()
        )
        text_offsets = np.frombuffer(word_offsets, np.int64)[
            texts.offsets.to_numpy()
        ].tolist()
        return [
            np.frombuffer(ids[start:end], np.int32)
            for start, end in pairwise(text_offsets)
        ]

    def _look_up(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        if self._young.nbytes > self._max_bytes:
            self._young, self._old = _CacheGeneration(), self._young
        hashes = np.fromiter(
            map(xxh32_intdigest, words.to_numpy(zero_copy_only=False)),
            np.uint32,
            len(words),
        )
        pending = np.argsort(hashes)
        resolved = []
        packed_ids = []
        for generation in self._young, self._old:
            hits, ids = generation.find(hashes[pending], words.take(pending))
            resolved.append(pending[hits])
            packed_ids.append(ids)
            pending = np.delete(pending, hits)
        resolved.append(pending)
        packed_ids.append(self._encode_anew(words.take(pending)))
        for indices, ids in zip(resolved[1:], packed_ids[1:]):
            self._young.add(hashes[indices], words.take(indices), ids)
        return pa.concat_arrays(packed_ids).take(np.argsort(np.concatenate(resolved)))

    def _encode_anew(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        texts = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        parts = (
            texts[start : start + _WORD_BATCH_SIZE]
            for start in range(0, len(texts), _WORD_BATCH_SIZE)
        )
        return pa.array(
            [array("i", ids).tobytes() for part in parts for ids in self._encode(part)],
            pa.large_binary(),
        )


def is_wordwise_tokenizer(definition: dict) -> bool:
    """Check whether a tokenizer definition discards ASCII whitespace and encodes each word independently."""

    def get_steps(component: dict | None, key: str) -> list[dict]:
        return [] if component is None else component.get(key, [component])

    first_step, *rest = get_steps(definition["pre_tokenizer"], "pretokenizers") or [
        None
    ]
    return (
        all(
            step in _WORDWISE_NORMALISERS
            for step in get_steps(definition["normalizer"], "normalizers")
        )
        and first_step in _WORDWISE_SPLITS
        and all(
            step["type"] == "ByteLevel"
            and not step["add_prefix_space"]
            and not step["use_regex"]
            for step in rest
        )
        and all(
            re.fullmatch(r"<\S+>|\[\S+\]", token["content"])
            for token in definition["added_tokens"]
        )
    )


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> Iterator[list[int]]:
    return (
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    )


def _build_word_encoder(
    tokenizer: Tokenizer,
) -> Callable[[list[str]], Iterator[list[int]]]:
    """Build a word encoder that passes plain words directly to the tokenizer's model.

    Normalizing and pre-tokenizing them would cost four times more, so each character's mapping is precomputed.
    """
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    plain_chars = filter(_PLAIN_WORD.fullmatch, map(chr, range(256)))
    char_map = {
        ord(char): tokenizer.pre_tokenizer.pre_tokenize_str(normalize(char))[0][0]
        for char in plain_chars
    }
    tokenize = tokenizer.model.tokenize

    def encode_run(run: str) -> list[int]:
        return [token.id for token in tokenize(run.translate(char_map))] if run else []

    encode_punctuation = lru_cache(maxsize=256)(encode_run)

    def encode(words: list[str]) -> Iterator[list[int]]:
        matches = list(map(_PLAIN_WORD.fullmatch, words))
        fallback_ids = _encode_texts(
            tokenizer, [word for word, match in zip(words, matches) if not match]
        )
        return (
            (
                encode_run(match[1]) + encode_punctuation(match[2])
                if match
                else next(fallback_ids)
            )
            for match in matches
        )

    return encode


@kept_while_used
def text_encoder(definition: bytes) -> Callable[[pa.StringArray], Iterable[np.ndarray]]:
    """Return a function that encodes texts to token IDs without truncation or special tokens. Cached per worker."""
    configure_worker()
    tokenizer = Tokenizer.from_buffer(definition)
    config = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not is_wordwise_tokenizer(config):
        return lambda texts: (
            np.array(ids, np.int32)
            for ids in _encode_texts(tokenizer, texts.to_pylist())
        )
    cache = WordCache(_build_word_encoder(tokenizer))
    return lambda texts: cache.encode(pc.ascii_split_whitespace(texts))
