"""Read and write a tokenized corpus as flat binary files that a trainer can memory-map.

The corpus is split into parts in ascending ``doc_id`` order. All integers are little-endian:

* ``<part>.tokens``: the concatenated token ids of its documents, as unsigned 16- or 32-bit integers;
* ``<part>.offsets``: each document's starting token offset, then the end offset, as unsigned 64-bit integers;
* ``<part>.ids``: each document's ``doc_id``, as a signed 64-bit integer.

The Parquet manifest ``parts`` stores each part's sizes and its ``base``, the total token count of all
earlier parts. It is written last and lists only files from successful task attempts, so task failures
and retries are safe. A directory without a manifest is incomplete.
"""

from __future__ import annotations

import posixpath
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from biotarn.llm.corpus import get_unique_documents
from biotarn.llm.encoding import split_batches, text_encoder
from biotarn.operators.ordinals import with_exclusive_prefix_sum
from biotarn.runtime import filesystem
from biotarn.runtime.scratch import materialize
from biotarn.runtime.session import spread, get_task_count
from biotarn.runtime.tasks import map_partitions, map_rows
from biotarn.sources.stored import StorageRoot
from biotarn.sources.tables import write_table

_PART_SCHEMA = (
    "part string, first_doc_id long, n_documents long, n_tokens long, id_bytes int"
)


def _write_parts(
    folder: StorageRoot,
    definition: bytes,
    end_id: int,
    id_bytes: int,
    part_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[tuple]]:
    def encode_batch(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        return zip(batch["doc_id"].to_pylist(), text_encoder(definition)(batch["text"]))

    documents = chain.from_iterable(map(encode_batch, split_batches(batches)))
    eos = end_id.to_bytes(id_bytes, "little")
    for first_doc in documents:
        part = f"{first_doc[0]:019d}-{uuid.uuid4().hex[:12]}"
        doc_ids = []
        offsets = [0]
        with folder.create(f"{part}.tokens") as stream:
            for doc_id, token_ids in chain([first_doc], documents):
                stream.write(token_ids.astype(f"<u{id_bytes}").tobytes() + eos)
                doc_ids.append(doc_id)
                offsets.append(offsets[-1] + len(token_ids) + 1)
                if offsets[-1] >= part_tokens or len(doc_ids) * 256 >= part_tokens:
                    break
        for suffix, values in ("offsets", np.array(offsets, "<u8")), (
            "ids",
            np.array(doc_ids, "<i8"),
        ):
            with folder.create(f"{part}.{suffix}") as stream:
                stream.write(values.tobytes())
        yield [(part, first_doc[0], len(doc_ids), offsets[-1], id_bytes)]


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: bytes,
    end_id: int,
    part_tokens: int = 2**26,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, write the parts to a new ``folder`` and return the manifest.

    ``tokenizer`` is a JSON definition for the tokenizers library. A part is closed at the first document
    boundary where it reaches ``part_tokens`` tokens or ``part_tokens / 256`` documents. Executors must be
    able to access ``folder`` through PyArrow.

    Null or empty text produces only ``end_id``, long text is not truncated, and empty input produces no
    parts. Rows with a null ``doc_id`` are dropped; for duplicate ids, the maximum text is used.
    Other columns are ignored.
    """
    spark = documents.sparkSession
    if filesystem.exists(spark, posixpath.join(folder, "parts")):
        raise FileExistsError(f"{folder} holds a tokenized corpus already")
    filesystem.make_folder(spark, folder)
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_buffer(tokenizer).get_vocab().values()) < 2**16
        else 4
    )
    texts = get_unique_documents(documents).selectExpr(
        "doc_id", "make_valid_utf8(string(data)) AS text"
    )
    sorted_texts = texts.repartitionByRange(
        get_task_count(spark), "doc_id"
    ).sortWithinPartitions("doc_id")
    write = partial(
        _write_parts,
        StorageRoot(filesystem.qualify_path(spark, folder)),
        tokenizer,
        end_id,
        id_bytes,
        part_tokens,
    )
    parts = materialize(map_partitions(sorted_texts, write, _PART_SCHEMA))
    return write_table(
        with_exclusive_prefix_sum(parts, ["first_doc_id"], "n_tokens", "base"),
        posixpath.join(folder, "parts"),
    )


def open_part(
    folder: StorageRoot, part: str, id_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a part's document ids, offsets and tokens, memory-mapped if ``folder`` is mounted, else read in full."""
    dtypes = {"ids": "<i8", "offsets": "<u8", "tokens": f"<u{id_bytes}"}
    return tuple(
        np.frombuffer(folder.content(f"{part}.{suffix}"), dtype)
        for suffix, dtype in dtypes.items()
    )


def _read(
    spark: SparkSession,
    folder: str,
    convert: Callable[[np.ndarray], object],
    column_ddl: str,
) -> DataFrame:
    storage_root = StorageRoot(filesystem.qualify_path(spark, folder))

    def read_part(part: str, id_bytes: int, base_offset: int) -> Iterator[tuple]:
        doc_ids, offsets, tokens = open_part(storage_root, part, id_bytes)
        for doc_id, start, end in zip(
            doc_ids.tolist(), offsets.tolist(), offsets[1:].tolist()
        ):
            yield doc_id, base_offset + start, end - start, convert(tokens[start:end])

    parts = spark.read.parquet(posixpath.join(folder, "parts")).select(
        "part", "id_bytes", "base"
    )
    return map_rows(
        spread(parts, "part"),
        read_part,
        f"doc_id long, start long, n_tokens long, {column_ddl}",
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus-wide ``start`` offset, ``n_tokens`` and token ``ids``."""
    return _read(
        spark, folder, lambda token_ids: token_ids.astype(np.int64), "ids array<long>"
    )


def audit_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`read_token_files`, but replace ``ids`` with ``ids_crc32``, the CRC-32 of the ids as uint32."""
    return _read(
        spark,
        folder,
        lambda token_ids: zlib.crc32(token_ids.astype("<u4")),
        "ids_crc32 long",
    )
