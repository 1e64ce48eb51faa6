"""Token-id files for training: flat unsigned integers plus 64-bit document offsets.

Documents go to partitions by ranges of their id, in ascending order. Each partition writes three flat little-endian
files: ``tokens-N.bin`` (16-bit ids where the vocabulary allows, else 32-bit), ``offsets-N.idx`` (int64 token offset of
each document within the part, and the total) and ``documents-N.ids`` (int64 document ids). ``parts.json`` names the
parts with their bases: the prefix sums of the parts' token counts, so base + offset is a document's place in the whole
corpus. Readers memory-map the files.

Null texts count as empty, an empty text is its end id alone, rows that share an id stay separate documents (ordered by
text), and a null id is kept: it comes first and reads back as null. An empty table gives no documents.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.llm.files import mapped, new_file, stored_file
from claimcast.llm.tokens import encoder

NO_ID = np.iinfo(np.int64).min


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    plain_specials: bool = False,
) -> list[dict]:
    """Encode every whole text, append ``end_id``, and write the files to ``folder``. Returns the list of parts.
    ``plain_specials`` encodes the strings of special tokens inside texts as ordinary text."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, plain_specials)
        kind = np.dtype("<u2" if max(encode.tokenizer.get_vocab_size(), end_id) <= 1 << 16 else "<u4")
        part, ids, sizes = TaskContext.get().partitionId(), [], []
        with new_file(folder, f"tokens-{part:06d}.bin") as out:
            for batch in batches:
                ids.append(batch.column(0).fill_null(NO_ID).to_numpy())
                for _, tokens in encode.rows(batch.column(1), end_id):
                    sizes.append(len(tokens))
                    out.write(tokens.astype(kind).tobytes())
        offsets = np.concatenate([[0], np.cumsum(np.array(sizes, np.int64))]).astype("<i8")
        with new_file(folder, f"offsets-{part:06d}.idx") as out:
            out.write(offsets.tobytes())
        with new_file(folder, f"documents-{part:06d}.ids") as out:
            out.write(np.concatenate([np.zeros(0, "<i8"), *ids]).astype("<i8").tobytes())
        yield pa.RecordBatch.from_pydict(
            {"part": [part], "documents": [len(sizes)], "tokens": [int(offsets[-1])], "id_bytes": [kind.itemsize]}
        )

    ordered = (
        docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
    )
    written = ordered.mapInArrow(write, "part long, documents long, tokens long, id_bytes long").collect()
    parts, base = [], 0
    for row in sorted(written, key=lambda r: r.part):
        if row.documents:
            parts.append(row.asDict() | {"base": base})
            base += row.tokens
    with new_file(folder, "parts.json") as out:
        out.write(json.dumps(parts).encode())
    return parts


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document: id, start (tokens of all documents before it), token count, and the crc32 of its ids
    as little-endian 32-bit integers. Each task maps some parts; only parts.json goes through the driver."""
    with stored_file(folder, "parts.json") as found:
        parts = json.loads(found.read())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, base, width in zip(*(batch.column(i).to_pylist() for i in range(3))):
                tokens = mapped(folder, f"tokens-{part:06d}.bin", np.dtype(f"<u{width}"))
                offsets = mapped(folder, f"offsets-{part:06d}.idx", np.dtype("<i8"))
                ids = mapped(folder, f"documents-{part:06d}.ids", np.dtype("<i8"))
                crc = [
                    zlib.crc32(tokens[a:b].astype("<u4").tobytes())
                    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())
                ]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(np.array(ids), mask=np.array(ids == NO_ID)),
                        "start": base + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids_crc32": pa.array(crc, pa.int64()),
                    }
                )

    rows = [(p["part"], p["base"], p["id_bytes"]) for p in parts]
    listed = spark.createDataFrame(rows, "part long, base long, id_bytes long").repartition(max(1, len(rows)))
    return listed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
