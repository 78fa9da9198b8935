"""Binary token files: ids in patched frame-of-reference blocks.

A file holds the documents of one range of ids, in ascending order. Its ids are cut into blocks of
``BLOCK``. Each block stores its minimum, the differences from it packed at the width that a given
share of them fits, and a list of exceptions (place, high bits) for the rest. The block starts at
the end of the file let a reader fetch any stretch of ids without the blocks before it.

Layout, little-endian: blocks; block starts (uint64 each); document ids (int64) and their token
counts (int64); a footer of six int64: ids, blocks, documents, offset of the block starts, NULL ids
among the documents (they come first), magic number.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierforge.llm.common import map_texts, shuffle_partitions, stored
from tierforge.llm.tokens import encoder, share_tokenizer, tokenizer_file
from tierforge.session import scratch_dir
from tierforge.sources.tables import read_table

BLOCK = 1024
#: Share of a block's ids that the packed width must fit.
FIT = 90
MAGIC = 0x50464F5231
_HEAD = np.dtype([("low", "<u4"), ("n", "<u2"), ("width", "u1"), ("spare", "u1"), ("exceptions", "<u2")])
_TOGETHER = 128


def pack(ids: np.ndarray) -> list[bytes]:
    """Blocks of ``BLOCK`` ids (the last may be shorter) as bytes."""
    out = []
    for i in range(0, len(ids), BLOCK * _TOGETHER):
        some = ids[i:i + BLOCK * _TOGETHER]
        whole = len(some) // BLOCK * BLOCK
        if whole:
            out += _pack_rows(some[:whole].reshape(-1, BLOCK))
        if whole < len(some):
            out += _pack_rows(some[whole:].reshape(1, -1))
    return out


def _pack_rows(rows: np.ndarray) -> list[bytes]:
    low = rows.min(axis=1)
    diff = (rows - low[:, None]).astype("<u4")
    at = min(rows.shape[1] - 1, rows.shape[1] * FIT // 100)
    fits = np.partition(diff, at, axis=1)[:, at]
    widths = np.frexp(fits.astype(float))[1]
    bits = np.unpackbits(diff.view("u1").reshape(*diff.shape, 4), axis=2, bitorder="little")
    out = []
    for k, w in enumerate(widths.tolist()):
        over = np.flatnonzero(diff[k] >> np.uint32(w)) if w < 32 else np.empty(0, int)
        head = np.zeros(1, _HEAD)
        head[0] = (low[k], rows.shape[1], w, 0, len(over))
        out.append(head.tobytes() + np.packbits(bits[k, :, :w], bitorder="little").tobytes()
                   + over.astype("<u2").tobytes() + (diff[k][over] >> np.uint32(w)).astype("<u4").tobytes())
    return out


def unpack(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that begin at ``starts`` in ``data``."""
    out = []
    for s in starts.tolist():
        low, n, w, _, over = np.frombuffer(data, _HEAD, 1, s)[0].tolist()
        s += _HEAD.itemsize
        size = (n * w + 7) // 8
        bits = np.zeros((n, 32), "u1")
        if w:
            bits[:, :w] = np.unpackbits(np.frombuffer(data, "u1", size, s), count=n * w, bitorder="little").reshape(n, w)
        ids = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
        if over:
            at = np.frombuffer(data, "<u2", over, s + size)
            ids[at] |= np.frombuffer(data, "<u4", over, s + size + 2 * over) << np.uint32(w)
        out.append(ids + np.uint32(low))
    return np.concatenate(out) if out else np.empty(0, "<u4")


class TokenFile:
    """Random access to one token file, on any file system that Arrow can open."""

    def __init__(self, path: str):
        fs, inner = _file_system(path)
        self.file = fs.open_input_file(inner)
        size = self.file.size()
        self.n_ids, blocks, docs, self._end, nulls, magic = np.frombuffer(self.file.read_at(48, size - 48), "<i8").tolist()
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        tail = self.file.read_at(size - 48 - self._end, self._end)
        self.starts = np.frombuffer(tail, "<u8", blocks).astype("i8")
        self.doc_ids = [None] * nulls + np.frombuffer(tail, "<i8", docs, 8 * blocks)[nulls:].tolist()
        self.counts = np.frombuffer(tail, "<i8", docs, 8 * (blocks + docs))

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop``, reading only the blocks that hold them."""
        if stop <= start:
            return np.empty(0, "<u4")
        a, b = start // BLOCK, -(-stop // BLOCK)
        begin, end = int(self.starts[a]), int(self.starts[b]) if b < len(self.starts) else self._end
        return unpack(self.file.read_at(end - begin, begin), self.starts[a:b] - begin)[start - a * BLOCK:stop - a * BLOCK]

    def documents(self, at_once: int = 1 << 20) -> Iterator[tuple[int | None, int, int]]:
        """(document id, token count, CRC-32 of its ids) in order; at most ``at_once`` ids in memory."""
        have, base, at = np.empty(0, "<u4"), 0, 0
        for doc, n in zip(self.doc_ids, self.counts.tolist(), strict=True):
            crc, end = 0, at + n
            while at < end:
                if at == base + len(have):
                    base, have = at, self.read(at, min(self.n_ids, at + at_once))
                part = have[at - base:end - base]
                crc, at = zlib.crc32(part.tobytes(), crc), at + len(part)
            yield doc, n, crc


def _file_system(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs`` (doc_id, text), end each document with ``end_id`` and write token files in
    ascending doc_id order below ``folder``, a URI that all executors reach.

    Returns one row per file: part, file, n_ids. A task writes under a name of its own, so a
    repeated attempt can't mix with an earlier one; the rows name the files that count. NULL ids come
    first, a NULL text is empty, and repeated rows are written as often as they occur.
    """
    definition = share_tokenizer(docs.sparkSession, tokenizer)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = None
        rest, starts, doc_ids, counts, size, nulls = np.empty(0, "<u4"), [], [], [], 0, 0
        part, end = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        name = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex[:8]}.pfor"
        fs, inner = _file_system(name)
        fs.create_dir(inner.rsplit("/", 1)[0], recursive=True)
        with fs.open_output_stream(inner) as out:
            def put(ids: np.ndarray) -> None:
                nonlocal size
                for block in pack(ids):
                    starts.append(size)
                    out.write(block)
                    size += len(block)

            for pdf in batches:
                encode = encode or encoder(definition.value, drops_spaces=False)
                waiting, n = [rest.tobytes()], len(rest)
                for doc, data in zip(pdf["doc_id"], encode(pdf["text"]), strict=True):
                    nulls += pd.isna(doc)
                    doc_ids.append(0 if pd.isna(doc) else int(doc))
                    counts.append(len(data) // 4 + 1)
                    waiting += [data, end]
                    n += counts[-1]
                    if n > 1 << 20:
                        ids = np.frombuffer(b"".join(waiting), "<u4")
                        put(ids[:n // BLOCK * BLOCK])
                        waiting, n = [ids[n // BLOCK * BLOCK:].tobytes()], n % BLOCK
                rest = np.frombuffer(b"".join(waiting), "<u4")
            put(rest)
            foot = [sum(counts), len(starts), len(counts), size, nulls, MAGIC]
            for values, kind in ((starts, "<u8"), (doc_ids, "<i8"), (counts, "<i8"), (foot, "<i8")):
                out.write(np.array(values, kind).tobytes())
        yield pd.DataFrame({"part": [part], "file": [name], "n_ids": [sum(counts)]})

    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    ordered = ordered.repartitionByRange(shuffle_partitions(docs), "doc_id").sortWithinPartitions("doc_id")
    # Small batches keep whole texts from piling up next to the encoder.
    return stored(map_texts(ordered, write, "part int, file string, n_ids bigint"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document in ``files`` (part, file, n_ids): doc_id, start (ids of all documents before
    it), n_tokens and ids_crc32, all taken from the files."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("before", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for file, start in zip(pdf["file"], pdf["before"], strict=True):
                rows = pd.DataFrame(TokenFile(file).documents(), columns=["doc_id", "n_tokens", "ids_crc32"])
                rows["doc_id"] = rows["doc_id"].astype("Int64")
                rows["start"] = int(start) + rows["n_tokens"].cumsum() - rows["n_tokens"]
                yield rows[["doc_id", "start", "n_tokens", "ids_crc32"]]

    dealt = files.repartition(shuffle_partitions(files), "file")
    return dealt.mapInPandas(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_output(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to binary files and list what the files hold."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    folder = scratch_dir(spark, "tokens")
    return read_token_files(write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), folder))
