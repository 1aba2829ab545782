"""Token files: documents as token ids in independently compressed frames.

A file holds one Zstandard frame for each document, in ascending ``doc_id``
order, and ends with two skippable frames:

* the index: document ids as 64-bit integers, after one byte that gives the
  bytes per token id (2 or 4),
* the seek table of the Zstandard seekable format: compressed size, plain
  size and checksum of every frame, then the frame count, a flag byte and a
  magic number.

So any Zstandard tool can unpack a whole file, and a reader that wants a few
documents reads the end of the file and those frames only. All numbers are
little-endian.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.scratch import shuffle_width, stored
from sluice.llm.words import Words, slices, words_of
from sluice.session import read_table, scratch_root

END_ID = 1
INDEX_MAGIC, SEEK_MAGIC, SEEK_FOOTER = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
NO_ID = -(2**63)
_SLOTS = 1 << 20
_IDS_KEPT = 8
_WORDS_AT_ONCE = 10_000
_MARK = "\x01"


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words seen before.

    This gives the ids of the whole text for tokenizers that drop white space
    and never join characters across it. If the tokenizer ignores case, and
    splits off a full stop or comma, fewer different words remain to encode.

    Words are remembered in a table of fixed size under a 64-bit hash. A new
    word takes the slot of an older one with the same last bits, so memory
    doesn't grow with the vocabulary.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.type = np.dtype("<u2" if size <= 65_536 else "<u4")
        self.keys = np.zeros(_SLOTS, np.uint64)
        self.keys[0] = 1  # an empty slot must not match the hash 0
        self.sizes = np.zeros(_SLOTS, np.uint8)
        self.kept = np.zeros((_SLOTS, _IDS_KEPT), self.type)
        ids = lambda x: self.tokenizer.encode(x, add_special_tokens=False).ids
        self.plain = ids("Words") == ids("words") and all(ids("words" + c) == ids("words") + ids(c) for c in ".,")
        mark = ids(_MARK)
        self.mark = mark[0] if len(mark) == 1 and ids(f"a {_MARK} b") == ids("a") + mark + ids("b") else None
        whole = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.odd = "|".join(re.escape(x) for x in [*whole, _MARK])

    def ids_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each word, and all ids in one row."""
        sizes, flat = [np.zeros(0, np.int64)], [np.zeros(0, self.type)]
        many = 1 if self.mark is None else 100
        for k in range(0, len(words), _WORDS_AT_ONCE):  # encodings are bulky, so few exist at a time
            some = words[k : k + _WORDS_AT_ONCE]
            texts = [f" {_MARK} ".join(some[i : i + many]) for i in range(0, len(some), many)]
            for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
                ids = np.array(found.ids, self.type)
                cut = ids == self.mark if many > 1 else np.zeros(len(ids), bool)
                sizes.append(np.diff(np.flatnonzero(cut), prepend=-1, append=len(ids)) - 1)
                flat.append(ids[~cut])
        return np.concatenate(sizes), np.concatenate(flat)

    def whole(self, text: str) -> bytes:
        """The ids of a text with special tokens or marks, which can't be looked up word by word."""
        words = text.encode().split()
        parts = (b" ".join(words[k : k + _WORDS_AT_ONCE]).decode() for k in range(0, len(words), _WORDS_AT_ONCE))
        return b"".join(np.array(self.tokenizer.encode(x, add_special_tokens=False).ids, self.type).tobytes() for x in parts)

    def encode(self, texts: pa.Array, end: int) -> Iterator[bytes]:
        """The packed ids of each text, followed by ``end``; null counts as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        odd = pc.match_substring_regex(texts, self.odd, ignore_case=True)
        words = words_of(pc.if_else(odd, "", texts), fold=self.plain)
        if self.plain:
            words = _split_edges(words)
        hashes, which = np.unique(words.hashes(), return_inverse=True)
        slot = (hashes % _SLOTS).astype(np.int64)
        hit = self.keys[slot] == hashes
        old, new = np.flatnonzero(hit), np.flatnonzero(~hit)
        at = np.empty(len(hashes), np.int64)
        at[which] = np.arange(len(which))
        raw = words.data.tobytes()
        found, ids = self.ids_of([raw[a:b].decode() for a, b in zip(words.start[at[new]].tolist(), words.end[at[new]].tolist())])

        sizes = np.empty(len(hashes), np.int64)
        sizes[old], sizes[new] = self.sizes[slot[old]], found
        pool = np.concatenate([self.kept[slot[old]][np.arange(_IDS_KEPT) < sizes[old, None]], ids])
        order = np.concatenate([old, new])
        start = np.empty(len(hashes), np.int64)
        start[order] = np.cumsum(sizes[order]) - sizes[order]
        self._keep(hashes[new], slot[new], found, ids)

        each = sizes[which]
        ends = np.concatenate([[0], np.cumsum(each)])
        out = pool[np.repeat(start[which] - ends[:-1], each) + np.arange(ends[-1])]
        last = np.array([end], self.type).tobytes()
        bounds = ends[words.first].tolist()
        for k, (a, b, special) in enumerate(zip(bounds, bounds[1:], odd.to_pylist())):
            yield (self.whole(texts[k].as_py()) if special else out[a:b].tobytes()) + last

    def _keep(self, hashes: np.ndarray, slot: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Remember new words, but for those with very many ids."""
        fits = sizes <= _IDS_KEPT
        _, one = np.unique(slot[fits], return_index=True)  # two new words may want the same slot
        chosen = np.flatnonzero(fits)[one]
        rows = np.zeros((len(chosen), _IDS_KEPT), self.type)
        inside = np.arange(_IDS_KEPT) < sizes[chosen, None]
        rows[inside] = ids[((np.cumsum(sizes) - sizes)[chosen, None] + np.arange(_IDS_KEPT))[inside]]
        self.keys[slot[chosen]], self.sizes[slot[chosen]], self.kept[slot[chosen]] = hashes[chosen], sizes[chosen], rows


def _split_edges(words: Words) -> Words:
    """Make a full stop or comma after a letter, at the end of a word, a word of its own."""
    last, before = words.data[words.end - 1], words.data[np.maximum(words.end - 2, 0)]
    edge = ((last == ord(".")) | (last == ord(","))) & (before >= ord("a")) & (before <= ord("z")) & (words.end - words.start > 1)
    of = np.repeat(np.arange(len(edge)), 1 + edge)
    second = np.zeros(len(of), bool)
    second[1:] = of[1:] == of[:-1]
    start = np.where(second, words.end[of] - 1, words.start[of])
    end = np.where(second, words.end[of], words.end[of] - edge[of])
    moved = np.concatenate([[0], np.cumsum(1 + edge)])
    return Words(words.data, start, end, words.row[of], moved[words.first])


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker process."""
    return WordEncoder(path)


def write_file(out, documents: Iterable[tuple[int | None, bytes]], width: int) -> tuple[int, int]:
    """Write packed token ids to an open file; returns the documents and tokens written."""
    pack = zstandard.ZstdCompressor(level=3)
    ids, table, tokens = [], [], 0
    for doc_id, plain in documents:
        frame = pack.compress(plain)
        out.write(frame)
        ids.append(NO_ID if doc_id is None else doc_id)
        table.append(struct.pack("<III", len(frame), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        tokens += len(plain) // width
    index = bytes([width]) + np.array(ids, "<i8").tobytes()
    out.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
    seek = b"".join(table) + struct.pack("<IBI", len(ids), 0x80, SEEK_FOOTER)
    out.write(struct.pack("<II", SEEK_MAGIC, len(seek)) + seek)
    return len(ids), tokens


def read_file(source, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Yield ``(doc_id, tokens before it in the file, token ids)`` from an open file.

    With ``wanted``, only the frames of these documents are read. A frame
    that doesn't match its checksum raises ValueError.
    """
    end = source.size()
    source.seek(end - 9)
    count, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEK_FOOTER:
        raise ValueError("the file has no seek table at its end")
    table_at, index_at = end - 9 - 12 * count, end - 9 - 12 * count - 8 - 8 * count - 1
    source.seek(index_at)
    head = source.read(1 + 8 * count)
    width, ids = head[0], np.frombuffer(head, "<i8", count, 1)
    source.seek(table_at)
    packed, plain, sums = np.frombuffer(source.read(12 * count), "<u4").reshape(-1, 3).astype(np.int64).T
    at = np.concatenate([[0], np.cumsum(packed)])
    before = np.concatenate([[0], np.cumsum(plain // width)])
    unpack = zstandard.ZstdDecompressor()
    for k, doc_id in enumerate(ids.tolist()):
        if wanted is not None and doc_id not in wanted:
            continue
        source.seek(int(at[k]))
        data = unpack.decompress(source.read(int(packed[k])), max_output_size=int(plain[k]))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != sums[k]:
            raise ValueError(f"document {doc_id} doesn't match its checksum")
        yield None if doc_id == NO_ID else doc_id, int(before[k]), np.frombuffer(data, f"<u{width}")


def _open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end: int = END_ID) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into token files under ``folder``.

    ``folder`` has to be reachable by every executor. Returns the list of
    files: ``file``, ``first`` (smallest doc_id), ``documents``, ``tokens``
    and ``start``, the number of tokens in all files before. Documents are
    range-partitioned by ``doc_id``, and a task streams its range into one
    file. Only listed files count: a repeated task writes a new file. Null or
    empty texts give just the end id. Rows without ``doc_id`` come first,
    rows with equal ones stand next to each other, and an empty table gives
    an empty list.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = _encoder(tokenizer), []

        def documents():
            for batch in slices(batches):
                ids = batch.column("doc_id").to_pylist()
                first.append(ids[0])
                yield from zip(ids, encoder.encode(batch.column("text"), end))

        rows = documents()
        head = next(rows, None)
        if head is None:
            return
        system, path = _open_folder(folder)
        system.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.tokens.zst"
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            written = write_file(out, _chain(head, rows), encoder.type.itemsize)
        yield pa.RecordBatch.from_pydict({
            "file": [f"{folder.rstrip('/')}/{name}"], "first": pa.array(first[:1], pa.int64()),
            "documents": [written[0]], "tokens": [written[1]],
        })

    ordered = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    files = stored(ordered.mapInArrow(write, "file string, first bigint, documents bigint, tokens bigint"), "token-files")
    before = Window.orderBy(F.asc_nulls_first("first")).rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _chain(head, rest):
    yield head
    yield from rest


def read_tokens(files: DataFrame, wanted: list[int] | None = None) -> DataFrame:
    """Read listed token files: ``doc_id``, ``start`` (tokens in all documents
    before it) and ``ids``, packed as little-endian 32-bit integers.

    ``wanted`` names the documents to read; all others are skipped unread.
    """
    chosen = None if wanted is None else set(wanted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "ids"]
        kinds = [pa.int64(), pa.int64(), pa.binary()]
        for row in (x for batch in batches for x in batch.to_pylist()):
            system, path = _open_folder(row["file"])
            rows, size = [], 0
            with system.open_input_file(path) as source:
                for doc_id, before, ids in read_file(source, chosen):
                    rows.append((doc_id, row["start"] + before, ids.astype("<u4").tobytes()))
                    size += 4 * len(ids)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

    each = files.select("file", "start").repartition(shuffle_width(files.sparkSession), "file")
    return each.mapInArrow(read, "doc_id bigint, start bigint, ids binary")


def token_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` to token files, read them back, and describe each document:
    ``doc_id``, ``start``, ``n_tokens`` with the end id, and ``ids_crc32`` of its ids."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_tokens(docs, f"{scratch_root(docs.sparkSession)}/tokens-{uuid.uuid4().hex[:12]}", path)
    return read_tokens(stored(files, "token-list")).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole ``documents`` table as token files, read back and described."""
    return token_digests(read_table(spark, source_dir, "documents"))
