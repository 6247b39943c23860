"""Token ids as binary files: independent zstandard frames with a seek table at the end.

A file holds the ids of its documents one after the other, as little-endian
unsigned 32-bit integers, cut into frames that are compressed on their own.
Two skippable frames follow.  The first is the document index: document ids,
then the end of each document counted in tokens.  The second is the seek table
of the zstandard seekable format: compressed size, plain size and checksum of
every frame.  A reader fetches both, then decompresses only the frames that the
wanted documents lie in; ordinary zstandard tools can read the file as well.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagehand.llm.tables import read_corpus
from stagehand.session import materialise, work_root

FRAME_BYTES = 1 << 20
SKIPPABLE, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
WORDS_KEPT = 800_000
LATIN = re.compile("[a-zß-öø-ÿ]+")
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents, given as bytes of their ids, to a binary stream."""

    def __init__(self, out, frame_bytes: int = FRAME_BYTES):
        self.out, self.frame_bytes = out, frame_bytes
        self.pending, self.frames, self.doc_ids, self.ends, self.tokens = bytearray(), [], [], [], 0
        self.packer = zstandard.ZstdCompressor(level=1)

    def add(self, doc_id: int, ids: bytes) -> None:
        self.pending += ids
        self.tokens += len(ids) // 4
        self.doc_ids.append(doc_id)
        self.ends.append(self.tokens)
        while len(self.pending) >= self.frame_bytes:
            self._frame(self.frame_bytes)

    def _frame(self, n: int) -> None:
        data = bytes(self.pending[:n])
        del self.pending[:n]
        packed = self.packer.compress(data)
        self.out.write(packed)
        self.frames.append((len(packed), len(data), _checksum(data)))

    def close(self) -> None:
        if self.pending:
            self._frame(len(self.pending))
        index = np.array(self.doc_ids, "<i8").tobytes() + np.array(self.ends, "<i8").tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE, len(index)) + index)
        self.frames.append((len(index) + 8, 0, _checksum(index)))
        table = np.array(self.frames, ENTRY).tobytes() + struct.pack("<IBI", len(self.frames), 0x80, SEEKABLE)
        self.out.write(struct.pack("<II", SEEK_TABLE, len(table)) + table)


class TokenFileReader:
    """Reads documents back from a seekable binary stream of ``size`` bytes."""

    def __init__(self, source, size: int):
        self.source = source
        count, _, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != SEEKABLE:
            raise ValueError("not a token file: it has no seek table at its end")
        self.frames = np.frombuffer(self._at(size - 9 - count * ENTRY.itemsize, count * ENTRY.itemsize), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.frames["packed"], dtype=np.int64)])
        self.plain = np.concatenate([[0], np.cumsum(self.frames["plain"], dtype=np.int64)])
        index = self._at(int(self.starts[-2]) + 8, int(self.frames["packed"][-1]) - 8)
        self._check(index, count - 1)
        self.doc_ids, self.ends = np.frombuffer(index, "<i8").reshape(2, -1)
        self.kept: tuple[int, bytes] = (-1, b"")

    def _at(self, start: int, n: int) -> bytes:
        self.source.seek(start)
        return self.source.read(n)

    def _check(self, data: bytes, frame: int) -> None:
        if _checksum(data) != self.frames["checksum"][frame]:
            raise ValueError(f"frame {frame} is damaged: its checksum differs")

    def _frame(self, k: int) -> bytes:
        if self.kept[0] != k:
            packed = self._at(int(self.starts[k]), int(self.frames["packed"][k]))
            data = zstandard.ZstdDecompressor().decompress(packed, max_output_size=int(self.frames["plain"][k]))
            self._check(data, k)
            self.kept = (k, data)
        return self.kept[1]

    def documents(self, wanted: Iterable[int] | None = None) -> Iterator[tuple[int, int, bytes]]:
        """(doc_id, tokens of the file before it, bytes of its ids) of all or the wanted documents."""
        rows = range(len(self.doc_ids)) if wanted is None else np.flatnonzero(np.isin(self.doc_ids, list(wanted)))
        for row in rows:
            first, end = 4 * int(self.ends[row - 1]) if row else 0, 4 * int(self.ends[row])
            parts, at = [], first
            while at < end:
                k = int(np.searchsorted(self.plain, at, "right")) - 1
                base = int(self.plain[k])
                parts.append(self._frame(k)[at - base : end - base])
                at += len(parts[-1])
            yield int(self.doc_ids[row]), first // 4, b"".join(parts)


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level models write for each byte: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(x for x in range(256) if x not in plain)}


class WordEncoder:
    """Encodes texts with a byte-level tokenizer that lowers case and never joins characters across spaces.

    Each distinct word of a batch is looked up once.  Trailing punctuation is
    encoded apart from the letters before it, since the tokenizer splits there.
    Words of Latin letters go straight to the tokenizer's merge model; all
    others take its whole course.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        self.known: dict[str, bytes] = {}

    def _part(self, text: str) -> bytes:
        if (ids := self.known.get(text)) is None:
            if LATIN.fullmatch(text):
                spelled = text if text.isascii() else text.encode().decode("latin-1").translate(self.letters)
                encoded = [t.id for t in self.model.tokenize(spelled)]
            else:
                encoded = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = self.known[text] = np.array(encoded, "<u4").tobytes()
        return ids

    def _word(self, word: str) -> bytes:
        if (ids := self.known.get(word)) is not None:
            return ids
        stem = word.rstrip(PUNCTUATION)
        low = stem.lower()
        if "|" in word or not LATIN.fullmatch(low):  # may hold a special token, a digit or an apostrophe
            return self._part(word)
        return self._part(low) + self._part(word[len(stem) :]) if len(stem) < len(word) else self._part(low)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, as bytes; a NULL text has none."""
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        ids = [self._word(w) for w in coded.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        firsts, pool, at = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(ids), "<u4"), coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[at])])
        tokens = pool[np.repeat(firsts[at] - ends[:-1], sizes[at]) + np.arange(ends[-1])]
        cuts = ends[words.offsets.to_numpy()]
        return [tokens[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int) -> DataFrame:
    """Encode ``docs(doc_id, text)`` into token files and list the files in document order.

    Documents are range-partitioned and sorted by doc_id; every task writes one
    file.  A NULL or empty text gives only ``end_id``, which closes each
    document.  An empty table gives no file.  Rows that repeat a doc_id follow
    each other.  Columns other than doc_id and text are ignored.

    File names are new for every attempt of a task, and only the names in the
    returned list count, so lost executors and repeated tasks do no harm.
    Columns: path, first_doc_id, n_documents, n_tokens, start (tokens in all
    files before it).
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, out, writer = _encoder(tokenizer_file), struct.pack("<I", end_id), None, None
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1)), strict=True):
                if writer is None:
                    path = f"{folder}/{uuid4().hex}.tokens.zst"
                    store, name = fs.FileSystem.from_uri(path)
                    store.create_dir(name.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(name, compression=None)
                    writer = TokenFileWriter(out)
                writer.add(doc_id, ids + end)
        if writer is not None:
            writer.close()
            out.close()
            row = [path, writer.doc_ids[0], len(writer.doc_ids), writer.tokens]
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["path", "first_doc_id", "n_documents", "n_tokens"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = materialise(
        ordered.mapInArrow(write, "path string, first_doc_id bigint, n_documents bigint, n_tokens bigint"), "token-list"
    )
    before = Window.orderBy("first_doc_id").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents of listed token files: doc_id, start, n_tokens and ids (bytes).

    ``start`` counts the tokens of all documents before it.  Every frame's
    checksum is verified; a damaged file fails the job.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as source:
                    rows, held = [], 0
                    for doc_id, first, ids in TokenFileReader(source, source.size()).documents():
                        rows.append((doc_id, start + first, len(ids) // 4, ids))
                        held += len(ids) + 100
                        if held > 8 * FRAME_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    listed = files.select("path", "start").repartition("path")
    return listed.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to files, read them back and fingerprint them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(read_corpus(spark, folder), tokenizer, work_root(spark, "token-files"), end_id=1)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
