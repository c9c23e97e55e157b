"""Token ids of a corpus in seekable binary files, so that a reader decompresses only the documents it asks for.

A file holds one independent zstandard frame for each document (its ids as
little-endian unsigned 32-bit integers), then a frame with the documents' ids as
little-endian signed 64-bit integers, then the seek table of the public
zstandard seekable format: a skippable frame with the compressed size, the
decompressed size and a checksum of every frame. Documents stand in ascending
doc_id order within a file and across files.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from motormart.llm.hashing import small_batches

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
#: Descriptor bit that says that seek table entries have checksums.
HAS_CHECKSUMS = 0x80
ENTRY = struct.Struct("<III")
FOOTER = struct.Struct("<IBI")

FILES = "file string, first_doc long, n_documents long, n_tokens long"


class WordEncoder:
    """Encode texts one word at a time and remember words.

    For a tokenizer that ignores case, drops white space and takes letters and
    punctuation apart before anything else, a text's ids are those of its words in
    a row. Most words of a corpus repeat, so few are encoded. About ``most_words``
    are remembered, and between tasks only the first ``kept_words``: common words come
    early, and rare ones would fill a worker that does other work by then.
    """

    def __init__(self, tokenizer_json: str, most_words: int = 1_000_000, kept_words: int = 400_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        suffix, vocabulary = self.tokenizer.model.end_of_word_suffix, self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        # Lower-case ASCII words are in normal form already.
        self.plain = Tokenizer.from_str(tokenizer_json)
        self.plain.normalizer = normalizers.Sequence([])
        self.most_words, self.kept_words = most_words, kept_words
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if len(self.known) > self.most_words:
            self.forget_rare()
        # The names of special tokens keep their case.
        split = [(t if b"<|" in t else t.lower()).replace(b"\n", b" ").split(b" ") for t in texts]
        found = [list(map(self.known.get, words)) for words in split]
        self.learn({w for words, ids in zip(split, found, strict=True) if None in ids for w, i in zip(words, ids, strict=True) if i is None})
        known = self.known
        return [
            b"".join([known[w] if i is None else i for w, i in zip(words, ids, strict=True)] if None in ids else ids)
            for words, ids in zip(split, found, strict=True)
        ]

    def forget_rare(self) -> None:
        """Keep only the words learnt first."""
        self.known = dict(islice(self.known.items(), self.kept_words))

    def learn(self, words: set[bytes]) -> None:
        """Find the ids of new words."""
        # A stop or comma after a letter is a token of its own.
        ending = {w for w in words if w[-1:] in (b".", b",") and w[-2:-1].isalpha()}
        stems = ((words - ending) | {w[:-1] for w in ending} | {b".", b","}) - self.known.keys()
        plain, letters, others = [], [], []
        for word in stems:
            text = word.decode()
            if not text.isalpha():
                others.append(text)
            else:
                (plain if word.islower() and text.isascii() else letters).append(text)
        self._add(plain, *self._encode_letters(self.plain, plain))
        self._add(letters, *self._encode_letters(self.tokenizer, letters))
        self._add(others, *self._encode_any(others))
        for word in ending:
            self.known[word] = self.known[word[:-1]] + self.known[word[-1:]]

    def _encode_letters(self, tokenizer: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of letters only, and where each word's end: its last token is one that ends words."""
        ids = np.array(tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = np.flatnonzero(self.ends[ids]) + 1
        return (ids, ends) if len(ends) == len(words) else self._encode_any(words)

    def _encode_any(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of any words, and where each word's end: they are those that stand over it."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        place = np.array([start for start, _ in found.offsets], dtype=np.int64)
        return np.array(found.ids, dtype="<u4"), np.searchsorted(place, np.cumsum([len(w) + 1 for w in words]))

    def _add(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        data, ends = ids.tobytes(), (4 * ends).tolist()
        self.known.update(zip(map(str.encode, words), (data[a:b] for a, b in zip([0, *ends], ends, strict=False)), strict=True))


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """This process's encoder: worker processes are used again, and so are the words that they know."""
    return WordEncoder(tokenizer_json)


class FrameWriter:
    """Write frames to an open file, then their seek table."""

    def __init__(self, out: BinaryIO, level: int = 3):
        self.out, self.entries = out, []
        self.compressor = zstandard.ZstdCompressor(level=level)

    def add(self, data: bytes) -> None:
        frame = self.compressor.compress(data)
        self.out.write(frame)
        self.entries.append(ENTRY.pack(len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def finish(self) -> None:
        table = b"".join(self.entries)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + FOOTER.size))
        self.out.write(table)
        self.out.write(FOOTER.pack(len(self.entries), HAS_CHECKSUMS, SEEKABLE_MAGIC))


class TokenFile:
    """Read documents of one file; only their own frames are read and decompressed."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        size = source.size()
        source.seek(size - FOOTER.size)
        frames, descriptor, magic = FOOTER.unpack(source.read(FOOTER.size))
        if magic != SEEKABLE_MAGIC or not descriptor & HAS_CHECKSUMS:
            raise ValueError("not a seekable file with checksums")
        source.seek(size - FOOTER.size - frames * ENTRY.size)
        self.table = np.frombuffer(source.read(frames * ENTRY.size), dtype="<u4").reshape(-1, 3)
        self.starts = np.concatenate(([0], np.cumsum(self.table[:, 0], dtype=np.int64)))
        self.doc_ids = np.frombuffer(self.frame(frames - 1), dtype="<i8")

    def frame(self, number: int) -> bytes:
        self.source.seek(int(self.starts[number]))
        packed, size, checksum = (int(x) for x in self.table[number])
        data = zstandard.ZstdDecompressor().decompress(self.source.read(packed), max_output_size=size)
        if len(data) != size or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {number} is damaged")
        return data

    def tokens(self, doc_id: int) -> list[np.ndarray]:
        """The ids of each document with this doc_id."""
        first, last = np.searchsorted(self.doc_ids, [doc_id, doc_id + 1])
        return [np.frombuffer(self.frame(i), dtype="<u4") for i in range(first, last)]


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Encode every whole text, append ``end_id`` to each, and write the ids as files under ``folder``.

    The tokenizer must encode words on their own (see ``WordEncoder``). A
    null text counts as empty; rows with the same doc_id are written one after the
    other; a row without doc_id isn't written, as no reader could ask for it.

    Each attempt of a task writes a file of its own, and ``folder/files`` (a
    Parquet table) lists those of the attempts that counted. Returns that table:
    file, first_doc, n_documents, n_tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as opened:
        tokenizer_json = opened.read()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return
        encoder, doc_ids, tokens = word_encoder(tokenizer_json), [], 0
        end = np.array([end_id], dtype="<u4").tobytes()
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path = f"{root}/{uuid.uuid4().hex}.zst"
        with store.open_output_stream(path, compression=None) as out:
            frames = FrameWriter(out)
            for batch in small_batches(chain([first], batches), "text", 4 << 20):
                doc_ids += batch.column("doc_id").to_pylist()
                for ids in encoder.encode([t or b"" for t in batch.column("text").to_pylist()]):
                    frames.add(ids + end)
                    tokens += len(ids) // 4 + 1
            frames.add(np.array(doc_ids, dtype="<i8").tobytes())
            frames.finish()
        encoder.forget_rare()
        if doc_ids:
            yield pa.RecordBatch.from_pylist(
                [{"file": os.path.basename(path), "first_doc": doc_ids[0], "n_documents": len(doc_ids), "n_tokens": tokens}]
            )

    (
        documents.where("doc_id is not null")
        .select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(write, FILES)
        .write.parquet(f"{folder}/files")
    )
    return documents.sparkSession.read.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents of the files under ``folder`` back.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32
    (unsigned crc32 of the ids as little-endian unsigned 32-bit integers).
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        for batch in batches:
            for file, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(), strict=True):
                with store.open_input_file(f"{root}/{file}") as source:
                    tokens = TokenFile(source)
                    rows = []
                    for number in range(len(tokens.doc_ids)):
                        data = tokens.frame(number)
                        rows.append((start, len(data) // 4, zlib.crc32(data)))
                        start += len(data) // 4
                    starts, counts, sums = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, pa.int64()) for x in (tokens.doc_ids, starts, counts, sums)],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    # One row for each file, so the running total fits one task.
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/files").select(
        "file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start")
    )
    # A stated number of partitions, as adaptive execution would join so small rows into one task.
    return files.repartition(max(files.count(), 1), "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
