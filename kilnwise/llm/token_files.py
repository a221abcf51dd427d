"""Token ids in seekable Zstandard files.

Each document is a Zstandard frame of its own. A trailing seek table in a skippable frame
holds the frames' compressed and plain sizes and checksums, as the seekable format lays
down, so any Zstandard tool can still read the file. Before it, another skippable frame
lists the documents' ids. A reader fetches both tables and then only the frames it wants.

Layout of the seek table (little-endian, 32-bit): per frame compressed size, plain size and
the low half of the plain data's XXH64; then the number of frames, one byte of flags and a
magic number.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from array import array
from codecs import charmap_decode
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kilnwise.llm import remote
from kilnwise.sources.workspace import new_run_dir, ship_package

SKIPPABLE, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
END_ID = 2
REMEMBERED = 800_000

# Byte-level vocabularies write bytes that are no visible Latin-1 character as those from U+0100 on.
_UNSEEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 255 and b != 173)]
_BYTE_NAMES = "".join(chr(256 + _UNSEEN.index(b)) if b in _UNSEEN else chr(b) for b in range(256))


class Encoder(dict):
    """Turns texts into token ids; remembers the ids of pieces it has seen.

    A byte-level vocabulary never joins what stands before white space with what follows, so a
    text's ids are those of its pieces, each white space with the word after it. Frequent
    pieces are then encoded once. A new piece is cut further between letters or digits and
    punctuation, where such a vocabulary never joins either (only an apostrophe may join what
    follows it), so ``word,`` costs two look-ups if ``word`` is known. A new word of plain letters
    needs no further cutting and goes straight to the merges of the vocabulary. Other kinds of
    vocabulary, texts with special tokens and texts with control characters are encoded whole.
    """

    piece = re.compile(r"\s*\S+|\s+")
    word = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
    cut = re.compile(r"(?<=[0-9A-Za-z])(?=[!-/:-@\[-`{-~])|(?<=[!-&(-/:-@\[-`{-~])(?=[0-9A-Za-z])")

    def __init__(self, definition: str):
        super().__init__()
        parts = json.loads(definition)
        before = parts.get("pre_tokenizer") or {}
        self.tokenizer = Tokenizer.from_str(definition)
        self.merges = self.tokenizer.model
        self.type = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.by_piece = before.get("type") == "ByteLevel" and not before.get("add_prefix_space") and before.get("use_regex", True) and not parts.get("normalizer")
        special = "|".join(re.escape(t["content"]) for t in parts.get("added_tokens", []))
        self.whole = re.compile(r"[\x1c-\x1f\x85]" + (f"|{special}" if special else ""))

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if self.word.fullmatch(piece):
            merged = self.merges.tokenize(charmap_decode(piece.encode(), "strict", _BYTE_NAMES)[0])
            self[piece] = ids = array(self.type, [t.id for t in merged]).tobytes()
            return ids
        parts = self.cut.split(piece)
        self[piece] = ids = self._encode(piece) if len(parts) == 1 else b"".join(map(self.__getitem__, parts))
        return ids

    def _encode(self, text: str) -> bytes:
        return array(self.type, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def ids(self, text: str | None) -> bytes:
        """Ids as little-endian numbers of 2 bytes, or 4 for vocabularies over 65,536."""
        if not text:
            return b""
        if not self.by_piece or self.whole.search(text):
            return self._encode(text)
        return b"".join(map(self.__getitem__, self.piece.findall(text)))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """The worker's encoder; later tasks of the same worker find its pieces again."""
    return Encoder(definition)


class TokenFileWriter:
    def __init__(self, out: BinaryIO, id_bytes: int):
        self.out, self.id_bytes = out, id_bytes
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.frames, self.doc_ids = array("I"), array("q")
        self.missing: list[int] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.compressor.compress(ids)
        self.out.write(frame)
        self.frames.extend((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        if doc_id is None:
            self.missing.append(len(self.doc_ids))
        self.doc_ids.append(doc_id or 0)

    def close(self) -> None:
        """Append the list of documents and the seek table."""
        head = struct.pack("<BQQ", self.id_bytes, len(self.doc_ids), len(self.missing))
        index = head + self.doc_ids.tobytes() + array("q", self.missing).tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE, len(index)) + index)
        self.frames.extend((len(index) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        table = self.frames.tobytes() + struct.pack("<IBI", len(self.frames) // 3, HAS_CHECKSUMS, SEEKABLE)
        self.out.write(struct.pack("<II", SEEK_TABLE, len(table)) + table)
        self.out.close()


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, data: BinaryIO, size: int):
        self.data = data
        frames, _, magic = struct.unpack("<IBI", self._read(size - 9, 9))
        if magic != SEEKABLE:
            raise ValueError("not a seekable token file")
        at = size - 9 - 12 * frames
        table = np.frombuffer(self._read(at, 12 * frames), dtype="<u4").reshape(-1, 3)
        self.offsets = np.concatenate([[0], np.cumsum(table[:, 0], dtype=np.int64)])
        self.sizes, self.checksums = table[:-1, 1], table[:-1, 2]
        index = self._read(int(self.offsets[-2]) + 8, int(table[-1, 0]) - 8)
        self.id_bytes, docs, missing = struct.unpack("<BQQ", index[:17])
        ids, gaps = np.frombuffer(index, "<i8", docs, 17), np.frombuffer(index, "<i8", missing, 17 + 8 * docs)
        self.doc_ids: list[int | None] = ids.tolist()
        for i in gaps.tolist():
            self.doc_ids[i] = None

    def _read(self, at: int, size: int) -> bytes:
        self.data.seek(at)
        return self.data.read(size)

    def tokens(self, nth: int) -> np.ndarray:
        """Ids of the nth document; an error if the file was damaged there."""
        frame = self._read(int(self.offsets[nth]), int(self.offsets[nth + 1] - self.offsets[nth]))
        plain = zstandard.ZstdDecompressor().decompress(frame, max_output_size=int(self.sizes[nth]))
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != self.checksums[nth]:
            raise ValueError(f"checksum of document {nth} does not match")
        return np.frombuffer(plain, dtype=f"<u{self.id_bytes}")


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and write them in ascending doc_id order.

    Rows without an id come first, equal ids in an order of their own; a null text is empty.
    Returns the stored list of files: path, part (their order), n_docs, n_tokens and the
    number of tokens in earlier files (start).
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or new_run_dir(spark, "token-files")
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, writer, uri, tokens = encoder_for(definition.value), None, "", 0
        end = array(encoder.type, [end_id]).tobytes()
        for batch in batches:
            if writer is None:
                out, uri = remote.create(folder, ".tokens.zst")
                writer = TokenFileWriter(out, len(end))
            for doc_id, missing, text in zip(batch["doc_id"], batch["missing"], batch["text"], strict=True):
                ids = encoder.ids(text) + end
                tokens += len(ids) // len(end)
                writer.add(None if missing else int(doc_id), ids)
        if writer:
            writer.close()
            yield pd.DataFrame({"path": [uri], "part": [TaskContext.get().partitionId()], "n_docs": [len(writer.doc_ids)], "n_tokens": [tokens]})

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    rows = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNull().alias("missing"), "text")
    rows.mapInPandas(write, "path string, part int, n_docs long, n_tokens long").write.parquet(f"{folder}/files")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/files").withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame, doc_ids: Sequence[int] | None = None, with_tokens: bool = False) -> DataFrame:
    """One row per document in the files, or per requested document: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it. The checksum covers the ids as
    little-endian unsigned 32-bit numbers. ``with_tokens`` adds the ids as column tokens.
    """
    ship_package(files.sparkSession)
    wanted = None if doc_ids is None else frozenset(doc_ids)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, base in zip(batch["path"], batch["start"], strict=True):
                with remote.open_for_ranges(path) as data:
                    file = TokenFile(data, data.size())
                    starts = base + np.concatenate([[0], np.cumsum(file.sizes // file.id_bytes, dtype=np.int64)])
                    chosen = [i for i, d in enumerate(file.doc_ids) if wanted is None or d in wanted]
                    for at in range(0, len(chosen), 2_000):
                        yield rows(file, starts, chosen[at : at + 2_000])

    def rows(file: TokenFile, starts: np.ndarray, chosen: list[int]) -> pd.DataFrame:
        tokens = [file.tokens(i) for i in chosen]
        out = {
            "doc_id": pd.array([file.doc_ids[i] for i in chosen], dtype="Int64"), "start": starts[chosen],
            "n_tokens": [len(t) for t in tokens], "ids_crc32": [zlib.crc32(t.astype("<u4").tobytes()) for t in tokens],
        }
        return pd.DataFrame(out | ({"tokens": tokens} if with_tokens else {}))

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", tokens array<int>" * with_tokens
    return files.select("path", "start").repartition(max(1, files.count())).mapInPandas(read, schema)
