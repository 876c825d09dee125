"""Token ids of documents in compressed binary files with random access.

The format, in a folder of shared storage:

* data files: for each document one Zstandard frame of its ids as
  little-endian unsigned 32-bit integers, one after another. Frames use a
  shared dictionary, trained on the ids of some documents, without which short
  documents would hardly shrink.
* ``dictionary``: the dictionary's bytes and their SHA-256.
* ``index``: a Parquet table with one row for each document: its ``doc_id``,
  ``file``, ``offset`` and ``length`` in bytes, the SHA-256 of the
  ``dictionary``, ``start`` (ids of all documents before it) and ``n_tokens``.
"""

from __future__ import annotations

import hashlib
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from orderlens.llm.files import new_file, open_file
from orderlens.llm.storage import documents, free_name, new_folder, stored
from orderlens.llm.words import BLANKS, hashed_words, pieces

ID_TYPE = np.dtype("<u4")


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of runs one after another, each from its start on for its length."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class WordEncoder:
    """Encodes whole texts, remembering the ids of words it has met.

    For byte-level tokenizers that cut a text into contractions, runs of letters,
    single digits and runs of other characters, in lower case. Texts where the
    cuts could move when it is normalised go to the tokenizer as they are.

    The memory is a few arrays: all remembered words and all their ids one after
    another, found through a table of word hashes. The words themselves are
    compared as well, so equal hashes do no harm. About 60 bytes are needed for
    each of at most ``words`` words; those met early, which are the frequent
    ones, stay.
    """

    PARTS = regex.compile(r"'[stmd]|'[rv]e|'ll|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|\n")
    # Beyond these scripts, and for letters with special lower cases, cuts may differ.
    SURE = re.compile("[\\x00-\\x1b\\x20-\\x84\\x86-\\u012f\\u0131-\\u017e\\u0180-\\u03a2\\u03a4-\\u052f\\u2010-\\u2027\\u2030-\\u205e]*")
    # Byte-level vocabularies spell printable bytes as themselves and number the others from 256 on.
    PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
    SPELLING = {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*PRINTED}))}

    def __init__(self, path: str, words: int = 1 << 18):
        self.tokenizer = Tokenizer.from_file(path)
        self.bits = max(1, (2 * words - 1).bit_length())
        self.table = np.zeros(1 << self.bits, np.int32)
        # Word 0 is empty and stands for all that are not remembered.
        self.known, self.hashes = 1, np.zeros(words + 1, np.uint64)
        self.text, self.text_at = np.zeros(12 * words, np.uint8), np.zeros(words + 2, np.int64)
        self.ids, self.ids_at = np.zeros(4 * words, ID_TYPE), np.zeros(words + 2, np.int64)

    def _direct(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE).tobytes()

    def _sure(self, text: str) -> bool:
        return self.SURE.match(text).end() == len(text) and "<|" not in text and unicodedata.is_normalized("NFC", text)

    def _spelled(self, part: str) -> str:
        if part.isascii() and part.isprintable():
            return part
        return part.encode().decode("latin-1").translate(self.SPELLING)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The two places in the table where a word can stand."""
        return hashes >> np.uint64(64 - self.bits), hashes & np.uint64(len(self.table) - 1)

    def _find(self, letters: np.ndarray, lengths: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, 0 where it is not remembered."""
        first, second = self._places(hashes)
        found = self.table[first]
        other = np.flatnonzero(self.hashes[found] != hashes)
        found[other] = self.table[second[other]]
        begin = self.text_at[found]
        same = self.text.take(_runs(begin, lengths), mode="clip") == letters
        equal = np.logical_and.reduceat(same, np.cumsum(lengths) - lengths)
        return np.where(equal & (self.text_at[found + 1] - begin == lengths), found, 0)

    def _learn(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and how many each has."""
        parts = self.PARTS.findall(b"\n".join([*words, b""]).decode().lower())
        number = {p: i for i, p in enumerate(dict.fromkeys(["\n", *parts]))}
        tokenize = self.tokenizer.model.tokenize
        coded = [[], *([t.id for t in tokenize(self._spelled(p))] for p in list(number)[1:])]
        counts = np.array([len(x) for x in coded])
        ids = np.array([i for x in coded for i in x], ID_TYPE)
        which = np.array([number[p] for p in parts])
        starts = np.append(0, np.flatnonzero(which == 0)[:-1] + 1)
        return ids[_runs((np.cumsum(counts) - counts)[which], counts[which])], np.add.reduceat(counts[which], starts)

    def _remember(self, words: list[bytes], hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        """Keep the first of the words, as many as there is room for."""
        low = self.known
        text_ends = self.text_at[low] + np.cumsum([len(w) for w in words])
        ids_ends = self.ids_at[low] + np.cumsum(counts)
        n = min(len(self.hashes) - low, np.searchsorted(text_ends, len(self.text), "right"),
                np.searchsorted(ids_ends, len(self.ids), "right"))
        if n == 0:
            return
        self.text[self.text_at[low]:text_ends[n - 1]] = np.frombuffer(b"".join(words[:n]), np.uint8)
        self.ids[self.ids_at[low]:ids_ends[n - 1]] = ids[:ids_ends[n - 1] - self.ids_at[low]]
        self.text_at[low + 1:low + n + 1], self.ids_at[low + 1:low + n + 1] = text_ends[:n], ids_ends[:n]
        self.hashes[low:low + n] = hashes[:n]
        self.known += int(n)
        new = np.arange(low, low + n)
        for places in self._places(hashes[:n]):
            new_places = places[new - low]
            free = self.table[new_places] == 0
            self.table[new_places[free]] = new[free]
            new = new[self.table[new_places] != new]

    def _piece(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the words of a piece of text begin, how many ids each has, and all ids."""
        starts, hashes = hashed_words(codes)
        if len(starts) == 0:
            return starts, starts, self.ids[:0]
        blank = codes == 32
        lengths = np.flatnonzero(~blank & np.append(blank[1:], True)) + 1 - starts
        found = self._find(codes[~blank], lengths, hashes)
        counts = self.ids_at[found + 1] - self.ids_at[found]
        missed = np.flatnonzero(found == 0)
        if len(missed) == 0:
            return starts, counts, self.ids[_runs(self.ids_at[found], counts)]
        data = codes.tobytes()
        texts = [data[a:a + n] for a, n in zip(starts[missed].tolist(), lengths[missed].tolist())]
        number = {w: i for i, w in enumerate(dict.fromkeys(texts))}
        which = np.array([number[w] for w in texts])
        new_ids, new_counts = self._learn(list(number))
        counts[missed] = new_counts[which]
        ids = self.ids.take(_runs(self.ids_at[found], counts), mode="clip")
        ids[np.repeat(found == 0, counts)] = new_ids[_runs((np.cumsum(new_counts) - new_counts)[which], new_counts[which])]
        new_hashes = np.zeros(len(number), np.uint64)
        new_hashes[which] = hashes[missed]
        self._remember(list(number), new_hashes, new_ids, new_counts)
        return starts, counts, ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """For each text its ids as little-endian unsigned 32-bit integers."""
        plain = [t is not None and self._sure(t) for t in texts]
        raw = [t.replace("\xa0", " ").encode() for t, ok in zip(texts, plain) if ok]
        starts, counts, ids = [], [], []
        for low, codes in pieces(b" ".join(raw).translate(BLANKS)):
            first, n, found = self._piece(codes)
            starts.append(first + low)
            counts.append(n)
            ids.append(found.tobytes())
        data, ends = b"".join(ids), np.zeros(len(raw), np.int64)
        if starts:
            before = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
            ends = 4 * before[np.searchsorted(np.concatenate(starts), np.cumsum([len(x) + 1 for x in raw]))]
        coded = (data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()))
        return [next(coded) if ok else self._direct(t or "") for t, ok in zip(texts, plain)]


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of this Python process, kept between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def train_dictionary(docs: DataFrame, tokenizer: str, samples: int = 1000, sample_chars: int = 8192,
                     size: int = 32768) -> bytes:
    """A dictionary trained on the ids of about ``samples`` documents, picked by a hash of ``doc_id``.

    At most twice as many, and ``sample_chars`` characters of each, reach the
    driver. With too little to learn from, the dictionary is empty.
    """
    one_in = max(1, docs.count() // samples)
    picked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0).where("text is not null")
    rows = picked.select(F.substring("text", 1, sample_chars).alias("text")).limit(2 * samples)
    ids = encoder(tokenizer).encode([r["text"] for r in rows.collect()])
    try:
        return zstandard.train_dictionary(size, [x for x in ids if x]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _writer(folder: str, tokenizer: str, end_id: int, dictionary: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary)
        press = zstandard.ZstdCompressor(level=1, dict_data=shared)
        end = np.array([end_id], ID_TYPE).tobytes()
        mark, offset = hashlib.sha256(dictionary).hexdigest(), 0
        with new_file(folder, ".ids") as (name, out):
            for batch in batches:
                for low in range(0, len(batch), 256):
                    rows = batch.slice(low, 256)
                    ids = [x + end for x in encoder(tokenizer).encode(rows["text"].to_pylist())]
                    frames = [press.compress(x) for x in ids]
                    offsets = offset + np.cumsum([0, *map(len, frames)])
                    offset = int(offsets[-1])
                    out.write(b"".join(frames))
                    yield pa.RecordBatch.from_arrays(
                        [rows["doc_id"], pa.array([name] * len(rows)), pa.array(offsets[:-1], pa.int64()),
                         pa.array([len(x) for x in frames], pa.int64()), pa.array([mark] * len(rows)),
                         pa.array([len(x) // 4 for x in ids], pa.int64())],
                        ["doc_id", "file", "offset", "length", "dictionary", "n_tokens"])
    return run


def write_token_ids(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write the ids of all documents, in ascending ``doc_id`` order, and return the index.

    ``folder`` must be new. Every document ends with ``end_id``; a null or
    empty text has only that. Rows that repeat a ``doc_id`` follow each other;
    a null ``doc_id`` comes first. An empty table gives an empty index.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    dictionary = train_dictionary(docs, tokenizer)
    spark.createDataFrame([(hashlib.sha256(dictionary).hexdigest(), bytearray(dictionary))],
                          "sha256 string, bytes binary").write.parquet(f"{folder}/dictionary")
    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    written = stored(docs.repartitionByRange(parts, F.col("doc_id").asc_nulls_first()).sortWithinPartitions(
        F.col("doc_id").asc_nulls_first()).mapInArrow(
        _writer(f"{folder}/data", tokenizer, end_id, dictionary),
        f"doc_id {kind}, file string, offset long, length long, dictionary string, n_tokens long"), "token-files")
    # Files hold ranges of doc_id: one row for each gives the ids before it.
    files = written.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("ids"))
    before = Window.orderBy(F.col("first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base")), "token-bases")
    inside = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    written.join(bases, "file").select(
        "doc_id", "file", "offset", "length", "dictionary",
        (F.col("base") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).alias("start"), "n_tokens",
    ).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_token_ids(index: DataFrame, folder: str) -> DataFrame:
    """``index`` with ``ids``, the binary ids of its documents, read from the data files.

    Only the frames of the rows in ``index`` are read, so a filtered index
    gives access to single documents.
    """
    spark = index.sparkSession
    dictionaries = {r["sha256"]: bytes(r["bytes"]) for r in spark.read.parquet(f"{folder}/dictionary").collect()}
    ids = free_name(index, "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = data = None
        press = {k: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(v)) for k, v in dictionaries.items()}
        for batch in batches:
            for low in range(0, len(batch), 256):
                rows, out = batch.slice(low, 256), []
                for file, offset, length, mark in zip(*(rows[c].to_pylist() for c in ("file", "offset", "length", "dictionary"))):
                    if file != name:
                        name, data = file, open_file(f"{folder}/data", file)
                    data.seek(offset)
                    out.append(press[mark].decompress(data.read(length)))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(out, pa.binary())], [*rows.schema.names, ids])

    return index.mapInArrow(run, T.StructType([*index.schema.fields, T.StructField(ids, T.BinaryType())]))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token id files; for each, its place in the ids and their checksum as read back."""
    return tokenized(documents(spark, folder))


def tokenized(docs: DataFrame) -> DataFrame:
    """``docs`` written as token ids to a new folder and read back: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``."""
    target = new_folder(docs.sparkSession, "token-ids")
    index = write_token_ids(docs, target, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_token_ids(index, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
