"""Token-id files for training: flat unsigned integers plus a document index.

``write_token_files`` encodes documents and lays their ids out in ascending
document order.  A folder holds, for each part number,

- ``kind=tokens/part-NNNNN*``: the ids of the part's documents, one after the
  other, as little-endian unsigned 16- or 32-bit integers;
- ``kind=index/part-NNNNN*``: one record per document, its id and the position
  of its first token within the part, both 64 bits;

and ``bases``, a small table with the number of tokens before each part.  The
files have no headers, so they can be memory-mapped.

Spark's text writer writes the bytes: a record's last byte is always zero, so
it serves as the line separator.  That keeps Spark's commit protocol, and a
lost executor leaves no half-written file.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from revlens.llm.words import BLOCK_BYTES, split_words, text_bytes
from revlens.session import shuffle_partitions, work_path
from revlens.sources.tables import read_table

INDEX_RECORD = np.dtype([("doc_id", "<i8"), ("start", "<i8")])

# Stands for a null document id in the index.
NO_ID = -(1 << 63)

# Words a task remembers the ids of before it starts afresh.
CACHED_WORDS = 1 << 20
_PLACES = 1 << 22  # of the table that finds them; a block adds far fewer words than are left free

# Documents whose ids a task holds at a time.
HELD_TEXTS = 500

# Letters that normalising leaves composed and that lower-case one by one, then ASCII marks other than the apostrophe.
# U+0130 is left out: its lower case is two characters.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([!-&(-/:-@\[-`{-~]*)")

# Each task runs on one core.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


class ByteLetters(dict):
    """For ``str.translate``: how the library spells a character's bytes."""

    SPELL = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = spelt = self.SPELL.pre_tokenize_str(chr(code))[0][0]
        return spelt


class WordEncoder:
    """Encodes texts with a ``tokenizers`` tokenizer, remembering the ids of words already seen.

    The ids of a text are those of its white-space separated words, one after
    the other, when the tokenizer drops white space.  ``stands_alone`` tests
    this; texts are encoded whole for a tokenizer that fails the test.
    """

    PROBE = ["Th", "reer,", "x1", "don't", "(a", "é.", "#"]

    def __init__(self, config: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(config)
        self.end_id = end_id
        self.dtype = id_type(self.tokenizer.get_vocab_size(), end_id)
        self.model = self.tokenizer.model
        self.letters = ByteLetters()
        self.plain = self._plain_words()
        self.stands_alone = self._full([" \n ".join(self.PROBE)])[0] == [i for ids in self._full(self.PROBE) for i in ids]
        self._clear()

    def _clear(self) -> None:
        """Forget all words; slot 0 is the end id."""
        self.table, self.known = np.zeros(_PLACES, np.int32), 1
        self.hashes, self.first, self.length = (np.zeros(1 << 16, t) for t in (np.uint64, np.int64, np.int64))
        self.pool, self.used = np.zeros(1 << 18, self.dtype), 1
        self.pool[0], self.length[0] = self.end_id, 1

    def _full(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _plain_words(self) -> bool:
        """Whether Latin words can go to the model directly, apart from the marks after them."""
        try:
            return all(self._full([w + t])[0] == self._direct(w) + self._full([t])[0]
                       for w in ("a", "Reer", "unthinkable", "zqxjv", "Être", "größe", "niño") for t in ("", ".", ",", "***", ")-", "$_"))
        except Exception as e:  # the library raises plain exceptions for pieces that a model cannot take
            if type(e) is not Exception:
                raise
            return False

    def _direct(self, piece: str) -> list[int]:
        piece = piece.lower()
        return [t.id for t in self.model.tokenize(piece if piece.isascii() else piece.translate(self.letters))]

    def _words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word; plain words skip normalising and splitting, which take most of the time."""
        if not self.plain:
            return self._full(words)
        found = [PLAIN.fullmatch(word) for word in words]
        tails = list({m[2] for m in found if m})
        tail = dict(zip(tails, self._full(tails)))
        rest = iter(self._full([word for word, m in zip(words, found) if not m]))
        return [self._direct(m[1]) + tail[m[2]] if m else next(rest) for m in found]

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each word, 0 for unknown ones; a word stands at its hash's place or at the next free one."""
        slots = np.zeros(len(hashes), np.int64)
        left, place = np.arange(len(hashes)), (hashes % np.uint64(_PLACES)).astype(np.int64)
        while len(left):
            slot = self.table[place]
            same = self.hashes[slot] == hashes[left]
            slots[left[same]] = slot[same]
            on = ~same & (slot > 0)
            left, place = left[on], (place[on] + 1) % _PLACES
        return slots

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids = self._words(words)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        new = np.fromiter(chain.from_iterable(ids), self.dtype, int(lengths.sum()))
        k, to = self.known, self.known + len(ids)
        while to > len(self.first):
            self.hashes, self.first, self.length = (np.concatenate([x, x]) for x in (self.hashes, self.first, self.length))
        while self.used + len(new) > len(self.pool):
            self.pool = np.concatenate([self.pool] * 2)
        self.pool[self.used:self.used + len(new)] = new
        self.hashes[k:to], self.length[k:to] = hashes, lengths
        self.first[k:to] = self.used + np.cumsum(lengths) - lengths
        self.known, self.used = to, self.used + len(new)
        left, place = np.arange(k, to), (hashes % np.uint64(_PLACES)).astype(np.int64)
        while len(left):
            free = self.table[place] == 0
            self.table[place[free]] = left[free]
            on = self.table[place] != left
            left, place = left[on], (place[on] + 1) % _PLACES

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text of a string column (null: empty), the end id last."""
        data, bounds = text_bytes(column)
        if not self.stands_alone:
            for a, b in zip(bounds[:-1], bounds[1:]):
                yield np.array(self._full([data[a:b].tobytes().decode()])[0] + [self.end_id], self.dtype)
            return
        row, n = 0, len(bounds) - 1
        while row < n:
            to = max(row + 1, int(np.searchsorted(bounds, bounds[row] + BLOCK_BYTES, side="right")) - 1)
            yield from self._block(data[bounds[row]:bounds[to]], bounds[row:to + 1] - bounds[row])
            row = to

    def _block(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
        words = split_words(data, bounds, fold=False)
        if self.known > CACHED_WORDS:
            self._clear()
        slots = self._find(words.hashes)
        new = np.flatnonzero(slots == 0)
        if len(new):
            hashes, at, inverse = np.unique(words.hashes[new], return_index=True, return_inverse=True)
            raw, places = data.tobytes(), new[at]
            slots[new] = self.known + inverse
            self._learn(hashes, [raw[a:b].decode() for a, b in zip(words.start[places].tolist(), words.end[places].tolist())])
        last = np.cumsum(words.counts)
        slots = np.insert(slots, last, 0)
        lengths = self.length[slots]
        ends = np.cumsum(lengths)
        ids = self.pool[np.repeat(self.first[slots] - (ends - lengths), lengths) + np.arange(ends[-1])]
        cuts = [0, *ends[last + np.arange(len(last))].tolist()]
        for a, b in zip(cuts, cuts[1:]):
            yield ids[a:b]


@lru_cache(maxsize=1)
def shared_encoder(config: str, end_id: int) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs, so that they share the known words."""
    return WordEncoder(config, end_id)


def id_type(vocabulary: int, end_id: int) -> np.dtype:
    """Two bytes when every id fits and the end id's high byte is zero, else four."""
    if not 0 <= end_id < 1 << 24 or vocabulary > 1 << 24:
        raise ValueError("token ids must be below 2**24")
    return np.dtype("<u2") if vocabulary <= 1 << 16 and end_id < 256 else np.dtype("<u4")


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, files: int | None = None) -> None:
    """Encode ``docs`` (``doc_id``, ``text``; other columns are ignored) into a new ``folder``.

    Documents are laid out by ascending id, null ids first and equal ids by
    text; null and empty texts hold only the end id.  ``files`` is the number
    of parts, the session's shuffle partitions by default; choose it so that
    a part stays below a few hundred MB.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        config = spark.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encoded_rows(batches, shared_encoder(config.value, end_id))

    ranged = docs.select("doc_id", "text").repartitionByRange(files or shuffle_partitions(spark), "doc_id")
    encoded = ranged.sortWithinPartitions("doc_id", "text").mapInArrow(encode, "kind string, row long, bytes binary")
    encoded.sortWithinPartitions("kind", "row").select("kind", F.col("bytes").cast("string").alias("value")).write.partitionBy(
        "kind").option("lineSep", "\0").option("compression", "none").text(f"{folder}/parts")
    _part_table(spark, folder).write.parquet(f"{folder}/bases")


def encoded_rows(batches: Iterator[pa.RecordBatch], encoder: WordEncoder) -> Iterator[pa.RecordBatch]:
    """The file records of a part's documents, ``HELD_TEXTS`` documents at a time, so that a task never holds the ids of a whole batch."""
    row, total = 0, 0
    for batch in batches:
        for at in range(0, len(batch), HELD_TEXTS):
            part = batch.slice(at, HELD_TEXTS)
            ids = list(encoder.encode(part["text"]))
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            records = np.empty(len(ids), INDEX_RECORD)
            records["doc_id"] = part["doc_id"].cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            records["start"] = total + np.cumsum(lengths) - lengths
            numbers = np.arange(row, row + len(ids))
            yield _rows("tokens", numbers, [x.tobytes()[:-1] for x in ids])
            yield _rows("index", numbers, [x.tobytes()[:-1] for x in records])
            row, total = row + len(ids), total + int(lengths.sum())


def _rows(kind: str, numbers: np.ndarray, values: list[bytes]) -> pa.RecordBatch:
    return pa.record_batch({"kind": pa.array([kind] * len(values)), "row": pa.array(numbers), "bytes": pa.array(values, pa.binary())})


def _part_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each part's two files and the bytes of token files before it, by a prefix sum over the file sizes."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{folder}/parts").select(
        F.regexp_extract("path", r"part-(\d+)", 1).cast("int").alias("part"),
        F.regexp_extract("path", r"kind=(\w+)", 1).alias("kind"), "path", "length")
    pick = lambda kind, column: F.max(F.when(F.col("kind") == kind, F.col(column)))
    parts = found.where("kind != ''").groupBy("part").agg(
        pick("tokens", "path").alias("tokens"), pick("index", "path").alias("index"), pick("tokens", "length").alias("bytes"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part file
    return parts.withColumn("bytes_before", F.coalesce(F.sum("bytes").over(before), F.lit(0)))


def _mapped(uri: str, dtype: np.dtype) -> np.ndarray:
    """A flat file's values; files on a mounted disk are memory-mapped, others read from their store."""
    store, path = pafs.FileSystem.from_uri(uri)
    if isinstance(store, pafs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), dtype=dtype)


def read_token_files(spark: SparkSession, folder: str, id_bytes: int) -> DataFrame:
    """One row per document of a token folder, in no order: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the tokens of all documents before it; the checksum is
    over the ids as little-endian unsigned 32-bit integers.
    """
    parts = spark.read.parquet(f"{folder}/bases")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                ids, index = _mapped(part["tokens"], np.dtype(f"<u{id_bytes}")), _mapped(part["index"], INDEX_RECORD)
                bounds = np.append(index["start"], len(ids))
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.record_batch({
                    "doc_id": pa.array(index["doc_id"], mask=index["doc_id"] == NO_ID),
                    "start": pa.array(index["start"] + part["bytes_before"] // id_bytes),
                    "n_tokens": pa.array(np.diff(bounds)), "ids_crc32": pa.array(sums, pa.int64())})

    spread = parts.repartition(shuffle_partitions(spark), "part")
    return spread.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_documents(spark: SparkSession, root: str, tokenizer: str = "word_bpe_49k.json", end_id: int = 2) -> DataFrame:
    """Write every document to token files and report each from the files.

    ``tokenizer`` is a file in the folder that ``TOKENIZER_DIR`` names.
    """
    return write_and_read(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], tokenizer), end_id)


def write_and_read(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write ``docs`` to token files in a new shared work folder; the result is read back from them."""
    folder = work_path(docs.sparkSession, "tokens")
    write_token_files(docs, folder, tokenizer_file, end_id)
    size = id_type(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end_id).itemsize
    return read_token_files(docs.sparkSession, folder, size)


class TokenFolder:
    """Random access to the documents of a token folder on a mounted disk, for training loops."""

    def __init__(self, spark: SparkSession, folder: str, id_bytes: int):
        rows = spark.read.parquet(f"{folder}/bases").orderBy("part").collect()  # one row per part file
        self.ids = [_mapped(r["tokens"], np.dtype(f"<u{id_bytes}")) for r in rows]
        self.index = [_mapped(r["index"], INDEX_RECORD) for r in rows]
        self.rows_before = np.cumsum([0, *map(len, self.index)])

    def __len__(self) -> int:
        return int(self.rows_before[-1])

    def __getitem__(self, i: int) -> np.ndarray:
        """The token ids of the i-th document, the end id last."""
        part = int(np.searchsorted(self.rows_before, i, side="right")) - 1
        index, k = self.index[part], i - int(self.rows_before[part])
        return self.ids[part][index["start"][k]:index["start"][k + 1] if k + 1 < len(index) else None]
