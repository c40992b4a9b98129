"""Token ids of whole texts in length-delimited binary record files, with an offset index.

A record frames one document's token sequence (all numbers little-endian):

    length    8 bytes   bytes of the payload
    check     4 bytes   masked CRC-32 of the length
    payload             document id (8 bytes), bytes per token id (4 bytes), then the ids
    check     4 bytes   masked CRC-32 of the payload
    newline   1 byte

A masked checksum is rotated right by 15 bits and offset by a constant, so that a checksum stored
inside checked data does not cancel out. Record files hold documents in ascending id order, file
after file. The index lists every record's file, offset and length, for reads in any order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm import text_arrays as ta

MASK_DELTA = 0xA282EAD8
FILE_BYTES = 64 << 20
_HEAD = struct.Struct("<QI")
_ABOUT = struct.Struct("<qI")
_CHUNK_BYTES = 2 << 20
_KEPT_PIECES = 3_000_000

_DIGIT_OR_LETTER = np.array([chr(b).isalnum() and b < 0x80 for b in range(256)])
_MARK = np.array([0x21 <= b <= 0x7E and not chr(b).isalnum() and b != 0x27 for b in range(256)])


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF


class Encoder:
    """Encodes many texts with one tokenizer, each distinct piece of text once.

    White space separates tokens for good, and so does the place where an ASCII letter or digit
    meets a punctuation mark other than the apostrophe. Pieces between such places are encoded
    once and looked up by hash afterwards. This holds for tokenizers that drop white space, fold
    case and never join letters to marks. Others, found out on a sample text, get every text whole.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.width = 2 if max(vocabulary.values()) < 1 << 16 else 4
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()
        self.by_pieces = True
        sample = ta.Texts(0, 1, np.frombuffer(_SAMPLE.encode(), np.uint8), np.array([0, len(_SAMPLE.encode())]))
        self.by_pieces = bool(self.ends_word.any()) and np.array_equal(self.encode(sample)[0], self._encode_each([_SAMPLE])[0])

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.begin, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode_each(self, pieces: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.array(x.ids, np.uint32) for x in found]

    def _encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Words of letters only: one call for all, cut where a token ends a word."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        return np.split(ids, ends[:-1]) if len(ends) == len(words) else self._encode_each(words)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        if len(self.hashes) > _KEPT_PIECES:
            self._forget()
        found: list[np.ndarray] = [None] * len(pieces)
        plain = [i for i, p in enumerate(pieces) if p.isalpha()]
        other = [i for i, p in enumerate(pieces) if not p.isalpha()]
        for encode, rows in ((self._encode_words, plain), (self._encode_each, other)):
            for at in range(0, len(rows), 500):
                part = rows[at:at + 500]
                for i, ids in zip(part, encode([pieces[i] for i in part])):
                    found[i] = ids
        count = np.array([len(x) for x in found], np.int64)
        begin = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate((self.ids, *found))
        place = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.begin, self.count = np.insert(self.begin, place, begin), np.insert(self.count, place, count)

    def encode(self, texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's ids begin (n + 1 values)."""
        if not self.by_pieces:
            raw = texts.data.tobytes()
            found = self._encode_each([raw[b:e].decode("utf-8", "replace") for b, e in zip(texts.offsets[:-1], texts.offsets[1:])])
            return np.concatenate([np.zeros(0, np.uint32), *found]), np.cumsum([0, *map(len, found)])
        data = ta.LOWER[texts.data]
        plain, mark = _DIGIT_OR_LETTER[data], _MARK[data]
        cuts = np.flatnonzero((plain[1:] & mark[:-1]) | (mark[1:] & plain[:-1])) + 1
        words = ta.find_words(data, texts.offsets, ta.NOT_SPACE, cuts)
        distinct, first, which = np.unique(ta.hash_words(data, words), return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        new = np.flatnonzero(self.hashes[np.minimum(at, len(self.hashes) - 1)] != distinct) if len(self.hashes) else \
            np.arange(len(distinct))
        if len(self.hashes) + len(new) > _KEPT_PIECES and len(self.hashes):
            self._forget()
            new = np.arange(len(distinct))
        if len(new):
            raw = data.tobytes()
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())
            self._learn(distinct[new], [raw[b:e].decode("utf-8", "replace") for b, e in spans])
            at = np.searchsorted(self.hashes, distinct)
        begin, count = self.begin[at][which], self.count[at][which]
        before = np.concatenate(([0], np.cumsum(count)))
        ids = self.ids[np.repeat(begin - before[:-1], count) + np.arange(before[-1])]
        return ids, before[words.of_text]


#: Words in both cases, with white space, digits and marks in all ways next to each other.
_SAMPLE = """The quick  Brown\tfox's den isn't at No.12b-3c;\n\n x+y=Z2 (see "Part_IV", p. 7/8)... It 'was' 3,000.50 EUR! A1 #tag @you 'tis\r\n end """


_encoders: dict[int, Encoder] = {}


def _encoder(tokenizer_json: str) -> Encoder:
    """One encoder per worker process and tokenizer, kept from task to task."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders[key] = Encoder(tokenizer_json)
    return _encoders[key]


def frame(doc_id: int, ids: np.ndarray, width: int) -> bytes:
    """One record, without the newline that ends it in a file."""
    payload = _ABOUT.pack(doc_id, width) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked_crc(length)) + payload + struct.pack("<I", masked_crc(payload))


def records_in(data: bytes) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """(offset, length, document id, ids) of every record of a file; a failed check raises ValueError."""
    at = 0
    while at < len(data):
        size, check = _HEAD.unpack_from(data, at)
        end = at + _HEAD.size + size
        if check != masked_crc(data[at:at + 8]) or end + 5 > len(data) or data[end + 4] != 0x0A:
            raise ValueError(f"damaged record at byte {at}")
        payload = data[at + _HEAD.size:end]
        if struct.unpack_from("<I", data, end)[0] != masked_crc(payload):
            raise ValueError(f"damaged payload at byte {at}")
        doc_id, width = _ABOUT.unpack_from(payload)
        yield at, end + 5 - at, doc_id, np.frombuffer(payload, f"<u{width}", offset=_ABOUT.size)
        at = end + 5


def write_token_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id",
                        text_column: str = "text", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Encode every whole text, write record files and their index under ``folder``; returns the index.

    ``end_id`` closes every sequence; a null or empty text is that id alone. A file takes records until it has
    ``file_bytes``, so only a single longer record makes a larger one. Rows with equal ids
    keep a record each; rows without an id have none. Special tokens' strings in a text are ordinary text. Spark's own writer
    commits the files, so retried tasks leave no partial or double records. The index is made
    by reading the files back and checking every record. An empty table gives an empty index.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        end = np.array([end_id], np.uint32)
        number, written = 0, 0
        for batch in batches:
            for texts in ta.text_chunks(batch, "text", _CHUNK_BYTES):
                ids, first = encoder.encode(texts)
                doc_ids = batch.column(0)[texts.first:texts.last].to_pylist()
                records = [frame(d, np.concatenate((ids[b:e], end)), encoder.width) for d, b, e in zip(doc_ids, first[:-1], first[1:])]
                before = written + np.cumsum([0, *(len(r) + 1 for r in records)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(before[:-1] // file_bytes), pa.array(np.arange(number, number + len(records))), pa.array(records, pa.binary())],
                    ["piece", "number", "record"])
                number, written = number + len(records), int(before[-1])

    ordered = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).where(
        "doc_id is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    records = ordered.mapInArrow(run, "piece long, number long, record binary").sortWithinPartitions("piece", "number")
    records.select("piece", F.col("record").cast("string")).write.partitionBy("piece").text(f"{folder}/records")
    index_token_records(spark, f"{folder}/records").write.parquet(f"{folder}/index")
    return token_index(spark, folder)


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """The stored index, with ``start``: the number of ids in all records before this one, over all files."""
    index = spark.read.parquet(f"{folder}/index")
    order = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    files = index.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("n")).select(
        "file", (F.sum("n").over(order) - F.col("n")).alias("before"))
    return index.join(files, "file").withColumn("start", F.col("before") + F.col("start_in_file")).drop("before")


def index_token_records(spark: SparkSession, records: str) -> DataFrame:
    """Read and check all record files: (file, offset, length, doc_id, start_in_file, n_tokens, ids_crc32)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                before, rows = 0, []
                for offset, length, doc_id, ids in records_in(batch.column(1)[i].as_py()):
                    rows.append((offset, length, doc_id, before, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    before += len(ids)
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([batch.column(0)[i].as_py()] * len(rows)), *(pa.array(c, pa.int64()) for c in zip(*rows))],
                        ["file", "offset", "length", "doc_id", "start_in_file", "n_tokens",
                         "ids_crc32"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(records).select("path", "content")
    return files.mapInArrow(run, "file string, offset long, length long, doc_id long, start_in_file long, "
                                 "n_tokens long, ids_crc32 long")


def read_token_records(spark: SparkSession, folder: str, wanted: DataFrame | None = None) -> DataFrame:
    """(doc_id, ids) of the records at the ``wanted`` rows (file, offset, length) of the index, or of all.

    Only the files that hold a wanted record are kept, one at a time, and only its bytes are checked and decoded.
    """
    wanted = spark.read.parquet(f"{folder}/index") if wanted is None else wanted
    places = wanted.groupBy("file").agg(F.collect_list(F.struct("offset", "length")).alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data = batch.column(0)[i].as_py()
                rows = [r for p in batch.column(1)[i].as_py() for r in records_in(data[p["offset"]:p["offset"] + p["length"]])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[2] for r in rows], pa.int64()), pa.array([r[3].tolist() for r in rows], pa.list_(pa.int32()))],
                    ["doc_id", "ids"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/records")
    return files.join(places, files.path == places.file).select("content", "places").mapInArrow(
        run, "doc_id long, ids array<int>")
