"""Token ids of a corpus as length-delimited binary records.

A data file is a run of records, each framed as

    length of the payload   unsigned 64 bits, little-endian
    checksum of the length  unsigned 32 bits
    payload                 token ids, little-endian, 16 bits each if all of the tokenizer's fit, else 32
    checksum of the payload unsigned 32 bits

A checksum is a CRC-32, rotated and shifted by a constant: a plain one would read as valid
over data that holds checksums itself. An index beside the data files gives the place of
every record, so training can read them in any order.
"""

from __future__ import annotations

import re
import struct
import uuid
from functools import cache
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwright.llm.common import column, text_groups
from starwright.session import arrow_filesystem

HEAD = struct.Struct("<QI")
TAIL = struct.Struct("<I")
READ_BYTES = 8_000_000

# Words whose ids a worker keeps, and how many of them are looked up in one call.
KNOWN_WORDS = 500_000
WORDS_AT_A_TIME = 50_000
# Longer texts are encoded in parts of about this many characters.
PART_CHARS = 1_000_000
_WORD_ENDS = re.compile(r"(?<=\S)(?= )")


def masked_checksum(data: bytes) -> int:
    crc = crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return HEAD.pack(len(payload), masked_checksum(length)) + payload + TAIL.pack(masked_checksum(payload))


def unframed(data: memoryview) -> bytes:
    """The payload of the record at the start of ``data``; a damaged record is an error."""
    length, check = HEAD.unpack_from(data)
    if masked_checksum(data[:8]) != check:
        raise ValueError("a record's length is damaged")
    payload = bytes(data[HEAD.size:HEAD.size + length])
    if len(payload) != length or masked_checksum(payload) != TAIL.unpack_from(data, HEAD.size + length)[0]:
        raise ValueError("a record's payload is damaged")
    return payload


class WordEncoder:
    """Byte-level BPE ids of whole texts, the same as from encoding each text at once.

    Such a tokenizer never joins a word with the space before it and the end of the word
    ahead, so a text can be encoded word by word, and each distinct word only once. Where a
    space follows other white space, the run of it matters, and that part is encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.kind = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.known: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.kind).tobytes()

    def _learn(self, words: list[str]) -> None:
        """Look up words that follow a space."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = words
        rest = iter(w for w in new if w and not w[0].isspace() and not w[-1].isspace())
        while part := list(islice(rest, WORDS_AT_A_TIME)):
            data = self._whole(" " + " ".join(part))
            starts = (np.flatnonzero(self.opens_word[np.frombuffer(data, self.kind)]) * self.kind.itemsize).tolist()
            self.known.update(zip(part, (data[a:b] for a, b in zip(starts, [*starts[1:], len(data)]))))
        self.known.update((w, self._whole(" " + w)) for w in new if w not in self.known)

    def _by_word(self, texts: list[str]) -> list[bytes]:
        cut = [t.partition(" ") for t in texts]
        words = pc.split_pattern(pa.array([after for _, _, after in cut], pa.large_string()), pattern=" ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        which, edges = coded.indices.to_numpy(), words.offsets.to_numpy()
        # Words after which a further space continues a run of white space; the last word of a text has none after it.
        runs = np.append(0, np.cumsum(np.array([not w or w[-1].isspace() for w in distinct], bool)[which]))
        mixed = runs[np.maximum(edges[1:] - 1, edges[:-1])] > runs[edges[:-1]]
        self._learn(distinct)
        ids, which, edges = [self.known[w] for w in distinct], which.tolist(), edges.tolist()
        made = []
        for text, (first, space, _), a, b, whole in zip(texts, cut, edges, edges[1:], mixed.tolist()):
            if whole or space and first[-1:].isspace():
                made.append(self._whole(text))
            else:
                made.append((self._whole(first) if first else b"") + (b"".join(map(ids.__getitem__, which[a:b])) if space else b""))
        return made

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as unsigned little-endian numbers of ``kind``."""
        parts, owner = [], []
        for i, text in enumerate(texts):
            at = 0
            while len(text) - at > PART_CHARS and (end := _WORD_ENDS.search(text, at + PART_CHARS)):
                parts.append(text[at:end.start()])
                at = end.start()
            parts.append(text[at:])
            owner += [i] * (len(parts) - len(owner))
        ids: list[list[bytes]] = [[] for _ in texts]
        for i, part in zip(owner, self._by_word(parts)):
            ids[i].append(part)
        return [b"".join(x) for x in ids]


@cache
def _encoder(path: str) -> WordEncoder:
    """One for each worker process, which keeps the words it has seen from task to task."""
    return WordEncoder(path)


INDEX = "part int, file string, doc_id long, offset long, length long, id_bytes long, n_tokens long, tokens_before long"


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every text, end it with ``end_id`` and write data files and their index under ``folder``.

    ``tokenizer`` is the path of a byte-level BPE file that all executors can read. Documents
    are in ascending order of doc_id, through the files by their part number; those without
    one come first, and rows that share one are ordered by a hash of their text. A null text
    counts as empty and gives a record with the end id alone. A task that is run again writes
    a file of its own, and the index names only the files of tasks that finished.
    """
    names = T.StructType.fromDDL(INDEX).names

    def write(batches):
        filesystem, base = arrow_filesystem(folder)
        filesystem.create_dir(base, recursive=True)
        encoder = _encoder(tokenizer)
        end, width = np.array(end_id, encoder.kind).tobytes(), encoder.kind.itemsize
        part, out, offset, before = TaskContext.get().partitionId(), None, 0, 0
        name = f"tokens-{part:06d}-{uuid.uuid4().hex[:8]}.bin"
        for batch in batches:
            ids, at = batch.column(0), 0
            for group in text_groups(batch.column(1).to_pylist()):
                out = out or filesystem.open_output_stream(f"{base}/{name}")
                rows = []
                for payload in encoder.encode(group):
                    record = framed(payload + end)
                    out.write(record)
                    count = len(payload) // width + 1
                    rows.append((offset, len(record), width, count, before))
                    offset, before = offset + len(record), before + count
                places = [pa.array(x, pa.int64()) for x in zip(*rows)]
                n = len(rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * n, pa.int32()), pa.array([name] * n), ids.slice(at, n), *places],
                    names=names)
                at += n
        if out:
            out.close()

    texts = docs.select(column("doc_id").cast("long").alias("doc_id"), column("text").cast("string").alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    texts.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, INDEX).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every record, with ``start``: the number of ids in all records before it."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    starts = files.select("part", F.coalesce(F.sum("total").over(ahead), F.lit(0)).alias("ahead"))
    return index.join(starts, "part").withColumn("start", F.col("ahead") + F.col("tokens_before")).drop("ahead")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Rows of an index, in any choice and order, each with ``ids``: 32-bit unsigned little-endian numbers.

    Both checksums of every record are verified. Records that follow each other in a file are read together.
    """
    schema = T.StructType([*index.schema, T.StructField("ids", T.BinaryType())])
    places = [index.columns.index(c) for c in ("file", "offset", "length", "id_bytes")]

    def read(batches):
        filesystem, base = arrow_filesystem(folder)
        for batch in batches:
            rows = list(zip(*(batch.column(i).to_pylist() for i in places)))
            at = 0
            while at < len(rows):
                name, low, length, _ = rows[at]
                end, high = at + 1, low + length
                while end < len(rows) and rows[end][:2] == (name, high) and high + rows[end][2] - low <= READ_BYTES:
                    high += rows[end][2]
                    end += 1
                with filesystem.open_input_file(f"{base}/{name}") as source:
                    data = memoryview(source.read_at(high - low, low))
                found = [np.frombuffer(unframed(data[offset - low:]), f"<u{width}").astype("<u4").tobytes() for _, offset, _, width in rows[at:end]]
                yield pa.RecordBatch.from_arrays([*batch.slice(at, end - at).columns, pa.array(found, pa.binary())], names=schema.names)
                at = end

    return index.mapInArrow(read, schema)
