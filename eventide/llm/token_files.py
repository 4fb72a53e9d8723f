"""Tokenize documents into binary files and read them back.

Documents are dealt out by range of their id and each task writes one file of
token ids (see ``frames`` for the format), so files in order hold documents in
order.  A file's name is new for every attempt, and only files whose task
finished are listed in the manifest; a lost executor leaves at worst an
unlisted file.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ..sources.stores import open_store
from .frames import FrameReader, FrameWriter

ID_BYTES = 4
# Words remembered per Python worker, and the longest word remembered.
REMEMBERED_WORDS, REMEMBERED_BYTES = 1_000_000, 64


# Letters up to here lower-case one by one and never combine.
SIMPLE_LETTERS = "\u024f"
PARTS = regex.compile(r"\p{L}+|\p{N}|[^\p{L}\p{N}]+")


class WordEncoder(dict):
    """Token ids of words, as bytes of little-endian 32-bit integers.

    For lower-casing byte-level tokenizers that drop blanks and tokenize runs
    of letters, single digits and runs of symbols apart.  A text's ids are
    then those of its words in turn, and a word's those of its runs, so each
    distinct one is tokenized once.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.bytes = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if word.isalpha():
            found = self._run(text.lower())
        # Contractions and special tokens cut across runs.
        elif text.isprintable() and max(text) <= SIMPLE_LETTERS and "'" not in text and "<|" not in text:
            runs = PARTS.findall(text.lower())
            found = self._run(text) if runs == [text] else self._joined([self[run.encode()] for run in runs])
        else:
            found = self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(word) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = found
        return found

    def _run(self, text: str) -> bytes:
        mapped = text if text.isascii() else self.bytes.pre_tokenize_str(text)[0][0]
        return self._packed([token.id for token in self.tokenizer.model.tokenize(mapped)])

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    _joined = staticmethod(b"".join)

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        raw = text.encode()
        if "<|" not in text:  # else capitals may keep a special token from being one
            raw = raw.lower()
        return self._joined(map(self.__getitem__, raw.split()))


class TokenCounter(WordEncoder):
    """Counts the ids instead, which takes less memory for each word remembered."""

    _packed = staticmethod(len)
    _joined = staticmethod(sum)


_encoders: dict[tuple[type[WordEncoder], str], WordEncoder] = {}


def encoder(definition: str, kind: type[WordEncoder] = WordEncoder) -> WordEncoder:
    """The worker's encoder for a tokenizer definition, kept between tasks."""
    if (kind, definition) not in _encoders:
        _encoders.clear()
        _encoders[kind, definition] = kind(definition)
    return _encoders[kind, definition]


def token_counts(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id") -> DataFrame:
    """Id and n_tokens of every row: the ids that :func:`write_token_files` writes for it, end id included.

    ``tokenizer`` is a JSON definition as there, by default that of
    word_bpe_49k.json in TOKENIZER_DIR.
    """
    if tokenizer is None:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as source:
            tokenizer = source.read()
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_tokens = encoder(definition.value, TokenCounter).encode
        for batch in batches:
            counts = [n_tokens(text.as_py()) + 1 for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch[id_col], pa.array(counts, pa.int64())], [id_col, "n_tokens"])

    rows = docs.select(id_col, "text")
    return rows.mapInArrow(count, StructType([rows.schema[id_col]]).add("n_tokens", LongType()))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id") -> DataFrame:
    """Write the ids of every document, each followed by ``end_id``, in ascending id order.

    ``tokenizer`` is the JSON definition of a tokenizer that
    :class:`WordEncoder` supports; special tokens are not added.  Null and
    empty texts hold the end id only, null ids come first and repeated rows
    are all written.  Returns the manifest, also saved in ``folder``: one row
    per file with its place in the order, name, documents and ids.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = end_id.to_bytes(ID_BYTES, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        encode = encoder(definition.value).encode
        store, base = open_store(folder)
        name = f"{uuid.uuid4().hex}.ids.zst"
        store.create_dir(base, recursive=True)
        documents = ids = 0
        with store.open_output_stream(f"{base}/{name}", compression=None) as sink:
            writer = FrameWriter(sink)
            for batch in chain([first], batches):
                for key, text in zip(batch["id"].to_pylist(), batch["text"]):
                    content = encode(text.as_py()) + end
                    writer.add(key, content)
                    documents += 1
                    ids += len(content) // ID_BYTES
            writer.close()
        place = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict({"place": [place], "file": [name], "documents": [documents], "ids": [ids]})

    ordered = docs.select(F.col(id_col).cast("bigint").alias("id"), "text").repartitionByRange("id").sortWithinPartitions("id")
    files = ordered.mapInArrow(write, "place bigint, file string, documents bigint, ids bigint")
    files.write.parquet(f"{folder}/manifest")
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("place bigint, file string, documents bigint, ids bigint").parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Documents as the files in ``folder`` hold them: id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before, ``n_tokens`` includes
    the end id, and the checksum covers all of the document's ids.
    """
    manifest = read_manifest(spark, folder)
    earlier = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("before", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["before"].to_pylist()):
                with store.open_input_file(f"{base}/{name}") as source:
                    rows = []
                    for key, content in FrameReader(source):
                        rows.append((key, start, len(content) // ID_BYTES, zlib.crc32(content)))
                        start += len(content) // ID_BYTES
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*rows)], ["id", "start", "n_tokens", "ids_crc32"]
                )

    dealt = files.repartitionByRange(max(1, manifest.count()), "place")
    return dealt.mapInArrow(read, "id bigint, start bigint, n_tokens bigint, ids_crc32 bigint").withColumnRenamed("id", id_col)
