"""Token ids in files of packed blocks.

A file holds blocks of whole documents. Within a block every id takes the same number of bits,
the fewest that hold any id of the vocabulary, least significant bit first, without gaps between
ids or documents. Beside the packed bits a block lists its documents and their lengths, its
number within its shard, and how many ids of the shard come before it, so an id at any place is
found from its block's offset alone. Blocks are rows of Parquet files: their writes commit as a
whole, and any store that Spark writes to will do.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from ledgerlake.llm.batches import map_batches, text_slices
from ledgerlake.llm.id_lists import IdLists
from ledgerlake.llm.token_counts import byte_symbols
from ledgerlake.operators.common import broadcast_if_small

#: Words whose ids a worker remembers before it starts anew.
REMEMBERED = 1_200_000
#: Characters whose lower case is left to the library.
UNSURE = re.compile("[\u0130\u0250-\U0010ffff]")
#: Words of small letters that have only one spelling, with a full stop or comma behind them or without.
PLAIN = re.compile(f"[{''.join(c for c in map(chr, range(0x250)) if c.isalpha() and c.islower())}]+[.,]?")


class Numbers(dict):
    """Numbers strings in order of appearance."""

    def __missing__(self, string: str) -> int:
        self[string] = len(self)
        return self[string]


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` in ``width`` bits each (1 to 32), least significant bit first."""
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)  # eight ids fill whole bytes
    groups.reshape(-1)[: len(ids)] = ids
    packed = np.zeros((len(groups), width + 8), np.uint8)
    for lane in range(8):
        byte, bit = divmod(lane * width, 8)
        shifted = groups[:, lane] << np.uint64(bit)
        for k in range((bit + width + 7) // 8):
            packed[:, byte + k] |= (shifted >> np.uint64(8 * k)).astype(np.uint8)
    return packed[:, :width].tobytes()[: -(-len(ids) * width // 8)]


def unpack(packed: bytes, width: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` of a packed block, without reading what lies before."""
    first = start * width // 8
    part = np.frombuffer(packed[first : ((start + count) * width + 7) // 8] + bytes(8), np.uint8)
    bits = np.arange(start, start + count, dtype=np.int64) * width - 8 * first
    windows = np.lib.stride_tricks.as_strided(part[:8].view("<u8"), (len(part) - 7,), (1,))
    return (windows[bits >> 3] >> (bits & 7).astype(np.uint64) & np.uint64((1 << width) - 1)).astype(np.uint32)


class WordEncoder:
    """Encodes texts with a tokenizer .json file, asking its library once per distinct word.

    This holds for vocabularies that lower-case texts, drop white space, and split letters, single
    digits and punctuation from each other, so that no token reaches across any of these, and that
    mark the last token of a word by a suffix.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.width = max(1, (self.tokenizer.get_vocab_size(with_added_tokens=True) - 1).bit_length())
        self.zero = self.tokenizer.encode("0", add_special_tokens=False).ids[0]
        self.added = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        # the same merges without the steps that prepare a text; bytes are shown as the vocabulary shows them
        self.merger = Tokenizer(self.tokenizer.model)
        self.merger.pre_tokenizer = WhitespaceSplit()
        suffix, vocabulary = self.tokenizer.model.end_of_word_suffix, self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.shown = str.maketrans({byte: symbol for byte, symbol in enumerate(byte_symbols()) if byte > 0x7F})
        self.clear()

    def clear(self) -> None:
        self.numbers, self.lists = Numbers(), IdLists()

    def spelt(self, text: str) -> str:
        """The text in lower case if the library makes the same ids of it.

        Added tokens count only as they are spelt, so a text that holds one in any case keeps its own
        case, as do texts with letters whose lower case depends on their place or the library's version.
        """
        lowered = text.lower()
        if (text.isascii() or not UNSURE.search(text)) and not any(token in lowered for token in self.added):
            return lowered
        return text

    def _learn(self, words: list[str]) -> None:
        """Words go to the library many at once. Those of small letters need no more than merging."""
        plain = np.fromiter((PLAIN.fullmatch(word) is not None for word in words), bool, len(words))
        found = [self._merge([words[i] for i in np.flatnonzero(plain)]), self._prepare([words[i] for i in np.flatnonzero(~plain)])]
        learnt = IdLists()
        learnt.add([], *(np.concatenate(x) for x in zip(*found)))
        order = np.empty(len(words), np.int64)
        order[np.argsort(~plain, kind="stable")] = np.arange(len(words))
        self.lists.add([], *learnt.of(order))

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of plain words end to end, and how many each has: the last id of a word ends with its suffix."""
        texts = [" ".join(words[i : i + 500]).replace(".", " .").replace(",", " ,") for i in range(0, len(words), 500)]
        shown = [text if text.isascii() else text.encode().decode("latin-1").translate(self.shown) for text in texts]
        ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(e.ids, np.uint32) for e in self.merger.encode_batch_fast(shown, add_special_tokens=False))])
        parts = np.fromiter((1 + word.endswith((".", ",")) for word in words), np.int64, len(words))
        ends = np.flatnonzero(self.last[ids])[np.cumsum(parts) - 1]
        return ids, np.diff(ends, prepend=-1)

    def _prepare(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for any words, by all steps of the tokenizer. A 0 between words always is a token of its own and
        so marks where one ends; words that hold a 0 go apart."""
        apart = np.fromiter(("0" in word for word in words), bool, len(words))
        joined = [words[i] for i in np.flatnonzero(~apart)]
        texts = [" 0 ".join([*joined[i : i + 500], ""]) for i in range(0, len(joined), 500)]
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(e.ids, np.uint32) for e in encoded)])
        ends = np.flatnonzero(ids == self.zero)
        lists = [e.ids for e in self.tokenizer.encode_batch_fast([words[i] for i in np.flatnonzero(apart)], add_special_tokens=False)]
        both = IdLists()
        both.add([], np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)
        both.add([], np.array([i for own in lists for i in own], np.uint32), np.array(list(map(len, lists)), np.int64))
        order = np.empty(len(words), np.int64)
        order[np.argsort(apart, kind="stable")] = np.arange(len(words))
        return both.of(order)

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` end to end, each text closed by ``end_id``, and the ids per text."""
        if len(self.numbers) > REMEMBERED:
            self.clear()
        known = len(self.numbers)
        split = [self.spelt(text).replace("\n", " ").split(" ") for text in texts]
        of_text = np.fromiter(map(len, split), np.int64, len(split))
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)), np.int64, of_text.sum())
        if len(self.numbers) > known:
            self._learn(list(islice(self.numbers, known, None)))
        ids, lengths = self.lists.of(numbers)
        counts = np.add.reduceat(lengths, np.cumsum(of_text) - of_text)
        return np.insert(ids, np.cumsum(counts), end_id), counts + 1


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, loaded once per worker."""
    return WordEncoder(path)


BLOCKS = "shard int, block int, before bigint, n_ids bigint, width int, doc_ids array<bigint>, lengths array<int>, packed binary"


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int = 1) -> None:
    """Encode every text and write its ids, closed by ``end_id``, to ``path`` in ascending ``doc_id`` order.

    A null text has only its end id. Null ids come first, repeated ids lie side by side. Shards
    are ranges of ``doc_id``, written and retried on their own. ``path`` must be new.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for rows, texts in text_slices(batch):
                own = encoder(vocabulary)
                ids, lengths = own.encode(texts, end_id)
                columns = [[shard], [block], [before], [len(ids)], [own.width], [rows.column(0)], [lengths], [pack(ids, own.width)]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
                block, before = block + 1, before + len(ids)

    names = [field.split()[0] for field in BLOCKS.split(", ")]
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_batches(ordered, each, BLOCKS).write.parquet(path)


def placed_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of the files at ``path`` with ``first``, the place of their first id among those of all files."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("ids"))  # one row per shard
    earlier = F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    offsets = shards.select("shard", F.coalesce(earlier, F.lit(0)).alias("offset"))
    return blocks.join(broadcast_if_small(offsets), "shard").withColumn("first", F.col("offset") + F.col("before"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files at ``path``: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian 32-bit integers)."""
    placed = placed_blocks(spark, path).select("first", "width", "doc_ids", "lengths", "packed")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, width, doc_ids, lengths, packed in zip(*batch.columns):
                counts = np.array(lengths.as_py(), np.int64)
                ends = np.cumsum(counts)
                data = memoryview(unpack(packed.as_py(), width.as_py(), 0, int(ends[-1])).astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip((ends - counts).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(start.as_py() + ends - counts), pa.array(counts), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return map_batches(placed, each, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def read_ids(spark: SparkSession, path: str, start: int, count: int) -> DataFrame:
    """The ``count`` ids from place ``start`` of all files at ``path``, without unpacking any before or after them.

    One row per block that holds some: ``start``, the place of its first one, and ``ids``.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n_ids, width, packed in zip(*(column.to_pylist() for column in batch.columns)):
                low, high = max(start - first, 0), min(start + count - first, n_ids)
                ids = pa.array([unpack(packed, width, low, high - low).astype(np.int64)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array([first + low]), ids], ["start", "ids"])

    wanted = placed_blocks(spark, path).where((F.col("first") < start + count) & (F.col("first") + F.col("n_ids") > start))
    return map_batches(wanted.select("first", "n_ids", "width", "packed"), each, "start bigint, ids array<bigint>")
