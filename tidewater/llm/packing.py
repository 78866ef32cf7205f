"""Training sequences of a fixed length, packed from token pieces."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.executor import ship_by_value
from tidewater.llm.batches import map_batches
from tidewater.session import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0
OPEN_SEQUENCES = 16_384
#: Words are remembered up to so many characters; texts are encoded in slices of about so many.
CACHED_CHARACTERS = 6_000_000
SLICE_CHARACTERS = 4_000_000


class WordEncoder:
    """Ids of whole texts by a word-level BPE tokenizer file, as its library gives them.

    The tokenizer normalises (NFC, lower case), drops white space and encodes each match
    of its split pattern by itself. Words repeat far more often than texts, so each
    distinct word is encoded once and remembered; texts are split into words, and their
    ids gathered, as whole arrays.
    """

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer, pre_tokenizers

        with open(path, encoding="utf-8") as file:
            pattern = json.load(file)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.model = Tokenizer.from_file(path)
        self.model.normalizer = None
        self.model.pre_tokenizer = pre_tokenizers.Sequence([])  # parts come split already
        self.model.encode_special_tokens = True
        self.split = regex.compile(rf"{pattern}|\n").findall
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, int] = {}
        self.characters = 0
        self.ids, self.starts, self.sizes = np.empty(0, "<u4"), np.empty(0, np.int64), np.empty(0, np.int64)

    def learn(self, words: list[str]) -> None:
        """Remember the ids of ``words``, which hold no line feed."""
        text = "\n".join([*words, ""])
        # letter by letter as the tokenizer does: a final sigma stays one
        plain = text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        parts = pa.array(self.split(plain)).dictionary_encode()
        distinct, places = parts.dictionary.to_numpy(zero_copy_only=False).tolist(), parts.indices.to_numpy()
        ends = places == distinct.index("\n")
        mapped = [part if part.isascii() and part.isprintable() else self.as_bytes(part)[0][0] for part in distinct]
        mapped[distinct.index("\n")] = ""
        encoded = self.model.encode(mapped, is_pretokenized=True, add_special_tokens=False)
        sizes = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(mapped))
        ids, reached = gather(np.array(encoded.ids, "<u4"), np.cumsum(sizes) - sizes, sizes, places)
        reached = np.append(0, reached[1:][ends])
        self.words.update(zip(words, range(len(self.words), len(self.words) + len(words))))
        self.starts = np.append(self.starts, reached[:-1] + len(self.ids))
        self.sizes = np.append(self.sizes, np.diff(reached))
        self.ids = np.append(self.ids, ids)
        self.characters += len(text)

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        if self.characters > CACHED_CHARACTERS:  # bounds memory; words are encoded anew when met again
            self.forget()
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in distinct if word not in self.words]
        if new:
            self.learn(new)
        known = np.fromiter(map(self.words.__getitem__, distinct), np.int64, len(distinct))
        ids, reached = gather(self.ids, self.starts, self.sizes, known[words.indices.to_numpy()])
        data, cuts = ids.tobytes(), (4 * reached[split.offsets.to_numpy()]).tolist()
        return [data[begin:end] for begin, end in zip(cuts, cuts[1:])]


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The listed ``runs`` of ``values`` one after another, and where each begins there, with the end."""
    length = sizes[runs]
    reached = np.append(0, np.cumsum(length))
    places = np.repeat((starts[runs] - reached[:-1]).astype(np.int32), length)
    places += np.arange(reached[-1], dtype=np.int32)
    return values[places], reached


def slices(texts: list[str], characters: int = SLICE_CHARACTERS) -> Iterator[list[str]]:
    """Texts in their order, in slices that end once they hold so many characters."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= characters:
            yield part
            part, size = [], 0
    if part:
        yield part


def token_pieces(documents: DataFrame, key: str, text: str, tokenizer_file: str, length: int = SEQUENCE_LENGTH,
                 end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Token ids of each document followed by ``end_id``, cut into pieces of ``length``.

    Returns (``key``, piece from 0, start: ids of the document before it, length, ids as
    little-endian unsigned 32-bit numbers). A null or empty text is one piece of
    ``end_id``; equal rows each give their pieces.
    """
    def start():
        encode, end, size = WordEncoder(tokenizer_file), np.array([end_id], "<u4").tobytes(), 4 * length

        def cut(batch):
            rows, starts, pieces = [], [], []
            encoded = chain.from_iterable(map(encode, slices(batch.column("text").to_pylist())))
            for row, ids in enumerate(encoded):
                ids += end
                for at in range(0, len(ids), size):
                    rows.append(row)
                    starts.append(at // 4)
                    pieces.append(ids[at:at + size])
            return rows, {"piece": [s // length for s in starts], "start": starts,
                          "length": [len(p) // 4 for p in pieces], "ids": pieces}

        return cut

    texts = documents.select(key, F.coalesce(F.col(text), F.lit("")).alias("text"))
    return map_batches(texts, [key], {"piece": "int", "start": "long", "length": "long", "ids": "binary"}, start)


class OpenSequences:
    """Best fit among a bounded number of open sequences, found by their free space.

    Bit ``n`` of ``free`` is set while a sequence with ``n`` free places is open, so the
    tightest fit for a piece is the lowest set bit from its length up. Beyond ``most`` open
    sequences the fullest is closed."""

    def __init__(self, length: int, most: int, first_id: int):
        self.length, self.most, self.next_id = length, most, first_id
        self.free, self.count = 0, 0
        self.by_free: list[list[int]] = [[] for _ in range(length + 1)]

    def take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        self.count -= 1
        if not self.by_free[free]:
            self.free ^= 1 << free
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset of a piece of ``length`` tokens."""
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self.take(free)
        else:
            free, sequence = self.length, self.next_id
            self.next_id += 1
        left = free - length
        if left:
            if self.count == self.most:
                self.take((self.free & -self.free).bit_length() - 1)
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.count += 1
        return sequence, self.length - free


def pack(pieces: DataFrame, order: list[str], length: int = SEQUENCE_LENGTH,
         open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (any columns, with ``length`` from 1 to
    the sequence length); no sequence holds more than ``length`` tokens, and none has gaps.

    Each task packs its own pieces, in an order that ``order`` (columns telling rows apart)
    and a hash of them fix, so a repeated task gives the same result. Within a batch long
    pieces go first and short ones fill the gaps. No pieces give no sequences.
    """
    def start():
        sequences = OpenSequences(length, open_sequences, TaskContext.get().partitionId() << 33)

        def place(batch):
            lengths = batch.column("length").to_numpy()
            rows = np.argsort(-lengths, kind="stable")
            places = [sequences.place(n) for n in lengths[rows].tolist()]
            return rows, {"sequence_id": [s for s, _ in places], "offset": [o for _, o in places]}

        return place

    mixed = pieces.repartition(*order).sortWithinPartitions(F.xxhash64(*order), *order)
    return map_batches(mixed, pieces.columns, {"sequence_id": "long", "offset": "long"}, start)


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in the training sequences, with a checksum of
    its ids. ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = token_pieces(documents, "doc_id", "text", path)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), ["doc_id", "piece", "ids_crc32"])


def pack_documents_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the whole corpus into training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


ship_by_value(__name__)
