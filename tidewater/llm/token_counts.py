"""Token counts of whole texts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word; a Viterbi pass keeps
the best score and its number of pieces for each end. Of equal scores the one found
first holds, the piece that starts earliest, as in the tokenizer libraries. No piece
runs from a word into the next blank, so words are counted by themselves.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.executor import ship_by_value
from tidewater.llm.batches import map_batches
from tidewater.session import read_table

PIECE_FILE = "piece_bpe_32k.model"
BLANK = "▁"
UNKNOWN_PENALTY = 10.0


def load_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file, in the order of their ids."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class TokenCounter:
    """Counts tokens of a text by the best-scoring split into vocabulary pieces.

    A character that no piece holds scores ``UNKNOWN_PENALTY`` below the lowest piece and
    counts as its UTF-8 bytes (byte fallback).
    """

    def __init__(self, pieces: list[tuple[str, float]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.words = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+").findall
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.automaton.iter(word):
            ends[end].append(piece)
        scores, counts = [0.0], [0]
        for end, found in enumerate(ends, 1):
            best, count = float("-inf"), 0
            for length, score in sorted(found, reverse=True):
                if scores[end - length] + score > best:
                    best, count = scores[end - length] + score, counts[end - length] + 1
            if not any(length == 1 for length, _ in found) and scores[-1] + self.unknown > best:
                best, count = scores[-1] + self.unknown, counts[-1] + len(word[end - 1].encode())
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def __call__(self, text: str) -> int:
        """Tokens of ``text`` with a blank put before it; an empty text has none."""
        if not text:
            return 0
        if len(self.known) > 1_000_000:  # bounds memory; words are counted anew when met again
            self.known = {}
        known, total = self.known, 0
        for word in self.words(BLANK + text.replace(" ", BLANK)):
            if word not in known:
                known[word] = self.word(word)
            total += known[word]
        return total


def count_tokens(documents: DataFrame, key: str, text: str, piece_file: str) -> DataFrame:
    """One row (``key``, n_tokens) per input row; null and empty texts have 0 tokens."""
    def start():
        counter = TokenCounter(load_pieces(piece_file))
        return lambda batch: (None, {"n_tokens": [counter(t) for t in batch.column("text").to_pylist()]})

    texts = documents.select(key, F.coalesce(F.col(text), F.lit("")).alias("text"))
    return map_batches(texts, [key], {"n_tokens": "long"}, start)


def token_counts_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, to budget a training run before anything is tokenised.
    ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_FILE)
    return count_tokens(read_table(spark, data_dir, "documents"), "doc_id", "text", path)


ship_by_value(__name__)
