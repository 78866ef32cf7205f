"""Language of each word of a text, and of the text, by a linear-chain conditional
random field.

A word's features are its letter n-grams, those that touch its ends (affixes) told apart,
and the word itself (a lexicon learned with weights). Learned transitions between
neighbouring words carry the language over words that fit several. Forward-backward
gives each word's probabilities, so a text that switches languages is labelled piece by
piece; a text's language is the one with the highest mean probability.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.executor import ship_by_value
from tidewater.llm.batches import map_batches
from tidewater.session import read_table

UNDETERMINED = "und"
LONGEST_GRAM = 4
BUCKET_BITS = 18
#: The model is fitted on at most so many texts of each language, and so many characters of each.
SAMPLE_TEXTS = 200
SAMPLE_CHARS = 20_000
EPOCHS = 3
RATE = 0.3
BLOCK = 64
BATCH_CHARS = 1 << 18


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # bucket x language
    transitions: np.ndarray  # language x next language


def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_codes(text: str, letters: np.ndarray) -> np.ndarray:
    """Code points of ``text`` with 0 for all that are no letters."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return np.where(letters[codes], codes, 0).astype(np.uint64)


def _mix(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> np.uint64(31)


def word_features(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word (a run of letters) starts, then (word, bucket) of every feature.
    ``codes`` begins and ends with 0."""
    inside = codes > 0
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if not len(starts):
        return starts, starts, starts
    word = np.cumsum(np.append(False, inside[1:] & ~inside[:-1])) - 1
    words, hashes = [], []
    gram = np.zeros(len(codes), np.uint64)
    for order in range(1, LONGEST_GRAM + 1):
        count = len(codes) - order + 1
        gram = _mix(gram[:count] + codes[order - 1:] + np.uint64(order))
        # only the first and last place of a gram may lie outside its word
        valid = inside[:count] | inside[order - 1:] if order < 3 else inside[1:count + 1].copy()
        for i in range(2, order - 1):
            valid &= inside[i:count + i]
        at = np.flatnonzero(valid)
        words.append(word[at + ~inside[at]])
        hashes.append(gram[at])
    place = np.arange(len(codes)) - starts[word]
    letters = np.where(inside, _mix(codes + (place.astype(np.uint64) << np.uint64(24))), np.uint64(0))
    words.append(np.arange(len(starts)))
    hashes.append(np.add.reduceat(letters, starts))
    return starts, np.concatenate(words), (_mix(np.concatenate(hashes)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def word_scores(words: np.ndarray, buckets: np.ndarray, count: int, weights: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(words, weights[buckets, i], count) for i in range(weights.shape[1])], axis=1)


def forward_backward(scores: np.ndarray, sizes: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each language for each word of consecutive texts of ``sizes`` words, and
    the expected number of each transition. A text's first word follows an even mixture.

    Texts are cut into blocks that are worked on side by side: first the product of each
    block's steps, then the messages between blocks, then the words inside. So a very long
    text takes as many steps as it has blocks, not words.
    """
    languages, step = scores.shape[1], np.exp(transitions)
    blocks = -(-sizes // BLOCK)
    number = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    start = np.repeat(np.cumsum(sizes) - sizes, blocks) + number * BLOCK
    places = start[:, None] + np.arange(BLOCK)
    valid = np.arange(BLOCK) < (np.repeat(np.cumsum(sizes), blocks) - start)[:, None]
    fit = np.exp(scores - scores.max(1, keepdims=True))[np.minimum(places, len(scores) - 1)]

    def scaled(values, axes=-1):
        return values / values.sum(axes, keepdims=True)

    product = np.tile(np.eye(languages), (len(start), 1, 1))
    for t in range(BLOCK):
        product = np.where(valid[:, t, None, None], scaled((product @ step) * fit[:, t, None, :], (1, 2)), product)
    before, after = (np.full((len(start), languages), 1 / languages) for _ in range(2))
    by_number = np.argsort(number, kind="stable")
    levels = np.split(by_number, np.cumsum(np.bincount(number))[:-1]) if len(number) else []
    for level in levels[1:]:
        before[level] = scaled(np.einsum("bi,bij->bj", before[level - 1], product[level - 1]))
    for level in levels[:0:-1]:
        after[level - 1] = scaled(np.einsum("bij,bj->bi", product[level], after[level]))

    ahead = np.empty((BLOCK + 1, len(start), languages))
    ahead[0] = before
    for t in range(BLOCK):
        ahead[t + 1] = scaled((ahead[t] @ step) * fit[:, t])
    found, pairs = np.empty((len(start), BLOCK, languages)), np.zeros((languages, languages))
    for t in range(BLOCK - 1, -1, -1):
        found[:, t] = scaled(ahead[t + 1] * after)
        reached = fit[:, t] * after
        joint = ahead[t][:, :, None] * step * reached[:, None, :]
        follows = valid[:, t] & ((number > 0) | (t > 0))
        pairs += scaled(joint, (1, 2))[follows].sum(0)
        after = np.where(valid[:, t, None], scaled(reached @ step.T), after)
    return found[valid], pairs


def fit(samples: list[tuple[str, str]], seed: int = 0) -> Model:
    """Learn from (text, language) samples, cut into runs of words and mixed so that
    sequences switch languages."""
    languages = sorted({language for _, language in samples})
    model = Model(languages, np.zeros((1 << BUCKET_BITS, len(languages)), np.float32),
                  np.zeros((len(languages), len(languages))))
    chance, letters, runs = random.Random(seed), letter_table(), []
    for text, language in samples:
        words, at = text.lower().split(), 0
        while at < len(words):
            size = chance.randint(5, 60)
            runs.append((" ".join(words[at:at + size]) + " ", languages.index(language)))
            at += size
    seen, seen_pairs = np.full_like(model.weights, 1e-2), np.full_like(model.transitions, 1.0)
    for _ in range(EPOCHS):
        chance.shuffle(runs)
        for at in range(0, len(runs), 200):
            part = runs[at:at + 200]
            codes = letter_codes(" " + "".join(text for text, _ in part), letters)
            starts, words, buckets = word_features(codes)
            if not len(starts):
                continue
            labels = np.repeat([label for _, label in part], [len(text) for text, _ in part])[starts - 1]
            found, pairs = forward_backward(word_scores(words, buckets, len(starts), model.weights),
                                            np.array([len(starts)]), model.transitions)
            found[np.arange(len(labels)), labels] -= 1
            np.subtract.at(pairs, (labels[:-1], labels[1:]), 1)
            slope = weight_gradient(words, buckets, found)
            seen += slope ** 2
            model.weights -= RATE * slope / np.sqrt(seen)
            seen_pairs += pairs ** 2
            model.transitions -= RATE * pairs / np.sqrt(seen_pairs)
    return model


def weight_gradient(words: np.ndarray, buckets: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Gradient of the loss by each weight."""
    return np.stack([np.bincount(buckets, errors[words, i], 1 << BUCKET_BITS) for i in range(errors.shape[1])], axis=1)


def text_languages(texts: list[str], model: Model, letters: np.ndarray) -> np.ndarray:
    """Mean probability of each language over each text's words, and in a last column the mean
    of each word's highest probability; all 0 without a letter."""
    lowered = [text.lower() for text in texts]
    sizes = np.array([len(text) + 1 for text in lowered])
    codes = letter_codes("\n" + "\n".join(lowered) + "\n", letters)
    ends = np.cumsum(sizes)
    scores, starts, at = [], [], 0
    gaps = np.flatnonzero(codes == 0)
    while at < len(codes) - 1:  # in slices that end between words
        end = gaps[min(np.searchsorted(gaps, at + BATCH_CHARS), len(gaps) - 1)]
        found, words, buckets = word_features(codes[at:end + 1])
        if len(found):
            starts.append(found + at)
            scores.append(word_scores(words, buckets, len(found), model.weights))
        at = end
    total = np.zeros((len(texts), len(model.languages) + 1))
    if scores:
        text = np.searchsorted(ends, np.concatenate(starts), "left")
        counts = np.bincount(text, minlength=len(texts))
        found, _ = forward_backward(np.concatenate(scores), counts[counts > 0], model.transitions)
        for i, chances in enumerate([*found.T, found.max(1)]):
            total[:, i] = np.bincount(text, chances, len(texts)) / np.maximum(counts, 1)
    return total


def passage(text: Column, place: Column) -> Column:
    """A text of at most SAMPLE_CHARS characters itself; of a longer one, a run of so many
    characters that begins where the number ``place`` says. What lies between its words is
    reduced to a blank first, so that no run falls on a long table of figures."""
    letters = F.regexp_replace(text, r"\P{L}+", " ")
    start = F.pmod(place, F.greatest(F.length(letters) - SAMPLE_CHARS, F.lit(0)) + 1) + 1
    run = F.substring(letters, start.cast("int"), F.lit(SAMPLE_CHARS))
    return F.when(F.length(text) <= SAMPLE_CHARS, text).otherwise(run)


def learn(labelled: DataFrame, text: str, language: str) -> Model | None:
    """Fit a model on a fixed sample of ``labelled``: at most SAMPLE_TEXTS different texts of each
    language, with a passage of at most SAMPLE_CHARS characters from each. None without any
    labelled text that has a letter."""
    texts = (labelled.select(F.col(text).alias("text"), F.col(language).alias("language"))
             .where(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))
             .withColumn("hash", F.xxhash64("text")))
    # copies share a hash, so texts are chosen by distinct hashes and only then read
    first = Window.partitionBy("language").orderBy("hash")
    chosen = (texts.select("language", "hash").distinct()
              .withColumn("n", F.row_number().over(first)).where(F.col("n") <= SAMPLE_TEXTS))
    sample = (texts.join(F.broadcast(chosen), ["language", "hash"])
              .select("language", "n", passage(F.col("text"), F.col("hash")).alias("text")).distinct()
              .orderBy("language", "n", "text").select("text", "language").collect())
    return fit([tuple(row) for row in sample]) if sample else None


def identify(documents: DataFrame, text: str, model: Model | None, certainty: str | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its mean probability, 0 to 1) to every row. A text that
    is null or has no letter, and any text without a model, is ``und`` with score 0.

    ``certainty`` names a further column for how surely the words are labelled, each with
    whichever language: the mean of their highest probabilities. It is high for a text
    that switches between languages, where the score is only the share of one."""
    types = {"lang_pred": "string", "score": "double"} | ({certainty: "double"} if certainty else {})

    def start():
        letters = letter_table()

        def label(batch):
            texts = batch.column(text).to_pylist()
            languages, scores, sure = [UNDETERMINED] * len(texts), [0.0] * len(texts), [0.0] * len(texts)
            at = 0
            while model and at < len(texts):
                end, size = at, 0
                while end < len(texts) and (end == at or size < BATCH_CHARS):
                    size += len(texts[end] or "")
                    end += 1
                found = text_languages([t or "" for t in texts[at:end]], model, letters)
                for i in np.flatnonzero(found.any(1)).tolist():
                    best = int(found[i, :-1].argmax())
                    languages[at + i], scores[at + i] = model.languages[best], min(1.0, float(found[i, best]))
                    sure[at + i] = min(1.0, float(found[i, -1]))
                at = end
            return None, {"lang_pred": languages, "score": scores, certainty: sure}

        return label

    return map_batches(documents, [c for c in documents.columns if c not in types], types, start)


def identify_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones; the rest
    (``held_out``) measures how well that generalises."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = learn(documents.where(~F.col("held_out")), "text", "lang")
    return identify(documents.select("doc_id", "text", "held_out"), "text", model).drop("text")


ship_by_value(__name__)
