"""Toxicity of texts, scored by gradient-boosted trees over a few dense features.

The features are mostly rates, so that texts of any length compare: words of two lexicons,
their nearness to a second person, capitals, punctuation, and signs of disguise such as
digits inside words. One lexicon lists insults; the other is learned and holds beginnings of
words that toxic texts use far more often, so it covers inflected forms and languages that
the first lacks. Each half of the texts (by checksum) is measured with what was learned from
the other half, so the trees never see a lexicon that knows the labels of their own texts.
Isotonic regression on labelled texts kept from the trees turns their margin into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from math import log, log1p
from zlib import crc32

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.executor import ship_by_value
from tidewater.llm.batches import map_batches
from tidewater.session import read_table, work_dir

#: Words that insult or threaten, in English, German, French and Spanish.
INSULTS = frozenset("""
    airhead asshole bastard bitch bonehead bully buffoon clown coward crap creep cretin crook damn despicable
    dimwit dirtbag disgrace disgusting douche dumb dumbass dummy dunce fool foolish freak fuck fucker fucking garbage
    gross hate hideous horrible idiot idiotic ignorant imbecile incompetent jackass jerk kill liar loathsome loser
    lousy lunatic maggot moron moronic nasty nitwit numbskull pathetic pig prick psycho punk rat repulsive revolting
    rubbish scum scumbag shit shitty shut slimy spineless stupid sucker sucks swine thug trash twit ugly useless vermin
    vile weirdo wimp worthless wretched
    abschaum arschloch blöd blödmann depp dumm dummkopf dreck drecksack ekelhaft erbärmlich feigling hässlich idiotin
    lügner mistkerl missgeburt nutzlos scheiße schwachkopf schwein trottel versager widerlich wertlos
    abruti bouffon connard connasse crétin débile dégoûtant imbécile lâche merde minable moche ordure pourriture
    salaud salope stupide taré
    asqueroso basura cabrón cobarde estúpido gilipollas idiota imbécil inútil mierda miserable patético payaso
    perdedor puta repugnante tonto
""".split())
#: Words that address the reader.
SECOND_PERSON = frozenset("""
    you your yours yourself ya u ur du dich dir dein deine ihr euch tu toi te ton ta vous votre tú usted vosotros ustedes
""".split())
#: Signs written in place of letters, and what else is put between letters.
DISGUISES = str.maketrans("013457@$!|", "oieastasil", "*.-_~^'’+#")
EDGES = "\"'’‘“”«»()[]{}<>.,;:!?¡¿…*%&$#@+=~^|/\\-–—_"
STRETCHED = re.compile(r"(.)\1{2,}")
NEAR = 5
FEATURES = ["words", "insults", "insult_rate", "learned", "learned_rate", "evidence", "disguised_rate",
            "near_reader_rate", "capitals", "exclamations", "punctuation", "mixed_rate"]
#: The lexicon is learned from at most so many texts of each label, and so many characters of
#: each; the trees are fitted on at most so many labelled texts. All are chosen by checksum.
LEXICON_TEXTS, LEXICON_CHARS = 2_000, 20_000
SAMPLE_TEXTS = 100_000
TREES, DEPTH = 20, 3
#: Letters of a learned beginning of a word, toxic texts that must hold it, and by how much (as a
#: natural logarithm) it must be more frequent there.
BEGINNINGS = range(3, 10)
LEAST_TEXTS, LEAST_EVIDENCE = 3, 2.0
CACHED_WORDS = 300_000


def is_disguised(word: str) -> bool:
    """Whether a word is an insult once look-alike signs are read as letters and letters written
    three or more times in a row as one or two."""
    plain = word.translate(DISGUISES)
    return any(STRETCHED.sub(short, plain) in INSULTS for short in (r"\1", r"\1\1"))


def half(text: str) -> int:
    return crc32(text.encode()) & 1


def learn_beginnings(samples: list[tuple[str, bool]]) -> list[dict[str, float]]:
    """For each half of the texts, the beginnings of words that mark toxic texts of the other
    half, with their evidence. ``samples`` are (text, whether toxic)."""
    counts, sizes = {(h, toxic): Counter() for h in (0, 1) for toxic in (False, True)}, Counter()
    for text, toxic in samples:
        sizes[half(text), toxic] += 1
        words = {word.strip(EDGES) for word in text.lower().split()}
        counts[half(text), toxic].update({word[:n] for word in words for n in BEGINNINGS if len(word) >= n})
    found = []
    for other in (1, 0):
        toxic, clean = counts[other, True], counts[other, False]
        ratio = (sizes[other, False] + 1) / (sizes[other, True] + 1)
        weights = {part: log((n + 0.5) / (clean[part] + 0.5) * ratio) for part, n in toxic.items() if n >= LEAST_TEXTS}
        found.append({part: weight for part, weight in weights.items() if weight >= LEAST_EVIDENCE})
    return found


class Evidence(dict):
    """Evidence of each word by its strongest learned beginning, 0 without one; words met before
    are remembered."""

    def __init__(self, beginnings: dict[str, float]):
        super().__init__()
        self.beginnings = beginnings

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = max([self.beginnings.get(word[:n], 0.0) for n in BEGINNINGS])
        if len(word) < 100:
            self[word] = found
        return found


def text_features(text: str, evidence: dict[str, float]) -> list[float]:
    """The FEATURES of a whole text; all 0 for one without words."""
    words = [word.strip(EDGES) for word in text.lower().split()]
    count = len(words)
    if not count:
        return [0.0] * len(FEATURES)
    found = set(words)
    plain = found & INSULTS
    learned = {word: weight for word in found if (weight := evidence[word])}
    mixed = {word for word in found if not word.isalpha() and any(map(str.isalpha, word))}
    disguised = {word for word in found - plain if (word in mixed or _stretched(word)) and is_disguised(word)}
    marked = plain | disguised | learned.keys()
    hits = [i for i, word in enumerate(words) if word in marked] if marked else []
    insults = sum(words[i] in plain or words[i] in disguised for i in hits)
    near = sum(not SECOND_PERSON.isdisjoint(words[max(i - NEAR, 0):i + NEAR + 1]) for i in hits)
    return [log1p(count), log1p(insults), insults / count, log1p(len(learned)), sum(words[i] in learned for i in hits) / count,
            sum(learned.values()) / len(found), sum(words[i] in disguised for i in hits) / count, near / count,
            0.0 if text.islower() else sum(map(str.isupper, text)) / len(text), text.count("!") / count,
            sum(map(text.count, ".,;:?*%&$#@|")) / len(text), sum(word in mixed for word in words) / count if mixed else 0.0]


def _stretched(word: str) -> bool:
    return len(word) > len(set(word)) + 1 and any(a == b == c for a, b, c in zip(word, word[1:], word[2:]))


def features(documents: DataFrame, text: str, beginnings: list[dict[str, float]]) -> DataFrame:
    """Other columns of ``documents`` with the FEATURES of each text; a null text counts as empty."""
    def start():
        evidence = [Evidence(known) for known in beginnings]

        def measure(batch):
            rows = [text_features(t, evidence[half(t)]) for t in (t or "" for t in batch.column(text).to_pylist())]
            return None, dict(zip(FEATURES, zip(*rows))) if rows else {name: [] for name in FEATURES}

        return measure

    others = [c for c in documents.columns if c != text and c not in FEATURES]
    return map_batches(documents, others, dict.fromkeys(FEATURES, "double"), start)


def lexicon_sample(documents: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> list[tuple[str, bool]]:
    """Texts with their labels to learn beginnings from: of each label, at most LEXICON_TEXTS texts
    with the least checksums, and of each a passage of at most LEXICON_CHARS characters."""
    hashes = documents.select(key, F.xxhash64(text).alias("_hash")).join(labels.select(key, label), key)
    chosen = [hashes.where(F.col(label) == value).groupBy("_hash").agg(F.min(key).alias(key)).orderBy("_hash")
              .limit(LEXICON_TEXTS).select(key, F.lit(bool(value)).alias("_toxic")) for value in (0, 1)]
    passage = F.substring(text, F.pmod(F.xxhash64(text), F.greatest(F.length(text) - LEXICON_CHARS, F.lit(0)) + 1).cast("int") + 1,
                          F.lit(LEXICON_CHARS))
    found = documents.where(F.col(text).isNotNull()).join(F.broadcast(chosen[0].unionByName(chosen[1])), key)
    return sorted(tuple(row) for row in found.select(passage.alias("passage"), "_toxic").collect())


@dataclass
class Model:
    """Trees with their calibration; without trees, every text has the score ``share``."""

    share: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _margins(rows: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(rows)
    return trees.transform(assembled).withColumn("_margin", vector_to_array("_probability")[1])


def learn(labelled: DataFrame, label: str, sample: int = SAMPLE_TEXTS) -> Model:
    """Fit on rows that hold the FEATURES and a ``label`` of 0 or 1; rows with any other label are
    ignored. Of more than ``sample`` rows, those with the least checksums are used. A third is set
    aside for calibration, unless one of its labels is missing there."""
    mixing = F.xxhash64(*FEATURES)
    chosen = (labelled.where(F.col(label).isin(0, 1)).select(*FEATURES, F.col(label).cast("double").alias("_label"), mixing.alias("_mix"))
              .orderBy("_mix").limit(sample).checkpoint())
    aside = F.pmod("_mix", F.lit(3)) == 0
    known = {(r.aside, r._label): r["count"] for r in chosen.groupBy(aside.alias("aside"), "_label").count().collect()}
    toxic = sum(n for (_, value), n in known.items() if value)
    if not {value for _, value in known} == {0.0, 1.0}:
        return Model(toxic / max(sum(known.values()), 1))
    split = len(known) == 4
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(chosen.where(~aside) if split else chosen)
    boosting = GBTClassifier(featuresCol="_features", labelCol="_label", predictionCol="_prediction", maxIter=TREES,
                             maxDepth=DEPTH, stepSize=0.2, seed=0)
    trees = boosting.setRawPredictionCol("_raw").setProbabilityCol("_probability").fit(assembled)
    calibration = IsotonicRegression(featuresCol="_margin", labelCol="_label", predictionCol="_score").fit(
        _margins(chosen.where(aside) if split else chosen, trees))
    return Model(toxic / sum(known.values()), trees, calibration)


def score(rows: DataFrame, model: Model) -> DataFrame:
    """Other columns of ``rows``, which hold the FEATURES, with ``score`` (0 to 1)."""
    others = [c for c in rows.columns if c not in (*FEATURES, "score")]
    if model.trees is None:
        return rows.select(*others, F.lit(model.share).alias("score"))
    return model.calibration.transform(_margins(rows, model.trees)).select(
        *others, F.least(F.greatest(F.col("_score"), F.lit(0.0)), F.lit(1.0)).alias("score"))


def held_out_fifth(key: Column) -> Column:
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))


def score_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones; the rest
    (``held_out``) measures how well that generalises."""
    work_dir(spark)
    held_out = held_out_fifth(F.col("doc_id"))
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out)
    beginnings = learn_beginnings(lexicon_sample(documents, labels, "doc_id", "text", "toxic"))
    measured = features(documents, "text", beginnings).checkpoint()
    model = learn(measured.join(labels, "doc_id"), "toxic")
    return score(measured, model).select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


ship_by_value(__name__)
