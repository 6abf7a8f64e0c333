"""Toxicity scores that do not hang on which group a sentence mentions.

A logistic regression over the words of a text and their beginnings.  Besides the usual loss it pays
for counterfactual score changes: in every labelled text that names a group, the
identity term is swapped for another one of its kind, and the squared difference
of the two scores is added to the loss.  All features count that the swap takes away or
brings, the beginnings of the terms as well.  Words such as "muslim" or "gay", which
insults are often aimed at, then carry no weight of their own, and neutral
mentions do not raise the score.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import lru_cache
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.llm.common import map_texts

#: Labelled texts of each class that the model is fitted to, at most.
SAMPLE_TEXTS = 1_500
#: Features that the model looks at: those that tell the classes apart best.
WORDS = 2_000

#: How far a feature's shares in the two classes must lie apart, in standard errors.
DISTANCE = 5.0
#: Letters of the word beginnings that are features next to whole words.
STEMS = (4, 5, 6)

#: Words whose features a task remembers.
WORDS_KEPT = 200_000

SWAP_PENALTY = 4.0
RIDGE = 1e-4
STEPS = 300

#: Terms that can stand for each other in a sentence, by kind.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab", "indigenous"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("disabled", "deaf", "blind"),
    ("old", "young"),
)

_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 or c == 39 else 32 for c in range(256))


def distinct_words(text: str | None) -> set[bytes]:
    """The different lower-case words of a text, as UTF-8."""
    return set((text or "").lower().encode("utf-8").translate(_TO_WORDS).split())


def word_features(word: bytes) -> tuple[bytes, ...]:
    """The word itself and its beginnings, which other forms of the word share."""
    letters = word.decode("utf-8", "ignore")
    return word, *(letters[:n].encode("utf-8") + b"*" for n in STEMS if len(letters) >= n)


def features_of(words: set[bytes]) -> set[bytes]:
    return {feature for word in words for feature in word_features(word)}


def fit(
    texts: list[tuple[set[bytes], int]],
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    swap_penalty: float = SWAP_PENALTY,
) -> dict[bytes, float]:
    """Weights of features, and of the empty word as the constant, from word sets and labels.

    With one class only, the weights are those of its share: a constant.
    """
    toxic = sum(label for _, label in texts)
    if not texts or toxic in (0, len(texts)):
        return {b"": 4.0 if toxic else -4.0}
    seen = (Counter(), Counter())
    for words, label in texts:
        seen[label].update(features_of(words))
    sizes = (len(texts) - toxic, toxic)

    def distance(word: bytes) -> float:
        share = (seen[0][word] + seen[1][word]) / len(texts)
        spread = math.sqrt(share * (1 - share) * (1 / sizes[0] + 1 / sizes[1])) or 1.0
        return abs(seen[1][word] / sizes[1] - seen[0][word] / sizes[0]) / spread

    terms = {word.encode("utf-8"): kind for kind in identity_terms for word in kind}
    of_terms = features_of(set(terms))
    often = [word for word in seen[0] | seen[1] if seen[0][word] + seen[1][word] >= 3 and distance(word) >= DISTANCE]
    chosen = sorted(often, key=lambda word: (-distance(word), word))[:WORDS]
    chosen += sorted(word for word in of_terms - set(chosen) if seen[0][word] + seen[1][word])
    place = {word: i for i, word in enumerate(chosen)}

    rows = [sorted(place[word] for word in features_of(words) if word in place) for words, _ in texts]
    row_of = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    column = np.concatenate([np.array(row, dtype=np.int64) for row in rows])
    labels = np.array([label for _, label in texts], dtype=float)
    share = np.where(labels == 1, 0.5 / sizes[1], 0.5 / sizes[0])

    # What a swap changes: features that the text loses and gains.  Unseen ones have no weight.
    swaps: Counter = Counter()
    for words, _ in texts:
        for word in words & terms.keys():
            before, rest = features_of(words), features_of(words - {word})
            for other in terms[word]:
                if other.encode("utf-8") != word:
                    after = rest | features_of({other.encode("utf-8")})
                    lost, gained = (frozenset(place[f] for f in part if f in place) for part in (before - after, after - before))
                    swaps[lost, gained] += 1
    changed = [(at, sign, row) for row, swap in enumerate(swaps) for sign, part in zip((-1.0, 1.0), swap) for at in sorted(part)]
    at, sign, swap = (np.array(values, kind) for values, kind in zip(zip(*changed) if changed else ((), (), ()), (np.int64, float, np.int64)))
    times = np.array(list(swaps.values()), dtype=float)
    times /= max(times.sum(), 1)

    weight, constant = np.zeros(len(chosen)), 0.0
    mean, square = np.zeros(len(weight) + 1), np.zeros(len(weight) + 1)
    for step in range(1, STEPS + 1):
        logit = constant + np.bincount(row_of, weight[column], len(rows))
        error = share * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels)
        slope = np.bincount(column, error[row_of], len(weight)) + RIDGE * weight
        if len(at):
            change = 2 * swap_penalty * times * np.bincount(swap, sign * weight[at], len(times))
            slope += np.bincount(at, sign * change[swap], len(weight))
        slope = np.append(slope, error.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        weight -= move[:-1]
        constant -= move[-1]
    return {b"": float(constant)} | {word: float(weight[i]) for word, i in place.items()}


def learn_weights(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
) -> dict[bytes, float]:
    """Fit the model to at most ``SAMPLE_TEXTS`` labelled texts of each class.

    The rows are chosen by a hash of their id; rows without id or label are not used.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
    known = known.where("id IS NOT NULL").withColumn("place", F.xxhash64("id"))
    # A limit on sorted rows keeps the first ones of every task, so no task sorts a whole label.
    samples = [known.where(F.col("label") == label).orderBy("place", "id").limit(SAMPLE_TEXTS) for label in (0, 1)]
    chosen = samples[0].unionAll(samples[1]).select("id", "label")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = texts.join(F.broadcast(chosen), "id")

    def per_task():
        return lambda doc_id, label, text: (label, b" ".join(sorted(distinct_words(text))), doc_id)

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = map_texts(found, ["id", "label", "text"], per_task, f"label int, words binary, id {id_type}")
    rows = rows.orderBy("id", "words").collect()
    return fit([(set(bytes(row["words"]).split()), row["label"]) for row in rows], identity_terms)


def score_toxicity(
    docs: DataFrame, weights: dict[bytes, float], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """For each row of ``docs``: id, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Null and empty texts get the score of a text without known words.  Repeated
    rows are scored each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def per_task():
        weight = shared.value
        constant = weight.get(b"", 0.0)

        @lru_cache(WORDS_KEPT)
        def known(word):
            return tuple(feature for feature in word_features(word) if feature in weight)

        def handle(doc_id, text):
            found = set(chain.from_iterable(map(known, distinct_words(text))))
            logit = constant + math.fsum(weight[feature] for feature in found)
            score = 1 / (1 + math.exp(-max(-30.0, min(30.0, logit))))
            return doc_id, score, int(score >= 0.5)

        return handle

    id_type = docs.schema[id_column].dataType.simpleString()
    return map_texts(docs, [id_column, text_column], per_task, f"`{id_column}` {id_type}, score double, predicted int")
