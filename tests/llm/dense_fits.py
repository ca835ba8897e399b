"""Both classifiers from their definitions, in plain Python on dense matrices."""

import math
import struct
import zlib
from collections import Counter

import numpy as np
import regex
import xxhash

from undertone.llm.quality import QualitySettings
from undertone.llm.text_signals import CHARACTER_CLASSES
from undertone.llm.toxicity import ToxicitySettings


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def tokenize(text: str) -> list[bytes]:
    return [
        word.encode() for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
    ]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def compute_toxicity_scores(
    texts: dict[int, str], toxic: dict[int, int], cue_of
) -> dict[int, float]:
    """``cue_of`` names the cue of a ``(bytes, is a beginning)``; several may share one."""
    settings = ToxicitySettings()

    def densities(text: str) -> dict:
        words = tokenize(text)
        cues = [(word, False) for word in words]
        cues += [
            (word[:n], True)
            for word in words
            for n in settings.stem_bytes
            if len(word) >= n
        ]
        size = len(words) + settings.padding_words
        return {
            cue: 100 * count / size for cue, count in Counter(map(cue_of, cues)).items()
        }

    def uses(rows: list[dict]) -> Counter:
        totals = Counter()
        for row in rows:
            totals.update(
                {cue: min(2 * each, settings.most_uses) for cue, each in row.items()}
            )
        return totals

    rows = {text: densities(text) for text in texts.values()}
    known = {
        doc_id: label for doc_id, label in toxic.items() if not is_held_out(doc_id)
    }
    confirmed = [
        rows[text] for text in {texts[doc_id] for doc_id in known if known[doc_id]}
    ]
    unlabelled = [
        rows[text] for text in {texts[each] for each in texts if not is_held_out(each)}
    ]
    prior = np.mean(list(known.values()))
    usual_uses = uses(unlabelled)

    cues = []
    error = math.sqrt(1 / len(confirmed) + 1 / len(unlabelled)) / 2
    for cue, total in uses(confirmed).items():
        rate = total / len(confirmed)
        usual = (usual_uses[cue] + 1) / len(unlabelled)
        is_evident = math.sqrt(rate) - math.sqrt(usual) >= settings.min_evidence * error
        is_shared = sum(cue in row for row in confirmed) > 1
        if is_evident and is_shared and rate >= settings.min_lift * usual:
            cues.append(cue)

    def dense(some: list[dict]) -> np.ndarray:
        return np.sqrt([[*(row.get(cue, 0) for cue in cues), 1] for row in some])

    def mean_and_slope(matrix: np.ndarray) -> tuple[float, np.ndarray]:
        p = sigmoid(matrix @ weights)
        return p.mean(), p * (1 - p) @ matrix / len(matrix)

    matrices = dense(confirmed), dense(unlabelled)
    is_cue = np.arange(len(cues) + 1) < len(cues)
    weights, first, second = np.where(is_cue, 0, -1.0), 0, 0
    for step in range(1, 301):
        (p_mean, p_slope), (u_mean, u_slope) = map(mean_and_slope, matrices)
        gradient = -prior * p_slope + settings.weight_decay * weights * is_cue
        if u_mean >= prior * p_mean:
            gradient += u_slope - prior * p_slope
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        direction = (
            first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
        )
        weights -= 0.3 * (1 - step / 300) * direction
        weights[is_cue & (weights < 0)] = 0
    return dict(
        zip(texts, sigmoid(dense([rows[text] for text in texts.values()]) @ weights))
    )


def extract_quality_signals(text: str) -> list[float]:
    words = tokenize(text)
    n_bytes = max(len(text.encode()), 1)
    shingles = [tuple(words[at : at + 5]) for at in range(max(len(words) - 4, 1))]
    word_counts = (
        sum(len(word) <= 3 for word in words),
        sum(len(word) >= 20 for word in words),
        sum(a == b for a, b in zip(words, words[1:])),
        len(words) - len(set(words)),
    )
    return [
        *(
            sum(map(text.count, members)) / n_bytes
            for members in CHARACTER_CLASSES.values()
        ),
        sum(map(len, words)) / n_bytes,
        *(count / max(len(words), 1) for count in word_counts),
        1 - len(set(shingles)) / len(shingles),
        1 / math.sqrt(1 + len(words)),
    ]


def compute_quality_scores(
    texts: dict[int, str], quality: dict[int, int]
) -> dict[int, float]:
    settings = QualitySettings()

    def drawn(doc_id: int) -> int:
        return struct.unpack(">q", xxhash.xxh64_digest(struct.pack("<q", doc_id), 42))[
            0
        ]

    signals = {
        doc_id: np.array(extract_quality_signals(text))
        for doc_id, text in texts.items()
    }
    features = {
        key: np.hstack([row**p for p in settings.powers])
        for key, row in signals.items()
    }
    known = sorted((doc_id for doc_id in quality if not is_held_out(doc_id)), key=drawn)
    good, bad = ([each for each in known if quality[each] == label] for label in (1, 0))
    seats = min(len(good), len(bad))
    differences = [
        features[better] - features[worse]
        for i, better in enumerate(good)
        for j, worse in enumerate(bad)
        if (j - i - 1) % seats < settings.partners
    ]

    examples = np.array([features[doc_id] for doc_id in known])
    scale = np.maximum(examples.std(axis=0), 0.02)
    matrix = np.array(differences) / scale
    steepest = np.linalg.norm(matrix, 2) ** 2 / len(matrix) / 4 + settings.ridge
    ratio = math.sqrt(settings.ridge / steepest)
    weights = ahead = np.zeros(len(scale))
    for _ in range(math.ceil(25 / ratio)):
        gradient = settings.ridge * ahead - sigmoid(-matrix @ ahead) @ matrix / len(
            matrix
        )
        stepped = ahead - gradient / steepest
        weights, ahead = stepped, stepped + (1 - ratio) / (1 + ratio) * (
            stepped - weights
        )

    centred = (np.array(list(features.values())) - examples.mean(axis=0)) @ (
        weights / scale
    )
    has_words = [bool(tokenize(text)) for text in texts.values()]
    strengths = np.where(has_words, centred, -100).clip(-100, 100)
    strength_of = dict(zip(texts, strengths))
    cuts = np.arange(-10_000, 10_002) / 100
    n_below = (strengths[:, None] < cuts).sum(axis=0)
    errors = sum((strength_of[doc_id] < cuts) == quality[doc_id] for doc_id in known)
    best = n_below[errors == errors.min()]
    equivalent = cuts[n_below == best[len(best) // 2]]
    cut = equivalent[len(equivalent) // 2]
    return dict(zip(texts, sigmoid(strengths - cut + math.log(0.3 / 0.7))))
