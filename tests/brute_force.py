"""Reference implementations of the library using dense matrices and all-pairs scoring, without Spark."""

import math
from collections import Counter
from functools import cache
from os.path import commonprefix

import numpy as np
import regex

EPSILON = 1e-6
TOKEN_REGEX = regex.compile(r"[\p{L}\p{N}]+(?:['-][\p{L}\p{N}]+)*")


def split(text: str | None) -> list[str]:
    if not text:
        return [""]
    return text.rstrip(" ").split(" ") if text.strip(" ") else []


def split_lines(content: str | None) -> list[str]:
    lines = regex.split(r"\r\n|\r|\n", (content or "").removeprefix("\ufeff"))
    return lines if lines[-1] else lines[:-1]


def words(text: str | None) -> list[str]:
    return [token.lower() for token in TOKEN_REGEX.findall(text or "")]


def sentences(text: str | None) -> list[list[str]]:
    result = []
    for separator, token in zip(
        TOKEN_REGEX.split(text or ""), TOKEN_REGEX.findall(text or "")
    ):
        if not result or regex.search(r"[.!?]\s", separator):
            result.append([])
        result[-1].append(token)
    return result


def viterbi_decode(emissions: list[dict[str, int]], transitions: dict) -> list[str]:
    """Return the best tag sequence, keeping the minimum ``(-weight, path)`` per tag at each step."""
    paths = [(0, [""])]
    for weights in emissions:
        paths = [
            min(
                (cost - weight - transitions.get((path[-1], tag), 0), [*path, tag])
                for cost, path in paths
            )
            for tag, weight in weights.items()
        ]
    return min(paths)[1][1:]


def stem(word: str, dictionary: set[str], rules: list[tuple]) -> str:
    """Stem a word by breadth-first search, preferring fewer rules and breaking ties by rule order."""
    frontier = [(word, -math.inf)]
    while frontier:
        for form, _ in frontier:
            if form and form in dictionary:
                return form
        frontier = [
            (f"^{form}$".replace(pattern, replacement).strip("^$"), stage)
            for form, last_stage in frontier
            for stage, _, pattern, replacement in rules
            if stage > last_stage and pattern in f"^{form}$"
        ]
    return word


class Cleaner:
    def __init__(self, stopword_lines, dictionary_lines, lemma_forms, affix_rules):
        self.stopwords = {line for (line,) in stopword_lines}
        self.lemmas = {
            form: lemma.lower() for form, lemma in lemma_forms if lemma is not None
        }
        self.dictionary = {line.split(" ")[0] for (line,) in dictionary_lines}
        rules = sorted(affix_rules)
        self.stem = cache(lambda word: stem(word, self.dictionary, rules))

    def terms(self, text: str | None, extractor: str = "cleaned") -> list[str]:
        return self.terms_of(words(text), extractor)

    def terms_of(self, tokens: list[str], extractor: str = "cleaned") -> list[str]:
        if extractor != "stemmed":
            tokens = [self.lemmas.get(word, word) for word in tokens]
        if extractor == "cleaned":
            tokens = ["".join(filter(str.isalpha, word)) for word in tokens]
        if extractor != "lemmatized":
            tokens = [self.stem(word) for word in tokens]
        return [
            w for w in tokens if w.isalpha() and len(w) > 2 and w not in self.stopwords
        ]


def bounded_edit_distance(limit: int, a: str, b: str) -> int:
    """Return the Levenshtein distance between two words, capped at ``limit``."""
    if abs(len(a) - len(b)) >= limit or len(set(a) ^ set(b)) >= 2 * limit - 1:
        return limit
    prefix_length = len(commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    if not (a and b):
        return len(a + b)
    return 1 + min(
        bounded_edit_distance(limit - 1, a[i:], b[j:])
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def npmi(a: str, b: str, documents: list[set[str]]) -> float:
    n_a, n_b, n_both = (
        sum(terms <= doc for doc in documents) for terms in ({a}, {b}, {a, b})
    )
    if n_both in (0, len(documents)):
        return 1.0 if n_both else -1.0
    p_a, p_b, p_both = (count / len(documents) for count in (n_a, n_b, n_both))
    return float(np.log(p_both / (p_a * p_b)) / -np.log(p_both))


def unit(vector: np.ndarray | None) -> np.ndarray | None:
    if vector is None or np.linalg.norm(vector) < EPSILON:
        return None
    return vector / np.linalg.norm(vector)


def top(scores: np.ndarray, tie_breaker: np.ndarray, n: int) -> list[tuple[int, float]]:
    """Return ``(index, score)`` for the top ``n`` scores, excluding NaNs."""
    order = np.lexsort((tie_breaker, np.round(scores, 6)))[::-1]
    return [(int(i), float(scores[i])) for i in order[~np.isnan(scores[order])][:n]]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Rows with a near-zero norm become NaN."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms < EPSILON, np.nan, norms)


class Model:
    """Exact LSA model fitted on ``(doc_id, label, terms)`` rows."""

    def __init__(self, rows, rank: int = 18, max_terms: int = 200_000):
        documents = [row for row in rows if len(row[2]) > 1]
        self.ids = np.array([row[0] for row in documents], np.int64)
        self.labels = [row[1] for row in documents]
        term_counts = Counter(term for row in documents for term in row[2])
        doc_freqs = Counter(term for row in documents for term in set(row[2]))
        self.terms = sorted(term_counts, key=lambda term: (-term_counts[term], term))[
            :max_terms
        ]
        self.term_ids = {term: term_id for term_id, term in enumerate(self.terms)}
        self.idf = [
            math.log((len(documents) + 1) / (doc_freqs[term] + 1))
            for term in self.terms
        ]
        self.a = np.zeros((len(documents), len(self.terms)))
        for row, (_, _, terms) in zip(self.a, documents):
            for term_id, weight in self.weights(terms).items():
                row[term_id] = weight

        eigenvalues, u = np.linalg.eigh(self.a @ self.a.T)
        self.rank = min(
            rank, int(np.sum(eigenvalues > 1e-12 * eigenvalues.max(initial=0)))
        )
        self.sigma = np.sqrt(eigenvalues[::-1][: self.rank])
        self.v = self.a.T @ u[:, ::-1][:, : self.rank].copy() / self.sigma
        for column in self.v.T:
            column *= np.sign(column[np.argmax(np.round(np.abs(column), 6))])
        self.us, self.vs = self.a @ self.v, self.v * self.sigma

    def weights(self, terms: list[str]) -> dict[int, float]:
        term_counts = Counter(
            self.term_ids[term] for term in terms if term in self.term_ids
        )
        return {
            term_id: count * self.idf[term_id] for term_id, count in term_counts.items()
        }

    def embed(self, terms: list[str]) -> np.ndarray:
        weights = self.weights(terms)
        return np.array(list(weights.values())) @ self.v[list(weights)]

    def neighbors(self, terms: list[str], n: int = 10, rank: int | None = None):
        if not self.weights(terms):
            return []
        return top(self.us[:, :rank] @ self.embed(terms)[:rank], self.ids, n)

    def vote(
        self, neighbors: list[tuple[int, float]], topic: str = "sara"
    ) -> float | None:
        total = sum(score for _, score in neighbors)
        if abs(total) < EPSILON:
            return None
        return sum(score for i, score in neighbors if self.labels[i] == topic) / total

    def score(
        self, terms: list[str], n: int = 10, rank: int | None = None
    ) -> float | None:
        return self.vote(self.neighbors(terms, n, rank))


def predict(score: float | None, threshold: float = 0.5) -> str:
    return "sara" if score is not None and round(score, 6) > threshold else "normal"


def compute_metrics(outcomes) -> tuple:
    """Return tp, fp, fn, tn, precision and recall for ``(label, predicted_label)`` pairs."""
    confusion = Counter(
        (predicted == "sara", label == "sara") for label, predicted in outcomes
    )
    tp = confusion[1, 1]
    fp = confusion[1, 0]
    fn = confusion[0, 1]
    tn = confusion[0, 0]
    return (
        tp,
        fp,
        fn,
        tn,
        tp / (tp + fp) if tp + fp else None,
        tp / (tp + fn) if tp + fn else None,
    )


def to_basis_points(score: float) -> int:
    return int(math.copysign(math.floor(abs(score) * 10_000 + 0.5), score))
