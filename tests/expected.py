"""Expected results of each model-based query, computed by brute force from a directory of tables."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cached_property
from itertools import combinations, count

import numpy as np
import pyarrow.parquet as pq
import regex

from tests import brute_force
from tests.brute_force import (
    Model,
    to_basis_points,
    normalize_rows,
    compute_metrics,
    predict,
    split,
    top,
    unit,
)
from tests.comparison import collect_rows


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def dominant(embedding: np.ndarray) -> int | None:
    return (
        None
        if unit(embedding) is None
        else int(np.argmax(np.round(np.abs(embedding), 6)))
    )


def evaluate_lines(model: Model, lines, **score_kwargs) -> tuple:
    return compute_metrics(
        (label, predict(model.score(terms, **score_kwargs)))
        for _, label, terms in lines
    )


def rank_grid_results(model: Model, test_lines) -> list[tuple]:
    grid = []
    for k in (17, 18):
        scores = [(label, model.score(terms, rank=k)) for _, label, terms in test_lines]
        for threshold in (0.5, 0.55, 0.6, 0.65, 0.7):
            grid.append(
                (
                    k,
                    threshold,
                    *compute_metrics(
                        (label, predict(s, threshold)) for label, s in scores
                    ),
                )
            )
    grid.sort(
        key=lambda row: (-1 if row[6] is None else row[6], row[0], row[1]), reverse=True
    )
    return [(*row, position) for position, row in enumerate(grid, 1)]


class Tables:
    """Read tables from a directory and cache intermediate results shared across queries."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir

    def table(self, name: str) -> list[tuple]:
        return collect_rows(pq.read_table(f"{self.data_dir}/{name}.parquet"))

    def lines(self, name: str) -> list[tuple]:
        return [(key, label, split(text)) for key, label, text in self.table(name)]

    def requests(self, kind: str) -> list[tuple]:
        rows = [row for row in self.table("search_requests") if row[1] == kind]
        return [
            (key, doc_id if kind == "doc" else text) for key, _, text, doc_id in rows
        ]

    def file_corpora(self, extractor: str) -> tuple[list, list]:
        lines = [
            (corpus, label, self.cleaner.terms(line, extractor))
            for _, corpus, label, content in sorted(self.table("comment_files"))
            for line in brute_force.split_lines(content)
        ]
        corpora = group_by_key(
            (row[0], (line_id, *row[1:])) for line_id, row in enumerate(lines)
        )
        return corpora["train"], corpora["test"]

    @cached_property
    def cleaner(self) -> brute_force.Cleaner:
        table_names = "stopword_lines", "dictionary_lines", "lemma_forms", "affix_rules"
        return brute_force.Cleaner(*map(self.table, table_names))

    @cached_property
    def model(self) -> Model:
        return Model(self.lines("train_lines"))

    @cached_property
    def wide_model(self) -> Model:
        return Model(self.lines("train_lines"), rank=150)

    @cached_property
    def updated_lines(self) -> list[tuple]:
        corpus = {row[0]: row for row in self.lines("train_lines")}
        updates = sorted(self.table("train_updates"), key=lambda row: (row[4], row[0]))
        corpus.update(
            {key: (key, label, split(text)) for _, key, label, text, _ in updates}
        )
        return list(corpus.values())

    @cached_property
    def updated_model(self) -> Model:
        return Model(self.updated_lines)

    @cached_property
    def feed(self) -> list[dict]:
        """Comments deduplicated by ``comment_id``, with their terms, embedding and score."""
        rows = pq.read_table(f"{self.data_dir}/raw_comments.parquet").to_pylist()
        comments = list({row["comment_id"]: row for row in rows}.values())
        for comment in comments:
            terms = self.cleaner.terms(comment["text"])
            comment.update(terms=terms, embedding=self.model.embed(terms))
            comment.update(score=self.model.score(terms))
        return comments

    def ranked_docs(self, key, matches) -> list[tuple]:
        model = self.model
        return [
            (key, rank, int(model.ids[i]), model.labels[i], score)
            for rank, (i, score) in enumerate(matches, 1)
        ]

    @cached_property
    def term_directions(self) -> np.ndarray:
        return normalize_rows(self.model.vs)

    def closest_terms(
        self, vector: np.ndarray, excluded_ids=()
    ) -> list[tuple[int, float]]:
        if unit(vector) is None:
            return []
        similarities = self.term_directions @ unit(vector)
        similarities[list(excluded_ids)] = np.nan
        return top(similarities, -np.arange(len(similarities)), 10)

    def closest_docs(self, vector: np.ndarray) -> list[tuple[int, float]]:
        if unit(vector) is None:
            return []
        return top(normalize_rows(self.model.us) @ unit(vector), self.model.ids, 10)


class Expected(Tables):
    """Compute expected rows, with one method named after each query."""

    def annotate_sentences(self):
        cleaner = self.cleaner
        lexicon = group_by_key((r[0], r[1:]) for r in self.table("word_readings"))
        transitions = {
            (a, b): weight for a, b, weight in self.table("class_transitions")
        }

        def get_readings(word: str) -> list[tuple]:
            word_tags = ["particle"] if word in cleaner.stopwords else ["noun", "verb"]
            fallback_tags = word_tags if any(map(str.isalpha, word)) else ["number"]
            return lexicon.get(word) or [(tag, None, 0) for tag in fallback_tags]

        for comment_id, text in {
            row[0]: row[3] for row in self.table("raw_comments")
        }.items():
            positions = count()
            for sentence_index, tokens in enumerate(brute_force.sentences(text)):
                emissions = [
                    {tag: weight for tag, _, weight in get_readings(token.lower())}
                    for token in tokens
                ]
                for token, tag in zip(
                    tokens, brute_force.viterbi_decode(emissions, transitions)
                ):
                    lemma = next(
                        row[1] for row in get_readings(token.lower()) if row[0] == tag
                    )
                    if lemma is None:
                        lemma = cleaner.stem(
                            cleaner.lemmas.get(token.lower(), token.lower())
                        )
                    yield comment_id, next(positions), sentence_index, token, tag, lemma

    def fit_lsa_model(self):
        for concept, sigma in enumerate(self.model.sigma):
            yield concept, sigma, sigma**2 / np.sum(self.model.a**2)

    def truncated_svd(self):
        model = self.model
        for c, sigma in enumerate(model.sigma):
            yield "S", c, c, sigma
            yield from (
                ("U", int(key), c, x / sigma)
                for key, x in zip(model.ids, model.us[:, c])
            )
            yield from (("V", term_id, c, x) for term_id, x in enumerate(model.v[:, c]))

    def term_embeddings(self):
        for t, term in enumerate(self.model.terms):
            unit_vector = unit(self.model.vs[t])
            for c, (v, embedding) in enumerate(zip(self.model.v[t], self.model.vs[t])):
                yield t, c, term, v, embedding, (
                    None if unit_vector is None else unit_vector[c]
                )

    def doc_embeddings(self):
        for key, label, row in zip(
            self.model.ids.tolist(), self.model.labels, self.model.us
        ):
            unit_vector = unit(row)
            for c, (x, sigma) in enumerate(zip(row, self.model.sigma)):
                yield key, c, label, x / sigma, x, (
                    None if unit_vector is None else unit_vector[c]
                )

    def top_terms_per_concept(self):
        for concept, column in enumerate(self.model.v.T):
            for rank, (t, weight) in enumerate(
                top(column, -np.arange(len(column)), 10), 1
            ):
                yield concept, rank, t, self.model.terms[t], weight

    def concept_coherence(self):
        top_terms = group_by_key(
            (row[0], row[3]) for row in self.top_terms_per_concept()
        )
        for corpus in ("train", "test"):
            documents = [
                set(terms)
                for *_, terms in self.lines(f"{corpus}_lines")
                if len(terms) > 1
            ]
            for concept, terms in top_terms.items():
                scores = [
                    brute_force.npmi(*pair, documents)
                    for pair in combinations(terms, 2)
                ]
                mean = sum(scores) / len(scores) if scores else None
                yield concept, corpus, len(scores), scores.count(-1), mean

    def propose_spelling_repairs(self):
        texts = {row[0]: row[3] for row in self.table("raw_comments")}.values()
        form_counts = Counter(
            word for text in texts for word in brute_force.words(text)
        )
        term_by_form = {
            form: term for form in form_counts for term in self.cleaner.terms_of([form])
        }
        term_counts = Counter()
        for form, term in term_by_form.items():
            term_counts[term] += form_counts[form]
        roots = sorted(
            term_counts.keys() & self.cleaner.dictionary,
            key=lambda root: (-term_counts[root], root),
        )
        for form, term in term_by_form.items():
            if term not in self.cleaner.dictionary:
                distances = [
                    brute_force.bounded_edit_distance(3, term, root) for root in roots
                ]
                if (min_distance := min(distances, default=3)) < 3:
                    nearest = roots[distances.index(min_distance)]
                    yield form, term, form_counts[
                        form
                    ], nearest, min_distance, distances.count(min_distance)

    def top_docs_per_concept(self):
        for concept, column in enumerate((self.model.us / self.model.sigma).T):
            yield from self.ranked_docs(concept, top(column, self.model.ids, 10))

    def concept_label_profile(self):
        for label, rows in group_by_key(zip(self.model.labels, self.model.us)).items():
            dominant_counts = Counter(map(dominant, rows))
            for concept, values in enumerate(np.transpose(rows)):
                yield concept, label, values.mean(), values.std(), dominant_counts[
                    concept
                ]

    def reconstruction_error(self):
        model = self.model
        for key, label, row, embedding in zip(
            model.ids.tolist(), model.labels, model.a, model.us
        ):
            squared_norm = row @ row
            squared_error = np.sum((row - model.v @ embedding) ** 2)
            yield key, label, squared_norm, (
                squared_error / squared_norm if squared_norm else None
            )

    def top_docs_for_term(self):
        model = self.model
        for key, term in self.requests("term"):
            if term in model.term_ids:
                scores = model.us @ model.v[model.term_ids[term]]
                yield from self.ranked_docs(key, top(scores, model.ids, 10))

    def top_terms_for_term(self):
        model = self.model
        for key, term in self.requests("term"):
            if term in model.term_ids:
                neighbors = self.closest_terms(model.vs[model.term_ids[term]])
                for rank, (t, score) in enumerate(neighbors, 1):
                    yield key, rank, t, model.terms[t], score

    def top_docs_for_doc(self):
        embeddings = dict(zip(self.model.ids.tolist(), self.model.us))
        for key, doc_id in self.requests("doc"):
            yield from self.ranked_docs(key, self.closest_docs(embeddings.get(doc_id)))

    def top_docs_for_query(self):
        for key, text in self.requests("query"):
            yield from self.ranked_docs(key, self.model.neighbors(split(text)))

    def expand_queries(self):
        model = self.model
        for key, text in self.requests("query"):
            terms = split(text)
            neighbors = self.closest_terms(
                model.embed(terms) * model.sigma, model.weights(terms)
            )
            for rank, (t, score) in enumerate(neighbors, 1):
                yield key, rank, model.terms[t], score

    def term_thesaurus(self):
        terms = self.model.terms
        related = [
            dict(self.closest_terms(row, [t])) for t, row in enumerate(self.model.vs)
        ]
        for t, neighbors in enumerate(related):
            for rank, (neighbor_id, score) in enumerate(neighbors.items(), 1):
                yield terms[t], rank, terms[neighbor_id], score, t in related[
                    neighbor_id
                ]

    def labeled_neighbors(self):
        for key, _, terms in self.lines("test_lines"):
            yield from self.ranked_docs(key, self.model.neighbors(terms))

    def classify_test_lines(self):
        for key, label, terms in self.lines("test_lines"):
            score = self.model.score(terms)
            yield key, label, score, predict(score)

    def cosine_vote_classifier(self):
        for key, label, terms in self.lines("test_lines"):
            score = self.model.vote(self.closest_docs(self.model.embed(terms)))
            yield key, label, score, predict(score)

    def topic_score(self):
        return [(key, score) for key, _, score, _ in self.classify_test_lines()]

    def predict_label(self):
        return [
            (key, label, predicted)
            for key, label, _, predicted in self.classify_test_lines()
        ]

    def precision_recall(self):
        return [evaluate_lines(self.model, self.lines("test_lines"))]

    def confusion_counts(self):
        return [self.precision_recall()[0][:4]]

    def precision_recall_curve(self):
        scores_bp = [
            (label, -math.inf if score is None else to_basis_points(score))
            for _, label, score, _ in self.classify_test_lines()
        ]
        for threshold in {score_bp for _, score_bp in scores_bp} - {-math.inf}:
            yield threshold, *compute_metrics(
                (label, predict(score_bp, threshold)) for label, score_bp in scores_bp
            )

    def calibrate_topic_scores(self):
        """Fit isotonic regression using the max-min formula.

        Each fitted value is the max over left endpoints of the min interval mean over right endpoints.
        """
        scored = [row for row in self.classify_test_lines() if row[2] is not None]
        bins = sorted(
            group_by_key(
                (to_basis_points(row[2]), row[1] == "sara") for row in scored
            ).items()
        )
        cum_counts = np.cumsum([0] + [len(targets) for _, targets in bins])
        cum_positives = np.cumsum([0] + [sum(targets) for _, targets in bins])
        for i, (score_bp, targets) in enumerate(bins):
            means = (cum_positives[i + 1 :] - cum_positives[: i + 1, None]) / (
                cum_counts[i + 1 :] - cum_counts[: i + 1, None]
            )
            yield score_bp, len(targets), sum(targets), means.min(axis=1).max()

    def explain_topic_scores(self):
        model = self.model
        for key, _, terms in self.lines("test_lines"):
            neighbors = model.neighbors(terms)
            if model.vote(neighbors) is not None:
                total = sum(score for _, score in neighbors)
                positives = model.us[
                    [i for i, _ in neighbors if model.labels[i] == "sara"]
                ]
                for t, weight in model.weights(terms).items():
                    yield key, model.terms[t], weight * np.sum(
                        positives @ model.v[t]
                    ) / total

    def influential_training_docs(self):
        misclassified = {
            key: predicted
            for key, label, predicted in self.predict_label()
            if predicted != label
        }
        votes = group_by_key((row[2:4], row) for row in self.labeled_neighbors())
        for (doc_id, label), rows in votes.items():
            n_top_ranked = sum(row[1] == 1 for row in rows)
            n_misclassified = sum(misclassified.get(row[0]) == label for row in rows)
            yield doc_id, label, len(rows), n_top_ranked, n_misclassified, sum(
                row[4] for row in rows
            )

    def multi_topic_vote(self):
        rows = [
            (key, lang, regex.findall(r"\p{L}{3,}", (text or "").lower()))
            for key, text, lang, *_ in self.table("documents")
        ]
        model = Model([row for row in rows if row[0] % 5 and row[1] is not None])
        for key, _, terms in (row for row in rows if row[0] % 5 == 0):
            neighbors = model.neighbors(terms)
            yield from (
                (key, topic, model.vote(neighbors, topic))
                for topic in set(model.labels)
            )

    def tune_classifier(self):
        return rank_grid_results(self.model, self.lines("test_lines"))

    def tune_grid(self):
        return [row[:-1] for row in self.tune_classifier()]

    def rank_grid(self):
        return [(row[8], *row[:2], *row[6:8]) for row in self.tune_classifier()]

    def raw_files_to_ranked_grid(self):
        train_lines, test_lines = self.file_corpora("cleaned")
        return rank_grid_results(Model(train_lines), test_lines)

    def compare_term_extractors(self):
        for extractor in ("cleaned", "stemmed", "lemmatized"):
            train_lines, test_lines = self.file_corpora(extractor)
            model = Model(train_lines)
            yield extractor, len(model.ids), len(model.terms), *evaluate_lines(
                model, test_lines
            )

    def rank_sweep(self):
        test_lines = self.lines("test_lines")
        for k in (17, 18, 50, 150):
            scores = [
                (label, self.wide_model.score(terms, rank=k))
                for _, label, terms in test_lines
            ]
            scores_by_class = group_by_key(
                (label == "sara", -math.inf if s is None else round(s, 6))
                for label, s in scores
            )
            concordance = [
                (p > n) + (p == n) / 2
                for p in scores_by_class[True]
                for n in scores_by_class[False]
            ]
            metrics = compute_metrics(
                (label, predict(score)) for label, score in scores
            )
            yield k, *metrics, np.mean(concordance) if concordance else None

    def neighbor_count_sweep(self):
        for n in (1, 3, 5, 10, 20, 50, 100):
            yield n, *evaluate_lines(self.model, self.lines("test_lines"), n=n)

    def vocabulary_size_sweep(self):
        test_lines = self.lines("test_lines")
        for limit in (1_000, 10_000, 200_000):
            model = Model(self.lines("train_lines"), max_terms=limit)
            in_vocabulary = [
                term in model.term_ids for _, _, terms in test_lines for term in terms
            ]
            coverage = np.mean(in_vocabulary) if in_vocabulary else None
            yield limit, len(model.terms), coverage, *evaluate_lines(model, test_lines)

    def cross_validate_classifier(self):
        lines = self.lines("train_lines")
        for fold, held_out in group_by_key((row[0] % 5, row) for row in lines).items():
            model = Model([row for row in lines if row[0] % 5 != fold])
            yield fold, *evaluate_lines(model, held_out)

    def score_raw_comments(self):
        for row in self.feed:
            yield row["comment_id"], row["article_id"], row["score"], predict(
                row["score"]
            )

    stream_score_comments = score_raw_comments

    def fold_in_comments(self):
        for row in self.feed:
            yield from (
                (row["comment_id"], c, x) for c, x in enumerate(row["embedding"])
            )

    def threads(self) -> dict:
        article_comments = [row for row in self.feed if row["article_id"] is not None]
        return group_by_key((row["article_id"], row) for row in article_comments)

    def article_flag_report(self):
        for article_id, rows in self.threads().items():
            scored = [row for row in rows if row["score"] is not None]
            n_flagged = sum(predict(row["score"]) == "sara" for row in rows)
            mean = np.mean([row["score"] for row in scored]) if scored else None
            sort_keys = [(round(row["score"], 6), row["comment_id"]) for row in scored]
            top_comment_id = max(sort_keys)[1] if scored else None
            yield article_id, len(rows), len(scored), n_flagged, n_flagged / len(
                rows
            ), mean, top_comment_id

    def daily_concept_trends(self):
        nonzero_rows = [row for row in self.feed if unit(row["embedding"]) is not None]
        dated_rows = [row for row in nonzero_rows if row["posted_at"]]
        counts = Counter(
            (row["posted_at"].date(), dominant(row["embedding"])) for row in dated_rows
        )
        totals = Counter(row["posted_at"].date() for row in dated_rows)
        for (day, concept), n in counts.items():
            yield day, concept, n, n / totals[day], n - counts[
                day - timedelta(days=1), concept
            ]

    def related_articles(self):
        embeddings = {
            key: sum(row["embedding"] for row in rows)
            for key, rows in self.threads().items()
        }
        unit_vectors = {
            key: unit(vector)
            for key, vector in embeddings.items()
            if unit(vector) is not None
        }
        keys = np.array(list(unit_vectors))
        matrix = np.array(list(unit_vectors.values()))
        for key, unit_vector in unit_vectors.items():
            similarities = np.where(keys == key, np.nan, matrix @ unit_vector)
            for rank, (i, score) in enumerate(top(similarities, keys, 10), 1):
                yield key, rank, int(keys[i]), score

    def upsert_doc_index(self):
        for key, label, terms in self.updated_lines:
            if len(terms) > 1:
                yield from (
                    (key, c, label, x) for c, x in enumerate(self.model.embed(terms))
                )

    def retrain_from_reviews(self):
        reviewed = [row for row in self.feed if row["label"] is not None]
        comments = sorted(
            (row["comment_id"], row["label"], row["terms"]) for row in reviewed
        )
        train_lines = sorted(self.lines("train_lines")) + comments
        models = self.model, Model(
            (doc_id, *row[1:]) for doc_id, row in enumerate(train_lines)
        )
        test_lines = self.lines("test_lines")
        ground_truth = [
            (key, "sara" if label == "sara" else "normal", terms)
            for key, label, terms in test_lines
        ]
        correct_ids = [
            {
                key
                for key, label, terms in ground_truth
                if predict(m.score(terms)) == label
            }
            for m in models
        ]
        old_metrics, new_metrics = (
            evaluate_lines(model, test_lines) for model in models
        )
        passed = all(
            (new or 0) >= (old or 0)
            for old, new in zip(old_metrics[4:], new_metrics[4:])
        )
        yield "current", len(models[0].ids), *old_metrics, len(
            correct_ids[0] - correct_ids[1]
        ), not passed
        yield "candidate", len(models[1].ids), *new_metrics, len(
            correct_ids[1] - correct_ids[0]
        ), passed

    def concept_drift(self):
        old, new = self.model, self.updated_model
        shared_terms = [term for term in old.terms if term in new.term_ids]
        old_rows, new_rows = (
            m.v[[m.term_ids[term] for term in shared_terms]] for m in (old, new)
        )
        for concept, overlaps in enumerate(np.abs(old_rows.T @ new_rows)):
            best_match = int(np.argmax(np.round(overlaps, 6)))
            yield concept, best_match, overlaps[best_match], overlaps @ overlaps

    def stream_hourly_flag_rates(self):
        rows_by_hour = group_by_key(
            (row["posted_at"].replace(minute=0, second=0, microsecond=0), row)
            for row in self.feed
            if row["posted_at"]
        )
        for hour, rows in rows_by_hour.items():
            outcomes = [(row["label"], predict(row["score"])) for row in rows]
            n_flagged = sum(predicted == "sara" for _, predicted in outcomes)
            reviewed = [outcome for outcome in outcomes if outcome[0] is not None]
            yield hour, len(rows), n_flagged, n_flagged / len(rows), *compute_metrics(
                reviewed
            )

    def stream_standing_searches(self):
        comment_ids = np.array([row["comment_id"] for row in self.feed])
        embeddings = np.reshape(
            [row["embedding"] for row in self.feed], (len(comment_ids), self.model.rank)
        )
        for key, text in self.requests("query"):
            if self.model.weights(split(text)):
                matches = top(
                    embeddings @ self.model.embed(split(text)), comment_ids, 10
                )
                for rank, (i, score) in enumerate(matches, 1):
                    yield key, rank, int(comment_ids[i]), score
