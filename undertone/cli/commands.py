"""Subcommand handlers. Each takes the parsed arguments and returns a report DataFrame or None."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from undertone.defaults import Classes
from undertone.operators import concepts, repairs, search
from undertone.operators.cleaning import CLEANED, RECIPES, CleaningRecipe, extract_terms
from undertone.operators.coherence import coherence
from undertone.operators.corpus import (
    assign_doc_ids,
    deduplicate_comments,
    union_corpora,
    with_terms,
)
from undertone.operators.model import LsaModel
from undertone.plans import modelling
from undertone.plans.cleaning import clean_lines
from undertone.plans.maintenance import StoredIndex, StoredStatistics
from undertone.plans.retraining import retrain_from_reviews
from undertone.plans.tuning import tune_from_line_files, tune_from_raw_files
from undertone.queries.catalog import all_queries
from undertone.sources.lexicons import Lexicons, read_lexicon_files, read_lexicon_tables
from undertone.sources.models import load_model
from undertone.sources.replay import read_stream
from undertone.sources.tables import SCHEMAS, overwrite_table
from undertone.sources.text_files import explode_file_lines, read_labeled_files
from undertone.sources.workspace import materialize
from undertone.streaming import comments as comment_jobs
from undertone.streaming.corpus import UpsertCorpus
from undertone.streaming.job import StreamJob


def clean(spark: SparkSession, args: Namespace) -> None:
    """Clean raw comments into per-class text files of terms, one output line per input line."""
    if args.files:
        lines_df = explode_file_lines(_read_table(spark, args.files, "comment_files"))
    else:
        lines_df = union_corpora(
            read_labeled_files(spark, [(label, path)]).withColumn(
                "corpus", F.lit(corpus)
            )
            for corpus, label, path in args.text
        ).transform(assign_doc_ids)
    clean_lines(lines_df, _lexicons(spark, args), args.output)


def propose_repairs(spark: SparkSession, args: Namespace) -> None:
    """Write a lemma table for review that maps misspelled words to the closest roots in use."""
    comments_df = _read_table(spark, args.comments, "raw_comments").select(
        "comment_id", "text"
    )
    lexicons = _lexicons(spark, args)
    repairs.write_spelling_repairs(
        deduplicate_comments(comments_df), lexicons, args.output
    )


def tune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report precision and recall on cleaned line files for every rank and threshold."""
    return tune_from_line_files(spark, args.train, args.test, **_grid_settings(args))


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean raw comment files and run a grid search, reusing the --hand-off output if complete."""
    files_df = _read_table(spark, args.files, "comment_files")
    lexicons = _lexicons(spark, args)
    return tune_from_raw_files(
        files_df, lexicons, args.hand_off, **_grid_settings(args)
    )


def matrix(spark: SparkSession, args: Namespace) -> None:
    """Write the TF-IDF matrix of cleaned lines or raw comments, with its vocabulary and labels."""
    if args.comments:
        recipe = next(recipe for recipe in RECIPES if recipe.name == args.recipe)
        docs_df = materialize(
            _load_cleaned_comments(spark, args, "label", recipe=recipe)
        )
    else:
        docs_df = with_terms(_read_training_lines(spark, args))
    modelling.write_matrix(docs_df, args.output, args.max_terms)


def fit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit a model to cleaned lines and save it."""
    lines_df = _read_training_lines(spark, args)
    model = modelling.train_model(lines_df, args.model, args.rank, args.max_terms)
    return model.space.concepts()


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refit a model on its updated corpus with the same settings and save it as a new version."""
    lines_df = _read_training_lines(spark, args)
    updates_df = _read_updates(spark, args)
    return modelling.refresh_model(lines_df, updates_df, args.model).space.concepts()


def retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain a model with reviewed comments and promote it if performance does not regress."""
    lines_df = _read_training_lines(spark, args)
    comments_df = _read_table(spark, args.comments, "raw_comments").select(
        "comment_id", "label", "text"
    )
    reviewed_df = extract_terms(
        comments_df.filter("label IS NOT NULL"), _lexicons(spark, args)
    )
    test_df = with_terms(_read_table(spark, args.test_lines, "test_lines"))
    paths = args.model, args.output
    return retrain_from_reviews(
        lines_df, reviewed_df, test_df, *paths, **_vote_settings(args)
    )


def update_vocabulary(spark: SparkSession, args: Namespace) -> None:
    """Merge corpus updates into stored term statistics, and write the resulting vocabulary."""
    statistics = StoredStatistics(spark, args.statistics)
    statistics.initialize(_read_training_lines(spark, args))
    statistics.apply(_read_updates(spark, args))
    overwrite_table(statistics.vocabulary(args.max_terms), args.output)


def update_index(spark: SparkSession, args: Namespace) -> None:
    """Apply corpus updates to a stored search index without refitting the model."""
    index = StoredIndex(load_model(spark, args.model).space, args.index)
    index.initialize(_read_training_lines(spark, args))
    index.apply(_read_updates(spark, args))


def describe(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the top terms or documents by weight for each concept of a saved model."""
    model = load_model(spark, args.model)
    model = model.truncated(args.concepts or model.space.rank)
    if args.documents:
        return concepts.top_docs_per_concept(model, args.top).orderBy("concept", "rank")
    return concepts.top_terms_per_concept(model.space, args.top).orderBy(
        "concept", "rank"
    )


def rate_concepts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report a saved model's concept coherence, based on co-occurrence of top terms in lines."""
    top_terms_df = concepts.top_terms_per_concept(
        load_model(spark, args.model).space, args.top
    )
    lines_df = with_terms(_read_training_lines(spark, args))
    return coherence(materialize(top_terms_df), lines_df).orderBy("concept")


def find(spark: SparkSession, args: Namespace) -> DataFrame:
    """Search for the documents or terms that best match a query, a term or a document."""
    model, n = load_model(spark, args.model), args.top
    if args.index:
        model = LsaModel(model.space, StoredIndex(model.space, args.index).documents())

    def make_request(column: str, value: str | int) -> DataFrame:
        return spark.range(1).select(F.lit(value).alias(column))

    if args.query is not None:
        result_df = search.top_docs_for_query(
            model, with_terms(make_request("text", args.query)), n
        )
    elif args.doc is not None:
        result_df = search.top_docs_for_doc(model, make_request("doc_id", args.doc), n)
    elif args.term is not None:
        result_df = search.top_docs_for_term(model, make_request("term", args.term), n)
    else:
        result_df = search.top_terms_for_term(
            model.space, make_request("term", args.terms_like), n
        )
    return result_df.orderBy("rank")


def score(spark: SparkSession, args: Namespace) -> None:
    """Classify a table of raw comments with a saved model."""
    comments_df = _load_cleaned_comments(spark, args, "article_id")
    modelling.score_comments(
        comments_df, args.model, args.output, **_vote_settings(args)
    )


def embed(spark: SparkSession, args: Namespace) -> None:
    """Embed a table of raw comments in a saved model's concept space."""
    modelling.embed_comments(
        _load_cleaned_comments(spark, args), args.model, args.output
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of tables and write the result as Parquet."""
    overwrite_table(all_queries()[args.name](spark, args.tables), args.output)


def moderate(spark: SparkSession, args: Namespace) -> None:
    """Classify raw comments streamed from an input directory."""
    settings = _vote_settings(args)
    _run_comment_stream(spark, args, comment_jobs.ScoreComments, args.model, **settings)


def stream_clean(spark: SparkSession, args: Namespace) -> None:
    """Clean a stream of raw comments."""
    _run_comment_stream(spark, args, comment_jobs.CleanComments)


def stream_statistics(spark: SparkSession, args: Namespace) -> None:
    """Maintain term statistics for incoming comments."""
    _run_comment_stream(spark, args, comment_jobs.TermStatistics)


def stream_flag_rates(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly counts of incoming comments flagged by a saved model."""
    settings = _vote_settings(args)
    _run_comment_stream(
        spark, args, comment_jobs.HourlyFlagRates, args.model, **settings
    )


def stream_drift(spark: SparkSession, args: Namespace) -> None:
    """Maintain daily counts of incoming out-of-vocabulary terms for a saved model."""
    vocabulary_df = load_model(spark, args.model).space.terms()
    _run_comment_stream(spark, args, comment_jobs.VocabularyDrift, vocabulary_df)


def stream_searches(spark: SparkSession, args: Namespace) -> None:
    """Maintain the best-matching incoming comments for each saved multi-term search."""
    requests_df = _read_table(spark, args.requests, "search_requests").filter(
        "kind = 'query'"
    )
    job_args = args.model, with_terms(requests_df), args.top
    _run_comment_stream(spark, args, comment_jobs.StandingSearches, *job_args)


def stream_corpus(spark: SparkSession, args: Namespace) -> None:
    """Upsert a stream of updates into a stored training corpus."""
    job = UpsertCorpus(args.output, _read_training_lines(spark, args))
    updates_df = read_stream(spark, args.updates, "train_updates", args.files_per_batch)
    _run_stream(job, updates_df, args)


def _run_comment_stream(
    spark: SparkSession, args: Namespace, job_class: type, *job_args, **job_kwargs
) -> None:
    job = job_class(args.output, _lexicons(spark, args), *job_args, **job_kwargs)
    comments_df = read_stream(
        spark, args.comments, "raw_comments", args.files_per_batch
    )
    _run_stream(job, comments_df, args)


def _run_stream(job: StreamJob, stream_df: DataFrame, args: Namespace) -> None:
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(stream_df, **trigger).awaitTermination()


def _read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def _read_training_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.lines:
        return _read_table(spark, args.lines, "train_lines")
    return assign_doc_ids(read_labeled_files(spark, args.train))


def _read_updates(spark: SparkSession, args: Namespace) -> DataFrame:
    return _read_table(spark, args.updates, "train_updates")


def _load_cleaned_comments(
    spark: SparkSession,
    args: Namespace,
    *columns: str,
    recipe: CleaningRecipe = CLEANED
) -> DataFrame:
    comments_df = _read_table(spark, args.comments, "raw_comments")
    lexicons = _lexicons(spark, args)
    return extract_terms(
        comments_df.select("comment_id", *columns, "text"), lexicons, recipe
    )


def _lexicons(spark: SparkSession, args: Namespace) -> Lexicons:
    if args.lexicons:
        return read_lexicon_tables(spark, args.lexicons)
    if not (args.stopwords and args.dictionary):
        raise SystemExit("Give either --lexicons, or --stopwords and --dictionary.")
    return read_lexicon_files(
        spark, args.stopwords, args.dictionary, args.lemmas, args.affix_rules
    )


def _vote_settings(args: Namespace) -> dict:
    classes = Classes(args.positive, args.negative)
    return {
        "neighbors": args.neighbors,
        "threshold": args.threshold,
        "classes": classes,
    }


def _grid_settings(args: Namespace) -> dict:
    return {
        "ranks": args.ranks,
        "thresholds": args.thresholds,
        "max_terms": args.max_terms,
        "neighbors": args.neighbors,
        "classes": Classes(args.positive, args.negative),
    }
