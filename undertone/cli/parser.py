"""CLI option definitions and the argument parser for each subcommand."""

from argparse import ArgumentParser
from collections.abc import Callable
from typing import NamedTuple

from undertone import defaults
from undertone.cli import commands
from undertone.operators.cleaning import LEMMATIZED, RECIPES
from undertone.queries.catalog import all_queries


def _option_with_default(default, description: str, **kwargs) -> dict:
    help_text = f"{description}; by default {default}"
    return {"type": type(default), "default": default, "help": help_text, **kwargs}


def _class_files_option(description: str, *metavars: str) -> dict:
    return {
        "nargs": len(metavars),
        "metavar": metavars,
        "action": "append",
        "help": description,
    }


OPTIONS = {
    "files": {"help": "Parquet table of whole comment files"},
    "comments": {"help": "raw comments in Parquet"},
    "lines": {"help": "cleaned training lines in Parquet"},
    "test-lines": {"help": "cleaned held-out lines in Parquet"},
    "updates": {"help": "updates of the training lines in Parquet"},
    "requests": {"help": "saved searches in Parquet"},
    "text": _class_files_option(
        "raw text files; repeat per class", "CORPUS", "LABEL", "PATH"
    ),
    "train": _class_files_option(
        "cleaned training files; repeat per class", "LABEL", "PATH"
    ),
    "test": _class_files_option(
        "cleaned test files; repeat per class", "LABEL", "PATH"
    ),
    "tables": {"help": "folder that holds the input tables"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "model": {
        "help": "folder of the saved model; to read an older version, that subfolder"
    },
    "index": {"help": "folder of the stored search index"},
    "statistics": {"help": "folder of the stored term statistics"},
    "hand-off": {"help": "folder for the cleaned lines"},
    "output": {"help": "folder for the result"},
    "lexicons": {"help": "folder of the four lexicon tables, in place of single files"},
    "stopwords": {"help": "text file, a stop word per line"},
    "dictionary": {"help": "text file, a root at the start of each line"},
    "lemmas": {"help": "CSV file of form and lemma; by default none"},
    "affix-rules": {"help": "CSV file of stemming rules; by default Indonesian ones"},
    "recipe": _option_with_default(
        LEMMATIZED.name, "how to clean", choices=[recipe.name for recipe in RECIPES]
    ),
    "max-terms": _option_with_default(defaults.MAX_TERMS, "vocabulary limit"),
    "rank": _option_with_default(defaults.RANK, "number of concepts"),
    "ranks": _option_with_default(
        defaults.GRID_RANKS, "numbers of concepts to try", type=int, nargs="+"
    ),
    "threshold": _option_with_default(defaults.THRESHOLD, "score above which to flag"),
    "thresholds": _option_with_default(
        defaults.GRID_THRESHOLDS, "thresholds to try", type=float, nargs="+"
    ),
    "neighbors": _option_with_default(defaults.NEIGHBORS, "voters per text"),
    "positive": _option_with_default(defaults.CLASSES.positive, "the class to flag"),
    "negative": _option_with_default(defaults.CLASSES.negative, "the other class"),
    "top": _option_with_default(defaults.TOP_N, "length of each answer"),
    "concepts": {"type": int, "help": "how many leading concepts; by default all"},
    "documents": {"action": "store_true", "help": "list documents, not terms"},
    "query": {"help": "documents for these space-separated terms"},
    "term": {"help": "documents for this term"},
    "doc": {"type": int, "help": "documents like the one with this id"},
    "terms-like": {"help": "terms like this term"},
    "files-per-batch": {"type": int, "help": "by default all that have arrived"},
    "every": {
        "help": "batch interval, such as '1 minute'; by default catch up and stop"
    },
}

LEXICON_OPTIONS = "lexicons stopwords dictionary lemmas affix-rules"
VOTE_OPTIONS = "threshold neighbors positive negative"
GRID_OPTIONS = "ranks thresholds max-terms neighbors positive negative"
STREAM_OPTIONS = "files-per-batch every"


class Command(NamedTuple):
    """A subcommand's handler and option names. Exactly one option in ``one_of`` is required."""

    job: Callable
    required: str
    optional: str = ""
    one_of: str = ""


COMMANDS = (
    Command(commands.clean, "output", LEXICON_OPTIONS, one_of="files text"),
    Command(commands.propose_repairs, "comments output", LEXICON_OPTIONS),
    Command(commands.tune, "train test", GRID_OPTIONS),
    Command(commands.run, "files hand-off", f"{LEXICON_OPTIONS} {GRID_OPTIONS}"),
    Command(
        commands.matrix,
        "output",
        f"max-terms recipe {LEXICON_OPTIONS}",
        "comments lines train",
    ),
    Command(commands.fit, "model", "rank max-terms", one_of="lines train"),
    Command(commands.refresh, "model lines updates"),
    Command(
        commands.retrain,
        "model lines comments test-lines output",
        f"{LEXICON_OPTIONS} {VOTE_OPTIONS}",
    ),
    Command(commands.update_vocabulary, "statistics lines updates output", "max-terms"),
    Command(commands.update_index, "model index lines updates"),
    Command(commands.describe, "model", "top concepts documents"),
    Command(commands.rate_concepts, "model", "top", one_of="lines train"),
    Command(commands.find, "model", "top index", one_of="query term doc terms-like"),
    Command(
        commands.score, "model comments output", f"{LEXICON_OPTIONS} {VOTE_OPTIONS}"
    ),
    Command(commands.embed, "model comments output", LEXICON_OPTIONS),
    Command(commands.query, "name tables output"),
    Command(
        commands.moderate,
        "model comments output",
        f"{LEXICON_OPTIONS} {VOTE_OPTIONS} {STREAM_OPTIONS}",
    ),
    Command(
        commands.stream_clean, "comments output", f"{LEXICON_OPTIONS} {STREAM_OPTIONS}"
    ),
    Command(
        commands.stream_statistics,
        "comments output",
        f"{LEXICON_OPTIONS} {STREAM_OPTIONS}",
    ),
    Command(
        commands.stream_flag_rates,
        "model comments output",
        f"{LEXICON_OPTIONS} {VOTE_OPTIONS} {STREAM_OPTIONS}",
    ),
    Command(
        commands.stream_drift,
        "model comments output",
        f"{LEXICON_OPTIONS} {STREAM_OPTIONS}",
    ),
    Command(
        commands.stream_searches,
        "model requests comments output",
        f"top {LEXICON_OPTIONS} {STREAM_OPTIONS}",
    ),
    Command(commands.stream_corpus, "lines updates output", STREAM_OPTIONS),
)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="undertone", description="Latent semantic analysis of comments."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for job, required, optional, one_of in COMMANDS:
        name = job.__name__.replace("_", "-")
        summary = job.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        if one_of:
            exclusive_group = subparser.add_mutually_exclusive_group(required=True)
            for option in one_of.split():
                exclusive_group.add_argument(f"--{option}", **OPTIONS[option])
        for option in required.split():
            subparser.add_argument(f"--{option}", required=True, **OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser
