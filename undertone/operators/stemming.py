"""Dictionary stemming: join words to matching affix rules, then join the candidates to roots."""

from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from undertone.operators.joins import broadcast_if_small, get_broadcast_threshold
from undertone.operators.partitioning import repartition_by_keys


class _AffixStep(NamedTuple):
    """A stage's prefix or suffix rules, keyed by their first or last ``width`` characters."""

    is_prefix: bool
    width: int
    choices: DataFrame


class Stemmer:
    """Stemmer that prepares its dictionary and rules once. Rules do not grow with the corpus."""

    def __init__(self, dictionary: DataFrame, affix_rules: DataFrame):
        roots = dictionary.filter("word != ''").selectExpr(
            "word AS form", "true AS listed"
        )
        # Broadcast the roots if possible to avoid shuffling each word's many candidate forms.
        self._roots = broadcast_if_small(roots)
        self._steps = [
            _prepare_step(dictionary.sparkSession, is_prefix, rules)
            for (_, is_prefix), rules in _group_affix_rules(affix_rules).items()
        ]

    def stem(self, words: DataFrame, column: str) -> DataFrame:
        """Add the ``root`` of ``column`` and an ``in_dictionary`` flag. Rows must be distinct.

        Stages run in order, each applying at most one matching rule to a word. The root is the
        dictionary entry reached with the fewest rules, with ties going to the earliest rules.
        Words with no dictionary match are used as their own root.
        """
        input_cols = words.columns
        candidates = repartition_by_keys(words, *input_cols).selectExpr(
            "*", f"{column} AS form", "'' AS path", "0 AS last_stage"
        )
        for step in self._steps:
            candidates = _expand_candidate_forms(candidates, input_cols, step)

        best_matches = (
            candidates.join(self._roots, "form", "left")
            .filter("listed OR path = ''")
            .groupBy(*input_cols)
            .agg(
                F.expr(
                    "min_by(form, struct(length(path), path)) FILTER (WHERE listed) AS best"
                )
            )
        )
        return best_matches.selectExpr(
            *input_cols,
            f"coalesce(best, {column}) AS root",
            "best IS NOT NULL AS in_dictionary",
        )


def _group_affix_rules(affix_rules: DataFrame) -> dict[tuple[int, bool], list[dict]]:
    """Group the rules by ``(stage, is_prefix)``, numbering stages from 1."""
    rows = sorted(affix_rules.collect(), key=lambda row: (row.stage, row.priority))
    n_digits = len(str(len(rows)))
    stages = sorted({row.stage for row in rows})
    groups, last_stage_by_rule = defaultdict(list), {}
    for rule_index, row in enumerate(rows):
        is_prefix = row.pattern.startswith("^")
        stage = stages.index(row.stage) + 1
        if is_prefix == row.pattern.endswith("$"):
            raise ValueError(
                f"Affix pattern {row.pattern!r} is neither ^prefix nor suffix$."
            )
        groups[stage, is_prefix].append(
            {
                "affix": row.pattern.strip("^$"),
                "replacement": row.replacement,
                "step": f"{rule_index:0{n_digits}}",
                "stage": stage,
                "offered_before": last_stage_by_rule.get(
                    (row.pattern, row.replacement), 0
                ),
            }
        )
        last_stage_by_rule[row.pattern, row.replacement] = stage
    return groups


def _prepare_step(
    spark: SparkSession, is_prefix: bool, rules: list[dict]
) -> _AffixStep:
    """Build a rule lookup table with the join key ``edge``.

    The key is the start of a prefix or the end of a suffix, truncated to the length of the
    shortest affix. Each key also gets a no-op row that leaves the form unchanged.
    """
    key_length = min(len(rule["affix"]) for rule in rules)
    keyed_rules = [
        {
            **rule,
            "edge": rule["affix"][
                0 if is_prefix else len(rule["affix"]) - key_length :
            ][:key_length],
        }
        for rule in rules
    ]
    noop_rules = [
        {"edge": key} for key in sorted({rule["edge"] for rule in keyed_rules})
    ]
    table = pa.Table.from_pylist(keyed_rules + noop_rules)
    rules_df = spark.createDataFrame(table)
    can_broadcast = table.nbytes <= get_broadcast_threshold(spark)
    return _AffixStep(
        is_prefix, key_length, F.broadcast(rules_df) if can_broadcast else rules_df
    )


def _expand_candidate_forms(
    forms: DataFrame, input_cols: list[str], step: _AffixStep
) -> DataFrame:
    """Return each ``form`` unchanged, plus one rewritten candidate per applicable rule.

    To avoid duplicate candidates, a rule is not applied if it was skipped in an earlier stage and
    the form has not changed since.
    """
    if step.is_prefix:
        join_key = f"left(form, {step.width})"
        has_affix = "startswith(form, affix)"
        rewritten = "replacement || substr(form, length(affix) + 1)"
    else:
        join_key = f"right(form, {step.width})"
        has_affix = "endswith(form, affix)"
        rewritten = "left(form, length(form) - length(affix)) || replacement"

    is_eligible = "last_stage >= offered_before AND last_stage < stage"
    join_condition = F.expr(
        f"edge = {join_key} AND (affix IS NULL OR {is_eligible} AND {has_affix})"
    )
    return forms.join(step.choices, join_condition, "left").selectExpr(
        *input_cols,
        f"coalesce({rewritten}, form) AS form",
        "coalesce(path || step, path) AS path",
        "coalesce(stage, last_stage) AS last_stage",
    )
