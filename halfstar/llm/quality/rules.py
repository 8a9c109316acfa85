"""Filter documents by weak supervision, weighting each rule's vote by its estimated accuracy.

Requiring every rule to pass drops good documents that fail just one. Instead, a document is kept
if it is likely to be good given all votes. No labels are needed, and no Python runs on executors.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from halfstar.functions.literals import sql_array, sql_double
from halfstar.llm.quality.label_model import (
    ABSTAIN,
    GOOD,
    JUNK,
    LabelModel,
    fit_label_model,
)
from halfstar.llm.quality.signals import text_signals
from halfstar.sources.scratch import write_scratch_table

# Hard limits: documents that violate these are rejected regardless of the rule votes.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Counts for up to 3**MAX_RULES vote patterns are collected to the driver.
MAX_RULES = 12


class Rule(NamedTuple):
    """A SQL metric over `text_signals` with junk and good conditions. Abstains if neither holds."""

    name: str
    measure: str
    junk_if: str
    good_if: str

    @property
    def vote_sql(self) -> str:
        """The SQL expression for the rule's vote."""
        is_junk, is_good = (
            f"({self.measure}) {condition}"
            for condition in (self.junk_if, self.good_if)
        )
        return f"CASE WHEN {is_junk} THEN {JUNK} WHEN {is_good} THEN {GOOD} ELSE {ABSTAIN} END"


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", "> 0.25", "< 0.05"),
    Rule("letters", "try_divide(n_non_letters, word_chars)", "> 0.25", "< 0.1"),
    Rule(
        "capitals",
        "try_divide(n_capitals, word_chars - n_non_letters)",
        "> 0.5",
        "< 0.15",
    ),
    Rule("odd_words", "try_divide(n_odd_words, n_words)", "> 0.35", "< 0.15"),
    Rule("short_words", "try_divide(n_short_words, n_words)", "< 0.08", "> 0.15"),
    Rule(
        "word_length",
        "try_divide(word_chars, n_words)",
        "NOT BETWEEN 2.5 AND 12",
        "< 9",
    ),
    Rule(
        "sentences",
        "try_divide(n_sentence_ends, n_words)",
        "NOT BETWEEN 0.005 AND 0.5",
        "> 0.02",
    ),
    Rule("vocabulary", "try_divide(n_distinct_words, sqrt(n_words))", "< 2.5", "> 5"),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", "> 0.4", "< 0.1"),
    Rule("repeated_phrases", "try_divide(n_repeat_words, n_words)", "> 0.4", "< 0.2"),
)


def evaluate_quality_rules(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> tuple[DataFrame, LabelModel]:
    """Return per-row quality results and the label model fitted to the votes on all rows.

    Each result has the `text_signals` columns, `votes`, `objections` (names of rules that voted
    junk), `base_failed`, `quality_probability` and `kept`. For null or empty text, all rules
    abstain and the base check fails. The `min_probability` threshold is inclusive.

    Duplicate rows and rows with a null id are each scored separately. Long texts are not
    truncated, other columns are ignored, and empty input returns no rows.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} rules can vote, not {len(rules)}")
    with_votes = write_scratch_table(text_signals(documents)).selectExpr(
        "*", f"{sql_array(rule.vote_sql for rule in rules)} AS votes"
    )
    pattern_counts = {
        tuple(votes): n for votes, n in with_votes.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(rules))

    rule_names_sql = sql_array(f"'{rule.name}'" for rule in rules)
    too_repetitive = f"100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    results = with_votes.selectExpr(
        "*",
        f"filter({rule_names_sql}, (name, rule) -> votes[rule] = {JUNK}) AS objections",
        f"n_words < {MIN_WORDS} OR {too_repetitive} AS base_failed",
        f"1 / (1 + exp(-({_log_odds_sql(model)}))) AS quality_probability",
    )
    passes_filter = (
        f"NOT base_failed AND quality_probability >= {sql_double(min_probability)}"
    )
    return results.selectExpr("*", f"{passes_filter} AS kept"), model


def _log_odds_sql(model: LabelModel) -> str:
    terms = [sql_double(model.prior_log_odds)]
    for rule_index in range(len(model.accuracy_on_good)):
        cases = (
            f"WHEN {vote} THEN {sql_double(model.evidence(rule_index, vote))}"
            for vote in (GOOD, JUNK)
        )
        terms.append(f"CASE votes[{rule_index}] {' '.join(cases)} ELSE 0 END")
    return " + ".join(terms)
