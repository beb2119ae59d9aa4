"""Apply quality rules as a short-circuit cascade, ordered by rejections per unit of cost.

Measure costs and rule selectivity are profiled on a sample. The cascade then runs over all
documents, evaluating each rule only on those that passed the preceding rules. Rule order affects
the cost and the reported rejection reason, but never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covercount.llm import text_measures as measures
from covercount.llm.tasks import with_arrow_columns, sanitize_text
from covercount.llm.text_measures import Texts

Measure = Callable[[Texts], np.ndarray]

_SLICE_BYTES = 512 << 10


@dataclass(frozen=True)
class Rule:
    """A quality rule whose ``rejects`` predicate takes one array per measure in ``needs``."""

    name: str
    needs: tuple[Measure, ...]
    rejects: Callable[..., np.ndarray]


def make_ratio_rule(
    name: str, numerator: Measure, denominator: Measure, min_pct: int, max_pct: int
) -> Rule:
    """Build a rule that rejects ratios outside ``min_pct`` to ``max_pct`` percent, inclusive."""

    def rejects(denominators: np.ndarray, numerators: np.ndarray) -> np.ndarray:
        return (100 * numerators < min_pct * denominators) | (
            100 * numerators > max_pct * denominators
        )

    return Rule(name, (denominator, numerator), rejects)


TOO_SHORT = Rule("too_short", (measures.n_words,), lambda word_counts: word_counts < 50)
REPEATED_PHRASES = make_ratio_rule(
    "repeated_phrases", measures.n_repeat_words, measures.n_words, 0, 50
)
# Most of the remaining thresholds come from the Gopher corpus (Rae et al., 2021).
DEFAULT_RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    make_ratio_rule(
        "odd_word_length", measures.word_chars, measures.n_words, 300, 1000
    ),
    make_ratio_rule("many_symbols", measures.n_symbols, measures.n_words, 0, 10),
    make_ratio_rule("few_letters", measures.n_letter_words, measures.n_words, 80, 100),
    make_ratio_rule("shouting", measures.n_upper_words, measures.n_words, 0, 50),
    make_ratio_rule(
        "repeated_lines", measures.dup_line_chars, measures.text_chars, 0, 20
    ),
)


@dataclass(frozen=True)
class Estimates:
    """Sample statistics: CPU ``seconds`` per measure and text counts per set of failed rules."""

    seconds: Mapping[Measure, float]
    failures: Mapping[frozenset[str], int]

    def best_order(
        self, rules: Sequence[Rule], free: Sequence[Measure] = ()
    ) -> list[Rule]:
        """Order the rules greedily by rejections per second.

        Each step counts only texts that passed the rules selected so far. Measures that are in
        ``free`` or already computed for an earlier rule add no cost.
        """
        remaining, order, computed, failures = (
            list(rules),
            [],
            set(free),
            dict(self.failures),
        )

        def score_rule(rule: Rule) -> float:
            n_rejected = sum(
                count for names, count in failures.items() if rule.name in names
            )
            cost = sum(self.seconds[measure] for measure in set(rule.needs) - computed)
            # Smooth by 0.5 so that rules with no rejections in the sample are still ranked by cost.
            return (n_rejected + 0.5) / max(cost, 1e-9)

        while remaining:
            best = max(remaining, key=score_rule)
            remaining.remove(best)
            order.append(best)
            computed.update(best.needs)
            failures = {
                names: n for names, n in failures.items() if best.name not in names
            }
        return order


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[Measure] = (),
    sample_size: int = 2000,
) -> DataFrame:
    """Add a ``kept`` flag, the rejecting rule as ``rejected_by``, and the ``report`` measures.

    Each measure in ``report`` is computed for every text and added as a column named after its
    function. Rule order is chosen by profiling about ``sample_size`` texts.

    Null text is treated as empty, which the default rules reject as too short. Long texts are not
    truncated. A ratio exactly at its threshold passes. Only ``text`` is read, so ids may be null or
    duplicated. Empty input produces an empty result.
    """
    order = profile_rules(docs, rules, sample_size).best_order(rules, free=report)
    return run_cascade(docs, order, report)


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_size: int
) -> Estimates:
    """Profile every rule on a random sample on the executors, collecting only aggregates."""
    required_measures = list(
        dict.fromkeys(measure for rule in rules for measure in rule.needs)
    )
    timing_cols = [f"seconds_{index}" for index in range(len(required_measures))]

    def profile_batch(text: pa.Array) -> dict:
        texts, values, columns = Texts(text), {}, {}
        for measure, col_name in zip(required_measures, timing_cols):
            start_time = time.thread_time()
            values[measure] = measure(texts)
            columns[col_name] = np.full(
                len(text), (time.thread_time() - start_time) / len(text)
            )
        reject_masks = {
            rule.name: rule.rejects(*map(values.get, rule.needs)) for rule in rules
        }
        failed = [
            [name for name in reject_masks if reject_masks[name][row]]
            for row in range(len(text))
        ]
        return {**columns, "failed": failed}

    sample = docs.select("text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    schema = ", ".join(
        ["failed array<string>", *(f"{col_name} double" for col_name in timing_cols)]
    )
    outcomes = (
        with_arrow_columns(
            sample, profile_batch, schema, sanitize_text(), slice_bytes=_SLICE_BYTES
        )
        .groupBy("failed")
        .agg(
            F.count("*").alias("texts"),
            *(F.sum(col_name).alias(col_name) for col_name in timing_cols),
        )
        .collect()
    )
    seconds = [
        sum(outcome[col_name] for outcome in outcomes) for col_name in timing_cols
    ]
    failures = {frozenset(outcome.failed): outcome.texts for outcome in outcomes}
    return Estimates(dict(zip(required_measures, seconds)), failures)


def run_cascade(
    docs: DataFrame, order: Sequence[Rule], report: Sequence[Measure] = ()
) -> DataFrame:
    """Like ``apply_quality_rules``, but with a fixed order, so ``rejected_by`` is deterministic."""
    report_fields = (f"{measure.__name__} long" for measure in report)
    schema = ", ".join([*report_fields, "kept boolean", "rejected_by string"])
    cascade = partial(_cascade, order, report)
    return with_arrow_columns(
        docs, cascade, schema, sanitize_text(), slice_bytes=_SLICE_BYTES
    )


def _cascade(order: Sequence[Rule], report: Sequence[Measure], text: pa.Array) -> dict:
    texts, active_indices = Texts(text), np.arange(len(text))
    values = {measure: measure(texts) for measure in report}
    columns = {measure.__name__: values[measure] for measure in report}
    rejected_by = np.full(len(text), None)
    for rule in order:
        if not len(active_indices):
            break
        values.update(
            {measure: measure(texts) for measure in rule.needs if measure not in values}
        )
        pass_mask = ~rule.rejects(*map(values.get, rule.needs))
        if not pass_mask.all():
            rejected_by[active_indices[~pass_mask]] = rule.name
            texts, active_indices = texts.filter(pass_mask), active_indices[pass_mask]
            values = {measure: value[pass_mask] for measure, value in values.items()}
    return {**columns, "kept": np.equal(rejected_by, None), "rejected_by": rejected_by}
