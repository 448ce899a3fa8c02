"""Credential detection with regex patterns and character-level Markov models, using only SQL expressions.

One Markov chain models random strings and another models ordinary identifiers. A long token is flagged
if it is much more likely under the first, which catches keys with no known prefix or sensitive variable name.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stormlake.functions import named_columns
from stormlake.llm.columns import with_sql_columns, bind_variables

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
MODEL_KIND = "random"
MIN_TOKEN_LENGTH = 16

_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
_NUM_STATES = len(ALPHABET) + 1


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule for one kind of secret. Capture ``group`` must end the match and meet ``min_length``."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


# Matches assignments to sensitive variable names, access key IDs, and long hexadecimal strings.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["\x27]?\x20*[:=]\x20*["\x27]?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios (random vs. ordinary) for each transition from a state to the next character.

    A token is classified as random if its score exceeds ``threshold``.
    """

    log_ratios: list[float]
    threshold: float = 0.0

    def score(self, token: str) -> str:
        """Build SQL for the log-likelihood ratio of a token, in nats per character."""
        lookup_sql = f"from_json('{json.dumps(self.log_ratios)}', 'array<double>')"
        total_sql = f"aggregate({_transition_indices_sql(token)}, 0D, (total, step) -> total + {lookup_sql}[step])"
        return f"{total_sql} / length({token})"


def train_secret_model(
    samples: DataFrame, smoothing: float = 0.5, false_positive_rate: float = 1e-3
) -> SecretModel:
    """Fit both first-order Markov chains on ``sample, is_random`` rows, skipping rows with a null in either.

    Characters outside ``ALPHABET`` reset the chain. At most two counts per character pair are collected to
    the driver. If either label is missing, the model scores every token 0 and flags nothing.

    A fifth of the ordinary samples that are long enough to be scanned form a holdout set. The threshold is
    the ``1 - false_positive_rate`` quantile of the holdout scores, with a minimum of 0.
    """
    is_holdout = f"NOT is_random AND length(sample) >= {MIN_TOKEN_LENGTH} AND pmod(hash(sample), 5) = 0"
    rows = (
        samples.filter(f"is_random IS NOT NULL AND sample != '' AND NOT ({is_holdout})")
        .selectExpr(
            "is_random", f"explode({_transition_indices_sql('sample')}) AS step"
        )
        .groupBy("is_random", "step")
        .agg(*named_columns(n="count(*)"))
        .collect()
    )
    if len({row.is_random for row in rows}) < 2:
        return SecretModel([0.0] * _NUM_STATES**2)
    counts = {label: [smoothing] * _NUM_STATES**2 for label in (True, False)}
    for is_random, transition, n in rows:
        counts[is_random][transition] += n
    random_log_probs = _log_probabilities(counts[True])
    ordinary_log_probs = _log_probabilities(counts[False])
    model = SecretModel(
        [
            round(log_p - log_q, 4)
            for log_p, log_q in zip(random_log_probs, ordinary_log_probs)
        ]
    )
    scores = (
        samples.filter(is_holdout)
        .distinct()
        .selectExpr(f"round({model.score('sample')}, 2) AS score")
    )
    (threshold,) = scores.selectExpr(
        f"greatest(percentile(score, {1 - false_positive_rate}D), 0D)"
    ).first()
    return SecretModel(model.log_ratios, threshold)


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    patterns: tuple[SecretPattern, ...] = SECRET_PATTERNS,
    min_token_length: int = MIN_TOKEN_LENGTH,
) -> DataFrame:
    """Add a ``secrets`` column: an array of ``start, kind, end, score, value_start`` structs.

    Offsets are in code points and ``end`` is exclusive. A span covers the full match, so an assignment's
    span includes the variable name. Only the secret value, from ``value_start`` to ``end``, is scored.

    Each pattern yields its leftmost non-overlapping matches. The ``random`` kind marks each maximal run of
    ``ALPHABET`` characters that is at least ``min_token_length`` long and scores above the model's threshold.
    Spans of different kinds may overlap. The array is sorted by start, then by pattern order with ``random``
    last, and is empty for null text. Long texts and tokens are not truncated. No shuffle is required.
    """
    token_pattern = SecretPattern(
        MODEL_KIND, f"(?<!{_TOKEN_CHAR}){_TOKEN_CHAR}{{{min_token_length},}}"
    )
    spans_sql = ", ".join(
        _match_spans_sql(pattern, order)
        for order, pattern in enumerate((*patterns, token_pattern))
    )
    fields_sql = f"""'start', hit.start, 'kind', hit.kind, 'end', hit.end,
        'score', {model.score('hit.value')}, 'value_start', hit.end - length(hit.value)"""
    bindings = {
        "whole": "coalesce(text, '')",
        "scored": f"transform(sort_array(concat({spans_sql})), hit -> named_struct({fields_sql}))",
    }
    secrets_sql = f"filter(scored, hit -> hit.kind != '{MODEL_KIND}' OR hit.score > {model.threshold}D)"
    return with_sql_columns(docs, bindings, secrets=secrets_sql)


def _match_spans_sql(pattern: SecretPattern, order: int) -> str:
    """Build SQL for the match spans in ``whole``. End offsets are prefix sums of gap and match lengths."""
    regex = f"r'{pattern.regex}'"
    span_sql = f"""named_struct(
        'start', ends[n] - length(matches[n]), 'order', {order},
        'kind', '{pattern.kind}', 'end', ends[n], 'value', value)"""
    spans_sql = bind_variables(
        f"filter(transform(groups, (value, n) -> {span_sql}), hit -> length(hit.value) >= {pattern.min_length})",
        groups=(
            f"regexp_extract_all(whole, {regex}, {pattern.group})"
            if pattern.group
            else "matches"
        ),
        gaps=f"split(whole, {regex})",
        ends=_prefix_sums_sql(
            "transform(matches, (value, n) -> length(gaps[n]) + length(value))"
        ),
    )
    return bind_variables(
        f"if(size(matches) = 0, array(), {spans_sql})",
        matches=f"regexp_extract_all(whole, {regex}, 0)",
    )


def _prefix_sums_sql(values: str) -> str:
    """Build SQL for prefix sums by stride doubling, since appending would copy the array for each element."""
    scan_step_sql = "transform(sums, (own, n) -> own + coalesce(get(sums, n - shiftleft(1, bit)), 0))"
    return bind_variables(
        f"aggregate(sequence(0, int(log2(size(parts)))), parts, (sums, bit) -> {scan_step_sql})",
        parts=values,
    )


def _transition_indices_sql(token: str) -> str:
    """Build SQL for the transition table index of each (previous, current) character pair in a token."""
    return bind_variables(
        f"transform(states, (state, n) -> coalesce(get(states, n - 1), 0) * {_NUM_STATES} + state)",
        states=f"transform(split({token}, ''), char -> instr('{ALPHABET}', char))",
    )


def _log_probabilities(counts: list[float]) -> list[float]:
    totals = [
        sum(counts[state * _NUM_STATES : (state + 1) * _NUM_STATES])
        for state in range(_NUM_STATES)
    ]
    return [
        math.log(count / totals[transition // _NUM_STATES])
        for transition, count in enumerate(counts)
    ]
