"""Row-level expressions to find, sort and replace text spans using built-in Spark functions.

A span is a struct of ``kind``, ``start``, ``end`` and ``score``. Offsets are zero-based code point
positions, and the end is exclusive. String indexing in Spark takes linear time, so this module
avoids indexing into the full text once per match: a text may be long and have many matches.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 48

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class Rule:
    """Matching and scoring rule for one kind of span.

    Attributes:
        pattern: a Java regex whose leftmost non-overlapping matches are the candidates.
        score: returns a candidate's score, or null to reject it. Receives a struct of the matched
            ``value`` and the context ``before`` and ``after`` it, bounded by adjacent candidates.
        clue: a cheaper prefilter pattern that every match contains. Text without it is skipped.
        supplementary: whether to drop a span that is contained in an earlier one.
    """

    kind: str
    pattern: str
    score: Callable[[Column], Column]
    clue: str = ""
    supplementary: bool = False


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding re-evaluation in Spark lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def find_spans(text: Column, rules: Sequence[Rule]) -> Column:
    """Return the spans in non-null text, sorted by start offset and then by rule order."""

    def match_rules(bound_text: Column, prefilter: str) -> Column:
        ranked_rules = [
            (rank, rule) for rank, rule in enumerate(rules) if rule.clue == prefilter
        ]
        matches = F.concat(
            *(_match_rule(bound_text, rule, rank) for rank, rule in ranked_rules)
        )
        return (
            F.when(bound_text.rlike(prefilter), matches).otherwise(F.array())
            if prefilter
            else matches
        )

    def drop_contained(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, i: ~span.supplementary | (span.end > max_ends[i])
        )

    prefilters = dict.fromkeys(rule.clue for rule in rules)
    sorted_spans = F.sort_array(
        let(
            text,
            lambda bound_text: F.concat(
                *(match_rules(bound_text, p) for p in prefilters)
            ),
        )
    )
    return F.transform(
        _with_running_max_end(sorted_spans, drop_contained, F.array()),
        lambda span: _struct(
            kind=span.kind, start=span.start, end=span.end, score=span.score
        ),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace sorted spans with ``replacement(span)``, removing all text covered by any span."""

    def rebuild_text(spans: Column, max_ends: Column, encoded: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substring(encoded, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")

        def replace_span(span: Column, i: Column) -> Column:
            replaced = F.concat(slice_text(max_ends[i], span.start), replacement(span))
            return F.when(span.end > max_ends[i], replaced)

        suffix = slice_text(
            F.element_at(max_ends, -1), (F.octet_length(encoded) / 4).cast("int")
        )
        return F.concat(F.array_join(F.transform(spans, replace_span), ""), suffix)

    # UTF-32 uses four bytes per code point, so slicing needs no scan from the start of the text.
    utf32_text = F.encode(text, "UTF-32")
    return _with_running_max_end(
        spans,
        lambda spans, max_ends: let(
            utf32_text, lambda encoded: rebuild_text(spans, max_ends, encoded)
        ),
        text,
    )


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans whose kind is in ``kinds``."""
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def _match_rule(text: Column, rule: Rule, rank: int) -> Column:
    """Return one rule's spans, computing offsets as cumulative sums of match and gap lengths."""

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(value: Column, i: Column) -> Column:
            width = F.lit(CONTEXT_CHARS)
            before = F.right(gaps[i], width)
            after = F.left(gaps[i + 1], width)
            score = let(_struct(value=value, before=before, after=after), rule.score)
            return _struct(
                start=ends[i + 1] - F.length(value),
                rank=F.lit(rank),
                end=ends[i + 1],
                kind=F.lit(rule.kind),
                supplementary=F.lit(rule.supplementary),
                score=score.cast("double"),
            )

        return F.filter(
            F.transform(matches, build_span),
            lambda candidate: candidate.score.isNotNull(),
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        offset_deltas = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(
            _prefix_scan(offset_deltas, operator.add),
            lambda ends: build_spans(matches, gaps, ends),
        )

    def locate_if_nonempty(matches: Column) -> Column:
        spans = let(
            F.split(text, rule.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), locate_if_nonempty)


def _with_running_max_end(
    spans: Column, body: Callable[[Column, Column], Column], default: Column
) -> Column:
    """Apply ``body`` to the spans and their running maximum end offsets, prefixed with 0."""

    def apply_if_nonempty(bound_spans: Column) -> Column:
        max_ends = _prefix_scan(
            F.transform(bound_spans, lambda span: span.end), F.greatest
        )
        return F.when(
            F.size(bound_spans) > 0, let(max_ends, lambda ends: body(bound_spans, ends))
        ).otherwise(default)

    return let(spans, apply_if_nonempty)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute a Hillis-Steele prefix scan of an array, with a leading zero."""

    def scan_step(acc: Column, level: Column) -> Column:
        def combine_with_lagged(value: Column, i: Column) -> Column:
            lagged = F.get(acc, i - F.pow(2, level).cast("int"))
            return combine(value, F.coalesce(lagged, F.lit(0)))

        return F.transform(acc, combine_with_lagged)

    def scan(values: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(values)).cast("int"))
        return F.aggregate(levels, values, scan_step)

    return let(F.array_prepend(numbers, F.lit(0)), scan)


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
