"""Licence detection using the Dice coefficient of word bigrams, with native Spark expressions and no shuffle.

Each text is lower-cased and tokenized into words. A licence is usually a small part of the text, so every *window* of
consecutive words is compared with the templates, ignoring line and sentence boundaries. Shared bigrams are counted as
a multiset intersection. A window *matches* a template if it meets the threshold, contains the template's required
phrases (``marks``), and is a local maximum: adding or removing a word at either end would not raise its score. Any
window that meets the threshold can be extended or trimmed to such a local maximum.

For sizes a and b, the Dice coefficient is at most 2 min(a, b) / (a + b). This bounds the window length and the minimum
overlap, which prunes most templates for a text, and most windows for a template, without false negatives.
"""

import math
import re
from collections import Counter
from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavelwatch.llm.expressions import large_literal, let
from gavelwatch.llm.frames import sanitize_text
from gavelwatch.llm.licence_templates import STANDARD_TEMPLATES, LicenceTemplate

# A word is a sequence of letters and digits. The first pattern uses Spark's regex syntax, the second Python's.
_WORD = r"[\p{L}\p{N}]+"
_TEMPLATE_WORD = r"[^\W_]+"

# The first spelling is normalized to the second.
_SPELLINGS = ("licence", "license")

# The SPDX tag, and a pattern for an operand followed by an operator. Each operator is replaced with the tag.
_SPDX_TAG = "spdx-license-identifier:"
_SPDX_OPERAND_PATTERN = (
    rf"((?:{_SPDX_TAG}|\G(?!\A))[ \t(]*[\w.+-]+(?: with [\w.-]+)?[ \t)]+)(?:or|and)\b"
)

# Templates at least this similar, directly or transitively, form a family and compete for the same passage.
_FAMILY_DICE_THRESHOLD = 0.5

# Adjacent matches can share a word that fits both, so up to this many bigrams at either end may overlap.
_MAX_MARGIN = 2

_CATALOGUE_SCHEMA = """ARRAY<STRUCT<
    licence STRING, precedence INT, counts MAP<STRING, INT>, marks ARRAY<STRING>, size INT, least_shared INT,
    longest INT, family_start BIGINT, family_longest INT>>"""

# Field order defines the ranking: the greatest struct gives the text's primary licence.
_MATCH_SCHEMA = "STRUCT<shared INT, dice DOUBLE, precedence INT, licence STRING>"
_SCHEDULE_SCHEMA = (
    f"STRUCT<last BIGINT, surplus BIGINT, best {_MATCH_SCHEMA}, licences ARRAY<STRING>>"
)

_SENTINEL_POSITION = 2**31 - 1


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = STANDARD_TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Detect licences and return ``(doc_id, licence, dice, licences)`` for every row.

    Similar templates, such as the BSD licences, form a family. Within a family, the scan selects the set of matches
    with the most shared bigrams in excess of what ``threshold`` requires, allowing overlaps of only a few boundary
    words. Families are independent, so a notice and a licence text that contains it do not suppress each other.

    ``licences`` lists all selected licences, sorted by name. ``licence`` is the one with the most shared bigrams, with
    ties broken by higher ``dice``, then longer template, then name. A text with no match, including a null or empty
    one, gets a null ``licence`` and ``dice`` and an empty ``licences``. Texts are never truncated, and run time is
    linear in their length. Null ids and duplicate rows pass through, other columns are ignored, and empty input gives
    empty output.
    """
    entries = _build_catalogue(templates, threshold)
    catalogue = large_literal(entries, _CATALOGUE_SCHEMA)
    # The IN list is parsed as a single expression, which the optimizer converts to a hash set.
    in_list_sql = ", ".join(
        f"'{bigram}'"
        for bigram in sorted({""}.union(*(entry["counts"] for entry in entries)))
    )
    bigram_sql = "concat(word, ' ', get(words, place + 1))"
    known_bigram_sql = f"if({bigram_sql} IN ({in_list_sql}), named_struct('bigram', {bigram_sql}, 'place', place), NULL)"
    known_bigrams = F.col("known")

    def match_template(template: Column) -> Column:
        return let(
            _find_bigram_hits(known_bigrams, template),
            lambda hits: _find_matches(hits, template, threshold),
        )

    def filter_candidates(distinct_bigrams: Column) -> Column:
        return F.filter(
            catalogue, lambda template: _may_match(distinct_bigrams, template)
        )

    schedule = _select_best_schedule(
        F.flatten(
            F.transform(
                let(F.array_distinct(known_bigrams.bigram), filter_candidates),
                match_template,
            )
        )
    )
    return (
        docs.select(
            "doc_id", F.explode(F.array(_extract_words(sanitize_text()))).alias("words")
        )
        .selectExpr(
            "doc_id",
            f"explode(array(array_compact(transform(words, (word, place) -> {known_bigram_sql})))) AS known",
        )
        .select("doc_id", F.explode(F.array(schedule)).alias("plan"))
        .selectExpr(
            "doc_id",
            "plan.best.licence",
            "plan.best.dice",
            "sort_array(plan.licences) AS licences",
        )
    )


def _build_catalogue(
    templates: Sequence[LicenceTemplate], threshold: float
) -> list[dict]:
    """Build an entry for each template with at least one bigram, longest first.

    Each template family gets a disjoint position range, so matches from different families never overlap.
    """
    entries = [
        (Counter(_extract_bigrams(template.text)), template) for template in templates
    ]
    entries = sorted(
        (entry for entry in entries if entry[0]),
        key=lambda entry: (-entry[0].total(), entry[1].licence),
    )
    sizes, families = [counts.total() for counts, _ in entries], list(
        range(len(entries))
    )
    for i, j in combinations(range(len(entries)), 2):
        min_shared, pair = _FAMILY_DICE_THRESHOLD * (sizes[i] + sizes[j]) / 2, {
            families[i],
            families[j],
        }
        if (
            len(pair) > 1
            and sizes[j] >= min_shared
            and (entries[j][0] & entries[i][0]).total() >= min_shared
        ):
            families = [min(pair) if family in pair else family for family in families]
    max_window_sizes = [
        math.floor(size * (2 - threshold) / threshold + 1e-9) for size in sizes
    ]
    return [
        {
            "licence": template.licence,
            "precedence": -index,
            "counts": counts,
            "marks": sorted(
                {
                    bigram
                    for phrase in template.marks
                    for bigram in _extract_bigrams(phrase)
                }
                & counts.keys()
            ),
            "size": sizes[index],
            "least_shared": math.ceil(
                sizes[index] * threshold / (2 - threshold) - 1e-9
            ),
            "longest": max_window_sizes[index],
            "family_start": families[index] * 2**32,
            "family_longest": max_window_sizes[families[index]],
        }
        for index, (counts, template) in enumerate(entries)
    ]


def _extract_bigrams(text: str) -> list[str]:
    return list(
        map(
            " ".join,
            pairwise(re.findall(_TEMPLATE_WORD, text.lower().replace(*_SPELLINGS))),
        )
    )


def _extract_words(text: Column) -> Column:
    def expand_spdx_expressions(normalized: Column) -> Column:
        expanded = F.regexp_replace(normalized, _SPDX_OPERAND_PATTERN, f"$1{_SPDX_TAG}")
        return F.when(normalized.contains(_SPDX_TAG), expanded).otherwise(normalized)

    return F.regexp_extract_all(
        let(F.replace(F.lower(text), *map(F.lit, _SPELLINGS)), expand_spdx_expressions),
        F.lit(_WORD),
        0,
    )


def _may_match(distinct_bigrams: Column, template: Column) -> Column:
    """Check whether a text has all of the template's required bigrams and enough of its others to possibly match."""
    min_distinct = template.least_shared - (template.size - F.size(template.counts))
    return (
        (F.size(distinct_bigrams) >= min_distinct)
        & F.forall(
            template.marks, lambda bigram: F.array_contains(distinct_bigrams, bigram)
        )
        & (
            F.size(F.array_intersect(distinct_bigrams, F.map_keys(template.counts)))
            >= min_distinct
        )
    )


def _find_bigram_hits(known_bigrams: Column, template: Column) -> Column:
    """Return the occurrences of the template's bigrams in the text, sorted by position.

    For a bigram that appears k times in the template, ``back`` and ``ahead`` are the positions of its k-th previous
    and k-th next occurrences in the text. A hit therefore adds to a window's shared count if the window starts after
    ``back`` or, when counting from the other end, if it ends before ``ahead``.
    """

    def with_template_count(occurrence: Column) -> Column:
        return occurrence.withField(
            "quota", F.try_element_at(template.counts, occurrence.bigram)
        )

    def link_hits(sorted_hits: Column) -> Column:
        def link_hit(hit: Column, index: Column) -> Column:
            def get_position(other: Column, default: int) -> Column:
                return F.when(other.bigram == hit.bigram, other.place).otherwise(
                    default
                )

            lag_hit = F.get(sorted_hits, index - hit.quota)
            lead_hit = F.get(sorted_hits, index + hit.quota)
            return _named_struct(
                place=hit.place,
                bigram=hit.bigram,
                back=get_position(lag_hit, -1),
                ahead=get_position(lead_hit, _SENTINEL_POSITION),
            )

        return F.sort_array(F.transform(sorted_hits, link_hit))

    return let(
        F.sort_array(
            F.filter(
                F.transform(known_bigrams, with_template_count),
                lambda hit: hit.quota > 0,
            )
        ),
        link_hits,
    )


def _find_matches(hits: Column, template: Column, threshold: float) -> Column:
    """Return the windows that match the template.

    A match is locally maximal: its first and last bigrams add to the shared count, and the two just outside would not.
    """

    def compute_dice(shared: Column, size: Column) -> Column:
        return 2 * shared / (size + template.size)

    def find_matches_from(first_hit: Column, index: Column) -> Column:
        prev_hit = F.get(hits, index - 1)
        end_limit = F.least(first_hit.ahead, first_hit.place + template.longest)
        earliest_end = F.when(
            prev_hit.place == first_hit.place - 1, prev_hit.ahead
        ).otherwise(0)

        def match_windows(candidate_hits: Column) -> Column:
            def is_valid_end(count: Column) -> Column:
                last_hit = candidate_hits[count - 1]
                next_hit = F.get(hits, index + count)
                can_extend = (
                    (next_hit.place == last_hit.place + 1)
                    & (next_hit.back < first_hit.place)
                ).eqNullSafe(True)
                is_dense = (
                    compute_dice(count, last_hit.place - first_hit.place + 1)
                    >= threshold
                )
                return (
                    ~can_extend
                    & last_hit.place.between(earliest_end, end_limit - 1)
                    & (last_hit.back < first_hit.place)
                    & is_dense
                )

            def evaluate_window(window: Column) -> Column:
                size = F.element_at(window, -1).place - first_hit.place + 1
                has_required_bigrams = F.forall(
                    template.marks,
                    lambda bigram: F.array_contains(window.bigram, bigram),
                )

                def build_match_if_valid(shared: Column) -> Column:
                    match = _build_match(
                        first_hit.place,
                        size,
                        shared,
                        compute_dice(shared, size),
                        template,
                        threshold,
                    )
                    return F.when(
                        (compute_dice(shared, size) >= threshold)
                        & has_required_bigrams,
                        match,
                    )

                return let(
                    F.size(F.filter(window, lambda hit: hit.back < first_hit.place)),
                    build_match_if_valid,
                )

            hit_counts = F.filter(
                F.sequence(template.least_shared, F.size(candidate_hits)), is_valid_end
            )
            return F.array_compact(
                F.transform(
                    hit_counts,
                    lambda count: let(
                        F.slice(candidate_hits, 1, count), evaluate_window
                    ),
                )
            )

        is_valid_start = (earliest_end < end_limit) & (
            F.get(hits, index + template.least_shared - 1).place < end_limit
        )
        # Look up hits by index: inside a lambda, `slice` would copy the whole array on every call.
        candidate_indices = F.sequence(
            index, F.least(index + template.longest, F.size(hits)) - 1
        )
        return F.when(
            is_valid_start,
            let(F.transform(candidate_indices, lambda i: hits[i]), match_windows),
        )

    return F.flatten(F.array_compact(F.transform(hits, find_matches_from)))


def _build_match(
    position: Column,
    size: Column,
    shared: Column,
    dice: Column,
    template: Column,
    threshold: float,
) -> Column:
    """Build a match struct whose interval excludes the overlap margins.

    Its weight, ``surplus``, is a positive integer in millionths, so ties compare exactly.
    """
    start = template.family_start + position
    margin = F.least(F.floor(size / 10), F.lit(_MAX_MARGIN))
    surplus = 2 * 10**6 * shared.cast("bigint") - round(10**6 * threshold) * (
        size + template.size
    ).cast("bigint")
    return _named_struct(
        last=start + size - 1 - margin,
        turn=-template.precedence,
        first=start + margin,
        surplus=F.greatest(surplus, F.lit(0)) + 1,
        horizon=template.family_longest,
        finding=_named_struct(
            shared=shared,
            dice=dice,
            precedence=template.precedence,
            licence=template.licence,
        ),
    )


def _select_best_schedule(matches: Column) -> Column:
    """Select the best non-overlapping matches by weighted interval scheduling, in order of end position.

    Each schedule is the optimal selection up to its ``last`` position. It stores only its total weight and the output
    fields, and is pruned once no match can start between it and the next schedule. The cost per step therefore depends
    on the templates, not on the length of the text.
    """

    def update_schedules(schedules: Column, match: Column) -> Column:
        def extend_schedule(base: Column) -> Column:
            extended = _named_struct(
                last=match.last,
                surplus=base.surplus + match.surplus,
                best=F.greatest(base.best, match.finding),
                licences=F.array_union(base.licences, F.array(match.finding.licence)),
            )
            active_schedules = F.filter(
                schedules, lambda _, index: ~is_outdated(F.get(schedules, index + 1))
            )
            is_better = (
                base.surplus + match.surplus > F.element_at(schedules, -1).surplus
            )
            return F.when(
                is_better, F.array_append(active_schedules, extended)
            ).otherwise(schedules)

        def is_outdated(successor: Column) -> Column:
            return (successor.last < match.last - match.horizon).eqNullSafe(True)

        return let(
            F.element_at(
                F.filter(schedules, lambda schedule: schedule.last < match.first), -1
            ),
            extend_schedule,
        )

    initial_schedules = F.expr(
        f"CAST(array((-1, 0, NULL, array())) AS ARRAY<{_SCHEDULE_SCHEMA}>)"
    )
    return F.element_at(
        F.aggregate(F.sort_array(matches), initial_schedules, update_schedules), -1
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
