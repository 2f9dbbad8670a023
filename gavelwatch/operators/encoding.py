"""Dictionary encoding of categorical strings as dense integer codes.

A dictionary is a table ``(column_name, value, code)``. Auction cardinality grows with the bid log,
so the dictionary is built and joined as a distributed table rather than collected, as in ``StringIndexer``.
Spark compares strings as UTF-8 bytes, which matches code point order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gavelwatch.config import CATEGORIES, UNSEEN_CODE
from gavelwatch.functions.bids import filled
from gavelwatch.functions.sql import to_columns, unpivot
from gavelwatch.operators.labels import attach_labels, get_labelled_bidders
from gavelwatch.operators.ordering import add_row_numbers, add_running_totals
from gavelwatch.operators.skew import (
    TABLE_BYTES_EXPR,
    SkewReference,
    SharedSample,
    lookup_join,
)
from gavelwatch.sources.scratch import materialize


def fill_missing(bids: DataFrame, columns: Sequence[str] = CATEGORIES) -> DataFrame:
    """Replace nulls in the given string columns with their placeholder values."""
    return bids.selectExpr(
        *(
            f"{filled(name)} AS {name}" if name in columns else name
            for name in bids.columns
        )
    )


def unpivot_categories(
    bids: DataFrame, *passthrough_columns: str, columns: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return one ``(column_name, value)`` row per bid and categorical column, with nulls filled."""
    return bids.selectExpr(
        unpivot({name: filled(name) for name in columns}), *passthrough_columns
    )


def fit_dictionary(bids: DataFrame) -> DataFrame:
    """Assign zero-based codes to each categorical column's distinct values, in code point order."""
    return _assign_codes(unpivot_categories(bids).distinct())


def build_new_dictionary_entries(dictionary: DataFrame, bids: DataFrame) -> DataFrame:
    """Build entries for values in ``bids`` that are not in the dictionary, starting at each column's next code."""
    cardinalities = dict(dictionary.groupBy("column_name").count().collect())
    offset_cases = " ".join(
        f"WHEN '{name}' THEN {cardinalities.get(name, 0)}" for name in CATEGORIES
    )
    unseen = (
        unpivot_categories(bids)
        .distinct()
        .join(dictionary, ["column_name", "value"], "left_anti")
    )
    return _assign_codes(unseen).selectExpr(
        "column_name", "value", f"code + CASE column_name {offset_cases} END AS code"
    )


def dictionaries_equal(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two dictionaries contain exactly the same entries."""
    combined = left.selectExpr("*", "1 AS side").unionByName(
        right.selectExpr("*", "-1 AS side")
    )
    return (
        combined.groupBy(*left.columns)
        .agg(*to_columns("sum(side) AS surplus"))
        .filter("surplus != 0")
        .isEmpty()
    )


def measure_category_bytes(dictionary: DataFrame) -> dict[str, int]:
    """Return the size in bytes of each categorical column's dictionary entries."""
    return dict(
        dictionary.groupBy("column_name").agg(*to_columns(TABLE_BYTES_EXPR)).collect()
    )


def encode(
    bids: DataFrame,
    dictionary: DataFrame,
    *,
    like: SkewReference | None = None,
    sizes: dict[str, int] | None = None,
) -> DataFrame:
    """Replace categorical values with their codes, using UNSEEN_CODE for values not in the dictionary.

    The dictionary is read once per column, so pass a materialized one. Each column uses a broadcast or
    shuffle join depending on the size of its entries, which is measured unless ``sizes`` is given. ``like``
    optionally gives the bid log that ``bids`` was selected from, for skew detection.
    """
    sizes = measure_category_bytes(dictionary) if sizes is None else sizes
    encoded = fill_missing(bids)
    skew_reference = (
        SharedSample.of(encoded.select(*CATEGORIES))
        if like is None
        else like.transform(fill_missing)
    )
    # Join small dictionaries first, so a shuffle for a large one moves their integer codes instead of strings.
    for name in sorted(CATEGORIES, key=lambda category: sizes.get(category, 0)):
        codes = dictionary.filter(f"column_name = '{name}'").selectExpr(
            f"value AS {name}", f"code AS {name}_code"
        )
        encoded = lookup_join(
            encoded,
            codes,
            [name],
            dimension_bytes=sizes.get(name, 0),
            like=skew_reference,
        )
    return encoded.selectExpr(
        *(
            f"nvl({name}_code, {UNSEEN_CODE}) AS {name}" if name in CATEGORIES else name
            for name in bids.columns
        )
    )


def fit_labelled_and_full_dictionaries(
    bids: DataFrame, labels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Fit materialized dictionaries for labelled bidders' bids and for all bids, in one pass over the bid log."""
    values = (
        unpivot_categories(attach_labels(bids, labels), "outcome")
        .groupBy("column_name", "value")
        .agg(*to_columns("int(count(outcome) > 0) AS trained"))
    )
    codes = materialize(_assign_labelled_and_full_codes(values))
    training_dictionary = codes.filter("trained = 1").selectExpr(
        "column_name", "value", "training_code AS code"
    )
    return training_dictionary, codes.selectExpr(
        "column_name", "value", "scoring_code AS code"
    )


def find_code_drift(bids: DataFrame, labels: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the values whose code differs between the labelled-only dictionary and the full dictionary."""
    bidder_flags = (
        get_labelled_bidders(labels)
        .selectExpr("bidder_id", "1 AS is_labelled", "0 AS on_roster")
        .unionByName(
            roster.selectExpr("bidder_id", "0 AS is_labelled", "1 AS on_roster")
        )
        .groupBy("bidder_id")
        .agg(
            *to_columns(
                "max(is_labelled) AS is_labelled", "max(on_roster) AS on_roster"
            )
        )
    )
    values = (
        unpivot_categories(
            lookup_join(bids, bidder_flags, ["bidder_id"]), "is_labelled", "on_roster"
        )
        .groupBy("column_name", "value")
        .agg(
            *to_columns(
                "nvl(max(is_labelled), 0) AS trained",
                "count_if(on_roster = 1) AS roster_bids",
            )
        )
    )
    return (
        _assign_labelled_and_full_codes(values)
        .filter("training_code IS DISTINCT FROM scoring_code")
        .selectExpr(
            "column_name", "value", "training_code", "scoring_code", "roster_bids"
        )
    )


def _assign_labelled_and_full_codes(values: DataFrame) -> DataFrame:
    """Assign both codes as running counts over the same sort order: one of ``trained`` values, one of all values."""
    flagged = materialize(values).selectExpr("*", "1 AS seen")
    return add_running_totals(
        flagged, ["column_name"], ["value"], ["trained", "seen"]
    ).selectExpr(
        *values.columns,
        "if(trained = 1, trained_so_far - 1, NULL) AS training_code",
        "seen_so_far - 1 AS scoring_code",
    )


def _assign_codes(values: DataFrame) -> DataFrame:
    numbered = add_row_numbers(materialize(values), ["column_name"], ["value"], "place")
    return numbered.selectExpr("column_name", "value", "place - 1 AS code")
