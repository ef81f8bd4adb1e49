"""Metric definitions (counts, rates and means) shared by all reports and marts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from dwellmark.vocabulary import VIEWER_EVENT_TYPES, EventTaxonomy

RATE_PLACES = 4
MEAN_PLACES = 2


def is_event_type(*event_types: str) -> Column:
    """Check whether event_type is one of the given types. Matching is case- and whitespace-sensitive."""
    return col("event_type").isin(*event_types)


def count_events(*event_types: str) -> Column:
    """Return an aggregate that counts events of the given types."""
    return count_if(is_event_type(*event_types))


def viewer_id() -> Column:
    """Return user_id for events in ``VIEWER_EVENT_TYPES``, and null otherwise."""
    return when(is_event_type(*VIEWER_EVENT_TYPES), col("user_id"))


def ratio(
    numerator: Column | str, denominator: Column | str, scale: int = RATE_PLACES
) -> Column:
    """Divide two integers using decimal arithmetic, rounding half away from zero. Division by zero returns null.

    Doubles would round ties such as 57/800 incorrectly, and wider decimal types lose too much scale in division.
    """
    numerator = col(numerator) if isinstance(numerator, str) else numerator
    return F.round(
        try_divide(numerator.cast("decimal(19,0)"), denominator), scale
    ).cast("double")


def reported_dwell(event_type: str | None = None) -> Column:
    """Return dwell_seconds for events of ``event_type`` (default: any), else null. Zero is treated as unreported."""
    is_reported = col("dwell_seconds") != 0
    return when(
        is_reported & is_event_type(event_type) if event_type else is_reported,
        col("dwell_seconds"),
    )


def dwell_sums(event_type: str | None = None) -> list[Column]:
    """Return the ``dwell_total`` and ``dwell_count`` aggregates, which are additive, unlike a mean."""
    dwell = reported_dwell(event_type)
    return [F.sum(dwell).alias("dwell_total"), count(dwell).alias("dwell_count")]


def mean_dwell() -> Column:
    """Compute mean dwell time in seconds from the ``dwell_sums`` columns. Returns null if none was reported."""
    return ratio("dwell_total", "dwell_count", MEAN_PLACES)


def score(taxonomy: EventTaxonomy) -> Column:
    """Return an aggregate that sums event weights. The sum is exact for weights that are multiples of 0.5."""
    weights = [
        when(is_event_type(event_type), float(weight))
        for event_type, weight in taxonomy.weights.items()
    ]
    return F.sum(coalesce(*weights, lit(0.0)))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]
