"""Event types and their roles in metric calculations."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class EventTaxonomy:
    """The event types used by one product surface.

    Attributes:
        exposure: the event type logged when content is shown to a user; the click-through rate denominator.
        dwell: the event type that reports dwell time.
        weights: the weight of each event type in the content popularity score.
    """

    exposure: str
    dwell: str
    weights: Mapping[str, float]


FUNNEL = EventTaxonomy(
    exposure="impression",
    dwell="view_end",
    weights={"click": 1, "like": 2, "comment": 3, "share": 4, "bookmark": 1.5},
)
FEED = EventTaxonomy(
    exposure="view",
    dwell="view",
    weights={"view": 1, "click": 2, "like": 3, "share": 4},
)

# A user with any of these events counts as a viewer of the content.
VIEWER_EVENT_TYPES = ("click", "view_start", "view_end")
ENGAGEMENT_EVENT_TYPES = ("like", "comment", "share", "bookmark")

# Event types present in every star-schema warehouse, as (code, group, description).
STANDARD_EVENT_TYPES = (
    ("impression", "exposure", "A content was shown"),
    ("click", "exposure", "A shown content was opened"),
    ("view_start", "consumption", "The user began to read or watch"),
    ("view_end", "consumption", "The user stopped reading or watching"),
    ("like", "engagement", "A like was given"),
    ("comment", "engagement", "A comment was posted"),
    ("share", "engagement", "A content was passed on"),
    ("bookmark", "engagement", "A content was saved for later"),
)

# Placeholder used when the client sends no session id. It does not identify a real session.
UNKNOWN_SESSION = "unknown_session"
UNKNOWN = "unknown"
