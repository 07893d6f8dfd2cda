"""Column expressions and the feed's fixed vocabulary."""

from rollcall.functions import vocabulary
from rollcall.functions.columns import (
    blank_to_null,
    choice_label,
    choice_score,
    entity_link,
    full_name,
    interval_end,
    is_closed,
    is_consensus,
    lower_contains,
    question_label,
    stable_id,
    strict_date,
    vote_outcome,
    vote_subject,
    whole_number,
)

__all__ = [
    "vocabulary",
    "blank_to_null",
    "choice_label",
    "choice_score",
    "entity_link",
    "full_name",
    "interval_end",
    "is_closed",
    "is_consensus",
    "lower_contains",
    "question_label",
    "stable_id",
    "strict_date",
    "vote_outcome",
    "vote_subject",
    "whole_number",
]
