"""Record linkage jobs that suggest matches where the source keys provide none."""

from tantiem.matching.feed_works import suggest_feed_work_matches
from tantiem.matching.members import match_holders_to_members
from tantiem.matching.titles import similar_catalogue_titles

__all__ = [
    "match_holders_to_members",
    "similar_catalogue_titles",
    "suggest_feed_work_matches",
]
