"""Fixed values of the parliament's feed and of its report pages.

Values stay in Lithuanian because the rules match on them exactly.
"""

# Ballot choices as the feed records them: for, against, abstained.
CHOICE_FOR = "Už"
CHOICE_AGAINST = "Prieš"
CHOICE_ABSTAINED = "Susilaikė"
# Label given to a ballot without a recorded choice ("did not vote").
CHOICE_NOT_VOTED = "Nebalsavo"

# Score of each choice on the history page; anything else scores OTHER_SCORE.
CHOICE_SCORES = {CHOICE_FOR: 1, CHOICE_ABSTAINED: 0, CHOICE_AGAINST: -1}
OTHER_SCORE = -2

# Outcome words searched in a vote's description (case-sensitive, in this order),
# and the label for anything else: rejected, approved, other.
OUTCOME_REJECTED = "Nepritarta"
OUTCOME_APPROVED = "Pritarta"
OUTCOME_OTHER = "Kita"

# The description separates subject and result with an en dash (U+2013).
SUBJECT_SEPARATOR = "–"

# Heading text of a vote adopted by consensus ("approved by general agreement"),
# matched in lower case.
CONSENSUS_PHRASE = "pritarta bendru sutarimu"

# Agenda titles that name a question group get their item number appended.
QUESTION_GROUP_PHRASE = "klausimų grupė"

# Term option meaning "all terms", and the label of the chamber-wide average.
ALL_TERMS = "Visos"
CHAMBER_LABEL = "Vidurkis"
ALL_TERMS_START = "1970-01-01"

# Link prefixes of the member and vote pages.
MEMBER_PAGE_PREFIX = "/seimo-nariai/"
VOTE_PAGE_PREFIX = "/balsavimai/"

# Defaults of the member page parameters.
DEFAULT_MEMBER = "Aistė Vėjelytė"
DEFAULT_AS_OF = "2027-01-01"
HISTORY_PAGE_SIZE = 15

# Mark used when no sitting with a start time is stored yet.
EMPTY_MARK = "1970-01-01 00:00:00"
