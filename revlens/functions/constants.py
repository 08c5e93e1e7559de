"""Fixed values the reports are defined by.

They are parameters of the jobs; these are the defaults.
"""

from __future__ import annotations

# Revert keywords looked for, case-insensitively, in the restoring edit's comment.
REVERT_KEYWORDS = ("revert", "rvv", "rv/v", "undid", "rollback", "vandal")

# Ordered party rules: the first lower-case substring found names the group.
PARTY_RULES = (("democrat", "Democrat"), ("republican", "Republican"), ("libertarian", "Libertarian"))
OTHER_PARTY = "Other"

# Party order used for zero-filled reports and for breaking ties.
PARTIES = ("Democrat", "Republican", "Libertarian", "Other")

# Knowledge-graph ids.
HUMAN = "Q5"
UNITED_STATES = "Q30"
POLITICAL_PARTY = "Q7278"
OCCUPATIONS = ("Q82955", "Q13231463")  # politician, legislator
OFFICES = ("Q11696", "Q11699", "Q4416090", "Q13217683", "Q889821", "Q1115127", "Q2985460", "Q842606")
OFFICE_CLASS_ROOTS = OFFICES[:5]
P_INSTANCE_OF = "P31"
P_CITIZENSHIP = "P27"
P_OCCUPATION = "P106"
P_POSITION_HELD = "P39"
P_COUNTRY = "P17"
P_SUBCLASS_OF = "P279"
P_PARTY = "P102"
ENWIKI = "enwiki"
ENGLISH = "en"

# Reports are run for all time and from this instant on.
ERA_CUTOFF = "2008-01-01T00:00:00Z"

# Even election years of the calendar report.
ELECTION_FIRST_YEAR = 2002
ELECTION_LAST_YEAR = 2024
ELECTION_WINDOW_DAYS = 90

MAIN_NAMESPACE_NAME = "(main/article)"
