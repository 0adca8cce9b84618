"""Rule sets of the hiring-discovery job.

Every report variant runs the same operators; what differs is the data in
this module: keyword lists, caps, location words and labels.  The lists are
matched as plain lower-case substrings unless stated otherwise, and their
order matters only where a test returns the first listed word that matches.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

# Careers-link keywords looked for in a home page anchor (ranked report).
CAREERS_WORDS = ("career", "careers", "jobs", "join", "hiring")

# Careers-link keywords of the long report, tested on the href only.
LONG_CAREERS_WORDS = ("career", "careers", "jobs", "join-us", "work-with-us", "openings")

# Applicant tracking system markers, tested as substrings of the lower-cased href.
ATS_MARKERS = ("lever.co", "greenhouse.io", "workable.com", "zohorecruit", "ashbyhq")

# ATS markers of the long report, tested case-sensitively on the careers URL.
LONG_ATS_MARKERS = ("lever.co", "greenhouse.io", "workable.com", "zoho.com/recruit", "apply.workable.com")

# Conventional careers paths probed, in order, when a home page has no careers link.
PROBE_PATHS = ("/careers", "/jobs", "/join-us")

# Call-to-action phrases that lead from a careers page to its job listing.
CTA_PHRASES = ("open positions", "view jobs", "see openings")

# Statuses that answer a request: there is no such page.
GONE = (404, 410)

# Href words that mark a posting link.
JOB_HREF_WORDS = ("job", "opening", "position")

# Href words that disqualify a posting link.
DENIED_HREF_WORDS = ("privacy", "blog", "about")

# Anchor texts that are page furniture rather than job titles.
DENIED_TITLES = (
    "our open positions",
    "job openings",
    "job opportunities",
    "frequently asked questions",
    "privacy",
    "terms",
    "about",
)

# Location words, in priority order; a regex alternation is built from them.
BASE_LOCATIONS = ("Remote", "Hybrid", "On[- ]site", "India", "USA", "UK")
RANKED_LOCATIONS = (
    "Remote", "Hybrid", "On[- ]site", "India", "Bengaluru", "Bangalore", "Mumbai",
    "Delhi", "Pune", "Hyderabad", "Chennai", "Singapore", "USA", "UK", "Australia",
)

# Posting-date phrase: "posted" plus one word, or a standalone 2024/2025.
# The first letter is looked at before all else: a Unicode word boundary is slow to test at every place.
POSTED_DATE_PATTERN = r"(?iU)(?=[p2])(?:posted\s*\w+|\b202[4-5]\b)"

# Marker of a posting link on a professional-network jobs page (case-sensitive).
NETWORK_VIEW_MARKER = "/jobs/view/"

# Where company pages of the professional network live.
DEFAULT_NETWORK_BASE = "https://www.linkedin.example"

# Sketch size of approximate distinct counts: 2^14 buckets (about 0.8%
# standard error); small sets are held exactly before the sketch fills.
APPROX_LG_K = 14

# Job-board search used by the long report when a company shows no postings.
INDEED_SEARCH_PREFIX = "https://www.indeed.com/jobs?q="


# What a Unicode-aware pattern takes for these letters beside their two cases.
OTHER_CASES = {"i": "\u0130\u0131", "k": "\u212a", "s": "\u017f"}


def location_pattern(words) -> str:
    """Case-insensitive, Unicode-aware alternation; earlier words win at one position.

    The first two letters are looked at before all else: trying every word at
    every place of a text is slow.
    """
    first = ""
    if all(re.match("[A-Za-z]{2}(?![?*+{])", w) and "|" not in w for w in words):
        letters = [sorted({w[i].lower() for w in words}) for i in (0, 1)]
        first = "(?=" + "".join("[" + "".join(c + c.upper() + OTHER_CASES.get(c, "") for c in cs) + "]" for cs in letters) + ")"
    return first + "(?iu)(" + "|".join(words) + ")"


@dataclass(frozen=True)
class Discovery:
    """How a careers page and its listing page are found."""

    site_rule: str = "prefix_first"          # or "strip_first"
    careers_words: tuple = CAREERS_WORDS
    careers_in_href: bool = False            # also test the lower-cased href
    probe_paths: tuple = PROBE_PATHS[:2]
    cta_phrases: tuple = ()                  # empty: no call-to-action tier
    ats_markers: tuple = ATS_MARKERS


@dataclass(frozen=True)
class ListingRules:
    """Which anchors of a listing page become postings."""

    min_len: int = 6
    text_form: str = "text_spaced"           # or "text_tight"
    denied_titles: tuple = DENIED_TITLES
    job_words: tuple = JOB_HREF_WORDS + ("req",)
    denied_href: tuple = ()
    cap: int = 3
    split_location: bool = True
    locations: tuple = RANKED_LOCATIONS


@dataclass(frozen=True)
class DetailRules:
    """Postings read from the detail pages their links lead to."""

    min_len: int = 9
    job_words: tuple = JOB_HREF_WORDS
    denied_href: tuple = DENIED_HREF_WORDS
    cap: int = 3
    cap_first: bool = False                  # cap before dropping dead links
    locations: tuple = BASE_LOCATIONS
    title_from_heading: bool = False


@dataclass(frozen=True)
class NetworkRules:
    """Postings taken from a professional-network jobs page."""

    min_len: int = 6
    denied_titles: tuple = DENIED_TITLES
    cap: int = 3


FINAL_DISCOVERY = Discovery()
WIDE_DISCOVERY = Discovery(
    site_rule="strip_first", careers_in_href=True, probe_paths=PROBE_PATHS,
    cta_phrases=CTA_PHRASES,
)
WIDE_PREFIX_DISCOVERY = replace(WIDE_DISCOVERY, site_rule="prefix_first")
STAGED_DISCOVERY = replace(WIDE_PREFIX_DISCOVERY, cta_phrases=CTA_PHRASES[:2])

FINAL_LISTING = ListingRules()
TIERED_LISTING = ListingRules(min_len=7, text_form="text_tight", denied_titles=(), split_location=False)
PRESENCE_LISTING = ListingRules(
    min_len=6, text_form="text_tight", denied_titles=(),
    denied_href=DENIED_HREF_WORDS + ("terms", "login"), split_location=False,
)

FINAL_NETWORK = NetworkRules()
LOOSE_NETWORK = NetworkRules(min_len=1, denied_titles=())


@dataclass(frozen=True)
class Pin:
    name_key: str
    rank: int
    forced_status: str | None = None
    only_with_jobs: bool = False


# Time of the report run, in UTC.
RUN_TS_DEFAULT = "2025-12-15 00:00:00"
