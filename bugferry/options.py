"""Run options and the default value maps of the two migration profiles.

Every job takes an immutable :class:`Options`; nothing is read from global state.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Mapping


@dataclass(frozen=True)
class Options:
    """Settings shared by the migration, board and commit jobs."""

    # Base of links back to the old tracker; a bug link is tracker_url + 'show_bug.cgi?id=' + id.
    tracker_url: str = "https://tracker.example.invalid/"
    # Public folder the attachment files are published under.
    files_url: str = "https://files.example.invalid/att/"
    # Base of links to destination issues; the issue number follows.
    issues_url: str = "https://forge.example.invalid/acme/tracker/issues/"
    # Last line of every table-profile issue body.
    footer: str = "Migrated from the old tracker."
    # Zone the source tracker wrote its wall-clock times in.
    source_tz: str = "UTC"
    # Bugs below this id are not migrated.
    min_bug_id: int = 2
    # Publish private comments and attachments too.
    include_private: bool = False
    # Board the board jobs work on, matched exactly.
    project: str = "Cleanup"
    column: str = "To do"
    # Destination documents larger than this many bytes are rejected, not imported. The default
    # is the longest text that one row can hold.
    max_document_bytes: int = 2**31 - 16
    # XML profile: source address -> destination login.
    login_map: Mapping[str, str] = field(default_factory=lambda: MappingProxyType({}))


DEFAULT = Options()

# Bug status -> destination issue state (XML profile); other statuses have no state.
STATUS_MAP = {
    "CONFIRMED": "open",
    "IN_PROGRESS": "open",
    "RESOLVED": "closed",
}

# Priority -> labels (XML profile). P3 and P4 are mapped to no label.
PRIORITY_MAP = {
    "P1": ["low priority"],
    "P2": ["low priority"],
    "P3": [],
    "P4": [],
    "P5": ["high priority"],
}

# Severity -> labels (XML profile).
SEVERITY_MAP = {
    "enhancement": ["enhancement"],
    "trivial": ["minor", "bug"],
    "minor": ["minor", "bug"],
    "normal": ["bug"],
    "major": ["major", "bug"],
    "critical": ["major", "bug"],
    "blocker": ["major", "bug"],
}

# Resolution -> labels (XML profile). FIXED is mapped to no label.
RESOLUTION_MAP = {
    "FIXED": [],
    "INVALID": ["invalid"],
    "DUPLICATE": ["duplicate"],
}

# The status that closes an issue in the table profile.
CLOSED_STATUS = "RESOLVED"
