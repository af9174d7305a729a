"""Run parameters and fixed vocabularies of the registration audit.

Everything that a deployment may want to change (run date, institution
domain, follow-up delay, message wording) lives in :class:`AuditConfig`.
The category labels and header names are the vendor's and must stay exactly
as written.
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass, field, replace

# Header names of the vendor's registration files, mapped to our column names.
REGISTRATION_HEADERS = {
    "FIRST NAME": "first_name",
    "LAST NAME": "last_name",
    "COMPANY EMAIL": "email",
    "LABEL": "label",
    "COMPANY": "company",
    "REGISTERED AT": "registered_at",
}

# Headers every registration file must carry, in their expected order.
REQUIRED_HEADERS = ["FIRST NAME", "LAST NAME", "COMPANY EMAIL", "LABEL"]

# The person key used for de-duplication and for matching the ledger.
PERSON_KEY = ["first_name", "last_name", "email", "label"]

# Self-chosen category labels that triage reads and writes.
LABEL_ALUMNI = "Alumni"
LABEL_STAFF = "Staff"
LABEL_FACULTY = "Faculty/PhD"
LABEL_STUDENT = "Student"

# Reviewer answers: only these exact spellings count as yes or no.
ANSWER_YES = "Yes"
ANSWER_NO = "No"

# Graduation-year cell values with a special meaning for relabelling.
GRAD_ALUM = "ALUM"
GRAD_NOT_APPLICABLE = "N/A"
GRAD_UNKNOWN = "Unknown"

# Words looked for, case-sensitively, in the reviewer's notes.
NOTE_STAFF = "Staff"
NOTE_PHD = "PhD"
NOTE_FACULTY = "Faculty"

# Ledger columns as the reviewers' sheet names them, in sheet order.
LEDGER_HEADERS = [
    ("first_name", "FIRST NAME"),
    ("last_name", "LAST NAME"),
    ("email", "COMPANY EMAIL"),
    ("label", "LABEL"),
    ("batch_token", "New_Record"),
    ("warnings", "New_Warning"),
    ("processed_on", "Processed"),
    ("email_local", "Email_local-part"),
    ("grad_year", "Graduation Year"),
    ("notes", "Notes"),
    ("in_backend", "Appears in backend"),
    ("has_duplicate", "Has duplicate in backend"),
    ("has_licenses", "Has Licenses in backend"),
    ("actions", "Take_Action"),
    ("email_text", "Email_Text"),
    ("followup_due", "Followup_DueDate"),
    ("number", "Number"),
]

# Ledger columns in storage order.
LEDGER_COLUMNS = [
    "row_id", "number", "processed_on", "batch_token", "warnings",
    "first_name", "last_name", "email", "label", "email_local",
    "grad_year", "notes", "in_backend", "has_duplicate", "has_licenses",
    "actions", "email_text", "followup_due",
]

# Ledger text columns; a stored ledger never holds NULL in them.
LEDGER_TEXT_COLUMNS = [c for c in LEDGER_COLUMNS if c not in ("row_id", "number", "processed_on")]

# Ledger cells a reviewer may edit.
REVIEW_COLUMNS = [
    "label", "grad_year", "notes", "in_backend", "has_duplicate", "has_licenses", "followup_due",
]

# Intake warning codes, in the order they are appended.
WARNING_CODES = ["ALUMNI_EMAIL", "NAME_REPEAT", "NAME_SEEN", "LOCAL_REPEAT", "LOCAL_SEEN"]

# Triage action codes. They sort in the same order as the original
# sentences did, and action text is a numbering sort key, so rewording
# them can change the numbers handed out.
ACTION_CODES = [
    "SEND_FOLLOWUP", "CHANGE_TO_ALUMNI", "CHANGE_TO_STAFF", "CHANGE_TO_FACULTY",
    "CHANGE_TO_STUDENT", "UNASSIGN_LICENSES", "CREATE_ACCOUNT", "PICK_ACCOUNT",
    "ASSIGN_LICENSES", "ASSIGN_IF_KEPT",
]

# Draft message codes written to email_text.
DRAFT_FOLLOWUP = "FOLLOWUP"
DRAFT_READY = "READY"
DRAFT_WHICH = "WHICH"


def alumni_pattern(domain: str) -> str:
    """Anchored pattern of an alumni-style address under ``domain``.

    letters '.' letters '.' 'w' letter digit digit '@' letters* '.'* domain.
    No dot is required before the domain, so look-alike domains match too.
    """
    return r"^[A-Za-z]+\.[A-Za-z]+\.w[A-Za-z][0-9]{2}@[A-Za-z]*\.*" + re.escape(domain) + r"\z"


@dataclass(frozen=True)
class AuditConfig:
    """Parameters of one audit run."""

    as_of: _dt.date = _dt.date(2025, 12, 3)
    domain: str = "campus.example"
    followup_days: int = 7
    # "current" follows the latest rules; "early" selects the earlier
    # script's variants (first-file token, exact de-duplication, count rules).
    profile: str = "current"
    extra: dict = field(default_factory=dict)

    @property
    def alumni_regex(self) -> str:
        return alumni_pattern(self.domain)

    def with_(self, **changes) -> "AuditConfig":
        return replace(self, **changes)


DEFAULT_CONFIG = AuditConfig()
EARLY_CONFIG = AuditConfig(profile="early")
