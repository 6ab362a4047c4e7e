"""Vocabularies, sentinels and keyword rules of the hospital preset.

These values define what counts as canonical, missing or non-standard; the
operators take them as arguments so another site can pass its own.
"""

from __future__ import annotations

# The ten canonical incident categories, each with its one accepted misspelling
# (canonical value, accepted variant).
CATEGORY_VARIANTS: tuple[tuple[str, str], ...] = (
    ("equipment failure", "equipmnt fail"),
    ("violence", "violance"),
    ("medication error", "medicaton eror"),
    ("fall", "fal"),
    ("wrong patient", "wrong pat."),
    ("documentation error", "documantation"),
    ("delay", "dely"),
    ("infection control", "infecton ctrl"),
    ("near miss", "nearmiss"),
    ("other", "othre"),
)
CATEGORIES: tuple[str, ...] = tuple(c for c, _ in CATEGORY_VARIANTS)

# Canonical severities and the accepted shorthand mapped to them.
SEVERITIES: tuple[str, ...] = ("low", "medium", "high", "critical")
SEVERITY_SYNONYMS: dict[str, str] = {
    "low": "low",
    "medium": "medium",
    "med": "medium",
    "high": "high",
    "h": "high",
    "critical": "critical",
}
SEVERE: tuple[str, ...] = ("high", "critical")

# Description phrases that imply a category, tested in this order; first hit wins.
KEYWORD_RULES: tuple[tuple[str, str], ...] = (
    ("wrong dose administered", "medication error"),
    ("equipment alarm ignored", "equipment failure"),
    ("aggressive visitor", "violence"),
    ("patient nearly fell", "fall"),
    ("delay", "delay"),
    ("documentation missing", "documentation error"),
    ("infection control", "infection control"),
)

# Text (after trimming spaces) that means "no value was entered", per column kind.
TIMESTAMP_MISSING: tuple[str, ...] = ("", "??", "n/a")
DATE_MISSING: tuple[str, ...] = ("", "n/a")
SEVERITY_MISSING: tuple[str, ...] = ("", "??")
# Words that make a typed time vague rather than absent (matched in any case).
VAGUE_TIME_WORDS: tuple[str, ...] = ("yesterday", "around")
# Remark that contradicts a high or critical rating (matched in any case).
NO_HARM_PHRASE = "no harm"

# Flag values.
MISSING = "missing"
UNPARSABLE = "unparsable"
NON_STANDARD = "non-standard"
TIMESTAMP_FLAGS: tuple[str, ...] = (MISSING, UNPARSABLE)
VOCABULARY_FLAGS: tuple[str, ...] = (MISSING, NON_STANDARD)

# Follow-up action status and overdue classes.
STATUSES: tuple[str, ...] = ("done", "pending", "unknown")
DONE_STATUS = ("done",)
PENDING_STATUS = ("wip", "open")
OVERDUE_CLASSES: tuple[str, ...] = ("on_time", "late_completed", "overdue", "indeterminate")

# Width of a medical record number: the patient id zero-padded to this many digits.
MRN_WIDTH = 10

# Reference day of the overdue classification used by the standard reports.
DEFAULT_AS_OF = "2025-10-01"
