"""Court-case numbers: normalisation, court routing and compact dates.

A case number has 20 digits, NNNNNNN-DD.AAAA.J.TR.OOOO: digit 14 is the
branch of the judiciary (J) and digits 15-16 the court (TR).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# State courts 01-27, in court-code order: "tj" followed by these suffixes.
STATE_COURTS = [
    "ac", "al", "ap", "am", "ba", "ce", "dft", "es", "go", "ma", "mt", "ms", "mg", "pa",
    "pb", "pr", "pe", "pi", "rj", "rn", "rs", "ro", "rr", "sc", "se", "sp", "to",
]
FEDERAL_REGIONS = 6      # trf1 .. trf6
LABOUR_REGIONS = 24      # trt1 .. trt24


def normalize_case_number(c: Column) -> Column:
    """Digits of the number when there are exactly 20 of them, else null (check digits not verified)."""
    digits = F.regexp_replace(c, r"[^0-9]", "")
    return F.when(F.length(digits) == 20, digits)


def court_alias(number20: Column) -> Column:
    """Court alias of a normalised 20-digit number, or null when the branch or court is unmapped."""
    branch = F.substring(number20, 14, 1)
    court = F.substring(number20, 15, 2).try_cast("int")
    state = F.element_at(F.array(*[F.lit(s) for s in STATE_COURTS]), F.when(court.between(1, len(STATE_COURTS)), court))
    return (
        F.when(branch == "3", F.lit("stj"))
        .when((branch == "4") & court.between(1, FEDERAL_REGIONS), F.concat(F.lit("trf"), court.cast("string")))
        .when((branch == "5") & court.between(1, LABOUR_REGIONS), F.concat(F.lit("trt"), court.cast("string")))
        .when((branch == "8") & court.between(1, len(STATE_COURTS)), F.concat(F.lit("tj"), state))
    )


def all_court_aliases() -> list[str]:
    """Every alias ``court_alias`` can produce."""
    return (
        ["stj"]
        + [f"trf{i}" for i in range(1, FEDERAL_REGIONS + 1)]
        + [f"trt{i}" for i in range(1, LABOUR_REGIONS + 1)]
        + [f"tj{s}" for s in STATE_COURTS]
    )


def compact_date(c: Column) -> Column:
    """The first 8 characters as yyyyMMdd; shorter, impossible or ISO-formatted text gives null."""
    head = F.substring(c, 1, 8)
    return F.when(head.rlike(r"^\d{8}$"), F.try_to_date(head, "yyyyMMdd"))


def strip_blanks(c: Column) -> Column:
    """Leading and trailing whitespace removed."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")
