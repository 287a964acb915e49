"""Column expressions shared by every job step.

All are built from Spark's own functions, so they stay inside whole-stage
code generation and push down wherever the optimizer can push them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters 8-10 of a tactic id hold the three-letter campaign code.
CAMPAIGN_CODE_START, CAMPAIGN_CODE_LENGTH = 8, 3
# Characters 7-15 of a card number hold the nine-digit client number.
CARD_CLIENT_START, CARD_CLIENT_LENGTH = 7, 9
# A window with no known length is measured over this many days.
DEFAULT_WINDOW_DAYS = 90
# Rates are percentages rounded half to even: 4 decimals on curves, 2 in the breakdown.
CURVE_RATE_DECIMALS = 4
BREAKDOWN_RATE_DECIMALS = 2


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_client_id(c: str | Column) -> Column:
    """Trim blanks and strip leading zeros, keeping one zero for an all-zero id.

    Ids arrive zero-padded to different widths and with trailing blanks; after
    this every source yields the same text for the same client. Null stays null.
    """
    return F.regexp_replace(F.trim(col(c)), r"^0+(?=.)", "")


def campaign_code(tactic_id: str | Column) -> Column:
    """The campaign code inside a tactic id; empty text when the id is too short."""
    return F.substring(col(tactic_id), CAMPAIGN_CODE_START, CAMPAIGN_CODE_LENGTH)


def client_id_from_card(card_no: str | Column) -> Column:
    """The normalised client id embedded in a card number."""
    return normalize_client_id(F.substring(col(card_no), CARD_CLIENT_START, CARD_CLIENT_LENGTH))


def cohort_of(start_date: str | Column) -> Column:
    """Monthly cohort label of a treatment start."""
    return F.date_format(col(start_date), "yyyy-MM")


def days_between(later: str | Column, earlier: str | Column) -> Column:
    return F.datediff(col(later), col(earlier))


def contains_token(channel: str | Column, token: str = "EM") -> Column:
    """True when the trimmed channel contains the token, so 'EM_IM' counts as email.

    Null channels give false rather than null, so the result can be summed.
    """
    return F.coalesce(F.trim(col(channel)).contains(token), F.lit(False))


def rate_percent(successes: str | Column, clients: str | Column, decimals: int) -> Column:
    """successes / clients * 100, rounded half to even at the given decimals.

    Scaling first and then ``rint`` matches half-to-even rounding of the
    percentage as a binary double (1 of 128 gives 0.7812); Spark's ``round``
    and ``bround`` on the unscaled value do not. Null when clients is 0.
    """
    scale = float(10 ** decimals)
    ratio = F.try_divide(col(successes).cast("double"), col(clients).cast("double"))
    return F.rint(ratio * F.lit(100.0) * F.lit(scale)) / F.lit(scale)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def month_index(d: str | Column) -> Column:
    """Months since year 0, used as a coarse equi-join bucket for date ranges."""
    return F.year(col(d)) * F.lit(12) + F.month(col(d))


def trimmed(c: str | Column) -> Column:
    return F.trim(col(c))
