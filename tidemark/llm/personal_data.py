"""Finding personal data in texts.

Patterns propose spans; checksums (Luhn for cards, mod 97 for bank accounts)
and value ranges confirm them; words shortly before a span raise its score,
and kinds that look like ordinary numbers count only with such words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.spans import SpanKind, matches, placed


def ip_parts_in_range(value: Column) -> Column:
    part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?"
    return value.rlike(rf"^{part}(?:\.{part}){{3}}$")


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def card_checksum(value: Column) -> Column:
    number = digits(value)
    return F.length(number).between(12, 19) & F.call_function("luhn_check", number)


def account_checksum(value: Column) -> Column:
    """Mod 97 of an international bank account number: country and check digits go last, A is 10 and Z is 35."""
    number = F.regexp_replace(value, " ", "")
    turned = F.split(F.concat(F.substr(number, F.lit(5)), F.left(number, F.lit(4))), "")

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.length(number).between(15, 34) & (F.aggregate(turned, F.lit(0), step) == 1)


#: Length of a bank account number in each country that has international ones.
ACCOUNT_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27, "BR": 29, "BY": 28, "CH": 21,
    "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FK": 18, "FO": 18,
    "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26,
    "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "LY": 25, "MC": 27, "MD": 24,
    "ME": 22, "MK": 19, "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28, "NL": 18, "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29,
    "PT": 25, "QA": 29, "RO": 24, "RS": 22, "RU": 33, "SA": 24, "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "SO": 23,
    "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}


def account_pattern() -> str:
    """Account numbers of each country's length, in one piece or in groups of four."""
    by_length: dict[int, list[str]] = {}
    for country, length in ACCOUNT_LENGTHS.items():
        by_length.setdefault(length, []).append(country)
    forms = []
    for length, countries in sorted(by_length.items()):
        groups, rest = divmod(length - 4, 4)
        forms.append(rf"(?:{'|'.join(countries)})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}" + (rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""))
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})\b"


EMAIL_NAME = "[A-Za-z0-9._%+-]"
BASE_KINDS = (
    # A name starts where no name character precedes it, or right after the last match.
    SpanKind("email", rf"(?:(?<!{EMAIL_NAME})|\G){EMAIL_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", needs="@", context="mail|contact|write to|@"),
    SpanKind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ip_parts_in_range, context=r"\bip\b|address|host|server"),
    SpanKind("card", r"[0-9](?:[\x20-]?[0-9])++", card_checksum, score=0.7, context="card|visa|master|payment|credit|debit"),
    SpanKind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: F.length(digits(v)).between(9, 15), needs="+", context="phone|tel|call|mobile|fax"),
)
ADDED_KINDS = (
    SpanKind("iban", account_pattern(), account_checksum, score=0.9),
    SpanKind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", score=0.3, context="social security|\\bssn\\b|national id|tax id"),
)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every span of personal data in each whole text.

    Returns one row per document: doc_id and spans (start, rank of the kind,
    end, kind, value, score), ordered by start, then kind. Places are code
    points, ends exclusive. Null and empty texts have no spans; equal rows give
    equal rows; an empty table gives none. Other columns are not read.
    """
    kinds = [*BASE_KINDS, *ADDED_KINDS]
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select("*", *[matches(F.col("text"), k).alias(f"found_{i}") for i, k in enumerate(kinds)])
    spans = [placed(F.col("text"), F.col(f"found_{i}"), kind, i) for i, kind in enumerate(kinds)]
    return found.select("doc_id", F.array_sort(F.concat(*spans)).alias("spans"))
