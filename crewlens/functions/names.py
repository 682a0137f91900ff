"""Tokenization, match status and email key expressions for person names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    nullif,
    regexp_replace,
    regexp_substr,
    trim,
    when,
)

MATCH_THRESHOLD = 0.6
EMAIL_DOMAIN = "corp.example"

_SPACE = r"\p{IsWhite_Space}"
_NON_SPACE = r"\P{IsWhite_Space}"


def first_token(name: Column | str) -> Column:
    """Return the lowercased first token, split on Unicode whitespace; null for a blank name."""
    return lower(regexp_substr(name, lit(f"{_NON_SPACE}++")))


def last_token(name: Column | str) -> Column:
    """Return the lowercased last token, split on Unicode whitespace; null for a blank name."""
    pattern = rf"(?<!{_NON_SPACE}){_NON_SPACE}++(?={_SPACE}*+\z)"
    return lower(regexp_substr(name, lit(pattern)))


def is_match(score_col: str = "name_match_score") -> Column:
    """Return true if the name similarity score is at least `MATCH_THRESHOLD`."""
    return col(score_col) >= MATCH_THRESHOLD


def match_status(score_col: str = "name_match_score") -> Column:
    """Return 'OK' for a match and 'REVIEW' otherwise."""
    return when(is_match(score_col), "OK").otherwise("REVIEW")


def email_key(name: Column | str, domain: str = EMAIL_DOMAIN) -> Column:
    """Build a first.last@domain address from a name's ASCII letters; null if it has none."""
    cleaned_name = trim(lower(regexp_replace(name, "[^A-Za-z ]", "")))
    local_part = regexp_replace(cleaned_name, " (.* )?", ".")
    return concat(nullif(local_part, lit("")), lit(f"@{domain}"))


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email address."""
    return lower(trim(email))
