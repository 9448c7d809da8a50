"""Validation rules for sign-up forms and signed-in activity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, length, lit, octet_length, rlike, when

# Sign-up form requirements: the email prefix format and the minimum password length.
EMAIL_PREFIX_PATTERN = r"\A[^@]+@[^@]+\.[^@]+"
MIN_PASSWORD_LENGTH = 8

# Genres available on the favourites form.
GENRES = ("Rock", "Pop", "Jazz", "Classical")


def valid_email(email: Column | str) -> Column:
    """Check whether the string starts with the email pattern; trailing text is not validated."""
    return rlike(email, lit(EMAIL_PREFIX_PATTERN))


def meets_min_length(password: Column | str, n: int = MIN_PASSWORD_LENGTH) -> Column:
    """Check whether the password has at least `n` code points, including spaces."""
    return length(password) >= n


def is_signed_in(email: Column | str) -> Column:
    """Check whether a log row has an email. Signed-out requests log a null or empty email."""
    return octet_length(email) > 0


def signup_validation_error() -> Column:
    """Return the first validation error for a sign-up row, or null if it is valid."""
    has_missing_field = expr(
        "name IS NULL OR email IS NULL OR birthday IS NULL OR password IS NULL"
    )
    return (
        when(has_missing_field, "missing_field")
        .when(~valid_email("email"), "bad_email")
        .when(~meets_min_length("password"), "short_password")
    )
