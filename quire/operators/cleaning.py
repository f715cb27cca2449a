"""Cleaning of the three exports, and the quarantine of the rows that cleaning drops.

Step order matters: sale times are filled in file order before any line is dropped, so a line
that is dropped later still passes its time on to the lines after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import text
from quire.operators.ordered import forward_fill

# Amounts at or below this are not sales (zero, refunds and rounding dust such as 1e-10).
MIN_AMOUNT = 1e-9

ORDER_COLUMN = "file_row"


def has_email() -> F.Column:
    """True when the e-mail address holds an ``@`` anywhere; null for a null address."""
    return F.col("email").contains("@")


def clean_users(users: DataFrame) -> DataFrame:
    """Customers with an ``@`` in their e-mail, the bad signup date repaired, SSN as a number.

    Repeated ids are all kept; other columns pass through unchanged.
    """
    return (
        users.where(has_email())
        .withColumn("signup_date", text.signup_date(F.col("signup_date")))
        .withColumn("social_security_number", text.ssn_number(F.col("social_security_number")))
    )


def rejected_users(users: DataFrame) -> DataFrame:
    """Customer rows that cleaning drops, with ``no_email`` or ``bad_email`` as the reason."""
    reason = F.when(F.col("email").isNull(), F.lit("no_email")).otherwise(F.lit("bad_email"))
    return users.where(~F.coalesce(has_email(), F.lit(False))).select(
        "id", "email", reason.alias("reason"), ORDER_COLUMN
    )


def clean_books(books: DataFrame) -> DataFrame:
    """The catalogue is taken as it is exported."""
    return books


def typed_transactions(transactions: DataFrame) -> DataFrame:
    """Customer id, title id and time text parsed into typed values; nothing is dropped."""
    return (
        transactions.withColumn("user_id", text.user_number(F.col("user_id")))
        .withColumn("book_id", text.title_number(F.col("book_id")))
        .withColumn("timestamp", text.sale_time(F.col("timestamp")))
    )


def filled_transactions(transactions: DataFrame, *, filled_flag: str | None = None, carry_in=None) -> DataFrame:
    """Typed sales lines with missing times filled from the nearest earlier line in file order."""
    return forward_fill(
        typed_transactions(transactions), "timestamp", ORDER_COLUMN, filled_flag=filled_flag, carry_in=carry_in
    )


def _rejection_reason(known_user: F.Column) -> F.Column:
    amount_ok = F.coalesce(F.col("amount") > F.lit(MIN_AMOUNT), F.lit(False))
    return (
        F.when(~amount_ok, F.lit("amount"))
        .when(F.col("book_id") == F.lit(0), F.lit("book"))
        .when(~known_user, F.lit("user"))
    )


def screen_transactions(filled: DataFrame, users_clean: DataFrame) -> DataFrame:
    """Filled lines with ``reason``: the first rule a line fails, or null for a kept line."""
    known = users_clean.select(F.col("id").alias("_known_id")).distinct().withColumn("_known", F.lit(True))
    joined = filled.join(known, filled["user_id"] == known["_known_id"], "left")
    reason = _rejection_reason(F.coalesce(F.col("_known"), F.lit(False)))
    return joined.withColumn("reason", reason).drop("_known_id", "_known")


def keep_sales(filled: DataFrame, users_clean: DataFrame) -> DataFrame:
    """The kept lines of ``filled``: positive amount, a title, and a cleaned customer."""
    amount_ok = F.col("amount") > F.lit(MIN_AMOUNT)
    kept = filled.where(amount_ok & (F.col("book_id") != F.lit(0)))
    known = users_clean.select(F.col("id").alias("_known_id"))
    return kept.join(known, kept["user_id"] == known["_known_id"], "left_semi")


def clean_transactions(transactions: DataFrame, users_clean: DataFrame) -> DataFrame:
    """Sales lines parsed, filled in file order, then filtered; repeated sale ids all stay."""
    return keep_sales(filled_transactions(transactions), users_clean)


def rejected_transactions(transactions: DataFrame, users_clean: DataFrame) -> DataFrame:
    """Sales lines that cleaning drops, each with the first rule it fails."""
    screened = screen_transactions(filled_transactions(transactions), users_clean)
    return screened.where(F.col("reason").isNotNull()).select("file_row", "transaction_id", "timestamp", "reason")
