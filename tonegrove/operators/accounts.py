"""Create and update listener documents from sign-ups and genre changes.

The store has no unique constraint, so an email can have several documents. Lookups and updates
use the oldest one, and the others pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    length,
    lit,
    repeat,
    substring,
)

from tonegrove.functions.accounts import (
    MIN_PASSWORD_LENGTH,
    is_signed_in,
    signup_validation_error,
)
from tonegrove.functions.identifiers import new_document_id
from tonegrove.skew import first_per_group, join_lookup


def deduplicate_listeners(documents: DataFrame) -> DataFrame:
    """Return the oldest document for each email."""
    return first_per_group(documents, ["email"], ["doc_id"])


def get_registered_emails(df: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the distinct emails in `df` that belong to a registered listener."""
    emails = df.select("email").distinct()
    return join_lookup(
        documents.select("email"), emails, ["email"], "left_semi"
    ).distinct()


def filter_unregistered(per_email_df: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the rows whose email has no listener document. Expects one row per email.

    Uses an outer join because Catalyst would push an anti join down to the raw log, before the
    rows of skewed emails have been aggregated.
    """
    registered_df = documents.select("email").distinct().withColumn("_known", lit(True))
    return (
        per_email_df.join(registered_df, "email", "left")
        .filter("_known IS NULL")
        .drop("_known")
    )


def mask_passwords(signups: DataFrame) -> DataFrame:
    """Mask passwords with asterisks for safe storage, without changing validation results."""
    masked = substring(repeat(lit("*"), length("password")), 1, MIN_PASSWORD_LENGTH)
    return signups.withColumn("password", masked)


def validate_signups(signups: DataFrame) -> DataFrame:
    """Return distinct sign-ups with any validation error as `status`, dropping the password."""
    fields = ["seq", "email", "name", "birthday"]
    return signups.select(*fields, signup_validation_error().alias("status")).distinct()


def get_first_valid_signups(validated_df: DataFrame) -> DataFrame:
    """Return the earliest sign-up that passed validation for each email."""
    return first_per_group(
        validated_df.filter("status IS NULL"), ["email"], ["seq"]
    ).drop("status")


def assign_signup_status(signups: DataFrame, documents: DataFrame) -> DataFrame:
    """Set each sign-up's `status` to its validation error, 'email_taken' or 'accepted'.

    `is_new` is true for an accepted sign-up unless an earlier run already stored its listener.
    """
    validated_df = validate_signups(signups)
    new_df = filter_unregistered(
        get_first_valid_signups(validated_df), documents
    ).selectExpr("seq", "true AS is_new")
    existing_df = documents.filter("signup_seq IS NOT NULL").selectExpr(
        "signup_seq", "false"
    )
    # Join back on the unique seq to avoid skew from emails with many sign-up attempts.
    joined_df = validated_df.join(new_df.union(existing_df), "seq", "left")
    registration_status = expr("IF(is_new IS NULL, 'email_taken', 'accepted')")
    return joined_df.withColumn("status", coalesce("status", registration_status))


def create_listener_documents(signups: DataFrame) -> DataFrame:
    """Create a listener document with empty music and genres for each accepted sign-up."""
    return signups.withColumn("doc_id", new_document_id("seq")).selectExpr(
        "doc_id",
        "email",
        "name",
        "birthday",
        "CAST(array() AS ARRAY<STRING>) AS music",
        "CAST(array() AS ARRAY<STRING>) AS genres",
        "seq AS signup_seq",
    )


def with_new_listeners(documents: DataFrame, signup_statuses: DataFrame) -> DataFrame:
    """Append a document for each newly accepted sign-up, flagged by `is_new`."""
    new_df = create_listener_documents(signup_statuses.filter("is_new")).withColumn(
        "is_new", lit(True)
    )
    existing_df = documents.withColumn("is_new", lit(False))
    return existing_df.unionByName(new_df, allowMissingColumns=True)


def build_signup_upserts(signups: DataFrame, listeners: DataFrame) -> DataFrame:
    """Build the documents to upsert from one valid sign-up per email, in any arrival order.

    An unregistered email gets a new document. A document created by a later sign-up is updated
    with the details of the earlier one. Imported listeners are never modified.
    """
    inserts = create_listener_documents(filter_unregistered(signups, listeners))
    updates = (
        listeners.drop("name", "birthday")
        .join(signups, "email")
        .filter("seq < signup_seq")
        .withColumn("signup_seq", col("seq"))
    )
    return updates.drop("seq").unionByName(inserts, allowMissingColumns=True)


def apply_genre_changes(documents: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each listener's latest genre change and record its sequence number as `genres_seq`.

    Changes that predate the listener's sign-up or the last applied change are ignored.
    """
    updates = changes.filter("email IS NOT NULL").selectExpr(
        "email", "seq", "genres AS sent"
    )
    latest_updates = (
        documents.groupBy("email")
        .agg(F.min("doc_id").alias("doc_id"))
        .join(first_per_group(updates, ["email"], [desc("seq")]), "email")
    )
    should_update = (
        "seq IS NOT NULL AND coalesce(seq > greatest(signup_seq, genres_seq), true)"
    )
    updated_columns = {
        "genres": expr(f"IF({should_update}, sent, genres)"),
        "genres_seq": expr(f"IF({should_update}, seq, genres_seq)"),
    }
    joined_df = documents.join(latest_updates, ["doc_id", "email"], "left")
    return joined_df.withColumns(updated_columns).select(*documents.columns)


def unpivot_listener_fields(records: DataFrame) -> DataFrame:
    """Unpivot a listener dump to one row per `email`, `field` and `pos`, with its `value`."""
    unpivot_expr = """explode(map(
        'name', array(name), 'birthday', array(birthday), 'music', music, 'genres', genres,
        'recommendations', recommendations)) AS (field, entries)"""
    listeners = deduplicate_listeners(records.filter("music_from IS NULL"))
    continuations = records.filter("music_from > 0").selectExpr(
        "email", "music_from", "'music'", "music"
    )
    arrays_df = listeners.selectExpr("email", "0L AS start", unpivot_expr).union(
        continuations
    )
    exploded_df = arrays_df.selectExpr(
        "email", "field", "start", "posexplode(entries) AS (pos, value)"
    )
    return exploded_df.selectExpr("email", "field", "start + pos AS pos", "value")


def get_active_profiles(documents: DataFrame, activity: DataFrame) -> DataFrame:
    """Return the email, name and birthday of listeners whose email appears in `activity`."""
    active_emails = activity.filter(is_signed_in("email")).select("email").distinct()
    return (
        deduplicate_listeners(documents)
        .join(active_emails, "email")
        .select("email", "name", "birthday")
    )


def summarize_unregistered_activity(
    actions: DataFrame, changes: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return event counts from both logs and the first and last seq per unregistered email."""
    events = actions.selectExpr(
        "email", "seq", "kind", "false AS is_change"
    ).unionByName(
        changes.selectExpr("email", "seq", "string(NULL) AS kind", "true AS is_change")
    )
    registered_df = documents.select("email").distinct()
    return (
        join_lookup(
            events.filter(is_signed_in("email")), registered_df, ["email"], "left_anti"
        )
        .distinct()
        .groupBy("email")
        .agg(
            expr("count_if(kind = 'play') AS n_plays"),
            expr("count_if(kind = 'add') AS n_adds"),
            expr("count_if(is_change) AS n_genre_changes"),
            expr("min(seq) AS first_seq"),
            expr("max(seq) AS last_seq"),
        )
    )
