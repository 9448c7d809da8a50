"""Explicit schemas for the tables that jobs read. Schemas are never inferred from text files."""

LISTED_FILES = "path string, modified_at timestamp_ntz, size_bytes bigint"
AUDIO_FILES = f"{LISTED_FILES}, content binary"

FEATURE_DOCS = "doc_id string, track_id string, audio_features array<double>"

CLUSTERED = "track_id bigint, doc_id string, scaled array<double>, cluster_id int, sq_distance double"

LISTENERS = (
    "doc_id string, email string, name string, birthday string, "
    "music array<string>, genres array<string>, recommendations array<string>"
)

# Each dump record holds the entries of `music` starting at offset `music_from`.
LISTENER_DUMP = f"{LISTENERS}, music_from bigint"

MESSAGES = "msg_offset bigint, msg_partition int, sent_at timestamp_ntz, msg_key binary, msg_value binary"

# Lineage columns record what created or last updated a document, so jobs can detect duplicate or
# late-arriving changes. They are null for imported documents.
FEATURE_LINEAGE = "path string, batch_id bigint, line_id bigint"
LISTENER_LINEAGE = (
    "signup_seq bigint, genres_seq bigint, play_seq bigint, "
    "play_offset bigint, play_partition int, is_refreshed boolean"
)

SCHEMAS = {
    "audio_files": AUDIO_FILES,
    "audio_vectors": "path string, track_id string, features array<double>",
    "extractions": (
        f"{LISTED_FILES}, track_id string, features array<double>, reason string, detail string"
    ),
    "raw_features": "row_id bigint, track_id string, features array<double>",
    "feature_docs": f"{FEATURE_DOCS}, {FEATURE_LINEAGE}",
    "superseded_documents": f"{FEATURE_DOCS}, {FEATURE_LINEAGE}",
    "feature_csv_lines": "line_id bigint, file_name string, line string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "projection": (
        "means array<double>, deviations array<double>, "
        "components array<array<double>>, variances array<double>"
    ),
    "saved_model": (
        "model_name string, lo array<double>, hi array<double>, centers array<array<double>>"
    ),
    "clustered_catalog": f"{CLUSTERED}, path string",
    "live_catalog": CLUSTERED,
    "track_recommendations": "seed_id bigint, rank int, cluster_id int, track_id bigint",
    "cluster_lists": "cluster_id int, rank int, track_id bigint, n_tracks bigint",
    "listeners": f"{LISTENERS}, {LISTENER_LINEAGE}",
    "libraries": "email string, pos bigint, song string, origin string, seq bigint",
    "library_lengths": "email string, length bigint",
    "library_summaries": "email string, cluster_ids array<int>, listed_ids array<bigint>",
    "signups": (
        "seq bigint, submitted_at timestamp_ntz, "
        "name string, email string, birthday string, password string"
    ),
    "genre_changes": "seq bigint, changed_at timestamp_ntz, email string, genres array<string>",
    "library_actions": "seq bigint, acted_at timestamp_ntz, email string, kind string, song string",
    "track_requests": "request_id bigint, requested_at timestamp_ntz, track_id string",
    "play_messages": MESSAGES,
    "decoded_plays": (
        "msg_partition int, msg_offset bigint, email string, song string, sent_at timestamp_ntz"
    ),
    "rejected_messages": f"{MESSAGES}, status string",
    "latest_plays": "email string, song string, msg_partition int, msg_offset bigint",
    "hourly_audience": "hour_start timestamp_ntz, cluster_id int, email string",
    "play_counts": "hour_start timestamp_ntz, cluster_id int, n_plays bigint, n_emails bigint",
}

# Upsert keys by table: an appended row replaces the existing row with the same key.
KEYS = {
    "listeners": ("email", "doc_id"),
    "libraries": ("email", "song", "pos"),
    "library_lengths": ("email",),
    "library_summaries": ("email",),
    "audio_vectors": ("path",),
    "extractions": ("path",),
    "latest_plays": ("email",),
    "live_catalog": ("track_id",),
    "play_counts": ("hour_start", "cluster_id"),
}

# Partition column by table. Filtering on it enables partition pruning.
PARTITION_COLUMNS = {"clustered_catalog": "cluster_id"}
