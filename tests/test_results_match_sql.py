"""Tests for jobs against reference SQL on realistic, edge-case, single-row and empty tables."""

import pytest
from pyspark.sql.functions import expr

from tests.support.compare import check_against_sql
from tonegrove.plans import (
    archive,
    feature_store,
    feature_store_sql,
)
from tonegrove.streaming import (
    catalog,
)


def test_appended_documents_match_sql_and_get_highest_ids(
    spark, data_dirs, scalable_plans
):
    def append_and_mask_new_ids(spark, data_dir):
        store_df = feature_store.append_batch_csv(spark, data_dir)
        rows = sorted(store_df.select("doc_id", "line_id").collect())
        is_new = [row.line_id is not None for row in rows]
        assert is_new == sorted(is_new) and len({row.doc_id for row in rows}) == len(
            rows
        )
        return store_df.withColumn("doc_id", expr("IF(line_id IS NULL, doc_id, NULL)"))

    check_against_sql(
        spark, data_dirs, append_and_mask_new_ids, feature_store_sql.APPENDED_STORE, 0.0
    )
