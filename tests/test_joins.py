"""Check that join_on_ids matches inner join semantics regardless of join strategy."""

from __future__ import annotations

import pytest

from loginrisk.operators.joins import join_on_ids
from loginrisk.session import session_conf
from tests.support import assert_same_rows


@pytest.mark.parametrize("threshold", ["10m", "16k", "-1"])
def test_matches_inner_join_for_null_unmatched_and_duplicate_ids(spark, threshold):
    logins = spark.sql(
        "FROM VALUES (1, 1L), (1, 1L), (2, 2L), (3, -5L), (4, NULL) AS logins(event_id, device_id)"
    )
    ids = (
        spark.range(5000)
        .union(spark.sql("VALUES (2L), (2L), (3L), (NULL)"))
        .toDF("device_id")
    )
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert_same_rows(
            join_on_ids(logins, ids, logins).select(*logins.columns),
            [(1, 1)] * 2 + [(2, 2)] * 3,
        )
        assert join_on_ids(logins.limit(0), ids, logins.limit(0)).isEmpty()
        assert join_on_ids(logins, ids.filter("device_id < -9"), logins).isEmpty()
