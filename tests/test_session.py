"""Tests for copying a SparkSession that has been configured more than once."""

from __future__ import annotations

from epiloom.session import copy_session


def test_copy_session_inherits_only_modifiable_configs(spark):
    source_session = spark.newSession()
    source_session.conf.set("spark.epiloom.broadcastBytes", "7")
    # Bypass the check that rejects application-level configs, as a second ``getOrCreate`` call does.
    source_session._jsparkSession.sessionState().conf().setConfString(
        "spark.driver.memory", "123m"
    )
    copied_session = copy_session(
        source_session, {"spark.sql.files.minPartitionNum": "1"}
    )
    assert copied_session.conf.get("spark.epiloom.broadcastBytes") == "7"
    assert copied_session.conf.get("spark.sql.files.minPartitionNum") == "1"
    assert copied_session.conf.get("spark.driver.memory") != "123m"
