"""Cases that the usual tables don't hold: quoted keywords, other scripts, column order, shared folders."""

from __future__ import annotations

import types

import pytest
from ledgerlake.operators.layout import match_layout_rules
from ledgerlake.session import shared_dir


def test_layout_rules_know_letters_of_any_script(spark):
    sql = spark.createDataFrame([("a", "m", "select éid from t"), ("b", "m", "select дата, id from t")], "path string, model string, sql string")
    rules = spark.createDataFrame([(1, ["id"], []), (2, ["дата"], [])], "row_no long, partition array<string>, cluster array<string>")
    assert {(r.path, r.row_no) for r in match_layout_rules(sql, rules).collect()} == {("b", 1), ("b", 2)}


def test_a_cluster_has_to_name_its_shared_folder():
    conf = types.SimpleNamespace(get=lambda key, default=None: default)
    context = types.SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(types.SimpleNamespace(conf=conf, sparkContext=context))
