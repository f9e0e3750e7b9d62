"""Tables written on the way to a result."""

from __future__ import annotations

import os

from feedtally.config import checkpoint_root, materialize, temporary_tables


def stages(spark) -> set[str]:
    folder = f"{checkpoint_root(spark)}/feedtally/stage"
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_only_kept_tables_outlive_their_block(spark):
    before = stages(spark)
    with temporary_tables(spark):
        part = materialize(spark.range(9), "part")
        assert len(stages(spark) - before) == 1
        whole = materialize(part.where("id > 3"), "whole", keep=True)
    assert {name.split("-")[0] for name in stages(spark) - before} == {"whole"} and whole.count() == 5
    assert materialize(whole, "later").count() == 5 and len(stages(spark) - before) == 2
