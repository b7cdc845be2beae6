"""The command line runs stages and reports bad arguments."""

from __future__ import annotations

import os

import pytest

from farelane.__main__ import main
from farelane.plans import stages
from farelane.sources import table_path


def test_stage_needs_purchases_for_prepare():
    with pytest.raises(SystemExit):
        main(["stage", "prepare", "--output", "/nonexistent"])


def test_one_stage_then_the_rest(spark, small_dir, scratch):
    out = f"{scratch}/cli"
    assert main(["stage", "prepare", "--output", out, "--purchases", table_path(small_dir, "ticket_purchases")]) == 0
    assert stages.stage_done(spark, stages.RunLayout(out), "prepare")
    assert main(["stage", "repurchase", "--output", out]) == 0
    assert os.path.exists(f"{out}/repurchase/_SUCCESS")


def test_a_stopped_stage_is_repeated(spark, small_dir, scratch, monkeypatch):
    purchases, out = table_path(small_dir, "ticket_purchases"), f"{scratch}/cli"
    layout = stages.RunLayout(out)
    assert main(["stage", "prepare", "--output", out, "--purchases", purchases]) == 0
    assert main(["stage", "profile", "--output", out, "--purchases", purchases]) == 0
    assert stages.stage_done(spark, layout, "profile", stages.input_version(spark, purchases))

    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(stages.prof, "segment_sizes", stop)
    with pytest.raises(KeyboardInterrupt):
        main(["stage", "profile", "--output", out, "--purchases", purchases])
    assert not stages.stage_done(spark, layout, "profile")
