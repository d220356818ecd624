"""The command-line runner, in its own process since it owns its Spark session."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args):
    env = dict(os.environ, PYTHONPATH=ROOT)
    return subprocess.run(
        [sys.executable, "-m", "meterline", *args], capture_output=True, text=True, env=env, timeout=600
    )


def test_runs_a_report(small_dir):
    done = run("avg_duration_by_hour", small_dir, "--show", "3")
    assert done.returncode == 0, done.stderr[-2000:]
    assert "avgduration" in done.stdout


def test_unreadable_input_exits_non_zero(scratch):
    done = run("train_scaled_model", f"{scratch}/no_tables", "--show", "0")
    assert done.returncode == 1
    assert "failed" in done.stderr
