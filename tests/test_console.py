"""Tests for console output of batches too large to collect to the driver. All symbols and prices are synthetic."""

import subprocess
import sys
from pathlib import Path

import pytest

from tests.rows import at, write_stream_file, make_quote
from tickloom.functions.clock import MINUTE


@pytest.mark.parametrize(("view", "count"), [("raw", 3000), ("metrics", 2983)])
def test_executors_print_large_batch_without_truncation(tmp_path, view, count):
    symbol = "SHOWN-" * 1000
    for file_index in range(3):
        write_stream_file(
            tmp_path,
            *(
                make_quote(symbol, at("10:00") + n * MINUTE, 1.0)
                for n in range(file_index, 3000, 3)
            ),
        )
    command = [
        sys.executable,
        "-m",
        "tickloom",
        "watch",
        view,
        "--once",
        f"--quotes={tmp_path}",
    ]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    lines = [
        line.replace(symbol, "<symbol>")
        for line in result.stderr.splitlines()
        if "SHOWN" in line
    ]
    assert len(lines) == len(set(lines)) == count
    assert all(line.count("<symbol>") == 1 and "SHOWN" not in line for line in lines)
    assert f"{count} rows" in result.stdout and len(result.stdout) < 1000
