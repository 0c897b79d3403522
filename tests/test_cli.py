"""The command-line word count, run as its own process with paths as job arguments."""

import os
import subprocess
import sys
import tempfile


def test_word_count_command_line():
    root = tempfile.mkdtemp(prefix="gatewatch-cli-")
    source = os.path.join(root, "in")
    os.makedirs(os.path.join(source, "archive"))
    # Made-up shift notes; the file in the subfolder must not be counted.
    with open(os.path.join(source, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("gate Gate gate,\n\n  gate\n")
    with open(os.path.join(source, "archive", "old.txt"), "w", encoding="utf-8") as fh:
        fh.write("gate\n")
    target = os.path.join(root, "out")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    for _ in range(2):
        done = subprocess.run([sys.executable, "-m", "gatewatch", "word-count", source, target],
                              cwd=repo, capture_output=True, text=True, timeout=600)
        assert done.returncode == 0, done.stderr[-2000:]
    lines = []
    for name in os.listdir(target):
        if name.startswith("part-"):
            with open(os.path.join(target, name), encoding="utf-8") as fh:
                lines += fh.read().splitlines()
    assert sorted(lines) == ["(Gate,1)", "(gate,,1)", "(gate,2)"]
