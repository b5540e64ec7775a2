"""Reading back text output written by the jobs."""

from __future__ import annotations

import glob
import os


def part_files(folder: str) -> list[str]:
    return sorted(p for p in glob.glob(os.path.join(folder, "part-*")) if os.path.getsize(p) > 0)


def lines_of_file(path: str) -> list[str]:
    with open(path, encoding="utf-8", newline="") as fh:
        text = fh.read()
    if not text:
        return []
    assert text.endswith("\n")
    return text[:-1].split("\n")


def lines_in_order(folder: str) -> list[str]:
    return [line for p in part_files(folder) for line in lines_of_file(p)]
