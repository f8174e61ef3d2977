"""Folders, files and globs are read whatever characters their names hold."""

import os

import pytest

from lexitally.plans.job import count_job
from lexitally.plans.streams import inbox_totals
from lexitally.sources.files import read_lines

NAMES = ["in box", "100%", "a%20b+c", "notes[1]", "{x,y}", "is it*so?", "ünï#1;=&"]


def put(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
        file.write(text)


@pytest.mark.parametrize("name", NAMES)
def test_odd_names_as_folder_file_and_glob_match(spark, scratch, name):
    folder = f"{scratch}/{name}"
    put(folder, f"{name}.txt", "more of it\nnow")
    put(f"{folder}/{name}", "sub.txt", "never read")
    put(folder, "_hidden.txt", "never read")
    put(f"{scratch}/notes1", "other.txt", "another folder")
    file = f"{folder}/{name}.txt"
    for path in (folder, file, f"{scratch}/{'?' * len(name)}", f"file:{folder}"):
        lines = sorted(tuple(row) for row in read_lines(spark, path).collect() if "notes1/" not in row.file)
        assert lines == [(file, "more of it"), (file, "now")]
    assert [row.file for row in read_lines(spark, folder, relative_to=folder).collect()] == [f"{name}.txt"] * 2
    counts = count_job(spark, folder, f"{scratch}/counts of {name}")
    assert sorted(map(tuple, counts.collect())) == [(0, "more", 1), (1, "now", 1), (2, "of", 1)]
    totals = inbox_totals(spark, folder, f"{scratch}/work")
    assert sorted(map(tuple, totals.collect())) == [(0, "more", 1), (1, "now", 1), (2, "of", 1)]
