"""Golden tests of the text-file jobs on small sample files (employees,
departments, cities, words and customer lines made up for the tests)."""

from __future__ import annotations

import glob
import os

import pytest

from tabulon.jobs import textfiles
from tests.files import lines_in_order, lines_of_file, part_files

EMPLOYEES = "Mara,7\nOdo,3\nPia,7\nQuinn,41\nRhea,-2\nSven,3\nTove,19\nTove,19\nUlf,8\nYan,12"
# Department 7 is renamed further down, 12 has an empty name, and 03 is 3 only as a number.
DEPARTMENTS = "7,Dyeing\n3,Weaving\n41,Sewing\n19,Pressing\n12,,closed\n8,Cutting\n7,Spinning\n03,Hemming\n"
CITIES = "NLD,GR,Haren,18\nNLD,GR,Leek,20\nNLD,DR,Assen,68\nCHE,BE,Thun,43\nNLD,DR,Assen,68\nCHE,GR,Chur,38"
WORDS = "red\n red\t\nRed\nred fox\n\n  \n"
CUSTOMERS = "z,x,x,12\nb,x,x,11\na,x,x,12\nd,x,x,0\ne,x,x,143,extra\n"


def write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


@pytest.fixture()
def files(out_dir):
    return {
        "employees": write(out_dir, "staff.csv", EMPLOYEES),
        "departments": write(out_dir, "names.csv", DEPARTMENTS),
        "cities": write(out_dir, "cities.csv", CITIES),
        "words": write(out_dir, "words.txt", WORDS),
        "customers": write(out_dir, "customers.csv", CUSTOMERS),
        "out": os.path.join(out_dir, "out"),
    }


def test_group_sum(spark, files):
    textfiles.group_sum_job(spark, files["cities"], files["out"])
    assert lines_in_order(files["out"]) == ["CHE:BE\t43", "CHE:GR\t38", "NLD:DR\t136", "NLD:GR\t38"]


def test_mean(spark, files):
    textfiles.mean_job(spark, files["employees"], files["out"])
    assert lines_in_order(files["out"]) == ["10\t11"]


def test_top(spark, files):
    textfiles.top_job(spark, files["employees"], files["out"])
    assert lines_in_order(files["out"]) == ["Quinn:41.0", "Tove:19.0", "Yan:12.0", "Ulf:8.0", "Mara:7.0"]


def test_lookup_join(spark, files):
    textfiles.lookup_join_job(spark, files["employees"], files["departments"], files["out"])
    assert lines_in_order(files["out"]) == [
        "19\tTove\tPressing",
        "19\tTove\tPressing",
        "3\tOdo\tWeaving",
        "3\tSven\tWeaving",
        "41\tQuinn\tSewing",
        "7\tMara\tSpinning",
        "7\tPia\tSpinning",
        "8\tUlf\tCutting",
    ]


def test_left_join(spark, files):
    textfiles.left_join_job(spark, files["employees"], files["departments"], files["out"])
    assert lines_in_order(files["out"]) == [
        "-2,Rhea,null",
        "3,Odo,Hemming",
        "3,Sven,Hemming",
        "7,Mara,Spinning",
        "7,Pia,Spinning",
        "8,Ulf,Cutting",
        "12,Yan,",
        "19,Tove,Pressing",
        "41,Quinn,Sewing",
    ]


def test_value_sort(spark, files):
    textfiles.value_sort_job(spark, files["employees"], files["out"])
    assert lines_in_order(files["out"]) == [
        "Quinn,41", "Tove,19", "Tove,19", "Yan,12", "Ulf,8", "Mara,7", "Pia,7", "Odo,3", "Sven,3", "Rhea,-2",
    ]


def test_dedupe(spark, files):
    textfiles.dedupe_job(spark, files["words"], files["out"])
    parts = part_files(files["out"])
    assert 1 <= len(parts) <= 2
    every = []
    for p in parts:
        lines = lines_of_file(p)
        assert lines == sorted(lines, key=lambda s: s.encode())
        every += lines
    assert sorted(every) == sorted(["\t2", "Red\t1", "red\t2", "red fox\t1"])


def test_customer_sort(spark, files):
    textfiles.customer_sort_job(spark, files["customers"], files["out"])
    got = {}
    for folder in sorted(glob.glob(os.path.join(files["out"], "bucket=*"))):
        got[int(folder.rsplit("=", 1)[1])] = lines_in_order(folder)
    assert got == {
        0: ["0\td,x,x,0", "11\tb,x,x,11"],
        1: ["12\tz,x,x,12"],
        11: ["143\te,x,x,143,extra"],
    }


def test_rerun_replaces_output(spark, files):
    textfiles.group_sum_job(spark, files["cities"], files["out"])
    write(os.path.dirname(files["cities"]), "cities.csv", "USA,CA,X,1")
    textfiles.group_sum_job(spark, files["cities"], files["out"])
    assert lines_in_order(files["out"]) == ["USA:CA\t1"]


def test_command_line(spark, files):
    textfiles.main(["lookup_join", "--input", files["employees"], "--lookup", files["departments"], "--out", files["out"]])
    assert len(lines_in_order(files["out"])) == 8
    textfiles.main(["group_sum", "--input", files["cities"], "--out", files["out"]])
    assert lines_in_order(files["out"])[0] == "CHE:BE\t43"


def test_first_line_follows_file_order_across_files(spark, out_dir):
    # Made-up customer lines split over two files; id 5 is in both.
    folder = os.path.join(out_dir, "in")
    os.makedirs(folder)
    write(folder, "part-a.csv", "first,x,x,5\nother,x,x,6\n")
    write(folder, "part-b.csv", "second,x,x,5\n")
    out = os.path.join(out_dir, "out")
    textfiles.customer_sort_job(spark, folder, out)
    assert lines_in_order(os.path.join(out, "bucket=0")) == ["5\tfirst,x,x,5", "6\tother,x,x,6"]
