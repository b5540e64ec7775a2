import random
import re
from operator import eq

from tabulon.llm.line_templates import leaf_templates, drop_recurring_lines

SCHEMA = "doc_id long, text string, n_lines int, dropped string"
BANNER = "Page {0} of this archive was saved by the night crew on day {0} for all readers"


def cleaned(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in rows], SCHEMA).repartition(3)
    return sorted(
        ((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in drop_recurring_lines(docs, **options).collect()), key=str
    )


def test_variable_fields_and_near_lines_share_a_template(spark):
    names = ["amber", "birch", "cedar", "delta", "ember", "fjord"]
    rows = [(i, f"own {name}\n{BANNER.format(i)}\n\nlast {name} line") for i, name in enumerate(names)]
    got = cleaned(spark, rows, min_docs=6)
    assert got == [(i, 4, 1, f"own {name}\n\nlast {name} line") for i, name in enumerate(names)]
    edited = [(i, "x" * (i + 1) + f"\nthe same long line but for one word {name} near its very end") for i, name in enumerate(names)]
    assert [row[2] for row in cleaned(spark, edited, min_docs=6)] == [1] * 6
    assert [row[2] for row in cleaned(spark, edited, min_docs=7)] == [0] * 6


def test_templates_whose_lines_alternate(spark):
    names = ["amber", "birch", "cedar", "delta", "ember", "fjord"]
    notices = [
        "see the archive {0} for all older letters of this club",
        "see the archive {0} or ask our staff at the desk",
    ]
    rows = [(i, "x" * (i + 1) + "".join(f"\n{notice.format(name)}" for notice in notices)) for i, name in enumerate(names)]
    assert [row[2] for row in cleaned(spark, rows, min_docs=6)] == [2] * 6
    lines = [(10 * i + j, notice.format(name)) for i, name in enumerate(names) for j, notice in enumerate(notices)]
    for held in (1, 1_000):  # one template at a time, and both
        assert sorted(leaf_templates(lines, 0.8, held)) == [(key, key % 10) for key, _ in lines]


def test_long_lines_recur_from_two_texts_on(spark):
    passage = " ".join(f"{a}{b}" for a in ("ba", "ke", "li", "mo") for b in ("dan", "fer", "gil", "pon", "tus"))
    short = passage.rsplit(" ", 1)[0]
    rows = [(i, f"own {name}\n{passage}\n{short}") for i, name in enumerate(["amber", "birch"])]
    stays = (0, 3, 0, rows[0][1])  # one of few texts keeps the line
    assert cleaned(spark, rows) == [stays, (1, 3, 1, f"own birch\n{short}")]
    assert cleaned(spark, rows, min_docs=2) == [(i, 3, 2, f"own {n}") for i, n in enumerate(["amber", "birch"])]
    assert [row[2] for row in cleaned(spark, rows[:1])] == [0]


def test_against_comparing_all_lines(spark):
    """Every line against every other: the same if all but a fifth of the words agree, numbers aside."""
    frames = ["rates of {} for a visit to our old harbour town", "note {} by the crew", "{}"]
    rng = random.Random(5)
    picked = [[rng.choice(frames).format(rng.choice([i, "amber", "birch"])) for _ in range(4)] for i in range(12)]
    rows = [(i, "\n".join([f"own{'x' * i} line", *lines])) for i, lines in enumerate(picked)]

    def alike(a, b):
        a, b = ([re.sub(r".*\d.*", "<*>", word) for word in line.split()] for line in (a, b))
        return len(a) == len(b) and a[:3] == b[:3] and sum(map(eq, a, b)) >= 0.8 * len(a)

    def recurs(line):
        return sum(any(alike(line, other) for other in text.split("\n")) for _, text in rows) >= 4

    want = []
    for i, text in rows:
        kept = [line for line in text.split("\n") if not recurs(line)]
        want.append((i, 5, 5 - len(kept), "\n".join(kept)))
    assert 0 < sum(row[2] for row in want) < 48
    assert cleaned(spark, rows, min_docs=4) == sorted(want, key=str)


def test_odd_rows(spark):
    copies = [(i, "one text\ncopied often") for i in range(30)]
    odd = [(None, None), (50, ""), (50, ""), (51, "\n\n"), (52, "w " * 50_000)]
    got = cleaned(spark, copies + odd)
    lines = {None: 0, "": 1, "\n\n": 3, "w " * 50_000: 1}
    want = [(i, 2, 0, t) for i, t in copies] + [(i, lines[t], 0, t) for i, t in odd]
    assert got == sorted(want, key=str)
    assert cleaned(spark, []) == []
