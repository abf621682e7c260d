import random
import re
from collections import Counter, defaultdict

from tidewater.llm.line_rules import drop_common_lines, judge_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, most):
    """The same rules, text by text."""
    normal = lambda line: tuple(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(line))
    holders = defaultdict(set)
    for _, text, host in rows:
        for line in (text or "").split("\n"):
            if normal(line):
                holders[host, normal(line)].add(text)
    out = []
    for doc, text, host in rows:
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        gone = sum(len(normal(x)) for x in lines if len(holders[host, normal(x)]) > most)
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        out.append(
            (doc, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
             failed, not failed and 100 * (len(words) - gone) >= 50 * len(words), gone)
        )
    return sorted(out, key=str)


def made_up_rows():
    """Texts invented for the test, with shared lines, odd white space and repeated rows."""
    draw = random.Random(3)
    shared = [" ".join(f"menu{i}x{k}" for k in range(draw.randint(1, 40))) for i in range(5)]
    rows = []
    for i in range(200):
        lines = [" ".join(f"wört{draw.randint(0, 3000)}" for _ in range(draw.randint(0, 30))) for _ in range(draw.randint(0, 6))]
        lines += [draw.choice([str.upper, str])(draw.choice(shared)).replace("MENU", "menu") for _ in range(draw.randint(0, 3))]
        draw.shuffle(lines)
        rows.append((i, draw.choice(["\n", "\n\n", " \n"]).join(lines) + draw.choice(["", "\n", "\x0b$#"]), draw.choice(["a", "b", None])))
    return rows + rows[:10] + [(900 + i, rows[5][1], "a") for i in range(30)] + [
        (1000, None, "a"), (1001, "", None), (1002, " \n\t\n", "b"), (1003, "a b c " * 40, "a"), (1004, "x" * 3_000_000 + " y" * 60, "a")
    ]


def test_counts_and_verdicts_equal_a_plain_reading(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, line long")
    got = sorted(map(tuple, judge_lines(docs, most_documents=8).collect()), key=str)
    assert got == expected(rows, 8)
    assert any(r[7] for r in got) and any(not r[6] and not r[7] for r in got)


def test_common_lines_leave_the_texts(spark):
    notice = "all of this site is made by the same people"
    bodies = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(6)]
    rows = [(i, f"{notice}\n{b}\n  {notice.upper()} ", "h", i) for i, b in enumerate(bodies)]
    rows += [(10, bodies[0], "h", 0), (11, f"{notice}\n{bodies[1]}", "other", 1), (12, None, "h", 2), (13, notice, "h", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, common long")
    kept = drop_common_lines(docs, most_documents=3)
    assert kept.columns == docs.columns
    got = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert got == {**{i: b + "\n" for i, b in enumerate(bodies)}, 10: bodies[0], 11: f"{notice}\n{bodies[1]}"}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert judge_lines(docs).count() == 0
    assert drop_common_lines(docs).count() == 0
