"""Personal data: patterns against their plain form, and terms that reveal an entity.

All names, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re

from scoreflow.llm import personal_data

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n // 10 + n % 10
    return total % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = [True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else True, 13 <= len(digits) <= 19 and luhn(digits), 9 <= len(digits) <= 15]
            if fits[kind]:
                found.append((kind, *m.span()))
    return found


def test_patterns_equal_their_plain_form():
    draw = random.Random(6)
    pieces = ["a", "b.c", "@", ".", "-", "+", " ", "1", "25", "0255", "256", "4929348385146306", "4929 3483-8514 6306", "é", "_", "(", ")", "x@y.zz", "1.2.3.4", "+1 (017) 555-7713", "\n"]
    for _ in range(30_000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 12)))
        assert personal_data.base_spans(text) == plain_spans(text), text


def test_long_runs_take_little_time():
    for text in ("a" * 300_000, "1" * 300_000, "1 " * 300_000, "+1" + "(" * 300_000, "@" * 300_000, "a@" * 300_000, "1.2.3." * 100_000):
        assert personal_data.base_spans(text + "é x@y.zz")[0][0] in (0, 1)


def texts():
    """Documents in which Marla Quentin goes with a number, and ones that use the same words freely."""
    draw = random.Random(1)
    words = [a + b for a in ("sto", "ri", "am", "lan", "que") for b in ("ne", "ver", "ber", "tern", "st", "mo", "la")]

    def prose():
        return " ".join(draw.choices(words, k=30))

    shared = [f"{prose()} call Marla Quentin at +1 (017) 555-7713 {prose()}" for _ in range(6)]
    copies = [f"{prose()} unusual neighbour 10.20.30.40 {prose()}"] * 5
    return shared, copies, [f"{prose()} call me at home" for _ in range(200)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, spans string")


def test_words_that_reveal_a_number_are_found_and_generalised(spark):
    shared, copies, others = texts()
    odd = [None, "", "x" * 5000, "Marla was here"]
    docs = table(spark, [*enumerate(shared + copies + others + odd), (0, shared[0]), (None, shared[1])]).repartition(3)
    found = personal_data.find_personal_data(docs).collect()
    assert len(found) == docs.count()
    every = shared + copies + others + odd
    for r in found:
        text = shared[1] if r.doc_id is None else every[r.doc_id]
        spans = [x.split(":") for x in r.spans.split(",") if x]
        terms = [text[int(s) : int(e)] for k, s, e in spans if k == "term"]
        assert terms == (["Marla", "Quentin"] if text in shared else [])  # copies are no evidence
        assert r.base == personal_data.joined(plain_spans(text or ""))
        assert r.spans.startswith(r.base)
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs, personal_data.find_personal_data(docs)).collect()}
    assert " call M… Q… at [phone] " in clean[2]
    assert " neighbour [ip] " in clean[7]
    assert [clean[i] for i in range(11, len(every))] == every[11:]


def test_no_documents(spark):
    none = table(spark, [(1, "x")]).limit(0)
    assert personal_data.sanitise(none, personal_data.find_personal_data(none)).count() == 0
