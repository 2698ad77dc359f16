"""The fast match test and field patterns agree with the line pattern itself.

Python's re module searches like Java's (leftmost start, greedy backtracking)
and, for ASCII text, treats the same characters as whitespace, so a plain
re.search with the line pattern is the brute-force answer.
"""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmap.functions import columns as C
from fleetmap.operators.ingest import parse_lines
from conftest import lines_frame

# A bytes pattern: its whitespace class is ASCII only, as in Java, so a
# no-break space (U+00A0) counts as part of a field.
_PATTERN = re.compile(C.LINE_PATTERN.encode("latin-1"))


def expected(value):
    m = _PATTERN.search(value.encode("latin-1")) if value is not None else None
    return tuple(g.decode("latin-1") for g in m.groups()) if m else None


def parsed_by_spark(spark, values):
    got = {r["line_id"]: tuple(r[f] for f in C.RECORD_FIELDS)
           for r in parse_lines(lines_frame(spark, values), keep=("line_id",)).collect()}
    return [got.get(i + 1) for i in range(len(values))]


def test_random_lines_match_brute_force(spark):
    rng = random.Random(7)
    # Lines made up for the test: dense in commas, runs of commas and mixed
    # whitespace (and a no-break space, which is not whitespace here), where
    # the placement of the five commas is most ambiguous.
    alphabet = ["a", "b", "1", ",", ",", ",", " ", "\t", "\n", "\r", "\u000b", "\f", "_", ":", "\u00a0"]
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(4000)]
    # Near-plain lines: five to seven short fields joined by commas, some
    # empty, some with whitespace, so both the plain split and the regex run.
    for _ in range(4000):
        fields = ["".join(rng.choice("ab1,\u00a0 \t") if rng.random() < 0.05 else rng.choice("ab1.")
                          for _ in range(rng.randint(0, 4))) for _ in range(rng.choice((5, 6, 6, 6, 7)))]
        values.append(",".join(fields))
    values += [None, "", ",,,,,", ",,,,,,", ",,,,,,,,,,,", "a,b,c,d,e,f,", ",a,b,c,d,e,f",
               "x y,a,b,c,d,e,f z", "a,,b,,c,,d,,e,,f", "h,1.2.3.4,22,5.6.7.8,3333,ssh extra",
               "h,1.2.3.4,22,5.6.7.8,3333,ssh", "h,1.2.3.4,22,5.6.7.8,3333,ssh\n", " h,a,b,c,d,e",
               "h,a,b,,d,e", "h,a,b,c,d,e,f", "h\u00a0x,a,b,c,d,e", "h,a,b,c,d,e,"]
    assert parsed_by_spark(spark, values) == [expected(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab,, \t", max_size=30), min_size=1, max_size=60))
def test_generated_lines_match_brute_force(spark, values):
    assert parsed_by_spark(spark, values) == [expected(v) for v in values]
