"""The composite score against a direct Python computation on random rows."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.plans import movies as table_jobs
from tests.movie_rows import movie_table

small = st.one_of(st.none(), st.integers(min_value=0, max_value=5))
row = st.tuples(
    st.sampled_from(["Color", "Color", "color", None]),
    st.sampled_from(["Ann", "Bo", "Bo ", None]),
    st.one_of(st.none(), st.integers(min_value=95, max_value=105)),
    small,
    small,
    small,
    small,
    small,
    small,
    st.sampled_from(["English", None]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=3)),
    st.one_of(st.none(), st.sampled_from([0.0, 5.0, 7.5])),
    small,
)


def z(v):
    return 0 if v is None else v


def python_scores(rows):
    eligible = [r for r in rows if r[0] == "Color" and (r[2] or 0) > 100]
    if not eligible:
        return {}
    movies = []
    for color, name, critics, dl, gross, voted, cl, faces, users, lang, budget, rating, ml in eligible:
        w = z(critics) + z(voted) + z(users)
        profit = 0.0 if z(budget) == 0 else (z(gross) - z(budget)) / z(budget)
        movies.append((name, z(rating) * 1.0, w, profit, z(dl), z(cl), z(ml)))
    maxima = [max(m[i] for m in movies) for i in (1, 3, 4, 5, 6)]
    out = {}
    for name in {m[0] for m in movies}:
        mine = [m for m in movies if m[0] == name]
        weights = sum(m[2] for m in mine)
        rating = 0.0 if weights == 0 else sum(m[1] * m[2] for m in mine) / weights
        values = [rating] + [sum(m[i] for m in mine) / len(mine) for i in (3, 4, 5, 6)]
        parts = []
        for j, (v, top) in enumerate(zip(values, maxima)):
            if top == 0:
                parts.append(None if j == 0 else 0.0)
            else:
                parts.append(v / top * 100)
        out[name] = None if parts[0] is None else sum(parts)
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(row, min_size=0, max_size=14))
def test_scores_match_python(spark, rows):
    got = {r.director_name: r.total_score for r in table_jobs.director_score_components(movie_table(spark, rows)).collect()}
    expected = python_scores(rows)
    assert set(got) == set(expected)
    for name, value in expected.items():
        if value is None:
            assert got[name] is None
        else:
            assert math.isclose(got[name], value, rel_tol=1e-9, abs_tol=1e-9)


def python_text_leaderboard(rows, k=10):
    """The raw-line leaderboard computed directly from CSV lines in Python."""
    from tests.movie_rows import csv_line, plain_split

    def number(text):
        return 0.0 if text.strip() == "" else float(text)

    movies = []
    for r in rows:
        fields = plain_split(csv_line(r))
        fields += [""] * (28 - len(fields))
        critics = 0 if fields[2].strip() == "" else int(fields[2])
        if fields[0] != "Color" or critics <= 100:
            continue
        name = fields[1].strip("".join(chr(i) for i in range(33)))
        w = number(fields[2]) + number(fields[12]) + number(fields[18])
        gross, budget = number(fields[8]), number(fields[22])
        profit = 0.0 if budget == 0 else (gross - budget) / budget
        movies.append((name, number(fields[25]), w, profit, number(fields[4]), number(fields[13]), number(fields[27])))
    if not movies:
        return []
    maxima = [max(m[i] for m in movies) for i in (1, 3, 4, 5, 6)]
    totals = {}
    for name in {m[0] for m in movies}:
        mine = [m for m in movies if m[0] == name]
        weights = sum(m[2] for m in mine)
        values = [0.0 if weights == 0 else sum(m[1] * m[2] for m in mine) / weights]
        values += [sum(m[i] for m in mine) / len(mine) for i in (3, 4, 5, 6)]
        if maxima[0] == 0:
            totals[name] = None
            continue
        totals[name] = sum(0.0 if top == 0 else v / top * 100 for v, top in zip(values, maxima))
    ranked = sorted(totals.items(), key=lambda kv: (kv[1] is None, -(kv[1] or 0.0), kv[0]))[:k]
    return [(i + 1, name, None if t is None else math.floor(t * 100 + 0.5) / 100) for i, (name, t) in enumerate(ranked)]


text_row = st.tuples(
    st.sampled_from(["Color", "Color", "Black and White"]),
    st.sampled_from(["Ann", " Ann ", "Cy, Jr.", "Bo\\t"]),
    st.one_of(st.none(), st.integers(min_value=95, max_value=105)),
    small,
    small,
    small,
    small,
    small,
    small,
    st.sampled_from(["English", "French"]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=3)),
    st.one_of(st.none(), st.sampled_from([0.0, 5.0, 7.5])),
    small,
)


@settings(max_examples=12, deadline=None)
@given(st.lists(text_row, min_size=0, max_size=12))
def test_text_leaderboard_matches_python(spark, rows):
    from marquee.plans import lines as text_jobs
    from tests.movie_rows import line_table

    got = [tuple(r) for r in text_jobs.top_directors_text(line_table(spark, rows)).collect()]
    expected = python_text_leaderboard(rows)
    assert [g[:2] for g in got] == [e[:2] for e in expected]
    for g, e in zip(got, expected):
        assert (g[2] is None and e[2] is None) or math.isclose(g[2], e[2], abs_tol=0.011)
