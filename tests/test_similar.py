"""Similar movies and similar names against plain comparisons of all pairs."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from marquee.plans import similar
from marquee.plans.layout import MOVIE_COLUMNS, MOVIE_SCHEMA
from marquee.plans.similar import similar_movies
from marquee.plans.spellings import similar_names
from marquee.sources.tables import write_table


def plain_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def edited(text, n, choice):
    for _ in range(n):
        at = choice.randrange(len(text) + 1)
        text = text[:at] + choice.choice(["", "a", "é", "B"]) + text[at + choice.randrange(2) :]
    return text


def test_similar_names_equal_a_comparison_of_all_pairs(spark):
    choice = random.Random(5)
    # Made-up names: short ones, ordinary ones, and some around and beyond the limit for long ones.
    names = ["", None, "a", "B", "ab", "Ann Lee", " Ann Lee\t", "ann lee", "Ann  Lee", "José", "Jose", "\U0001f600", "�"]
    for length in (5, 12, 38, 40, 41, 43, 90):
        start = "".join(choice.choice("abcdef ") for _ in range(length)).strip() + "x"
        names += [edited(start, choice.randrange(4), choice) for _ in range(12)]
    blanks = "".join(map(chr, range(33)))
    used = Counter(n.strip(blanks) for n in names if n and n.strip(blanks))
    known = sorted(used)
    expected = {
        (a, b, plain_edits(a.lower(), b.lower()), used[a], used[b])
        for i, a in enumerate(known) for b in known[i + 1 :] if plain_edits(a.lower(), b.lower()) <= 2
    }
    assert len(expected) > 100
    found = [tuple(r) for r in similar_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_keys_of_names_are_not_sent_to_every_task(spark, tmp_path, capsys):
    """However small the stored names are, their keys take far more room."""
    spark.createDataFrame([("Ann Lee",), ("Anne Lee",), ("Bo",)], "name string").write.parquet(str(tmp_path / "names"))
    similar_names(spark.read.parquet(str(tmp_path / "names"))).explain()
    assert "SortMergeJoin [key#" in capsys.readouterr().out


def tags_of(rows):
    tags = defaultdict(set)
    for r in rows:
        if r.get("movie_link") is None:
            continue
        own = tags[r["movie_link"]]
        own |= {("director", r.get("director_name"))} | {("actor", r.get(f"actor_{i}_name")) for i in (1, 2, 3)}
        own |= {(kind, t) for kind in ("genres", "plot_keywords") for t in (r.get(kind) or "").split("|")}
    return {link: {t for t in own if t[1]} for link, own in tags.items()}


@pytest.mark.parametrize("group", [4, 40])
def test_similar_movies_equal_a_comparison_of_all_pairs(spark, group):
    choice = random.Random(group)

    def some(values, n):
        return "|".join(choice.choice(values) for _ in range(choice.randrange(n + 1))) or None

    rows = [
        {
            "movie_link": f"m{choice.randrange(150)}", "director_name": choice.choice(["Ann", "Bo", "Cy", "", None]),
            "actor_1_name": choice.choice(["Ann", "Ed", "Flo", None]), "actor_3_name": choice.choice(["Ed", "Gus", None]),
            "genres": some(["War", "Drama", "Drama", "Ann"], 3), "plot_keywords": some([*"abcdefgh", "War", ""], 4),
        }
        for _ in range(170)
    ]
    rows += [{"movie_link": f"same{i}", "genres": "Drama", "plot_keywords": "a|b"} for i in range(20)]
    rows += [{"movie_link": "none"}, {"genres": "Drama"}]
    tags = tags_of(rows)
    n = Counter(t for own in tags.values() for t in own)
    weight = {t: math.log(len(tags) / n[t]) for t in n}

    def similarity(a, b):
        either = sum(weight[t] for t in tags[a] | tags[b])
        return sum(weight[t] for t in tags[a] & tags[b]) / either if either else 0

    movies = spark.createDataFrame([tuple(r.get(c) for c in MOVIE_COLUMNS) for r in rows], MOVIE_SCHEMA)
    found = defaultdict(dict)
    for r in similar_movies(movies, k=3, group=group).collect():
        assert r.similar_link not in found[r.movie_link] and r.similar_link != r.movie_link
        assert math.isclose(r.similarity, similarity(r.movie_link, r.similar_link), rel_tol=1e-9)
        found[r.movie_link][r.similar_link] = r.similarity
    for a in tags:
        due = sorted((s for b in tags if b != a and (s := similarity(a, b)) > 0), reverse=True)[:3]
        assert sorted(found[a].values(), reverse=True) == pytest.approx(due)


def test_few_sets_of_common_tags_are_stored(spark, monkeypatch):
    """Movies that share a director are similar enough to rule out most sets of common tags."""
    choice = random.Random(8)
    rows = [
        {"movie_link": f"m{i}", "director_name": f"d{i % 40}", "actor_1_name": f"a{i % 40}", "plot_keywords": "|".join(choice.sample("abcdefghij", 6))}
        for i in range(600)
    ]
    written = []

    def counted(df, path):
        table = write_table(df, path)
        written.append(table.count())
        return table

    monkeypatch.setattr(similar, "write_table", counted)
    movies = spark.createDataFrame([tuple(r.get(c) for c in MOVIE_COLUMNS) for r in rows], MOVIE_SCHEMA)
    assert similar_movies(movies, k=3, group=15).count() == 3 * len(rows)
    assert sum(written) < 20 * len(rows)


def test_no_movies(spark):
    assert similar_movies(spark.createDataFrame([], MOVIE_SCHEMA)).collect() == []
