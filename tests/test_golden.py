"""The movie jobs on eleven hand-checked rows, and the edge cases around them."""

from __future__ import annotations

import pytest

from marquee.plans import lines as text_jobs
from marquee.plans import movies as table_jobs
from marquee.plans.layout import HEADER_LINE
from tests.compare import assert_rows_match
from tests.movie_rows import GOLDEN, csv_line, line_table, lines_from_texts, movie_table, positional_table


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_faces_by_color(spark):
    result = table_jobs.faces_by_color(positional_table(spark))
    assert_rows_match(rows(result), [("Color", 17), ("Black and White", 2), (None, None)])


def test_faces_by_color_text(spark):
    result = text_jobs.faces_by_color_text(line_table(spark, header=False))
    assert_rows_match(rows(result), [("Color", 17), ("Black and White", 2), ("", 0)])


def test_rating_by_language(spark):
    result = table_jobs.rating_by_language(movie_table(spark))
    assert_rows_match(rows(result), [("English", 6.5), ("French", 8.0), (None, 4.0)])


def test_rating_by_language_text(spark):
    result = text_jobs.rating_by_language_text(line_table(spark))
    assert_rows_match(rows(result), [("English", 6.5), ("French", 8.0), ("", 4.0)])


def test_top_directors(spark):
    result = table_jobs.top_directors(movie_table(spark))
    expected = [
        (1, "Cy, Jr.", 305.5556),
        (2, "Ann ", 227.7778),
        (3, "Bo", 227.0833),
        (4, "Ann", 215.9722),
        (5, None, 64.4444),
    ]
    got = rows(result)
    assert [r[:2] for r in got] == [e[:2] for e in expected]
    assert [round(r[2], 4) for r in got] == [e[2] for e in expected]


def test_score_components(spark):
    comps = table_jobs.director_score_components(movie_table(spark))
    by_name = {r["director_name"]: r for r in comps.collect()}
    cy = by_name["Cy, Jr."]
    assert round(cy.rating_score, 4) == 55.5556
    assert cy.profit_score == 100 and cy.director_likes_score == 0
    assert cy.cast_likes_score == 100 and cy.movie_likes_score == 50
    bo = by_name["Bo"]
    assert bo.profit_score == -12.5 and bo.cast_likes_score == 6.25


def test_metric_maxima(spark):
    (row,) = table_jobs.metric_maxima(movie_table(spark)).collect()
    assert tuple(row) == (9.0, 4.0, 400, 4000, 200)


def test_top_directors_text(spark):
    result = text_jobs.top_directors_text(line_table(spark))
    assert rows(result) == [(1, '"Cy, Jr."', 305.56), (2, "Bo", 227.08), (3, "Ann", 219.17), (4, "", 64.44)]


# ---------------------------------------------------------------- edge cases


def _change(row_index, **values):
    from tests.movie_rows import USED

    changed = list(GOLDEN)
    row = list(changed[row_index])
    for name, v in values.items():
        row[USED.index(name)] = v
    changed[row_index] = tuple(row)
    return changed


def test_blank_rating_counts_zero(spark):
    changed = _change(0, imdb_score=None)
    by_lang = dict(rows(table_jobs.rating_by_language(movie_table(spark, changed))))
    assert by_lang["English"] == 4.5
    by_text = dict(rows(text_jobs.rating_by_language_text(line_table(spark, changed))))
    assert by_text["English"] == 4.5


def test_face_sums_are_64_bit(spark):
    big = [("Color", "X", 200, 0, 0, 0, 0, 2_000_000_000, 0, "English", 0, 5.0, 0)] * 2
    assert rows(table_jobs.faces_by_color(positional_table(spark, big))) == [("Color", 4_000_000_000)]
    assert rows(text_jobs.faces_by_color_text(line_table(spark, big, header=False))) == [("Color", 4_000_000_000)]


def test_zero_maximum_gives_zero_component(spark):
    changed = [r[:12] + (0,) for r in GOLDEN]
    comps = table_jobs.director_score_components(movie_table(spark, changed)).collect()
    assert all(r.movie_likes_score == 0.0 for r in comps)


def test_zero_rating_maximum_gives_null_totals(spark):
    changed = [r[:11] + (0.0,) + r[12:] for r in GOLDEN]
    result = rows(table_jobs.top_directors(movie_table(spark, changed)))
    assert result and all(r[2] is None for r in result)
    # NULL totals rank last and then by name, NULL name last.
    assert [r[1] for r in result] == ["Ann", "Ann ", "Bo", "Cy, Jr.", None]


def test_repeated_header_lines_are_dropped(spark):
    plain = line_table(spark)
    repeated = line_table(spark, extra_lines=[HEADER_LINE, HEADER_LINE])
    for job in (text_jobs.rating_by_language_text, text_jobs.top_directors_text):
        assert rows(job(repeated)) == rows(job(plain))
    fields = text_jobs.movie_line_fields(repeated)
    assert fields.count() == len(GOLDEN)


def test_blank_last_field_is_missing(spark):
    # The last field of one line is cut off on purpose.
    texts = [HEADER_LINE] + [csv_line(r) for r in GOLDEN]
    assert texts[4].endswith(",0")
    texts[4] = texts[4][: -len("0")]
    before = rows(text_jobs.top_directors_text(line_table(spark)))
    after = rows(text_jobs.top_directors_text(lines_from_texts(spark, texts)))
    assert before == after


def test_unreadable_faces_are_skipped_in_records_and_fail_in_lines(spark):
    # A deliberately corrupted face count, made up for the test.
    changed = _change(0, num_faces="n/a")
    records = positional_table(spark, changed)
    assert dict(rows(table_jobs.faces_by_color(records)))["Color"] == 16
    with pytest.raises(Exception, match="not a bigint number"):
        text_jobs.faces_by_color_text(line_table(spark, changed, header=False)).collect()


def test_bad_critic_count_on_any_line_fails(spark):
    # A made-up black-and-white movie with an unreadable critic count still stops the job.
    changed = _change(8, num_critic_for_reviews="many")
    with pytest.raises(Exception, match="not a bigint number"):
        text_jobs.rating_by_language_text(line_table(spark, changed)).collect()


def test_bad_rating_fails_only_on_eligible_lines(spark):
    # Deliberately corrupted ratings, made up for the test.
    ineligible = _change(8, imdb_score="great")
    assert len(rows(text_jobs.rating_by_language_text(line_table(spark, ineligible)))) == 3
    eligible = _change(0, imdb_score="great")
    with pytest.raises(Exception, match="not a double number"):
        text_jobs.rating_by_language_text(line_table(spark, eligible)).collect()


def test_nothing_eligible_gives_no_rows(spark):
    only_failing = GOLDEN[7:]
    movies = movie_table(spark, only_failing)
    assert rows(table_jobs.rating_by_language(movies)) == []
    assert rows(table_jobs.top_directors(movies)) == []
    assert rows(table_jobs.director_rankings(movies)) == []
    lines = line_table(spark, only_failing)
    assert rows(text_jobs.rating_by_language_text(lines)) == []
    assert rows(text_jobs.top_directors_text(lines)) == []
    (maxima,) = table_jobs.metric_maxima(movies).collect()
    assert all(v is None for v in maxima)


def test_tied_scores_rank_by_name(spark):
    cy = GOLDEN[4]
    changed = GOLDEN + [("Color", "Al") + cy[2:]]
    names = [r[1] for r in rows(table_jobs.top_directors(movie_table(spark, changed)))]
    assert names.index("Al") + 1 == names.index("Cy, Jr.")


def test_rankings_cover_every_director(spark):
    ranked = rows(table_jobs.director_rankings(movie_table(spark)))
    assert [r[0] for r in ranked] == [1, 2, 3, 4, 5]
    assert [r[1] for r in ranked] == ["Cy, Jr.", "Ann ", "Bo", "Ann", None]


def test_padded_director_keys(spark):
    padded = GOLDEN + [("Color", "\tAnn", 200, 0, 0, 0, 0, 0, 0, "English", 0, 5.0, 0), ("Color", "ANN", 200, 0, 0, 0, 0, 0, 0, "English", 0, 5.0, 0)]
    result = rows(table_jobs.padded_director_keys(movie_table(spark, padded)))
    assert_rows_match(result, [("Ann", "Ann", 2), ("Ann", "Ann ", 1), ("Ann", "\tAnn", 1)])


def test_padding_a_director_name_changes_nothing_in_text_jobs(spark):
    # Padding goes around the raw field text, outside any quotes.
    texts = [HEADER_LINE]
    for r in GOLDEN:
        fields = csv_line(r).split(",", 1)
        name_and_rest = fields[1]
        if name_and_rest.startswith('"'):
            end = name_and_rest.index('"', 1) + 1
            name, rest = name_and_rest[:end], name_and_rest[end:]
        else:
            name, rest = name_and_rest.split(",", 1)
            rest = "," + rest
        texts.append(fields[0] + "," + " \t" + name + "  " + rest)
    padded = rows(text_jobs.top_directors_text(lines_from_texts(spark, texts)))
    assert padded == rows(text_jobs.top_directors_text(line_table(spark)))


def test_sql_steps_give_the_same_leaderboard(spark):
    from marquee.plans import sql_steps

    for rows_ in (GOLDEN, [r[:11] + (0.0,) + r[12:] for r in GOLDEN], GOLDEN[7:]):
        movies = movie_table(spark, rows_)
        assert_rows_match(rows(sql_steps.top_directors_sql(spark, movies)), rows(table_jobs.top_directors(movies)))
