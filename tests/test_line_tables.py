"""Typing raw lines: good lines become records, bad ones are set aside."""

from __future__ import annotations

import os
import tempfile

from marquee.plans import lines as text_jobs
from marquee.plans.layout import HEADER_LINE
from tests.movie_rows import GOLDEN, csv_line, lines_from_texts


def job_on(spark, texts):
    folder = tempfile.mkdtemp(prefix="line-table-", dir="/tmp")
    lines_from_texts(spark, texts).write.parquet(os.path.join(folder, "movie_lines.parquet"))
    out = os.path.join(folder, "out")
    return text_jobs.movie_lines_to_table_job(spark, folder, out), out


def test_bad_lines_are_set_aside(spark):
    # Deliberately broken lines, made up for the test.
    good = csv_line(GOLDEN[4])
    too_long = good + ",extra"
    bad_number = csv_line(GOLDEN[0]).replace(",200,", ",2x0,", 1)
    padded = csv_line(GOLDEN[1]).replace(",101,", ", 101,", 1)
    short = "Color,Zed,300"
    texts = [HEADER_LINE, good, too_long, "", bad_number, HEADER_LINE, padded, short]
    table, out = job_on(spark, texts)
    rows = {r.line_no: r for r in table.collect()}
    assert sorted(rows) == [2, 8]
    assert rows[2].director_name == "Cy, Jr." and rows[2].num_critic_for_reviews == 120
    assert rows[8].director_name == "Zed" and rows[8].num_critic_for_reviews == 300 and rows[8].language is None
    set_aside = {r.line_no: r.value for r in text_jobs.quarantined_lines(spark, out).collect()}
    assert set_aside == {3: too_long, 5: bad_number, 7: padded}


def test_quoted_fields_lose_their_quotes(spark):
    # A made-up record whose title holds a comma and doubled quotes.
    texts = [HEADER_LINE, 'Color,"Al ""Big"" Jr.",150' + "," * 25]
    table, out = job_on(spark, texts)
    (row,) = table.collect()
    assert row.director_name == 'Al "Big" Jr.' and row.duration is None
    assert text_jobs.quarantined_lines(spark, out).count() == 0


def test_validation_reasons(spark):
    # Deliberately broken lines, made up for the test.
    good = csv_line(GOLDEN[4])
    texts = [HEADER_LINE, good, "", "a,b", good + ",x", good.replace(",120,", ", 120,", 1), csv_line(GOLDEN[0]).replace(",8.0,", ",8.0.1,", 1)]
    reasons = {r.line_no: r.reason for r in text_jobs.validate_movie_lines(lines_from_texts(spark, texts)).collect()}
    assert reasons == {3: "empty", 4: "short", 5: "long", 6: "bad_number", 7: "bad_number"}
