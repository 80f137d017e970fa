"""Reading the original CSV files: quoting, missing and extra fields, order of records."""

from __future__ import annotations

import glob
import tempfile

import pytest

from cinerank.plans import batch
from cinerank.sources import csv_files

MOVIES = '''movieId,title,genres
1,"Heat, The (1995)",Drama|Action|Drama
2,"The ""Big"" One (1998)",Comedy
3,Untitled,
4,Short
5,"Two
lines (2001)",Drama,extra,more
 6 ,  Padded (1990) ,(no genres listed)
'''
RATINGS = '''userId,movieId,rating,timestamp
7,1,4.0,100
7,2,5.5,101
8,1,3.5
8,2,,
9,1,0.5,102,x
'''


def write(text: str) -> str:
    with tempfile.NamedTemporaryFile("w", suffix=".csv", prefix="run-", dir="/tmp", delete=False, newline="") as file:
        file.write(text)
    return file.name


def test_records_keep_empty_and_missing_fields_apart(spark):
    rows = csv_files.read_movies_csv(spark, write(MOVIES)).orderBy("line_no").collect()
    assert [tuple(r) for r in rows] == [
        (1, "1", "Heat, The (1995)", "Drama|Action|Drama"),
        (2, "2", 'The "Big" One (1998)', "Comedy"),
        (3, "3", "Untitled", ""),
        (4, "4", "Short", None),
        (5, "5", "Two\nlines (2001)", "Drama"),
        (6, " 6 ", "  Padded (1990) ", "(no genres listed)"),
    ]


def test_import_loads_both_files(spark):
    rows = {(r["source"], r["row_no"]): r for r in batch.import_csv_files(spark, write(MOVIES), write(RATINGS)).collect()}
    assert sorted(rows) == [("movies", n) for n in (1, 2, 3, 5, 6)] + [("ratings", 1), ("ratings", 5)]
    heat = rows["movies", 1]
    assert (heat["movie_id"], heat["title"], heat["year"], heat["genres"]) == ("1", "Heat, The", 1995, "Action|Drama")
    assert rows["movies", 6]["movie_id"] == "6" and rows["movies", 6]["title"] == "Padded"
    assert (rows["ratings", 5]["user_id"], rows["ratings", 5]["rating"]) == ("9", 0.5)


def folder(*texts: str) -> str:
    made = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for number, text in enumerate(texts):
        with open(f"{made}/part-{number}.csv", "w", newline="") as file:
            file.write(text)
    return made


@pytest.mark.parametrize("last", ["9,9,1.0,9\n", '9,"9\n9",1.0,9\n'])
def test_files_of_a_folder_follow_one_another_by_name(spark, last):
    """Spark reads the largest file first; the second way has a field with a line break."""
    header = "userId,movieId,rating,timestamp\n"
    small, large = [f"{i},1,3.0,5\n" for i in range(3)], [f"{i},2,4.0,6\n" for i in range(3, 3000)]
    read = csv_files.read_ratings_csv(spark, folder(header + "".join(small), header, header + "".join(large), header + last))
    rows = read.orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == list(range(1, 3002))
    assert [r["user_id"] for r in rows[:-1]] == [str(i) for i in range(3000)] and rows[-1]["movie_id"] == last.split(",")[1].strip('"')


def test_several_tasks_read_one_large_file(spark):
    path = write("userId,movieId,rating,timestamp\n" + "".join(f"{i},{i % 7},3.5,{i}\n" for i in range(50_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        read = csv_files.read_ratings_csv(spark, path)
        blocks = spark.read.csv(path).rdd.getNumPartitions()
        wrong = read.where("line_no != cast(user_id as long) + 1").count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert blocks > 5 and wrong == 0 and read.count() == 50_000


def test_loading_keeps_rejected_lines_beside_the_accepted(spark, tiny):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    accepted = {"movies": batch.load_catalog(spark, tiny, out).count(), "ratings": batch.load_ratings(spark, tiny, out).count()}
    rejected = {(r["source"], r["line_no"], r["reason"]) for r in batch.rejected_rows(spark, tiny).collect()}
    for name, n in accepted.items():
        table = spark.read.parquet(*glob.glob(f"{out}/{name}/version-*"))
        assert table.where("accepted = 'true'").count() == n
        assert {(name, r["line_no"], r["reason"]) for r in table.where("accepted = 'false'").collect()} == {r for r in rejected if r[0] == name}
